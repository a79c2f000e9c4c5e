"""Patterns within bookings: return trips, and sequences of stops that many bookings share.

Bookings where two rows have the same segment number mix unrelated passengers, so they
take no part. All others are short.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from odflow.functions.text import iso_date, sequence_number
from odflow.operators import sequences
from odflow.operators.journeys import ORDER, journey_rows
from odflow.operators.skew import broadcast_if_small, spread, task_count
from odflow.schemas import SEGMENT_COLUMNS

MARKET = ["journey_origin", "journey_destination"]
LEAST_SHARE = 10_000  # a common sequence is in one of so many bookings


def return_trip_markets(segments: DataFrame) -> DataFrame:
    """Per market: trips, how many of them have a return, and the average stay in days.

    A trip's return is the first later journey of the booking that leads back and is not
    the return of an earlier trip. So returns go to waiting trips in order, and a journey is
    a return exactly if more journeys came before it in the other direction than in its own.
    """
    first, last = F.min_by("fl_dt", sequences.POS), F.max_by("fl_dt", sequences.POS)
    # these bookings are short, so a task can hold all rows of one
    single = spread(journey_rows(segments).where("not is_shared"), segments.count(), "PNRHash")
    found = single.groupBy("PNRHash", "journey_no", *MARKET).agg(iso_date(first).alias("begins"), iso_date(last).alias("ends"))
    origin, destination = F.col("journey_origin"), F.col("journey_destination")
    # journeys between the same two airports; others have no returns and stand alone
    ends = F.when(origin != destination, F.array_sort(F.array(origin, destination)))
    found = found.withColumns({"between": ends, "alone": F.when(ends.isNull(), F.col("journey_no"))})
    between = Window.partitionBy("PNRHash", "between", "alone").orderBy("journey_no")
    ahead = F.coalesce(F.sum(F.when(origin < destination, 1).otherwise(-1)).over(between.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = found.withColumn("is_return", F.col("between").isNotNull() & F.when(origin < destination, ahead < 0).otherwise(ahead > 0))
    # the trip's direction, whichever way the journey leads
    outbound = F.when(F.col("is_return"), F.struct(destination.alias("o"), origin.alias("d"))).otherwise(F.struct(origin.alias("o"), destination.alias("d")))
    found = found.withColumn("outbound", outbound)
    found = found.withColumn("nth", F.row_number().over(Window.partitionBy("PNRHash", "between", "alone", "outbound", "is_return").orderBy("journey_no")))
    trips = found.groupBy("PNRHash", "between", "alone", "outbound", "nth").agg(
        F.bool_or("is_return").alias("returns"), F.max(F.when(~F.col("is_return"), F.col("ends"))).alias("arrival"), F.max(F.when(F.col("is_return"), F.col("begins"))).alias("departure")
    )
    return trips.groupBy(F.col("outbound.o").alias("journey_origin"), F.col("outbound.d").alias("journey_destination")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("returns").alias("return_trips"), F.avg(F.datediff("departure", "arrival")).alias("avg_stay_days")
    )


def _with_stops(bookings: DataFrame) -> DataFrame:
    """Add the airports that the rows ``ends`` (seq, o, d) visit, in order; one that follows itself counts once."""
    stops = F.filter(F.flatten(F.transform(F.sort_array("ends"), lambda x: F.array(x["o"], x["d"]))), lambda x: x.isNotNull())
    return bookings.withColumn("stops", stops).withColumn("stops", F.filter("stops", lambda x, k: (k == 0) | (x != F.get("stops", k - 1))))


def stop_lists(segments: DataFrame) -> DataFrame:
    """(stops, bookings): each list of airports that bookings visit, in order, and how many visit it.

    All rows of a booking meet in one task. Only hot bookings are cut into parts, and those
    that are not shared are put together again.
    """
    kept = segments.select(*SEGMENT_COLUMNS).where("PNRHash is not null").withColumn("seq", sequence_number("SEG_SEQ_NBR")).where("seq is not null")

    def flagged(rows: DataFrame, w: WindowSpec) -> DataFrame:
        repeats = rows.withColumn("_repeats", F.col("seq").eqNullSafe(F.lag("seq").over(w)))
        return repeats.withColumn("shared", F.max("_repeats").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))

    rows = sequences.range_buckets(kept, "PNRHash", ORDER, distinct_rows=True, prepare=flagged)
    end = F.when(~F.col("shared"), F.struct("seq", F.col("ORIG_AP_CD").alias("o"), F.col("DESTN_AP_CD").alias("d")))
    parts = rows.groupBy("PNRHash", sequences.BUCKET).agg(F.collect_list(end).alias("ends"), F.first("shared").alias("shared"))
    whole = F.col(sequences.BUCKET) == 0
    parts = _with_stops(parts.where(~whole | ~F.col("shared"))).select(
        F.when(~whole, F.col("PNRHash")).alias("part_of"), "shared", F.when(~whole, F.col("ends")).alias("ends"), F.when(whole, F.col("stops")).alias("stops")
    )
    counts = parts.groupBy("part_of", "shared", "ends", "stops").agg(F.count(F.lit(1)).alias("bookings")).checkpoint()
    cut = counts.where("part_of is not null").groupBy("part_of").agg(F.flatten(F.collect_list("ends")).alias("ends"), F.bool_or("shared").alias("shared"))
    cut = cut.where(~F.col("shared") & (F.size("ends") == F.size(F.array_distinct("ends.seq"))))
    return counts.where("part_of is null").select("stops", "bookings").union(_with_stops(cut).select("stops", F.lit(1).cast("long")))


def common_stop_sequences(segments: DataFrame) -> DataFrame:
    """Sequences of three or more stops that at least two bookings, and one in 10,000, visit in that order.

    Other stops may lie between. The sequences are grown stop by stop, each only within
    the lists that contain its beginning. So common ones number at most some thousands of
    times the sequences of one booking, however many bookings there are.
    """
    lists = stop_lists(segments)
    least = max(2, -(-(lists.agg(F.sum("bookings")).first()[0] or 0) // LEAST_SHARE))
    start = F.array().cast("array<string>").alias("sequence")
    grown = lists.where(F.size("stops") > 2).select(start, F.col("stops").alias("rest"), "bookings")
    grown = grown.repartition(task_count(grown.sparkSession, grown.count()))
    found = []
    for length in itertools.count(1):
        # what follows the first visit, so each list counts once for a sequence
        longer = grown.select("sequence", "rest", "bookings", F.explode(F.array_distinct("rest")).alias("stop"))
        common = longer.groupBy("sequence", "stop").agg(F.sum("bookings").alias("common")).where(F.col("common") >= least).checkpoint()
        if length > 2:
            found.append(common.select(F.concat("sequence", F.array("stop")).alias("stops"), F.col("common").alias("bookings")))
            if common.isEmpty():
                break
        after = F.slice("rest", F.array_position("rest", F.col("stop")).cast("int") + 1, F.size("rest"))
        grown = longer.join(broadcast_if_small(common.drop("common")), ["sequence", "stop"]).select(F.concat("sequence", F.array("stop")).alias("sequence"), after.alias("rest"), "bookings")
        grown = grown.where(F.size("rest") > F.greatest(F.lit(0), F.lit(2 - length))).checkpoint()
    return reduce(DataFrame.union, found).select(F.array_join("stops", "-").alias("stops"), F.size("stops").alias("length"), "bookings")
