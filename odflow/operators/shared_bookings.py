"""Likely journeys inside booking references that many unrelated passengers share.

A flight continues with one of the next segment number that leaves from its destination
on the same or the next day. Flights choose in order of date, each the first that is still
free. Since later flights never want the days before, who gets whom follows from the
number of arrivals and departures of each day alone: a short list per airport and segment
number is folded, and the flights are then paired by their rank within the day. So no task
holds the flights of a booking, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.text import iso_date, sequence_number
from odflow.operators.skew import find_hot_keys, salted_join
from odflow.schemas import SEGMENT_COLUMNS

PLACE = ["PNRHash", "before", "airport"]  # booking, segment number before the change of flights, airport


def shared_segments(segments: DataFrame) -> DataFrame:
    """Each distinct numbered row, with a reference of its own, of bookings where two rows have the same number."""
    kept = segments.select(*SEGMENT_COLUMNS).where("PNRHash is not null").withColumn("seq", sequence_number("SEG_SEQ_NBR")).where("seq is not null").distinct()
    shared = kept.groupBy("PNRHash", "seq").count().where("count > 1").select("PNRHash").distinct()
    rows = salted_join(kept, shared, ["PNRHash"], "left_semi", find_hot_keys(segments, ["PNRHash"]))
    return rows.withColumn("row_ref", F.md5(F.to_json(F.struct(*SEGMENT_COLUMNS))))


def _connections(rows: DataFrame) -> DataFrame:
    """(row_ref, parent): each row that continues another, and that row."""
    order = [F.col(c).asc_nulls_first() for c in SEGMENT_COLUMNS]

    def ranked(before: Column, airport: str) -> DataFrame:
        found = rows.select(*SEGMENT_COLUMNS, "row_ref", before.alias("before"), F.col(airport).alias("airport"), iso_date("fl_dt").alias("day"))
        found = found.where("airport is not null and day is not null")
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*PLACE, "day").orderBy(*order))).select(*PLACE, "day", "rank", "row_ref")

    arrivals, departures = ranked(F.col("seq"), "DESTN_AP_CD"), ranked(F.col("seq") - 1, "ORIG_AP_CD")
    both = arrivals.select(*PLACE, "day", F.lit(1).alias("a"), F.lit(0).alias("d")).union(departures.select(*PLACE, "day", F.lit(0), F.lit(1)))
    days = both.groupBy(*PLACE, "day").agg(F.sum("a").alias("a"), F.sum("d").alias("d"))
    days = days.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("day", "a", "d"))).alias("days"))

    def step(done: Column, day: Column) -> Column:
        """taken: departures that go to arrivals of the day before; same: those that go to arrivals of the day; before: same of the day before."""
        last = F.try_element_at(done, F.lit(-1))
        follows = F.coalesce(last["day"] == F.date_sub(day["day"], 1), F.lit(False))
        taken = F.when(follows, F.least(last["waiting"], day["d"])).otherwise(0).cast("long")
        same = F.least(day["a"], day["d"] - taken)
        before = F.when(follows, last["same"]).otherwise(0).cast("long")
        return F.concat(done, F.array(F.struct(day["day"].alias("day"), taken.alias("taken"), same.alias("same"), before.alias("same_before"), (day["a"] - same).alias("waiting"))))

    none = F.array().cast("array<struct<day:date,taken:bigint,same:bigint,same_before:bigint,waiting:bigint>>")
    days = days.select(*PLACE, F.inline(F.aggregate("days", none, step)))
    dealt = departures.join(days, [*PLACE, "day"])
    early = F.col("rank") <= F.col("taken")
    arrived = F.when(early, F.date_sub("day", 1)).otherwise(F.col("day"))
    rank = F.when(early, F.col("same_before") + F.col("rank")).when(F.col("rank") - F.col("taken") <= F.col("same"), F.col("rank") - F.col("taken"))
    dealt = dealt.select("row_ref", *PLACE, arrived.alias("day"), rank.alias("rank")).where("rank is not null")
    return dealt.join(arrivals.withColumnRenamed("row_ref", "parent"), [*PLACE, "day", "rank"]).select("row_ref", "parent")


def chained_segments(rows: DataFrame) -> DataFrame:
    """Add ``journey_ref``, the reference of the first row of the chain that a row belongs to.

    Each round looks up the row that a row points to, which doubles the distance covered,
    so their number grows with the logarithm of the longest chain.
    """
    rows = rows.checkpoint()
    chain = rows.select("row_ref").join(_connections(rows), "row_ref", "left").select("row_ref", F.coalesce("parent", "row_ref").alias("journey_ref")).checkpoint()
    while True:
        further = chain.select(F.col("row_ref").alias("journey_ref"), F.col("journey_ref").alias("_further"))
        chain = chain.join(further, "journey_ref").select("row_ref", F.col("_further").alias("journey_ref"), (F.col("_further") != F.col("journey_ref")).alias("_moved")).checkpoint()
        moved = chain.where("_moved").limit(1).count()
        chain = chain.drop("_moved")
        if not moved:
            return rows.join(chain, "row_ref").drop("row_ref")


def shared_booking_journeys(chained: DataFrame) -> DataFrame:
    """One row per chain: its ends, first and last flight date, legs and airports in order."""
    airports = F.transform(F.sort_array(F.collect_list(F.struct("seq", "DESTN_AP_CD"))), lambda x: x["DESTN_AP_CD"])
    complete = F.count("DESTN_AP_CD") == F.count(F.lit(1))
    found = chained.groupBy("PNRHash", "journey_ref").agg(
        F.min_by("ORIG_AP_CD", "seq").alias("journey_origin"), F.max_by("DESTN_AP_CD", "seq").alias("journey_destination"),
        F.min_by("fl_dt", "seq").alias("first_date"), F.max_by("fl_dt", "seq").alias("last_date"), F.count(F.lit(1)).alias("legs"),
        F.concat(F.min_by("ORIG_AP_CD", "seq"), F.lit("-"), F.when(complete, F.array_join(airports, "-"))).alias("routing"),
    )
    return found.drop("journey_ref")
