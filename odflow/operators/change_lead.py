"""How long before departure bookings are changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date
from odflow.operators import sequences
from odflow.operators.changes import KEY, dedup_changes, utc_day
from odflow.operators.journeys import JOURNEY_ROWS_CTE, journey_rows
from odflow.operators.skew import broadcast_if_small, find_hot_keys, spread
from odflow.schemas import SEGMENT_COLUMNS

GROUP = ["change_type", "journey_origin", "journey_destination"]


def _agreed(column: str):
    """The value that all rows of a group share, if they do; NULL counts as a value."""
    low, high = F.min(column), F.max(column)
    return F.when(low.eqNullSafe(high), low)


def known_segments(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """(key, market, booked): journey markets of each segment key, inserts included, and its stored flight dates.

    A row has one of the two.
    """
    inserted = changes.where("change_type = 'I'").select(*SEGMENT_COLUMNS)
    stitched = journey_rows(segments.select(*SEGMENT_COLUMNS).unionByName(inserted))
    markets = stitched.select(*KEY, F.struct("journey_origin", "journey_destination").alias("market"), F.lit(None).cast("struct<fl_dt:string>").alias("booked"))
    dates = segments.select(*KEY, F.lit(None).cast(markets.schema["market"].dataType).alias("market"), F.struct("fl_dt").alias("booked"))
    return markets.union(dates).where("PNRHash is not null and SEG_SEQ_NBR is not null")


def _agreed_by_key(known: DataFrame) -> DataFrame:
    """The market and flight date of each segment key; both are NULL where its rows differ."""
    return known.groupBy(*KEY).agg(_agreed("market").alias("market"), _agreed("booked").alias("booked")).withColumnsRenamed({c: f"_{c}" for c in KEY})


def with_known_segments(keyed: DataFrame, segments: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes with ``market`` and ``booked`` of their segment key, in tasks that don't grow with the tables.

    The keys of large bookings, such as the placeholder, can hold many rows. These are summed
    up before they move, and their changes are spread by id.
    """
    stored, changed = find_hot_keys(segments, ["PNRHash"]), find_hot_keys(changes, ["PNRHash"])
    rows = 2 * stored.total + changed.total
    large = F.col("PNRHash").isin(sorted({k for k, _ in stored.rows + changed.rows if k is not None}))
    known = known_segments(segments, changes)
    others = _agreed_by_key(spread(known.where(~large), rows, *KEY))
    names = segments.select(*KEY).union(changes.select(*KEY)).where(large).distinct()
    few = broadcast_if_small(_agreed_by_key(known.where(large)), bound_by=names).withColumnsRenamed({"market": "_market", "booked": "_booked"})

    keyed = keyed.withColumns({"_large": large, "_apart": F.when(large, F.col("change_id").cast("string")).otherwise(F.col("PNRHash"))})
    keyed = spread(keyed, rows, "_apart", "SEG_SEQ_NBR")
    joined = keyed.join(others, (F.col("_apart") == F.col("_PNRHash")) & (F.col("SEG_SEQ_NBR") == F.col("_SEG_SEQ_NBR")) & ~F.col("_large"), "left").drop("_PNRHash", "_SEG_SEQ_NBR")
    joined = joined.join(few, (F.col("PNRHash") == F.col("_PNRHash")) & (F.col("SEG_SEQ_NBR") == F.col("_SEG_SEQ_NBR")), "left")
    return joined.withColumns({c: F.coalesce(c, f"_{c}") for c in ("market", "booked")})


def change_leads(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change once, with its market and ``lead``, the days from the change to the departure.

    A delete has no flight date of its own. It takes that of the key's change before it,
    or of the stored segments.
    """
    once = dedup_changes(spread(changes, changes.count(), "change_id"))
    keyed = once.where("PNRHash is not null and SEG_SEQ_NBR is not null").withColumn("_key", F.concat_ws("\u0000", *KEY))
    keyed = sequences.with_previous(sequences.range_buckets(keyed, "_key", ["changed_at", "change_id"]), "_key", ["fl_dt"])
    keyed = with_known_segments(keyed, segments, changes)
    before = F.when(F.col("_first"), F.col("booked.fl_dt")).otherwise(F.col("prev_fl_dt"))
    departure = F.when(F.col("change_type") == "D", before).otherwise(F.col("fl_dt"))
    keyed = keyed.select("change_type", "changed_at", departure.alias("fl_dt"), "market.journey_origin", "market.journey_destination")
    unkeyed = once.where("PNRHash is null or SEG_SEQ_NBR is null").select("change_type", "changed_at", F.when(F.col("change_type") != "D", F.col("fl_dt")).alias("fl_dt"))
    every = keyed.unionByName(unkeyed, allowMissingColumns=True)
    return every.select(*GROUP, F.datediff(iso_date("fl_dt"), utc_day("changed_at")).alias("lead"))


def booking_change_lead(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Per change type and market: changes, those after departure, and the lowest, 5% and median lead.

    A quantile is the smallest lead that at least that share does not exceed. Leads are
    whole days, so they are counted by value first, and the exact quantiles come from
    these short lists.
    """
    counted = change_leads(segments, changes).groupBy(*GROUP, "lead").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*GROUP)
    known = F.when(F.col("lead").isNotNull(), F.col("n"))
    counted = counted.withColumns({"upto": F.sum(known).over(group.orderBy(F.col("lead").asc_nulls_last())), "known": F.sum(known).over(group)})
    lead = F.col("lead")
    return counted.groupBy(*GROUP).agg(
        F.sum("n").alias("changes"),
        F.coalesce(F.sum(F.when(lead < 0, F.col("n"))), F.lit(0)).alias("after_departure"),
        F.min("lead").alias("min_lead_days"),
        F.min(F.when(F.col("upto") * 20 >= F.col("known"), lead)).alias("p05_lead_days"),
        F.min(F.when(F.col("upto") * 2 >= F.col("known"), lead)).alias("median_lead_days"),
    )


# DuckDB SQL stating the result over tables named as the inputs.

_COLUMNS = ", ".join(SEGMENT_COLUMNS)
_STITCHED = JOURNEY_ROWS_CTE.replace("FROM pnr_segments", f"FROM (SELECT {_COLUMNS} FROM pnr_segments UNION ALL SELECT {_COLUMNS} FROM segment_changes WHERE change_type = 'I')")
BOOKING_CHANGE_LEAD_SQL = f"""
WITH {_STITCHED.strip()},
m AS (SELECT PNRHash, SEG_SEQ_NBR, any_value(o) AS o FROM (
        SELECT DISTINCT PNRHash, SEG_SEQ_NBR, {{'o': journey_origin, 'd': journey_destination}} AS o FROM journeys) GROUP BY 1, 2 HAVING count(*) = 1),
b AS (SELECT PNRHash, SEG_SEQ_NBR, any_value(f) AS f FROM (SELECT DISTINCT PNRHash, SEG_SEQ_NBR, {{'f': fl_dt}} AS f FROM pnr_segments) GROUP BY 1, 2 HAVING count(*) = 1),
c AS (SELECT * FROM segment_changes QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
p AS (SELECT change_id, row_number() OVER w AS k, lag(fl_dt) OVER w AS before
      FROM c WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL WINDOW w AS (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY changed_at, change_id)),
dated AS (SELECT c.change_type, m.o.o AS journey_origin, m.o.d AS journey_destination, CAST(c.changed_at AS DATE) AS day,
                 CASE WHEN c.change_type <> 'D' THEN c.fl_dt WHEN p.k > 1 THEN p.before ELSE b.f.f END AS f
          FROM c LEFT JOIN p USING (change_id) LEFT JOIN m ON c.PNRHash = m.PNRHash AND c.SEG_SEQ_NBR = m.SEG_SEQ_NBR
          LEFT JOIN b ON c.PNRHash = b.PNRHash AND c.SEG_SEQ_NBR = b.SEG_SEQ_NBR),
l AS (SELECT *, CAST({duckdb_sql.iso_date('f')} - day AS INTEGER) AS lead_days FROM dated),
g AS (SELECT change_type, journey_origin, journey_destination, count(*) AS changes, count(*) FILTER (WHERE lead_days < 0) AS after_departure,
             list_sort(coalesce(list(lead_days) FILTER (WHERE lead_days IS NOT NULL), [])) AS x
      FROM l GROUP BY 1, 2, 3)
SELECT change_type, journey_origin, journey_destination, changes, after_departure, x[1] AS min_lead_days, x[(len(x) + 19) // 20] AS p05_lead_days, x[(len(x) + 1) // 2] AS median_lead_days
FROM g
"""
