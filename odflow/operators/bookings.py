"""Booking distance totals, allowances and the break rule.

Totals are plain ``groupBy`` aggregates, so Spark sums partially on the map
side and a booking with very many segments costs one partial row per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.operators.routes import match_routes
from odflow.operators.skew import broadcast_if_small

CIRCUIT_FACTOR = Decimal("1.6")
CIRCUIT_RULE = "Circuit rule"
DEFAULT_RULE = "Default rule"

LEG_COLUMNS = ["PNRHash", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "OPT_ALN_CD"]
WEIGHT_COLUMNS = ["ID", "airport_origin_code", "airport_destination_code", "distance_in_km", "weight"]


def allowance(min_km: Column, factor: Decimal = CIRCUIT_FACTOR) -> Column:
    """``factor`` times the shortest published leg, exactly, as decimal(13,1)."""
    return (F.lit(factor) * min_km).cast("decimal(13,1)")


def break_reason(total: Column, allowed: Column) -> Column:
    """'Circuit rule' when the total is strictly below the allowance, else 'Default rule'."""
    return F.when(total < allowed, F.lit(CIRCUIT_RULE)).otherwise(F.lit(DEFAULT_RULE))


def weighted_legs(segments: DataFrame, weights: DataFrame, bound_by: DataFrame | None = None) -> DataFrame:
    """Segments joined to the weighted route rows of their exact pair."""
    return match_routes(segments.select(*LEG_COLUMNS), weights.select(*WEIGHT_COLUMNS), bound_by=bound_by)


def partial_totals(legs: DataFrame) -> DataFrame:
    """(PNRHash, km, shortest): what these legs add to their bookings' totals; sums and minima of several parts combine."""
    known = legs.where("PNRHash is not null").groupBy("PNRHash")
    return known.agg(F.sum("weight").alias("km"), F.min("distance_in_km").alias("shortest"))


def booking_totals(legs: DataFrame, factor: Decimal = CIRCUIT_FACTOR, keep_null_booking: bool = False) -> DataFrame:
    """Per booking: summed leg weight, allowance and break rule.

    Columns: PNRHash, direct_displacement, allowed_displacement, break_reason.
    NULL bookings are dropped unless ``keep_null_booking`` (they then form one
    group, as a SQL GROUP BY does).
    """
    src = legs if keep_null_booking else legs.filter(F.col("PNRHash").isNotNull())
    agg = src.groupBy("PNRHash").agg(
        F.sum("weight").cast("long").alias("direct_displacement"),
        allowance(F.min("distance_in_km"), factor).alias("allowed_displacement"),
    )
    return agg.withColumn(
        "break_reason", break_reason(F.col("direct_displacement"), F.col("allowed_displacement"))
    )


def booking_distance_totals(segments: DataFrame, weights: DataFrame, factor: Decimal = CIRCUIT_FACTOR) -> DataFrame:
    totals = booking_totals(weighted_legs(segments, weights), factor, keep_null_booking=True)
    return totals.select(
        F.col("PNRHash").alias("id"), "direct_displacement", "allowed_displacement", "break_reason"
    )


def pair_counts(segments: DataFrame) -> DataFrame:
    """Segment rows per exact (origin, destination), NULL codes left out."""
    return (
        segments.filter(F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull())
        .groupBy("ORIG_AP_CD", "DESTN_AP_CD")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def route_total_distance(segments: DataFrame, weights: DataFrame, bound_by: DataFrame | None = None) -> DataFrame:
    """Per route row with legs: number of legs times the row's weight.

    Segments are first counted per airport pair, so only one row per pair
    meets the route master, however many bookings fly it. ``bound_by`` is a table
    with at least as many rows as ``weights``, to check its size without computing it.
    """
    counts = pair_counts(segments)
    w = broadcast_if_small(weights.select(*WEIGHT_COLUMNS), bound_by=bound_by)
    j = counts.join(
        w,
        (counts["ORIG_AP_CD"] == w["airport_origin_code"])
        & (counts["DESTN_AP_CD"] == w["airport_destination_code"]),
    )
    return j.groupBy("ID").agg(
        F.sum(F.col("n") * F.col("weight")).cast("long").alias("total_journey_distance")
    )


def top_routes_by_flown_distance(route_totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` route rows with the largest totals, ties by the smaller ID, ranked 1..k.

    ``limit`` after ``orderBy`` is a per-partition top-k merged on one task;
    the ranking window then sees at most ``k`` rows.
    """
    order = [F.col("total_journey_distance").desc(), F.col("ID").asc()]
    top = route_totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ID", "total_journey_distance"
    )


def online_booking_distance(segments: DataFrame, weights: DataFrame, host: str) -> DataFrame:
    """Per booking: total weight, weight flown by the host carrier, and its share."""
    legs = weighted_legs(segments, weights).filter(F.col("PNRHash").isNotNull())
    is_host = F.col("OPT_ALN_CD") == host
    agg = legs.groupBy("PNRHash").agg(
        F.sum("weight").cast("long").alias("total_km"),
        F.sum(F.when(is_host, F.col("weight"))).cast("long").alias("host_km"),
        F.count(F.when(is_host, 1)).alias("host_legs"),
    )
    return agg.withColumn(
        "host_share",
        F.when(F.col("total_km") != 0, F.col("host_km").cast("double") / F.col("total_km")),
    )


def booking_distance_histogram(totals: DataFrame, width: int = 1000) -> DataFrame:
    """Booking totals in buckets of ``width`` km with the circuit-rule count."""
    t = totals.filter(F.col("id").isNotNull() & F.col("direct_displacement").isNotNull())
    bucket = (F.floor(F.col("direct_displacement") / F.lit(width)) * F.lit(width)).cast("long")
    return t.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("break_reason") == CIRCUIT_RULE, 1)).alias("circuit"),
    )


def approx_booking_distance_quantiles(totals: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of booking totals in one pass (Greenwald-Khanna sketch)."""
    t = totals.filter(F.col("id").isNotNull() & F.col("direct_displacement").isNotNull())
    q = list(quantiles)
    row = t.agg(F.percentile_approx("direct_displacement", q, accuracy).alias("v"))
    return row.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(x) for x in q]), F.col("i") + 1).cast("double").alias("quantile"),
        F.col("value").cast("long").alias("value"),
    )


# DuckDB SQL stating each query's result over tables named as the inputs.

_WEIGHTED_LEGS_CTE = f"""{duckdb_sql.RESOLVED_ROUTES_CTE.strip()},
legs AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD,
         w.ID, w.airport_origin_code, w.airport_destination_code, w.distance_in_km, w.weight
  FROM pnr_segments s JOIN resolved w
    ON s.ORIG_AP_CD = w.airport_origin_code AND s.DESTN_AP_CD = w.airport_destination_code
)"""

ROUTE_TOTAL_DISTANCE_SQL = f"""
WITH {_WEIGHTED_LEGS_CTE}
SELECT ID, CAST(sum(weight) AS BIGINT) AS total_journey_distance FROM legs GROUP BY ID
"""

BOOKING_DISTANCE_TOTALS_SQL = f"""
WITH {_WEIGHTED_LEGS_CTE},
t AS (SELECT PNRHash AS id, CAST(sum(weight) AS BIGINT) AS direct_displacement,
             CAST(1.6 * min(distance_in_km) AS DECIMAL(13, 1)) AS allowed_displacement
      FROM legs GROUP BY PNRHash)
SELECT *, CASE WHEN direct_displacement < allowed_displacement THEN 'Circuit rule' ELSE 'Default rule' END AS break_reason
FROM t
"""

BOOKING_DISTANCE_HISTOGRAM_SQL = f"""
WITH t AS ({BOOKING_DISTANCE_TOTALS_SQL})
SELECT CAST(floor(direct_displacement / 1000.0) * 1000 AS BIGINT) AS bucket, count(*) AS bookings,
       count(*) FILTER (WHERE break_reason = 'Circuit rule') AS circuit
FROM t WHERE id IS NOT NULL AND direct_displacement IS NOT NULL GROUP BY 1
"""

ONLINE_BOOKING_DISTANCE_SQL = f"""
WITH {_WEIGHTED_LEGS_CTE},
t AS (SELECT PNRHash, CAST(sum(weight) AS BIGINT) AS total_km,
             CAST(sum(weight) FILTER (WHERE OPT_ALN_CD = 'EY') AS BIGINT) AS host_km,
             count(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS host_legs
      FROM legs WHERE PNRHash IS NOT NULL GROUP BY PNRHash)
SELECT *, CASE WHEN total_km <> 0 THEN CAST(host_km AS DOUBLE) / total_km END AS host_share FROM t
"""

TOP_ROUTES_BY_FLOWN_DISTANCE_SQL = f"""
WITH t AS ({ROUTE_TOTAL_DISTANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_journey_distance DESC, ID ASC) AS INTEGER) AS rank, ID, total_journey_distance
FROM t ORDER BY total_journey_distance DESC, ID ASC LIMIT 20
"""
