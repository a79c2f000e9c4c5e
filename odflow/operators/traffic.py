"""Traffic reports over booked segments.

Each report aggregates segments first (Spark combines partially on the map
side), so skewed keys cost one partial row per task and later steps see one
row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date
from odflow.operators.skew import broadcast_if_small
from odflow.settings import HOST_CARRIER

PAIR = ["ORIG_AP_CD", "DESTN_AP_CD"]


def _with_pair(segments: DataFrame) -> DataFrame:
    return segments.filter(F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull())


def carrier_route_share(segments: DataFrame) -> DataFrame:
    """Each operating carrier's share of the segments of every directed pair."""
    per = _with_pair(segments).groupBy(*PAIR, "OPT_ALN_CD").agg(F.count(F.lit(1)).alias("segments"))
    total = F.sum("segments").over(Window.partitionBy(*PAIR))
    return per.withColumn("share", F.col("segments").cast("double") / total)


def codeshare_pairs(segments: DataFrame) -> DataFrame:
    """Segments sold by one carrier and operated by another, per carrier pair."""
    cs = segments.filter(
        F.col("MKT_ALN_CD").isNotNull()
        & F.col("OPT_ALN_CD").isNotNull()
        & (F.col("MKT_ALN_CD") != F.col("OPT_ALN_CD"))
    )
    return cs.groupBy("MKT_ALN_CD", "OPT_ALN_CD").agg(
        F.count(F.lit(1)).alias("segments"), F.count_distinct("PNRHash").alias("bookings")
    )


def daily_route_traffic(segments: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Segments, bookings and host segments per flight date and directed pair."""
    dated = _with_pair(segments).withColumn("flight_date", iso_date("fl_dt")).filter(
        F.col("flight_date").isNotNull()
    )
    return dated.groupBy("flight_date", *PAIR).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct("PNRHash").alias("bookings"),
        F.count(F.when(F.col("OPT_ALN_CD") == host, 1)).alias("host_segments"),
    )


def monthly_host_share(segments: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """The host carrier's share of operated segments per flight month."""
    dated = segments.withColumn("_d", iso_date("fl_dt")).filter(F.col("_d").isNotNull())
    agg = dated.groupBy(F.trunc("_d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("segments"),
        F.count(F.when(F.col("OPT_ALN_CD") == host, 1)).alias("host_segments"),
    )
    return agg.withColumn("host_share", F.col("host_segments").cast("double") / F.col("segments"))


def top_destinations_per_origin(segments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest destinations of every origin; ties by destination code."""
    per = _with_pair(segments).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("segments"))
    w = Window.partitionBy("ORIG_AP_CD").orderBy(F.col("segments").desc(), F.col("DESTN_AP_CD").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("ORIG_AP_CD", "rank", "DESTN_AP_CD", "segments")


def approx_top_route_pairs(segments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest directed pairs.

    Counts per pair are combined map-side, so only one partial count per pair
    and task is shuffled; the top-k is taken per partition and merged, with
    no global sort. The counts are exact, well within the allowed error.
    """
    per = _with_pair(segments).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("segments"))
    return per.orderBy(F.col("segments").desc(), *PAIR).limit(k)


def approx_distinct_bookings_per_route(segments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct bookings per directed pair."""
    s = _with_pair(segments).filter(F.col("PNRHash").isNotNull())
    return s.groupBy(*PAIR).agg(F.approx_count_distinct("PNRHash", rsd).alias("bookings"))


def approx_daily_distinct_bookings(segments: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct bookings per flight date."""
    s = segments.filter(F.col("PNRHash").isNotNull()).withColumn("flight_date", iso_date("fl_dt"))
    s = s.filter(F.col("flight_date").isNotNull())
    return s.groupBy("flight_date").agg(F.approx_count_distinct("PNRHash", rsd).alias("bookings"))


def booking_profile(segments: DataFrame, routes: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """One profile row per booking."""
    pairs = broadcast_if_small(
        routes.select(
            F.col("airport_origin_code").alias("_o"), F.col("airport_destination_code").alias("_d")
        ).distinct().withColumn("_routed", F.lit(1))
    )
    s = segments.filter(F.col("PNRHash").isNotNull())
    s = s.join(pairs, (s["ORIG_AP_CD"] == pairs["_o"]) & (s["DESTN_AP_CD"] == pairs["_d"]), "left")
    s = s.withColumn("_date", iso_date("fl_dt"))
    return s.groupBy("PNRHash").agg(
        F.count(F.lit(1)).alias("segments"),
        F.count_distinct("OPT_ALN_CD").alias("carriers"),
        F.count(F.when(F.col("OPT_ALN_CD") == host, 1)).alias("host_segments"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        F.count("_routed").alias("routed_segments"),
    )


# DuckDB SQL stating each query's result over tables named as the inputs.

_ISO = duckdb_sql.iso_date("fl_dt")

CARRIER_ROUTE_SHARE_SQL = """
SELECT ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, count(*) AS segments,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY ORIG_AP_CD, DESTN_AP_CD) AS share
FROM pnr_segments WHERE ORIG_AP_CD IS NOT NULL AND DESTN_AP_CD IS NOT NULL
GROUP BY ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD
"""

CODESHARE_PAIRS_SQL = """
SELECT MKT_ALN_CD, OPT_ALN_CD, count(*) AS segments, count(DISTINCT PNRHash) AS bookings
FROM pnr_segments WHERE MKT_ALN_CD IS NOT NULL AND OPT_ALN_CD IS NOT NULL AND MKT_ALN_CD <> OPT_ALN_CD
GROUP BY MKT_ALN_CD, OPT_ALN_CD
"""

DAILY_ROUTE_TRAFFIC_SQL = f"""
SELECT {_ISO} AS flight_date, ORIG_AP_CD, DESTN_AP_CD, count(*) AS segments,
       count(DISTINCT PNRHash) AS bookings, count(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS host_segments
FROM pnr_segments WHERE ORIG_AP_CD IS NOT NULL AND DESTN_AP_CD IS NOT NULL AND {_ISO} IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_HOST_SHARE_SQL = f"""
SELECT CAST(date_trunc('month', {_ISO}) AS DATE) AS month, count(*) AS segments,
       count(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS host_segments,
       CAST(count(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS DOUBLE) / count(*) AS host_share
FROM pnr_segments WHERE {_ISO} IS NOT NULL GROUP BY 1
"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = """
SELECT ORIG_AP_CD, CAST(rank AS INTEGER) AS rank, DESTN_AP_CD, segments FROM (
  SELECT ORIG_AP_CD, DESTN_AP_CD, count(*) AS segments,
         row_number() OVER (PARTITION BY ORIG_AP_CD ORDER BY count(*) DESC, DESTN_AP_CD ASC) AS rank
  FROM pnr_segments WHERE ORIG_AP_CD IS NOT NULL AND DESTN_AP_CD IS NOT NULL
  GROUP BY ORIG_AP_CD, DESTN_AP_CD) WHERE rank <= 5
"""

BOOKING_PROFILE_SQL = f"""
SELECT PNRHash, count(*) AS segments, count(DISTINCT OPT_ALN_CD) AS carriers,
       count(*) FILTER (WHERE OPT_ALN_CD = 'EY') AS host_segments,
       min({_ISO}) AS first_date, max({_ISO}) AS last_date,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM route_distances r WHERE r.airport_origin_code = s.ORIG_AP_CD
                                     AND r.airport_destination_code = s.DESTN_AP_CD)) AS routed_segments
FROM pnr_segments s WHERE PNRHash IS NOT NULL GROUP BY PNRHash
"""
