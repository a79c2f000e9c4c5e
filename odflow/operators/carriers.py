"""Bookings that carriers have in common, from small saved summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date

# A summary keeps up to 2^18 hashed bookings. It is exact below that. Above, what two
# carriers share is off by about a tenth of a percent of their bookings.
SUMMARY_BITS = 18


def carrier_month_summaries(segments: DataFrame) -> DataFrame:
    """(month, carrier, bookings): the distinct bookings of each carrier and month, as a sketch of bounded size."""
    rows = segments.select(F.trunc(iso_date("fl_dt"), "month").alias("month"), F.col("OPT_ALN_CD").alias("carrier"), "PNRHash")
    rows = rows.where("month is not null and carrier is not null and PNRHash is not null")
    return rows.groupBy("month", "carrier").agg(F.theta_sketch_agg("PNRHash", SUMMARY_BITS).alias("bookings"))


def carrier_shared_bookings(summaries: DataFrame, period: str = "quarter") -> DataFrame:
    """Per period and two carriers with bookings in it: how many bookings belong to both.

    period is a unit that ``trunc`` knows, of a month or more. Only the saved summaries
    are read. Pairs without common bookings are listed too.
    """
    merged = summaries.groupBy(F.trunc("month", period).alias(period), "carrier").agg(F.theta_union_agg("bookings", SUMMARY_BITS).alias("bookings")).checkpoint()
    a, b = merged.toDF(period, "carrier_a", "_a"), merged.toDF(period, "carrier_b", "_b")
    pairs = a.drop("_a").join(b.drop("_b"), period).where("carrier_a < carrier_b")
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    return pairs.join(a, [period, "carrier_a"]).join(b, [period, "carrier_b"]).select(period, "carrier_a", "carrier_b", shared.alias("shared_bookings"))


# DuckDB SQL stating the exact result over tables named as the inputs.

CARRIER_SHARED_BOOKINGS_SQL = f"""
WITH b AS (SELECT DISTINCT CAST(date_trunc('quarter', {duckdb_sql.iso_date('fl_dt')}) AS DATE) AS quarter, OPT_ALN_CD AS c, PNRHash AS p FROM pnr_segments
           WHERE {duckdb_sql.iso_date('fl_dt')} IS NOT NULL AND OPT_ALN_CD IS NOT NULL AND PNRHash IS NOT NULL),
pairs AS (SELECT x.quarter, x.c AS a, y.c AS b FROM (SELECT DISTINCT quarter, c FROM b) x JOIN (SELECT DISTINCT quarter, c FROM b) y ON x.quarter = y.quarter AND x.c < y.c),
shared AS (SELECT x.quarter, x.c AS a, y.c AS b, count(*) AS n FROM b x JOIN b y ON x.quarter = y.quarter AND x.p = y.p AND x.c < y.c GROUP BY 1, 2, 3)
SELECT quarter, a AS carrier_a, b AS carrier_b, coalesce(n, 0) AS shared_bookings FROM pairs LEFT JOIN shared USING (quarter, a, b)
"""
