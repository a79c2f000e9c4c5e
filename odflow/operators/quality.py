"""Validation and standardisation of raw booking segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import SEQUENCE_NUMBER, any_date, blank, clean_code, is_airport_code, iso_date, strip_space
from odflow.operators.skew import HotKeys, add_salt, spread
from odflow.schemas import SEGMENT_COLUMNS


def segment_reason(df: DataFrame):
    """The first rule a raw segment fails, or NULL for a usable row."""
    seq_ok = F.coalesce(F.col("SEG_SEQ_NBR").rlike(r"^[0-9]+\z"), F.lit(False)) & (
        F.regexp_replace(F.col("SEG_SEQ_NBR"), "^0+", "") != ""
    )
    return (
        F.when(blank(F.col("PNRHash")), "no_booking")
        .when(~is_airport_code(F.col("ORIG_AP_CD")) | ~is_airport_code(F.col("DESTN_AP_CD")), "bad_airport")
        .when(~seq_ok, "bad_sequence")
        .when(iso_date("fl_dt").isNull(), "bad_date")
    )


def split_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with ``reason``)."""
    tagged = segments.withColumn("reason", segment_reason(segments))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return valid, bad


def quarantine_segments(segments: DataFrame) -> DataFrame:
    return split_segments(segments)[1]


def standard_segments(segments: DataFrame) -> DataFrame:
    """Typed, trimmed, upper-cased segments, copies included."""
    flt = F.regexp_extract(strip_space("OPT_ALN_FLT_NBR"), r"^([0-9]*)", 1)
    seq = strip_space("SEG_SEQ_NBR")
    return segments.select(
        clean_code("PNRHash").alias("PNRHash"),
        F.when(seq.rlike(SEQUENCE_NUMBER), seq.cast("int")).alias("seq"),
        clean_code("ORIG_AP_CD").alias("ORIG_AP_CD"),
        clean_code("DESTN_AP_CD").alias("DESTN_AP_CD"),
        clean_code("OPT_ALN_CD").alias("OPT_ALN_CD"),
        F.when((F.length(flt) >= 1) & (F.length(flt) <= 9), flt.cast("int")).alias("flight_number"),
        clean_code("MKT_ALN_CD").alias("MKT_ALN_CD"),
        any_date("fl_dt").alias("flight_date"),
    )


def clean_segments(segments: DataFrame, spread_out: HotKeys | None = None) -> DataFrame:
    """Typed, trimmed, upper-cased segments, each distinct cleaned row once.

    With ``spread_out`` the rows also have a ``_salt``, and those of equal PNRHash and salt
    are together. Only the bookings named there have more than one salt.
    """
    rows = standard_segments(segments)
    if spread_out is None:
        return rows.distinct()
    keys = ["PNRHash", "_salt"] if spread_out else ["PNRHash"]
    return spread(add_salt(rows, spread_out), spread_out.total, *keys).distinct()


def segment_duplicates(segments: DataFrame) -> DataFrame:
    """Groups of identical segment rows (NULL equal to NULL) with more than one copy."""
    rows = segments.select(*SEGMENT_COLUMNS)
    return (
        spread(rows, segments.count(), *SEGMENT_COLUMNS)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def booking_sequence_issues(segments: DataFrame) -> DataFrame:
    """Bookings whose segment numbers are missing, malformed, repeated or gapped.

    Two aggregation levels (booking and number, then booking) replace any
    per-booking list, so a booking with millions of rows stays cheap.
    """
    s = segments.filter(F.col("PNRHash").isNotNull()).withColumn(
        "_n", F.when(F.col("SEG_SEQ_NBR").rlike(SEQUENCE_NUMBER), F.col("SEG_SEQ_NBR").cast("int"))
    )
    per_number = s.groupBy("PNRHash", "_n").agg(F.count(F.lit(1)).alias("_c"))
    agg = per_number.groupBy("PNRHash").agg(
        F.sum("_c").cast("long").alias("segments"),
        F.coalesce(F.sum(F.when(F.col("_n").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("bad_numbers"),
        F.count("_n").alias("distinct_numbers"),
        F.max("_n").alias("max_number"),
        F.coalesce(F.bool_or(F.col("_n").isNotNull() & (F.col("_c") > 1)), F.lit(False)).alias("has_repeat"),
        F.count(F.when(F.col("_n") >= 1, 1)).alias("_in_range"),
    )
    agg = agg.withColumn(
        "has_gap", F.coalesce(F.col("max_number") > F.col("_in_range"), F.lit(False))
    ).drop("_in_range")
    return agg.filter((F.col("bad_numbers") > 0) | F.col("has_repeat") | F.col("has_gap"))


# DuckDB SQL stating each query's result over tables named as the inputs.

_AIRPORT_OK = "coalesce(regexp_full_match({c}, '[A-Z]{{3}}'), false)"

QUARANTINE_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN PNRHash IS NULL OR regexp_full_match(PNRHash, '\\s*') THEN 'no_booking'
    WHEN NOT {_AIRPORT_OK.format(c='ORIG_AP_CD')} OR NOT {_AIRPORT_OK.format(c='DESTN_AP_CD')} THEN 'bad_airport'
    WHEN SEG_SEQ_NBR IS NULL OR NOT regexp_full_match(SEG_SEQ_NBR, '[0-9]+') OR regexp_full_match(SEG_SEQ_NBR, '0+') THEN 'bad_sequence'
    WHEN {duckdb_sql.iso_date('fl_dt')} IS NULL THEN 'bad_date'
  END AS reason FROM pnr_segments) WHERE reason IS NOT NULL
"""

_CLEAN = "CASE WHEN upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = '' THEN NULL ELSE upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) END"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CLEAN_SEGMENTS_SQL = f"""
SELECT DISTINCT
  {_CLEAN.format(c='PNRHash')} AS PNRHash,
  CASE WHEN regexp_full_match({_TRIM.format(c='SEG_SEQ_NBR')}, '[0-9]{{1,9}}') THEN CAST({_TRIM.format(c='SEG_SEQ_NBR')} AS INTEGER) END AS seq,
  {_CLEAN.format(c='ORIG_AP_CD')} AS ORIG_AP_CD,
  {_CLEAN.format(c='DESTN_AP_CD')} AS DESTN_AP_CD,
  {_CLEAN.format(c='OPT_ALN_CD')} AS OPT_ALN_CD,
  CASE WHEN length(regexp_extract({_TRIM.format(c='OPT_ALN_FLT_NBR')}, '^[0-9]*')) BETWEEN 1 AND 9
       THEN CAST(regexp_extract({_TRIM.format(c='OPT_ALN_FLT_NBR')}, '^[0-9]*') AS INTEGER) END AS flight_number,
  {_CLEAN.format(c='MKT_ALN_CD')} AS MKT_ALN_CD,
  coalesce({duckdb_sql.iso_date('fl_dt')},
           CASE WHEN regexp_full_match(fl_dt, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime(fl_dt, '%d/%m/%Y') AS DATE) END,
           CASE WHEN regexp_full_match(fl_dt, '[0-9]{{8}}') THEN TRY_CAST(try_strptime(fl_dt, '%Y%m%d') AS DATE) END) AS flight_date
FROM pnr_segments
"""

SEGMENT_DUPLICATES_SQL = """
SELECT PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, OPT_ALN_FLT_NBR, MKT_ALN_CD, fl_dt, count(*) AS copies
FROM pnr_segments GROUP BY ALL HAVING count(*) > 1
"""

BOOKING_SEQUENCE_ISSUES_SQL = """
WITH s AS (SELECT PNRHash, CASE WHEN regexp_full_match(SEG_SEQ_NBR, '[0-9]{1,9}') THEN CAST(SEG_SEQ_NBR AS INTEGER) END AS n
           FROM pnr_segments WHERE PNRHash IS NOT NULL),
c AS (SELECT PNRHash, n, count(*) AS c FROM s GROUP BY PNRHash, n),
b AS (SELECT PNRHash, CAST(sum(c) AS BIGINT) AS segments,
             CAST(coalesce(sum(c) FILTER (WHERE n IS NULL), 0) AS BIGINT) AS bad_numbers,
             count(n) AS distinct_numbers, max(n) AS max_number,
             coalesce(bool_or(n IS NOT NULL AND c > 1), false) AS has_repeat,
             coalesce(max(n) > count(n) FILTER (WHERE n >= 1), false) AS has_gap
      FROM c GROUP BY PNRHash)
SELECT * FROM b WHERE bad_numbers > 0 OR has_repeat OR has_gap
"""
