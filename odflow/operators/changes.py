"""The segment change feed: deduplication, upserts, history and activity.

Change messages may be redelivered (same ``change_id``) and arrive late.
Every operator here first keeps each ``change_id`` once and orders a key's
changes by event time, then id, so the result does not depend on arrival
order. The deciding change per key is an aggregate (``max_by``), combined
map-side, so a key that changes very often is still cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.text import blank
from odflow.operators import sequences
from odflow.operators.skew import HotKeys, find_hot_keys, salted_join
from odflow.schemas import SEGMENT_COLUMNS

KEY = ["PNRHash", "SEG_SEQ_NBR"]
CHANGE_COLUMNS = ["change_id", "change_type", "changed_at", "received_at"] + SEGMENT_COLUMNS
FUTURE_TOLERANCE = "INTERVAL 5 MINUTES"
LATE_AFTER_SECONDS = 3600


def dedup_changes(changes: DataFrame) -> DataFrame:
    """Each ``change_id`` once; its copies are identical."""
    return changes.dropDuplicates(["change_id"])


def keyed_changes(changes: DataFrame) -> DataFrame:
    return dedup_changes(changes).filter(F.col("PNRHash").isNotNull() & F.col("SEG_SEQ_NBR").isNotNull())


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per segment key, the change with the latest ``changed_at``, then largest id."""
    latest = F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("changed_at", "change_id"))
    # redelivered copies are identical rows, so they cannot change which
    # change is latest: no separate deduplication shuffle is needed here
    keyed = changes.filter(F.col("PNRHash").isNotNull() & F.col("SEG_SEQ_NBR").isNotNull())
    picked = keyed.groupBy(*KEY).agg(latest.alias("c"))
    return picked.select(*[F.col(c if c in KEY else f"c.{c}").alias(c) for c in CHANGE_COLUMNS])


def merge_changes(segments: DataFrame, deciding: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Segments with the deciding changes applied by key.

    Rows of a changed key are replaced by one row of its deciding insert or
    update, or removed by a delete. The anti join is salted on hot keys, so
    a placeholder booking's many rows do not land in one task.
    """
    keys = deciding.select(*KEY)
    if hot is None:
        hot = HotKeys(tuple(KEY), ())
    kept = salted_join(segments.select(*SEGMENT_COLUMNS), keys, KEY, "left_anti", hot)
    upserts = deciding.filter(F.col("change_type").isin("I", "U")).select(*SEGMENT_COLUMNS)
    return kept.unionByName(upserts)


def segment_snapshot_merge(segments: DataFrame, changes: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    if hot is None:
        hot = find_hot_keys(segments, KEY)
    return merge_changes(segments, deciding_changes(changes), hot)


def segment_history(changes: DataFrame) -> DataFrame:
    """Each change of a key with the period it was current.

    The key's next change is found with the range-partitioned scan, so a key
    changed millions of times is still split across tasks.
    """
    keyed = keyed_changes(changes).withColumn("_key", F.concat_ws("\u0000", *KEY))
    ranked = sequences.range_buckets(keyed, "_key", ["changed_at", "change_id"])
    nxt = sequences.with_next(ranked, "_key", ["changed_at"])
    return nxt.select(
        "change_id",
        "change_type",
        *SEGMENT_COLUMNS,
        F.col("changed_at").alias("valid_from"),
        F.col("next_changed_at").alias("valid_to"),
        (F.col("_last") & (F.col("change_type") != "D")).alias("is_current"),
    )


def change_feed_conflicts(segments: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that contradict the state of their segment just before them.

    An insert conflicts if the segment exists, an update or delete if it does not.
    A key's first change meets the stored segments, later ones the change before.
    """
    known = keyed_changes(changes).where(F.col("change_type").isin("I", "U", "D")).withColumn("_key", F.concat_ws("\u0000", *KEY))
    previous = sequences.with_previous(sequences.range_buckets(known, "_key", ["changed_at", "change_id"]), "_key", ["change_type"])
    stored = segments.where(F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull()).select(*KEY).distinct().withColumn("_stored", F.lit(True))
    exists = F.when(F.col("_first"), F.coalesce("_stored", F.lit(False))).otherwise(F.col("prev_change_type") != "D")
    conflict = F.when((F.col("change_type") == "I") & exists, "already exists").when((F.col("change_type") != "I") & ~exists, "does not exist")
    found = previous.join(stored, KEY, "left").withColumn("conflict", conflict).where("conflict is not null")
    return found.select("change_id", "change_type", *KEY, "changed_at", "conflict")


def booking_change_activity(changes: DataFrame) -> DataFrame:
    """Per booking: number of changes by type, and the latest one."""
    d = dedup_changes(changes)
    return d.groupBy("PNRHash").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("change_type") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("change_type") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("change_type") == "D", 1)).alias("deletes"),
        F.max("changed_at").alias("last_changed_at"),
        F.max_by("change_type", F.struct("changed_at", "change_id")).alias("last_change_type"),
    )


def utc_day(column: str):
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def late_changes_report(changes: DataFrame) -> DataFrame:
    """Per arrival day: changes, late changes and the worst lateness in seconds."""
    d = dedup_changes(changes)
    micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    d = d.withColumn("_lateness_us", micros)
    return d.groupBy(utc_day("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_lateness_us") > LATE_AFTER_SECONDS * 1_000_000, 1)).alias("late_changes"),
        F.max("_lateness_us").alias("_max_us"),
    ).select(
        "received_day",
        "changes",
        "late_changes",
        # whole seconds toward zero
        (F.signum("_max_us") * F.floor(F.abs("_max_us") / F.lit(1_000_000))).cast("long").alias("max_lateness_seconds"),
    )


def change_reason(df: DataFrame):
    """The first rule a change message fails, or NULL for a well-formed one."""
    upsert = F.col("change_type").isin("I", "U")
    return (
        F.when(~F.coalesce(F.col("change_type").isin("I", "U", "D"), F.lit(False)), "bad_type")
        .when(blank(F.col("PNRHash")) | blank(F.col("SEG_SEQ_NBR")), "no_key")
        .when(upsert & (F.col("ORIG_AP_CD").isNull() | F.col("DESTN_AP_CD").isNull()), "no_image")
        .when(F.col("changed_at") > F.col("received_at") + F.expr(FUTURE_TOLERANCE), "future_event")
    )


def quarantine_changes(changes: DataFrame) -> DataFrame:
    tagged = changes.withColumn("reason", change_reason(changes))
    return tagged.filter(F.col("reason").isNotNull())


def changes_per_hour(changes: DataFrame) -> DataFrame:
    """Distinct changes per event-time hour and change type (batch form)."""
    d = dedup_changes(changes)
    w = F.window("changed_at", "1 hour")
    return d.groupBy(w.alias("w"), "change_type").agg(F.count(F.lit(1)).alias("changes")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "change_type", "changes"
    )


# DuckDB SQL stating each query's result over tables named as the inputs.
# Timestamps are given as UTC wall-clock values.

_UTC = "timezone('UTC', {c})"
_CHANGES_UTC = (
    "SELECT change_id, change_type, "
    + _UTC.format(c="changed_at") + " AS changed_at, "
    + _UTC.format(c="received_at") + " AS received_at, "
    "PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, OPT_ALN_FLT_NBR, MKT_ALN_CD, fl_dt "
    "FROM segment_changes"
)
_DEDUP = f"SELECT * FROM ({_CHANGES_UTC}) QUALIFY row_number() OVER (PARTITION BY change_id) = 1"
_KEYED = f"SELECT * FROM ({_DEDUP}) WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL"

SEGMENT_CHANGES_DEDUP_SQL = _DEDUP

SEGMENT_SNAPSHOT_MERGE_SQL = f"""
WITH k AS ({_KEYED}),
d AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT s.* FROM pnr_segments s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.PNRHash = s.PNRHash AND d.SEG_SEQ_NBR = s.SEG_SEQ_NBR)
UNION ALL
SELECT PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, OPT_ALN_FLT_NBR, MKT_ALN_CD, fl_dt
FROM d WHERE change_type IN ('I', 'U')
"""

SEGMENT_HISTORY_SQL = f"""
WITH k AS ({_KEYED})
SELECT change_id, change_type, PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, OPT_ALN_FLT_NBR, MKT_ALN_CD, fl_dt,
       changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY changed_at, change_id) AS valid_to,
       (lead(changed_at) OVER (PARTITION BY PNRHash, SEG_SEQ_NBR ORDER BY changed_at, change_id) IS NULL
        AND change_type <> 'D') AS is_current
FROM k
"""

BOOKING_CHANGE_ACTIVITY_SQL = f"""
WITH d AS ({_DEDUP})
SELECT PNRHash, count(*) AS changes,
       count(*) FILTER (WHERE change_type = 'I') AS inserts,
       count(*) FILTER (WHERE change_type = 'U') AS updates,
       count(*) FILTER (WHERE change_type = 'D') AS deletes,
       max(changed_at) AS last_changed_at,
       arg_max_null(change_type, (changed_at, change_id)) AS last_change_type
FROM d GROUP BY PNRHash
"""

LATE_CHANGES_REPORT_SQL = f"""
WITH d AS ({_DEDUP}),
l AS (SELECT *, epoch_us(received_at) - epoch_us(changed_at) AS us FROM d)
SELECT CAST(received_at AS DATE) AS received_day, count(*) AS changes,
       count(*) FILTER (WHERE us > 3600000000) AS late_changes,
       CAST(trunc(max(us) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY 1
"""

QUARANTINE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN change_type IS NULL OR change_type NOT IN ('I', 'U', 'D') THEN 'bad_type'
    WHEN PNRHash IS NULL OR regexp_full_match(PNRHash, '\\s*') OR SEG_SEQ_NBR IS NULL
         OR regexp_full_match(SEG_SEQ_NBR, '\\s*') THEN 'no_key'
    WHEN change_type IN ('I', 'U') AND (ORIG_AP_CD IS NULL OR DESTN_AP_CD IS NULL) THEN 'no_image'
    WHEN changed_at > received_at + INTERVAL 5 MINUTE THEN 'future_event'
  END AS reason FROM ({_CHANGES_UTC})) WHERE reason IS NOT NULL
"""

CHANGES_PER_HOUR_SQL = f"""
WITH d AS ({_DEDUP})
SELECT date_trunc('hour', changed_at) AS window_start, date_trunc('hour', changed_at) + INTERVAL 1 HOUR AS window_end,
       change_type, count(*) AS changes
FROM d GROUP BY 1, 2, 3
"""
