"""How the segments of each flight date build up before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date
from odflow.operators.changes import KEY, keyed_changes, segment_history
from odflow.operators.skew import find_hot_keys, salted_join
from odflow.settings import HOST_CARRIER

WEEKS = 52
_WEEK = 7 * 86_400_000_000  # in microseconds


def booking_curve(segments: DataFrame, changes: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Per flight date and week before it, 0 to 52: the segments on the books at that time, and the host's.

    Each state of a segment counts from one change to the next, which is a range of weeks.
    So it adds one where the range begins and takes one where it ends, and a running sum over
    each date's weeks gives the counts. Nothing is repeated per week but the dates.
    """
    first_change = keyed_changes(changes).groupBy(*KEY).agg(F.min("changed_at").alias("until"))
    stored = salted_join(segments.select(*KEY, "fl_dt", "OPT_ALN_CD"), first_change, KEY, "left", find_hot_keys(segments, KEY))
    stored = stored.select("fl_dt", "OPT_ALN_CD", F.lit(None).cast("timestamp").alias("since"), "until")
    changed = segment_history(changes).where("change_type in ('I', 'U')").select("fl_dt", "OPT_ALN_CD", F.col("valid_from").alias("since"), F.col("valid_to").alias("until"))
    date = iso_date("fl_dt").alias("flight_date")
    midnight = F.unix_date("flight_date") * F.lit(86_400_000_000)

    def weeks_before(time: str):
        """The first week that begins no later than the time."""
        return F.ceil((midnight - F.unix_micros(time)) / F.lit(_WEEK))

    states = stored.union(changed).select(date, F.coalesce(F.col("OPT_ALN_CD") == host, F.lit(False)).cast("int").alias("host"), "since", "until").where("flight_date is not null")
    first = F.greatest(F.coalesce(weeks_before("until"), F.lit(0)), F.lit(0))
    end = F.least(F.coalesce(weeks_before("since"), F.lit(WEEKS + 1)), F.lit(WEEKS + 1))
    ranges = states.select("flight_date", "host", first.alias("first"), end.alias("end")).where("first < end")
    steps = ranges.select("flight_date", F.inline(F.array(
        F.struct(F.col("first").cast("int").alias("weeks_before"), F.lit(1).alias("n"), F.col("host").alias("h")),
        F.struct(F.col("end").cast("int").alias("weeks_before"), F.lit(-1).alias("n"), (-F.col("host")).alias("h")),
    )))
    dates = segments.select(date).union(changes.where("change_type in ('I', 'U')").select(date)).where("flight_date is not null").distinct()
    grid = dates.select("flight_date", F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("weeks_before"), F.lit(0).alias("n"), F.lit(0).alias("h"))
    counted = steps.where(F.col("weeks_before") <= WEEKS).union(grid).groupBy("flight_date", "weeks_before").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    so_far = Window.partitionBy("flight_date").orderBy("weeks_before").rowsBetween(Window.unboundedPreceding, 0)
    return counted.select("flight_date", "weeks_before", F.sum("n").over(so_far).alias("segments"), F.sum("h").over(so_far).alias("host_segments"))


# DuckDB SQL stating the result over tables named as the inputs: for every date and week,
# what has been applied by then is worked out anew.

_MICROS = "epoch_us(changed_at)"
BOOKING_CURVE_SQL = f"""
WITH c AS (SELECT change_id, change_type, PNRHash, SEG_SEQ_NBR, fl_dt, OPT_ALN_CD, {_MICROS} AS us FROM segment_changes
           WHERE PNRHash IS NOT NULL AND SEG_SEQ_NBR IS NOT NULL QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
dates AS (SELECT DISTINCT f FROM (SELECT {duckdb_sql.iso_date('fl_dt')} AS f FROM pnr_segments
          UNION ALL SELECT {duckdb_sql.iso_date('fl_dt')} FROM segment_changes WHERE change_type IN ('I', 'U')) WHERE f IS NOT NULL),
grid AS (SELECT f, w, epoch_us(CAST(f AS TIMESTAMP)) - w * {_WEEK} AS t FROM dates, range({WEEKS + 1}) r(w)),
booked AS (
  SELECT g.f, g.w, s.OPT_ALN_CD FROM grid g JOIN pnr_segments s ON s.fl_dt = strftime(g.f, '%Y-%m-%d')
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.PNRHash = s.PNRHash AND c.SEG_SEQ_NBR = s.SEG_SEQ_NBR AND c.us < g.t)
  UNION ALL
  SELECT g.f, g.w, x.OPT_ALN_CD FROM grid g JOIN c x ON x.fl_dt = strftime(g.f, '%Y-%m-%d') AND x.us < g.t AND x.change_type IN ('I', 'U')
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.PNRHash = x.PNRHash AND c.SEG_SEQ_NBR = x.SEG_SEQ_NBR AND c.us < g.t AND (c.us, c.change_id) > (x.us, x.change_id)))
SELECT g.f AS flight_date, CAST(g.w AS INTEGER) AS weeks_before, count(b.f) AS segments, count(b.f) FILTER (WHERE b.OPT_ALN_CD = 'EY') AS host_segments
FROM grid g LEFT JOIN booked b ON b.f = g.f AND b.w = g.w GROUP BY 1, 2
"""
