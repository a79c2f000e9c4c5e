"""Journeys: consecutive segments of a booking stitched into trips.

A journey breaks where a segment does not start at the previous segment's
destination, or more than a day passes between flights. Segment order within
a booking is the segment number, then the text of the other columns, so the
order is total even for the placeholder booking whose numbers repeat. The
ordering uses :mod:`odflow.operators.sequences`, so no task ever holds all
rows of one booking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date, sequence_number
from odflow.operators import sequences
from odflow.operators.distances import airport_coordinates, airport_pair_distances
from odflow.operators.routes import current_routes
from odflow.operators.skew import broadcast_if_small
from odflow.schemas import SEGMENT_COLUMNS
from odflow.settings import HOST_CARRIER

ORDER = ["seq", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "fl_dt", "OPT_ALN_CD", "OPT_ALN_FLT_NBR", "MKT_ALN_CD"]

JOURNEY_COLUMNS = SEGMENT_COLUMNS + ["seq", "journey_no", "journey_origin", "journey_destination"]


def _breaks(orig, prev_dest, date, prev_date):
    """A journey starts here: the airports do not connect or the stopover exceeds a day."""
    gap = F.abs(F.datediff(date, prev_date)) > 1
    return orig.isNull() | prev_dest.isNull() | (orig != prev_dest) | F.coalesce(gap, F.lit(False))


def _within_bucket(host: str):
    """Window steps within a bucket: previous row, local break and
    run-start flags for every row but a bucket's first, and their running sums."""

    def prepare(df, w):
        is_host = F.coalesce(F.col("OPT_ALN_CD") == host, F.lit(False))
        df = df.withColumn("_date", iso_date("fl_dt")).withColumn("_host", is_host)
        df = (
            df.withColumn("_lag_dest", F.lag("DESTN_AP_CD").over(w))
            .withColumn("_lag_date", F.lag("_date").over(w))
            .withColumn("_lag_carrier", F.lag("OPT_ALN_CD").over(w))
            .withColumn("_repeats", F.col("seq").eqNullSafe(F.lag("seq").over(w)))
            .withColumn("_first_host", F.first("_host").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        )
        later = F.col(sequences.RN) > 1
        local_start = later & _breaks(F.col("ORIG_AP_CD"), F.col("_lag_dest"), F.col("_date"), F.col("_lag_date"))
        prev_host = F.coalesce(F.col("_lag_carrier") == host, F.lit(False))
        local_run = later & F.col("_host") & (local_start | ~prev_host)
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        # a running frame over the reversed order: Spark keeps it incremental,
        # where a frame from the current row to the end is recomputed per row
        backwards = (
            Window.partitionBy("PNRHash", sequences.BUCKET)
            .orderBy(F.col(sequences.RN).desc())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = (
            df.withColumn("_ls", local_start.cast("int"))
            .withColumn("_lr", local_run.cast("int"))
            .withColumn("_cs", F.sum("_ls").over(upto))
            .withColumn("_cr", F.sum("_lr").over(upto))
        )
        # latest journey start at or before the row, nearest journey end at or
        # after it (within the bucket); structs order by position first
        start = F.when(
            F.col("_ls") == 1,
            F.struct(
                F.col(sequences.POS).alias("p"),
                F.col("ORIG_AP_CD").alias("o"),
                (F.col("_cr") - F.col("_lr")).cast("long").alias("b"),
            ),
        )
        end = F.when(
            F.lead("_ls").over(w) == 1,
            F.struct(F.col(sequences.POS).alias("p"), F.col("DESTN_AP_CD").alias("d")),
        )
        # the reversed order comes last, since it sorts the rows again
        return (
            df.withColumn("_start_s", start)
            .withColumn("_end_s", end)
            .withColumn("_lo", F.max("_start_s").over(upto))
            .withColumn("_f_pos", F.first(sequences.POS).over(whole))
            .withColumn("_f_orig", F.first("ORIG_AP_CD").over(whole))
            .withColumn("_l_pos", F.last(sequences.POS).over(whole))
            .withColumn("_l_dest", F.last("DESTN_AP_CD").over(whole))
            .withColumn("_shared", F.max("_repeats").over(whole))
            .withColumn("_ld", F.min("_end_s").over(backwards))
        )

    return prepare


def _boundaries(ranked: DataFrame, host: str) -> DataFrame:
    """Per bucket of a hot booking: the previous row, whether the first
    row starts a journey or a host run, the journeys and runs begun in earlier
    buckets, and the journey start and end carried in from neighbouring buckets."""
    edges = sequences.edge_groups(ranked, "PNRHash").groupBy("PNRHash", sequences.BUCKET).agg(
        F.min_by(F.struct("ORIG_AP_CD", "_date", "_host", "seq"), sequences.RN).alias("first"),
        F.max_by(F.struct("DESTN_AP_CD", "_date", "OPT_ALN_CD", "seq"), sequences.RN).alias("last"),
        F.max_by(F.struct("_cs", "_cr"), sequences.RN).alias("sums"),
        F.max("_start_s").alias("last_start"),
        F.min("_end_s").alias("first_end"),
        F.first("_f_pos").alias("f_pos"),
        F.first("_f_orig").alias("f_orig"),
        F.first("_l_pos").alias("l_pos"),
        F.first("_l_dest").alias("l_dest"),
        F.first("_shared").alias("shared"),
    )
    ew = Window.partitionBy("PNRHash").orderBy(sequences.BUCKET)
    edges = edges.withColumn("prev", F.lag("last").over(ew)).withColumn(
        "next_start_known", F.lead("first").over(ew).isNotNull()
    )
    first_start = F.when(
        F.col("prev").isNull(), F.lit(True)
    ).otherwise(_breaks(F.col("first.ORIG_AP_CD"), F.col("prev.DESTN_AP_CD"), F.col("first._date"), F.col("prev._date")))
    prev_host = F.coalesce(F.col("prev.OPT_ALN_CD") == host, F.lit(False))
    first_run = F.col("first._host") & (F.col("g_start") | ~prev_host)
    edges = edges.withColumn("g_start", first_start).withColumn("g_run", first_run)
    before = ew.rowsBetween(Window.unboundedPreceding, -1)
    edges = edges.withColumn(
        "off_j", F.coalesce(F.sum(F.col("g_start").cast("long") + F.col("sums._cs")).over(before), F.lit(0))
    ).withColumn(
        "off_r", F.coalesce(F.sum(F.col("g_run").cast("long") + F.col("sums._cr")).over(before), F.lit(0))
    )
    group_const = F.col("off_r") + F.col("g_run").cast("long")
    origin_at_end = F.greatest(
        F.when(
            F.col("last_start").isNotNull(),
            F.struct(
                F.col("last_start.p").alias("p"),
                F.col("last_start.o").alias("o"),
                (group_const + F.col("last_start.b")).alias("b"),
            ),
        ),
        F.when(
            F.col("g_start"),
            F.struct(F.col("f_pos").alias("p"), F.col("f_orig").alias("o"), F.col("off_r").alias("b")),
        ),
    )
    # the group's last row ends a journey unless the next bucket continues it
    next_starts = F.lead("g_start").over(ew)
    last_is_end = F.coalesce(next_starts, F.lit(True))
    edges = edges.withColumn("origin_at_end", origin_at_end).withColumn("last_is_end", last_is_end)
    end_at_start = F.least(
        F.col("first_end"),
        F.when(F.col("last_is_end"), F.struct(F.col("l_pos").alias("p"), F.col("l_dest").alias("d"))),
    )
    edges = edges.withColumn("end_at_start", end_at_start)
    following = ew.rowsBetween(1, Window.unboundedFollowing)
    edges = edges.withColumn("prefix_origin", F.max("origin_at_end").over(before)).withColumn(
        "suffix_dest", F.min("end_at_start").over(following)
    )
    shared = F.col("shared") | F.col("first.seq").eqNullSafe(F.col("prev.seq"))
    return edges.select(
        "PNRHash",
        sequences.BUCKET,
        F.max(shared).over(Window.partitionBy("PNRHash")).alias("_edge_shared"),
        F.lit(True).alias("_edge"),
        F.col("prev").isNotNull().alias("_has_prev"),
        F.col("prev.DESTN_AP_CD").alias("_edge_dest"),
        F.col("prev.OPT_ALN_CD").alias("_edge_carrier"),
        "g_start",
        "g_run",
        "off_j",
        "off_r",
        "prefix_origin",
        "suffix_dest",
        "last_is_end",
    )


def journey_rows(segments: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Stitched rows with their journey and internal helper columns.

    Besides the journey columns this keeps ``_pos`` (global order),
    ``is_start``, ``prev_DESTN_AP_CD``, ``prev_OPT_ALN_CD``, ``online_no``
    (the host-carrier run of the row within its journey, NULL off the host) and
    ``is_shared`` (two different rows of the booking have the same number).
    All windows run after one shuffle of the segments; only the boundaries between
    a hot booking's buckets are aggregated apart and broadcast.
    """
    kept = (
        segments.filter(F.col("PNRHash").isNotNull())
        .withColumn("seq", sequence_number("SEG_SEQ_NBR"))
        .filter(F.col("seq").isNotNull())
        .select(*SEGMENT_COLUMNS, "seq")
    )
    ranked = sequences.range_buckets(kept, "PNRHash", ORDER, distinct_rows=True, prepare=_within_bucket(host))
    edges = F.broadcast(_boundaries(ranked, host))  # one row per bucket of a hot booking
    rows = ranked.join(edges, ["PNRHash", sequences.BUCKET], "left")
    first_row = F.col(sequences.RN) == 1
    has_prev = F.coalesce(F.col("_has_prev"), F.lit(False))
    group_start = F.when(has_prev, F.col("g_start").cast("long")).otherwise(F.lit(1))
    group_run = F.when(has_prev, F.col("g_run")).otherwise(F.col("_first_host")).cast("long")
    off_j = F.coalesce(F.col("off_j"), F.lit(0))
    off_r = F.coalesce(F.col("off_r"), F.lit(0))
    last_is_end = F.coalesce(F.col("last_is_end"), F.lit(True))
    origin = F.greatest(
        F.col("prefix_origin"),
        F.when(
            group_start == 1,
            F.struct(F.col("_f_pos").alias("p"), F.col("_f_orig").alias("o"), off_r.alias("b")),
        ),
        F.when(
            F.col("_lo").isNotNull(),
            F.struct(
                F.col("_lo.p").alias("p"), F.col("_lo.o").alias("o"), (off_r + group_run + F.col("_lo.b")).alias("b")
            ),
        ),
    )
    destination = F.least(
        F.col("_ld"),
        F.when(last_is_end, F.struct(F.col("_l_pos").alias("p"), F.col("_l_dest").alias("d"))),
        F.col("suffix_dest"),
    )
    run_cum = off_r + group_run + F.col("_cr")
    return rows.select(
        *SEGMENT_COLUMNS,
        "seq",
        (off_j + group_start + F.col("_cs")).cast("int").alias("journey_no"),
        origin["o"].alias("journey_origin"),
        destination["d"].alias("journey_destination"),
        sequences.POS,
        F.when(first_row, group_start == 1).otherwise(F.col("_ls") == 1).alias("is_start"),
        F.when(first_row, F.col("_edge_dest")).otherwise(F.col("_lag_dest")).alias("prev_DESTN_AP_CD"),
        F.when(first_row, F.col("_edge_carrier")).otherwise(F.col("_lag_carrier")).alias("prev_OPT_ALN_CD"),
        F.when(F.col("_host"), (run_cum - origin["b"]).cast("int")).alias("online_no"),
        F.coalesce("_edge_shared", "_shared").alias("is_shared"),
    )


def journey_segments(segments: DataFrame) -> DataFrame:
    return journey_rows(segments).select(*JOURNEY_COLUMNS)


def booking_journey_breaks(journeys: DataFrame) -> DataFrame:
    """Per booking: journeys, and why each journey after the first began.

    ``airport_breaks`` count journeys starting away from the previous
    segment's destination (including unknown airports); ``stopover_breaks``
    count those that connect by airport but wait more than a day.
    ``connected_segments`` are rows in journeys of two or more segments.
    """
    later = F.col("is_start") & (F.col("journey_no") > 1)
    orig, prev_dest = F.col("ORIG_AP_CD"), F.col("prev_DESTN_AP_CD")
    airport_break = later & (orig.isNull() | prev_dest.isNull() | (orig != prev_dest))
    rows = journeys.withColumn("_airport_break", airport_break).withColumn(
        "_stopover_break", later & ~airport_break
    )
    per_journey = rows.groupBy("PNRHash", "journey_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.col("_airport_break").cast("int")).alias("_a"),
        F.max(F.col("_stopover_break").cast("int")).alias("_s"),
    )
    return per_journey.groupBy("PNRHash").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("_n").cast("long").alias("segments"),
        F.sum("_a").cast("long").alias("airport_breaks"),
        F.sum("_s").cast("long").alias("stopover_breaks"),
        F.sum(F.when(F.col("_n") >= 2, F.col("_n")).otherwise(0)).cast("long").alias("connected_segments"),
    )


def journey_od_markets(journeys: DataFrame) -> DataFrame:
    """Journeys, bookings and segments per journey origin and final destination."""
    per_journey = journeys.groupBy("PNRHash", "journey_no", "journey_origin", "journey_destination").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_journey.groupBy("journey_origin", "journey_destination").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_distinct("PNRHash").alias("bookings"),
        F.sum("n").cast("long").alias("segments"),
    )


def host_journey_share(journeys: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Per journey market: journeys flown end to end on the host carrier."""
    is_host = F.coalesce(F.col("OPT_ALN_CD") == host, F.lit(False))
    per_journey = journeys.groupBy("PNRHash", "journey_no", "journey_origin", "journey_destination").agg(
        F.bool_and(is_host).alias("online")
    )
    agg = per_journey.groupBy("journey_origin", "journey_destination").agg(
        F.count(F.lit(1)).alias("journeys"), F.count(F.when(F.col("online"), 1)).alias("online_journeys")
    )
    return agg.withColumn("online_share", F.col("online_journeys").cast("double") / F.col("journeys"))


def connection_airports(journeys: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Connections per airport: a row that continues its journey connects at its origin.

    Within a journey a continuing row starts where the previous row ended,
    so the connection airport is the earlier row's destination.
    """
    conn = journeys.filter(~F.col("is_start"))
    both_host = (F.col("OPT_ALN_CD") == host) & (F.col("prev_OPT_ALN_CD") == host)
    return conn.groupBy(F.col("prev_DESTN_AP_CD").alias("airport")).agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct("PNRHash").alias("bookings"),
        F.count(F.when(both_host, 1)).alias("host_connections"),
    )


def online_od_journeys(journeys: DataFrame) -> DataFrame:
    """Unbroken runs of host-operated rows within each journey."""
    runs = journeys.filter(F.col("online_no").isNotNull())
    return runs.groupBy("PNRHash", "journey_no", "online_no").agg(
        F.min_by("ORIG_AP_CD", sequences.POS).alias("online_origin"),
        F.max_by("DESTN_AP_CD", sequences.POS).alias("online_destination"),
        F.count(F.lit(1)).alias("legs"),
    )


def journey_flown_km(journeys: DataFrame, routes: DataFrame) -> DataFrame:
    """Per journey: legs and the summed current published km (NULL if any is missing)."""
    cur = broadcast_if_small(
        current_routes(routes).select(
            F.col("airport_origin_code").alias("_o"),
            F.col("airport_destination_code").alias("_d"),
            F.col("distance_in_km").alias("_km"),
        )
    )
    j = journeys.join(
        cur, (journeys["ORIG_AP_CD"] == cur["_o"]) & (journeys["DESTN_AP_CD"] == cur["_d"]), "left"
    )
    return j.groupBy("PNRHash", "journey_no", "journey_origin", "journey_destination").agg(
        F.count(F.lit(1)).alias("legs"),
        F.when(F.count(F.lit(1)) == F.count("_km"), F.sum("_km")).cast("long").alias("flown_km"),
    )


def journey_circuity(journeys: DataFrame, routes: DataFrame, locations: DataFrame) -> DataFrame:
    flown = journey_flown_km(journeys, routes)
    coords = airport_coordinates(locations)
    with_direct = airport_pair_distances(
        flown, coords, "journey_origin", "journey_destination", "direct_km", bound_by=locations
    )
    return with_direct.select(
        "PNRHash",
        "journey_no",
        "journey_origin",
        "journey_destination",
        "legs",
        "flown_km",
        "direct_km",
        F.when(F.col("direct_km") != 0, F.col("flown_km").cast("double") / F.col("direct_km")).alias("circuity"),
    )


def journey_market_distances(circuity: DataFrame) -> DataFrame:
    """Per journey market: journeys, the direct distance, and flown distance and circuity.

    Averages are over journeys whose flown distance is known; circuity over
    those with a non-zero direct distance as well.
    """
    return circuity.groupBy("journey_origin", "journey_destination").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.max("direct_km").alias("direct_km"),
        F.count("flown_km").alias("flown_journeys"),
        F.avg("flown_km").alias("avg_flown_km"),
        F.avg("circuity").alias("avg_circuity"),
        F.max("circuity").alias("max_circuity"),
    )


def journey_detour(journeys: DataFrame, routes: DataFrame, shortest: DataFrame) -> DataFrame:
    """Flown km minus the shortest published routing between the journey's ends."""
    flown = journey_flown_km(journeys, routes).filter(
        F.col("journey_origin").isNotNull()
        & F.col("journey_destination").isNotNull()
        & (F.col("journey_origin") != F.col("journey_destination"))
    )
    sp = broadcast_if_small(shortest.select(
        F.col("from_airport").alias("_f"), F.col("to_airport").alias("_t"), F.col("shortest_km")
    ))
    j = flown.join(
        sp, (flown["journey_origin"] == sp["_f"]) & (flown["journey_destination"] == sp["_t"]), "left"
    )
    return j.select(
        "PNRHash",
        "journey_no",
        "journey_origin",
        "journey_destination",
        "flown_km",
        "shortest_km",
        (F.col("flown_km") - F.col("shortest_km")).alias("detour_km"),
    )


def backtrack_legs(journeys: DataFrame, exceptions: DataFrame, locations: DataFrame) -> DataFrame:
    """Rows that end closer to the journey's origin than they started, unless exempt."""
    coords = airport_coordinates(locations)
    rows = journeys.filter(~F.col("is_start"))
    rows = airport_pair_distances(rows, coords, "journey_origin", "ORIG_AP_CD", "km_before", bound_by=locations)
    rows = airport_pair_distances(rows, coords, "journey_origin", "DESTN_AP_CD", "km_after", bound_by=locations)
    back = rows.filter(F.col("km_after") < F.col("km_before"))
    exc = broadcast_if_small(exceptions.select("orig", "dest").distinct())
    kept = back.join(exc, (back["ORIG_AP_CD"] == exc["orig"]) & (back["DESTN_AP_CD"] == exc["dest"]), "left_anti")
    return kept.select(
        "PNRHash", "journey_no", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "journey_origin", "km_before", "km_after"
    )


# DuckDB SQL stating each query's result over tables named as the inputs.

_D = duckdb_sql.iso_date("fl_dt")
_ORDER = (
    "CAST(SEG_SEQ_NBR AS INTEGER), SEG_SEQ_NBR NULLS FIRST, ORIG_AP_CD NULLS FIRST, DESTN_AP_CD NULLS FIRST, "
    "fl_dt NULLS FIRST, OPT_ALN_CD NULLS FIRST, OPT_ALN_FLT_NBR NULLS FIRST, MKT_ALN_CD NULLS FIRST"
)

JOURNEY_ROWS_CTE = f"""
kept AS (SELECT DISTINCT * FROM pnr_segments
         WHERE PNRHash IS NOT NULL AND regexp_full_match(SEG_SEQ_NBR, '[0-9]{{1,9}}')),
ordered AS (
  SELECT *, CAST(SEG_SEQ_NBR AS INTEGER) AS seq, {_D} AS d,
         row_number() OVER w AS pos, lag(DESTN_AP_CD) OVER w AS prev_dest,
         lag({_D}) OVER w AS prev_d, lag(OPT_ALN_CD) OVER w AS prev_carrier
  FROM kept WINDOW w AS (PARTITION BY PNRHash ORDER BY {_ORDER})
),
flagged AS (
  SELECT *, (pos = 1 OR ORIG_AP_CD IS NULL OR prev_dest IS NULL OR ORIG_AP_CD <> prev_dest
             OR coalesce(abs(d - prev_d) > 1, false)) AS is_start
  FROM ordered
),
numbered AS (
  SELECT *, CAST(sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY PNRHash ORDER BY pos) AS INTEGER) AS journey_no
  FROM flagged
),
journeys AS (
  SELECT *, first_value(ORIG_AP_CD) OVER jw AS journey_origin, last_value(DESTN_AP_CD) OVER jw AS journey_destination
  FROM numbered
  WINDOW jw AS (PARTITION BY PNRHash, journey_no ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""

JOURNEY_SEGMENTS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()}
SELECT PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, OPT_ALN_FLT_NBR, MKT_ALN_CD, fl_dt,
       seq, journey_no, journey_origin, journey_destination
FROM journeys
"""

JOURNEY_OD_MARKETS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()}
SELECT journey_origin, journey_destination, count(DISTINCT (PNRHash, journey_no)) AS journeys,
       count(DISTINCT PNRHash) AS bookings, count(*) AS segments
FROM journeys GROUP BY 1, 2
"""

HOST_JOURNEY_SHARE_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()},
per AS (SELECT PNRHash, journey_no, journey_origin, journey_destination,
               bool_and(coalesce(OPT_ALN_CD = 'EY', false)) AS online
        FROM journeys GROUP BY 1, 2, 3, 4)
SELECT journey_origin, journey_destination, count(*) AS journeys, count(*) FILTER (WHERE online) AS online_journeys,
       CAST(count(*) FILTER (WHERE online) AS DOUBLE) / count(*) AS online_share
FROM per GROUP BY 1, 2
"""

CONNECTION_AIRPORTS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()}
SELECT prev_dest AS airport, count(*) AS connections, count(DISTINCT PNRHash) AS bookings,
       count(*) FILTER (WHERE OPT_ALN_CD = 'EY' AND prev_carrier = 'EY') AS host_connections
FROM journeys WHERE NOT is_start GROUP BY 1
"""

ONLINE_OD_JOURNEYS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()},
r AS (SELECT *, coalesce(OPT_ALN_CD = 'EY', false) AS h,
             coalesce(OPT_ALN_CD = 'EY', false) AND (is_start OR NOT coalesce(prev_carrier = 'EY', false)) AS run_start
      FROM journeys),
n AS (SELECT *, sum(CAST(run_start AS INTEGER)) OVER (PARTITION BY PNRHash, journey_no ORDER BY pos) AS online_no FROM r)
SELECT PNRHash, journey_no, CAST(online_no AS INTEGER) AS online_no,
       arg_min_null(ORIG_AP_CD, pos) AS online_origin, arg_max_null(DESTN_AP_CD, pos) AS online_destination, count(*) AS legs
FROM n WHERE h GROUP BY 1, 2, 3
"""

JOURNEY_CIRCUITY_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()}, {duckdb_sql.AIRPORT_COORDINATES_CTE.strip()},
cur AS (SELECT * FROM route_distances
        QUALIFY row_number() OVER (PARTITION BY airport_origin_code, airport_destination_code ORDER BY from_dt DESC, ID ASC) = 1),
per AS (SELECT j.PNRHash, j.journey_no, j.journey_origin, j.journey_destination, count(*) AS legs,
               CASE WHEN count(*) = count(c.distance_in_km) THEN CAST(sum(c.distance_in_km) AS BIGINT) END AS flown_km
        FROM journeys j LEFT JOIN cur c ON j.ORIG_AP_CD = c.airport_origin_code AND j.DESTN_AP_CD = c.airport_destination_code
        GROUP BY 1, 2, 3, 4),
dist AS (SELECT per.*, {duckdb_sql.great_circle_km('a.lat_deg', 'a.lon_deg', 'b.lat_deg', 'b.lon_deg')} AS direct_km
         FROM per LEFT JOIN coords a ON per.journey_origin = a.ap_cd_val LEFT JOIN coords b ON per.journey_destination = b.ap_cd_val)
SELECT *, CASE WHEN direct_km <> 0 THEN CAST(flown_km AS DOUBLE) / direct_km END AS circuity FROM dist
"""

BACKTRACK_LEGS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()}, {duckdb_sql.AIRPORT_COORDINATES_CTE.strip()},
g AS (SELECT j.*, {duckdb_sql.great_circle_km('s.lat_deg', 's.lon_deg', 'o.lat_deg', 'o.lon_deg')} AS km_before,
             {duckdb_sql.great_circle_km('s.lat_deg', 's.lon_deg', 'e.lat_deg', 'e.lon_deg')} AS km_after
      FROM journeys j LEFT JOIN coords s ON j.journey_origin = s.ap_cd_val
      LEFT JOIN coords o ON j.ORIG_AP_CD = o.ap_cd_val LEFT JOIN coords e ON j.DESTN_AP_CD = e.ap_cd_val
      WHERE NOT j.is_start)
SELECT PNRHash, journey_no, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, journey_origin, km_before, km_after
FROM g WHERE km_after < km_before
  AND NOT EXISTS (SELECT 1 FROM backtrack_exceptions x WHERE x.orig = g.ORIG_AP_CD AND x.dest = g.DESTN_AP_CD)
"""

BOOKING_JOURNEY_BREAKS_SQL = f"""
WITH {JOURNEY_ROWS_CTE.strip()},
b AS (SELECT *, is_start AND journey_no > 1 AS later FROM journeys),
f AS (SELECT *, later AND (ORIG_AP_CD IS NULL OR prev_dest IS NULL OR ORIG_AP_CD <> prev_dest) AS a,
             later AND NOT (ORIG_AP_CD IS NULL OR prev_dest IS NULL OR ORIG_AP_CD <> prev_dest) AS s FROM b),
j AS (SELECT PNRHash, journey_no, count(*) AS n, max(CAST(a AS INTEGER)) AS a, max(CAST(s AS INTEGER)) AS s
      FROM f GROUP BY PNRHash, journey_no)
SELECT PNRHash, count(*) AS journeys, CAST(sum(n) AS BIGINT) AS segments,
       CAST(sum(a) AS BIGINT) AS airport_breaks, CAST(sum(s) AS BIGINT) AS stopover_breaks,
       CAST(sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS BIGINT) AS connected_segments
FROM j GROUP BY PNRHash
"""

JOURNEY_MARKET_DISTANCES_SQL = f"""
WITH c AS ({JOURNEY_CIRCUITY_SQL})
SELECT journey_origin, journey_destination, count(*) AS journeys, max(direct_km) AS direct_km,
       count(flown_km) AS flown_journeys, avg(flown_km) AS avg_flown_km,
       avg(circuity) AS avg_circuity, max(circuity) AS max_circuity
FROM c GROUP BY 1, 2
"""
