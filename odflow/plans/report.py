"""The origin-and-destination report and its variants.

Plan of ``od_report`` (all variants share it):

1. Weight each route row once (small reference data): published km, else a
   great-circle fallback. Doing the geometry per route row instead of per
   segment keeps it off the booking-sized data.
2. Broadcast the weighted routes and join the segments to them (no shuffle of
   segments for the lookup).
3. Total each booking in place with a window per (booking, salt): the legs
   are scanned once and shuffled once. Hot bookings are spread over several
   salts and take their exact totals from a small broadcast aggregate.
4. Repeat legs by matching backtrack exception rows (broadcast) and project
   the 13 report columns.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import itinerary
from odflow.operators import bookings, changes, distances, routes
from odflow.operators.skew import HotKeys, add_salt, broadcast_if_small, find_hot_keys, salted_join, spread
from odflow.settings import HOST_CARRIER
from odflow.sources.tables import OdTables

COMPAT = "compat"
CORRECTED = "corrected"


def resolve_distances(routes_df: DataFrame, locations: DataFrame, mode: str = COMPAT) -> DataFrame:
    """Weighted route rows: published km, else the fallback of ``mode``."""
    if mode == COMPAT:
        return distances.resolved_route_distances(routes_df, locations)
    if mode == CORRECTED:
        return distances.corrected_route_distances(routes.current_routes(routes_df), locations)
    raise ValueError(f"unknown mode {mode!r}")


def attach_booking_totals(
    legs: DataFrame, factor: Decimal = bookings.CIRCUIT_FACTOR, hot: HotKeys | None = None
) -> DataFrame:
    """Each leg with its booking's total (``_total``) and break rule (``_rule``).

    One shuffle of the legs: a window per (booking, salt) sums each booking
    in place. Ordinary bookings have salt 0, so the window is the whole
    booking. Rows of hot bookings are spread over several salts; their
    exact totals come from a small aggregate over only those rows, which is
    broadcast. NULL bookings keep their legs with NULL totals.
    """
    hot = hot or HotKeys(("PNRHash",), ())
    salted = add_salt(legs, hot, bookings.LEG_COLUMNS + ["ID"])
    w = Window.partitionBy("PNRHash", "_salt")
    rows = salted.withColumn("_w_total", F.sum("weight").over(w)).withColumn(
        "_w_min", F.min("distance_in_km").over(w)
    )
    total, shortest = F.col("_w_total"), F.col("_w_min")
    if hot:
        # few keys; as plain values they are looked for before the steps that lead to the legs, not after them
        hot_legs = legs.where(F.col("PNRHash").isin([r[0] for r in hot.rows if r[0] is not None]))
        hot_totals = hot_legs.groupBy("PNRHash").agg(
            F.sum("weight").alias("_h_total"), F.min("distance_in_km").alias("_h_min"), F.lit(True).alias("_h")
        )
        rows = rows.join(F.broadcast(hot_totals), "PNRHash", "left")
        total = F.when(F.col("_h"), F.col("_h_total")).otherwise(total)
        shortest = F.when(F.col("_h"), F.col("_h_min")).otherwise(shortest)
    known = F.col("PNRHash").isNotNull()
    total = F.when(known, total).cast("long")
    allowed = F.when(known, bookings.allowance(shortest, factor))
    return rows.select(
        *legs.columns,
        total.alias("_total"),
        bookings.break_reason(total, allowed).alias("_rule"),
    )


def attach_route_totals(legs: DataFrame, route_totals: DataFrame) -> DataFrame:
    """The original query's join of route totals on booking id = route id.

    The two keys are unrelated, so the added column is almost always NULL;
    the report does not select it and leaves this join out.
    """
    rt = route_totals.select(F.col("ID").alias("_route_id"), "total_journey_distance")
    return legs.join(rt, legs["PNRHash"] == rt["_route_id"], "left").drop("_route_id")


def match_backtrack_exceptions(legs: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Left join to the exception list on the directed pair; each listed copy repeats the leg."""
    exc = broadcast_if_small(exceptions.select("orig", "dest"))
    return legs.join(
        exc, (legs["ORIG_AP_CD"] == exc["orig"]) & (legs["DESTN_AP_CD"] == exc["dest"]), "left"
    )


def segment_coordinates(legs: DataFrame, locations: DataFrame) -> DataFrame:
    """Left joins to the location rows of the segment's own origin and destination."""
    loc = broadcast_if_small(locations.select("ap_cd_val"))
    lo = loc.select(F.col("ap_cd_val").alias("_lo"))
    ld = loc.select(F.col("ap_cd_val").alias("_ld"))
    rows = legs.join(lo, legs["ORIG_AP_CD"] == lo["_lo"], "left")
    return rows.join(ld, rows["DESTN_AP_CD"] == ld["_ld"], "left").drop("_lo", "_ld")


def report_from_legs(
    legs: DataFrame,
    exceptions: DataFrame,
    host: str = HOST_CARRIER,
    factor: Decimal = bookings.CIRCUIT_FACTOR,
    hot: HotKeys | None = None,
) -> DataFrame:
    """The 13 report columns from weighted legs.

    ``legs`` carries the segment columns PNRHash, SEG_SEQ_NBR, ORIG_AP_CD,
    DESTN_AP_CD, OPT_ALN_CD and the route columns ID, airport_origin_code,
    airport_destination_code, distance_in_km and weight.
    """
    rows = match_backtrack_exceptions(attach_booking_totals(legs, factor, hot), exceptions)
    return project_report(rows, host)


def report_from_totals(
    legs: DataFrame, partial: DataFrame, exceptions: DataFrame, host: str = HOST_CARRIER, factor: Decimal = bookings.CIRCUIT_FACTOR
) -> DataFrame:
    """The 13 report columns from weighted legs and any number of ``partial_totals`` per booking."""
    totals = partial.groupBy("PNRHash").agg(F.sum("km").alias("_total"), F.min("shortest").alias("_shortest"))
    totals = totals.select("PNRHash", "_total", bookings.break_reason(F.col("_total"), bookings.allowance(F.col("_shortest"), factor)).alias("_rule"))
    rows = salted_join(legs, totals, ["PNRHash"], "left", booking_hot_keys(legs))
    return project_report(match_backtrack_exceptions(rows, exceptions), host)


def _is_host(host: str):
    return F.col("OPT_ALN_CD") == host


def true_od_itinerary() -> "F.Column":
    """``origin-carrier-destination`` of the matched route, NULL if any part is NULL."""
    return itinerary("airport_origin_code", "OPT_ALN_CD", "airport_destination_code")


def online_od_itinerary(host: str = HOST_CARRIER) -> "F.Column":
    return F.when(_is_host(host), true_od_itinerary())


def online_od(host: str = HOST_CARRIER) -> "F.Column":
    """The route id on host-carrier rows, NULL on the rest (a mask, not a filter)."""
    return F.when(_is_host(host), F.col("ID"))


def online_od_distance(host: str = HOST_CARRIER) -> "F.Column":
    """The whole booking's total on host-carrier rows, other carriers' legs included."""
    return F.when(_is_host(host), F.col("_total")).cast("long")


def true_od_segments() -> list:
    """Report columns 1-4 and 6-8: the segment and its matched route."""
    return [
        F.col("PNRHash").alias("PNR"),
        F.col("OPT_ALN_CD").alias("IssueAirlineCode"),
        F.col("SEG_SEQ_NBR").alias("SegSequenceNumber"),
        F.col("ID").alias("true_od"),
        F.col("airport_origin_code").alias("point_of_commencement"),
        F.col("airport_destination_code").alias("point_of_finish"),
        F.col("distance_in_km").cast("int").alias("distance_in_km"),
    ]


def project_report(rows: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    seg = true_od_segments()
    return rows.select(
        seg[0],
        seg[1],
        seg[2],
        seg[3],
        online_od(host).alias("online_od"),
        seg[4],
        seg[5],
        seg[6],
        true_od_itinerary().alias("true_od_iteinerary"),
        online_od_itinerary(host).alias("online_od_iteinerary"),
        F.coalesce(F.col("_rule"), F.lit(bookings.DEFAULT_RULE)).alias("true_od__break_reason"),
        F.col("_total").cast("long").alias("true_od_distance"),
        online_od_distance(host).alias("online_od_distance"),
    )


def booking_hot_keys(segments: DataFrame) -> HotKeys:
    """Booking references hot enough to be spread over several salts when totalled."""
    return find_hot_keys(segments, ["PNRHash"])


def od_report(
    tables: OdTables,
    host: str = HOST_CARRIER,
    factor: Decimal = bookings.CIRCUIT_FACTOR,
    mode: str = COMPAT,
    hot: HotKeys | None = None,
) -> DataFrame:
    """The saved report.

    ``compat`` keeps the original job's arithmetic: every route row of a pair,
    every exception row and every location-row combination counts, and the
    fallback passes longitude first. ``corrected`` keeps the latest route row
    per pair and distinct exception pairs, and falls back to the correct
    great-circle distance, skipping unknown distances in the totals.
    """
    if hot is None:
        hot = booking_hot_keys(tables.segments)
    weights = resolve_distances(tables.routes, tables.locations, mode)
    exceptions = tables.exceptions
    if mode == CORRECTED:
        exceptions = exceptions.select("orig", "dest").distinct()
    legs = bookings.weighted_legs(tables.segments, weights, bound_by=tables.routes)
    return report_from_legs(legs, exceptions, host, factor, hot)


def _repeating_columns(host: str) -> dict[str, "F.Column"]:
    """The report columns that only repeat others, and how."""
    is_host = F.col("IssueAirlineCode") == host
    way = itinerary("point_of_commencement", "IssueAirlineCode", "point_of_finish")
    return {
        "online_od": F.when(is_host, F.col("true_od")),
        "true_od_iteinerary": way,
        "online_od_iteinerary": F.when(is_host, way),
        "online_od_distance": F.when(is_host, F.col("true_od_distance")),
    }


def compare_reports(old: DataFrame, new: DataFrame, host: str = HOST_CARRIER) -> DataFrame:
    """Rows that one of two reports has more often, with old_copies and new_copies; NULL equals NULL.

    The rows of a booking move together, so that what they have in common takes little room.
    Those of hot bookings are spread over all tasks instead, and their copies counted before.
    Columns that repeat others move only where they don't.
    """
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    hot = find_hot_keys(both, ["PNR"])
    repeating = _repeating_columns(host)
    both = both.withColumns({c: F.when(~F.col(c).eqNullSafe(usual), F.struct(c)) for c, usual in repeating.items()})
    copies = [F.count_if(F.col("_new") == k).alias(name) for k, name in enumerate(("old_copies", "new_copies"))]
    is_hot = F.col("PNR").isNull() | F.col("PNR").isin([r[0] for r in hot.rows if r[0] is not None])
    together = spread(both.where(~is_hot), hot.total, "PNR")
    counts = [rows.groupBy(*old.columns).agg(*copies) for rows in (together, both.where(is_hot))]
    found = counts[0].union(counts[1]).where("old_copies <> new_copies")
    return found.withColumns({c: F.when(F.col(c).isNull(), usual).otherwise(F.col(c)[c]) for c, usual in repeating.items()})


def od_report_interactive(
    tables: OdTables,
    host: str = HOST_CARRIER,
    factor: Decimal = bookings.CIRCUIT_FACTOR,
    hot: HotKeys | None = None,
) -> DataFrame:
    """The report as the interactive cell computes it.

    Rows are repeated once per location row of the segment's own origin and
    destination (at least once), after the totals are fixed, so the repeats
    never reach the totals.
    """
    if hot is None:
        hot = booking_hot_keys(tables.segments)
    weights = distances.resolved_route_distances(tables.routes, tables.locations)
    legs = bookings.weighted_legs(tables.segments, weights, bound_by=tables.routes)
    rows = match_backtrack_exceptions(attach_booking_totals(legs, factor, hot), tables.exceptions)
    rows = segment_coordinates(rows, tables.locations)
    return project_report(rows, host)


def od_report_dated_routes(
    tables: OdTables,
    host: str = HOST_CARRIER,
    factor: Decimal = bookings.CIRCUIT_FACTOR,
    hot: HotKeys | None = None,
) -> DataFrame:
    """The report with each segment matched only to the route row valid on its date."""
    if hot is None:
        hot = booking_hot_keys(tables.segments)
    weights = broadcast_if_small(
        distances.resolved_route_distances(tables.routes, tables.locations).select(
            F.col("ID").alias("_wid"), "weight"
        )
    )
    dated = routes.dated_route_legs(tables.segments.select(*bookings.LEG_COLUMNS, "fl_dt"), tables.routes)
    legs = dated.join(weights, dated["ID"] == weights["_wid"]).select(
        *bookings.LEG_COLUMNS, *bookings.WEIGHT_COLUMNS
    )
    return report_from_legs(legs, tables.exceptions, host, factor, hot)


# The saved report in DuckDB SQL over tables named as the inputs.
OD_REPORT_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()},
legs AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD,
         w.ID, w.airport_origin_code, w.airport_destination_code, w.distance_in_km, w.weight
  FROM pnr_segments s JOIN resolved w
    ON s.ORIG_AP_CD = w.airport_origin_code AND s.DESTN_AP_CD = w.airport_destination_code
),
totals AS (
  SELECT PNRHash, CAST(sum(weight) AS BIGINT) AS t,
         CAST(1.6 * min(distance_in_km) AS DECIMAL(13, 1)) AS a
  FROM legs WHERE PNRHash IS NOT NULL GROUP BY PNRHash
)
{duckdb_sql.report_select("legs", "backtrack_exceptions", "totals")}
"""


_LOCATION_COUNTS = "(SELECT ap_cd_val, count(*) AS n FROM airport_locations GROUP BY ap_cd_val)"

# The interactive report: the saved report repeated by the segments' own location rows.
OD_REPORT_INTERACTIVE_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()},
legs AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD,
         w.ID, w.airport_origin_code, w.airport_destination_code, w.distance_in_km, w.weight
  FROM pnr_segments s JOIN resolved w
    ON s.ORIG_AP_CD = w.airport_origin_code AND s.DESTN_AP_CD = w.airport_destination_code
),
totals AS (
  SELECT PNRHash, CAST(sum(weight) AS BIGINT) AS t, CAST(1.6 * min(distance_in_km) AS DECIMAL(13, 1)) AS a
  FROM legs WHERE PNRHash IS NOT NULL GROUP BY PNRHash
),
rep AS ({duckdb_sql.report_select("legs", "backtrack_exceptions", "totals").replace("SELECT l.PNRHash AS PNR", "SELECT l.ORIG_AP_CD AS _o, l.DESTN_AP_CD AS _d, l.PNRHash AS PNR", 1)})
SELECT PNR, IssueAirlineCode, SegSequenceNumber, true_od, online_od, point_of_commencement, point_of_finish,
       distance_in_km, true_od_iteinerary, online_od_iteinerary, true_od__break_reason, true_od_distance, online_od_distance
FROM rep
LEFT JOIN airport_locations lo ON rep._o = lo.ap_cd_val
LEFT JOIN airport_locations ld ON rep._d = ld.ap_cd_val
"""

# The report with the known defects fixed.
OD_REPORT_CORRECTED_SQL = f"""
WITH {duckdb_sql.GREAT_CIRCLE_CTE.strip()},
cur AS (SELECT * FROM route_distances
        QUALIFY row_number() OVER (PARTITION BY airport_origin_code, airport_destination_code ORDER BY from_dt DESC, ID ASC) = 1),
w AS (SELECT cur.ID, cur.airport_origin_code, cur.airport_destination_code, cur.distance_in_km,
             CAST(coalesce(cur.distance_in_km, gc.gc_km) AS BIGINT) AS weight
      FROM cur LEFT JOIN gc USING (airport_origin_code, airport_destination_code)),
legs AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD,
         w.ID, w.airport_origin_code, w.airport_destination_code, w.distance_in_km, w.weight
  FROM pnr_segments s JOIN w ON s.ORIG_AP_CD = w.airport_origin_code AND s.DESTN_AP_CD = w.airport_destination_code
),
totals AS (
  SELECT PNRHash, CAST(sum(weight) AS BIGINT) AS t, CAST(1.6 * min(distance_in_km) AS DECIMAL(13, 1)) AS a
  FROM legs WHERE PNRHash IS NOT NULL GROUP BY PNRHash
),
exc AS (SELECT DISTINCT orig, dest FROM backtrack_exceptions)
{duckdb_sql.report_select("legs", "exc", "totals")}
"""

# The report with each segment matched to the route row valid on its flight date.
OD_REPORT_DATED_ROUTES_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()},
seg AS (SELECT *, row_number() OVER () AS row_id, {duckdb_sql.iso_date("fl_dt")} AS flight_date FROM pnr_segments),
cand AS (
  SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD,
         r.ID, r.airport_origin_code, r.airport_destination_code, r.distance_in_km,
         row_number() OVER (PARTITION BY s.row_id ORDER BY r.from_dt DESC, r.ID ASC) AS rn
  FROM seg s JOIN route_distances r
    ON s.ORIG_AP_CD = r.airport_origin_code AND s.DESTN_AP_CD = r.airport_destination_code
   AND s.flight_date BETWEEN r.from_dt AND r.thru_dt
),
legs AS (SELECT c.*, w.weight FROM cand c JOIN resolved w ON c.ID = w.ID WHERE rn = 1),
totals AS (
  SELECT PNRHash, CAST(sum(weight) AS BIGINT) AS t, CAST(1.6 * min(distance_in_km) AS DECIMAL(13, 1)) AS a
  FROM legs WHERE PNRHash IS NOT NULL GROUP BY PNRHash
)
{duckdb_sql.report_select("legs", "backtrack_exceptions", "totals")}
"""


def report_over(segments_sql: str) -> str:
    """The saved report's SQL with ``pnr_segments`` replaced by another query."""
    return f"WITH pnr_segments AS ({segments_sql}) SELECT * FROM ({OD_REPORT_SQL})"


BREAK_RULE_SUMMARY_SQL = f"""
SELECT true_od__break_reason, count(*) AS report_rows, count(DISTINCT PNR) AS bookings, count(online_od) AS host_rows
FROM ({OD_REPORT_SQL}) GROUP BY 1
"""

ONLINE_OD_SUMMARY_SQL = f"""
SELECT online_od, point_of_commencement, point_of_finish, count(*) AS report_rows, count(DISTINCT PNR) AS bookings
FROM ({OD_REPORT_SQL}) WHERE online_od IS NOT NULL GROUP BY 1, 2, 3
"""

OD_COVERAGE_SUMMARY_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()},
legs AS (SELECT s.*, w.distance_in_km, w.fallback_km FROM pnr_segments s JOIN resolved w
           ON s.ORIG_AP_CD = w.airport_origin_code AND s.DESTN_AP_CD = w.airport_destination_code)
SELECT (SELECT count(*) FROM pnr_segments) AS segments,
       (SELECT count(*) FROM pnr_segments s WHERE NOT EXISTS (SELECT 1 FROM route_distances r
            WHERE r.airport_origin_code = s.ORIG_AP_CD AND r.airport_destination_code = s.DESTN_AP_CD)) AS unmatched,
       (SELECT count(*) FROM legs) AS legs,
       (SELECT count(*) FROM legs WHERE distance_in_km IS NULL) AS fallback_legs,
       (SELECT count(*) FROM legs WHERE distance_in_km IS NULL AND fallback_km < 0) AS failed_fallback_legs,
       (SELECT count(*) FROM pnr_segments WHERE PNRHash IS NULL) AS null_booking_segments,
       (SELECT count(*) FROM pnr_segments WHERE OPT_ALN_CD = 'EY') AS host_segments
"""

REGISTER_OD_VIEWS_SQL = """
SELECT 'pnr_sample' AS view_name, count(*) AS "rows" FROM pnr_segments
UNION ALL SELECT 'distance_master', count(*) FROM route_distances
UNION ALL SELECT 'BacktrackExceptionmaster', count(*) FROM backtrack_exceptions
UNION ALL SELECT 'Location_master', count(*) FROM airport_locations
"""

# The report over the segments after the change feed is applied.
OD_REPORT_AFTER_CHANGES_SQL = report_over(changes.SEGMENT_SNAPSHOT_MERGE_SQL)

OD_REPORT_RELEASE_SQL = f"""
SELECT * EXCLUDE (o, n), CAST(sum(o) AS BIGINT) AS old_copies, CAST(sum(n) AS BIGINT) AS new_copies
FROM (SELECT *, 1 AS o, 0 AS n FROM ({OD_REPORT_SQL}) UNION ALL SELECT *, 0, 1 FROM ({OD_REPORT_AFTER_CHANGES_SQL}))
GROUP BY ALL HAVING sum(o) <> sum(n)
"""
