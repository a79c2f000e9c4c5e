"""Matching booked segments to the route master, and route master checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions import duckdb_sql
from odflow.functions.text import iso_date
from odflow.operators.skew import broadcast_if_small

PAIR = ["airport_origin_code", "airport_destination_code"]


def match_routes(segments: DataFrame, routes: DataFrame, bound_by: DataFrame | None = None) -> DataFrame:
    """Inner join of segments to route rows of their exact directed pair.

    NULL codes match nothing; every route row of a pair gives its own leg.
    The route side is reference data and is broadcast once its size is
    proven, so the segments are never shuffled for this join. ``bound_by`` is a table
    with at least as many rows, to check the size without computing ``routes``.
    """
    r = broadcast_if_small(routes, bound_by=bound_by)
    return segments.join(
        r,
        (segments["ORIG_AP_CD"] == r["airport_origin_code"])
        & (segments["DESTN_AP_CD"] == r["airport_destination_code"]),
        "inner",
    )


def route_legs(segments: DataFrame, routes: DataFrame) -> DataFrame:
    legs = match_routes(segments, routes.select("ID", *PAIR, "distance_in_km"))
    return legs.select(
        "PNRHash", "SEG_SEQ_NBR", "ORIG_AP_CD", "DESTN_AP_CD", "OPT_ALN_CD", "ID", "distance_in_km"
    )


def unmatched_segments(segments: DataFrame, routes: DataFrame) -> DataFrame:
    """Segments with no route row of their exact pair (NULL codes included)."""
    pairs = broadcast_if_small(routes.select(*PAIR).distinct())
    return segments.join(
        pairs,
        (segments["ORIG_AP_CD"] == pairs["airport_origin_code"])
        & (segments["DESTN_AP_CD"] == pairs["airport_destination_code"]),
        "left_anti",
    )


def current_routes(routes: DataFrame) -> DataFrame:
    """One row per directed pair: the latest ``from_dt``, then the lowest ``ID``.

    An aggregate with ``min_by`` rather than a window, so the choice is made
    partially on the map side.
    """
    order = F.struct(F.negative(F.unix_date("from_dt")), F.col("ID"))
    picked = routes.groupBy(*PAIR).agg(F.min_by(F.struct(*routes.columns), order).alias("r"))
    return picked.select(*[F.col(f"r.{c}").alias(c) for c in routes.columns])


def route_validity_intervals(routes: DataFrame) -> DataFrame:
    """Split each pair's timeline into intervals with one chosen route row each.

    Within an interval the set of valid rows is constant, so the row valid on
    any date in it is fixed: the latest ``from_dt``, then the lowest ``ID``.
    The result is small (about two intervals per route row) and lets the
    booking side find its dated route with an equi-join plus a range test.
    """
    starts = routes.select(*PAIR, F.col("from_dt").alias("point")).union(
        routes.select(*PAIR, F.date_add("thru_dt", 1).alias("point"))
    ).distinct()
    w = Window.partitionBy(*PAIR).orderBy("point")
    spans = starts.withColumn("next_point", F.lead("point").over(w)).filter(
        F.col("next_point").isNotNull()
    )
    candidates = spans.join(routes, PAIR).filter(
        (F.col("from_dt") <= F.col("point")) & (F.col("thru_dt") >= F.col("point"))
    )
    pick = Window.partitionBy(*PAIR, "point").orderBy(F.col("from_dt").desc(), F.col("ID").asc())
    return (
        candidates.withColumn("_rn", F.row_number().over(pick))
        .filter(F.col("_rn") == 1)
        .select(
            *PAIR,
            F.col("point").alias("valid_from"),
            F.date_sub("next_point", 1).alias("valid_thru"),
            "ID",
            "distance_in_km",
        )
    )


def route_master_timeline(routes: DataFrame, estimates: DataFrame) -> DataFrame:
    """One distance per directed pair and day, each with the longest period it holds.

    estimates gives ``gc_km`` per pair, for rows without a published distance.
    """
    pair = Window.partitionBy(*PAIR).orderBy("valid_from")
    goes_on = (F.lag("ID").over(pair) == F.col("ID")) & (F.date_add(F.lag("valid_thru").over(pair), 1) == F.col("valid_from"))
    runs = route_validity_intervals(routes).withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_run", F.sum("_new").over(pair))
    periods = runs.groupBy(*PAIR, "_run", "ID").agg(F.min("valid_from").alias("valid_from"), F.max("valid_thru").alias("valid_thru"), F.first("distance_in_km").alias("published"))
    source = F.when(F.col("published").isNotNull(), "published").when(F.col("gc_km").isNotNull(), "estimated").otherwise("unknown")
    return periods.join(estimates.select(*PAIR, "gc_km").distinct(), PAIR, "left").select(
        *PAIR, "valid_from", "valid_thru", "ID", F.coalesce("published", "gc_km").cast("int").alias("distance_km"), source.alias("distance_source")
    )


def dated_route_legs(segments: DataFrame, routes: DataFrame) -> DataFrame:
    """Each segment with a real yyyy-MM-dd date joined to the route row valid on it."""
    seg = segments.withColumn("flight_date", iso_date("fl_dt")).filter(
        F.col("flight_date").isNotNull()
    )
    iv = broadcast_if_small(route_validity_intervals(routes))
    joined = seg.join(
        iv,
        (seg["ORIG_AP_CD"] == iv["airport_origin_code"])
        & (seg["DESTN_AP_CD"] == iv["airport_destination_code"])
        & (seg["flight_date"] >= iv["valid_from"])
        & (seg["flight_date"] <= iv["valid_thru"]),
        "inner",
    )
    return joined


def overlapping_route_versions(routes: DataFrame) -> DataFrame:
    """Pairs of rows of one directed pair whose inclusive validity periods share a day."""
    a = routes.select(
        *PAIR,
        F.col("ID").alias("id_1"),
        F.col("distance_in_km").alias("km_1"),
        F.col("from_dt").alias("f1"),
        F.col("thru_dt").alias("t1"),
    )
    b = routes.select(
        *PAIR,
        F.col("ID").alias("id_2"),
        F.col("distance_in_km").alias("km_2"),
        F.col("from_dt").alias("f2"),
        F.col("thru_dt").alias("t2"),
    )
    j = a.join(b, PAIR).filter(
        (F.col("id_1") < F.col("id_2")) & (F.col("f1") <= F.col("t2")) & (F.col("f2") <= F.col("t1"))
    )
    return j.select(
        *PAIR,
        "id_1",
        "id_2",
        "km_1",
        "km_2",
        F.greatest("f1", "f2").alias("overlap_from"),
        F.least("t1", "t2").alias("overlap_thru"),
    )


def reverse_route_asymmetry(routes: DataFrame) -> DataFrame:
    """Pairs a < b whose current published distances differ by direction."""
    cur = current_routes(routes).filter(F.col("distance_in_km").isNotNull())
    ab = cur.select(
        F.col("airport_origin_code").alias("airport_a"),
        F.col("airport_destination_code").alias("airport_b"),
        F.col("distance_in_km").alias("km_ab"),
    ).filter(F.col("airport_a") < F.col("airport_b"))
    ba = cur.select(
        F.col("airport_destination_code").alias("airport_a"),
        F.col("airport_origin_code").alias("airport_b"),
        F.col("distance_in_km").alias("km_ba"),
    )
    j = ab.join(ba, ["airport_a", "airport_b"]).filter(F.col("km_ab") != F.col("km_ba"))
    return j.select(
        "airport_a", "airport_b", "km_ab", "km_ba", (F.col("km_ab") - F.col("km_ba")).alias("difference")
    )


def airport_route_profile(routes: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Per airport of the route master: its routes out and in, how many are published,
    its distinct destinations and whether it has a trusted coordinate.

    For master-data triage: airports whose routes mostly lack a distance, or
    that have routes but no usable coordinate, make the fallback fail.
    """
    out_side = routes.select(
        F.col("airport_origin_code").alias("airport"),
        F.lit(1).alias("_out"),
        F.lit(0).alias("_in"),
        F.col("distance_in_km").isNotNull().cast("int").alias("_pub_out"),
        F.col("airport_destination_code").alias("_dest"),
    )
    in_side = routes.select(
        F.col("airport_destination_code").alias("airport"),
        F.lit(0).alias("_out"),
        F.lit(1).alias("_in"),
        F.lit(0).alias("_pub_out"),
        F.lit(None).cast("string").alias("_dest"),
    )
    prof = out_side.unionByName(in_side).filter(F.col("airport").isNotNull()).groupBy("airport").agg(
        F.sum("_out").cast("long").alias("routes_out"),
        F.sum("_in").cast("long").alias("routes_in"),
        F.sum("_pub_out").cast("long").alias("published_out"),
        F.count_distinct("_dest").alias("destinations"),
    )
    located = broadcast_if_small(
        coordinates.filter(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull())
        .select(F.col("ap_cd_val").alias("_code"), F.lit(True).alias("_has"))
    )
    j = prof.join(located, prof["airport"] == located["_code"], "left")
    return j.select(
        "airport", "routes_out", "routes_in", "published_out", "destinations",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_coordinates"),
    )


def missing_route_pairs(segments: DataFrame, routes: DataFrame) -> DataFrame:
    """Booked pairs absent from the route master, with volume and a reverse check.

    Segments are pre-aggregated per pair (map-side) before anything else, so
    the lookups only see one row per pair.
    """
    seg = segments.filter(F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull())
    per_pair = seg.groupBy("ORIG_AP_CD", "DESTN_AP_CD").agg(
        F.count(F.lit(1)).alias("segments"), F.count_distinct("PNRHash").alias("bookings")
    )
    pairs = broadcast_if_small(routes.select(*PAIR).distinct())
    missing = per_pair.join(
        pairs,
        (per_pair["ORIG_AP_CD"] == pairs["airport_origin_code"])
        & (per_pair["DESTN_AP_CD"] == pairs["airport_destination_code"]),
        "left_anti",
    )
    rev = pairs.select(
        F.col("airport_destination_code").alias("_ro"),
        F.col("airport_origin_code").alias("_rd"),
        F.lit(True).alias("reverse_exists"),
    )
    out = missing.join(
        rev, (missing["ORIG_AP_CD"] == rev["_ro"]) & (missing["DESTN_AP_CD"] == rev["_rd"]), "left"
    )
    return out.select(
        "ORIG_AP_CD",
        "DESTN_AP_CD",
        "segments",
        "bookings",
        F.coalesce(F.col("reverse_exists"), F.lit(False)).alias("reverse_exists"),
    )


# DuckDB SQL stating each query's result over tables named as the inputs.

ROUTE_LEGS_SQL = """
SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, s.OPT_ALN_CD, r.ID, r.distance_in_km
FROM pnr_segments s JOIN route_distances r
  ON s.ORIG_AP_CD = r.airport_origin_code AND s.DESTN_AP_CD = r.airport_destination_code
"""

UNMATCHED_SEGMENTS_SQL = """
SELECT s.* FROM pnr_segments s
WHERE NOT EXISTS (SELECT 1 FROM route_distances r
                  WHERE r.airport_origin_code = s.ORIG_AP_CD AND r.airport_destination_code = s.DESTN_AP_CD)
"""

CURRENT_ROUTES_SQL = """
SELECT ID, airport_origin_code, airport_destination_code, distance_in_km, distance_in_miles, source, from_dt, thru_dt
FROM (SELECT *, row_number() OVER (PARTITION BY airport_origin_code, airport_destination_code
                                   ORDER BY from_dt DESC, ID ASC) AS rn FROM route_distances)
WHERE rn = 1
"""

DATED_ROUTE_LEGS_SQL = """
WITH seg AS (
  SELECT *, row_number() OVER () AS row_id,
         CASE WHEN regexp_full_match(fl_dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(try_strptime(fl_dt, '%Y-%m-%d') AS DATE) END AS flight_date
  FROM pnr_segments
),
cand AS (
  SELECT s.*, r.ID, r.distance_in_km,
         row_number() OVER (PARTITION BY s.row_id ORDER BY r.from_dt DESC, r.ID ASC) AS rn
  FROM seg s JOIN route_distances r
    ON s.ORIG_AP_CD = r.airport_origin_code AND s.DESTN_AP_CD = r.airport_destination_code
   AND s.flight_date BETWEEN r.from_dt AND r.thru_dt
)
SELECT PNRHash, SEG_SEQ_NBR, ORIG_AP_CD, DESTN_AP_CD, OPT_ALN_CD, flight_date, ID, distance_in_km
FROM cand WHERE rn = 1
"""

OVERLAPPING_ROUTE_VERSIONS_SQL = """
SELECT a.airport_origin_code, a.airport_destination_code, a.ID AS id_1, b.ID AS id_2,
       a.distance_in_km AS km_1, b.distance_in_km AS km_2,
       greatest(a.from_dt, b.from_dt) AS overlap_from, least(a.thru_dt, b.thru_dt) AS overlap_thru
FROM route_distances a JOIN route_distances b
  ON a.airport_origin_code = b.airport_origin_code AND a.airport_destination_code = b.airport_destination_code
 AND a.ID < b.ID AND a.from_dt <= b.thru_dt AND b.from_dt <= a.thru_dt
"""

REVERSE_ROUTE_ASYMMETRY_SQL = f"""
WITH cur AS ({CURRENT_ROUTES_SQL})
SELECT a.airport_origin_code AS airport_a, a.airport_destination_code AS airport_b,
       a.distance_in_km AS km_ab, b.distance_in_km AS km_ba, a.distance_in_km - b.distance_in_km AS difference
FROM cur a JOIN cur b
  ON a.airport_origin_code = b.airport_destination_code AND a.airport_destination_code = b.airport_origin_code
WHERE a.airport_origin_code < a.airport_destination_code
  AND a.distance_in_km IS NOT NULL AND b.distance_in_km IS NOT NULL AND a.distance_in_km <> b.distance_in_km
"""

MISSING_ROUTE_PAIRS_SQL = """
SELECT s.ORIG_AP_CD, s.DESTN_AP_CD, count(*) AS segments, count(DISTINCT s.PNRHash) AS bookings,
       EXISTS (SELECT 1 FROM route_distances r WHERE r.airport_origin_code = s.DESTN_AP_CD
                                               AND r.airport_destination_code = s.ORIG_AP_CD) AS reverse_exists
FROM pnr_segments s
WHERE s.ORIG_AP_CD IS NOT NULL AND s.DESTN_AP_CD IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM route_distances r WHERE r.airport_origin_code = s.ORIG_AP_CD
                                                  AND r.airport_destination_code = s.DESTN_AP_CD)
GROUP BY s.ORIG_AP_CD, s.DESTN_AP_CD
"""

BACKTRACK_EXCEPTION_LEGS_SQL = """
SELECT s.PNRHash, s.SEG_SEQ_NBR, s.ORIG_AP_CD, s.DESTN_AP_CD, r.ID, e.matches
FROM pnr_segments s
JOIN route_distances r ON s.ORIG_AP_CD = r.airport_origin_code AND s.DESTN_AP_CD = r.airport_destination_code
JOIN (SELECT orig, dest, count(*) AS matches FROM backtrack_exceptions GROUP BY orig, dest) e
  ON s.ORIG_AP_CD = e.orig AND s.DESTN_AP_CD = e.dest
"""

AIRPORT_ROUTE_PROFILE_SQL = f"""
WITH {duckdb_sql.AIRPORT_COORDINATES_CTE.strip()},
sides AS (
  SELECT airport_origin_code AS airport, 1 AS o, 0 AS i, CAST(distance_in_km IS NOT NULL AS INTEGER) AS p,
         airport_destination_code AS dest FROM route_distances
  UNION ALL
  SELECT airport_destination_code, 0, 1, 0, NULL FROM route_distances
)
SELECT airport, CAST(sum(o) AS BIGINT) AS routes_out, CAST(sum(i) AS BIGINT) AS routes_in,
       CAST(sum(p) AS BIGINT) AS published_out, count(DISTINCT dest) AS destinations,
       EXISTS (SELECT 1 FROM coords c WHERE c.ap_cd_val = sides.airport
               AND c.lat_deg IS NOT NULL AND c.lon_deg IS NOT NULL) AS has_coordinates
FROM sides WHERE airport IS NOT NULL GROUP BY airport
"""
