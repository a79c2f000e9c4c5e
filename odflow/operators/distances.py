"""Coordinates and distances over the airport and route master tables.

These tables are small reference data; every result here is bounded by the
number of route rows or airports, never by booking volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.coordinates import (
    compat_degrees,
    great_circle_km,
    guarded_km_parsed,
    trusted_latitude,
    trusted_longitude,
)
from odflow.functions import duckdb_sql
from odflow.functions.text import is_airport_code
from odflow.operators.skew import broadcast_if_small

ROBUST_SCALE = 1.4826  # makes the median absolute deviation estimate a standard deviation


def normalize_coordinates(locations: DataFrame) -> DataFrame:
    """Every location row, with both texts parsed by the compat rule."""
    return locations.select(
        "ap_cd_val",
        "latitude",
        "longitude",
        compat_degrees("latitude", "S").alias("lat_deg"),
        compat_degrees("longitude", "W").alias("lon_deg"),
    )


def airport_coordinates(locations: DataFrame) -> DataFrame:
    """One trusted coordinate per airport code.

    Of a code's rows the lowest latitude text, then the lowest longitude text
    (NULLs last) is kept, and both values are parsed by the trusted rule.
    """
    keep = F.min_by(
        F.struct("latitude", "longitude"),
        F.struct(
            F.col("latitude").isNull(), "latitude", F.col("longitude").isNull(), "longitude"
        ),
    )
    picked = locations.groupBy("ap_cd_val").agg(keep.alias("k"))
    return picked.select(
        "ap_cd_val",
        F.col("k.latitude").alias("latitude"),
        F.col("k.longitude").alias("longitude"),
        trusted_latitude("k.latitude").alias("lat_deg"),
        trusted_longitude("k.longitude").alias("lon_deg"),
    )


def _route_location_combinations(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Each route row with every pair of its origin and destination location rows.

    A side without location rows contributes one row of NULL coordinates.
    Each location row's texts are parsed once by the compat rule
    (``*_lat_c``, ``*_lon_c``) before the joins.
    """
    parsed = locations.select(
        "ap_cd_val",
        "latitude",
        "longitude",
        compat_degrees("latitude", "S").alias("lat_c"),
        compat_degrees("longitude", "W").alias("lon_c"),
        compat_degrees("longitude", "S").alias("lon_as_lat_c"),
        compat_degrees("latitude", "W").alias("lat_as_lon_c"),
    )

    # one row per location row: the raw table bounds it
    small = broadcast_if_small(parsed, bound_by=locations)

    def side(prefix, key):
        return small.select(
            F.col("ap_cd_val").alias(key),
            F.col("latitude").alias(f"{prefix}_latitude"),
            F.col("longitude").alias(f"{prefix}_longitude"),
            F.col("lat_c").alias(f"{prefix}_lat_c"),
            F.col("lon_c").alias(f"{prefix}_lon_c"),
            F.col("lon_as_lat_c").alias(f"{prefix}_lon_as_lat_c"),
            F.col("lat_as_lon_c").alias(f"{prefix}_lat_as_lon_c"),
        )

    lo, ld = side("origin", "_o"), side("destination", "_d")
    r = routes.select("ID", "airport_origin_code", "airport_destination_code", "distance_in_km")
    return (
        r.join(lo, r["airport_origin_code"] == lo["_o"], "left")
        .join(ld, r["airport_destination_code"] == ld["_d"], "left")
        .drop("_o", "_d")
    )


def _swapped_guarded_km() -> "F.Column":
    """The fallback as the original queries call it: longitude in the latitude slots."""
    return guarded_km_parsed(
        "origin_longitude",
        "destination_longitude",
        "origin_lon_as_lat_c",
        "origin_lat_as_lon_c",
        "destination_lon_as_lat_c",
        "destination_lat_as_lon_c",
    )


def guarded_distances(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """The original fallback for every route row and location-row combination.

    As the original queries do, longitude is passed where the function
    expects latitude: ``h(origin lon, origin lat, destination lon, destination lat)``.
    """
    combos = _route_location_combinations(routes, locations)
    return combos.select(
        "ID",
        "origin_latitude",
        "origin_longitude",
        "destination_latitude",
        "destination_longitude",
        _swapped_guarded_km().alias("compat_km"),
    )


def resolved_route_distances(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Per route row, the distance each booked use of it adds to a total.

    ``combos`` is the number of location-row combinations the original joins
    produce; ``weight`` is the published km times ``combos``, or else the summed
    fallback over the combinations. Precomputing this per route row lets the
    booking jobs join segments to one row per route instead of repeating
    segment rows.
    """
    combos = _route_location_combinations(routes, locations).withColumn("compat_km", _swapped_guarded_km())
    per_route = combos.groupBy(
        "ID", "airport_origin_code", "airport_destination_code", "distance_in_km"
    ).agg(F.count(F.lit(1)).alias("combos"), F.sum("compat_km").alias("fallback_km"))
    return per_route.select(
        "ID",
        "airport_origin_code",
        "airport_destination_code",
        "distance_in_km",
        "combos",
        "fallback_km",
        F.coalesce(F.col("distance_in_km").cast("long") * F.col("combos"), F.col("fallback_km"))
        .cast("long")
        .alias("weight"),
    )


def _with_coordinates(df: DataFrame, coords: DataFrame, code_col: str, prefix: str) -> DataFrame:
    c = coords.select(
        F.col("ap_cd_val").alias(f"{prefix}_code"),
        F.col("lat_deg").alias(f"{prefix}_lat"),
        F.col("lon_deg").alias(f"{prefix}_lon"),
    )
    return df.join(c, df[code_col] == c[f"{prefix}_code"], "left").drop(f"{prefix}_code")


def airport_pair_distances(
    pairs: DataFrame, coords: DataFrame, a: str, b: str, out: str, bound_by: DataFrame | None = None
) -> DataFrame:
    """Add the trusted great-circle km between the airports in columns ``a`` and ``b``.

    ``coords`` (one row per airport) is broadcast to both lookups after one
    size check; ``bound_by`` may name the location table it was built from.
    """
    small = broadcast_if_small(coords.select("ap_cd_val", "lat_deg", "lon_deg"), bound_by=bound_by)
    df = _with_coordinates(pairs, small, a, "_ga")
    df = _with_coordinates(df, small, b, "_gb")
    return df.withColumn(
        out, great_circle_km("_ga_lat", "_ga_lon", "_gb_lat", "_gb_lon")
    ).drop("_ga_lat", "_ga_lon", "_gb_lat", "_gb_lon")


def great_circle_distances(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Correct great-circle km for every distinct directed pair of the route master."""
    pairs = routes.select("airport_origin_code", "airport_destination_code").distinct()
    return airport_pair_distances(
        pairs, airport_coordinates(locations), "airport_origin_code", "airport_destination_code", "gc_km",
        bound_by=locations,
    ).select("airport_origin_code", "airport_destination_code", "gc_km")


def corrected_route_distances(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Per route row: published km, else the correct great-circle km (may be NULL)."""
    gc = great_circle_distances(routes, locations)
    r = routes.join(broadcast_if_small(gc, bound_by=routes), ["airport_origin_code", "airport_destination_code"], "left")
    return r.withColumn("weight", F.coalesce(F.col("distance_in_km"), F.col("gc_km")).cast("long"))


def fallback_compat_vs_corrected(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Unpublished routes: the original fallback next to the correct distance."""
    resolved = resolved_route_distances(routes.filter(F.col("distance_in_km").isNull()), locations)
    gc = great_circle_distances(routes, locations)
    joined = resolved.join(broadcast_if_small(gc, bound_by=routes), ["airport_origin_code", "airport_destination_code"], "left")
    return joined.select(
        "ID",
        "airport_origin_code",
        "airport_destination_code",
        F.col("fallback_km").alias("compat_km"),
        "gc_km",
        F.when(F.col("gc_km").isNull(), "missing")
        .when(F.col("fallback_km") == F.col("gc_km"), "equal")
        .otherwise("differs")
        .alias("status"),
    )


def route_distance_deviation(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Published km over great-circle km for every route row that has both."""
    gc = great_circle_distances(routes, locations)
    joined = routes.filter(F.col("distance_in_km") > 0).join(
        broadcast_if_small(gc.filter(F.col("gc_km") > 0), bound_by=routes),
        ["airport_origin_code", "airport_destination_code"],
    )
    return joined.select(
        "ID",
        "airport_origin_code",
        "airport_destination_code",
        "distance_in_km",
        "gc_km",
        (F.col("distance_in_km").cast("double") / F.col("gc_km")).alias("ratio"),
    )


def distance_outlier_routes(routes: DataFrame, locations: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Route rows whose distance ratio has a robust z-score above ``threshold``.

    The median and the median absolute deviation are exact; the input is the
    route master, whose size does not grow with bookings.
    """
    dev = route_distance_deviation(routes, locations)
    m = dev.agg(F.median("ratio")).first()[0]
    if m is None:
        return dev.select("ID", "airport_origin_code", "airport_destination_code", "ratio").withColumn(
            "score", F.lit(None).cast("double")
        ).limit(0)
    s = dev.agg(F.median(F.abs(F.col("ratio") - F.lit(m)))).first()[0]
    scored = dev.withColumn(
        "score",
        (F.col("ratio") - F.lit(m)) / F.lit(ROBUST_SCALE * s) if s else F.lit(None).cast("double"),
    )
    return scored.filter(F.abs("score") > threshold).select(
        "ID", "airport_origin_code", "airport_destination_code", "ratio", "score"
    )


def route_distance_model(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Least-squares line from great-circle km to published km, and its predictions.

    Trained on route rows with a positive published distance and a positive
    great-circle distance; predicts every unpublished row with a known
    great-circle distance.
    """
    gc = broadcast_if_small(great_circle_distances(routes, locations), bound_by=routes)
    with_gc = routes.join(gc, ["airport_origin_code", "airport_destination_code"], "left")
    fit = (
        with_gc.filter((F.col("distance_in_km") > 0) & (F.col("gc_km") > 0))
        .agg(
            F.regr_intercept(F.col("distance_in_km").cast("double"), F.col("gc_km").cast("double")).alias("a"),
            F.regr_slope(F.col("distance_in_km").cast("double"), F.col("gc_km").cast("double")).alias("b"),
        )
        .first()
    )
    a, b = fit["a"], fit["b"]
    todo = with_gc.filter(F.col("distance_in_km").isNull() & F.col("gc_km").isNotNull())
    return todo.select(
        "ID",
        "gc_km",
        F.lit(a).cast("double").alias("intercept"),
        F.lit(b).cast("double").alias("slope"),
        (F.lit(a).cast("double") + F.lit(b).cast("double") * F.col("gc_km")).alias("predicted_km"),
    )


def location_quality(locations: DataFrame) -> DataFrame:
    """Per airport code: rows, distinct texts, parseable rows and conflicts."""
    parsed = locations.select(
        "ap_cd_val",
        "latitude",
        "longitude",
        trusted_latitude("latitude").alias("lat_deg"),
        trusted_longitude("longitude").alias("lon_deg"),
    )
    ok = F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull()
    return parsed.groupBy("ap_cd_val").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("latitude", "longitude")).alias("distinct_texts"),
        F.count(F.when(ok, 1)).alias("parsed_rows"),
        (F.count_distinct(F.when(ok, F.struct("lat_deg", "lon_deg"))) > 1).alias("conflicting"),
        is_airport_code(F.col("ap_cd_val")).alias("clean_code"),
    )



# DuckDB SQL stating each query's result over tables named as the inputs.

NORMALIZE_COORDINATES_SQL = f"""
SELECT ap_cd_val, latitude, longitude,
       {duckdb_sql.compat_degrees('latitude', 'S')} AS lat_deg,
       {duckdb_sql.compat_degrees('longitude', 'W')} AS lon_deg
FROM airport_locations
"""

AIRPORT_COORDINATES_SQL = f"""
WITH {duckdb_sql.AIRPORT_COORDINATES_CTE.strip()}
SELECT * FROM coords
"""

GUARDED_DISTANCES_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()}
SELECT ID, origin_latitude, origin_longitude, destination_latitude, destination_longitude, compat_km
FROM guarded
"""

HAVERSINE_SQL_FUNCTION_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()}
SELECT ID, {duckdb_sql.guarded_km('origin_latitude', 'origin_longitude', 'destination_latitude', 'destination_longitude')} AS km
FROM combos
"""

RESOLVED_ROUTE_DISTANCES_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()}
SELECT * FROM resolved
"""

GREAT_CIRCLE_DISTANCES_SQL = f"""
WITH {duckdb_sql.GREAT_CIRCLE_CTE.strip()}
SELECT * FROM gc
"""

FALLBACK_COMPAT_VS_CORRECTED_SQL = f"""
WITH {duckdb_sql.RESOLVED_ROUTES_CTE.strip()}, {duckdb_sql.GREAT_CIRCLE_CTE.strip()}
SELECT r.ID, r.airport_origin_code, r.airport_destination_code, r.fallback_km AS compat_km, g.gc_km,
       CASE WHEN g.gc_km IS NULL THEN 'missing' WHEN r.fallback_km = g.gc_km THEN 'equal' ELSE 'differs' END AS status
FROM resolved r LEFT JOIN gc g USING (airport_origin_code, airport_destination_code)
WHERE r.distance_in_km IS NULL
"""

ROUTE_DISTANCE_DEVIATION_SQL = f"""
WITH {duckdb_sql.GREAT_CIRCLE_CTE.strip()}
SELECT r.ID, r.airport_origin_code, r.airport_destination_code, r.distance_in_km, g.gc_km,
       CAST(r.distance_in_km AS DOUBLE) / g.gc_km AS ratio
FROM route_distances r JOIN gc g USING (airport_origin_code, airport_destination_code)
WHERE r.distance_in_km > 0 AND g.gc_km > 0
"""

DISTANCE_OUTLIER_ROUTES_SQL = f"""
WITH dev AS ({ROUTE_DISTANCE_DEVIATION_SQL}),
m AS (SELECT median(ratio) AS m FROM dev),
s AS (SELECT median(abs(ratio - m.m)) AS s FROM dev, m),
scored AS (SELECT dev.*, (ratio - m.m) / (1.4826 * s.s) AS score FROM dev, m, s WHERE s.s <> 0)
SELECT ID, airport_origin_code, airport_destination_code, ratio, score FROM scored WHERE abs(score) > 5
"""

ROUTE_DISTANCE_MODEL_SQL = f"""
WITH {duckdb_sql.GREAT_CIRCLE_CTE.strip()},
r AS (SELECT route_distances.*, gc.gc_km FROM route_distances LEFT JOIN gc USING (airport_origin_code, airport_destination_code)),
fit AS (SELECT regr_intercept(CAST(distance_in_km AS DOUBLE), CAST(gc_km AS DOUBLE)) AS a,
               regr_slope(CAST(distance_in_km AS DOUBLE), CAST(gc_km AS DOUBLE)) AS b
        FROM r WHERE distance_in_km > 0 AND gc_km > 0)
SELECT ID, gc_km, a AS intercept, b AS slope, a + b * gc_km AS predicted_km
FROM r, fit WHERE distance_in_km IS NULL AND gc_km IS NOT NULL
"""

LOCATION_QUALITY_SQL = f"""
WITH p AS (
  SELECT ap_cd_val, latitude, longitude,
         {duckdb_sql.trusted_degrees('latitude', 'N', 'S')} AS lat_deg,
         {duckdb_sql.trusted_degrees('longitude', 'E', 'W')} AS lon_deg
  FROM airport_locations
)
SELECT ap_cd_val, count(*) AS "rows",
       count(DISTINCT (coalesce(latitude, chr(1)) , coalesce(longitude, chr(1)), latitude IS NULL, longitude IS NULL)) AS distinct_texts,
       count(*) FILTER (WHERE lat_deg IS NOT NULL AND lon_deg IS NOT NULL) AS parsed_rows,
       count(DISTINCT (lat_deg, lon_deg)) FILTER (WHERE lat_deg IS NOT NULL AND lon_deg IS NOT NULL) > 1 AS conflicting,
       coalesce(regexp_full_match(ap_cd_val, '[A-Z]{{3}}'), false) AS clean_code
FROM p GROUP BY ap_cd_val
"""
