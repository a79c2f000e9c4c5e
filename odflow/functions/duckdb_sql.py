"""The coordinate and distance rules written as DuckDB SQL text.

The SQL statements kept beside each query state what the query returns in
an independent engine; these snippets let them spell the parsing rules
once. Arguments are SQL expressions.
"""

from __future__ import annotations


def compat_degrees(x: str, negative_letter: str) -> str:
    body = f"(CASE WHEN length({x}) = 0 THEN '' ELSE substr({x}, 1, length({x}) - 1) END)"
    parts = f"string_split({body}, '.')"

    def field(i):
        return f"CAST(TRY_CAST(regexp_replace({parts}[{i}], '\\s', '', 'g') AS INTEGER) AS DOUBLE)"

    value = f"({field(1)} + {field(2)} / 60.0 + {field(3)} / 3600.0)"
    ok = (
        f"len({parts}) >= 3 AND list_bool_and(list_transform({parts}, "
        f"lambda f: regexp_full_match(f, '\\s*[+-]?[0-9]{{1,9}}\\s*')))"
    )
    return (
        f"(CASE WHEN {x} IS NOT NULL AND {ok} THEN CASE WHEN right({x}, 1) = '{negative_letter}' "
        f"THEN -{value} ELSE {value} END END)"
    )


def _haversine_x(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )


def guarded_km(a: str, b: str, c: str, d: str) -> str:
    """h(a, b, c, d): the original guarded fallback, -1 on any failure."""
    x = _haversine_x(
        compat_degrees(a, "S"), compat_degrees(b, "W"), compat_degrees(c, "S"), compat_degrees(d, "W")
    )
    return (
        f"(CASE WHEN {a} IS NULL OR {c} IS NULL THEN -1 WHEN {a} = {c} THEN 0 "
        f"WHEN {x} IS NULL OR isnan({x}) OR {x} < 0 OR {x} > 1 THEN -1 "
        f"ELSE CAST(trunc(6371.0 * (2.0 * atan2(sqrt({x}), sqrt(1.0 - {x})))) AS INTEGER) END)"
    )


def trusted_degrees(x: str, positive_letter: str, negative_letter: str) -> str:
    t = f"trim({x})"
    field = "[+-]?[0-9]{1,9}"
    pattern = f"{field}([.]{field}){{2,}}[.]?[{positive_letter}{negative_letter}]"
    parts = f"string_split(regexp_replace({t}, '[.]?[A-Z]$', ''), '.')"

    def f(i):
        return f"CAST(CAST({parts}[{i}] AS INTEGER) AS DOUBLE)"

    value = f"({f(1)} + {f(2)} / 60.0 + {f(3)} / 3600.0)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN CASE WHEN right({t}, 1) = "
        f"'{negative_letter}' THEN -{value} ELSE {value} END END)"
    )


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    x = _haversine_x(lat1, lon1, lat2, lon2)
    cx = f"least(greatest({x}, 0.0), 1.0)"
    return (
        f"(CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL THEN NULL "
        f"ELSE CAST(trunc(6371.0 * (2.0 * atan2(sqrt({cx}), sqrt(1.0 - {cx})))) AS INTEGER) END)"
    )


ISO_DATE = (
    "(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)"
)


def iso_date(x: str) -> str:
    return ISO_DATE.format(x=x)


# Weighted route rows by the original rules: published km times location-row
# combinations, else the summed guarded fallback (longitude passed first).
RESOLVED_ROUTES_CTE = f"""
combos AS (
  SELECT r.ID, r.airport_origin_code, r.airport_destination_code, r.distance_in_km,
         lo.latitude AS origin_latitude, lo.longitude AS origin_longitude,
         ld.latitude AS destination_latitude, ld.longitude AS destination_longitude
  FROM route_distances r
  LEFT JOIN airport_locations lo ON r.airport_origin_code = lo.ap_cd_val
  LEFT JOIN airport_locations ld ON r.airport_destination_code = ld.ap_cd_val
),
guarded AS (
  SELECT *, {guarded_km('origin_longitude', 'origin_latitude', 'destination_longitude', 'destination_latitude')} AS compat_km
  FROM combos
),
resolved AS (
  SELECT ID, airport_origin_code, airport_destination_code, distance_in_km,
         CAST(count(*) AS BIGINT) AS combos,
         CAST(sum(compat_km) AS BIGINT) AS fallback_km,
         CAST(coalesce(CAST(distance_in_km AS BIGINT) * count(*), sum(compat_km)) AS BIGINT) AS weight
  FROM guarded
  GROUP BY ID, airport_origin_code, airport_destination_code, distance_in_km
)"""

# One trusted coordinate per airport code.
AIRPORT_COORDINATES_CTE = f"""
picked AS (
  SELECT ap_cd_val,
         arg_min_null(latitude, ((latitude IS NULL)::INT, latitude, (longitude IS NULL)::INT, longitude)) AS latitude,
         arg_min_null(longitude, ((latitude IS NULL)::INT, latitude, (longitude IS NULL)::INT, longitude)) AS longitude
  FROM airport_locations GROUP BY ap_cd_val
),
coords AS (
  SELECT ap_cd_val, latitude, longitude,
         {trusted_degrees('latitude', 'N', 'S')} AS lat_deg,
         {trusted_degrees('longitude', 'E', 'W')} AS lon_deg
  FROM picked
)"""

GREAT_CIRCLE_CTE = f"""
{AIRPORT_COORDINATES_CTE},
gc AS (
  SELECT p.airport_origin_code, p.airport_destination_code,
         {great_circle_km('a.lat_deg', 'a.lon_deg', 'b.lat_deg', 'b.lon_deg')} AS gc_km
  FROM (SELECT DISTINCT airport_origin_code, airport_destination_code FROM route_distances) p
  LEFT JOIN coords a ON p.airport_origin_code = a.ap_cd_val
  LEFT JOIN coords b ON p.airport_destination_code = b.ap_cd_val
)"""


def report_select(legs: str, exceptions: str, totals: str) -> str:
    """The 13 report columns over CTEs of legs, exceptions and booking totals."""
    return f"""
SELECT l.PNRHash AS PNR, l.OPT_ALN_CD AS IssueAirlineCode, l.SEG_SEQ_NBR AS SegSequenceNumber,
       l.ID AS true_od, CASE WHEN l.OPT_ALN_CD = 'EY' THEN l.ID END AS online_od,
       l.airport_origin_code AS point_of_commencement, l.airport_destination_code AS point_of_finish,
       l.distance_in_km,
       l.airport_origin_code || '-' || l.OPT_ALN_CD || '-' || l.airport_destination_code AS true_od_iteinerary,
       CASE WHEN l.OPT_ALN_CD = 'EY' THEN l.airport_origin_code || '-' || l.OPT_ALN_CD || '-' || l.airport_destination_code END AS online_od_iteinerary,
       CASE WHEN t.t < t.a THEN 'Circuit rule' ELSE 'Default rule' END AS true_od__break_reason,
       t.t AS true_od_distance,
       CASE WHEN l.OPT_ALN_CD = 'EY' THEN t.t END AS online_od_distance
FROM {legs} l
LEFT JOIN {totals} t ON l.PNRHash = t.PNRHash
LEFT JOIN {exceptions} e ON l.ORIG_AP_CD = e.orig AND l.DESTN_AP_CD = e.dest"""
