"""Degree-minute-second parsing and great-circle distances as Column expressions.

Two parsing rules exist side by side:

* the *compat* rule reproduces the original job's fallback exactly, defects
  included: the last character is always dropped as the hemisphere letter,
  so the documented dotted form ``50.30.0.N`` fails to parse;
* the *trusted* rule accepts both ``50.30.0N`` and ``50.30.0.N`` and signs
  by an upper-case hemisphere letter of the right axis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# One field of a compat coordinate: optional sign, 1-9 ASCII digits, spaces around.
_COMPAT_FIELD = r"^\s*[+-]?[0-9]{1,9}\s*$"

# A trusted coordinate: three or more dot-separated signed integers, an
# optional dot, then the hemisphere letter.
_TRUSTED_FIELD = r"[+-]?[0-9]{1,9}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compat_degrees(text, negative_letter: str) -> Column:
    """Parse by the original rule; NULL for NULL input or any parse failure.

    The last character is removed whatever it is, the rest is split on '.',
    there must be at least three fields, every field must be an integer and
    the first three give ``deg + min/60 + sec/3600``. Only the exact
    upper-case ``negative_letter`` negates.
    """
    s = _col(text)
    body = F.substring(s, F.lit(1), F.length(s) - 1)
    fields = F.split(body, r"\.", -1)
    ok = (F.size(fields) >= 3) & F.forall(fields, lambda f: f.rlike(_COMPAT_FIELD))

    def field(i):
        return F.regexp_replace(F.get(fields, i), r"\s", "").try_cast("int").cast("double")

    value = field(0) + field(1) / F.lit(60.0) + field(2) / F.lit(3600.0)
    signed = F.when(F.substring(s, -1, 1) == negative_letter, -value).otherwise(value)
    return F.when(s.isNotNull() & ok, signed)


def trusted_degrees(text, positive_letter: str, negative_letter: str) -> Column:
    """Parse the compact and the dotted form; NULL if the text is anything else."""
    s = F.trim(_col(text))
    pattern = (
        rf"^{_TRUSTED_FIELD}(\.{_TRUSTED_FIELD}){{2,}}\.?[{positive_letter}{negative_letter}]\z"
    )
    head = rf"^({_TRUSTED_FIELD})\.({_TRUSTED_FIELD})\.({_TRUSTED_FIELD})"

    def field(i):
        return F.regexp_extract(s, head, i).try_cast("int").cast("double")

    value = field(1) + field(2) / F.lit(60.0) + field(3) / F.lit(3600.0)
    signed = F.when(F.substring(s, -1, 1) == negative_letter, -value).otherwise(value)
    return F.when(s.rlike(pattern), signed)


def trusted_latitude(text) -> Column:
    return trusted_degrees(text, "N", "S")


def trusted_longitude(text) -> Column:
    return trusted_degrees(text, "E", "W")


def _haversine_core(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The haversine term x for angles in degrees."""
    p, q = F.radians(lat1), F.radians(lat2)
    u, v = F.radians(lon1), F.radians(lon2)
    return F.pow(F.sin((q - p) / 2), 2) + F.cos(p) * F.cos(q) * F.pow(F.sin((v - u) / 2), 2)


def _km_from_x(x: Column) -> Column:
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.atan2(F.sqrt(x), F.sqrt(F.lit(1.0) - x)))


def guarded_km(a, b, c, d) -> Column:
    """The original job's guarded distance function ``h(a, b, c, d)`` as an int.

    ``a`` and ``c`` are read as latitudes (negated by 'S'), ``b`` and ``d`` as
    longitudes (negated by 'W'). -1 when ``a`` or ``c`` is NULL, 0 when they are
    the same text, -1 for any parse failure or a non-number; otherwise the
    haversine distance on a 6371 km sphere truncated toward zero.
    """
    a, b, c, d = _col(a), _col(b), _col(c), _col(d)
    return guarded_km_parsed(
        a, c, compat_degrees(a, "S"), compat_degrees(b, "W"), compat_degrees(c, "S"), compat_degrees(d, "W")
    )


def guarded_km_parsed(a, c, pa, pb, pc, pd) -> Column:
    """:func:`guarded_km` from the raw texts ``a``, ``c`` and all four parsed values.

    Lets a job parse each location row once and reuse the degrees for every
    route that touches the airport.
    """
    a, c = _col(a), _col(c)
    km = _km_from_x(_haversine_core(_col(pa), _col(pb), _col(pc), _col(pd)))
    whole = F.when(~F.isnan(km), km.try_cast("int"))
    return (
        F.when(a.isNull() | c.isNull(), F.lit(-1))
        .when(a == c, F.lit(0))
        .otherwise(F.coalesce(whole, F.lit(-1)))
        .cast("int")
    )


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle km between points in signed decimal degrees, truncated.

    The haversine term is clamped to [0, 1] so rounding cannot produce a NaN;
    the result is NULL when any coordinate is NULL.
    """
    lat1, lon1, lat2, lon2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    x = _haversine_core(lat1, lon1, lat2, lon2)
    clamped = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
    return _km_from_x(clamped).cast("int")


def _compat_degrees_sql(x: str, negative_letter: str) -> str:
    fields = f"split(substring({x}, 1, length({x}) - 1), '[.]', -1)"

    def field(i):
        return (
            f"CAST(try_cast(regexp_replace(try_element_at({fields}, {i}), '\\\\s', '') AS INT)"
            " AS DOUBLE)"
        )

    value = f"({field(1)} + {field(2)} / 60.0 + {field(3)} / 3600.0)"
    ok = (
        f"size({fields}) >= 3 AND forall({fields}, f -> f rlike '^\\\\s*[+-]?[0-9]{{1,9}}\\\\s*$')"
    )
    return (
        f"CASE WHEN {x} IS NOT NULL AND {ok} THEN "
        f"CASE WHEN substring({x}, -1, 1) = '{negative_letter}' THEN -{value} ELSE {value} END END"
    )


def guarded_km_sql(a: str = "lat1", b: str = "lon1", c: str = "lat2", d: str = "lon2") -> str:
    """SQL text of :func:`guarded_km` over four string arguments."""
    pa, pb = _compat_degrees_sql(a, "S"), _compat_degrees_sql(b, "W")
    pc, pd = _compat_degrees_sql(c, "S"), _compat_degrees_sql(d, "W")
    x = (
        f"pow(sin((radians({pc}) - radians({pa})) / 2), 2) + cos(radians({pa})) * "
        f"cos(radians({pc})) * pow(sin((radians({pd}) - radians({pb})) / 2), 2)"
    )
    km = f"({EARTH_RADIUS_KM} * (2.0 * atan2(sqrt({x}), sqrt(1.0 - ({x})))))"
    return (
        f"CAST(CASE WHEN {a} IS NULL OR {c} IS NULL THEN -1 WHEN {a} = {c} THEN 0 "
        f"ELSE coalesce(CASE WHEN NOT isnan({km}) THEN try_cast({km} AS INT) END, -1) END AS INT)"
    )


def register_haversine(spark, name: str = "haversine") -> str:
    """Register ``name(lat1, lon1, lat2, lon2)`` for SQL in this session.

    It is a SQL function, not a Python UDF: Spark inlines its body into each
    calling query, where it runs in generated JVM code.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lat1 STRING, lon1 STRING, lat2 STRING, lon2 STRING) RETURNS INT "
        f"RETURN {guarded_km_sql()}"
    )
    return name
