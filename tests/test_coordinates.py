"""Coordinate parsing and distances against plain-Python statements of the rules.

Inputs are generated, many of them deliberately malformed, to show that no
text makes a job fail and that both parsing rules hold on odd input.
"""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from odflow.functions.coordinates import compat_degrees, great_circle_km, guarded_km, trusted_degrees

FIELD = re.compile(r"\s*[+-]?[0-9]{1,9}\s*", re.ASCII)
TRUSTED = re.compile(r"[+-]?[0-9]{1,9}(\.[+-]?[0-9]{1,9}){2,}\.?[NSEW]", re.ASCII)


def compat_rule(text, negative):
    if text is None:
        return None
    fields = text[:-1].split(".")
    if len(fields) < 3 or not all(FIELD.fullmatch(f) for f in fields):
        return None
    value = int(fields[0]) + int(fields[1]) / 60 + int(fields[2]) / 3600
    return -value if text[-1:] == negative else value


def trusted_rule(text, positive, negative):
    if text is None:
        return None
    t = text.strip(" ")
    if not TRUSTED.fullmatch(t) or t[-1] not in (positive, negative):
        return None
    body = t[:-1].rstrip(".") if t[-2:-1] == "." else t[:-1]
    f = body.split(".")
    value = int(f[0]) + int(f[1]) / 60 + int(f[2]) / 3600
    return -value if t[-1] == negative else value


def guarded_rule(a, b, c, d):
    if a is None or c is None:
        return -1, None
    if a == c:
        return 0, None
    p = [compat_rule(a, "S"), compat_rule(b, "W"), compat_rule(c, "S"), compat_rule(d, "W")]
    if any(v is None for v in p):
        return -1, None
    la1, lo1, la2, lo2 = map(math.radians, p)
    x = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    if x < 0 or x > 1:
        return -1, None
    km = 6371 * (2 * math.atan2(math.sqrt(x), math.sqrt(1 - x)))
    return int(km), km


def dms(draw_sign=True):
    num = st.integers(min_value=0, max_value=200).map(str)
    sign = st.sampled_from(["", "+", "-"]) if draw_sign else st.just("")
    letter = st.sampled_from(list("NSEWnsx.0 "))
    return st.builds(
        lambda s, a, b, c, extra, dot, h, pad: f"{pad}{s}{a}.{b}.{c}{extra}{dot}{h}{pad}",
        sign, num, num, num, st.sampled_from(["", ".7", ".x"]), st.sampled_from(["", "."]), letter,
        st.sampled_from(["", " "]),
    )


TEXT = st.one_of(st.none(), dms(), st.text(alphabet="0123456789.+- NSEWx", max_size=14))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=120))
def test_compat_parse_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", compat_degrees("t", "S").alias("v")).collect()
    for row in got:
        expected = compat_rule(row.t, "S")
        assert (row.v is None) == (expected is None), row.t
        if expected is not None:
            assert math.isclose(row.v, expected, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=120))
def test_trusted_parse_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", trusted_degrees("t", "N", "S").alias("v")).collect()
    for row in got:
        expected = trusted_rule(row.t, "N", "S")
        assert (row.v is None) == (expected is None), row.t
        if expected is not None:
            assert math.isclose(row.v, expected, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT, TEXT), min_size=40, max_size=80))
def test_guarded_distance_rule(spark, quads):
    df = spark.createDataFrame(quads, "a string, b string, c string, d string")
    got = df.select("a", "b", "c", "d", guarded_km("a", "b", "c", "d").alias("km")).collect()
    for row in got:
        expected, exact = guarded_rule(row.a, row.b, row.c, row.d)
        near_whole = exact is not None and abs(exact - round(exact)) < 1e-6
        assert row.km == expected or (near_whole and abs(row.km - expected) == 1), (row, expected)


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)
        ),
        min_size=20,
        max_size=60,
    )
)
def test_great_circle_laws(spark, points):
    df = spark.createDataFrame(points, "a double, b double, c double, d double")
    rows = df.select(
        great_circle_km("a", "b", "c", "d").alias("ab"),
        great_circle_km("c", "d", "a", "b").alias("ba"),
        great_circle_km("a", "b", "a", "b").alias("same"),
    ).collect()
    for r in rows:
        assert abs(r.ab - r.ba) <= 1
        assert r.same == 0
        assert 0 <= r.ab <= 20015
