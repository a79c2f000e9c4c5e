from pyspark.sql import functions as F

from odflow.functions.coordinates import great_circle_km, guarded_km, register_haversine
from odflow.operators import bookings, distances
from odflow.operators.skew import HotKeys
from odflow.plans import report
from tests.conftest import as_bag
from tests.golden import (
    EXPECTED_DISTANCES,
    EXPECTED_REPORT,
    EXPECTED_ROUTE_TOTALS,
    LOCATIONS,
    golden_tables,
)


def test_report_compat_golden(spark):
    got = report.od_report(golden_tables(spark)).collect()
    assert as_bag(got) == as_bag(EXPECTED_REPORT)


def test_report_with_forced_salting_is_unchanged(spark):
    # every booking made hot, so every join-back row goes through the salted path
    hot = HotKeys(("PNRHash",), tuple((p, 3) for p in ["P1", "P2", "P3", "P5", "P7", None]))
    got = report.od_report(golden_tables(spark), hot=hot).collect()
    assert as_bag(got) == as_bag(EXPECTED_REPORT)


def test_interactive_repeats_duplicate_location_rows(spark):
    got = report.od_report_interactive(golden_tables(spark)).collect()
    expected = EXPECTED_REPORT + [r for r in EXPECTED_REPORT if r[0] == "P10"]
    assert as_bag(got) == as_bag(expected)


def test_route_totals_golden(spark):
    t = golden_tables(spark)
    weights = distances.resolved_route_distances(t.routes, t.locations)
    got = bookings.route_total_distance(t.segments, weights).collect()
    assert as_bag(got) == as_bag(EXPECTED_ROUTE_TOTALS)


def _coords(spark):
    loc = {code: (lat, lon) for code, lat, lon in LOCATIONS}
    rows = [(o, d, *loc.get(o, (None, None)), *loc.get(d, (None, None))) for o, d, *_ in EXPECTED_DISTANCES]
    return spark.createDataFrame(rows, "o string, d string, olat string, olon string, dlat string, dlon string")


def test_guarded_distance_both_argument_orders(spark):
    df = _coords(spark).select(
        "o",
        "d",
        guarded_km("olat", "olon", "dlat", "dlon").alias("declared"),
        guarded_km("olon", "olat", "dlon", "dlat").alias("compat"),
    )
    got = {(r.o, r.d): (r.declared, r.compat) for r in df.collect()}
    assert got == {(o, d): (a, b) for o, d, a, b, _ in EXPECTED_DISTANCES}


def test_sql_function_equals_column_expression(spark):
    register_haversine(spark)
    _coords(spark).createOrReplaceTempView("golden_pairs")
    got = spark.sql("SELECT o, d, haversine(olat, olon, dlat, dlon) AS km FROM golden_pairs").collect()
    assert {(r.o, r.d): r.km for r in got} == {(o, d): a for o, d, a, _, _ in EXPECTED_DISTANCES}


def test_corrected_distances(spark):
    t = golden_tables(spark)
    coords = distances.airport_coordinates(t.locations)
    pairs = spark.createDataFrame([(o, d) for o, d, *_ in EXPECTED_DISTANCES], "o string, d string")
    got = distances.airport_pair_distances(pairs, coords, "o", "d", "km").collect()
    assert {(r.o, r.d): r.km for r in got} == {(o, d): c for o, d, _, _, c in EXPECTED_DISTANCES}


def test_great_circle_laws(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 180.0), (90.0, 0.0, -90.0, 0.0), (12.5, 45.0, 12.5, 45.0), (10.0, 20.0, -30.0, 100.0)],
        "a double, b double, c double, d double",
    )
    rows = df.select(
        great_circle_km("a", "b", "c", "d").alias("ab"), great_circle_km("c", "d", "a", "b").alias("ba")
    ).collect()
    assert all(r.ab == r.ba for r in rows)
    assert rows[2].ab == 0
    assert all(0 <= r.ab <= 20015 for r in rows)
    assert rows[0].ab == 20015


def test_corrected_report_skips_unknown_distances(spark):
    got = report.od_report(golden_tables(spark), mode=report.CORRECTED)
    p5 = got.filter(F.col("PNR") == "P5").select("true_od_distance").distinct().collect()
    # CCC-ZZZ has no coordinates, so only the published 500 counts
    assert [r[0] for r in p5] == [500]
    p6 = got.filter(F.col("PNR") == "P6").count()
    assert p6 == 1
