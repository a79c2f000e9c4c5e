"""Approximate queries checked against exact answers with their error bounds."""

from collections import Counter

from pyspark.sql import functions as F

from odflow.functions.text import iso_date
from odflow.plans import jobs
from odflow.sources.tables import load_tables


def _within(got, exact):
    errs = [abs(got[k] - exact[k]) for k in exact]
    loose = all(abs(got[k] - exact[k]) <= 0.15 * exact[k] + 2 for k in exact)
    tight = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)
    return loose and tight >= 0.99 * len(exact) and len(errs) == len(got)


def test_distinct_bookings_per_route(spark, odd_dir):
    seg = load_tables(spark, odd_dir).segments.filter(
        F.col("ORIG_AP_CD").isNotNull() & F.col("DESTN_AP_CD").isNotNull() & F.col("PNRHash").isNotNull()
    )
    exact = {(r[0], r[1]): r[2] for r in seg.groupBy("ORIG_AP_CD", "DESTN_AP_CD").agg(F.count_distinct("PNRHash")).collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_bookings_per_route(spark, odd_dir).collect()}
    assert set(got) == set(exact) and _within(got, exact)


def test_daily_distinct_bookings(spark, odd_dir):
    seg = load_tables(spark, odd_dir).segments.filter(F.col("PNRHash").isNotNull()).withColumn("d", iso_date("fl_dt"))
    exact = {r[0]: r[1] for r in seg.filter(F.col("d").isNotNull()).groupBy("d").agg(F.count_distinct("PNRHash")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_daily_distinct_bookings(spark, odd_dir).collect()}
    assert set(got) == set(exact) and _within(got, exact)


def test_booking_distance_quantiles(spark, odd_dir):
    totals = jobs.booking_distance_totals(spark, odd_dir)
    values = sorted(
        r[0] for r in totals.filter(F.col("id").isNotNull() & F.col("direct_displacement").isNotNull())
        .select("direct_displacement").collect()
    )
    n = len(values)
    got = sorted((r.quantile, r.value) for r in jobs.approx_booking_distance_quantiles(spark, odd_dir).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, v in got:
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_top_route_pairs(spark, odd_dir):
    seg = load_tables(spark, odd_dir).segments
    exact = Counter(
        (r[0], r[1]) for r in seg.select("ORIG_AP_CD", "DESTN_AP_CD").collect() if r[0] is not None and r[1] is not None
    )
    k = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    got = {(r[0], r[1]): r[2] for r in jobs.approx_top_route_pairs(spark, odd_dir).collect()}
    assert len(got) <= 20
    for pair, c in exact.items():
        if c > 1.02 * k:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.98 * k
        assert abs(est - exact[pair]) <= 0.01 * exact[pair]


def test_airport_clusters_cover_every_located_airport(spark, sf_small):
    got = jobs.airport_clusters(spark, sf_small)
    coords = jobs.airport_coordinates(spark, sf_small).filter(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull())
    assert got.count() == coords.count() == got.select("ap_cd_val").distinct().count()
    sizes = {r.region: r.region_airports for r in got.select("region", "region_airports").distinct().collect()}
    assert len(sizes) <= 8 and sum(sizes.values()) == got.count()
