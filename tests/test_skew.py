import random

from odflow import schemas
from odflow.operators import quality, sequences, skew
from odflow.operators.skew import HotKeys, broadcast_if_small, find_hot_keys, salted_join
from odflow.sources.tables import load_tables
from tests.conftest import as_bag
from pyspark.sql import functions as F


def test_placeholder_booking_is_hot(spark, sf_small):
    segments = load_tables(spark, sf_small).segments
    top = segments.groupBy("PNRHash").count().orderBy(F.col("count").desc()).first()
    hot = find_hot_keys(segments, ["PNRHash"])
    assert top["PNRHash"] in [r[0] for r in hot.rows]
    assert len(hot.rows) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(5)
    keys = ["a", "b", "c", None]
    big = spark.createDataFrame(
        [(rnd.choice(keys + ["a"] * 6), rnd.randint(0, 9)) for _ in range(400)], "k string, v int"
    )
    small = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4)], "k string, w int")
    hot = HotKeys(("k",), (("a", 4), (None, 3)))
    for how in ["inner", "left", "left_anti", "left_semi"]:
        plain = big.join(small, ["k"], how).collect()
        salted = salted_join(big, small, ["k"], how, hot).collect()
        assert as_bag(plain) == as_bag(salted), how


def test_broadcast_only_below_bound(spark):
    df = spark.range(100)
    assert "Hint broadcast" in str(broadcast_if_small(df, 1000)._jdf.queryExecution().logical())
    assert "Hint broadcast" not in str(broadcast_if_small(df, 10)._jdf.queryExecution().logical())


def test_ordered_scan_crosses_buckets(spark):
    # one key of 500 rows spread over several range partitions, plus small keys
    rows = [("hot", i) for i in range(500)] + [(f"k{i % 7}", i) for i in range(70)]
    df = spark.createDataFrame(rows, "key string, n int")
    ranked = sequences.range_buckets(df, "key", ["n"], partitions=8)
    assert ranked.filter(F.col("key") == "hot").select("_bucket").distinct().count() > 1
    prev = sequences.with_previous(ranked, "key", ["n"])
    total = sequences.running_sum(prev, "key", F.lit(1), "k")
    got = {(r.key, r.n): (r.prev_n, r.k, r._first) for r in total.collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        ns = sorted(n for k, n in rows if k == key)
        for i, n in enumerate(ns):
            expected[(key, n)] = (ns[i - 1] if i else None, i + 1, i == 0)
    assert got == expected
    nxt = sequences.with_next(ranked, "key", ["n"])
    got_next = {(r.key, r.n): (r.next_n, r._last) for r in nxt.collect()}
    for key in {k for k, _ in rows}:
        ns = sorted(n for k, n in rows if k == key)
        for i, n in enumerate(ns):
            assert got_next[(key, n)] == ((ns[i + 1] if i + 1 < len(ns) else None), i + 1 == len(ns))


def test_report_with_salting_matches_plain(spark, sf_small):
    from odflow.plans import report

    tables = load_tables(spark, sf_small)
    hot = report.booking_hot_keys(tables.segments)
    assert hot
    salted = report.od_report(tables).collect()
    plain = report.od_report(tables, hot=HotKeys(("PNRHash",), ())).collect()
    assert as_bag(salted) == as_bag(plain)


def test_tasks_of_an_ordered_scan_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    df = spark.createDataFrame([("hot" if i % 5 == 0 else f"k{i}", i) for i in range(2000)], "key string, n int")
    ranked = sequences.range_buckets(df, "key", ["n"])
    tasks = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 2000
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(tasks) < 250


def test_tasks_that_count_duplicates_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    rows = [(f"B{i % 1000}", "1", "AAA", "BBB", "EY", "100", "EY", "2026-01-01") for i in range(2000)]
    found = quality.segment_duplicates(spark.createDataFrame(rows, schemas.SEGMENTS))
    tasks = found.groupBy(F.spark_partition_id()).agg(F.sum("copies").alias("rows")).collect()
    assert sum(r["rows"] for r in tasks) == 2000
    assert len(tasks) > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
