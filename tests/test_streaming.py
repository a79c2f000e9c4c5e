"""Streaming jobs: results after each run, and resuming from a checkpoint.

The stored tables are cut into several files that arrive in two waves; the
second run starts from the first run's checkpoint and must neither lose nor
repeat input.
"""

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from odflow.operators import changes
from odflow.plans import jobs, report
from odflow.sources.tables import OdTables, load_tables
from odflow.streaming import feeds
from tests.conftest import as_bag


def _slices(path, parts):
    table = pq.read_table(path)
    step = (table.num_rows + parts - 1) // parts
    return [table.slice(i * step, step) for i in range(parts)]


def _arrive(slices, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(slices, start):
        pq.write_table(t, f"{folder}/part-{i:04d}.parquet")
        time.sleep(0.05)


@pytest.fixture
def change_waves(sf_small, scratch):
    parts = _slices(f"{sf_small}/segment_changes.parquet", 4)
    src = f"{scratch}/changes"
    _arrive(parts[:2], src, 0)
    return src, lambda: _arrive(parts[2:], src, 2)


@pytest.fixture
def segment_waves(sf_small, scratch):
    parts = _slices(f"{sf_small}/pnr_segments.parquet", 4)
    src = f"{scratch}/segments"
    _arrive(parts[:2], src, 0)
    return src, lambda: _arrive(parts[2:], src, 2)


def test_report_stream_resumes(spark, sf_small, scratch, segment_waves):
    src, second_wave = segment_waves
    tables = load_tables(spark, sf_small)
    root = f"{scratch}/report"
    feeds.report_segment_stream(spark, tables, src, root, max_files=1)
    first = feeds.read_segment_report(spark, tables.exceptions, root)
    so_far = OdTables(spark.read.parquet(src), tables.routes, tables.exceptions, tables.locations)
    assert as_bag(first.collect()) == as_bag(report.od_report(so_far).collect())
    second_wave()
    feeds.report_segment_stream(spark, tables, src, root, max_files=1)
    final = feeds.read_segment_report(spark, tables.exceptions, root)
    assert as_bag(final.collect()) == as_bag(report.od_report(tables).collect())


def test_snapshot_stream_resumes_and_ignores_redelivery(spark, sf_small, scratch, change_waves):
    src, second_wave = change_waves
    segments = load_tables(spark, sf_small).segments
    root = f"{scratch}/snapshot"
    feeds.segment_snapshot_stream(spark, src, root, max_files=1)
    second_wave()
    feeds.segment_snapshot_stream(spark, src, root, max_files=1)
    all_changes = spark.read.parquet(src)
    expected = changes.segment_snapshot_merge(segments, all_changes).collect()
    got = feeds.read_snapshot(spark, segments, root).collect()
    assert as_bag(got) == as_bag(expected)
    # the same messages delivered again change nothing
    _arrive([pq.read_table(f"{src}/part-0000.parquet")], src, 9)
    feeds.segment_snapshot_stream(spark, src, root, max_files=1)
    again = feeds.read_snapshot(spark, segments, root).collect()
    assert as_bag(again) == as_bag(expected)


def test_dedup_stream_keeps_each_change_once(spark, scratch, change_waves):
    src, second_wave = change_waves
    out, cp = f"{scratch}/dedup", f"{scratch}/dedup_cp"
    feeds.dedup_change_stream(spark, src, out, cp, max_files=1)
    second_wave()
    feeds.dedup_change_stream(spark, src, out, cp, max_files=1)
    got = spark.read.parquet(out)
    assert got.count() == got.select("change_id").distinct().count()
    assert got.count() == spark.read.parquet(src).select("change_id").distinct().count()


def test_report_change_stream_matches_batch(spark, sf_small, scratch, change_waves):
    src, second_wave = change_waves
    tables = load_tables(spark, sf_small)
    root = f"{scratch}/report_changes"
    feeds.report_change_stream(spark, tables, src, root, max_files=1)
    second_wave()
    feeds.report_change_stream(spark, tables, src, root, max_files=1)
    got = feeds.read_changed_report(spark, tables, root).collect()
    assert as_bag(got) == as_bag(jobs.od_report_after_changes(spark, sf_small).collect())


def test_quarantine_stream_splits_every_row(spark, scratch, change_waves):
    src, second_wave = change_waves
    clean, bad, cp = f"{scratch}/clean", f"{scratch}/bad", f"{scratch}/q_cp"
    feeds.quarantine_change_stream(spark, src, clean, bad, cp, max_files=1)
    second_wave()
    feeds.quarantine_change_stream(spark, src, clean, bad, cp, max_files=1)
    total = spark.read.parquet(src).count()
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == total


def test_changes_per_hour_stream_counts_late_changes(spark, scratch, change_waves):
    src, second_wave = change_waves
    out, cp = f"{scratch}/hourly", f"{scratch}/hourly_cp"
    feeds.changes_per_hour_stream(spark, src, out, cp, max_files=1)
    second_wave()
    feeds.changes_per_hour_stream(spark, src, out, cp, max_files=1)
    got = spark.read.parquet(out)
    expected = changes.changes_per_hour(spark.read.parquet(src))
    assert as_bag(got.collect()) == as_bag(expected.collect())


def test_a_small_batch_writes_only_its_own_rows(spark, sf_small, scratch):
    """Also if it belongs to the booking reference that a tenth of all segments carry."""
    tables = load_tables(spark, sf_small)
    src, root = f"{scratch}/segments", f"{scratch}/report"
    shared = tables.segments.where("PNRHash is not null").groupBy("PNRHash").count().orderBy("count", ascending=False).first()
    table = pq.read_table(f"{sf_small}/pnr_segments.parquet")
    last = table.filter(pc.equal(table["PNRHash"], shared["PNRHash"])).slice(0, 3)
    _arrive([table, last], src, 0)
    feeds.report_segment_stream(spark, tables, src, root, max_files=1)
    assert shared["count"] > 100
    assert spark.read.parquet(f"{root}/legs").where("batch_id = 1").count() <= 6
    assert spark.read.parquet(f"{root}/totals").where("batch_id = 1").count() <= 1
    every = OdTables(spark.read.parquet(src), tables.routes, tables.exceptions, tables.locations)
    assert as_bag(feeds.read_segment_report(spark, tables.exceptions, root).collect()) == as_bag(report.od_report(every).collect())
