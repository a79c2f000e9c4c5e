import os

import pytest
from pyspark.sql import functions as F

from odflow.plans import job, jobs, report
from odflow.sources import sinks
from odflow.sources.tables import SchemaMismatch, load_tables, scan_by_path
from tests.conftest import as_bag


def test_job_writes_and_reads_back(spark, sf_small, scratch):
    out = f"{scratch}/od"
    saved = job.run_od_job(spark, sf_small, out)
    expected = report.od_report(load_tables(spark, sf_small)).collect()
    assert as_bag(saved.collect()) == as_bag(expected)
    assert os.path.exists(f"{out}/_SUCCESS")


def test_second_run_replaces_first(spark, sf_small, scratch):
    out = f"{scratch}/od"
    job.run_od_job(spark, sf_small, out)
    again = job.run_od_job(spark, sf_small, out)
    assert again.count() == report.od_report(load_tables(spark, sf_small)).count()


def test_no_path_no_write(spark, sf_small, scratch):
    before = set(os.listdir(scratch))
    df = job.run_od_job(spark, sf_small, None)
    assert df.count() > 0
    assert set(os.listdir(scratch)) == before
    assert sinks.write_table(df, "") is False


def test_missing_column_fails_on_load(spark, sf_small, scratch):
    bad = f"{scratch}/bad"
    spark.read.parquet(f"{sf_small}/route_distances.parquet").drop("distance_in_km").write.parquet(
        f"{bad}/route_distances.parquet"
    )
    paths = {n: f"{sf_small}/{n}.parquet" for n in ["pnr_segments", "backtrack_exceptions", "airport_locations", "segment_changes"]}
    paths["route_distances"] = f"{bad}/route_distances.parquet"
    with pytest.raises(SchemaMismatch, match="distance_in_km"):
        job.run_od_job(spark, paths)


def test_wrong_type_fails_on_load(spark, sf_small, scratch):
    bad = f"{scratch}/bad"
    spark.read.parquet(f"{sf_small}/route_distances.parquet").withColumn(
        "distance_in_km", F.col("distance_in_km").cast("string")
    ).write.parquet(f"{bad}/route_distances.parquet")
    paths = {n: f"{sf_small}/{n}.parquet" for n in ["pnr_segments", "backtrack_exceptions", "airport_locations", "segment_changes"]}
    paths["route_distances"] = f"{bad}/route_distances.parquet"
    with pytest.raises(SchemaMismatch, match="expected int"):
        job.run_od_job(spark, paths)


def test_write_errors_reach_the_caller(spark, sf_small, scratch):
    blocker = f"{scratch}/file"
    with open(blocker, "w") as fh:
        fh.write("made up for the test")
    with pytest.raises(Exception):
        job.run_od_job(spark, sf_small, f"{blocker}/od")


def test_scan_by_path_and_views(spark, sf_small):
    rows = scan_by_path(spark, f"{sf_small}/airport_locations.parquet").count()
    views = {r.view_name: r.rows for r in jobs.register_od_views(spark, sf_small).collect()}
    assert views["Location_master"] == rows
    assert spark.sql("SELECT count(*) FROM location_master").first()[0] == rows


def test_batch_writes_are_idempotent(spark, scratch):
    df = spark.range(5)
    sinks.write_batch(df, f"{scratch}/t", 3)
    sinks.write_batch(df, f"{scratch}/t", 3)
    sinks.write_batch(df, f"{scratch}/t", 4)
    assert spark.read.parquet(f"{scratch}/t").count() == 10
