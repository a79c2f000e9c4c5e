"""The streaming queries as jobs of ``(spark, data_dir)``.

Each run streams the stored table to completion (``availableNow``) into a
fresh folder under the session's checkpoint root and returns the result
table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from odflow import schemas
from odflow.settings import scratch_path
from odflow.sources.sinks import read_batches
from odflow.sources.tables import load_tables, read_table, table_path
from odflow.streaming import feeds


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching the stored table, usable as a file-stream source."""
    return table_path(data_dir, name) + "*"


def segment_changes_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "segment_changes_dedup")
    feeds.dedup_change_stream(spark, table_glob(data_dir, "segment_changes"), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def changes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "changes_per_hour")
    feeds.changes_per_hour_stream(spark, table_glob(data_dir, "segment_changes"), f"{root}/out", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/out")


def quarantine_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "quarantine_changes")
    feeds.quarantine_change_stream(
        spark, table_glob(data_dir, "segment_changes"), f"{root}/clean", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    reasons = StructType([*schemas.CHANGES.fields, StructField("reason", StringType())])
    return read_batches(spark, f"{root}/quarantine", reasons).drop("batch_id")


def segment_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "segment_snapshot_stream")
    segments = read_table(spark, table_path(data_dir, "pnr_segments"), "pnr_segments")
    feeds.segment_snapshot_stream(spark, table_glob(data_dir, "segment_changes"), root)
    return feeds.read_snapshot(spark, segments, root)


def od_report_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "od_report_change_stream")
    tables = load_tables(spark, data_dir)
    feeds.report_change_stream(spark, tables, table_glob(data_dir, "segment_changes"), root)
    return feeds.read_changed_report(spark, tables, root)


def od_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "od_report_stream")
    tables = load_tables(spark, data_dir)
    feeds.report_segment_stream(spark, tables, table_glob(data_dir, "pnr_segments"), root)
    return feeds.read_segment_report(spark, tables.exceptions, root)
