"""The batch job: read stored inputs, build the report, save it and read it back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from odflow.operators.bookings import CIRCUIT_FACTOR
from odflow.plans import report
from odflow.settings import HOST_CARRIER, result_path
from odflow.sources.sinks import read_report_table, write_table
from odflow.sources.tables import load_tables


def run_od_job(
    spark: SparkSession,
    paths: dict[str, str] | str,
    output_path: str | None = None,
    fmt: str = "parquet",
    output_fmt: str = "parquet",
    host: str = HOST_CARRIER,
    factor: Decimal = CIRCUIT_FACTOR,
    mode: str = report.COMPAT,
) -> DataFrame:
    """Compute the report from stored inputs; with ``output_path`` overwrite it there.

    Inputs are checked against their declared schemas before any work. With
    an output path the report is computed once, by the write, and the saved
    table is returned; without one the report DataFrame itself is returned.
    Errors are raised to the caller.
    """
    tables = load_tables(spark, paths, fmt)
    result = report.od_report(tables, host, factor, mode)
    if write_table(result, output_path, output_fmt):
        return read_report_table(spark, output_path, output_fmt)
    return result


def od_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_od_job(spark, data_dir, result_path(spark, "od_report_job"))
