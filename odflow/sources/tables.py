"""Loading the stored inputs with declared schemas and naming them for SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from odflow import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a table lives in a data folder: ``<dir>/<name>.parquet`` for Parquet."""
    suffix = ".parquet" if fmt == "parquet" else ""
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def check_schema(df: DataFrame, expected, what: str) -> DataFrame:
    """Select the declared columns, failing on a missing one or a wrong type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one stored input table by path and check it against its schema."""
    df = spark.read.format(fmt).load(path)
    return check_schema(df, schemas.TABLE_SCHEMAS[name], f"{name} at {path}")


@dataclass(frozen=True)
class OdTables:
    """The lazily read inputs of the origin-and-destination jobs."""

    segments: DataFrame
    routes: DataFrame
    exceptions: DataFrame
    locations: DataFrame
    changes: DataFrame | None = None


def load_tables(
    spark: SparkSession,
    paths: dict[str, str] | str,
    fmt: str = "parquet",
    with_changes: bool = False,
) -> OdTables:
    """Read the inputs from a dict of table name to path, or from one folder.

    Nothing is scanned here beyond file metadata; every table stays a lazy
    DataFrame so column pruning and filters reach the scans.
    """
    if isinstance(paths, str):
        names = list(schemas.TABLE_SCHEMAS)
        paths = {n: table_path(paths, n, fmt) for n in names}

    def get(name):
        return read_table(spark, paths[name], name, fmt)

    return OdTables(
        segments=get("pnr_segments"),
        routes=get("route_distances"),
        exceptions=get("backtrack_exceptions"),
        locations=get("airport_locations"),
        changes=get("segment_changes") if with_changes else None,
    )


def register_views(tables: OdTables) -> list[str]:
    """Name the four inputs for SQL as the original job did, replacing earlier views."""
    named = {
        "pnr_segments": tables.segments,
        "route_distances": tables.routes,
        "backtrack_exceptions": tables.exceptions,
        "airport_locations": tables.locations,
    }
    views = []
    for name, df in named.items():
        view = schemas.ORIGINAL_VIEW_NAMES[name]
        df.createOrReplaceTempView(view)
        views.append(view)
    return views


def scan_by_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Query a stored table by path in SQL, with no catalog entry."""
    if "`" in path:
        raise ValueError("path must not contain a backquote")
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")
