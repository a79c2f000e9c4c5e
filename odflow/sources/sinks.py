"""Writing result tables.

A write to a path fully replaces the table there. Spark removes the old table first
and moves the new files in when the job commits, so a run that fails leaves no
table; running it again gives a complete one and never appends to what was left.

Tables that readers use meanwhile are published under a name in the catalog instead.
Their new files are written beside the old ones, and the name then moves to them in one
step, so readers find all of the old rows or all of the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from odflow import schemas
from odflow.settings import scratch_path
from odflow.sources.tables import check_schema


def write_table(df: DataFrame, path: str | None, fmt: str = "parquet") -> bool:
    """Overwrite the unpartitioned table at ``path``; no path means no write."""
    if not path:
        return False
    df.write.format(fmt).mode("overwrite").save(path)
    return True


def read_report_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a saved report back with every column, checked against its schema."""
    return check_schema(spark.read.format(fmt).load(path), schemas.REPORT, f"report at {path}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Idempotently store one micro-batch under ``batch_id=<id>`` of ``path``.

    Only that batch's partition is replaced, so running a batch again after a
    failure rewrites its own rows and never duplicates them.
    """
    from pyspark.sql import functions as F

    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that ``write_batch`` has stored, with their ``batch_id``; none if no batch had any."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by df and return it as saved."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the catalog table ``name`` by df in a single switch and return it as saved.

    If writing fails, the name still stands for the old rows. The old files stay for
    readers that have begun on them; removing them is left to the folder's housekeeping.
    The columns of a published table can't change. Booking references hardly repeat, so
    the files are compressed by a method that makes such text smaller as well.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, compression="zstd")
    saved = spark.read.schema(df.schema).parquet(path)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet", saved.schema)
    elif spark.table(name).dtypes != saved.dtypes:
        raise ValueError(f"table {name} has other columns")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    return saved
