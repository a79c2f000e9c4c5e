"""Streaming jobs: change feed deduplication, validation, counts and upserts,
and the report kept current as segments or changes arrive.

Sources are file streams read with the declared schema; every job keeps its
progress in a checkpoint folder, so stopping and starting again resumes
after the last completed micro-batch. Results are written either by Spark's
exactly-once file sink or by idempotent ``foreachBatch`` writers.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from odflow import schemas
from odflow.operators import bookings
from odflow.operators import changes as ch
from odflow.operators.skew import broadcast_if_small
from odflow.plans import report
from odflow.sources.sinks import read_batches, write_batch
from odflow.sources.tables import OdTables


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(source)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that remember every change id keep them in RocksDB, not in executor memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    q.awaitTermination()
    return q


def dedup_change_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None):
    """Append each change message to ``output`` once, however often it is delivered.

    Uses streaming ``dropDuplicates`` on ``change_id`` with no watermark, so
    a redelivery is caught however late it comes; the seen ids live in the
    checkpointed state store.
    """
    stream = read_stream(spark, source, schemas.CHANGES, max_files).dropDuplicates(["change_id"])
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
    with _state_on_disk(spark):
        return _run(writer)


def changes_per_hour_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None):
    """Distinct changes per event-time hour and type, rewritten after each batch.

    No watermark, so no change is dropped for lateness; the aggregate state is
    one row per hour and type, and the complete result replaces ``output``.
    """
    stream = read_stream(spark, source, schemas.CHANGES, max_files).dropDuplicates(["change_id"])
    counts = stream.groupBy(F.window("changed_at", "1 hour").alias("w"), "change_type").agg(
        F.count(F.lit(1)).alias("changes")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "change_type",
            "changes",
        ).write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    with _state_on_disk(spark):
        return _run(writer)


def quarantine_change_stream(
    spark: SparkSession, source: str, clean_output: str, quarantine_output: str, checkpoint: str, max_files: int | None = None
):
    """Route each arriving message to the clean table or, with its reason, to quarantine."""
    stream = read_stream(spark, source, schemas.CHANGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        # each half is read again from the batch's files, which is cheaper than keeping the batch
        tagged = batch.withColumn("reason", ch.change_reason(batch))
        write_batch(tagged.filter(F.col("reason").isNull()).drop("reason"), clean_output, batch_id)
        write_batch(tagged.filter(F.col("reason").isNotNull()), quarantine_output, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer)


def _folder(spark: SparkSession, path: str, schema: StructType) -> None:
    """Make sure that ``path`` can be read, also before any batch has written to it."""
    write_batch(spark.createDataFrame([], schema), path, -1)


def _latest_changes(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The deciding change of every key over all batches, or those up to ``batch_id``."""
    stored = read_batches(spark, f"{root}/changes", schemas.CHANGES)
    if batch_id is not None:
        stored = stored.where(F.col("batch_id") <= batch_id)
    return ch.deciding_changes(stored.drop("batch_id"))


def segment_snapshot_stream(spark: SparkSession, source: str, root: str, max_files: int | None = None):
    """Keep the segments current by the change feed, merged when read.

    Each batch appends its latest change per segment key, so it costs what its own
    changes cost. :func:`read_snapshot` finds the latest of all batches (by
    ``changed_at``, then id, so a late or redelivered message never overrides a newer
    one) and applies it to the segments.
    """
    _folder(spark, f"{root}/changes", schemas.CHANGES)
    stream = read_stream(spark, source, schemas.CHANGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(ch.deciding_changes(batch), f"{root}/changes", batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write)
    return _run(writer)


def read_snapshot(spark: SparkSession, segments: DataFrame, root: str) -> DataFrame:
    """The segments with every change stored by :func:`segment_snapshot_stream` applied."""
    return ch.merge_changes(segments, _latest_changes(spark, root), ch.find_hot_keys(segments, ch.KEY))


_BOOKING = StructType([StructField("PNRHash", StringType())])


def _read_report(spark: SparkSession, root: str, before: DataFrame) -> DataFrame:
    """The report rows that a stream has stored, and ``before``, the report of the bookings that no batch has touched.

    Each booking's rows are those of the last batch that touched it.
    """
    last = read_batches(spark, f"{root}/touched", _BOOKING).groupBy("PNRHash").agg(F.max("batch_id").alias("last"))
    last = broadcast_if_small(last)
    rows = read_batches(spark, f"{root}/report", schemas.REPORT)
    current = rows.join(last, (rows["PNR"] == last["PNRHash"]) & (rows["batch_id"] == last["last"]), "left_semi")
    return current.drop("batch_id").unionByName(before.join(last, before["PNR"] == last["PNRHash"], "left_anti"))


def report_change_stream(
    spark: SparkSession, tables: OdTables, source: str, root: str, max_files: int | None = None
):
    """Keep the report over the segments with changes applied; :func:`read_changed_report` returns it.

    A batch computes and appends the rows of the bookings it touches, from their
    current segments.
    """
    for name, schema in (("changes", schemas.CHANGES), ("report", schemas.REPORT), ("touched", _BOOKING)):
        _folder(spark, f"{root}/{name}", schema)
    seg_hot = ch.find_hot_keys(tables.segments, ch.KEY)
    pnr_hot = report.booking_hot_keys(tables.segments)
    stream = read_stream(spark, source, schemas.CHANGES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(ch.deciding_changes(batch), f"{root}/changes", batch_id)
        touched = broadcast_if_small(ch.keyed_changes(batch).select("PNRHash").distinct())
        # the merge works per key, and every key includes the booking, so only
        # the touched bookings' segments and changes take part
        rows = ch.merge_changes(
            tables.segments.join(touched, "PNRHash", "left_semi"),
            _latest_changes(spark, root, batch_id).join(touched, "PNRHash", "left_semi"),
            seg_hot,
        )
        fresh = report.od_report(OdTables(rows, tables.routes, tables.exceptions, tables.locations), hot=pnr_hot)
        write_batch(fresh, f"{root}/report", batch_id)
        write_batch(touched, f"{root}/touched", batch_id)  # makes the rows count

    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write)
    return _run(writer)


def read_changed_report(spark: SparkSession, tables: OdTables, root: str) -> DataFrame:
    """The current report of :func:`report_change_stream` over the same tables."""
    return _read_report(spark, root, report.od_report(tables))


def report_segment_stream(
    spark: SparkSession, tables: OdTables, source: str, root: str, max_files: int | None = None
):
    """Keep the report over all segment rows read so far; :func:`read_segment_report` returns it.

    A batch appends the legs of its own segments, and what they add to the totals of
    their bookings. So it costs what it brings, also for a booking reference that a
    large share of all segments carry.
    """
    for name, schema in (("legs", schemas.LEGS), ("totals", schemas.PARTIAL_TOTALS)):
        _folder(spark, f"{root}/{name}", schema)
    weights = report.resolve_distances(tables.routes, tables.locations)
    stream = read_stream(spark, source, schemas.SEGMENTS, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(bookings.weighted_legs(batch, weights, bound_by=tables.routes), f"{root}/legs", batch_id)
        legs = read_batches(spark, f"{root}/legs", schemas.LEGS).where(F.col("batch_id") == batch_id)
        write_batch(bookings.partial_totals(legs), f"{root}/totals", batch_id)

    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write)
    return _run(writer)


def read_segment_report(spark: SparkSession, exceptions: DataFrame, root: str) -> DataFrame:
    """The current report of :func:`report_segment_stream`: the legs of all batches with the sums of their bookings' totals."""
    legs = read_batches(spark, f"{root}/legs", schemas.LEGS).drop("batch_id")
    return report.report_from_totals(legs, read_batches(spark, f"{root}/totals", schemas.PARTIAL_TOTALS), exceptions)
