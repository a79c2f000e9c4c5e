"""Ordered scans within a key that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task. Here the rows of a hot key are cut into ranges ("buckets") of its order,
and windows run per (key, bucket), after one shuffle. The only information
crossing a bucket boundary is the last row of the previous bucket and running
totals. Only hot keys have such boundaries, so that table has as many rows as hot
keys have buckets, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.operators.skew import HotKeys, find_hot_keys, spread

BUCKET = "_bucket"
RN = "_rn"
POS = "_pos"
SAMPLES_PER_BUCKET = 50


def _cuts(df: DataFrame, key: str, order: list[str], hot: HotKeys) -> DataFrame:
    """Per hot key, the order values at which its buckets begin.

    They come from a sample of bounded size and are literals from then on, so a
    task run again puts every row into the same bucket.
    """
    place = F.struct(*order)
    rows = df.where(F.col(key).isin([k for k, _ in hot.rows])).select(key, place.alias("place"))
    wanted = SAMPLES_PER_BUCKET * sum(n for _, n in hot.rows)
    sample = rows.sample(min(1.0, wanted / max(rows.count(), 1)), seed=7).orderBy(key, "place").collect()
    cuts = []
    for value, buckets in hot.rows:
        own = [r["place"] for r in sample if r[key] == value]
        cuts.append((value, [own[len(own) * k // buckets] for k in range(1, buckets)] if own else []))
    schema = T.StructType([T.StructField("_hot", T.StringType()), T.StructField("_cuts", T.ArrayType(rows.schema["place"].dataType))])
    return df.sparkSession.createDataFrame(cuts, schema)


def range_buckets(
    df: DataFrame,
    key: str,
    order: list[str],
    partitions: int | None = None,
    distinct_rows: bool = False,
    prepare=None,
) -> DataFrame:
    """Cut hot keys into ranges of ``order`` and number the rows within (key, bucket).

    Adds ``_bucket`` (0 for ordinary keys, 1 and up for hot ones), ``_rn``
    (position in the key's part of the bucket) and ``_pos`` (a position increasing
    with the order within the key). ``key`` is text and must not be NULL. With
    ``distinct_rows`` identical rows are kept once; ``order`` with ``key`` must then
    cover every column, so that they follow each other. ``prepare`` gets the numbered
    rows and their window, and adds columns without sorting them again.

    The number of tasks grows with the rows, so the memory of each does not.
    """
    hot = find_hot_keys(df, [key], partitions)
    if hot:
        cuts = F.broadcast(_cuts(df, key, order, hot))
        passed = F.size(F.filter("_cuts", lambda cut: cut <= F.struct(*order)))
        bucket = F.when(F.col("_hot").isNotNull(), passed + 1).otherwise(0)
        bucketed = df.join(cuts, df[key] == cuts["_hot"], "left").withColumn(BUCKET, bucket).drop("_hot", "_cuts")
        bucketed = spread(bucketed, hot.total, key, BUCKET)
    else:
        bucketed = spread(df, hot.total, key).withColumn(BUCKET, F.lit(0))
    w = Window.partitionBy(key, BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    if distinct_rows:
        row = F.struct(*df.columns)
        bucketed = bucketed.withColumn("_repeat", row.eqNullSafe(F.lag(row).over(w))).where("not _repeat").drop("_repeat")
    numbered = bucketed.withColumn(RN, F.row_number().over(w))
    numbered = numbered.withColumn(POS, F.col(BUCKET).cast("long") * F.lit(1 << 31) + F.col(RN))
    return numbered if prepare is None else prepare(numbered, w)


def local_window(key: str) -> Window:
    """Rows of one key within one bucket, in order."""
    return Window.partitionBy(key, BUCKET).orderBy(RN)


_local_window = local_window


def edge_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows of the keys that have several buckets."""
    return df.where(F.col(BUCKET) > 0)


def with_previous(df: DataFrame, key: str, columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``columns`` within the key, and ``_first`` for its first row.

    ``df`` comes from :func:`range_buckets`. It is read for the rows and, for hot
    keys only, again for the boundary table.
    """
    w = _local_window(key)
    out = df
    for c in columns:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = F.max_by(F.struct(*columns), F.col(RN))
    edges = edge_groups(df, key).groupBy(key, BUCKET).agg(last.alias("_last"))
    ew = Window.partitionBy(key).orderBy(BUCKET)
    edges = edges.select(
        key,
        BUCKET,
        F.lag("_last").over(ew).alias("_prev_last"),
    ).filter(F.col("_prev_last").isNotNull())
    out = out.join(F.broadcast(edges), [key, BUCKET], "left")
    at_start = F.col(RN) == 1
    for c in columns:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(at_start, F.col(f"_prev_last.{c}")).otherwise(F.col(f"_lag_{c}")),
        ).drop(f"_lag_{c}")
    out = out.withColumn("_first", at_start & F.col("_prev_last").isNull())
    return out.drop("_prev_last")


def running_sums(df: DataFrame, key: str, values: dict[str, Column | str]) -> DataFrame:
    """Add, for each ``out: value``, the sum of ``value`` over the key's rows up to this one.

    All sums share one window pass and one boundary table.
    """
    tmp = {out: f"_v_{out}" for out in values}
    for out, v in values.items():
        col = F.col(v) if isinstance(v, str) else v
        df = df.withColumn(tmp[out], col.cast("long"))
    w = _local_window(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df
    for out in values:
        local = local.withColumn(f"_local_{out}", F.sum(tmp[out]).over(w))
    sums = edge_groups(df, key).groupBy(key, BUCKET).agg(
        *[F.sum(tmp[out]).alias(f"_group_{out}") for out in values]
    )
    ew = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        key, BUCKET, *[F.sum(f"_group_{out}").over(ew).alias(f"_offset_{out}") for out in values]
    ).filter(F.col(f"_offset_{next(iter(values))}").isNotNull())
    joined = local.join(F.broadcast(offsets), [key, BUCKET], "left")
    for out in values:
        joined = joined.withColumn(
            out, F.col(f"_local_{out}") + F.coalesce(F.col(f"_offset_{out}"), F.lit(0))
        ).drop(tmp[out], f"_local_{out}", f"_offset_{out}")
    return joined


def running_sum(df: DataFrame, key: str, value: Column | str, out: str) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one."""
    return running_sums(df, key, {out: value})


def with_next(df: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the next row's ``columns`` within the key, and ``_last`` for its last row."""
    w = _local_window(key)
    out = df
    for c in columns:
        out = out.withColumn(f"_lead_{c}", F.lead(c).over(w))
    out = out.withColumn("_is_local_last", F.lead(F.lit(1)).over(w).isNull())
    first = F.min_by(F.struct(*columns), F.col(RN))
    edges = edge_groups(df, key).groupBy(key, BUCKET).agg(first.alias("_first_row"))
    ew = Window.partitionBy(key).orderBy(BUCKET)
    edges = edges.select(key, BUCKET, F.lead("_first_row").over(ew).alias("_next_first")).filter(
        F.col("_next_first").isNotNull()
    )
    out = out.join(F.broadcast(edges), [key, BUCKET], "left")
    at_end = F.col("_is_local_last")
    for c in columns:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(at_end, F.col(f"_next_first.{c}")).otherwise(F.col(f"_lead_{c}")),
        ).drop(f"_lead_{c}")
    out = out.withColumn("_last", at_end & F.col("_next_first").isNull())
    return out.drop("_next_first", "_is_local_last")
