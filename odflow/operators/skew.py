"""Size-checked broadcasts and joins that survive a hot key.

Booking data has hot keys: one placeholder booking reference can carry a
large share of all segments. A plain shuffle join or window sends all rows of
such a key to one task. The helpers here find hot keys from a bounded sample
and spread their rows over several tasks by salting, replicating only the
few matching rows of the other side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow import settings

MAX_BROADCAST_ROWS_KEY = "odflow.broadcast.maxRows"
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
SAMPLE_ROWS_KEY = "odflow.skew.sampleRows"
DEFAULT_SAMPLE_ROWS = 1_000_000
ROWS_PER_TASK = 400_000  # rows that a task can sort several times over within its memory


def task_count(spark: SparkSession, rows: int) -> int:
    """Tasks to spread ``rows`` over: the session's number, or more if a task would get too many rows."""
    return max(settings.shuffle_partitions(spark), -(-rows // ROWS_PER_TASK))


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with the rows of equal ``keys`` together, in tasks that don't grow with its number of ``rows``.

    Steps that group by these keys and more then need no shuffle of their own.
    """
    # small tables are left to Spark, which joins small partitions
    tasks = [task_count(df.sparkSession, rows)] if rows > ROWS_PER_TASK else []
    return df.repartition(*tasks, *keys)


def broadcast_if_small(
    df: DataFrame, max_rows: int | None = None, bound_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    The proof is a ``limit(max_rows + 1).count()``, which stops early on a big
    input. ``bound_by`` names a table that has at least as many rows as
    ``df`` by construction (for example the raw table ``df`` aggregates), so
    the cheaper count of that table is the proof. Above the bound the
    DataFrame is returned unmarked and Spark plans a shuffle join instead.
    """
    spark = df.sparkSession
    if max_rows is None:
        max_rows = settings.int_setting(spark, MAX_BROADCAST_ROWS_KEY, DEFAULT_MAX_BROADCAST_ROWS)
    proof = bound_by if bound_by is not None else df
    if proof.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class HotKeys:
    """Keys holding more than their fair share of rows, with a salt fan-out each."""

    columns: tuple[str, ...]
    rows: tuple[tuple, ...]  # key values followed by the fan-out
    total: int = 0  # rows of the table they were found in

    def __bool__(self) -> bool:
        return bool(self.rows)

    def frame(self, spark) -> DataFrame:
        """The hot keys as a small DataFrame built from literals (no Python rows)."""
        rows = [
            F.struct(
                *[F.lit(v).cast("string").alias(c) for c, v in zip(self.columns, r[:-1])],
                F.lit(int(r[-1])).alias("_fanout"),
            )
            for r in self.rows
        ]
        return spark.range(1).select(F.explode(F.array(*rows)).alias("_h")).select("_h.*")


def find_hot_keys(
    df: DataFrame,
    columns: list[str],
    partitions: int | None = None,
    sample_rows: int | None = None,
    seed: int = 7,
) -> HotKeys:
    """Keys (NULL included) with more than 1/(2·partitions) of the rows.

    Counted on a seeded sample of about ``sample_rows`` rows that reads only
    the key columns. At most 2·partitions keys can pass the threshold, so the
    result is bounded. ``partitions`` is :func:`task_count` unless given.
    Each hot key gets a fan-out proportional to its share, so one salted
    slice is about a task's worth.
    """
    spark = df.sparkSession
    if sample_rows is None:
        sample_rows = settings.int_setting(spark, SAMPLE_ROWS_KEY, DEFAULT_SAMPLE_ROWS)
    keys = df.select(*columns)
    total = keys.count()
    if total == 0:
        return HotKeys(tuple(columns), ())
    partitions = partitions or task_count(spark, total)
    fraction = min(1.0, sample_rows / total)
    sample = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
    sampled = max(1, int(total * fraction))
    found = (
        sample.groupBy(*columns)
        .count()
        .filter(F.col("count") > sampled / (2.0 * partitions))
        .collect()
    )
    rows = []
    for r in found:
        share = r["count"] / sampled
        fanout = max(2, min(partitions * 2, int(share * 2 * partitions) + 1))
        rows.append(tuple(r[c] for c in columns) + (fanout,))
    return HotKeys(tuple(columns), tuple(rows), total)


def _null_safe_on(left: DataFrame, right: DataFrame, columns) -> Column:
    return reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns]
    )


def add_salt(df: DataFrame, hot: HotKeys, row_hash: list[str] | None = None) -> DataFrame:
    """Add ``_salt``: ``hash(row) mod fan-out`` on rows of hot keys, 0 elsewhere.

    The hash is of row values, so a recomputed task salts every row as before.
    """
    if not hot:
        return df.withColumn("_salt", F.lit(0))
    spark = df.sparkSession
    fan = F.broadcast(hot.frame(spark))
    cols = list(hot.columns)
    row_hash = row_hash or df.columns
    d = df.alias("_b").join(fan.alias("_h"), _null_safe_on(df.alias("_b"), fan.alias("_h"), cols), "left")
    return d.select(
        *[F.col(f"_b.`{c}`") for c in df.columns],
        F.when(
            F.col("_h._fanout").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(f"_b.`{c}`") for c in row_hash]), F.col("_h._fanout")),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_salt"),
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str,
    hot: HotKeys,
    row_hash: list[str] | None = None,
) -> DataFrame:
    """``big.join(small, on, how)`` with the rows of hot keys spread over tasks.

    Rows of a hot key on the big side get a salt ``hash(row) mod fan-out``; the
    small side's rows of that key are repeated once per salt. Other keys use
    salt 0. The result equals the plain join for inner, left, left_semi and
    left_anti joins. Salts come from a hash of row values, so a recomputed task
    routes every row as before.
    """
    if not hot:
        return big.join(small, on, how)
    spark = big.sparkSession
    fan = F.broadcast(hot.frame(spark))
    cols = list(hot.columns)
    row_hash = row_hash or big.columns
    b = big.alias("_b").join(fan.alias("_h"), _null_safe_on(big.alias("_b"), fan.alias("_h"), cols), "left")
    b = b.select(
        *[F.col(f"_b.`{c}`") for c in big.columns],
        F.when(
            F.col("_h._fanout").isNotNull(),
            F.pmod(F.xxhash64(*[F.col(f"_b.`{c}`") for c in row_hash]), F.col("_h._fanout")),
        )
        .otherwise(F.lit(0))
        .cast("int")
        .alias("_salt"),
    )
    s = small.alias("_s").join(fan.alias("_h"), _null_safe_on(small.alias("_s"), fan.alias("_h"), cols), "left")
    s = s.select(
        *[F.col(f"_s.`{c}`") for c in small.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_h._fanout"), F.lit(1)) - 1)).alias("_salt"),
    )
    return b.join(s, on + ["_salt"], how).drop("_salt")
