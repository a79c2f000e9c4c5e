"""Link vectors that point in nearly the same direction.

Two unit vectors of cosine c are sqrt(2 - 2c) apart. However the axes are rotated
and split into blocks, their squared distance is the sum over the blocks, so in
at least one block it is no more than that block's share. Each block has few enough
dimensions for a range join: vectors meet in the cells of a shifted grid, and pairs
within the block's share are candidates. Their cosine is then computed in full.

A pair can fall on two sides of a cell's edge, so this is repeated for several
rotations, as many as the vectors' length asks for. Pairs at the threshold are missed
about once in a thousand, closer ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.components import components
from odflow.llm.tables import read_table, stored
from odflow.llm.words import mix

COSINE = 0.95
LEAST_ROTATIONS, BLOCK_DIMENSIONS = 16, 16
MISSED = 0.001  # share of the pairs at the threshold
CELL_WIDTH = 2.0  # in root mean squares of a unit vector's components
VECTORS_AT_ONCE = 4_096


def _unit(lists: pa.ListArray) -> np.ndarray:
    vectors = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotations(dimensions: int, cosine: float) -> int:
    """How many rotations leave no more than MISSED of the pairs at this cosine without a common cell."""
    apart = np.random.default_rng(5).normal(size=(4_000, dimensions))
    apart *= np.sqrt(2 - 2 * cosine) / np.linalg.norm(apart, axis=1, keepdims=True)
    together = np.maximum(1 - np.abs(apart) * np.sqrt(dimensions) / CELL_WIDTH, 0)
    missed = np.ones(len(apart))
    for start in range(0, dimensions, BLOCK_DIMENSIONS):
        block = slice(start, start + BLOCK_DIMENSIONS)
        within = (apart[:, block] ** 2).sum(axis=1) <= (2 - 2 * cosine) * apart[:, block].shape[1] / dimensions + 1e-5
        missed *= 1 - within * together[:, block].prod(axis=1)
    return max(LEAST_ROTATIONS, int(np.ceil(np.log(MISSED) / np.log(np.clip(missed.mean(), 1e-9, 1 - 1e-9)))))


def _cells(nodes: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """(cell, node, part): where each vector lies in each block of each rotation."""
    n_turns = rotations(dimensions, cosine)
    starts = range(0, dimensions, BLOCK_DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(17)
        turns = [np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0] for _ in range(n_turns)]
        shifts = rng.random((n_turns, dimensions))
        factors = rng.integers(0, 2**62, dimensions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        width = CELL_WIDTH / np.sqrt(dimensions)
        for batch in batches:
            for first in range(0, len(batch), VECTORS_AT_ONCE):
                some = batch.slice(first, VECTORS_AT_ONCE)
                vectors = _unit(some.column("embedding"))
                for turn, (rotation, shift) in enumerate(zip(turns, shifts)):
                    turned = vectors @ rotation
                    grid = np.floor(turned / width + shift).astype(np.int64).view(np.uint64)
                    for start in starts:
                        block = slice(start, start + BLOCK_DIMENSIONS)
                        cell = mix((grid[:, block] * factors[block]).sum(axis=1, dtype=np.uint64) + np.uint64(turn * dimensions + start))
                        part = [p.tobytes() for p in turned[:, block].astype(np.float32)]
                        yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), some.column("node"), pa.array(part, pa.binary())], ["cell", "node", "part"])

    return nodes.select("node", "embedding").mapInArrow(run, "cell long, node long, part binary")


def _floats(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binary float lists, and each one's row."""
    sizes = np.array([len(v.as_buffer()) // 4 for v in column])
    return np.frombuffer(b"".join(v.as_buffer() for v in column), np.float32), np.repeat(np.arange(len(sizes)), sizes)


def _within_share(pairs: DataFrame, dimensions: int, cosine: float) -> DataFrame:
    """The pairs (a, b) whose distance in the block is within its share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, row), (right, _) = _floats(batch.column("left")), _floats(batch.column("right"))
            apart = np.bincount(row, (left - right).astype(np.float64) ** 2, len(batch))
            share = (2 - 2 * cosine) * np.bincount(row, minlength=len(batch)) / dimensions
            yield batch.select(["a", "b"]).filter(pa.array(apart <= share + 1e-5))

    return pairs.mapInArrow(run, "a long, b long")


def _aligned(pairs: DataFrame, nodes: DataFrame, cosine: float) -> DataFrame:
    """The pairs (a, b) whose cosine, in double precision, is high enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = np.einsum("ij,ij->i", _unit(batch.column("left")), _unit(batch.column("right"))) >= cosine
                yield batch.select(["a", "b"]).filter(pa.array(found))

    left, right = nodes.select(F.col("node").alias("a"), F.col("embedding").alias("left")), nodes.select(F.col("node").alias("b"), F.col("embedding").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding).

    n_links counts the other rows linked directly, component_id is the smallest vec_id
    that links lead to, and kept marks the row that has it. Vectors that are null, empty
    or all zero, or hold null or non-finite components, link with nothing and are kept.
    Vectors are compared with those of their own length. Equal vectors count as one
    until the end, so copies are never paired. Rows that repeat a vec_id are vectors of
    their own. Other columns are ignored.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")), "vectors")
    links = vectors.sparkSession.createDataFrame([], "a long, b long")
    for (length,) in nodes.select(F.size("embedding")).distinct().collect():
        same = nodes.where(F.size("embedding") == length)
        cells = _cells(same, length, cosine)
        a, b = cells.toDF("cell", "a", "left"), cells.toDF("cell", "b", "right")
        pairs = _within_share(a.join(b, "cell").where("a < b").select("a", "b", "left", "right"), length, cosine)
        links = links.union(_aligned(pairs.distinct(), same, cosine))
    links = stored(links, "vector-links")
    both = links.union(links.select("b", "a"))
    linked = both.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("linked"))
    groups = nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = groups.join(groups.groupBy("component").agg(F.min("least").alias("component_id")), "component").join(linked, "node", "left")
    known = groups.select("node", "component_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return rows.drop("embedding").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each vector belongs to, and which one stays."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
