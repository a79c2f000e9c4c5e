"""Exact top-k search by integer inner product, pruned by segment statistics.

A vector is cut into segments of equal length, of which only mean and deviation
are kept. They bound the distance of two vectors from below, and so their inner
product from above. Search goes from coarse to fine segments, drops candidates
whose bound cannot reach the k best scores so far, and computes exact products for
the rest.

Queries and candidates meet in tiles of bounded size, which Spark spreads over the
cluster; each tile returns its k best per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odflow.llm.tables import read_table, stored

QUERIES_PER_TILE = 1_000
CANDIDATES_PER_TILE = 25_000
PRODUCTS_AT_ONCE = 8_000_000  # components of all pairs looked at together, eight bytes each
SEGMENT_LENGTHS = (16, 4)
SCALE = 256


def _statistics(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, times the root of its length; a last one may be shorter."""
    starts = np.arange(0, vectors.shape[1], length)
    sizes = np.diff(np.append(starts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, starts, axis=1) / np.sqrt(sizes)
    spread = np.sqrt(np.maximum(np.add.reduceat(vectors**2, starts, axis=1) - mean**2, 0))
    return mean, spread


def best_matches(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of each query's k best; ties go to the smaller id, then row.

    A vector is not compared with the query that has its row number.
    """
    order = np.lexsort((rows, ids))
    levels = [(_statistics(queries, n), _statistics(vectors[order], n)) for n in SEGMENT_LENGTHS]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    at_once = max(1, PRODUCTS_AT_ONCE // max(queries.size, 1))
    for first in range(0, len(order), at_once):
        part = slice(first, first + at_once)
        chosen = order[part]
        # candidates come in the order that decides ties, so one that only equals the k-th best is too late
        least = scores[:, -1]
        (mean, spread), (part_mean, part_spread) = levels[0]
        bound = mean @ part_mean[part].T + spread @ part_spread[part].T
        query, candidate = np.nonzero((bound * (1 + 1e-9) + 1e-3 > least[:, None]) & (query_rows[:, None] != rows[chosen]))
        for (mean, spread), (part_mean, part_spread) in levels[1:]:
            at = first + candidate
            bound = np.einsum("ij,ij->i", mean[query], part_mean[at]) + np.einsum("ij,ij->i", spread[query], part_spread[at])
            alive = bound * (1 + 1e-9) + 1e-3 > least[query]
            query, candidate = query[alive], candidate[alive]
        exact = np.einsum("ij,ij->i", queries[query], vectors[chosen[candidate]])
        alive = exact > least[query]
        query, candidate, exact = query[alive], candidate[alive], exact[alive]
        held = np.nonzero(found >= 0)
        query, vector = np.concatenate([held[0], query]), np.concatenate([found[held], chosen[candidate]])
        exact = np.concatenate([scores[held], exact])
        best = np.lexsort((rows[vector], ids[vector], -exact, query))
        query, vector, exact = query[best], vector[best], exact[best]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < k
        scores[query[top], rank[top]], found[query[top], rank[top]] = exact[top], vector[top]
    query, rank = np.nonzero(found >= 0)
    return query, found[query, rank], scores[query, rank]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(SCALE * values).reshape(len(table), -1)


def top_matches(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the k other rows of highest score.

    vectors has the columns vec_id and embedding; others are ignored. Components
    become floor(256 * x), and the score is the integer inner product, which is exact
    while it stays below 2**53. Ties go to the smaller vec_id. Rows whose vector is
    null or empty, or has a null or non-finite component, take no part. Vectors are
    compared with those of their own length. Repeated rows are rows of their own.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size("embedding") > 0)
    rows = stored(
        vectors.where(usable).select(
            F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col("embedding").cast("array<double>").alias("vector"), F.monotonically_increasing_id().alias("row")
        ),
        "vectors",
    )
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    tiles, blocks = max(1, -(-n_rows // CANDIDATES_PER_TILE)), max(1, -(-n_queries // QUERIES_PER_TILE))

    def dealt(name: str, parts: int) -> F.Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(name)

    def every(name: str, parts: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)

    keys = ["length", "tile", "block"]
    columns = ["vec_id", "row", "vector", F.size("vector").alias("length")]
    candidates = rows.select(*columns, dealt("tile", tiles), every("block", blocks))
    queries = rows.where("is_query").select(*columns, dealt("block", blocks), every("tile", tiles))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        none = pa.array([], pa.int64())
        if not len(left) or not len(right):
            return pa.table([none] * 4, ["query_row", "query_id", "vec_id", "score"])
        ids = right.column("vec_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        query, vector, score = best_matches(_matrix(left), left.column("row").to_numpy(), _matrix(right), ids, right.column("row").to_numpy(), k)
        return pa.table(
            [left.column("row").take(pa.array(query)), left.column("vec_id").take(pa.array(query)), right.column("vec_id").take(pa.array(vector)), pa.array(score.astype(np.int64))],
            ["query_row", "query_id", "vec_id", "score"],
        )

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(run, "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every vector whose id is divisible by 50, among all others."""
    return top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
