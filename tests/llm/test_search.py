import math

from pyspark.sql import functions as F

from odflow.llm.search import top_matches

SCHEMA = "vec_id long, embedding array<float>, rank int"


def brute_force(rows, is_query, k):
    def whole(v):
        return [math.floor(256 * float(x)) for x in v]

    usable = [(n, i, whole(v)) for n, (i, v) in enumerate(rows) if v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, i, v in usable:
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), math.inf if j is None else j) for m, j, w in usable if m != n and len(w) == len(v))
            found += [(i, r + 1, None if j == math.inf else j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(found, key=str)


def check(df, divisor, k=5):
    rows = [(r.vec_id, r.embedding) for r in df.select("vec_id", "embedding").collect()]
    found = top_matches(df, F.col("vec_id") % divisor == 0, k).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, lambda i: i is not None and i % divisor == 0, k)


def test_stored_vectors_match_brute_force(spark, sf_small):
    check(spark.read.parquet(f"{sf_small}/embeddings.parquet"), 50)


def test_tiles_and_odd_vectors(spark, monkeypatch):
    """Vectors made up for this test, with ties, copies, gaps and several tiles."""
    monkeypatch.setattr("odflow.llm.search.QUERIES_PER_TILE", 4)
    monkeypatch.setattr("odflow.llm.search.CANDIDATES_PER_TILE", 20)
    rows = [(i, [((i * j) % 7 - 3) / 8 for j in range(1, 19)], 0) for i in range(60)]
    rows += [(4, None, 1), (8, [], 1), (12, [None] * 18, 1), (16, [math.nan] * 18, 1), (20, [math.inf] * 18, 1), (24, [0.5, 1.0], 1), (28, [0.25, -1.0], 1), (None, [0.1] * 18, 1), (0, rows[0][1], 1), (36, [0.0] * 18, 1), (40, [0.3], 1)]
    check(spark.createDataFrame(rows, SCHEMA), 4)
    check(spark.createDataFrame(rows[:3], SCHEMA), 1)
    assert top_matches(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
