import math

import numpy as np

from odflow.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, kept int"


def brute_force(rows, cosine=0.95):
    """Sorted (vec_id, n_links, component_id), by comparing all pairs in double precision."""
    usable = [bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, (_, v) in enumerate(rows):
        for j in range(i):
            if usable[i] and usable[j] and len(v) == len(rows[j][1]):
                a, b = np.array(v, float), np.array(rows[j][1], float)
                if a @ b >= cosine * np.linalg.norm(a) * np.linalg.norm(b):
                    links[i] += 1
                    links[j] += 1
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], n, least[g]) for r, n, g in zip(rows, links, group)), key=str)


def check(df):
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    found = near_vectors(df).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == brute_force(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_near_copies(spark):
    """Vectors made up for this test: copies with noise of every strength up to the threshold and beyond."""
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 64))
    rows = [(int(i), (v + rng.normal(size=64) * s).tolist(), 0) for i, (v, s) in enumerate((v, s) for v in base for s in (0, 0.05, 0.1, 0.15, 0.2, 0.3))]
    check(spark.createDataFrame(rows, SCHEMA))


def test_odd_vectors(spark):
    v = [0.1 * i - 0.7 for i in range(16)]
    rows = [(5, v, 0), (3, v, 0), (3, v, 0), (9, [2 * x for x in v], 0), (1, None, 0), (2, [], 0), (4, [0.0] * 16, 0), (6, [None] * 16, 0), (7, [math.nan] * 16, 0), (8, [math.inf] * 16, 0), (None, v, 0), (10, [1.0, 2.0], 0), (11, [1.0, 2.1], 0), (12, [1e-30, 1e30], 0), (13, [3.0], 0), (14, [4.0], 0)]
    check(spark.createDataFrame(rows, SCHEMA))
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_vectors(spark, sf_small):
    check(spark.read.parquet(f"{sf_small}/embeddings.parquet").selectExpr("vec_id", "embedding", "1 as kept"))


def test_short_vectors_at_the_threshold(spark):
    """Of pairs made up just above the threshold, hardly any is missed, however short the vectors are."""
    rng = np.random.default_rng(4)
    for length in (8, 16, 24):
        a, b = rng.normal(size=(2, 1_500, length))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b /= np.linalg.norm(b, axis=1, keepdims=True)
        vectors = np.concatenate([a, 0.9505 * a + np.sqrt(1 - 0.9505**2) * b])
        expected = (vectors @ vectors.T >= 0.95).sum() - len(vectors)
        found = near_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)).agg({"n_links": "sum"}).first()[0]
        assert 0.995 * expected <= found <= expected, length
