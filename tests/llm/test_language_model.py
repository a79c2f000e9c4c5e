import collections
import math
import re

import numpy as np

from odflow.llm.language_model import SYMBOL_WORDS, SYMBOLS, Symbols, count_pairs, count_words, fit_pairs, score_texts

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER)), "\n"]


def check(docs, training):
    counts = collections.Counter(w for r in training.collect() for w in tokens(r.text))
    total = sum(counts.values())
    for r in score_texts(docs, training).collect():
        words = tokens(r.text)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isfinite(r.score) and r.score <= 0


def test_counts_and_base_match_brute_force(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    check(docs, docs.where("doc_id % 7 <> 2"))


def test_held_out_text_is_likelier_than_by_word_frequencies(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    found = score_texts(docs.where("doc_id % 7 = 2"), docs.where("doc_id % 7 <> 2")).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found) + 0.05 * sum(r.n_tokens for r in found)


def test_probabilities_sum_to_one(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("text")
    counts = count_words(docs)
    symbols = Symbols(counts)
    assert np.allclose((10 ** fit_pairs(count_pairs(docs, symbols))).sum(axis=1), 1)
    table = counts.toArrow()
    words, tails, n = (table.column(c).to_numpy() for c in ("word", "tail", "n"))
    own = symbols.of(words.astype(np.int64).view(np.uint64), tails)
    shared = own > SYMBOL_WORDS
    held = np.bincount(own[shared], n[shared] + 1.0, SYMBOLS)[1 + SYMBOL_WORDS :] + 1
    assert np.array_equal(held, symbols.weights[1 + SYMBOL_WORDS :])


def test_odd_rows(spark):
    schema = "doc_id long, text string, score string"
    rows = [(1, None, "x"), (1, None, "x"), (None, "", None), (2, " \n", None), (3, "Word word WORD é É", None), (4, "w" * 300_000, None), (5, "a b " * 50_000, None)]
    docs = spark.createDataFrame(rows, schema)
    check(docs, docs)
    check(docs, docs.limit(0))
    assert score_texts(docs.limit(0), docs.limit(0)).count() == 0
