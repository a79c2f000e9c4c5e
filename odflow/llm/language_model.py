"""Score texts with a log-bilinear language model of the corpus itself.

The model predicts each word's symbol from the one before it. Frequent words are
symbols of their own; all others share the symbol of their last two bytes, which
tell languages and parts of speech apart. Within a shared symbol a word counts as
often as in the corpus. So the probabilities of all words, and of one word never
seen, sum to 1 after every context.

A symbol has a vector; a context's vector times a matrix, times the vector of the
next symbol, plus that symbol's bias, is its score. Noise-contrastive estimation
fits them on the symbol pairs of all training texts, counted by Spark. One matrix
product then scores every pair, and normalising its rows gives log-probabilities.

Word counts cover the whole training corpus. The most frequent million words go
to every task; the rest are looked up by a join, so no task holds the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.fitting import descend
from odflow.llm.tables import read_table, stored
from odflow.llm.words import LOWER, hash_spans, text_blocks, word_spans

FOLDS, HELD_OUT_FOLD = 7, 2
SYMBOL_WORDS, SYMBOL_TAILS = 768, 254
SYMBOLS = SYMBOL_WORDS + SYMBOL_TAILS + 2  # and the end of a text, and all other tails
FREQUENT_WORDS = 1_000_000
WORDS_PER_COUNT = 2_000_000
DIMENSIONS, NOISE, STEPS = 32, 8, 250
PRIOR = 20  # symbols added after each context, in proportion to their frequencies

_END = np.uint64(0x5E4D)
_END_TAIL = 1 << 16


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row after the last, word hashes, tails, row bounds); each row closes with an end token."""
    for first, last, data, bounds in text_blocks(texts):
        data = LOWER[data]
        starts, ends, counts = word_spans(data, bounds)
        tails = data[ends - 1].astype(np.int64) * 256 + data[np.maximum(ends - 2, starts)]
        stops = np.cumsum(counts)
        yield first, last, np.insert(hash_spans(data, starts, ends), stops, _END), np.insert(tails, stops, _END_TAIL), np.append(0, stops + np.arange(1, last - first + 1))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, tail, n) over all rows of ``text``; word is a hash, tail its last two bytes."""

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, tails = (np.concatenate(x) for x in zip(*parts))
        words, first, n = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails[first]), pa.array(n)], ["word", "tail", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, _, words, tails, _ in _tokens(batch.column("text")):
                parts.append((words, tails))
                held += len(words)
                if held >= WORDS_PER_COUNT:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    counted = docs.select("text").mapInArrow(run, "word long, tail long, n long")
    return counted.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


class Symbols:
    """Which symbol a word has, and the total weight n + 1 of the words that share one."""

    def __init__(self, counts: DataFrame):
        words = counts.where(F.col("tail") != _END_TAIL)
        top = words.orderBy(F.desc("n"), "word").limit(SYMBOL_WORDS).select("word").toArrow().column(0).to_numpy()
        self.words = np.sort(top.astype(np.int64).view(np.uint64))
        rest = words.where(~F.col("word").isin(self.words.view(np.int64).tolist())) if len(self.words) else words
        by_tail = rest.groupBy("tail").agg(F.sum(F.col("n") + 1).alias("weight")).orderBy(F.desc("weight"), "tail").toArrow()
        tails, weights = (by_tail.column(k).to_numpy().astype(np.int64) for k in range(2))
        self.by_tail = np.full(_END_TAIL + 1, SYMBOLS - 1)
        self.by_tail[tails[:SYMBOL_TAILS]] = 1 + SYMBOL_WORDS + np.arange(len(tails[:SYMBOL_TAILS]))
        self.by_tail[_END_TAIL] = 0
        # a shared symbol also holds one word never seen
        self.weights = np.zeros(SYMBOLS)
        self.weights[1 + SYMBOL_WORDS :] = 1
        np.add.at(self.weights, self.by_tail[tails], weights)

    def of(self, words: np.ndarray, tails: np.ndarray) -> np.ndarray:
        found = self.by_tail[tails]
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            found = np.where(self.words[place] == words, 1 + place, found)
        return found


def count_pairs(docs: DataFrame, symbols: Symbols) -> np.ndarray:
    """How often each symbol follows each other one; a text starts after the end of another."""
    shared = docs.sparkSession.sparkContext.broadcast(symbols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(SYMBOLS * SYMBOLS, np.int64)
        for batch in batches:
            for _, _, words, tails, _ in _tokens(batch.column("text")):
                found = shared.value.of(words, tails)
                pairs += np.bincount(np.append(0, found[:-1]) * SYMBOLS + found, minlength=len(pairs))
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(pairs[cells])], ["pair", "n"])

    table = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).toArrow()
    pairs = np.zeros(SYMBOLS * SYMBOLS)
    pairs[table.column(0).to_numpy().astype(np.int64)] = table.column(1).to_numpy()
    return pairs.reshape(SYMBOLS, SYMBOLS)


def fit_pairs(pairs: np.ndarray, prior: float = PRIOR, dimensions: int = DIMENSIONS, noise: int = NOISE, steps: int = STEPS) -> np.ndarray:
    """Log10-probability of each symbol (column) after each other one (row).

    Noise words come from the symbols' own frequencies, ``noise`` for each real
    one. As all pairs are counted, the expected loss is used, not drawn samples.
    """
    rng = np.random.default_rng(3)
    total = max(pairs.sum(), 1.0)
    frequency = (pairs.sum(axis=0) + 0.5) / (total + 0.5 * len(pairs))
    pairs = pairs + prior * frequency
    total = pairs.sum()
    real = (pairs / total).astype(np.float32)
    noised = (noise * pairs.sum(axis=1, keepdims=True) / total * frequency).astype(np.float32)
    shift = np.log(noise * frequency).astype(np.float32)
    weights = [
        rng.normal(0, 0.1, (len(pairs), dimensions)).astype(np.float32),
        np.eye(dimensions, dtype=np.float32) + rng.normal(0, 0.1, (dimensions, dimensions)).astype(np.float32),
        np.log(frequency).astype(np.float32),
    ]

    def slopes(weights: list[np.ndarray]) -> list[np.ndarray]:
        vectors, context, bias = weights
        predicted = vectors @ context
        is_real = 1 / (1 + np.exp(np.clip(shift - bias - predicted @ vectors.T, -30, 30)))
        error = (real + noised) * is_real - real
        back = error @ vectors
        return [error.T @ predicted + back @ context.T, vectors.T @ back, error.sum(axis=0)]

    descend(weights, slopes, steps)
    vectors, context, bias = weights
    scores = (vectors @ context @ vectors.T + bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)


def _frequent(counts: DataFrame, bound: int) -> DataFrame:
    """The words above a count that at most ``bound`` words have."""
    size = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > bound:
            break
        least = row["size"]
    return counts.where(size >= least) if least is not None else counts.limit(0)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``text`` of every row of docs by a model of the texts in ``training``.

    Adds n_tokens (words and one end), n_known (those seen in training),
    train_tokens, base_score (by add-one word frequencies) and score (by the
    model), both log10-probabilities of the whole text; columns of these names are
    replaced. A null text counts as empty. Without training texts every token is
    unseen.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    context = docs.sparkSession.sparkContext
    counts = stored(count_words(training), "word-counts")
    size, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    symbols = Symbols(counts)
    frequent = _frequent(counts, FREQUENT_WORDS).select("word", "n").toArrow()
    known, times = frequent.column(0).to_numpy().astype(np.int64).view(np.uint64), frequent.column(1).to_numpy()
    order = np.argsort(known)
    model = context.broadcast((symbols, fit_pairs(count_pairs(training, symbols)).astype(np.float32), known[order], np.log10(times[order] + 1.0)))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, pairs, known, weight = model.value
        share = np.where(symbols.weights > 0, np.log10(np.maximum(symbols.weights, 1)), 0)
        shared = symbols.weights > 0
        for batch in batches:
            for first, last, words, tails, bounds in _tokens(batch.column("text")):
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                seen = known[place] == words if len(known) else np.zeros(len(words), bool)
                counted = np.where(seen, weight[place], 0) if len(known) else np.zeros(len(words))
                symbol = symbols.of(words, tails)
                step = pairs[np.append(0, symbol[:-1]), symbol] - share[symbol] + np.where(shared[symbol], counted, 0)
                base, score, n_seen = (np.add.reduceat(x, bounds[:-1]) for x in (counted, step, seen.astype(np.int64)))
                rare = np.flatnonzero(~seen)
                rare_bounds = np.searchsorted(rare, bounds)
                columns = {n: batch.column(n).slice(first, last - first) for n in names}
                yield pa.RecordBatch.from_pydict(columns | {
                    "n_tokens": pa.array(np.diff(bounds)), "n_known": pa.array(n_seen), "base_score": pa.array(base), "score": pa.array(score),
                    "_rare": pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), pa.array(words[rare].view(np.int64))),
                })

    schema = ", ".join(f"`{n}` {kind}" for n, kind in docs.dtypes)
    part = docs.mapInArrow(run, f"{schema}, n_tokens long, n_known long, base_score double, score double, _rare array<long>")
    part = stored(part.withColumn("_row", F.monotonically_increasing_id()), "scores")
    rare = (
        part.select("_row", F.explode("_rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("_row")
        .agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_weight"))
    )
    weight = F.coalesce("_weight", F.lit(0.0))
    return part.join(rare, "_row", "left").select(
        *names,
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + weight - F.col("n_tokens") * F.log10(F.lit(float(total + size + 1)))).alias("base_score"),
        (F.col("score") + weight).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    scored = score_texts(docs, docs.where("not held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
