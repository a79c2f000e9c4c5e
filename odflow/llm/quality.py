"""Judge the quality of texts by attention over their passages.

A text is cut into passages of 50 words. Each is described by its characters and
words, and a small network encodes the description. Gated attention weights say
how much each passage counts, and the weighted sum of the encodings is scored. Only
whole documents are labelled; which passages give them away is learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.fitting import descend
from odflow.llm.tables import read_table
from odflow.llm.words import hash_spans, text_blocks, word_spans

PASSAGE_WORDS = 50
TRAINING_DOCUMENTS = 8_000
TRAINING_PASSAGES = 64  # of one document, evenly spread; scoring always uses all
ENCODING, GATES, STEPS = 24, 12, 300
FOLDS, HELD_OUT_FOLD = 3, 1

# Character kinds: each ASCII mark is its own; then capitals, small letters, digits,
# line breaks, other white space and control characters, and bytes beyond ASCII.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.full(256, len(_MARKS) + 4)
_KIND[_MARKS] = np.arange(len(_MARKS))
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[[10, 13]], _KIND[128:] = (len(_MARKS) + k for k in (0, 1, 2, 3, 5))
_KINDS = len(_MARKS) + 6
FEATURES = _KINDS + 3


def describe_passages(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, features of each passage, passages per row).

    A text without words has one passage with all features 0.
    """
    for first, last, data, bounds in text_blocks(texts):
        starts, ends, counts = word_spans(data, bounds)
        passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
        before = np.cumsum(passages) - passages
        row = np.repeat(np.arange(last - first), passages)
        within = np.arange(len(row)) - before[row]
        word_of_row = np.cumsum(counts) - counts
        # a passage reaches from its first word to the next passage's; the first has the row's beginning too
        begin = np.where(within == 0, bounds[row], np.append(starts, 0)[np.minimum(word_of_row[row] + within * PASSAGE_WORDS, len(starts))])
        sizes = np.diff(np.append(begin, len(data)))
        kinds = np.bincount(np.repeat(np.arange(len(row)) * _KINDS, sizes) + _KIND[data], minlength=len(row) * _KINDS).reshape(-1, _KINDS)
        word_row = np.repeat(np.arange(last - first), counts)
        passage = before[word_row] + (np.arange(len(starts)) - word_of_row[word_row]) // PASSAGE_WORDS
        words = np.bincount(passage, minlength=len(row))
        keys = np.sort((passage.astype(np.uint64) << np.uint64(40)) | (hash_spans(data, starts, ends) >> np.uint64(24)))
        distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys).astype(np.int64) >> 40, minlength=len(row))
        features = np.empty((len(row), FEATURES), np.float32)
        features[:, :_KINDS] = np.sqrt(kinds / np.maximum(sizes, 1)[:, None])
        features[:, _KINDS] = np.log1p(np.bincount(passage, ends - starts, len(row)) / np.maximum(words, 1))
        features[:, _KINDS + 1] = distinct / np.maximum(words, 1)
        features[:, _KINDS + 2] = words / PASSAGE_WORDS
        features[words == 0] = 0
        yield first, last, features, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Scores bags of passages; fitted on the labels of whole bags."""

    def __init__(self, features: np.ndarray, passages: np.ndarray, labels: np.ndarray):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.01
        rng = np.random.default_rng(5)
        shapes = [(FEATURES, ENCODING), (ENCODING,), (ENCODING, GATES), (ENCODING, GATES), (GATES,), (ENCODING,), (1,)]
        self.weights = [rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for s in shapes]
        owner = np.repeat(np.arange(len(passages)), passages)
        scaled = self._scaled(features)

        def slopes(weights: list[np.ndarray]) -> list[np.ndarray]:
            _, _, tanh_gate, sigmoid_gate, gate, out, _ = weights
            code, a, b, attention, bag, score = self._forward(scaled, passages)
            error = (score - labels).astype(np.float32) / len(labels)
            bag_slope = (error[:, None] * out)[owner]
            wanted = (code * bag_slope).sum(axis=1)
            tilt = attention * (wanted - np.add.reduceat(attention * wanted, self._starts(passages))[owner])
            on_gate = tilt[:, None] * gate
            on_a, on_b = on_gate * b * (1 - a * a), on_gate * a * b * (1 - b)
            on_code = (attention[:, None] * bag_slope + on_a @ tanh_gate.T + on_b @ sigmoid_gate.T) * (1 - code * code)
            found = [scaled.T @ on_code, on_code.sum(axis=0), code.T @ on_a, code.T @ on_b, (a * b).T @ tilt, bag.T @ error, error.sum(keepdims=True)]
            return [s + 1e-4 * w for s, w in zip(found, weights)]

        descend(self.weights, slopes, STEPS, 0.03)

    @staticmethod
    def _starts(passages: np.ndarray) -> np.ndarray:
        return np.cumsum(passages) - passages

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -5, 5)

    def _forward(self, scaled: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        encode, encode_bias, tanh_gate, sigmoid_gate, gate, out, out_bias = self.weights
        starts = self._starts(passages)
        code = np.tanh(scaled @ encode + encode_bias)
        a, b = np.tanh(code @ tanh_gate), _sigmoid(code @ sigmoid_gate)
        attention = np.exp(np.clip((a * b) @ gate, -30, 30))
        attention /= np.repeat(np.add.reduceat(attention, starts), passages)
        bag = np.add.reduceat(attention[:, None] * code, starts, axis=0)
        return code, a, b, attention, bag, _sigmoid(bag @ out + out_bias)

    def score(self, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
        return self._forward(self._scaled(features), passages)[-1]


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Train on up to ``documents`` rows (text, label from 0 to 1), chosen by a hash; None without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, features, passages in describe_passages(batch.column("text")):
                ends = np.cumsum(passages)
                chosen = [np.unique(np.linspace(end - n, end - 1, min(n, TRAINING_PASSAGES)).astype(int)) for end, n in zip(ends, passages)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, last - first), pa.array([len(c) for c in chosen]), pa.array([features[c].tobytes() for c in chosen])],
                    ["label", "passages", "features"],
                )

    sample = labelled.select("text", F.col("label").cast("double")).mapInArrow(run, "label double, passages long, features binary").limit(documents).toArrow()
    if not len(sample):
        return None
    features = np.frombuffer(b"".join(sample.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    return AttentionModel(features, sample.column("passages").to_numpy(), sample.column("label").to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Add ``score`` from 0 to 1 to every row of docs; a column of that name is replaced.

    Null and empty texts are scored as a text without any feature. Without a model
    every row scores 0.5.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, features, passages in describe_passages(batch.column("text")):
                columns = {n: batch.column(n).slice(first, last - first) for n in names}
                yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(shared.value.score(features, passages).astype(float))})

    return docs.mapInArrow(run, ", ".join(f"`{n}` {kind}" for n, kind in docs.dtypes) + ", score double")


def fit_on_labels(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """Train on documents outside the held-out third, from labels (doc_id, quality).

    Takes the labelled ids with the smallest hashes. Where an id has several labels,
    their mean counts.
    """
    chosen = (
        labels.where((F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT_FOLD) & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    )
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), documents)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_on_labels(documents, read_table(spark, data_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
