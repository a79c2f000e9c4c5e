"""Align the tokens that two tokenizers make of the same texts.

Each document's tokens lie on its bytes, once for each tokenizer. Within a batch of
documents an as-of merge, keyed by document, finds for the start of each token the
token of the other side that covers it. Done from both sides, this gives every pair of
tokens that overlap, called a link. Bytes where tokens of both sides end cut the
document into groups, the smallest stretches that both tokenizers spell out in full.

Links are then counted over all documents, by the ids they hold, which shows which
tokens of one vocabulary stand for which of the other. Only ids and counts are stored
and shuffled, never texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.encoders import Remembered, cut_units, led_by_space, load_pieces, load_tokenizer
from odflow.llm.tables import read_table, stored
from odflow.llm.words import text_blocks

FREQUENT_PAIRS = 500_000
_ID_BITS = 21  # enough for vocabularies of two million ids


class _Side:
    """The ids of one tokenizer: their lengths in bytes, their decimal digits, and the ids of remembered units."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) >= 1 << _ID_BITS:
            raise ValueError("the vocabulary is too large")
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.width = len(str(len(tokens)))
        self.digits = np.array([str(i) for i in range(len(tokens))], f"S{self.width + 1}").view(np.uint8).reshape(len(tokens), -1)
        self.n_digits = np.array([len(str(i)) for i in range(len(tokens))], np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.int32), 0

    def add(self, ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Keep the ids of some units; their places and numbers."""
        n = np.array([len(x) for x in ids], np.int64)
        total = int(n.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), np.int32, total)
        places = self.used + np.cumsum(n) - n
        self.used += total
        return places, n

    def ids(self, places: np.ndarray, n: np.ndarray) -> np.ndarray:
        return self.pool[np.arange(n.sum()) + np.repeat(places - np.cumsum(n) + n, n)]


def _byte_level() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 characters
    stand for themselves, and the other bytes, in order, for the characters from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """A byte-level ``tokenizers`` file and a SentencePiece model, side by side in a Python worker."""

    POOL = 1 << 24

    def __init__(self, first: bytes, second: bytes):
        self.tokenizer, self.pieces = load_tokenizer(first), load_pieces(second)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        byte, special = _byte_level(), self.tokenizer.get_added_tokens_decoder()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.first_tokens = [b"" if i in special else bytes(byte[c] for c in name) for i, name in enumerate(names)]
        ids = range(self.pieces.get_piece_size())
        self.second_tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i in ids for name in [self.pieces.id_to_piece(i)]]
        self.forget()

    def forget(self) -> None:
        self.units, self.first, self.second = Remembered(4), _Side(self.first_tokens), _Side(self.second_tokens)

    def _work_out(self, units: list[str]) -> np.ndarray:
        """Where the ids of new units are kept; both sides have none if one doesn't spell the unit out."""
        first = [found.ids for found in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        second = self.pieces.encode([unit[1:] for unit in units], num_threads=1)
        for k, unit in enumerate(units):
            raw = unit.encode()
            if b"".join(map(self.first_tokens.__getitem__, first[k])) != raw or b"".join(map(self.second_tokens.__getitem__, second[k])) != raw:
                first[k], second[k] = [], []
        return np.stack([*self.first.add(first), *self.second.add(second)], axis=1)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and rows of both sides; a text that one side doesn't spell out in full has none."""
        if self.first.used + self.second.used > self.POOL:
            self.forget()
        starts, ends, counts = cut_units(data, bounds)
        found = self.units.get(data, starts, ends, self._work_out)
        rows = np.repeat(np.arange(len(counts)), counts)
        broken = np.zeros(len(counts), bool)
        broken[rows[found[:, 1] == 0]] = True
        found, rows = found[~broken[rows]], rows[~broken[rows]]
        a, n_a, b, n_b = found.T
        return self.first.ids(a, n_a), np.repeat(rows, n_a), self.second.ids(b, n_b), np.repeat(rows, n_b)


@lru_cache(maxsize=1)
def _pair(first: bytes, second: bytes) -> TokenPair:
    return TokenPair(first, second)


def _links(a_start: np.ndarray, a_row: np.ndarray, b_start: np.ndarray, b_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the tokens that overlap, from both sides' first bytes and rows."""
    a = pd.DataFrame({"at": a_start, "row": a_row, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"at": b_start, "row": b_row, "b": np.arange(len(b_start))})
    over_a = pd.merge_asof(a, b, on="at", by="row")
    over_b = pd.merge_asof(b, a, on="at", by="row")
    over_b = over_b[a_start[over_b["a"]] < over_b["at"]]  # tokens that start together were found from the first side
    return np.concatenate([over_a["a"], over_b["a"]]), np.concatenate([over_a["b"], over_b["b"]])


def _spell_groups(sides: tuple[_Side, _Side], ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The text a1,a2|b1;a3|b2; of all groups, and the number of characters that each token of a side gives it."""
    n = sum(map(len, ids))
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    width = max(side.width for side in sides) + 1
    digits, size = np.zeros((n, width), np.uint8), np.zeros(n, np.int64)
    at = 0
    for side, own, group, closing in zip(sides, ids, groups, b"|;"):
        rows = np.arange(at, at + len(own))
        digits[rows, : side.digits.shape[1]] = side.digits[own]
        size[rows] = side.n_digits[own]
        digits[rows, size[rows]] = np.where(np.append(group[1:] != group[:-1], True), closing, ord(","))
        at += len(own)
    size += 1
    return digits[order][np.arange(width) < size[order, None]], size


def align_tokens(docs: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """The token groups and links of every row of docs (columns doc_id, text).

    first_path names a byte-level ``tokenizers`` JSON file, second_path a SentencePiece
    model. Both encode the text with a space in front. Returns doc_id; n_a and n_b, the
    tokens of each side; groups, as ``a1,a2|b1;a3|b2,b3`` in the order of the text;
    n_groups; n_links; and the different id pairs among the links as three arrays
    link_a, link_b and link_n, the number of links of that pair.

    Each row is a document of its own, also where doc_id repeats or is null; other
    columns are ignored. Null and empty texts have no tokens, nor have texts that one of
    the two doesn't give back byte by byte. No rows give no rows.
    """
    context = docs.sparkSession.sparkContext
    models = []
    for path in (first_path, second_path):
        with open(path, "rb") as file:
            models.append(context.broadcast(file.read()))

    def block(pair: TokenPair, data: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
        rows = len(bounds) - 1
        a, a_row, b, b_row = pair.encode(data, bounds)
        a_end, b_end = np.cumsum(pair.first.sizes[a]), np.cumsum(pair.second.sizes[b])
        link_a, link_b = _links(a_end - pair.first.sizes[a], a_row, b_end - pair.second.sizes[b], b_row)
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        groups = np.searchsorted(common, a_end), np.searchsorted(common, b_end)
        text, size = _spell_groups((pair.first, pair.second), (a, b), groups)
        text_bounds = np.append(0, np.cumsum(np.bincount(np.concatenate([a_row, b_row]), size, rows).astype(np.int64)))
        raw = text.tobytes()
        codes = (a_row[link_a] << 2 * _ID_BITS) + (a[link_a].astype(np.int64) << _ID_BITS) + b[link_b]
        codes, n = np.unique(codes, return_counts=True)
        offsets = pa.array(np.searchsorted(codes >> 2 * _ID_BITS, np.arange(rows + 1)), pa.int32())
        mask = (1 << _ID_BITS) - 1
        ids = (codes >> _ID_BITS) & mask, codes & mask, n
        return {
            "n_a": pa.array(np.bincount(a_row, minlength=rows)),
            "n_b": pa.array(np.bincount(b_row, minlength=rows)),
            "groups": pa.array([raw[x : max(x, y - 1)].decode() for x, y in zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist())], pa.string()),
            "n_groups": pa.array(np.bincount(a_row[np.searchsorted(a_end, common)], minlength=rows)),
            "n_links": pa.array(np.bincount(a_row[link_a], minlength=rows)),
        } | {name: pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for name, x in zip(("link_a", "link_b", "link_n"), ids)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*(model.value for model in models))
        for batch in batches:
            for first, last, data, bounds in text_blocks(batch.column("text")):
                found = block(pair, *led_by_space(data, bounds))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(first, last - first)} | found)

    columns = "doc_id long, n_a long, n_b long, groups string, n_groups long, n_links long, link_a array<int>, link_b array<int>, link_n array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def count_links(links: DataFrame) -> DataFrame:
    """(a, b, total, best) for each id pair of the rows (a, b, n): its links in all documents, and whether no pair of b has more."""
    totals = stored(links.groupBy("a", "b").agg(F.sum("n").alias("total")), "links")
    most = totals.groupBy("b").agg(F.max("total").alias("most"))  # a row per id of one vocabulary at most
    return totals.join(F.broadcast(most), "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))


def support(links: DataFrame, totals: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) for the rows (row, a, b, n), from the result of count_links.

    Frequent pairs make up most of the links; at most ``frequent`` of them go to every
    task. Rows of the others, none of which is common, are joined by a shuffle.
    """
    size = F.floor(F.log2("total") * 8)
    held, least = 0, None
    for r in totals.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += r["count"]
        if held > frequent:
            break
        least = r["size"]
    near = F.broadcast(totals.where(size >= least if least is not None else F.lit(False)))
    sums = F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")
    found = links.join(near, ["a", "b"]).groupBy("row").agg(*sums)
    if held <= frequent:
        return found
    rare = links.join(near, ["a", "b"], "left_anti").join(totals.where(size < least if least is not None else F.lit(True)), ["a", "b"]).groupBy("row").agg(*sums)
    return found.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str, first_path: str | None = None, second_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in all documents.

    n_best counts the links whose id pair is the most frequent one of its second id;
    count_sum adds up how often the pair of each link occurs in all documents. The groups
    are given by their SHA-256, or an empty text where there are no tokens. The paths
    default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = align_tokens(read_table(spark, data_dir, "documents"), first_path or f"{folder}/byte_bpe_50k.json", second_path or f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "link_a", "link_b", "link_n"), "aligned")
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("link_a").alias("a"), F.col("link_b").alias("b"), F.col("link_n").alias("n"))))
    known = aligned.drop("link_a", "link_b", "link_n").join(support(links, stored(count_links(links), "totals")), "row", "left")
    zero = {name: F.coalesce(name, F.lit(0)) for name in ("n_best", "count_sum")}
    return known.withColumns(zero).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
