"""Encode texts with the pieces of a SentencePiece model trained by merging, and decode them.

A text is cut into units at every place that no piece reaches across, so its ids are
those of its units in a row. The corpus's most frequent units, which make up nearly all
of its text, are encoded once each, as lattices held in tables. A unit's substrings are
exploded and joined to the piece table, which gives the edges; these are grouped by unit.
An aggregate over the edges then finds the way that the model takes: from single
characters on, the neighbours that form the best piece are joined, the first of equal
ones, until none form any. Characters without a piece become the pieces of their UTF-8
bytes.

Documents then look these units up in a table of bounded size that every task gets.
Other units hardly recur, so sharing them would cost more than encoding them. The model
encodes them where they stand, with the same ids, and so it does with units too long for
a lattice, such as thousands of equal letters.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.encoders import led_by_space, load_pieces, unit_texts
from odflow.llm.tables import read_table, stored
from odflow.llm.words import hash_spans, text_blocks

SPACE_MARK = "▁"
LONGEST_UNIT = 60  # bytes; the places between characters are bits of a long
FREQUENT_UNITS = 250_000
UNITS_PER_COUNT = 200_000

Batches = Iterator[pa.RecordBatch]


class Pieces:
    """The ordinary pieces of a model with their scores, and the ids of its byte pieces."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()
        model = load_pieces(self.model)
        ids = range(model.get_piece_size())
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.rows = [(model.id_to_piece(i), i, model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        text = {i: piece.replace(SPACE_MARK, " ").encode() for piece, i, _ in self.rows} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        parts = [text.get(i, b"") for i in ids]
        self.sizes = np.array([len(p) for p in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        # neighbouring bytes of which no piece has both, and the second of which begins a character
        self.apart = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        for piece in text.values():
            raw = np.frombuffer(piece, np.uint8)
            self.apart[raw[:-1], raw[1:]] = False

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "piece string, id int, score double")


@lru_cache(maxsize=1)
def _own_model(model: bytes):
    return load_pieces(model)


def _units(texts: pa.Array, apart: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, unit starts, unit ends, units per row); each text gets a space in front."""
    for first, last, data, bounds in text_blocks(pc.replace_substring(texts, SPACE_MARK, " ")):  # the model reads both alike
        data, bounds = led_by_space(data, bounds)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = apart[data[:-1], data[1:]]
        begins[bounds] = True
        starts = np.flatnonzero(begins[:-1])
        yield first, last, data, starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.diff(np.searchsorted(starts, bounds))


def count_units(docs: DataFrame, apart: np.ndarray) -> DataFrame:
    """(key, unit, n): every distinct unit of the texts, but for long ones, with a hash and its count."""

    def summed(held: list[tuple[np.ndarray, list[bytes], np.ndarray]]) -> pa.RecordBatch:
        keys, first, inverse = np.unique(np.concatenate([k for k, _, _ in held]), return_index=True, return_inverse=True)
        units = [u for _, part, _ in held for u in part]
        n = np.bincount(inverse, np.concatenate([c for _, _, c in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array([units[i].decode("utf-8", "replace") for i in first]), pa.array(n)], ["key", "unit", "n"])

    def run(batches: Batches) -> Batches:
        held, size = [], 0
        for batch in batches:
            for _, _, data, starts, ends, _ in _units(batch.column("text"), apart):
                short = ends - starts <= LONGEST_UNIT
                starts, ends = starts[short], ends[short]
                if len(starts):
                    keys, first, n = np.unique(hash_spans(data, starts, ends), return_index=True, return_counts=True)
                    raw = data.tobytes()
                    held.append((keys, [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], n))
                    size += len(keys)
                if size >= UNITS_PER_COUNT:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    return docs.select("text").mapInArrow(run, "key long, unit string, n long").groupBy("key").agg(F.first("unit").alias("unit"), F.sum("n").alias("n"))


def encode_units(units: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``ids`` to the rows (key, unit, n): the model's way through the lattice of the unit's substrings."""
    table = F.broadcast(pieces.table(units.sparkSession))
    longest = max(len(piece) for piece, _, _ in pieces.rows)
    # rows of one unit stay together from here on, so that grouping its edges moves nothing
    units = units.withColumn("text", F.replace("unit", F.lit(" "), F.lit(SPACE_MARK))).repartition("key")
    starts = units.select("*", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("start"))
    spans = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("text") - F.col("start") + 1))).alias("size"))
    edges = spans.withColumn("piece", F.substring(F.col("text"), F.col("start"), F.col("size"))).join(table, "piece", "left").where("id is not null or size = 1")
    # places between characters are bits: those at both ends of an edge, and those that it covers
    ends, covered = F.expr("shiftleft(1L, start) | shiftleft(1L, start + size)"), F.expr("shiftleft(shiftleft(1L, size) - 2, start)")
    edge = F.struct((-F.col("score")).alias("rank"), "start", ends.alias("ends"), covered.alias("covered"), F.coalesce("id", -F.col("start")).alias("id"))
    lattice = edges.groupBy("key").agg(F.first("text").alias("text"), F.first("n").alias("n"), F.sort_array(F.collect_list(edge)).alias("edges"))

    def stands(cuts: Column, edge: Column) -> Column:
        return cuts.bitwiseAND(edge["ends"]) == edge["ends"]

    def join_best(cuts: Column, _: Column) -> Column:
        """Take away the cut between the two neighbours that form the best piece, if any do."""
        found = F.filter("edges", lambda edge: stands(cuts, edge) & (F.bit_count(cuts.bitwiseAND(edge["covered"])) == 1))
        return cuts.bitwiseAND(F.bitwise_not(F.coalesce(F.try_element_at(found, F.lit(1))["covered"], F.lit(0))))

    every = F.expr("shiftleft(1L, length(text) + 2) - 2")
    ways = lattice.withColumn("cuts", F.aggregate(F.sequence(F.lit(1), F.length("text")), every, join_best))
    path = F.filter("edges", lambda edge: stands(F.col("cuts"), edge) & (F.col("cuts").bitwiseAND(edge["covered"]) == 0))
    path = F.sort_array(F.transform(path, lambda edge: F.struct(edge["start"].alias("start"), edge["id"].alias("id"))))
    byte_ids = F.array(*map(F.lit, pieces.bytes))

    def as_bytes(character: Column) -> Column:
        code = F.hex(F.encode(character, "UTF-8"))
        return F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda k: F.element_at(byte_ids, F.conv(F.substring(code, k, F.lit(2)), 16, 10).cast("int") + 1))

    # a character without a piece has its negative place for an id
    ids = F.flatten(F.transform(path, lambda edge: F.when(edge["id"] < 0, as_bytes(F.substring(F.col("text"), -edge["id"], F.lit(1)))).otherwise(F.array(edge["id"]))))
    return ways.select("key", "n", ids.alias("ids"))


class _Known:
    """Ids of units: sorted keys, and where the ids of each are in one long array."""

    def __init__(self, keys: np.ndarray, lists: pa.ListArray):
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(keys)
        self.keys, self.places, self.sizes, self.ids = keys[order], (np.cumsum(sizes) - sizes)[order], sizes[order], lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's unit here, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, place, -1)


def _put_together(keys: np.ndarray, tables: list[_Known]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in a row, and where each unit begins and the last one ends; every unit is in one of the tables."""
    found = [table.find(keys) for table in tables]
    bounds = np.zeros(len(keys) + 1, np.int64)
    for table, place in zip(tables, found):
        bounds[1:][place >= 0] = table.sizes[place[place >= 0]]
    np.cumsum(bounds, out=bounds)
    ids = np.zeros(bounds[-1], np.int32)
    for table, place in zip(tables, found):
        units = np.flatnonzero(place >= 0)
        sizes = table.sizes[place[units]]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids[np.repeat(bounds[units], sizes) + within] = table.ids[np.repeat(table.places[place[units]], sizes) + within]
    return ids, bounds


def frequent_units(docs: DataFrame, pieces: Pieces, most: int) -> DataFrame:
    """(key, n, ids) for the most frequent units of the texts, at most ``most`` of them."""
    counted = stored(count_units(docs, pieces.apart), "units")
    size = F.floor(F.log2("n") * 8)  # units of about equal frequency stay or go together
    held, least = 0, 10**6
    for row in sorted(counted.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    return encode_units(counted.where(size >= least), pieces)


def _encoder(docs: DataFrame, pieces: Pieces, frequent: int) -> Callable[[Batches], Batches]:
    """What adds ``ids`` to batches of docs."""
    context, apart = docs.sparkSession.sparkContext, pieces.apart
    units = frequent_units(docs, pieces, frequent).select("key", "ids").toArrow().combine_chunks()
    keys = units.column("key").to_numpy()
    shared = context.broadcast(_Known(keys, units.column("ids").combine_chunks() if len(keys) else pa.array([], pa.list_(pa.int32()))))
    model, names = context.broadcast(pieces.model), docs.columns

    def others(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> _Known:
        """The units of a block that are not in the shared table."""
        places = np.flatnonzero(shared.value.find(keys) < 0)
        found, first = np.unique(keys[places], return_index=True)
        units = unit_texts(data, starts[places[first]], ends[places[first]])
        # the model puts a space in front of each; a line break, which joins with nothing, holds it off
        own = _own_model(model.value).encode(["\n" + u for u in units], num_threads=1)
        return _Known(found, pa.array([ids[2:] for ids in own], pa.list_(pa.int32())))

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first, last, data, starts, ends, counts in _units(batch.column("text"), apart):
                keys = hash_spans(data, starts, ends).view(np.int64)
                ids, bounds = _put_together(keys, [shared.value, others(data, starts, ends, keys)])
                offsets = bounds[np.append(0, np.cumsum(counts))]
                columns = {n: batch.column(n).slice(first, last - first) for n in names}
                yield pa.RecordBatch.from_pydict(columns | {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))})

    return run


def _decoder(spark: SparkSession, pieces: Pieces) -> Callable[[Batches], Batches]:
    """What adds ``decoded`` to batches with ``ids``."""
    shared = spark.sparkContext.broadcast((pieces.starts, pieces.sizes, pieces.text))

    def run(batches: Batches) -> Batches:
        starts, sizes, text = shared.value
        for batch in batches:
            decoded = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int64)
                size = sizes[ids]
                stops = np.cumsum(size)
                decoded.append(text[np.arange(size.sum()) + np.repeat(starts[ids] - stops + size, size)].tobytes()[1:].decode("utf-8", "replace"))
            yield batch.append_column("decoded", pa.array(decoded, pa.string()))

    return run


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{n}` {kind}" for n, kind in df.dtypes)


def encode(docs: DataFrame, pieces: Pieces, frequent: int = FREQUENT_UNITS) -> DataFrame:
    """Add ``ids`` to every row of docs, the same as the model's own; a column of that name is replaced.

    As the model expects, a text gets a space in front. Null and empty texts have no
    ids. Rows that repeat are encoded each. Texts of any length are encoded in full.
    """
    docs = docs.drop("ids")
    return docs.mapInArrow(_encoder(docs, pieces, frequent), f"{_columns(docs)}, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, without the space in front; a column of that name is replaced."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decoder(encoded.sparkSession, pieces), f"{_columns(encoded)}, decoded string")


def encode_and_verify(docs: DataFrame, pieces: Pieces, frequent: int = FREQUENT_UNITS) -> DataFrame:
    """(doc_id, ids, restored) for every row of docs: its ids, and whether they decode to its text again.

    Both directions run in one pass, so that no text travels twice.
    """
    docs = docs.select("doc_id", "text")
    encoder, decoder = _encoder(docs, pieces, frequent), _decoder(docs.sparkSession, pieces)

    def run(batches: Batches) -> Batches:
        for batch in decoder(encoder(batches)):
            restored = pc.equal(batch.column("decoded"), pc.fill_null(batch.column("text"), ""))
            yield batch.select(["doc_id", "ids"]).append_column("restored", restored)

    return docs.mapInArrow(run, f"{_columns(docs.select('doc_id'))}, ids array<int>, restored boolean")


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text again.

    model names a SentencePiece file and defaults to ``piece_bpe_32k.model`` in the
    folder TOKENIZER_DIR.
    """
    pieces = Pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = encode_and_verify(read_table(spark, data_dir, "documents"), pieces)
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")
