"""Pack tokenized documents into training sequences of a fixed length.

Each document becomes its token ids and one end id. Documents longer than a
sequence are cut into full sequences and a rest. The pieces are then placed by
sum-of-squares packing: each piece goes where the sum over all residual gaps of
(number of open sequences with that gap) squared becomes smallest. That keeps
many different gaps open, so later pieces find one that they fill exactly.

Spark spreads the tokenizing over the documents and the packing over groups of
pieces that are large enough for nearly every sequence to fill up. Only piece
lengths are shuffled, never texts or tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.tables import read_table, stored
from odflow.llm.words import IS_SPACE, LOWER, hash_spans, spans, text_blocks

CAPACITY = 4096
END_ID = 1
PIECES_PER_GROUP = 200_000

# Byte classes: letters, digits, marks that always stand apart from letters, and
# the rest, which is left uncut: apostrophes belong to contractions, <|> to the
# names of special tokens, other bytes to characters outside ASCII.
_LETTER, _DIGIT, _MARK, _REST = range(4)
_CLASS = np.full(256, _REST, np.uint8)
_CLASS[65:91] = _CLASS[97:123] = _LETTER
_CLASS[48:58] = _DIGIT
_CLASS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'<>|"]] = _MARK
_CUT = np.zeros((4, 4), bool)
for _a, _b in ((_LETTER, _DIGIT), (_DIGIT, _LETTER), (_LETTER, _MARK), (_MARK, _LETTER), (_DIGIT, _MARK), (_MARK, _DIGIT), (_DIGIT, _DIGIT)):
    _CUT[_a, _b] = True
_CUT = _CUT.ravel()


class UnitTokenizer:
    """Token ids of many texts, encoding each distinct unit once while it is remembered.

    A unit is a piece of text that the tokenizer never joins to its neighbours:
    it splits at white space, and between letters, digits and marks. Remembered
    units sit in a table of fixed size, where each has two possible slots; if both
    are taken it replaces the unit in the second. So memory is bounded, and a
    forgotten unit is encoded again.
    """

    SLOTS = 1 << 22
    POOL = 1 << 24

    def __init__(self, model: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(model), end_id
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.known = np.zeros(self.SLOTS, np.int64)  # place in the pool * 2**32 + length
        self.pool = np.zeros(1 << 20, np.uint32)
        self.pool[0], self.used = self.end_id, 1

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Add the units' ids to the pool; where they are in it."""
        raw = data.tobytes()
        units = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(lengths.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        places = self.used + np.cumsum(lengths) - lengths
        self.used += total
        return (places << 32) + lengths

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, each row's closed by the end id, and the bounds of the rows in them."""
        if self.used > self.POOL:
            self.forget()
        if b"<|" not in data.tobytes():  # names of special tokens count in their own case only
            data = LOWER[data]
        kinds = _CLASS[data]
        cuts = np.zeros(len(data), bool)
        cuts[1:] = _CUT[kinds[:-1] * 4 + kinds[1:]]
        starts, ends, counts = spans(~IS_SPACE[data], cuts, bounds)
        keys = hash_spans(data, starts, ends)
        slots = (keys & np.uint64(self.SLOTS - 1)).astype(np.int64)
        other = np.flatnonzero(self.keys[slots] != keys)
        slots[other] = ((keys[other] >> np.uint64(32)) & np.uint64(self.SLOTS - 1)).astype(np.int64)
        missing = other[self.keys[slots[other]] != keys[other]]
        known = self.known[slots]
        if len(missing):
            new, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            at = missing[first]
            new_known = self._encode(data, starts[at], ends[at])
            known[missing] = new_known[inverse]
            home = (new & np.uint64(self.SLOTS - 1)).astype(np.int64)
            home = np.where(self.keys[home] == 0, home, slots[at])
            self.keys[home], self.known[home] = new, new_known
        places, lengths = known >> 32, known & 0xFFFFFFFF
        closing = np.cumsum(counts)
        places, lengths = np.insert(places, closing, 0), np.insert(lengths, closing, 1)
        stops = np.cumsum(lengths)
        ids = self.pool[np.arange(stops[-1]) + np.repeat(places - stops + lengths, lengths)]
        return ids, np.concatenate([[0], stops[closing + np.arange(len(counts))]])


_shared: dict[tuple[int, int], UnitTokenizer] = {}


def _remembering_tokenizer(model: str, end_id: int) -> UnitTokenizer:
    """The Python worker's own tokenizer, so that tasks after the first find units remembered."""
    key = (hash(model), end_id)
    if key not in _shared:
        _shared.clear()
        _shared[key] = UnitTokenizer(model, end_id)
    return _shared[key]


def tokenized_pieces(docs: DataFrame, model: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of at most ``capacity`` ids: where it starts, its length and the CRC-32 of its ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _remembering_tokenizer(model, end_id)
            for first, last, data, bounds in text_blocks(batch.column("text")):
                ids, stops = tokenizer.encode(data, bounds)
                raw = memoryview(ids.astype("<u4").tobytes())
                sizes = np.diff(stops)
                pieces = -(-sizes // capacity)
                rows = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[rows] - start, capacity)
                at = stops[rows] + start
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows + first)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)
    open_ids: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        have = open_count[size:capacity]
        # change of the sum of squares, halved: a gap g with N(g) sequences becomes g - size
        change = open_count[: capacity - size] - have + 1.0
        if size < capacity:
            change[0] = 0.5 - have[0]
            change[have == 0] = np.inf
            best = int(change.argmin())
            fits = change[best] <= open_count[capacity - size] + 0.5
        else:
            best, fits = 0, False
        if fits:
            gap = size + best
            number = open_ids[gap].pop()
            open_count[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_count[gap - size] += 1
            open_ids[gap - size].append(number)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of a stored table with a ``length`` column.

    Pieces are dealt evenly into groups of about ``per_group`` rows, and each
    group is packed by itself; a group leaves a few sequences unfilled.
    """
    groups = max(1, -(-pieces.count() // per_group))

    def run(table: pa.Table) -> pa.Table:
        group = table.column("pack_group")[0].as_py()
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), capacity)
        return (
            table.drop_columns(["pack_group"])
            .append_column("sequence_id", pa.array(sequence + (group << 32)))
            .append_column("offset", pa.array(offset))
        )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    dealt = pieces.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize and pack every document (columns doc_id, text).

    tokenizer_path names a ``tokenizers`` JSON file and defaults to
    ``word_bpe_49k.json`` in the folder TOKENIZER_DIR. Each input row is a
    document of its own, also where doc_id repeats or is null. Null and empty
    texts become the end id alone. Other columns are ignored. No rows give no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        model = file.read()
    return pack(stored(tokenized_pieces(docs, model, capacity, end_id), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
