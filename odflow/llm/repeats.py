"""Remove passages that other documents, or the same one, have had before.

Every run of ``window`` consecutive words gets a Rabin-Karp hash, and Spark
counts the hashes of all documents. Where a run of words also starts earlier (in
a document with a smaller id, or earlier in the same one) its words go; runs
that overlap or touch merge into one interval.

A hash and its place take about ten bytes when sent, as tasks pack the windows
they have read by hash bucket. Each task sends a hash once, however often it has
seen it, so a passage found in a third of all documents does not fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.tables import read_table
from odflow.llm.words import hash_spans, hash_windows, text_blocks, word_spans

WINDOW = 20
WINDOWS_PER_TASK_BLOCK = 300_000
WINDOWS_PER_BUCKET = 500_000
NO_ID = np.iinfo(np.int64).max  # rows without a doc_id come after all others

_PACKED = "bucket long, hashes binary, docs binary, ties binary, starts binary"


def _to_bytes(values: np.ndarray) -> bytes:
    """Differences of neighbours, lowest bytes first and together, which compresses well."""
    steps = np.diff(values, prepend=0)
    steps = (steps << 1) ^ (steps >> 63)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(raw: bytes) -> np.ndarray:
    steps = np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()
    return np.cumsum((steps >> np.uint64(1)).view(np.int64) ^ -(steps & np.uint64(1)).view(np.int64))


def _later(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places hold a hash's first place, and which come after one of the same hash.

    places has the columns document, tie and start, and is ordered by them.
    """
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    first, later = ~shared, np.zeros(len(hashes), bool)
    some = np.flatnonzero(shared)
    if len(some):
        some = some[np.lexsort((*places[some].T[::-1], hashes[some]))]
        head = np.append(True, hashes[some][1:] != hashes[some][:-1])
        first[some[head]] = True
        leader = some[head][np.cumsum(head) - 1]
        later[some] = (places[some] != places[leader]).any(axis=1)
    return first, later


def _row(bucket: int, low: bytes, places: np.ndarray) -> tuple:
    return bucket, low, *(_to_bytes(places[:, k]) for k in range(3))


def _places(rows: list[dict]) -> np.ndarray:
    return np.concatenate([np.column_stack([_from_bytes(r[k]) for k in ("docs", "ties", "starts")]) for r in rows])


def _by_doc(places: np.ndarray, parts: int) -> Iterator[tuple]:
    """Packed rows of places whose window goes, dealt by document; their bucket is negative."""
    part = (places[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        yield _row(-1 - int(part[rows[0]]), b"", places[rows])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])],
        ["bucket", "hashes", "docs", "ties", "starts"],
    )


def _windows(docs: DataFrame, window: int, bits: int, parts: int) -> DataFrame:
    """All windows, packed by the top ``bits`` of their hash, and those known to go."""

    def packed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, places = (np.concatenate(x) for x in zip(*found))
        first, later = _later(hashes, places)
        rows = list(_by_doc(places[later], parts))
        hashes, places = hashes[first], places[first]
        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        order = np.argsort(bucket.astype(np.uint16) if bits <= 16 else bucket, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            low = hashes[at].view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
            rows.append(_row(int(bucket[at[0]]), low, places[at]))
        return _batch(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids, ties = batch.column("doc").to_numpy(), batch.column("tie").to_numpy()
            for first, last, data, bounds in text_blocks(batch.column("text")):
                begins, ends, counts = word_spans(data, bounds)
                hashes, at = hash_windows(hash_spans(data, begins, ends), counts, window)
                if not len(hashes):
                    continue
                before = np.cumsum(counts) - counts
                row = np.searchsorted(before + counts, at, "right")
                found.append((hashes, np.column_stack([ids[first:last][row], ties[first:last][row], at - before[row]])))
                held += len(hashes)
                if held >= WINDOWS_PER_TASK_BLOCK:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)

    return docs.mapInArrow(run, _PACKED)


def _judge(bits: int, parts: int):
    """Per hash bucket, the places that come after the first of the same hash."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["bucket"] < 0:
            return table
        low = [np.frombuffer(r["hashes"], np.uint8).reshape(-1, 7) for r in rows]
        hashes = np.zeros((sum(map(len, low)), 8), np.uint8)
        np.concatenate(low, out=hashes[:, :7])
        places = _places(rows)
        _, later = _later(_bucket_hashes(hashes, rows[0]["bucket"], bits), places)
        return pa.Table.from_batches([_batch(list(_by_doc(places[later], parts)))])

    return run


def _bucket_hashes(low: np.ndarray, bucket: int, bits: int) -> np.ndarray:
    """The 64-bit hashes of a bucket from their seven stored bytes and the bucket's number."""
    return low.view(np.uint64).ravel() | (np.uint64(bucket >> (bits - 8)) << np.uint64(56))


def _identified(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``_tie``, which together tell documents apart and order them.

    The tie is 0 where every doc_id is there once. Otherwise it is a hash of the
    text, so that different texts under one id stay different documents.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    return docs.withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))),
        "_tie": F.lit(0).cast("long") if rows == ids else F.xxhash64("text"),
    })


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, the maximal intervals of words to remove, as arrays ``begins`` and ``ends``.

    docs has the columns doc, tie and text. Documents without such an interval have
    no row. Word numbers count from 0; ends are exclusive.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    windows = text_bytes // 6
    bits = max(8, (windows // WINDOWS_PER_BUCKET).bit_length())
    parts = max(64, windows // WINDOWS_PER_BUCKET)

    def merge(table: pa.Table) -> pa.Table:
        places = _places(table.to_pylist())
        places = places[np.lexsort(places.T[::-1])]
        starts = places[:, 2]
        new_doc = np.append(True, (places[1:, :2] != places[:-1, :2]).any(axis=1))
        head = new_doc.copy()
        head[1:] |= starts[1:] > starts[:-1] + window
        tail = np.append(head[1:], True)
        offsets = np.append(np.searchsorted(np.flatnonzero(head), np.flatnonzero(new_doc)), head.sum())
        spans = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x)) for x in (starts[head], starts[tail] + window)]
        return pa.table([pa.array(places[new_doc, 0]), pa.array(places[new_doc, 1]), *spans], ["doc", "tie", "begins", "ends"])

    found = _windows(docs, window, bits, parts).groupBy("bucket").applyInArrow(_judge(bits, parts), _PACKED)
    return found.groupBy("bucket").applyInArrow(merge, "doc long, tie long, begins array<long>, ends array<long>")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``, and ``n_words``, ``n_removed``.

    A removed word goes with the white space after it; everything else stays as
    it is. All other columns are kept, but columns already named ``n_words`` or
    ``n_removed`` are replaced. Null texts stay null and have no words, and texts
    shorter than a window never change. Repeated rows, equal in doc_id and text,
    all keep what the first of them keeps. Rows without a doc_id come after all
    others.
    """
    docs = docs.drop("n_words", "n_removed")
    known = _identified(docs)
    spans = repeated_spans(known.select(F.col("_doc").alias("doc"), F.col("_tie").alias("tie"), "text"), window).toDF("_doc", "_tie", "_begins", "_ends")
    joined = known.join(spans.hint("shuffle_hash"), ["_doc", "_tie"], "left").drop("_doc", "_tie")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            all_begins, all_ends = batch.column("_begins"), batch.column("_ends")
            for first, last, data, bounds in text_blocks(texts):
                starts, _, counts = word_spans(data, bounds)
                before = np.append(0, np.cumsum(counts))
                sizes = all_begins.slice(first, last - first).value_lengths().fill_null(0).to_numpy()
                shift = np.repeat(before[:-1], sizes)
                begins, ends = (x.slice(first, last - first).flatten().to_numpy() + shift for x in (all_begins, all_ends))
                row_end = np.repeat(bounds[1:], sizes)
                # a removed stretch runs to the next word of the row, or to the row's end
                stops = np.where(ends < np.repeat(before[1:], sizes), np.append(starts, 0)[ends], row_end)
                change = np.zeros(len(data) + 1, np.int8)
                change[starts[begins]] += 1
                change[stops] -= 1
                kept = np.cumsum(change[:-1], dtype=np.int8) == 0
                size = np.append(0, np.cumsum(kept))[bounds]
                text = pa.StringArray.from_buffers(last - first, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(data[kept]))
                gone = texts.slice(first, last - first).is_null()
                text = pc.if_else(gone, pa.scalar(None, pa.string()), text)
                removed = np.diff(np.append(0, np.cumsum(ends - begins))[np.append(0, np.cumsum(sizes))])
                rest = {n: batch.column(n).slice(first, last - first) for n in names}
                yield pa.RecordBatch.from_pydict(rest | {"text": text, "n_words": pa.array(counts), "n_removed": pa.array(removed)})

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return joined.mapInArrow(run, f"{schema}, n_words long, n_removed long")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of those that stay."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
