import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from odflow.llm.packing import pack_documents, sum_of_squares


def check(docs, capacity=4096):
    """Every piece against the tokenizer itself, and every sequence without gap or overflow."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        for k, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            expected.append((r.doc_id, k, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    found = pack_documents(docs, capacity=capacity).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == sorted(expected, key=str)
    filled = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= capacity for n in filled.values())
    return len(filled), sum(filled.values())


def test_stored_documents(spark, sf_small):
    sequences, tokens = check(spark.read.parquet(f"{sf_small}/documents.parquet"))
    assert sequences <= -(-tokens // 4096) + 1


def test_odd_texts(spark):
    texts = [None, "", "it's <|endoftext|>x 5a.b'll", "don't 'S İstanbul ΣΑΣ é 5́ 'tis ...'re <|ENDOFTEXT|> 12,3.4x <a|b>　zz", "a " * 9_000, "x" * 50_000, "Same text", "Same text"]
    rows = [*enumerate(texts), (None, "no id"), (3, "again 3")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    check(docs)
    check(docs, capacity=7)
    assert pack_documents(docs.limit(0)).count() == 0


def test_pieces_that_fit_exactly_leave_no_gap():
    lengths = np.repeat([60, 40, 55, 45, 100, 25], [5, 5, 8, 8, 3, 12])
    sequence, offset = sum_of_squares(lengths, 100)
    assert sequence.max() + 1 == -(-lengths.sum() // 100)
    assert all(np.bincount(sequence, lengths) <= 100) and offset.min() == 0
