import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from odflow.llm import alignment
from odflow.llm.alignment import aligned_documents

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# made up: white space, marks and special strings where the two tokenizers part ways
ODD = [None, "", " ", "  a ", "don't <|endoftext|> <s> <0x41> x", "a▁b", "tab\t\n\n x  y", "𝔘nicode é 漢字 🙂🙂", "a\x00b \x1c c", "Same text", "Same text", "word " * 3_000, "x" * 3_000]


def spans(tokens):
    """(id, first byte, byte after the last) of every token."""
    found, at = [], 0
    for i, raw in tokens:
        found.append((i, at, at + len(raw)))
        at += len(raw)
    return found


def by_hand(texts):
    """Every document's numbers by plain loops over whole texts."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    chars = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    chars |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in chars)}
    results, count = [], Counter()
    for text in texts:
        raw = (" " + text).encode() if text else b""
        a = [(i, bytes(chars[c] for c in first.id_to_token(i))) for i in first.encode(raw.decode()).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            a, b = [], []
        a, b = spans(a), spans(b)
        links, k = [], 0
        for i, start, end in a:
            while k < len(b) and b[k][2] <= start:
                k += 1
            at = k
            while at < len(b) and b[at][1] < end:
                links.append((i, b[at][0]))
                at += 1
        groups, i, j = [], 0, 0
        for end in sorted({x[2] for x in a} & {x[2] for x in b}):
            own = [[], []]
            while i < len(a) and a[i][2] <= end:
                own[0].append(str(a[i][0]))
                i += 1
            while j < len(b) and b[j][2] <= end:
                own[1].append(str(b[j][0]))
                j += 1
            groups.append("|".join(map(",".join, own)))
        count.update(links)
        results.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return [
        (n_a, n_b, n_groups, len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for n_a, n_b, n_groups, links, groups in results
    ]


def check(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = Counter((r.doc_id, *x) for r, x in zip(rows, by_hand([r.text for r in rows])))
    assert Counter(map(tuple, aligned_documents(spark, folder).collect())) == expected


def test_alignment_equals_plain_loops(spark, odd_dir, scratch):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(150)
    odd = spark.createDataFrame([(None if i == 3 else i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    check(spark, docs.select("doc_id", "text").union(odd), scratch)


def test_rare_pairs_come_by_a_join(spark, scratch, monkeypatch):
    monkeypatch.setattr(alignment.support, "__defaults__", (40,))
    check(spark, spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD)], "doc_id long, text string, n_a long"), scratch)


def test_no_documents(spark, scratch):
    check(spark, spark.createDataFrame([], "doc_id long, text string"), scratch)
