import hashlib
import re

from odflow.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def brute_force(rows, window):
    """Kept words per row, by looking every window up in a plain dictionary."""
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in sorted(words, key=lambda x: x[0]):
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, (i, k)), (i, k))
    kept = {}
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < (i, k):
                gone |= set(range(k, k + window))
        kept[i] = [x for k, x in enumerate(w) if k not in gone]
    return kept


def made_up_rows():
    """Texts made up for this test: copies, shared passages, repeats and odd white space."""
    passage = " ".join(f"p{i}" for i in range(30))
    other = "\n".join(f"q{i}é" for i in range(25))
    return [
        (5, f"start {passage} middle\t{other} end"),
        (1, f"{passage}"),
        (2, f"  {passage}  \n tail words "),
        (3, f"own words {other} and {passage} {passage} more"),
        (4, "a " * 100),
        (6, None),
        (7, ""),
        (8, " \n\t"),
        (9, " ".join(f"p{i}" for i in range(5, 24))),
        (10, " ".join(f"p{i}" for i in range(5, 25))),
        (11, f"{other}\n"),
        (12, f"x y {passage} z"),
    ]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "other") for i, t in rows], SCHEMA).repartition(4)
    found = {r.doc_id: r for r in remove_repeats(df).collect()}
    assert len(found) == len(rows)
    for i, kept in brute_force(rows, 20).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", found[i].text or "")
        assert hashlib.sha256(" ".join(words).encode()).digest() == hashlib.sha256(" ".join(kept).encode()).digest(), i
        assert found[i].n_words - found[i].n_removed == len(kept)
    assert found[6].text is None and found[7].text == "" and found[8].text == " \n\t"
    assert found[1].text == rows[1][1]


def test_stored_documents_match_brute_force(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/documents.parquet")
    expected = brute_force([(r.doc_id, r.text) for r in df.collect()], 20)
    for r in remove_repeats(df).collect():
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text or "") == expected[r.doc_id]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, text, None), (1, text, None), (None, text, None), (None, None, None)], SCHEMA)
    rows = remove_repeats(df).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 0, 0), (0, 40, 40), (1, 40, 0), (1, 40, 0)]
    assert remove_repeats(df.limit(0)).count() == 0


def test_different_texts_under_one_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "short text", None), (1, text, None), (2, f"x {text}", None), (2, "y", None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 2, 0), (1, 40, 0), (2, 1, 0), (2, 41, 40)]
