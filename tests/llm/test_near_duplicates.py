import random
import re

from odflow.llm.components import components
from odflow.llm.near_duplicates import near_duplicates

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, kept string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER_TO_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """(n_shingles, component) per doc_id, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def check(df):
    expected = brute_force([(r.doc_id, r.text) for r in df.collect()])
    found = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_stored_documents_match_brute_force(spark, sf_small):
    check(spark.read.parquet(f"{sf_small}/documents.parquet"))


def test_groups_of_edited_copies(spark):
    """Copies made up for this test: many edits of one text, chains of edits, common passages and short texts."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join(base)] * 3
    for _ in range(60):
        text = base.copy()
        for _ in range(rng.randint(1, 4)):
            text[rng.randrange(120)] = f"x{rng.random()}"
        texts.append(" ".join(text))
    chain = base[::-1]
    for _ in range(12):
        chain = chain.copy()
        chain[rng.randrange(120)] = f"y{rng.random()}"
        texts.append("\n".join(chain))
    texts += [" ".join([*passage, *(f"z{rng.random()}" for _ in range(rng.randint(5, 60)))]) for _ in range(60)]
    texts += ["a b c", "A  b\tC", "a b", "a b c d e", "a b c d e f g h", "a b c d e f g h i", None, "", " \n", None]
    rng.shuffle(texts)
    check(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA))


def test_repeated_and_missing_ids(spark):
    rows = [(4, "one two three four five six", None)] * 2 + [(4, "other words", None), (None, "one two three four five six", None), (None, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True), (0, 2, 4, False), (4, 1, 4, True), (4, 2, 4, True), (4, 2, 4, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    nodes = list(range(-20, 40))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (100, 101), (102, 100), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{n: -20 for n in nodes}, 100: 100, 101: 100, 102: 100}
