import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from odflow.llm.token_counts import count_tokens, counted_documents

ODD = [
    None, "", " ", "  a", "a ", "a  b   c    d", "x y", "tab\tand\n line \n\n end \n", "it's <|endoftext|> x <|ENDOFTEXT|> <|endoftext|>b",
    "don't 'S İstanbul ΣΑΣ ΣΑΣ é 5́ ́x ́ y", "a  b  c   d　 e  f  g", "▁ a ▁b▁ c", "a\x00 b \x1c c \x85 d",
    "漢字 かな 한국어 текст с пробелами", "x" * 50_000, "word " * 9_000, "Same text", "Same text", "🙂 🙂🙂 é ña",
]  # made up: white space, marks and special strings where cutting could go wrong


def own_count(name):
    """The number of tokens by the tokenizer's own library, text by text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return path, lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return path, lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_tokenizers_own(spark, odd_dir, name):
    path, expected = own_count(name)
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    made_up = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for r in count_tokens(docs.union(made_up), path).collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), expected(text)), text[:80]


def test_documents_of_a_folder(spark, sf_small):
    _, expected = own_count("word_bpe_49k.json")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    found = counted_documents(spark, sf_small).collect()
    assert sorted(r.doc_id for r in found) == sorted(texts)
    for r in found:
        n = expected(texts[r.doc_id])
        assert tuple(r) == (r.doc_id, len(texts[r.doc_id].encode()), n, n > 2048)
    assert {r.over_limit for r in found} == {True, False}


def test_no_rows_and_clashing_columns(spark):
    path, _ = own_count("word_bpe_49k.json")
    docs = spark.createDataFrame([(None, "two words", "kept", -1)], "doc_id long, text string, source string, n_tokens int")
    assert count_tokens(docs.limit(0), path).count() == 0
    assert [tuple(r) for r in count_tokens(docs, path, limit=1).select("doc_id", "source", "n_bytes", "n_tokens", "over_limit").collect()] == [(None, "kept", 9, 2, True)]
