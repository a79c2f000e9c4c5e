import os

import pytest
from sentencepiece import SentencePieceProcessor

from odflow.llm.pieces import Pieces, decode, encode, encode_units, encoded_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# made up: white space, marks, texts without spaces and words longer than any lattice
ODD = [
    None, "", " ", "\n", "a", "  two  spaces \n\n lines\r\n\t", "日本語 \U0001f600 é", "x" * 3_000, "é" * 3_000, "word " * 5_000, " lead", "a", "a\n" + "z" * 200, "5" * 100, "▁ a▁b",
    "https://www.example.com/international/transportation/information?department=administration&language=english", "internationalization" * 9,
    "getApplicationConfigurationProperties().withEnvironmentVariables(defaultConfiguration)", "Geschwindigkeitsbegrenzungsüberschreitungen" * 3, "これは空白のない長い文章です。" * 5,
]


@pytest.fixture(scope="module")
def pieces():
    return Pieces(PATH)


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=PATH)


def test_documents_have_the_models_own_ids(spark, sf_small, odd_dir, model):
    for folder in (sf_small, odd_dir):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = encoded_documents(spark, folder).collect()
        assert sorted(r.doc_id for r in found) == sorted(texts)
        for r in found:
            assert r.ids == model.encode(texts[r.doc_id]) and r.n_ids == len(r.ids) and r.restored


@pytest.mark.parametrize("frequent", [1_000_000, 3, 0])
def test_odd_texts(spark, pieces, model, frequent):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in decode(encode(docs, pieces, frequent), pieces).collect()}
    for i, text in enumerate(ODD):
        assert found[i].ids == model.encode(text or ""), text
        assert found[i].text == text and found[i].decoded == (text or "").replace("▁", " ")
    assert encode(docs.limit(0), pieces).count() == 0


def test_lattices_take_the_models_way(spark, sf_small, pieces, model):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    units = {word for r in docs.collect() for word in (r.text or "").split() if word.isalpha() and len(word) < 20}
    units = spark.createDataFrame([(i, " " + word, 1) for i, word in enumerate(sorted(units))], "key long, unit string, n long")
    found = units.join(encode_units(units, pieces).select("key", "ids"), "key").collect()
    assert len(found) == units.count() > 1000
    assert all(r.ids == model.encode(r.unit[1:]) for r in found)
