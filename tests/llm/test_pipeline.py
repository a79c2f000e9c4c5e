import corpus_pipeline

from odflow.llm.tables import stored


def test_every_stage_keeps_the_columns_and_does_its_work(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.01")  # the smallest set with secrets in good documents
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").count() == 0
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 0.6 * sizes[0]
    assert docs.where("text rlike 'token = .[0-9a-fA-F]{40}'").count() == 0
    assert docs.where("text like '%[secret]%'").count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_near_duplicates_leave_one_row_of_each_group(spark):
    copy = " ".join(f"w{i}" for i in range(60))
    rows = [(3, copy), (2, copy + " end"), (2, copy + " end"), (None, copy), (5, "other text altogether"), (5, "different one"), (6, None), (6, None), (7, "")]
    docs = spark.createDataFrame([(i, t, "src") for i, t in rows], "doc_id long, text string, source string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == [(2, copy + " end"), (5, "different one"), (5, "other text altogether"), (6, ""), (7, "")]


def test_stages_keep_clashing_columns_and_odd_rows(spark, sf_small):
    """Columns named like a stage's own results, nulls and repeated rows; the texts are made up for this test."""
    good = " ".join(r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").where("lang = 'en' and n_chars > 2000").orderBy("doc_id").limit(2).collect())
    rows = [(10**9 + 1, good), (10**9 + 2, "new " * 3 + good), (10**9 + 2, "new " * 3 + good), (10**9 + 3, None), (None, 'a password = "hunter2secret9"'), (10**9 + 4, "")]
    columns = ["score", "n_words", "n_removed", "value", "_own", "ids", "tokens"]
    docs = spark.createDataFrame([(i, t, *[f"{c} {i}" for c in columns]) for i, t in rows], ", ".join(["doc_id long", "text string", *[f"{c} string" for c in columns]]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf_small)
        assert found.columns == docs.columns
        kept = found.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in kept for c in columns), name
        assert name in ("quality_classifier", "near_dedup") or len(kept) == len(rows)
        assert all(r.text is None for r in kept if r.doc_id == 10**9 + 3)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.where("piece = 0").count() == len(rows)


def test_stages_accept_no_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
