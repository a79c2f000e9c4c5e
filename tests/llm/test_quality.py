from pyspark.sql import functions as F

from odflow.llm.quality import fit, fit_on_labels, score_quality


def test_held_out_accuracy(spark, sf_small):
    folder = sf_small.replace("sf0.001", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_on_labels(docs, labels)
    held_out = labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    scored = score_quality(docs.join(held_out, "doc_id"), model).select("quality", (F.col("score") >= 0.5).cast("int").alias("guess")).collect()
    for quality in (0, 1):
        hits = [r.guess == quality for r in scored if r.quality == quality]
        assert sum(hits) / len(hits) > 0.97, (quality, sum(hits), len(hits))


def test_odd_rows(spark):
    """Labelled texts made up for this test."""
    labelled = spark.createDataFrame([("good words in a row here " * 20, 1), ("BAD!! WORDS!! " * 30, 0)] * 10, "text string, label int")
    model = fit(labelled)
    rows = [(1, None, 7), (1, None, 7), (None, "", 7), (2, " \n ", 7), (3, "x" * 400_000, 7), (4, "good words in a row here " * 9_000, 7), (5, "BAD!! WORDS!! " * 9, 7), (6, "é\t", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = score_quality(docs, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert score[4] > 0.5 > score[5]
    assert {r.text for r in found} == {r[1] for r in rows}
    assert [r.score for r in score_quality(docs.limit(2), fit(labelled.limit(0))).collect()] == [0.5, 0.5]
    assert score_quality(docs.limit(0), model).count() == 0
