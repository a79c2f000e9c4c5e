"""Turn raw documents into packed training sequences.

Each stage works on all that the one before has kept. All but the last return
documents with their own columns; what comes out between two stages is written to
the shared checkpoint folder, so a failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.near_duplicates import one_of_each
from odflow.llm.packing import pack_documents
from odflow.llm.quality import fit_on_labels, score_quality
from odflow.llm.repeats import remove_repeats
from odflow.llm.secrets import find_secrets, mask_secrets
from odflow.llm.tables import read_table, stored


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with n_chars as their text now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _beside(docs: DataFrame, added: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` makes of docs, with their own columns; those named like the ones it adds stay as they are."""
    own = {name: f"_own_{name}" for name in added if name in docs.columns}
    done = work(docs.withColumnsRenamed(own)).drop(*added)
    return done.withColumnsRenamed({new: name for name, new in own.items()}).select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the labels beside the documents.

    Null and empty texts are judged alike, as texts without any feature, and repeated
    rows alike too. Without labels all stay.
    """
    model = fit_on_labels(docs, read_table(spark, data_dir, "labels"))
    return _beside(docs, ["score"], lambda d: score_quality(d, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Of rows that repeat a document one stays. Documents without words have no copies but
    repeated rows.
    """
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document has.

    Null texts stay null. Repeated rows all keep what the first of them keeps.
    """
    return _measured(_beside(docs, ["n_words", "n_removed"], remove_repeats))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords by a mask.

    Null texts stay null. Repeated rows are masked alike.
    """
    return _measured(mask_secrets(docs, find_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and place it in training sequences.

    Null texts count as empty. Repeated rows are placed each.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_found_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
