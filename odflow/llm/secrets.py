"""Find keys, tokens and passwords in texts, and tell them from what only looks like one.

Patterns find every candidate: long runs of letters, digits and key characters
with a digit among them, and values assigned to a name such as ``password``. A random
forest then removes false positives. It sees the candidate's length, how often it
changes between letters, digits and other marks, how much of it common words cover,
whether it is part of a path or address, and the words beside it. Every place of a
candidate is judged, and one that shows a secret is enough.

The forest learns from labelled findings, by default from made-up ones of many kinds:
keys that their form gives away, values that a name announces, and look-alikes such as
checksums, numbers, addresses and sentences about passwords. So what is found in a text
does not depend on the other texts, but for their common words.

Everything runs as DataFrame expressions and Spark ML, without Python workers.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.examples import labelled_findings
from odflow.llm.tables import read_table, stored

DICTIONARY_WORDS = 300
TREES, DEPTH = 30, 8
MASK = "[secret]"

_NAMES = "passw(?:or)?d|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential"
_RUN = "[A-Za-z0-9+/_=-]{16,}(?:[.][A-Za-z0-9_-]{16,})*"
_CONTEXT = 40
_ASSIGNED = f"(?i)((?:{_NAMES})[\"']?[ \\t]*[:=][ \\t]*[\"']?)([^\\s\"']{{6,}})(?=((?s:.){{0,{_CONTEXT}}}))"
_ASSIGNING = f"(?i)(?:{_NAMES})[\"']?[ \\t]*[:=][ \\t]*[\"']?$"
_ANNOUNCING = "(?i)(?:bearer|auth|key|token|secret|passw|credential|jwt)"
_HARMLESS = "(?i)(?:commit|revision|sha-?[0-9]*|md5|digest|checksum|hash|etag|uuid|id|object|number|no[.]|order|account|invoice|card|call)[\"' :=]*$"
_TRAITS = ["length", "changes", "variety", "digits", "capitals", "hexadecimal", "covered", "in_path", "quoted", "assigned", "named", "announced", "harmless", "in_sentence"]


def candidates(docs: DataFrame) -> DataFrame:
    """(row, doc_id, value, before, after): every place where a text has a candidate; row tells the texts apart."""
    # most texts name no secret, which one search settles
    naming = F.when(F.col("text").rlike(f"(?i)(?:{_NAMES})[\"']?[ \\t]*[:=]"), F.col("text")).otherwise("")
    cut = docs.withColumn("naming", naming).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.regexp_extract_all("text", F.lit(_RUN), F.lit(0)).alias("runs"),
        F.split("text", _RUN).alias("gaps"),
        *(F.regexp_extract_all("naming", F.lit(_ASSIGNED), F.lit(k)).alias(name) for k, name in enumerate(("names", "values", "rests"), 1)),
    )

    def run(value: Column, k: Column) -> Column:
        # a long name is a run too, so the one before belongs to the surroundings
        before = F.concat(F.when(k > 0, F.get("runs", k - 1)).otherwise(""), F.get("gaps", k))
        return F.struct(value.alias("value"), F.right(before, F.lit(_CONTEXT)).alias("before"), F.left(F.get("gaps", k + 1), F.lit(_CONTEXT)).alias("after"))

    def assigned(value: Column, k: Column) -> Column:
        return F.struct(value.alias("value"), F.get("names", k).alias("before"), F.get("rests", k).alias("after"))

    places = F.concat(F.filter(F.transform("runs", run), lambda p: p["value"].rlike("[0-9]")), F.transform("values", assigned))
    return cut.select("row", "doc_id", F.inline(places))


def common_words(docs: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four to twelve small letters, over all texts."""
    words = docs.select(F.explode(F.split("text", "[ \\t-\\r]+")).alias("word")).where(F.col("word").rlike("^[a-z]{4,12}$"))
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def _traits(found: DataFrame, words: list[str]) -> DataFrame:
    value, size = F.col("value"), F.length("value")
    change = "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Za-z0-9])(?=[^A-Za-z0-9])"
    covered = size - F.length(F.regexp_replace(F.lower(value), "|".join(sorted(words, key=lambda w: (-len(w), w))), "")) if words else F.lit(0)
    return found.withColumns({
        "length": size.cast("double"),
        "changes": F.regexp_count(value, F.lit(change)) / size,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "capitals": F.regexp_count(value, F.lit("[A-Z]")) / size,
        "hexadecimal": value.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "covered": covered / size,
        "in_path": (F.col("before").rlike("[/.@\\\\]$") | F.col("after").rlike("^(?:[@\\\\/]|[.][A-Za-z0-9])")).cast("double"),
        "quoted": (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double"),
        "assigned": F.col("before").rlike("[:=][ \\t]*[\"']?$").cast("double"),
        "named": F.col("before").rlike(_ASSIGNING).cast("double"),
        "announced": F.col("before").rlike(_ANNOUNCING).cast("double"),
        "harmless": F.col("before").rlike(_HARMLESS).cast("double"),
        "in_sentence": F.col("after").rlike("^,? [a-z]+ [a-z]+").cast("double"),
    })


def _training_cases(known: DataFrame) -> DataFrame:
    """(secret, traits, weight): each distinct case of known once; both classes weigh the same in total.

    Where cases with equal traits have different labels, these share the weight of one.
    """
    kinds = known.groupBy(*_TRAITS).agg(F.avg("secret").alias("share"))
    label = F.explode(F.array(*(F.struct(F.lit(s).alias("secret"), w.alias("weight")) for s, w in ((1.0, F.col("share")), (0.0, 1 - F.col("share"))))))
    cases = stored(kinds.select(*_TRAITS, label.alias("label")).select(*_TRAITS, "label.*").where("weight > 0"), "labelled-findings")
    totals = {r.secret: r.total for r in cases.groupBy("secret").agg(F.sum("weight").alias("total")).collect()}
    return cases.withColumn("weight", F.col("weight") * F.when(F.col("secret") == 1, max(totals.values()) / totals[1.0]).otherwise(max(totals.values()) / totals[0.0]))


def fit_forest(labelled: DataFrame, words: list[str]) -> tuple[RandomForestClassificationModel, VectorAssembler]:
    """A forest that tells secrets from look-alikes, and what gathers the traits it reads; words are the common ones."""
    known = _traits(labelled, words).select(F.col("secret").cast("double").alias("secret"), *_TRAITS)
    assembler = VectorAssembler(inputCols=_TRAITS, outputCol="traits")
    forest = RandomForestClassifier(featuresCol="traits", labelCol="secret", weightCol="weight", numTrees=TREES, maxDepth=DEPTH, seed=1)
    return forest.fit(assembler.transform(_training_cases(known))), assembler


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """(doc_id, value, score): every distinct secret of each text, after false positives are removed.

    score is the forest's certainty at the clearest place, at least one half. labelled has
    the columns value, before, after (the text around it) and secret (0 or 1), with findings
    of both kinds; all of them train the forest. Null and empty texts have no findings, and
    repeated rows repeat theirs. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    words = common_words(docs)
    found = stored(_traits(candidates(docs), words), "findings")
    forest, assembler = fit_forest(labelled_findings(docs.sparkSession) if labelled is None else labelled, words)
    judged = forest.transform(assembler.transform(found))
    secrets = judged.where("prediction = 1").groupBy("row", "value").agg(F.first("doc_id").alias("doc_id"), F.max(vector_to_array("probability")[1]).alias("score"))
    return secrets.select("doc_id", "value", "score")


def mask_secrets(docs: DataFrame, found: DataFrame, mask: str = MASK) -> DataFrame:
    """The rows of docs with every occurrence of their secrets in ``text`` replaced.

    Rows without findings stay as they are. Rows that share a doc_id, or have none,
    have each other's secrets masked too.
    """
    by_doc = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("size"), "value")), False).alias("_found"))
    joined = docs.join(by_doc.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(by_doc["_doc"]), "left")
    masked = F.aggregate("_found.value", F.col("text"), lambda text, value: F.replace(text, value, F.lit(mask)))
    return joined.withColumn("text", F.coalesce(masked, "text")).select(*docs.columns)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents, with the forest's certainty."""
    return find_secrets(read_table(spark, data_dir, "documents"))
