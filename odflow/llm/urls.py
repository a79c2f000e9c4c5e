"""Allow or block web pages by their addresses.

Rules decide first: the longest rule that fits an address wins. Addresses without
a rule are judged by gradient-boosted trees on how they look: length, depth, share
of digits, entropy of the host, number of parameters, and how often labelled
addresses with the same host suffix are blocked. The trees learn from labelled
addresses, by default from made-up ones of unwanted and ordinary sites. What a rule
says about one part of a site tells them nothing about the rest.

Everything runs as DataFrame expressions and Spark ML, without Python workers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.examples import labelled_addresses
from odflow.llm.tables import read_table, stored

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TRAINING_ADDRESSES = 20_000
TREES, DEPTH = 15, 3
FOLDS = 5
_LOOKS = ["n_chars", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "top_blocked", "site_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first :// up to the path, in small letters, and the path; both empty if there is none."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the beginning of a path. It fits that host and its
    subdomains.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    letters = F.array_distinct(F.split(text, ""))
    shares = F.transform(letters, lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))).otherwise(0.0)


def _looks(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return pages.withColumns({
        "n_chars": F.length(url).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(F.col("host")),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "labels": F.regexp_count("host", F.lit("[.]")).cast("double"),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "top": F.substring_index("host", ".", -1),
        "site": F.substring_index("host", ".", -3),
    })


def _with_suffixes(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add how often labelled addresses of the same suffix are blocked, drawn to one half where few are.

    Pages with a ``fold`` are labelled themselves, and only those of other folds count for them.
    """
    for suffix in ("top", "site"):
        found = labelled.groupBy(suffix).agg(F.sum("blocked").alias("_blocked"), F.count("blocked").alias("_known"))
        if "fold" in pages.columns:
            own = labelled.groupBy(suffix, "fold").agg(F.sum("blocked").alias("_own_blocked"), F.count("blocked").alias("_own"))
            found = own.join(found, suffix).select(suffix, "fold", (F.col("_blocked") - F.col("_own_blocked")).alias("_blocked"), (F.col("_known") - F.col("_own")).alias("_known"))
        pages = pages.join(found, [c for c in found.columns if c in (suffix, "fold")], "left")
        share = (F.coalesce("_blocked", F.lit(0)) + 5) / (F.coalesce("_known", F.lit(0)) + 10)
        pages = pages.withColumn(f"{suffix}_blocked", share).drop("_blocked", "_known")
    return pages


def judge_addresses(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, labelled: DataFrame | None = None, bound: int = TRAINING_ADDRESSES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of pages (page_id, url).

    rules are pairs of a verdict, allow or block, and a rule. labelled has the columns
    url and blocked (0 or 1). The trees learn from up to ``bound`` of these addresses, the
    suffix statistics from all. A null url has an empty host and path and is judged like
    any other. Rows that repeat are judged alike. If no address is labelled, those without
    a rule are allowed. Other columns are ignored.
    """
    verdicts = {rule: verdict for verdict, rule in rules}

    def prepared(table: DataFrame, *columns: Column | str) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        return _looks(table.select(*columns, "url", host.alias("host"), path.alias("path")))

    labelled = labelled_addresses(pages.sparkSession) if labelled is None else labelled
    order = F.xxhash64("url")
    known = prepared(labelled, F.col("blocked").cast("double").alias("blocked"), order.alias("order"), F.pmod(order, F.lit(FOLDS)).alias("fold"))
    sample = stored(_with_suffixes(known, known).select("blocked", *_LOOKS, "order").orderBy("order").limit(bound), "addresses")
    judged = prepared(pages, "page_id").withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(verdicts)))
    by_rule = F.when(F.col("rule").isin([r for r, v in verdicts.items() if v == "block"]), "block").when(F.col("rule").isNotNull(), "allow")
    if sample.isEmpty():
        return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, F.lit("allow")).alias("verdict"))
    assembler = VectorAssembler(inputCols=_LOOKS, outputCol="looks")
    trees = GBTClassifier(featuresCol="looks", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembler.transform(sample))
    scored = trees.transform(assembler.transform(_with_suffixes(judged, known)))
    by_trees = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_trees).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by the standing rules and, where none fits, by the trees."""
    return judge_addresses(read_table(spark, data_dir, "pages").select("page_id", "url"))
