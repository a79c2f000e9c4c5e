"""Link documents whose five-word shingles overlap by three quarters or more.

Min-max signatures are cut into bands, and documents that share a band's key meet
in its bucket. Candidates are confirmed on their full sets of shingles.

A bucket never yields all its pairs. Documents with equal sets count as one from
the start. Then each bucket compares its members with the one that meets the most
others, which is the text that a group of edited copies goes back to, and linked
ones count as one group. What is left are members of one bucket in different
groups, and these are compared with each other wherever a link is still possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.llm.components import components
from odflow.llm.shingles import BIT_WORDS, band_keys, distinct, shingle_hashes
from odflow.llm.tables import read_table, stored

SIMILARITY_PERCENT = 75
# Of 160 signature values, sets of similarity 0.75 differ in the last bit of 20 on
# average, and of over 44 with a chance of 1e-7; unlike sets differ in 80.
MOST_BITS_APART = 44


def _signatures(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, row, text): n_shingles, a hash of the set, its band keys and signature bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in shingle_hashes(batch.column("text")):
                sets = [distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                node = np.array([s.sum() ^ np.uint64(len(s)) for s in sets], np.uint64)
                keys = [None] * len(sets)
                bits = [None] * len(sets)
                if len(full):
                    # empty rows have no hashes, so the others lie side by side
                    found, low_bits = band_keys(hashes, np.append(bounds[:-1][full], bounds[-1]))
                    for row, key, low in zip(full, found.view(np.int64), low_bits.view(np.int64)):
                        keys[row], bits[row] = key, low
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(first, last - first) for c in ("doc_id", "row")),
                        pa.array(sizes, pa.int64()), pa.array(node.view(np.int64), mask=sizes == 0),
                        pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "row", "n_shingles", "node", "keys", "bits"],
                )

    return docs.mapInArrow(run, "doc_id long, row long, n_shingles long, node long, keys array<long>, bits array<long>")


def _full_sets(texts: DataFrame) -> DataFrame:
    """(node, hashes): the sorted distinct shingle hashes of each text, eight bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, hashes, bounds in shingle_hashes(batch.column("text")):
                sets = [distinct(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(first, last - first), pa.array(sets, pa.binary())], ["node", "hashes"])

    return texts.select("node", "text").mapInArrow(run, "node long, hashes binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _may_link(a: str, b: str) -> F.Column:
    """Whether signature bits leave a link possible."""
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(BIT_WORDS)), F.lit(0)) <= MOST_BITS_APART


def _outlines(centers: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, center, size, inside, extras): how much of each set is in its center's, and the shingles that are not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)) for x, y in zip(batch.column("own"), batch.column("other"))]
            extras = [np.setdiff1d(own, other, assume_unique=True) for own, other in pairs]
            sizes = np.array([len(own) for own, _ in pairs], np.int64)
            inside = sizes - np.array([len(e) for e in extras], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("center"), pa.array(sizes), pa.array(inside), pa.array(extras, pa.list_(pa.int64()))], ["node", "center", "size", "inside", "extras"]
            )

    joined = centers.join(sets.select("node", F.col("hashes").alias("own")), "node").join(sets.select(F.col("node").alias("center"), F.col("hashes").alias("other")), "center")
    return joined.select("node", "center", "own", "other").mapInArrow(run, "node long, center long, size long, inside long, extras array<long>")


def _undecided_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may link; members has (key, node, bits, component, center, center_met).

    A set's center is the head, of all its buckets, that meets the most others. Two
    sets with one center share at most what the one with less of the center has of it,
    and the shingles outside the center that both have. Pairs for which that is too
    little never leave the join.
    """
    centers = members.groupBy("node").agg(F.max_by("center", F.struct("center_met", "center")).alias("center"))
    known = members.drop("center", "center_met").join(stored(_outlines(centers, sets), "outlines"), "node")
    a, b = known.alias("a"), known.alias("b")
    needed = (F.col("a.size") + F.col("b.size")) * (percent / (100 + percent)) - 1e-6
    held = F.least("a.inside", "b.inside")
    enough = (F.col("a.center") != F.col("b.center")) | (held >= needed) | (held + F.size(F.array_intersect("a.extras", "b.extras")) >= needed)
    near = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component")) & _may_link("a.bits", "b.bits") & enough)
    return near.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def _link_nodes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all linked nodes; members has (key, node, bits, met), one row per node and bucket."""
    head = F.max_by(F.struct("node", "bits", "met"), F.struct("met", "node"))
    members = members.join(members.groupBy("key").agg(head.alias("head")), "key")
    near = members.where((F.col("node") != F.col("head.node")) & _may_link("bits", "head.bits"))
    links = stored(_confirmed(near.select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct(), sets, percent), "near-links")
    grouped = members.join(components(links), "node", "left").select("key", "node", "bits", F.col("head.node").alias("center"), F.col("head.met").alias("center_met"), F.coalesce("component", "node").alias("component"))
    # buckets whose members are all linked already are done with
    undecided = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    grouped = stored(grouped.join(undecided, "key"), "undecided-buckets")
    more = stored(_confirmed(_undecided_pairs(grouped, sets, percent), sets, percent), "near-links")
    return components(links.union(more))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """(doc_id, row, n_shingles, node, component_id) per row of docs (doc_id, row, text)."""
    rows = stored(_signatures(docs), "signatures")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("row").alias("row"), F.first("keys").alias("keys"), F.first("bits").alias("bits"), F.min("doc_id").alias("least"))
    members = nodes.select("node", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "key"), "bucket-members")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    members = members.drop("size").join(nodes.select("node", "bits").join(met, "node"), "node")
    sources = nodes.select("row", "node").join(met.select("node"), "node")
    sets = stored(_full_sets(docs.join(sources.hint("shuffle_hash"), "row")), "shingle-sets")
    known = nodes.select("node", "least").join(_link_nodes(members, sets, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.drop("keys", "bits").join(known.join(least, "component").select("node", "component", "component_id"), "node", "left")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per row of docs (doc_id, text): n_shingles, component_id and kept.

    component_id is the smallest doc_id that links lead to, and kept marks the row
    that has it. A-Z are lower-cased and words are separated by ASCII white space.
    A text of fewer than five words has one shingle, all of it. A null or empty text
    has none, links with nothing and is kept. Rows that repeat a doc_id are documents
    of their own. Other columns are ignored.
    """
    rows = _grouped(docs.select(F.col("doc_id").cast("long"), _row(), "text"), percent)
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _row() -> F.Column:
    return F.xxhash64("doc_id", "text").alias("row")


def one_of_each(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The rows of docs without near duplicates: of each group the one with the smallest doc_id stays.

    Texts without words are no duplicates of each other, but of rows that are equal in
    doc_id and text only one stays. All columns are kept.
    """
    rows = _grouped(docs.select(F.col("doc_id").cast("long"), _row(), "text"), percent)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    chosen = stored(rows.groupBy(F.coalesce("component", "row").alias("group"), F.col("node").isNull().alias("empty")).agg(F.min_by("row", order).alias("_row")).select("_row"), "kept-rows")
    kept = docs.withColumn("_row", F.xxhash64(F.col("doc_id").cast("long"), "text")).join(chosen.hint("shuffle_hash"), "_row", "left_semi")
    if rows.select("row").distinct().count() < rows.count():
        kept = kept.dropDuplicates(["_row"])
    return kept.drop("_row")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
