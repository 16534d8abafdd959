"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join is a grouped prefix join.  Two sets can only reach the similarity if
they share a key among the rarest few of each, the prefix.  Documents with the
same prefix and size form one group, and keys pair groups, not documents.  The
members of paired groups are then verified on their whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm.components import components
from claimrecon.llm.recurrence import Entries, recurring, slices_for
from claimrecon.llm.staging import stage
from claimrecon.llm.words import WORD_KEYS, sequence_keys

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def shingle_keys(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of word shingles as sorted 64-bit keys; A-Z count as a-z.

    A text of fewer words is one shingle; a text without words has none.
    """
    keys = WORD_KEYS.of((text or b"").lower().split())
    return np.unique(sequence_keys(keys, min(words, len(keys)))) if len(keys) else keys


def _shingle_sets(words: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("set_key", pa.binary()), ("keys", pa.list_(pa.int64()))]
    )

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = [shingle_keys(text.as_py(), words).view(np.int64) for text in part.column(2)]
                names = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
                yield pa.record_batch(
                    [part.column(0), part.column(1), pa.array(names, pa.binary()), pa.array(sets, pa.list_(pa.int64()))],
                    schema=schema,
                )

    return run


def _linked(both: Column, a: Column, b: Column, percent: int) -> Column:
    return both * 100 >= (a + b - both) * percent


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add sizes ``n_a, n_b`` and the common shingles ``both`` to node pairs ``a, b``."""
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("keys_a", "keys_b")).cast("long").alias("both"))


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shared keys of each set, as many as can't all be missing from a linked set.

    Keys that no other set has come first in the order and can't match, so
    only the others appear.  A set that shares too few keys is left out.
    """
    keys = sets.select("node", "n", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("node").alias("uses")).where("uses > 1")
    ranked = (
        keys.join(shared, "key")
        .groupBy("node", "n")
        .agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("ranked"))
        .withColumn("n_shared", F.size("ranked").cast("long"))
    )
    needed = F.ceil(F.col("n") * percent / 100)
    return ranked.where(F.col("n_shared") * 100 >= F.col("n") * percent).select(
        "node", "n", "n_shared", F.slice("ranked.key", F.lit(1), (F.col("n_shared") - needed + 1).cast("int")).alias("prefix")
    )


def similar_links(sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Links ``a, b`` that join the same components as all pairs of sets at or above the similarity.

    ``sets`` holds ``node, n, keys`` with unique nodes and sets.  Every key's
    groups are first compared with one pivot, the set that shares most.  Sets
    that link to the pivot are connected and need no comparison with each
    other.  The others are compared with every set under the pivot that neither
    the number of keys they share with anyone nor the triangle inequality of
    the Jaccard distance rules out, for whole groups first.
    """
    prefixes = stage(
        _prefixes(sets, percent).withColumn("group", F.struct("n", F.xxhash64("prefix"), F.hash("prefix"))), "prefixes"
    )
    groups = prefixes.groupBy("group").agg(
        F.max(F.struct((F.col("n_shared") / F.col("n")).alias("share"), (-F.col("node")).alias("head"))).alias("best"),
        F.any_value("prefix").alias("prefix"),
    )
    postings = groups.select("group", "best", F.explode("prefix").alias("key"))
    pivots = postings.groupBy("key").agg((-F.max("best").getField("head")).alias("pivot"))
    members = prefixes.select("group", "node", "n", "n_shared")
    near = postings.join(pivots, "key").select("group", "pivot").distinct().join(members, "group").where("node <> pivot")
    compared = _overlaps(near.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sets)
    linked = _linked(F.col("both"), F.col("n_a"), F.col("n_b"), percent)
    distance = 1 - F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both"))
    placed = stage(
        compared.select(F.col("a").alias("node"), F.col("b").alias("pivot"), linked.alias("linked"), distance.alias("distance"))
        .join(members, "node"),
        "compared",
    )
    links = placed.where("linked").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    further = _further_pairs(placed, percent)
    return links.unionByName(_overlaps(further, sets).where(linked).select("a", "b"))


def _further_pairs(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets under one pivot that may link, though not both link to the pivot.

    Pairs of groups are ruled out first, by their sizes and by the range of their
    members' distances to the pivot.  Only the groups that remain are expanded.
    """
    groups = placed.groupBy("pivot", "group", "n", "n_shared").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.min("linked").alias("linked")
    )

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("pivot", *[F.col(c).alias(f"{c}_{name}") for c in rows.columns if c != "pivot"])

    # Keys that no other set has can't be common, which bounds the overlap of a pair.
    most = F.least("n_shared_a", "n_shared_b")
    reach = (100 - percent) / 100 + 1e-9
    paired = (
        side(groups, "a")
        .join(side(groups, "b"), "pivot")
        .where("group_a <= group_b and not (linked_a and linked_b)")
        .where(_linked(most, F.col("n_a"), F.col("n_b"), percent))
        .where((F.col("low_a") - F.col("high_b") <= reach) & (F.col("low_b") - F.col("high_a") <= reach))
        .select("pivot", "group_a", "group_b")
    )
    members = placed.select("pivot", "group", "node", "linked", "distance")
    return (
        paired.join(side(members, "a"), ["pivot", "group_a"])
        .join(side(members, "b"), ["pivot", "group_b"])
        .where("not (linked_a and linked_b) and (group_a < group_b or node_a < node_b)")
        .where(F.abs(F.col("distance_a") - F.col("distance_b")) <= reach)
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for each document of ``docs`` (``doc_id, text``).

    Documents link if their shingle sets have a Jaccard similarity of at least
    ``percent`` / 100.  ``component_id`` is the smallest ``doc_id`` reachable by
    links.  Null, empty and blank texts have no shingles and link to nothing.
    A row delivered twice returns once, rows that repeat a ``doc_id`` with
    other texts return one by one, told apart by ``text_key`` (``xxhash64`` of the
    text), and rows without ``doc_id`` are left out.
    Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")
    )

    def entries(text: bytes | None) -> Entries:
        keys = shingle_keys(text, words)
        return Entries(len(keys), np.arange(len(keys)), keys)

    sizes = stage(
        recurring(texts, entries, slices_for(texts)).select(
            "doc_id", "text_key", F.col("length").alias("n_shingles"), (F.octet_length("found") / 4).cast("long").alias("n_shared")
        ),
        "sizes",
    )
    candidates = sizes.where((F.col("n_shingles") > 0) & (F.col("n_shared") * 100 >= F.col("n_shingles") * percent))
    chosen = texts.join(candidates.select("doc_id", "text_key").hint("shuffle_hash"), ["doc_id", "text_key"])
    sets = stage(
        chosen.mapInArrow(_shingle_sets(words), "doc_id long, text_key long, set_key binary, keys array<long>"), "sets"
    )
    distinct_sets = sets.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys"))
    nodes = stage(distinct_sets.withColumn("n", F.size("keys").cast("long")), "nodes")

    found = components(similar_links(nodes, percent))
    named = nodes.select("set_key", "node").join(found, "node", "left")
    classes = named.select("set_key", F.coalesce("component_id", "node").alias("component_id"))
    by_text = sets.select("doc_id", "text_key", "set_key").distinct().join(classes, "set_key").drop("set_key")
    return sizes.join(by_text, ["doc_id", "text_key"], "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).drop("text_key")
