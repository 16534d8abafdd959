"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrecon.llm.staging import stage


def _to_smallest(pairs: DataFrame, sources: DataFrame) -> DataFrame:
    """Link each ``b`` of ``pairs`` to the smallest node known for its ``a`` in ``sources``."""
    smallest = sources.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _spread(links: DataFrame) -> DataFrame:
    """Hand the smallest neighbour on to larger neighbours, then to smaller ones."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _to_smallest(both.where("b > a"), both).where("a > b").distinct()
    small = _to_smallest(large.unionByName(large.select("a", F.col("a").alias("b"))), large)
    return small.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component_id`` for every linked node other than its component's smallest.

    ``links`` holds node pairs ``a, b`` in either order; repeated pairs and
    pairs of a node with itself do no harm.  Each pass replaces the links by
    links to smaller nodes until every component is a star around its smallest
    node, which takes a number of passes in the order of the logarithm of the
    longest path.  A node with many links is only ever aggregated and joined,
    never gathered.
    """
    current = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
        state, current = now, stage(_spread(current), "links")
