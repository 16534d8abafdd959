"""Mix sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, over and over.  A
document's virtual finish time is the words that its source has sent by then,
divided by the source's target.  Taking documents of all sources in the order of
these times until the budget is used serves each source in step with its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrecon.llm.staging import stage

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MOST_REPEATS = 2
#: What tells a row from all others: rows with one id and text are numbered.
ROW_KEY = ("doc_id", "text_key", "delivery")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key`` and ``delivery``, the number of a row among those with its ``doc_id`` and text."""
    alike = Window.partitionBy("doc_id", "text_key").orderBy(F.col("source").asc_nulls_last())
    return docs.withColumn("text_key", F.xxhash64("text")).withColumn("delivery", F.row_number().over(alike))


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Add each source's ``target`` words to one row per source (``source, source_size``).

    Sources take the weights in turn, in code point order with null last.  The
    budget is split by weight; a source never gets more than ``repeats`` times
    its size, and what that leaves goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    most = F.col("source_size") * repeats
    fill = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full_before = F.coalesce(F.sum(most).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = weighted.withColumn("level", (F.sum("source_size").over(everything) * share - full_before) / weight_left)
    # The level holds from the first source on that it doesn't fill; those before it are full.
    settled = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct((most / F.col("weight")).alias("at"), "level"))).over(everything)
    target = F.coalesce(F.least(most.cast("double"), settled["level"] * F.col("weight")), most.cast("double"))
    return leveled.select("source", "source_size", target.alias("target"))


def running_total(rows: DataFrame, group: str, place: str, size: str) -> DataFrame:
    """Add ``total``: the sum of ``size`` up to each row by ``place`` (0 to 1) within ``group``.

    Rows are dealt into slots by their place, as many slots as a slot has rows on
    average, and the slots are summed first, so no task ever holds a whole group.
    Ties go by ``ROW_KEY``.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("_rows")).withColumnRenamed(group, "_group")
    slotted = rows.join(counts, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "_slot", F.floor(F.col(place) * F.ceil(F.sqrt("_rows")))
    )
    sums = slotted.groupBy("_group", "_slot").agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("_group").alias("_g"), F.col("_slot").alias("_s"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_group", "_slot").orderBy(place, *ROW_KEY).rowsBetween(Window.unboundedPreceding, 0)
    summed = slotted.withColumn("_within", F.sum(size).over(within))
    joined = summed.join(starts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_slot") == F.col("_s")))
    return joined.select(*rows.columns, (F.col("_start") + F.col("_within")).alias("total"))


def mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = BUDGET_SHARE, repeats: int = MOST_REPEATS
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, source, text``).

    Returns ``doc_id, text_key, delivery, size, source_size, target, copies``, with
    the key of :func:`with_row_key` and sizes in words.
    The budget is ``share`` times all words, see :func:`source_targets` for its
    split.  A document is taken ``repeats`` times at most, whole each time.
    Documents without words are taken once, as they cost nothing.  The order is
    a hash of id and text, so reruns agree.  Rows delivered twice, and different
    texts of one ``doc_id``, each count by themselves.  Null sources are one
    source.  Other columns are ignored.
    """
    size = word_count(F.col("text")).alias("size")
    sized = stage(with_row_key(docs.select(F.col("doc_id").cast("long"), "source", "text", size)).drop("text"), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    shuffled = sized.where("size > 0").withColumn("place", F.shiftrightunsigned(F.xxhash64(*ROW_KEY), 11) / F.lit(float(2**53)))
    queued = running_total(shuffled, "source", "place", "size")
    of_source = targets.withColumnRenamed("source", "_source")
    timed = queued.join(of_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        *ROW_KEY,
        "size",
        "source_size",
        "target",
        F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("round"),
        "total",
    )
    # A source that gets its whole target finishes at 1; the slack covers the last document of each.
    finish = (F.col("round") * F.col("source_size") + F.col("total")) / F.col("target")
    times = stage(timed.withColumn("finish", finish), "times")
    # In the same order, but below 1 however late a source with a small target would finish.
    place = (F.col("finish") / (F.col("finish") + 1)).alias("place")
    line = times.select(*ROW_KEY, "size", "source_size", "target", F.lit(1).alias("all"), place)
    budget = targets.agg(F.sum("target").alias("budget"))
    taken = (
        running_total(line, "all", "place", "size")
        .crossJoin(F.broadcast(budget))
        .groupBy(*ROW_KEY, "size", "source_size", "target")
        .agg(F.count(F.when(F.col("total") <= F.col("budget") + 0.5, 1)).alias("copies"))
    )
    free = sized.where("size = 0").join(of_source, F.col("source").eqNullSafe(F.col("_source")))
    return taken.unionByName(free.select(*ROW_KEY, "size", "source_size", "target", F.lit(1).cast("long").alias("copies")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
