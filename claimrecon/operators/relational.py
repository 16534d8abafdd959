"""Relational helpers expressed with DataFrame joins and aggregates.

Group-level facts (sizes, first rows, flags) are computed with ``groupBy``
aggregates and joined back rather than with unbounded windows: aggregates
combine map-side, so a key that holds a large share of the rows never has to
be buffered by one task, and the join back to a one-row-per-key table can be
split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COL = "row_no"


def once_per_row(df: DataFrame, order_col: str = ORDER_COL) -> DataFrame:
    """Keep one record per ``row_no``; a record delivered twice counts once.

    When two deliveries of a row differ, the smallest record wins, so the
    choice does not depend on partitioning.  Few rows repeat, so they are dealt
    out before they are compared: sorting a large file's whole rows first would
    spill them to disk and combine next to nothing.
    """
    others = [c for c in df.columns if c != order_col]
    if not others:
        return df.select(order_col).distinct()
    picked = df.repartition(order_col).groupBy(order_col).agg(F.min(F.struct(*others)).alias("_rec"))
    return picked.select(*[F.col(order_col) if c == order_col else F.col(f"_rec.{c}").alias(c) for c in df.columns])


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = (ORDER_COL,),
    last: bool = False,
    few_repeat: bool = False,
) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``last``, largest) ``order``.

    Null keys form their own group.  Implemented as a ``min``/``max`` over a
    struct so Spark combines partial results before the shuffle, unless
    ``few_repeat``: see :func:`once_per_row`.  The result's key columns are the
    grouping keys, so a join on them needs no further shuffle.
    """
    if few_repeat:
        df = df.repartition(*keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], F.struct(*payload).alias("_rec"))
    agg = F.max(ordered) if last else F.min(ordered)
    out = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(agg.alias("_pick"))
    grouped = {k: f"_k{i}" for i, k in enumerate(keys)}
    return out.select(*[F.col(grouped.get(c, f"_pick._rec.{c}")).alias(c) for c in df.columns])


def key_stats(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Aggregate per key; key columns are renamed ``_k0``, ``_k1``... for a join back."""
    return df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(*aggs)


def join_key_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join the output of :func:`key_stats` back on its keys, nulls matching."""
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(stats[f"_k{i}"]) for i, k in enumerate(keys)])
    out = df.join(stats, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    return out.drop(*[f"_k{i}" for i in range(len(keys))])


def with_group_stats(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row (a window without a window buffer)."""
    return join_key_stats(df, key_stats(df, keys, *aggs), keys)


def with_lookup_stats(df: DataFrame, source: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach to ``df`` what ``source`` aggregates to per key."""
    return join_key_stats(df, key_stats(source, keys, *aggs), keys)


def keys_occurring_once(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (nulls matching) occurs exactly once."""
    singles = key_stats(df, keys, F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
    return join_key_stats(df, singles, keys, "left_semi")


def null_safe_lookup(
    df: DataFrame, lookup: DataFrame, pairs: Sequence[tuple[str, str]], how: str = "left"
) -> DataFrame:
    """Join ``lookup`` on column pairs with nulls matching; the lookup's key columns are dropped."""
    right = lookup.select(*[F.col(c).alias(f"_r_{c}") for c in lookup.columns])
    cond = reduce(lambda a, b: a & b, [df[a].eqNullSafe(right[f"_r_{b}"]) for a, b in pairs])
    out = df.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    keep = {f"_r_{b}" for _, b in pairs}
    renames = {f"_r_{c}": c for c in lookup.columns if f"_r_{c}" not in keep}
    out = out.drop(*keep)
    return out.withColumnsRenamed(renames)


def one_row_constant(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Stamp the columns of a single-row frame on every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded regardless of data size.
    """
    return df.crossJoin(F.broadcast(one_row))


def spread_nulls(key: str, by: str) -> Column:
    """Text column ``key`` for a left join, with nulls dealt over all tasks by ``by``.

    A null key matches nothing, yet all of them would be shuffled to one task.
    Their replacements start with a character that no stored key has.
    """
    return F.coalesce(key, F.concat(F.lit("\x00"), F.coalesce(by, F.lit(""))))


def zero_if_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def strict_sum(c: Column | str) -> Column:
    """Sum that is null when any input is null (the reports' default for totals)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def strict_min(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.min(col))


def strict_max(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.max(col))


def union_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append ``second`` to ``first`` by column position, taking ``first``'s names."""
    return first.unionByName(second.toDF(*first.columns))
