"""Columns that almost determine another one, and the rows that break the pattern.

A scheme number should always come with the same scheme name, and a member with the same
birth date.  Such rules aren't declared anywhere; they are found in the table itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most this share of rows may break a pattern.
BREAK_SHARE = 0.01
#: Breaks must be this much rarer than rows that differ from the dependent column's most frequent value.
EXPLAINED = 0.1
#: A column tells something if at least this share of its rows have a value that occurs again.
REPEATED_SHARE = 0.5
#: Size (as a power of two) and standard error of the sketches by which nearly unique columns are ruled out.
SKETCH_BITS = 12
SKETCH_ERROR = 0.02
#: Bits per column by which differing values are told apart before they are compared in full.
MARKS = 8
#: Ways to split a column's values in two halves; the smaller half of a group breaks the pattern at least.
HALVES = 4


def _text(column: str) -> Column:
    return F.col(column).cast("string")


def _hash(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.xxhash64(_text(column)))


def _possible_pairs(hashes: DataFrame, repeating: list[str], rows: dict[str, int]) -> tuple[dict[str, list[str]], dict[str, int]]:
    """For each repeating column those that may depend on it, and how often its most frequent value occurs.

    Each value sets one of ``MARKS`` bits for its column.  If the rows of a determinant's
    value have set two of them, they differ.  Some differences go unseen, so no pair is lost
    here, and a row needs only one bit field for all its columns.
    """
    columns = hashes.columns
    in_word = 64 // MARKS
    words = []
    for start in range(0, len(columns), in_word):
        marks = [
            F.when(F.col(c).isNotNull(), F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.pmod(c, F.lit(MARKS)) + MARKS * k).cast("int")))
            for k, c in enumerate(columns[start : start + in_word])
        ]
        words.append(reduce(lambda a, b: a.bitwiseOR(b), [F.coalesce(m, F.lit(0).cast("bigint")) for m in marks]).alias(f"w{len(words)}"))
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in repeating]))
    values = hashes.select(cells, *words).where("value is not null").groupBy("column", "value").agg(
        F.count("*").alias("n"), *[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(len(words))]
    )
    seen = [
        F.bit_count(F.shiftrightunsigned(f"w{i // in_word}", MARKS * (i % in_word)).bitwiseAND(F.lit(2**MARKS - 1)))
        for i in range(len(columns))
    ]
    facts = values.groupBy("column").agg(
        F.max("n").alias("most_frequent"),
        *[F.count_if(s > 1).alias(f"mixed{i}") for i, s in enumerate(seen)],
    ).collect()
    most_frequent = {f["column"]: f["most_frequent"] for f in facts}
    possible = {}
    for f in facts:
        a = f["column"]
        allowed = [min(BREAK_SHARE * min(rows[a], rows[c]), EXPLAINED * (rows[c] - most_frequent.get(c, 1))) for c in columns]
        if found := [c for i, c in enumerate(columns) if c != a and allowed[i] >= max(1, f[f"mixed{i}"])]:
            possible[a] = found
    return possible, most_frequent


def _candidates(table: DataFrame) -> dict[tuple[str, str], float]:
    """Pairs of columns that may depend on each other, with the greatest number of breaks allowed.

    Where rows with one value of the first column differ in the second, all but those of one
    value are breaks.  If the second column's values are split in two by a bit of their hash,
    that is the smaller part at least, so pairs with too many breaks are ruled out without a
    count of every combination.  Only a few numbers per pair come back to the driver.
    """
    columns = table.columns
    sizes = table.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_text(c), SKETCH_BITS)).alias(f"d{i}") for i, c in enumerate(columns)],
    ).first()
    # With more distinct values than this, too few rows can share one.  The margin covers the estimate's error.
    most = (1 - REPEATED_SHARE / 2) * (1 + 4 * SKETCH_ERROR)
    repeating = [c for i, c in enumerate(columns) if 0 < (sizes[f"d{i}"] or 0) <= most * sizes[f"n{i}"]]
    if not repeating:
        return {}
    rows = {c: sizes[f"n{i}"] for i, c in enumerate(columns)}
    hashes = table.select(*[_hash(c).alias(c) for c in columns])
    possible, most_frequent = _possible_pairs(hashes, repeating, rows)
    if not possible:
        return {}
    # Each determinant brings only the columns that may depend on it, in the same few places.
    places = range(max(map(len, possible.values())))
    none = F.lit(None).cast("bigint")
    cells = [
        F.struct(
            F.lit(a).alias("column"), F.col(a).alias("value"),
            *[(F.col(found[k]) if k < len(found) else none).alias(f"h{k}") for k in places],
        )
        for a, found in possible.items()
    ]
    values = hashes.select(F.inline(F.array(*cells))).where("value is not null").groupBy("column", "value").agg(
        *[F.count(f"h{k}").alias(f"n{k}") for k in places],
        *[F.sum(F.shiftright(f"h{k}", j).bitwiseAND(F.lit(1))).alias(f"s{k}_{j}") for k in places for j in range(HALVES)],
    )

    def least_breaks(k: int) -> Column:
        return F.coalesce(F.greatest(*[F.least(F.col(f"s{k}_{j}"), F.col(f"n{k}") - F.col(f"s{k}_{j}")) for j in range(HALVES)]), F.lit(0))

    facts = values.groupBy("column").agg(
        *[F.sum(f"n{k}").alias(f"n{k}") for k in places],
        *[F.sum(least_breaks(k)).alias(f"breaks{k}") for k in places],
        *[F.sum(F.when(F.col(f"n{k}") > 1, F.col(f"n{k}")).otherwise(0)).alias(f"repeated{k}") for k in places],
    ).collect()
    found = {}
    for f in facts:
        for k, c in enumerate(possible[f["column"]]):
            allowed = min(BREAK_SHARE * f[f"n{k}"], EXPLAINED * (rows[c] - most_frequent.get(c, 1)))
            if f[f"n{k}"] and f[f"breaks{k}"] <= allowed and f[f"repeated{k}"] >= REPEATED_SHARE * f[f"n{k}"]:
                found[f["column"], c] = allowed
    return found


def dependency_breaks(table: DataFrame, identity: list[str]) -> DataFrame:
    """Rows whose value of one column differs from what another column's value usually comes with.

    A null neither follows nor breaks a pattern.  The usual value is the most frequent one, of equals the smallest.  Each
    breaking row comes once per pattern, with its ``identity`` columns.
    """
    candidates = _candidates(table)
    texts = ["determinant", "value", "dependent", "usual", "found"]
    if not candidates:
        return table.limit(0).select(*[F.lit(None).cast("string").alias(t) for t in texts], *identity)
    pairs = [
        F.struct(
            F.lit(a).alias("determinant"), _text(a).alias("value"), F.lit(b).alias("dependent"), _text(b).alias("found"),
            F.lit(float(allowed)).alias("allowed"),
        )
        for (a, b), allowed in candidates.items()
    ]
    rows = table.select(*[F.col(c).alias(f"_{c}") for c in identity], F.inline(F.array(*pairs)))
    rows = rows.where("value is not null and found is not null")
    key = ["determinant", "dependent", "value"]
    counts = rows.groupBy(*key, "found", "allowed").agg(F.count("*").alias("n"))
    usual = counts.groupBy(*key, "allowed").agg(
        F.min(F.struct((-F.col("n")).alias("_n"), F.col("found").alias("usual"))).alias("_u"), F.sum("n").alias("rows")
    ).select(*key, "allowed", "_u.usual", (F.col("rows") + F.col("_u._n")).alias("breaks"))
    holding = usual.groupBy("determinant", "dependent", "allowed").agg(F.sum("breaks").alias("_all")).where("_all <= allowed")
    broken = usual.where("breaks > 0").join(holding.select("determinant", "dependent"), ["determinant", "dependent"], "left_semi")
    return rows.join(broken.select(*key, "usual"), key).where("found <> usual").select(
        *texts, *[F.col(f"_{c}").alias(c) for c in identity]
    )
