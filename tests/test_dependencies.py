"""Almost dependent columns against a plain search over a small table (made up for the test)."""

from __future__ import annotations

import collections
import random

from claimrecon.plans import dependencies as d

COLUMNS = ["id", "scheme", "name", "state", "constant", "free", "rare"]


def plain_breaks(rows):
    found = []
    for a, left in enumerate(COLUMNS):
        for b, right in enumerate(COLUMNS):
            both = [r for r in rows if r[a] is not None and r[b] is not None]
            values = collections.defaultdict(collections.Counter)
            for r in both:
                values[r[a]][str(r[b])] += 1
            usual = {v: min(c, key=lambda x: (-c[x], x)) for v, c in values.items()}
            breaking = [r for r in both if str(r[b]) != usual[r[a]]]
            of_b = collections.Counter(r[b] for r in rows if r[b] is not None)
            varying = of_b.total() - max(of_b.values())
            repeated = sum(c.total() for c in values.values() if c.total() > 1)
            if a != b and len(breaking) <= min(d.BREAK_SHARE * len(both), d.EXPLAINED * varying) and repeated >= d.REPEATED_SHARE * len(both):
                found += [(left, str(r[a]), right, usual[r[a]], str(r[b]), r[0]) for r in breaking]
    return sorted(found)


def test_breaks_equal_a_plain_search(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        # One scheme holds a third of all rows.
        scheme = 0 if rng.random() < 0.33 else rng.randrange(60)
        name = f"name {scheme % 50}" if rng.random() > 0.004 else "other"
        state = scheme % 7 if rng.random() > 0.03 else 9
        rare = "x" if rng.random() < 0.995 else "y"
        rows.append((i, scheme if i % 9 else None, name if i % 11 else None, state, "c", rng.random(), rare))
    table = spark.createDataFrame(rows, "id long, scheme long, name string, state long, constant string, free double, rare string")
    found = sorted(tuple(r) for r in d.dependency_breaks(table, ["id"]).collect())
    assert found == plain_breaks(rows)
    assert {(f[0], f[2]) for f in found} == {("scheme", "name")}


def test_tables_without_patterns(spark):
    schema = "id long, a string, b string"
    for rows in ([], [(1, None, None)], [(1, "x", "y"), (1, "x", "y")]):
        assert d.dependency_breaks(spark.createDataFrame(rows, schema), ["id"]).count() == 0


def test_one_frequent_value_with_many_others_rules_a_pair_out(spark):
    # Half of all amounts are 0, with any cause; each other amount comes twice, with one cause.
    rows = [(0, i) if i % 2 else (1 + i // 4, i // 4) for i in range(4000)]
    table = spark.createDataFrame(rows, "amount long, cause long")
    assert ("amount", "cause") not in d._candidates(table)
