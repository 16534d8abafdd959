"""Search, near-duplicates and repeated passages against brute-force versions, on made-up rows."""

from __future__ import annotations

import itertools
import random

from claimrecon.llm.components import components
from claimrecon.llm.jaccard_join import near_duplicates, shingle_keys, similar_links
from claimrecon.llm.repeated_passages import without_repeats
from claimrecon.llm.topk_search import top_k

DOCS = "doc_id long, text string, length string, key int"


def made_up_texts(seed: int = 3) -> dict[int, str | None]:
    """Texts with exact and near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=45))
    texts: list[str | None] = [None, "", " \t\n ", "one two", "ONE two", "one two three", "again " * 60, "again " * 61]
    for _ in range(25):
        own = rng.choices(words, k=rng.randrange(30, 160))
        texts.append(" ".join(own))
        for _ in range(rng.randrange(3)):
            near = list(own)
            for _ in range(rng.randrange(4)):
                near[rng.randrange(len(near))] = "edit"
            texts.append("\n".join(near))
        if rng.random() < 0.4:
            texts.append(" ".join(own[:20]) + "\n" + passage + "  " + " ".join(own[25:]))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS).repartition(5)


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    sets = {i: set(shingle_keys((t or "").encode()).tolist()) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in itertools.combinations(texts, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), root(i)) for i in texts}
    assert len({c for _, c in found.values()}) < len(texts)


def test_sets_near_the_limit_join_the_same_components(spark):
    rng = random.Random(11)
    sets = {}
    for family in range(12):
        base = range(family * 100, family * 100 + 60)
        for _ in range(12):
            kept = rng.sample(base, rng.randrange(48, 60))
            sets[len(sets)] = frozenset(kept) | {10_000 + rng.randrange(10**6) for _ in range(rng.randrange(3))}
    sets = {i: keys for i, keys in sets.items() if keys not in list(sets.values())[:i]}
    component = {i: i for i in sets}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    rows = [(i, len(keys), sorted(keys)) for i, keys in sets.items()]
    links = similar_links(spark.createDataFrame(rows, "node long, n long, keys array<long>"))
    assert {(min(r), max(r)) for r in links.collect()} <= set(linked)
    found = {r.node: r.component_id for r in components(links).collect()}
    assert {i: found.get(i, i) for i in sets} == component
    assert len(set(component.values())) > 12


def test_repeated_passages_match_a_scan_in_order(spark):
    texts = made_up_texts()
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone[start : start + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone, strict=True) if not g])
    rows = without_repeats(frame(spark, texts), carry=["length", "key"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in rows} == expected
    assert all(r.length == "x" and r.key == 1 for r in rows)
    assert all(r.text == texts[r.doc_id] for r in rows if r.n_removed == 0)
    assert sum(r.n_removed for r in rows) > 100


def test_repeated_rows_and_empty_tables(spark):
    twice = spark.createDataFrame([(1, "a b " * 30), (1, "a b " * 30), (None, "x")], "doc_id long, text string")
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(twice).collect()] == [(1, 2, 1)]
    kept = without_repeats(twice).collect()
    assert [r.doc_id for r in kept] == [1, 1] and kept[0] == kept[1]
    none = twice.limit(0)
    assert near_duplicates(none).count() == 0
    assert without_repeats(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (3, 2), (100, 99)], "a long, b long")
    found = {r.node: r.component_id for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


def test_search_matches_every_inner_product(spark):
    rng = random.Random(5)
    rows = {i: {t: rng.randrange(-3, 4) for t in rng.sample(range(12), 5)} for i in range(60)}
    rows[60], rows[61] = {}, dict(rows[3])
    data = [(i, list(r), list(r.values()), "x") for i, r in rows.items()]
    table = spark.createDataFrame([*data, data[0], (None, [1], [1], "x")], "id long, terms array<int>, weights array<long>, score string")
    found = {(r.query_id, r.rank): (r.id, r.score) for r in top_k(table.where("id % 7 = 0"), table, 4).collect()}
    expected = {}
    for q in range(0, 62, 7):
        scores = [(-sum(w * c.get(t, 0) for t, w in rows[q].items()), i) for i, c in rows.items() if i != q]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)}
    assert found == expected
    assert top_k(table.limit(0), table, 4).count() == 0
    assert top_k(table.where("id = 1"), table.where("id < 3"), 4).count() == 2
