"""Tokens, archives, url rules, mixing, preferences, fingerprints and toxicity, on made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrecon.llm import bpe, fingerprints, mixing, preferences, toxicity, url_rules, warc


def test_tokens_match_the_tokenizer_library(spark):
    path = bpe.default_tokenizer()
    library = Tokenizer.from_file(path)
    texts = ["Hello's WORLD, it'LL do!!", "ΑΣ ΣΑΣ", "", None, "a<|endoftext|>b", "x y\x1cz 12.5 日本語 🙂", "so " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].text == library.decode(ids, skip_special_tokens=False)


def test_archives_return_what_was_written(spark, scratch_dir):
    warc.register(spark)
    pages = spark.createDataFrame(
        [(3, "http://a/ b\r\nX: y", "same é"), (1, "http://b/", "same é"), (2, None, None), (5, "http://c/", ""), (None, "u", "v")],
        "page_id long, url string, html string",
    )
    path = os.path.join(scratch_dir, "archives")
    warc.with_revisits(pages, least_bytes=1).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    rows = {r.record_id: r for r in records.collect()}
    assert set(rows) == {f"urn:page:{i}" for i in (1, 2, 3, 5)}
    assert bytes(rows["urn:page:1"].payload).decode() == "same é" and rows["urn:page:1"].record_type == "response"
    again = rows["urn:page:3"]
    assert (again.record_type, again.refers_to, again.payload, again.payload_bytes) == ("revisit", "urn:page:1", None, 7)
    assert again.payload_digest == rows["urn:page:1"].payload_digest
    assert rows["urn:page:2"].record_type == rows["urn:page:5"].record_type == "response"
    assert records.where("record_type = 'revisit'").select("record_id").collect() == [("urn:page:3",)]
    narrow = spark.read.format("warc").schema("record_id string, payload_bytes long").load(path)
    assert narrow.agg(F.sum("payload_bytes")).first()[0] == 14


def test_pages_that_share_an_id_keep_their_own_payloads(spark):
    rows = [(1, "u", "one"), (2, "u", "two"), (5, "u", "one"), (5, "u", "two"), (5, "u", "new"), (5, "u", "new")]
    records = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    found = sorted((r.record_id[-1], bytes(r.payload).decode(), (r.refers_to or "-")[-1]) for r in records)
    assert found == [("1", "one", "-"), ("2", "two", "-"), ("5", "new", "-"), ("5", "new", "-"), ("5", "one", "1"), ("5", "two", "2")]


def test_url_rules_match_a_search_through_all_rules(spark):
    rng = random.Random(5)

    def host(parts: int) -> str:
        return ".".join(rng.choice(["a", "b", "ab", "a-b"]) for _ in range(parts))

    def path() -> str:
        return "/" + "".join(rng.choice("xy/") for _ in range(rng.randrange(4)))

    rules = {(host(rng.randrange(1, 4)), path()): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [(i, host(rng.randrange(1, 6)), path() + path()) for i in range(1500)]
    table = spark.createDataFrame([(i, f"http://{h.upper()}{p}?q=/x#/y") for i, h, p in urls], "id long, url string")
    given = spark.createDataFrame([(v, h, p) for (h, p), v in rules.items()], "verdict string, host string, path string")
    expected = {}
    for i, h, p in urls:
        fits = [r for r in rules if f".{h}".endswith(f".{r[0]}") and p.startswith(r[1])]
        best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0])), default=None)
        expected[i] = (h, p, "".join(best), rules[best]) if best else (h, p, None, "allow")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(table.repartition(6), given).collect()}
    assert got == expected
    assert {verdict for *_, verdict in expected.values()} == {"allow", "block"}


def test_nested_url_rules(spark):
    rules = spark.createDataFrame(
        [("block", "com", "/"), ("allow", "b.com", "/x"), ("block", "b.com", "/x/y"), ("allow", "c.b.com", "/"), ("block", None, "/")],
        "verdict string, host string, path string",
    )
    urls = {
        "http://B.com/x?q": "b.com/x", "http://b.com/x/yz": "b.com/x/y", "http://c.b.com/q": "c.b.com/", "http://d.b.com/q#": "com/",
        "http://bb.com/x": "com/", "http://b.com": None, "b.com/x": None, "": None, "http://com.org/": None,
    }
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, None])], "id long, url string, rule string")
    rows = {r.id: r for r in url_rules.judge(table, rules).collect()}
    assert [rows[i].rule for i in range(len(urls) + 1)] == [*urls.values(), None]
    assert rows[0].verdict == "allow" and rows[1].verdict == "block" and rows[9].verdict == "allow"
    assert url_rules.judge(table.limit(0), rules).count() == 0


def test_mix_follows_the_targets(spark):
    rows = [(i, s, "w " * (1 + i % 9)) for i, s in enumerate(["a"] * 2000 + ["b"] * 900 + [None] * 300)]
    docs = spark.createDataFrame([*rows, (9999, "b", None)], "doc_id long, source string, text string")
    mixed = mixing.mix(docs)
    found = mixed.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("source_size").alias("size")).collect()
    assert mixed.count() == 3201 and mixed.agg(F.max("copies")).first()[0] == 2
    assert sum(r.target for r in found) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(r.taken - r.target) <= 20 for r in found)
    assert all(r.target <= 2 * r["size"] for r in found)
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(7)).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_repeated_rows_are_mixed_one_by_one(spark):
    rows = [(1, "a", "w " * 35)] * 2 + [(1, "a", "other words"), (2, "b", "x " * 400), (3, None, "y " * 50)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert sorted((r.doc_id, r.size) for r in mixed) == [(1, 2), (1, 35), (1, 35), (2, 400), (3, 50)]
    assert all(r.copies <= 2 for r in mixed) and {r.source_size for r in mixed if r.doc_id == 1} == {72}


def test_preferences_share_their_first_turns(spark):
    turns = [(0, "user", "hi"), (1, "assistant", "yes"), (2, "user", None)]
    other = [(0, "user", "hi"), (1, "assistant", "no")]
    rows = [(1, True, *t) for t in turns] + [(1, False, *t) for t in other] + [(2, True, *turns[0])] + [(3, c, *turns[0]) for c in (True, False)]
    table = spark.createDataFrame([*rows, rows[0]], "pair_id long, chosen boolean, turn int, role string, text string")
    found = {r.pair_id: r for r in preferences.preference_pairs(table).collect()}
    assert found[1].prompt == "<|user|>\nhi\n" and found[1].n_shared == 1
    assert [tuple(t) for t in found[1].chosen] == [("<|assistant|>\nyes\n", True), ("<|user|>\n\n", False)]
    assert [tuple(t) for t in found[1].rejected] == [("<|assistant|>\nno\n", True)]
    assert found[2].n_shared == 0 and found[2].rejected == [] and len(found[2].chosen) == 1
    assert found[3].n_shared == 1 and found[3].chosen == found[3].rejected == []


def test_fingerprints_estimate_the_weighted_similarity(spark):
    a, b = "x " * 30 + "y " * 10 + "z", "x " * 15 + "y " * 20 + "q"
    texts = spark.createDataFrame([(1, a), (2, b), (3, a), (4, ""), (5, None), (6, "again " * 20000)], "doc_id long, text string")
    signed = {r.doc_id: r.signature for r in fingerprints.fingerprints(texts, samples=400).collect()}
    assert len(signed) == 6 and signed[1] == signed[3] and signed[4] == signed[5] != signed[6]
    near = sum(x == y for x, y in zip(signed[1], signed[2], strict=True)) / 400
    assert near == pytest.approx((15 + 10) / (30 + 20 + 1 + 1), abs=0.09)


def test_default_fingerprints_are_fine_enough(spark):
    rng = random.Random(8)
    pairs = []
    for n in range(300):
        # Words of their own make the errors of the pairs independent.
        a = rng.choices([f"w{n}-{i}" for i in range(60)], k=80)
        pairs.append((a, a[: rng.randrange(20, 80)] + rng.choices([f"x{n}", f"y{n}"], k=10)))
    rows = [(2 * i + side, " ".join(words)) for i, pair in enumerate(pairs) for side, words in enumerate(pair)]
    signed = fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    own, other = (signed.where(f"doc_id % 2 = {n}").select(F.expr("doc_id div 2").alias("pair"), F.col("signature").alias(f"s{n}")) for n in (0, 1))
    near = {r.pair: r.near for r in own.join(other, "pair").select("pair", fingerprints.likeness(F.col("s0"), F.col("s1")).alias("near")).collect()}
    counts = [(Counter(a), Counter(b)) for a, b in pairs]
    errors = [near[i] - (a & b).total() / (a | b).total() for i, (a, b) in enumerate(counts)]
    assert abs(sum(errors)) / 300 < 0.015
    assert (sum(e * e for e in errors) / 300) ** 0.5 < 0.07


def test_toxic_words_are_learnt_and_found(spark):
    """Made-up insults among neutral words."""
    plain = [f"{'abcdefgh'[i % 8]}{i * 37 % 211}word" for i in range(60)]
    rows = [(i, " ".join(plain[i // 4 % 20 : i // 4 % 20 + 30] + (["blockheadxx", f"u{i}"] if i % 4 == 0 else [f"u{i}"])), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert all((found[i].score >= toxicity.TOXIC_SCORE) == bool(t) for i, _, t in rows)
    assert found[900].score == found[901].score == 0
    assert [(p.start, p.end) for p in found[0].passages] == [(30, 31)]
    nothing = toxicity.fit(table, table.limit(0).select("doc_id", "toxic"))
    assert toxicity.score(table, nothing).agg(F.max("score")).first()[0] == 0


def test_every_toxic_document_shapes_the_weights(spark):
    """Made-up insults, each in as few toxic documents as a word needs to count."""
    insults = [f"q{i}" for i in range(60)]
    toxic = [(i, f"so {insults[i // toxicity.LEAST_DOCUMENTS]}", 1) for i in range(60 * toxicity.LEAST_DOCUMENTS)]
    clean = [(i, f"so n{i % 20}", 0) for i in range(1000, 4000)]
    table = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    assert set(toxicity.fit(table, table.select("doc_id", "toxic")).weights) == set(insults)


def _passages_by_trial(weights, start, end):
    """The best run of all, then the best ones on either side of it, as far as any is positive."""
    runs = [(sum(weights[a:b]), a - b, -a, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    total, _, _, a, b = max(runs, default=(0, 0, 0, 0, 0))
    if total <= 0:
        return []
    return [*_passages_by_trial(weights, start, a), (a, b, total), *_passages_by_trial(weights, b, end)]


def test_passages_are_the_best_of_all_runs():
    rng = random.Random(9)
    for _ in range(300):
        # Sums of powers of two never tie.
        powers = rng.sample(range(40), rng.randint(0, 14))
        weights = [float(2**p) * rng.choice([1, -1]) for p in powers]
        assert toxicity.maximal_passages(np.array(weights)) == _passages_by_trial(weights, 0, len(weights))
