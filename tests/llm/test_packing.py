"""Packed sequences: every token is there once, and no sequence is left half empty."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from claimrecon.llm import packing
from claimrecon.llm.bpe import default_tokenizer


def _fullest_by_trial(lengths, capacity):
    """Best sum over all subsets of a few pieces."""
    sums = {0}
    for length in lengths:
        sums |= {s + length for s in sums if s + length <= capacity}
    return max(sums)


def test_each_sequence_is_as_full_as_the_pieces_left_allow():
    rng = random.Random(1)
    for _ in range(100):
        capacity = rng.randint(1, 60)
        left = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 25)))
        for times, chosen in packing.fill(dict(left), capacity):
            for _ in range(times):
                assert sum(k * v for k, v in chosen.items()) == _fullest_by_trial(left.elements(), capacity)
                left -= Counter(chosen)
        assert not left


def test_packed_tokens_are_those_of_the_library(spark):
    path = default_tokenizer()
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["Ab c." * rng.randint(1, 40) for _ in range(200)]
    texts += [None, "", "word " * 500, "Éa ǅ ΑΣ İx 'S don't 12,5 a<|endoftext|>b   日本. ſt ʼn", "same"] + ["same"] * 30
    docs = spark.createDataFrame([(i % 230, t, 5, 6) for i, t in enumerate(texts)], "doc_id long, text string, part int, length int")
    packed = packing.pack(docs.repartition(6), path, capacity=100)
    rows = packed.collect()
    by_doc = Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.start == 100 * r.piece
        by_doc[r.doc_id] += r.length
    expected = Counter()
    for i, text in enumerate(texts):
        expected[i % 230] += len(library.encode(text or "", add_special_tokens=False).ids) + 1
    assert by_doc == expected
    odd = next(r for r in rows if r.doc_id == 203)
    assert np.frombuffer(odd.ids, "<u4").tolist() == library.encode(texts[203], add_special_tokens=False).ids + [0]
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, bytes(r.ids)))
    whole = {}
    for sequence, parts in places.items():
        whole[sequence] = b"".join(ids for _, ids in sorted(parts))
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [len(i) // 4 for _, i in sorted(parts)])[:-1].tolist()
        assert len(whole[sequence]) <= 400
    assert len(places) <= -(-sum(expected.values()) // 100) + 1
    assert {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()} == whole


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, default_tokenizer()).collect() == []
