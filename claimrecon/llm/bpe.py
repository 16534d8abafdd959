"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A word starts as a linked list of symbols.  A queue of merge ranks yields the
best pair next; entries whose symbols have changed since are stale and skipped.
Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMEMBERED_WORDS = 350_000
MARKS = (".", ",")
ROWS_AT_ONCE = 500


def _byte_letters() -> list[str]:
    """A printable character for each byte: itself if printable in Latin-1, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Remembered(dict):
    """Token ids by word.  When it is full, only what is asked for again stays."""

    def __init__(self, word_ids: Callable[[str], bytes], chunk_ids: Callable[[str], bytes]):
        self.word_ids, self.chunk_ids, self.before = word_ids, chunk_ids, {}

    def __missing__(self, chunk: str) -> bytes:
        # Mostly a word with a mark at its end, made of two known parts.
        if chunk[-1:] in MARKS and chunk[:-1].isalpha():
            return self[chunk[:-1]] + self[chunk[-1]]
        done = self.before.get(chunk)
        if done is None:
            done = self.word_ids(chunk) if chunk.isalpha() else self.chunk_ids(chunk)
        if len(self) >= REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        self[chunk] = done
        return done


class WordTokenizer:
    """Encodes lower-cased words that end with a marker symbol, as ``file_text`` (JSON) describes them."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocabulary | self.special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # A merge is one number, rank first, so that numbers compare as ranks do.
        self.size = len(self.strings)
        self.merges = {
            self.vocabulary[a] * self.size + self.vocabulary[b]: rank * self.size + self.vocabulary[a + b]
            for rank, (a, b) in enumerate(pairs)
        }
        letters = _byte_letters()
        self.inner = [self.vocabulary[x] for x in letters]
        self.last = [self.vocabulary[x + self.end] for x in letters]
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.piece = regex.compile(splits[0])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = Remembered(self.piece_ids, self.chunk_ids)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols by rank, the leftmost first among equals."""
        merge_of, size, count = self.merges.get, self.size, len(symbols)
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        queue = []
        for i in range(count - 1):
            merge = merge_of(symbols[i] * size + symbols[i + 1])
            if merge is not None:
                queue.append(merge * count + i)
        heapify(queue)
        while queue:
            merge, left = divmod(heappop(queue), count)
            right = after[left]
            if symbols[left] < 0 or right == count or merge_of(symbols[left] * size + symbols[right]) != merge:
                continue
            merged = symbols[left] = merge % size
            symbols[right] = -1
            right = after[left] = after[right]
            if right < count:
                before[right] = left
                merge = merge_of(merged * size + symbols[right])
                if merge is not None:
                    heappush(queue, merge * count + left)
            earlier = before[left]
            if earlier >= 0:
                merge = merge_of(symbols[earlier] * size + merged)
                if merge is not None:
                    heappush(queue, merge * count + earlier)
        return [s for s in symbols if s >= 0]

    def piece_ids(self, piece: str) -> bytes:
        data = piece.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        merged = self.merge(symbols)
        return struct.pack(f"<{len(merged)}I", *merged)

    def chunk_ids(self, chunk: str) -> bytes:
        """Token ids of text without white space."""
        return b"".join(self.words[p] if p.isalpha() else self.piece_ids(p) for p in self.piece.findall(chunk))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        out = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                # Letters are lowered one by one: a sigma at a word's end is like any other.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # No piece holds white space, so what stands between spaces is encoded by itself.
                out.extend(map(self.words.__getitem__, lowered.replace("\n", " ").split(" ")))
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(file_text: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its known words between tasks."""
    name = hashlib.sha256(file_text.encode()).hexdigest()
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = WordTokenizer(file_text)
    return _loaded[name]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _numbers(ids: pa.ListScalar) -> np.ndarray:
    return np.zeros(0, np.int32) if ids.values is None else ids.values.to_numpy()


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: the tokens of every whole text of ``docs`` (``doc_id, text``).

    The file is read on the driver and sent to the tasks; its size is that of a
    vocabulary.  Null and empty texts have no tokens.  Special tokens are
    recognised where a text spells them out.  Rows return one by one, also
    repeated ones, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for part in _parts(batches):
            ids = [tokenizer.encode(t.as_py() or "") for t in part.column(1)]
            offsets = np.cumsum([0, *(len(i) // 4 for i in ids)])
            lists = pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), "<i4")).cast(pa.list_(pa.int32()))
            yield pa.record_batch([part.column(0), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids, text`` for ``tokens`` (``doc_id, ids``): the vocabulary's strings, special ones included."""
    shared = tokens.sparkSession.sparkContext.broadcast(_read(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for part in _parts(batches):
            texts = pa.array([tokenizer.decode(_numbers(ids).tolist()) for ids in part.column(1)], pa.string())
            yield pa.record_batch([part.column(0), part.column(1), texts], names=["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each document's tokens; digest them as little-endian 32-bit integers, and the decoded text."""
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    for part in _parts(batches):
        ids = [_numbers(i).astype("<u4").tobytes() for i in part.column(1)]
        yield pa.record_batch(
            [
                part.column(0),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(t.as_py().encode()).hexdigest() for t in part.column(2)]),
            ],
            names=names,
        )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its tokens and of the text they decode to."""
    path = default_tokenizer()
    decoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), path), path)
    return decoded.mapInArrow(_digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
