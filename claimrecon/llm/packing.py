"""Pack tokenized documents into sequences of a fixed capacity, leaving as little room as possible.

How pieces go together depends on their lengths alone, so only the number of pieces
of each length is gathered, which the capacity bounds.  Sequences are then filled one
by one: a subset sum over the lengths that are left, held as a bitset, finds the
fullest combination, which is removed.  A combination that is still there in full is
removed again, as often as the lengths allow at once.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrecon.llm.bpe import default_tokenizer
from claimrecon.llm.staging import stage

CAPACITY = 2048
END_ID = 0
REMEMBERED_WORDS = 300_000
ROWS_AT_ONCE = 500
MARKS = (".", ",")
#: Letters below this have had their classes and lower-case forms since early Unicode.
PLAIN_LETTERS = "ɐ"

PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, nth long"
PIECE_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32())]
    + [("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())]
)


class WordIds(dict):
    """Token ids by stretch of text between spaces, as little-endian 32-bit integers.

    No token spans white space, so each stretch is encoded by itself.  A plain
    word goes straight to the tokenizer's merges, all else through all its steps.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.before: dict[str, bytes] = {}
        self.letters = self._letters()

    def _letters(self) -> dict[str, str]:
        """How the vocabulary spells each plain lower-case letter."""
        plain = [c for c in map(chr, range(ord(PLAIN_LETTERS))) if c.isalpha() and c.lower() == c]
        return {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in plain}

    def __missing__(self, text: str) -> bytes:
        if text[-1:] in MARKS and text[:-1].isalpha():
            return self[text[:-1]] + self[text[-1]]
        ids = self.before.get(text)
        if ids is None:
            ids = np.array(self._ids(text), "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        self[text] = ids
        return ids

    def _ids(self, text: str) -> list[int]:
        letters = [self.letters.get(c) for c in text.lower()]
        if letters and None not in letters:
            return [token.id for token in self.tokenizer.model.tokenize("".join(letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """The tokenizer of this Python process, which keeps its known words between tasks."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = WordIds(path)
    return _loaded[path]


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every whole text of ``docs`` (``doc_id, text``), each ended by id 0, cut at ``capacity``.

    ``part`` and ``nth`` number the pieces of one length: the task that wrote a
    piece, and how many of its length that task wrote before.  The tokenizer file
    must be at the same path on every machine.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = _word_ids(tokenizer_path), TaskContext.get().partitionId()
        written = [0] * (capacity + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                out = []
                for doc_id, text in zip(rows.column(0).to_pylist(), rows.column(1), strict=True):
                    ids = words.of(text.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        cut = ids[4 * start : 4 * (start + capacity)]
                        length = len(cut) // 4
                        out.append((doc_id, piece, start, length, cut, part, written[length]))
                        written[length] += 1
                yield pa.record_batch(
                    [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), PIECE_SCHEMA, strict=True)],
                    schema=PIECE_SCHEMA,
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def _sums(lengths: list[int], counts: dict[int, int], capacity: int) -> list[int]:
    """Bitsets of the sums that the first 0, 1, 2, ... of ``lengths`` can make, up to the first that holds all."""
    every = (1 << (capacity + 1)) - 1
    reach = [1]
    for length in lengths:
        sums, left, step = reach[-1], min(counts[length], capacity // length), 1
        while left > 0:
            taken = min(step, left)
            sums |= (sums << (taken * length)) & every
            left, step = left - taken, 2 * step
        reach.append(sums)
        if sums == every:
            break
    return reach


def _fullest(lengths: list[int], counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length fill ``capacity`` best; of equally full combinations, that of the longest pieces."""
    reach = _sums(lengths, counts, capacity)
    target, chosen = reach[-1].bit_length() - 1, {}
    at = len(lengths)
    while target:
        at = min(at, bisect_right(lengths, target)) - 1
        length = lengths[at]
        below = reach[min(at, len(reach) - 1)]
        taken = min(counts[length], target // length)
        while not below >> (target - taken * length) & 1:
            taken -= 1
        if taken:
            chosen[length] = taken
            target -= taken * length
    return chosen


def fill(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Combinations of lengths that use up ``counts`` (pieces by length), each with how often it occurs."""
    counts = {length: count for length, count in counts.items() if count}
    lengths, out = sorted(counts), []
    while lengths:
        chosen = _fullest(lengths, counts, capacity)
        times = min(counts[length] // taken for length, taken in chosen.items())
        out.append((times, chosen))
        for length, taken in chosen.items():
            counts[length] -= times * taken
            if not counts[length]:
                lengths.remove(length)
    return out


def _runs(combinations: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows of length, first number, first sequence, offset: where the pieces of each length go, by their number."""
    runs, used, sequence = [], {}, 0
    for times, chosen in combinations:
        offset = 0
        for length, taken in chosen.items():
            for _ in range(taken):
                runs.append((length, used.get(length, 0), sequence, offset))
                used[length] = used.get(length, 0) + times
                offset += length
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def _place(runs: np.ndarray):
    """Give each piece its sequence and offset from its length and number."""
    bounds = {int(length): np.searchsorted(runs[:, 0], [length, length + 1]) for length in np.unique(runs[:, 0])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.asarray(batch.column("number"))
            at = np.empty(len(numbers), np.int64)
            lengths = np.asarray(batch.column("length"))
            for length in np.unique(lengths).tolist():
                low, high = bounds[length]
                ours = lengths == length
                at[ours] = low + np.searchsorted(runs[low:high, 1], numbers[ours], side="right") - 1
            sequence = runs[at, 2] + numbers - runs[at, 1]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids")]
            names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
            yield pa.record_batch([*kept, sequence, runs[at, 3]], names=names)

    return run


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: where each piece of each document goes.

    ``docs`` holds ``doc_id`` and ``text``; null and empty texts are the end
    token alone, repeated rows and rows without an id are packed like others, and
    other columns are ignored.  ``ids`` are little-endian 32-bit integers.  A
    sequence holds its pieces without gaps from offset 0, ``capacity`` tokens at
    most, and only documents longer than that are cut.
    """
    cut = stage(pieces(docs, tokenizer_path, capacity), "pieces")
    written = stage(cut.groupBy("length", "part").agg(F.count("*").alias("pieces")), "piece-counts")
    # One row for each length: at most as many as the capacity.
    counts = dict(written.groupBy("length").agg(F.sum("pieces")).collect())
    if not counts:
        return cut.selectExpr("doc_id", "piece", "start", "length", "ids", "0L sequence_id", "0L offset")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = written.select("length", "part", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    numbered = cut.join(before, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    return numbered.mapInArrow(
        _place(_runs(fill(counts, capacity))),
        "doc_id long, piece int, start long, length int, ids binary, sequence_id long, offset long",
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed sequences themselves, each a string of little-endian 32-bit integers."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document of a folder goes in sequences of 2048 tokens, with a checksum of each piece."""
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    return packed.select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )
