"""Remove passages that already occurred earlier in the corpus.

The search uses fixed-block anchors.  Every text is an index of blocks that do
not overlap, half a window long, and every rolling run of that length probes the
index.  Any window that occurs twice holds a whole block, so a hit anchors each
repeat.  Around the hits, whole windows are compared, and neighbouring repeated
windows add up to the maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm.recurrence import Entries, recurring, slices_for
from claimrecon.llm.staging import stage
from claimrecon.llm.words import WORD_KEYS, sequence_keys

WINDOW_WORDS = 20
WHITE_SPACE = " \t\n\x0b\f\r"

_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def _spans(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` places the spans of ``length`` from ``starts`` cover."""
    edges = np.zeros(size + length + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:size] > 0


def _anchors(window: int):
    """Rolling block keys of a text; the aligned, non-overlapping blocks are marked as the index."""
    block = (window + 1) // 2

    def entries(text: bytes | None) -> Entries:
        keys = WORD_KEYS.of((text or b"").split())
        blocks = sequence_keys(keys, block) if len(keys) >= window else keys[:0]
        at = np.arange(len(blocks))
        return Entries(len(keys), at, blocks, at % block == 0)

    return entries


def _windows(window: int):
    """Keys of the windows that hold an anchored block."""
    block = (window + 1) // 2
    reach = window - block

    def entries(text: bytes, anchored: bytes, _carried: object) -> Entries:
        keys = WORD_KEYS.of(text.split())
        hits = np.frombuffer(anchored, "<u4").astype(np.int64)
        near = _spans(hits, reach + 1, len(keys) + reach)[reach:]
        starts = np.flatnonzero(near[: len(keys) - window + 1])
        return Entries(len(keys), starts, sequence_keys(keys, window)[starts])

    return entries


def _cut(window: int):
    def one(text: bytes | None, n_words: int, repeated: bytes | None) -> tuple[int, bytes | None]:
        if not repeated:
            return 0, text
        gone = _spans(np.frombuffer(repeated, "<u4").astype(np.int64), window, n_words)
        pieces = _WORD_AND_SPACE.findall(text)
        return int(gone.sum()), b"".join(p for p, g in zip(pieces, gone.tolist(), strict=True) if not g)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts, marks = (part.column(c) for c in ("text", "repeated"))
                done = [one(t.as_py(), n, r.as_py()) for t, n, r in zip(texts, part["n_words"].to_pylist(), marks, strict=True)]
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        part["n_words"],
                        pa.array([d[0] for d in done], pa.int64()),
                        pa.array([d[1] for d in done], pa.binary()),
                        part["carried"],
                    ],
                    names=["doc_id", "n_words", "n_removed", "text", "carried"],
                )

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each document of ``docs`` (``doc_id, text``).

    A word goes if a run of ``window`` words around it also starts earlier: in
    a document of smaller ``doc_id``, or further up in the same document.  Runs
    are judged on the input, so the first occurrence always stays whole.  The
    remaining words keep their white space, and a text that loses nothing
    stays as it is.  Null texts stay null and have no words.  A row delivered
    twice is no repeat of itself and returns twice; rows without ``doc_id``
    are left out.  The columns named in ``carry`` come along; others are ignored.
    """
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_key"),
        F.col("text").cast("binary").alias("text"),
        F.struct(F.lit(0).alias("_"), *[F.col(c) for c in carry]).alias("carried"),
    )
    key = ["doc_id", "text_key"]
    slices = slices_for(texts)
    anchored = stage(recurring(texts.drop("carried"), _anchors(window), slices), "anchored")
    hit = anchored.where(F.octet_length("found") > 0).select(*key, "found")
    # Both joins take all columns of the texts, so that Spark shuffles the texts once.
    suspects = texts.join(hit.hint("shuffle_hash"), key).select(*key, "text", "found", "carried")
    repeats = recurring(suspects, _windows(window), slices, only_later=True)
    marks = anchored.select(*key, F.col("length").alias("n_words")).join(
        repeats.select(*key, F.col("found").alias("repeated")), key, "left"
    )
    whole = texts.join(marks.hint("shuffle_hash"), key).select("doc_id", "text", "n_words", "repeated", "carried")
    kind = whole.schema["carried"].dataType.simpleString()
    kept = whole.mapInArrow(_cut(window), f"doc_id long, n_words long, n_removed long, text binary, carried {kind}")
    return kept.select(
        "doc_id", "n_words", "n_removed", F.col("text").cast("string"), *[F.col(f"carried.`{c}`") for c in carry]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages that occur earlier, with a digest of its remaining words."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+", " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
