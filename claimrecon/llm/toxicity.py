"""Score texts for toxicity by their maximum-scoring passages.

Each word carries its log-odds of standing in toxic rather than clean text,
smoothed by a Dirichlet prior.  A linear scan finds every maximal passage of
positive total.  How often clean text reaches a total by chance follows an
extreme-value law; what a document's passages exceed it by makes up its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrecon.llm.staging import stage

#: Labelled rows to learn from, at most, for each label.
ROWS_PER_LABEL = 20_000
PRIOR_WORDS = 500.0
LEAST_DOCUMENTS = 3
#: Words less than about seven times as likely in toxic text carry no weight of their own.
LEAST_ODDS = 2.0
#: A stem speaks for words never seen, so clean text must hardly know it.
LEAST_STEM_ODDS = 5.0
STEM_LETTERS = (6, 4)
TOXIC_SCORE = 0.7
#: So many long words that two texts have in common tell copies from texts on one subject.
MARK_WORDS = 2
#: One document in the counts of words, which copies divide among them.
WHOLE = 1 << 20
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def stems_of(word: str) -> list[str]:
    """Stand for all words that begin alike, longest first; short words have none."""
    return [word[:n] + "*" for n in STEM_LETTERS if len(word) > n]


class Model(NamedTuple):
    """Log-odds of words and stems, of any other word, and the rate of chance passages in clean text."""

    weights: dict[str, float]
    other: float
    chance: float


class _Weights(dict):
    """Weight by word, filled in as words come up."""

    def __init__(self, model: Model):
        self.model = model

    def __missing__(self, word: str) -> float:
        known = self.model.weights
        weight = known.get(word)
        if weight is None:
            weight = next((known[s] for s in stems_of(word) if s in known), self.model.other)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def maximal_passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (start, end, total), none of which a longer or shorter run beats.

    Only places of positive weight start or end a run, so the scan visits those.
    """
    sums = np.r_[0.0, np.cumsum(weights)]
    runs: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(weights > 0).tolist():
        start, low, high = at, float(sums[at]), float(sums[at + 1])
        while True:
            j = next((j for j in range(len(runs) - 1, -1, -1) if runs[j][2] < low), None)
            if j is None or runs[j][3] >= high:
                break
            start, low = runs[j][0], runs[j][2]
            del runs[j:]
        runs.append((start, at + 1, low, high))
    return [(start, end, high - low) for start, end, low, high in runs]


def _passages(text: str | None, weights: _Weights) -> tuple[int, list[tuple[int, int, float]]]:
    words = words_of(text)
    found = np.fromiter(map(weights.__getitem__, words), np.float64, len(words))
    return len(words), maximal_passages(found) if len(words) and found.max() > 0 else []


def _score(n_words: int, totals: list[float], chance: float) -> float:
    """The probability that clean text of this length has no such passages."""
    if not totals:
        return 0.0
    expected = math.log(chance * max(n_words, 1))
    beyond = sum(max(0.0, total - expected) for total in totals)
    return math.exp(-math.exp(-beyond)) if beyond else 0.0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of documents that hold each word or stem, by label, for every batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for toxic, share, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            words = set(words_of(text.as_py()))
            held = counts[toxic]
            for word in words | {s for w in words for s in stems_of(w)}:
                held[word] += share
        words = list(counts[0] | counts[1])
        yield pa.record_batch(
            [pa.array(words, pa.string())] + [pa.array([counts[t][w] for w in words], pa.int64()) for t in (1, 0)],
            names=["word", "toxic", "clean"],
        )


def _with_shares(sample: DataFrame) -> DataFrame:
    """Let documents with the same smallest long words share one document's say, so that copies don't pass for evidence.

    The words are smallest by hash, so a text has its own choice and its copies
    mostly the same.  A text without so many long words speaks for itself.
    """
    longer = F.filter(F.split(F.lower("text"), r"\W+"), lambda w: F.length(w) > 8)
    hashes = F.array_sort(F.array_distinct(F.transform(longer, lambda w: F.xxhash64(w))))
    mark = F.when(F.size(hashes) >= MARK_WORDS, F.xxhash64(F.slice(hashes, 1, MARK_WORDS))).otherwise(F.xxhash64("doc_id"))
    marked = sample.withColumn("mark", mark)
    alike = marked.groupBy("toxic", "mark").agg((F.lit(WHOLE) / F.count("*")).cast("long").alias("share"))
    return marked.join(alike, ["toxic", "mark"]).select("toxic", "share", "doc_id", "text")


def _weights_from(counts: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds with a prior of ``PRIOR_WORDS`` words spread as in both labels together."""
    counts = counts.select("word", *((F.col(c) / WHOLE).alias(c) for c in ("toxic", "clean")))
    total = counts.where("word not like '%*'").agg(F.sum("toxic"), F.sum("clean")).first()
    common = counts.where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
    # A word in fewer toxic documents can't speak for toxicity, so it isn't one of those tested.
    tested = common.where(F.col("toxic") >= LEAST_DOCUMENTS).count()
    if not total[0] or not total[1] or not tested:
        return {}, -0.01
    n_toxic, n_clean = map(float, total)
    both = F.col("toxic") + F.col("clean")
    prior = both * (PRIOR_WORDS / (n_toxic + n_clean))

    def log_odds(count: str, n: float):
        held = F.col(count) + prior
        return F.log(held / (n + PRIOR_WORDS - held))

    def surprise(count: str, n: float):
        expected = both * (n / (n_toxic + n_clean))
        return F.when(F.col(count) > 0, F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    rated = common.select(
        "word",
        "toxic",
        (log_odds("toxic", n_toxic) - log_odds("clean", n_clean)).alias("odds"),
        (surprise("toxic", n_toxic) + surprise("clean", n_clean)).alias("evidence"),
    )
    # So much evidence that, of all tested words, less than one is expected to show it by chance.
    least = F.when(F.col("word").endswith("*"), LEAST_STEM_ODDS).otherwise(LEAST_ODDS)
    clear = rated.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("odds") >= least) & (F.col("evidence") > math.log(tested)))
    # No more words than the labelled sample holds, whose size is bounded.
    rows = clear.collect()
    share = sum(r.toxic for r in rows if not r.word.endswith("*")) / n_toxic
    return {r.word: r.odds for r in rows}, math.log1p(-min(max(share, 0.01), 0.5))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> Model:
    """Learn a model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``: 0 or 1).

    At most ``rows_per_label`` documents of each label are used, chosen by a
    hash of ``doc_id``, and every one of them counts; copies count as one document
    together.  A quarter of the clean ones does not shape the weights, but
    shows how often passages reach a total by chance.  Null labels are
    ignored; without both labels every document scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(rows_per_label).unionByName(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(rows_per_label)
    )
    sample = stage(_with_shares(docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")), "labelled")
    apart = (F.col("toxic") == 0) & (F.pmod(F.xxhash64("doc_id", F.lit("chance")), F.lit(4)) == 0)
    counts = sample.where(~apart).select("toxic", "share", "text").mapInArrow(_count, "word string, toxic long, clean long")
    weights, other = _weights_from(stage(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "counts"))
    model = Model(weights, other, 1.0)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = _Weights(model)
        for batch in batches:
            found = [_passages(t.as_py(), by_word) for t in batch.column(0)]
            reached = sum(total >= LEAST_ODDS for _, runs in found for *_, total in runs)
            yield pa.record_batch([pa.array([sum(n for n, _ in found)]), pa.array([reached])], names=["words", "runs"])

    seen = sample.where(apart).select("text").mapInArrow(passages, "words long, runs long")
    words, runs = seen.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("runs"), F.lit(0))).first()
    # The number of chance passages above a total falls by a factor e for each unit of log-odds.
    return model._replace(chance=(runs + 1) * math.exp(LEAST_ODDS) / (words + 1))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, passages`` for each document of ``docs`` (``doc_id, text``).

    ``score`` runs from 0 to 1.  ``passages`` lists the places of the passages
    as word numbers ``start`` to ``end`` (exclusive), with their ``total``.
    Null and empty texts score 0.  Rows return one by one, also repeated ones,
    and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("total", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*shared.value)
        by_word = _Weights(own)
        for batch in batches:
            found = [_passages(t.as_py(), by_word) for t in batch.column(1)]
            scores = [_score(n, [r[2] for r in runs], own.chance) for n, runs in found]
            places = [[{"start": a, "end": b, "total": t} for a, b, t in runs] for _, runs in found]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(places, kind)], names=["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<start: int, end: int, total: double>>"
    )


def held_out():
    """Whether a document's label is kept from the model: a third of all."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third's labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, fit(docs, labels.where(~held_out())))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
