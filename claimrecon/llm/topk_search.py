"""Exact top-k search by inner product over sparse rows.

Every query is scored against every candidate.  Both sides are dealt into
blocks of bounded size, and each pair of blocks is one task's unit of work: the
candidates become postings by term, a query scatters its weighted postings into
a dense score array, and a partition selection keeps the best of the block.
The block winners are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 4096

WINNERS = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column in one array, and the row of each."""
    joined = lists.combine_chunks()
    sizes = np.asarray(joined.value_lengths(), np.int64)
    return np.asarray(joined.flatten(), np.int64), np.repeat(np.arange(len(sizes)), sizes)


def _best(k: int):
    """Top ``k`` of one block of candidates for one block of queries."""

    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return WINNERS.empty_table()
        candidates = candidates.sort_by("id")
        ids = np.asarray(candidates["id"])
        terms, rows = _flat(candidates["terms"])
        weights, _ = _flat(candidates["weights"])
        order = np.argsort(terms, kind="stable")
        rows, weights = rows[order], weights[order]
        found, starts = np.unique(terms[order], return_index=True)
        ends = np.r_[starts[1:], len(order)]
        postings = {t: (rows[a:b], weights[a:b]) for t, a, b in zip(found.tolist(), starts.tolist(), ends.tolist(), strict=True)}
        out_query, out_row, out_score = [], [], []
        for query, terms_, weights_ in zip(*(queries[c].to_pylist() for c in ("id", "terms", "weights")), strict=True):
            scores = np.zeros(len(ids), np.int64)
            for term, weight in zip(terms_, weights_, strict=True):
                if term in postings:
                    at, values = postings[term]
                    scores[at] += weight * values
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                least = np.partition(scores[others], len(others) - k)[len(others) - k]
                others = others[scores[others] >= least]
            top = others[np.argsort(-scores[others], kind="stable")][:k]
            out_query.append(np.full(len(top), query))
            out_row.append(ids[top])
            out_score.append(scores[top])
        return pa.table([np.concatenate(c) for c in (out_query, out_row, out_score)], schema=WINNERS)

    return run


def _blocks(rows: DataFrame, per_block: int) -> int:
    return rows.count() // per_block + 1


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` highest integer inner products.

    Both inputs hold ``id`` (long), ``terms`` (array of int, no term twice) and
    ``weights`` (array of long, one per term).  A query never meets the
    candidate of its own id.  Ties go to the smaller id, candidates that share
    no term score 0, and fewer than ``k`` candidates are all returned.  Rows
    without an id take no part; of rows that repeat an id, the smallest counts.
    Scores are 64-bit sums.  Other columns are ignored.
    """
    row = F.struct("terms", "weights")
    queries, candidates = (
        side.where("id is not null").groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*")
        for side in (queries, candidates)
    )
    q_blocks, c_blocks = _blocks(queries, QUERIES_PER_BLOCK), _blocks(candidates, CANDIDATES_PER_BLOCK)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    spread = queries.select("*", own(q_blocks).alias("q"), every(c_blocks).alias("c"))
    met = candidates.select("*", every(q_blocks).alias("q"), own(c_blocks).alias("c"))
    winners = (
        spread.groupBy("q", "c").cogroup(met.groupBy("q", "c")).applyInArrow(_best(k), "query_id long, id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return winners.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantized_rows(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Dense ``embedding`` vectors as sparse rows of floor(scale * component), named by ``vec_id``.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    cells = F.filter(
        F.transform("embedding", lambda x, i: F.struct(i.alias("term"), F.floor(x.cast("double") * scale).alias("weight"))),
        lambda cell: cell["weight"] != 0,
    )
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), cells.alias("cells")).select(
        "id", F.col("cells.term").alias("terms"), F.col("cells.weight").alias("weights")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    rows = quantized_rows(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(rows.where("id % 50 = 0"), rows, 5).withColumnRenamed("id", "vec_id")
