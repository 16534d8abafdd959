"""Whitening of embedding vectors from exact integer covariances.

Vectors become whole numbers.  Each dimension's numbers are cut into bit planes,
and each plane is packed across rows into 64-bit words.  The product sum of two
dimensions is then a sum of popcounts of ANDed planes, each weighted by a power of
two.  No sum is rounded, so the outcome doesn't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
COMPONENTS = 16
#: Rows per set of bit planes: small enough for the planes to stay in a core's cache.
ROWS_AT_ONCE = 8192
#: Scaled entries beyond this magnitude count as it, so that every number fits 64 bits.
LARGEST = 2.0**50
#: A component whose share of the variance is below this holds rounding errors only.
LEAST_SHARE = 1e-13

PRODUCTS = "a int, b int, total decimal(38,0)"
PRODUCT_SCHEMA = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("total", pa.decimal128(38, 0))])
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
WHITENED_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64())]
    + [(name, pa.float64()) for name in ("whitened", "explained", "identity_error")]
)


class Whitening(NamedTuple):
    """What whitens a vector: ``n`` distinct vectors, their sums by dimension, and one column per component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors without nulls as rows of floor(SCALE * entry); what a shorter vector lacks counts as zero."""
    sizes = np.asarray(lists.value_lengths(), np.int64)
    entries = np.asarray(lists.flatten(), np.float64)
    scaled = np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64)
    if len(sizes) * dimensions == len(scaled):
        return scaled.reshape(len(sizes), dimensions)
    out = np.zeros((len(sizes), dimensions), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(scaled)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = scaled
    return out


def _narrow(rows: np.ndarray) -> Iterator[pa.Array]:
    """Each row as bytes, in the narrowest integers that hold it: equal rows give equal bytes."""
    low, high = rows.min(axis=1), rows.max(axis=1)
    width = np.full(len(rows), 8)
    for bytes_ in (4, 2, 1):
        limit = 1 << (8 * bytes_ - 1)
        width[(low >= -limit) & (high < limit)] = bytes_
    for bytes_ in np.unique(width).tolist():
        data = np.ascontiguousarray(rows[width == bytes_].astype(f"<i{bytes_}"))
        offsets = np.arange(len(data) + 1, dtype=np.int32) * (rows.shape[1] * bytes_)
        yield pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _widen(packed: pa.Array, dimensions: int) -> np.ndarray:
    out = np.empty((len(packed), dimensions), np.int64)
    for i, row in enumerate(packed.to_pylist()):
        out[i] = np.frombuffer(row, f"<i{len(row) // dimensions}")
    return out


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact product sums of all pairs of columns, as Python integers in an object array."""
    count, columns = rows.shape
    lowest = rows.min(axis=0)
    shifted = (rows - lowest).astype(np.uint64)
    padded = np.zeros((columns, -(-count // 64) * 64), np.uint64)
    padded[:, :count] = shifted.T
    width = int(shifted.max()).bit_length()
    kind = np.int64 if 2 * width + count.bit_length() < 62 else object
    products = np.zeros((columns, columns), kind)
    planes = []
    for bit in range(width):
        bits = ((padded >> np.uint64(bit)) & np.uint64(1)).astype(np.uint8)
        held = np.flatnonzero(bits.any(axis=1))
        planes.append((held, np.packbits(bits[held], axis=1).view(np.uint64)))
    for high, (ours, left) in enumerate(planes):
        for low, (theirs, right) in enumerate(planes[: high + 1]):
            both = np.empty((len(ours), len(theirs)), np.int64)
            for i, words in enumerate(left):
                both[i] = np.bitwise_count(words & right).sum(axis=1, dtype=np.uint32)
            weighted = both.astype(kind) << (high + low)
            products[np.ix_(ours, theirs)] += weighted
            if low < high:
                products[np.ix_(theirs, ours)] += weighted.T
    sums, least = shifted.sum(axis=0, dtype=object), lowest.astype(object)
    return products.astype(object) + np.outer(sums, least) + np.outer(least, sums) + count * np.outer(least, least)


def _distinct_rows(vectors: DataFrame, dimensions: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for packed in _narrow(whole_numbers(batch.column(0), dimensions)):
                    yield pa.record_batch([packed], names=["packed"])

    return vectors.select("embedding").mapInArrow(run, "packed binary").distinct()


def _product_sums(distinct: DataFrame, dimensions: int) -> np.ndarray:
    """Product sums over all rows, with a column of ones at the end that yields the sums and the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = _widen(batch.column(0).slice(start, ROWS_AT_ONCE), dimensions)
                total += cross_products(np.c_[rows, np.ones(len(rows), np.int64)])
        a, b = np.triu_indices(dimensions + 1)
        if total[-1, -1]:
            yield pa.record_batch([a.astype(np.int32), b.astype(np.int32), total[a, b].tolist()], schema=PRODUCT_SCHEMA)

    # One row for each pair of dimensions, however many vectors there are.
    sums = distinct.mapInArrow(run, PRODUCTS).groupBy("a", "b").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((dimensions + 1, dimensions + 1), object)
    for a, b, total in sums:
        out[a, b] = out[b, a] = int(total)
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``vectors`` (``embedding``, all entries finite), each distinct one counting once.

    The covariance is centred in whole numbers and only then turned into
    floating point.  Returns None if there is no vector with an entry.
    """
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if not dimensions:
        return None
    sums = _product_sums(_distinct_rows(vectors, dimensions), dimensions)
    n, totals = sums[-1, -1], sums[-1, :-1]
    centred = n * sums[:-1, :-1] - np.outer(totals, totals)
    covariance = (centred / (n * n)).astype(np.float64)
    values, columns = np.linalg.eigh(covariance)
    values, columns = values[::-1][:components], columns[:, ::-1][:, :components]
    trace = float(sum(centred.diagonal()) / (n * n))
    explained = values / trace if trace else np.zeros(len(values))
    varies = explained > LEAST_SHARE
    projection = np.full(columns.shape, np.nan)
    projection[:, varies] = columns[:, varies] / np.sqrt(values[varies])
    used = projection[:, varies]
    error = np.abs(used.T @ covariance @ used - np.eye(used.shape[1])).max(initial=0.0)
    return Whitening(n, totals, projection, np.where(varies, explained, 0.0), float(error))


def _deviations(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * row - sums, exactly: in 64 bits where that suffices, else in Python integers."""
    largest = max(int(np.abs(rows).max(initial=0)) * n, *(abs(s) for s in sums))
    kind = np.int64 if largest < 2**62 else object
    return rows.astype(kind) * n - sums.astype(kind)


def _squares(deviations: np.ndarray) -> list[int | None]:
    """Sum of squares of each row; None where it exceeds a long."""
    largest = int(np.abs(deviations).max(initial=0))
    if largest**2 * deviations.shape[1] < 2**63:
        return (deviations * deviations).sum(axis=1).tolist()
    exact = (deviations.astype(object) ** 2).sum(axis=1)
    return [int(e) if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each of ``vectors`` (``vec_id, embedding``, all entries finite) and component of ``model``.

    ``whitened`` is the vector's coordinate in units of the component's standard
    deviation, null for a component that has none.  ``deviation`` is the squared
    distance from the mean, times the square of ``n``; null if beyond a long.
    """
    dimensions, width = model.projection.shape
    numbers = np.arange(1, width + 1, dtype=np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                away = _deviations(whole_numbers(part.column(1), dimensions), model.n, model.sums)
                whitened = ((away / model.n).astype(np.float64) @ model.projection).ravel()
                rows = np.repeat(np.arange(part.num_rows), width)
                yield pa.record_batch(
                    [
                        part.column(0).take(pa.array(rows)),
                        np.tile(numbers, part.num_rows),
                        np.full(len(rows), model.n),
                        pa.array(_squares(away), pa.int64()).take(pa.array(rows)),
                        pa.array(whitened, mask=np.isnan(whitened)),
                        np.tile(model.explained, part.num_rows),
                        np.full(len(rows), model.identity_error),
                    ],
                    schema=WHITENED_SCHEMA,
                )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, WHITENED)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are not null and hold only finite entries."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(finite)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of a folder's embeddings in its first 16 whitened components."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    model = fit(vectors)
    return whiten(vectors, model) if model else spark.createDataFrame([], WHITENED)
