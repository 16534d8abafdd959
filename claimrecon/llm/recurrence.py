"""Find keys that occur more than once across all documents.

Documents turn into (position, 64-bit key) entries.  Chunks of documents pack
their entries into binary blocks, one for each slice of the key space, so an
entry costs about five bytes in the shuffle.  A task per slice compares the
blocks, and the positions that recur go back to their chunk, which knows the
documents.  Keys that recur within a chunk are settled there and leave it once,
so a key that a third of all documents hold stays as small as any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_POSITIONS = 1_000_000
SLICE_BYTES = 32_000_000
_HALF = np.uint64(32)

BLOCKS = "slice int, chunk long, keys binary, positions binary, marked binary, owners binary, texts binary, lengths binary"
BLOCK_SCHEMA = pa.schema(
    [("slice", pa.int32()), ("chunk", pa.int64())]
    + [(name, pa.binary()) for name in ("keys", "positions", "marked", "owners", "texts", "lengths")]
)
FOUND = "doc_id long, text_key long, length long, found binary"
FOUND_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text_key", pa.int64()), ("length", pa.int64()), ("found", pa.binary())]
)


class Entries(NamedTuple):
    """Keys of one document at ascending ``positions`` below ``length``."""

    length: int
    positions: np.ndarray
    keys: np.ndarray
    marked: np.ndarray | None = None


def _pack(positions: np.ndarray) -> bytes:
    """Ascending positions as byte planes of their gaps: the upper planes are almost all zero."""
    gaps = np.diff(positions, prepend=0).astype("<u4")
    return gaps.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _recurring(keys: np.ndarray, marked: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have another marked entry of their key; which marked entry is the first of its key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(keys)])
    again, first = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if marked is None:
        again[order] = np.repeat(sizes > 1, sizes)
        first[order[starts]] = True
    elif len(keys):
        flags = marked[order]
        before = np.cumsum(flags) - flags
        counts = np.add.reduceat(flags.astype(np.int64), starts)
        again[order] = np.repeat(counts, sizes) - flags > 0
        first[order] = flags & (before == np.repeat(before[starts], sizes))
    return again, first


def _later(keys: np.ndarray, owners: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an earlier entry of their key, by (owner, position); which are the first.

    Entries of equal key, owner and position come from a row delivered twice;
    they are first together.
    """
    order = np.lexsort((positions, owners, keys))
    k, o, p = keys[order], owners[order], positions[order]
    starts = np.flatnonzero(np.r_[True, k[1:] != k[:-1]]) if len(k) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(k)])
    later, first = np.zeros(len(k), bool), np.zeros(len(k), bool)
    later[order] = (o != np.repeat(o[starts], sizes)) | (p != np.repeat(p[starts], sizes))
    first[order[starts]] = True
    return later, first


def _row(slice_: int, chunk: int, **blocks: bytes) -> dict:
    return {"slice": slice_, "chunk": chunk, **blocks}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _scatter(entries_of: Callable[..., Entries], slices: int, only_later: bool):
    """Pack chunks of documents into one block per slice."""

    def pack(chunk: int, docs: list[tuple[int, int, Entries]]) -> pa.RecordBatch:
        lengths = np.array([e.length for _, _, e in docs], np.int64)
        offsets = np.cumsum(lengths) - lengths
        sizes = [len(e.keys) for _, _, e in docs]
        keys = np.concatenate([e.keys for _, _, e in docs])
        within = np.concatenate([e.positions for _, _, e in docs]).astype(np.int64)
        positions = within + np.repeat(offsets, sizes)
        owners = np.repeat(np.array([d for d, _, _ in docs], np.int64), sizes)
        marked = None
        if only_later:
            settled, first = _later(keys, owners, within)
        else:
            if docs[0][2].marked is not None:
                marked = np.concatenate([e.marked for _, _, e in docs])
            settled, first = _recurring(keys, marked)
        home = chunk % slices
        rows = [
            _row(
                home,
                chunk,
                owners=np.array([d for d, _, _ in docs], "<i8").tobytes(),
                texts=np.array([t for _, t, _ in docs], "<i8").tobytes(),
                lengths=lengths.astype("<i8").tobytes(),
            )
        ]
        if settled.any():
            rows.append(_row(home, chunk, positions=_pack(positions[settled])))
        sent = np.flatnonzero(~settled | first)
        target = ((keys[sent] >> _HALF) * np.uint64(slices)) >> _HALF
        order = np.argsort(target.astype(np.uint16 if slices < 65536 else np.uint32), kind="stable")
        sent, target = sent[order], target[order]
        bounds = np.flatnonzero(np.r_[True, target[1:] != target[:-1], True]) if len(sent) else []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            part = sent[low:high]
            block = {"positions": _pack(positions[part])}
            if only_later:
                block |= {
                    "keys": keys[part].astype("<u8").tobytes(),
                    "owners": owners[part].astype("<i8").tobytes(),
                    "marked": within[part].astype("<u4").tobytes(),
                }
            else:
                block["keys"] = keys[part].astype("<u4").tobytes()
                if marked is not None:
                    block["marked"] = np.packbits(marked[part]).tobytes()
            rows.append(_row(int(target[low]), chunk, **block))
        return _batch(rows, BLOCK_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        docs: list[tuple[int, int, Entries]] = []
        held = 0
        for batch in batches:
            doc_ids, text_keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rest = batch.columns[2:]
            for i in range(batch.num_rows):
                found = entries_of(*(c[i].as_py() for c in rest))
                docs.append((doc_ids[i], text_keys[i], found))
                held += found.length + 100
                if held >= CHUNK_POSITIONS:
                    yield pack(chunk, docs)
                    chunk, docs, held = chunk + 1, [], 0
        if docs:
            yield pack(chunk, docs)

    return run


def _match(only_later: bool):
    """Compare the blocks of one slice; blocks without keys pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, keys, positions, marked, owners = [], [], [], [], []
        for batch in batches:
            has_keys = batch.column("keys").is_valid()
            yield batch.filter(pc.invert(has_keys))
            for row in batch.filter(has_keys).to_pylist():
                at = _unpack(row["positions"])
                chunks.append((row["chunk"], len(at)))
                keys.append(np.frombuffer(row["keys"], "<u8" if only_later else "<u4"))
                positions.append(at.astype(np.uint32))
                if only_later:
                    owners.append(np.frombuffer(row["owners"], "<i8"))
                    marked.append(np.frombuffer(row["marked"], "<u4"))
                elif row["marked"] is not None:
                    marked.append(np.unpackbits(np.frombuffer(row["marked"], np.uint8), count=len(at)).astype(bool))
        if not keys:
            return
        all_keys = np.concatenate(keys)
        all_marked = np.concatenate(marked) if marked else None
        if only_later:
            hit, _ = _later(all_keys, np.concatenate(owners), all_marked)
        else:
            hit, _ = _recurring(all_keys, all_marked)
        low, rows = 0, []
        for (chunk, size), at in zip(chunks, positions, strict=True):
            found = at[hit[low : low + size]]
            low += size
            if len(found):
                rows.append(_row(0, chunk, positions=_pack(found.astype(np.int64))))
        if rows:
            yield _batch(rows, BLOCK_SCHEMA)

    return run


def _resolve(table: pa.Table) -> pa.Table:
    """Turn one chunk's recurring positions into positions of its documents."""
    blocks = table.to_pylist()
    docs = next(b for b in blocks if b["lengths"] is not None)
    found = [_unpack(b["positions"]) for b in blocks if b["positions"] is not None]
    at = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    lengths = np.frombuffer(docs["lengths"], "<i8")
    ends = np.cumsum(lengths)
    cuts = np.searchsorted(at, np.r_[0, ends])
    starts = ends - lengths
    rows = [(at[a:b] - s).astype("<u4").tobytes() for a, b, s in zip(cuts[:-1], cuts[1:], starts, strict=True)]
    return pa.table(
        [np.frombuffer(docs["owners"], "<i8"), np.frombuffer(docs["texts"], "<i8"), lengths, pa.array(rows, pa.binary())],
        schema=FOUND_SCHEMA,
    )


def slices_for(docs: DataFrame, column: str = "text") -> int:
    """How many slices keep each under about 32 MB of text, and at least the session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SLICE_BYTES + 1)


def recurring(docs: DataFrame, entries_of: Callable[..., Entries], slices: int, only_later: bool = False) -> DataFrame:
    """Positions of each document whose key occurs elsewhere.

    ``docs`` holds ``doc_id`` and ``text_key`` (neither null), then the columns
    that ``entries_of`` takes.  An entry is found if another marked entry (any,
    where the function marks none) has its key; with ``only_later``, if an
    entry with its key comes earlier by (doc_id, position).  Without
    ``only_later``, keys are compared by half their bits within a slice, so
    about one in a thousand entries is found by chance: use it to select
    candidates.  Returns ``doc_id, text_key, length, found``, with ``found``
    the positions as little-endian 32-bit integers; a row delivered twice
    returns once.
    """
    blocks = docs.mapInArrow(_scatter(entries_of, slices, only_later), BLOCKS)
    matched = blocks.repartitionById(slices, F.col("slice")).mapInArrow(_match(only_later), BLOCKS)
    found = matched.groupBy("chunk").applyInArrow(_resolve, FOUND)
    return found.groupBy("doc_id", "text_key").agg(F.max("length").alias("length"), F.max("found").alias("found"))
