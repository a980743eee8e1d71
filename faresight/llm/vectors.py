"""Blocks of integer vectors, their exact inner products and the best of them.

Queries and vectors are packed into blocks of rows. Each pair of blocks is one
piece of work, so neither side has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

VECTORS_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 1024
# Entries that a task holds before it drops those that others beat.
HELD_ENTRIES = 1 << 20
# Sums below this are exact in double precision.
EXACT = 2.0**53

ENTRY = "query_id long, slot int, vec_id long, score long"


def finite(vector: str) -> Column:
    """Whether a vector has only finite components."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & inside


def whole(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def in_blocks(rows: DataFrame, per_block: int, name: str) -> DataFrame:
    """``rows``, with an ``id``, packed into arrays of about ``per_block`` structs."""
    n = max(1, -(-rows.count() // per_block))
    block = F.pmod(F.xxhash64("id"), F.lit(n)).alias(f"{name}_block")
    return rows.groupBy(block).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def fields(column: pa.Array, row: int) -> dict[str, np.ndarray]:
    """The fields of an array of structs in one row; vectors become a matrix."""
    structs = column.slice(row, 1).flatten()
    out = {}
    for name, values in zip([f.name for f in structs.type], structs.flatten()):
        if name == "vector":
            out[name] = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        elif pa.types.is_list(values.type):
            out[name] = values.to_pylist()
        else:
            out[name] = values.to_numpy(zero_copy_only=False)
    return out


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of two matrices."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    kind = np.float64 if largest < EXACT else np.int64
    return (queries.astype(kind, copy=False) @ vectors.astype(kind, copy=False).T).astype(np.int64)


def entries(query_ids: np.ndarray, vector_ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray, slot: int = 0) -> np.ndarray:
    """The ``chosen`` scores as columns of (query, slot, vector, score), without a vector's own."""
    q, v = np.nonzero(chosen & (query_ids[:, None] != vector_ids[None, :]))
    return np.stack([query_ids[q], np.full(len(q), slot), vector_ids[v], scores[q, v]]).astype(np.int64)


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest different entries of each query and slot, ties to the smaller vector."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.ones(found.shape[1], bool)
    new[1:] = (found[:, 1:] != found[:, :-1]).any(axis=0)
    found = found[:, new]
    first = np.ones(found.shape[1], bool)
    first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    place = np.arange(found.shape[1])
    return found[:, place - np.maximum.accumulate(np.where(first, place, 0)) < k]


def combined(parts: Iterator[np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """The best entries of a task, merged while it works."""

    def batch(found: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(found[0]), pa.array(found[1].astype(np.int32)), pa.array(found[2]), pa.array(found[3])]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "slot", "vec_id", "score"])

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.shape[1]
        if size > HELD_ENTRIES:
            kept = best(np.concatenate(held, axis=1), k)
            held, size = [kept], kept.shape[1]
            if size > HELD_ENTRIES // 2:
                yield batch(kept)
                held, size = [], 0
    if held:
        yield batch(best(np.concatenate(held, axis=1), k))


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Marks the ``k`` highest scores of each row, ties to the smaller id."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    last = np.partition(scores, -k, axis=1)[:, -k, None]
    chosen = scores >= last
    tied = np.flatnonzero(chosen.sum(axis=1) > k)
    if len(tied):
        above, order = scores[tied] > last[tied], np.argsort(ids, kind="stable")
        equal = (scores[tied] == last[tied])[:, order]
        left = k - above.sum(axis=1, keepdims=True)
        above[:, order] |= equal & (np.cumsum(equal, axis=1) <= left)
        chosen[tied] = above
    return chosen
