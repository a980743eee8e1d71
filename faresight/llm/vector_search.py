"""Exact top-k inner products by a uniform threshold, in three phases.

The score of a query and a vector is the sum of its parts over blocks of
dimensions, each of which is a list of partial scores.

1. Every query meets an eighth of the vectors. The k-th best score found there
   is a safe cutoff: the true k-th best can't be lower.
2. The cutoffs go to all tasks. Vectors too short to reach the cutoff of a
   query are passed over. Of the rest, a vector whose parts all lie below the
   cutoff divided by the number of lists can't reach it either, so only
   vectors with a part at or above that share are collected.
3. Their parts are added up, and those that reach the cutoff are ranked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from faresight.llm.storage import stored
from faresight.llm.vectors import (
    ENTRY,
    QUERIES_IN_BLOCK,
    VECTORS_IN_BLOCK,
    combined,
    entries,
    fields,
    finite,
    highest,
    in_blocks,
    inner_products,
    whole,
)

LISTS = 4
# One block of vectors in so many gives the cutoffs.
FIRST_SHARE = 8
# Queries whose scores are held at a time.
SLICE = 256
LOWEST = -(2**62)


def _blocks_of(batches):
    for batch in batches:
        for row in range(batch.num_rows):
            queries, vectors = fields(batch.column("queries"), row), fields(batch.column("vectors"), row)
            for at in range(0, len(queries["id"]), SLICE):
                yield {name: values[at : at + SLICE] for name, values in queries.items()}, vectors


def _first(k: int):
    """Phase 1: the best scores among the vectors of a block."""

    def parts(batches):
        for queries, vectors in _blocks_of(batches):
            scores = inner_products(queries["vector"], vectors["vector"])
            yield entries(queries["id"], vectors["id"], scores, highest(scores, vectors["id"], k + 1))

    return lambda batches: combined(parts(batches), k)


def within_reach(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Queries whose cutoff the longest of ``vectors`` could reach."""
    longest = np.sqrt((vectors**2).sum(axis=1).max(initial=0))
    return np.sqrt((queries**2).sum(axis=1)) * longest * (1 + 1e-9) >= cutoffs


def sufficient(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores, and which vectors have a part that allows the cutoff and reach it."""
    edges = np.linspace(0, queries.shape[1], LISTS + 1).astype(int)
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    possible = np.zeros(scores.shape, bool)
    share = -(-cutoffs // LISTS)[:, None]
    for a, b in zip(edges, edges[1:]):
        part = inner_products(queries[:, a:b], vectors[:, a:b])
        possible |= part >= share
        scores += part
    return scores, possible & (scores >= cutoffs[:, None])


def _sufficient(k: int):
    """Phases 2 and 3: entries that can reach the cutoff, then those that do."""

    def parts(batches):
        for queries, vectors in _blocks_of(batches):
            near = within_reach(queries["vector"], vectors["vector"], queries["cutoff"])
            if near.any():
                scores, chosen = sufficient(queries["vector"][near], vectors["vector"], queries["cutoff"][near])
                yield entries(queries["id"][near], vectors["id"], scores, chosen)

    return lambda batches: combined(parts(batches), k)


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Components count as ``floor(scale * x)``. The result has ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query doesn't find its own id. Vectors that are null or hold null or
    non-finite components take no part, nor do rows without an id. Of rows that
    repeat an id, each different vector counts once. All vectors must have as
    many components, and scores must fit in 62 bits.
    """

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.where(F.col(id_column).isNotNull() & finite(vector_column))
        return kept.select(F.col(id_column).cast("long").alias("id"), whole(vector_column, scale).alias("vector")).distinct()

    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks = stored(in_blocks(usable(vectors), VECTORS_IN_BLOCK, "vectors"), "vector-blocks")
    wanted = stored(usable(queries), "queries")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    some = blocks.where(F.col("vectors_block") % FIRST_SHARE == 0).select("vectors").repartition(tasks)
    pairs = some.crossJoin(stored(in_blocks(wanted, QUERIES_IN_BLOCK, "queries"), "query-blocks").select("queries"))
    first = pairs.mapInArrow(_first(k), ENTRY).distinct().withColumn("rank", F.row_number().over(place))
    cutoffs = first.where(F.col("rank") == k).select("query_id", "score")

    # A query that saw fewer than k vectors has no cutoff: all are sufficient.
    limited = wanted.join(cutoffs, wanted.id == cutoffs.query_id, "left")
    limited = limited.select("id", "vector", F.coalesce("score", F.lit(LOWEST)).alias("cutoff"))
    limited = stored(in_blocks(stored(limited, "cutoffs"), QUERIES_IN_BLOCK, "queries"), "query-blocks")
    pairs = blocks.select("vectors").repartition(tasks).crossJoin(limited.select("queries"))
    found = pairs.mapInArrow(_sufficient(k), ENTRY).distinct().withColumn("rank", F.row_number().over(place))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
