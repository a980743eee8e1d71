"""Hard negatives: rows of another label that score just below a positive.

Every positive of an anchor opens a window of scores, and the windows of one
anchor overlap. Their upper limits cut the scores into disjoint slots:

1. The positives are found among the rows of the anchor's own label.
2. Their upper limits, in descending order, are the edges of the slots. While
   a task goes over its vectors, it keeps the best few of each slot; the same
   is done once more for the entries of all tasks.
3. A window holds the slots from its own downwards. Read in descending order,
   the entries of these slots give the best of every window, so no window
   looks at the vectors again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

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

# Anchors whose scores are held at a time.
SLICE = 256
NONE = -(2**62)


def slot_edges(scores: list[int], lowest: int, highest_percent: int) -> list[tuple[int, int]]:
    """The least and largest score of each slot, for positives in descending order.

    A slot reaches from its positive's upper limit to just above the next one,
    and not below the lower limit of its own window: the windows above it end
    higher still.
    """
    upper = [highest_percent * s // 100 for s in scores]
    lower = [-(-lowest * s // 100) for s in scores]
    return [(max(low, below + 1), up) for low, up, below in zip(lower, upper, [*upper[1:], NONE])]


def _positives(k: int):
    """The best rows of the same label, for blocks of one label each."""

    def parts(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, others = fields(batch.column("anchors"), row), fields(batch.column("vectors"), row)
                for at in range(0, len(anchors["id"]), SLICE):
                    ids = anchors["id"][at : at + SLICE]
                    scores = inner_products(anchors["vector"][at : at + SLICE], others["vector"])
                    yield entries(ids, others["id"], scores, highest(scores, others["id"], k + 1))

    return lambda batches: combined(parts(batches), k)


def _negatives(k: int, lowest: int, highest_percent: int):
    """The best rows of other labels in each slot."""

    def parts(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, others = fields(batch.column("anchors"), row), fields(batch.column("vectors"), row)
                for at in range(0, len(anchors["id"]), SLICE):
                    part = slice(at, at + SLICE)
                    scores = inner_products(anchors["vector"][part], others["vector"])
                    different = anchors["label"][part, None] != others["label"][None, :]
                    edges = [slot_edges(s, lowest, highest_percent) for s in anchors["positive_scores"][part]]
                    for slot in range(max(map(len, edges))):
                        low, up = np.array([e[slot] if slot < len(e) else (1, 0) for e in edges]).T[:, :, None]
                        inside = different & (scores >= low) & (scores <= up)
                        if inside.any():
                            chosen = inside & highest(np.where(inside, scores, NONE), others["id"], k)
                            yield entries(anchors["id"][part], others["id"], scores, chosen, slot)

    return lambda batches: combined(parts(batches), k)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest_percent: int = 95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 256,
) -> DataFrame:
    """Hard negatives for the ``positives`` best partners of every anchor.

    ``anchors`` is a condition on ``rows``. A score is the inner product of
    vectors whose components count as ``floor(scale * x)``; higher scores come
    first, ties go to the smaller id. An anchor's positives are the first rows
    of its own label, itself left out. For each, the first ``negatives`` rows
    of other labels count that score from ``lowest`` to ``highest_percent`` % of
    the positive. The result has ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, label or vector take no part, nor do vectors with null
    or non-finite components. Where an id repeats, its row with the smallest
    label and vector counts. An anchor without positives or a positive without
    negatives has no row, and an empty table gives none. Other columns are
    ignored. All vectors need as many components, and a hundred times a score
    must fit in 62 bits.
    """
    kept = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("vector"))
    kept = kept.groupBy("id").agg(F.min(F.struct("label", whole("vector", scale).alias("vector"), "anchor")).alias("row"))
    kept = stored(kept.select("id", "row.*"), "labelled-vectors")
    chosen = kept.where("anchor").select("id", "label", "vector")

    # A label of any size is cut into blocks, and its anchors meet each of them.
    sizes = kept.groupBy("label").agg(F.ceil(F.count("*") / VECTORS_IN_BLOCK).alias("parts"))
    dealt = kept.join(sizes, "label").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    vectors = dealt.groupBy("label", "part").agg(F.collect_list(F.struct("id", "vector")).alias("vectors"))
    share = F.pmod(F.xxhash64("id"), F.ceil(F.col("parts") * VECTORS_IN_BLOCK / QUERIES_IN_BLOCK))
    own = chosen.join(sizes, "label").groupBy("label", "parts", share.alias("share"))
    own = own.agg(F.collect_list(F.struct("id", "vector")).alias("anchors"))
    own = own.select("label", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "anchors")
    found = own.join(vectors, ["label", "part"]).select("anchors", "vectors").mapInArrow(_positives(positives), ENTRY)
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(place)).where(F.col("place") <= positives)
    partners = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("positives"))
    partners = stored(partners, "positives")

    limits = chosen.join(partners, chosen.id == partners.query_id).select(
        "id", "label", "vector", F.col("positives.score").alias("positive_scores")
    )
    blocks = in_blocks(kept.select("id", "label", "vector"), VECTORS_IN_BLOCK, "vectors")
    blocks = stored(blocks, "vector-blocks").select("vectors").repartition(4 * rows.sparkSession.sparkContext.defaultParallelism)
    pairs = blocks.crossJoin(stored(in_blocks(limits, QUERIES_IN_BLOCK, "anchors"), "anchor-blocks").select("anchors"))
    found = pairs.mapInArrow(_negatives(negatives, lowest, highest_percent), ENTRY)
    place = Window.partitionBy("query_id", "slot").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(place)).where(F.col("place") <= negatives)
    descending = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "score")))
    slots = found.groupBy("query_id").agg(descending.alias("slots"))

    windows = partners.join(slots, "query_id").select("query_id", F.explode("positives").alias("positive"), "slots")
    within = F.filter("slots", lambda x: x["score"] * 100 <= F.col("positive.score") * highest_percent)
    within = F.filter(F.slice(within, 1, negatives), lambda x: x["score"] * 100 >= F.col("positive.score") * lowest)
    windows = windows.select("query_id", "positive", F.posexplode(within).alias("at", "negative"))
    return windows.select(
        F.col("query_id").alias("anchor_id"),
        F.col("positive.vec_id").alias("positive_id"),
        (F.col("at") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
