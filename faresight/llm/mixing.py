"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source is wanted ``target / source size`` times. The whole
part is taken as copies; what is left is a probability between 0 and 1. The
cube method turns these into 0 or 1 while it keeps two totals of the source:
the documents and the words taken. It moves the probabilities of three
documents at a time along a direction that changes neither total, until one of
them reaches 0 or 1. Two documents at most stay open in each group. They meet
those of other groups in the next round, and the last two are drawn at random.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from faresight.llm.storage import stored

# Documents that one group of the first round balances.
GROUP = 20_000
EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """How many words the mix should hold of each source.

    ``sizes`` has ``source`` and ``source_size``. In order of name (null last)
    the sources get the ``weights`` in turn and share the sum of all sizes in
    proportion. No target exceeds ``max_repeats`` times its source; what a
    source cannot give is shared among the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    # The sources that reach their limit are those with the smallest limit for
    # their weight. The level is the words per weight that the others get.
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.coalesce(level * F.col("weight"), F.col("most")), F.col("most"))
    return rows.select("source", "source_size", target.alias("target"))


def cube(chances: np.ndarray, sizes: np.ndarray, seed: int, last: bool) -> np.ndarray:
    """Chances moved to 0 or 1 with their sum and their sum of sizes kept.

    Unless ``last``, up to two stay between 0 and 1. ``last`` draws these, the
    total staying within the size of one of them.
    """
    random = np.random.default_rng(seed)
    out = np.clip(chances.astype(float), 0, 1)
    held: list[int] = []
    for i in random.permutation(np.flatnonzero((out > EDGE) & (out < 1 - EDGE))).tolist():
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        move = np.array([sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b]], float)
        if not move.any():
            move = np.array([1.0, -1.0, 0.0])
        now = out[held]
        with np.errstate(divide="ignore", invalid="ignore"):
            up = np.where(move > 0, (1 - now) / move, np.where(move < 0, -now / move, np.inf)).min()
            down = np.where(move > 0, now / move, np.where(move < 0, (now - 1) / move, np.inf)).min()
        # Each way in proportion to the other's length keeps the chances fair.
        now = now + move * (up if random.random() * (up + down) < down else -down)
        out[held] = np.where(now < EDGE, 0, np.where(now > 1 - EDGE, 1, now))
        held = [j for j in held if 0 < out[j] < 1]
    if last and len(held) == 2:
        a, b = held
        draw, both = random.random(), out[a] + out[b] > 1
        if both:
            out[a], out[b] = float(draw >= 1 - out[a]), float(not 1 - out[a] <= draw < 2 - out[a] - out[b])
        else:
            out[a], out[b] = float(draw < out[a]), float(out[a] <= draw < out[a] + out[b])
    elif last and held:
        out[held] = float(random.random() < out[held[0]])
    return out


def mixed_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes every document.

    The result has ``row`` (a hash of id and text), ``id``, ``source``,
    ``size`` (words of the text, 0 if null), ``source_size``, ``target`` and
    ``copies``. Reruns on equal rows agree. A source of empty texts has target
    0 and is not taken. Rows that repeat an id and a text are drawn each.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = docs.select(
        F.xxhash64(id_column, text_column).alias("row"),
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        size.alias("size"),
    )
    rows = stored(rows, "document-sizes")
    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "sources")
    targets = source_targets(sources, weights, max_repeats).withColumnRenamed("source", "name")
    targets = targets.join(sources.select("source", "n"), F.col("source").eqNullSafe(F.col("name"))).drop("source")
    state = rows.join(stored(targets, "targets"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = state.withColumn("whole", F.floor(times + EDGE)).withColumn("chance", F.greatest(times - F.col("whole"), F.lit(0.0)))
    state = state.withColumn("parts", F.ceil(F.col("n") / GROUP)).drop("n")

    decided = None
    while True:
        last = (state.agg(F.max("parts")).first()[0] or 1) == 1
        state = state.withColumn("part", F.pmod(F.xxhash64("row", F.lit(seed)), "parts"))
        balanced = state.groupBy("source", "part").applyInArrow(_balance(seed, last), state.schema).drop("part")
        state = stored(balanced, "balanced")
        done = state if last else state.where("chance = 0 or chance = 1")
        decided = done if decided is None else decided.unionByName(done)
        if last:
            copies = (F.col("whole") + F.col("chance")).cast("int").alias("copies")
            return decided.select("row", "id", "source", "size", "source_size", "target", copies)
        state = state.where("chance > 0 and chance < 1").withColumn("parts", F.ceil(F.col("parts") * 2 / GROUP))


def _balance(seed: int, last: bool):
    def balance(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("size", "ascending")])
        name = f"{seed} {table.column('source')[0].as_py()!r} {table.column('part')[0].as_py()} {last}"
        chances = cube(
            table.column("chance").to_numpy(), table.column("size").to_numpy(), zlib.crc32(name.encode()), last
        )
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))

    return balance


def mixed_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **options
) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Rows with equal id, text and source share the total of their copies as
    evenly as whole numbers allow.
    """
    copies = mixed_copies(docs, id_column, text_column, source_column, **options)
    copies = copies.groupBy(F.xxhash64("row", "source").alias("same")).agg(F.sum("copies").alias("total"), F.count("*").alias("n"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.xxhash64(id_column, text_column), source_column).alias("same"))
    taken = rows.join(copies.where("total > 0"), "same")
    place = F.row_number().over(Window.partitionBy("same").orderBy(F.xxhash64(F.col("doc").cast("string"))))
    share = F.floor(F.col("total") / F.col("n")) + (place <= F.col("total") % F.col("n")).cast("int")
    taken = taken.select("doc", share.cast("int").alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")
