"""Packing documents into training sequences, as a cutting-stock problem.

Documents are cut into pieces of full sequences and one rest. Pieces are
grouped by length into classes, and a pattern says how many pieces of each
class share a sequence. Column generation finds the patterns: a linear program
over the patterns so far gives each class a price, and a knapsack over these
prices finds the pattern that would help most, until none does. The patterns
are used a whole number of times; what remains is packed largest first. This
works on the counts of the classes alone, however many documents there are.
Each piece then finds its sequence from its rank within its class.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from faresight.llm.encoding import encoder
from faresight.llm.storage import stored
from faresight.llm.token_files import checksum, id_lists

# Lengths are rounded up to this part of a sequence for the linear program.
CLASSES = 256
ROWS = 500


def best_pattern(prices: np.ndarray, widths: np.ndarray, capacity: int) -> np.ndarray:
    """How many items of each width make up the most valuable load."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = widths <= room
        values = np.where(fits, best[np.maximum(room - widths, 0)] + prices, -1.0)
        i = int(values.argmax())
        if values[i] > best[room - 1] + 1e-12:
            best[room], last[room] = values[i], i
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(widths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= widths[last[room]]
    return counts


def patterns(demand: dict[int, int], capacity: int, rounds: int = 4_000) -> list[tuple[dict[int, int], int]]:
    """Patterns ({width: items}) and how often each is used, for all of ``demand``."""
    widths = np.array(sorted(w for w, n in demand.items() if n), int)
    if not len(widths):
        return []
    need = np.array([demand[w] for w in widths.tolist()], float)
    basis = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    for step in range(rounds):
        column = best_pattern(inverse.sum(axis=0), widths, capacity)
        if inverse.sum(axis=0) @ column <= 1 + 1e-7:
            break
        change, used = inverse @ column, np.maximum(inverse @ need, 0)
        ratios = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        basis[:, out] = column
        if step % 50 == 49:
            inverse = np.linalg.inv(basis)
        else:
            row = inverse[out] / change[out]
            inverse = inverse - np.outer(change, row)
            inverse[out] = row
    times = np.floor(np.maximum(np.linalg.solve(basis, need), 0) + 1e-6).astype(int)
    left = need.astype(int)
    out = []
    for column, n in zip(basis.T.astype(int), times.tolist()):
        n = min([n, *(left[column > 0] // column[column > 0]).tolist()])
        if n:
            left -= n * column
            out.append(({int(w): int(c) for w, c in zip(widths, column) if c}, n))
    rest: Counter = Counter()
    while left.any():
        room, load = capacity, {}
        for i in range(len(widths) - 1, -1, -1):
            if c := min(int(left[i]), room // int(widths[i])):
                load[int(widths[i])] = c
                left[i] -= c
                room -= c * int(widths[i])
        rest[tuple(load.items())] += 1
    return out + [(dict(load), n) for load, n in rest.items()]


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, special_as_text: bool) -> DataFrame:
    """The pieces of all documents, numbered within each task and class."""
    step = max(1, length // CLASSES)

    def cut(batches):
        part, seen = TaskContext.get().partitionId(), Counter()
        encoded = encoder(tokenizer, end_id, special_as_text)
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                out, ids = [], []
                for at, text in enumerate(rows.column("text").to_pylist()):
                    tokens = encoded(text)
                    for start in range(0, len(tokens), length):
                        piece = tokens[start : start + length]
                        width = -(-len(piece) // step)
                        out.append((at, start, len(piece), checksum(piece), len(tokens), part, width, seen[width]))
                        ids.append(piece)
                        seen[width] += 1
                at, *columns = (pa.array(x, pa.int64()) for x in zip(*out))
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "width", "place", "ids"]
                yield pa.RecordBatch.from_arrays([rows.column("id").take(at), *columns, id_lists(ids)], names)

    kind = docs.schema["id"].dataType.simpleString()
    numbers = "start long, length long, ids_crc32 long, doc_tokens long, part long, width long, place long"
    return docs.mapInArrow(cut, f"id {kind}, {numbers}, ids array<int>")


def packed(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
    special_as_text: bool = True,
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Texts are encoded and end with ``end_id``; a null text has only the end.
    The result has the id, ``start`` and ``length`` of the piece in its
    document, ``doc_tokens``, ``ids`` with their checksum ``ids_crc32``,
    ``sequence_id`` (from 0 without gaps) and ``offset`` (the place in the
    sequence, without gaps from 0). Sequences hold at most ``length`` ids. Rows
    that repeat an id are packed each. See ``TextEncoder`` for
    ``special_as_text``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = stored(_pieces(texts, tokenizer, end_id, length, special_as_text), "pieces")
    counts = stored(pieces.groupBy("width", "part").agg(F.count("*").alias("n")), "piece-counts")
    before = Window.partitionBy("width").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("width", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    # One row for each class: at most CLASSES of them, or as many as lengths.
    demand = {r.width: r.n for r in counts.groupBy("width").agg(F.sum("n").alias("n")).collect()}
    rows, used, sequence = [], Counter(), 0
    for pattern, times in patterns(demand, length // max(1, length // CLASSES)):
        for width, items in pattern.items():
            rows.append((width, used[width], used[width] + items * times, items, sequence))
            used[width] += items * times
        sequence += times
    plan = spark.createDataFrame(rows, "width long, low long, high long, items long, sequence long")

    ranked = pieces.join(firsts, ["width", "part"]).withColumn("rank", F.col("first") + F.col("place"))
    found = ranked.join(F.broadcast(plan), "width").where("rank >= low and rank < high")
    found = found.withColumn("sequence_id", F.expr("sequence + (rank - low) div items"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return found.select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "ids",
        "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )
