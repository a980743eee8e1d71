"""Hard negatives and the phases of the top-k search against plain loops."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from faresight.llm import hard_negatives as mining, vectors as blocks
from faresight.llm.hard_negatives import hard_negatives, slot_edges
from faresight.llm.vector_search import sufficient, within_reach
from faresight.llm.vectors import best, highest

SCHEMA = "vec_id long, embedding array<double>, label int, score string, positives int"


def mined(rows, anchor, positives=5, negatives=3):
    """[(id, vector, label)] to the expected rows, by comparing all."""
    usable = {}
    for i, v, label, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = (label, tuple(math.floor(256 * x) for x in v))
            usable[i] = min(row, usable.get(i, row))
    out = []
    for a, (label, v) in usable.items():
        if not anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in usable.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            inside = [x for x in scores if x[2] != label and 50 * -s <= 100 * -x[0] <= 95 * -s]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(inside[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("in_block", [40, 4096])
def test_hard_negatives_match_all_scores(spark, monkeypatch, in_block):
    monkeypatch.setattr(mining, "VECTORS_IN_BLOCK", in_block)
    monkeypatch.setattr(mining, "QUERIES_IN_BLOCK", in_block // 8)
    monkeypatch.setattr(blocks, "HELD_ENTRIES", 50)
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.integers(-5, 9, 5) / 16], int(random.integers(0, 4)) if i % 3 else 0, "x", 1) for i in range(400)]
    rows += [(400 + i, rows[10][1], i % 2, "copy", 1) for i in range(30)]
    rows += [(500, None, 1, "", 0), (501, [1.0] * 4 + [None], 1, "", 0), (502, [math.nan] * 5, 1, "", 0), (503, [math.inf] * 5, 1, "", 0)]
    rows += [(504, [1.0] * 5, None, "", 0), (None, [1.0] * 5, 1, "", 0), (505, [0.0] * 5, 1, "", 0), (506, [1.0] * 5, 77, "only one", 0), rows[20]]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == mined(rows, lambda i: i % 5 == 0)


def test_hard_negatives_of_nothing(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).isEmpty()


def test_slots_do_not_overlap():
    edges = slot_edges([1000, 900, 900, 400, 0, -7], 50, 95)
    inside = defaultdict(int)
    for low, up in edges:
        for score in range(low, up + 1):
            inside[score] += 1
    assert max(inside.values()) == 1
    for positive in (1000, 900, 400, 0):
        assert all(inside[s] for s in range(-(-positive // 2), 95 * positive // 100 + 1))


def test_highest_breaks_ties_by_id():
    scores = np.array([[5, 7, 5, 5, 1], [2, 2, 2, 2, 2], [9, 8, 7, 6, 5]])
    ids = np.array([40, 30, 20, 10, 5])
    assert highest(scores, ids, 2).tolist() == [
        [False, True, False, True, False],
        [False, False, False, True, True],
        [True, True, False, False, False],
    ]


def test_best_keeps_k_of_each_group():
    found = np.array([[1, 1, 1, 2, 1], [0, 0, 0, 0, 1], [9, 8, 7, 7, 7], [5, 6, 6, 1, 0]])
    assert best(found, 2).T.tolist() == [[1, 0, 7, 6], [1, 0, 8, 6], [1, 1, 7, 0], [2, 0, 7, 1]]


def test_cutoffs_lose_no_result():
    random = np.random.default_rng(5)
    queries, vectors = (random.integers(-200, 200, (n, 8)).astype(float) for n in (20, 300))
    every = (queries @ vectors.T).astype(np.int64)
    cutoffs = np.sort(every, axis=1)[:, -5]
    scores, chosen = sufficient(queries, vectors, cutoffs)
    assert (chosen == (every >= cutoffs[:, None])).all() and (scores == every).all()
    assert within_reach(queries, vectors, cutoffs).all()
    assert not within_reach(queries, vectors / 1e6, cutoffs).any()
