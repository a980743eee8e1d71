"""Exact distributed quantiles against numpy's linear interpolation."""

import random

import numpy as np
import pytest

from faresight.operators.quantiles import exact_quantiles

QS = [0.25, 0.5, 0.75, 0.95]


@pytest.mark.parametrize("ranges", [2, 16, 256])
def test_matches_numpy_on_skewed_ties(spark, ranges):
    rng = random.Random(5)
    rows = []
    # Group "hot": one value holds a third of the rows; "wide": many distinct
    # values; "one": a single value; "pair": two values (even count).
    for _ in range(3000):
        rows.append(("hot", 7.0 if rng.random() < 1 / 3 else float(rng.randint(-50, 50))))
        rows.append(("wide", rng.uniform(-1e6, 1e6)))
    rows += [("one", 3.5), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r.column_name: r for r in exact_quantiles(df, QS, ranges=ranges).collect()}
    for group in ("hot", "wide", "one", "pair"):
        values = np.array([v for g, v in rows if g == group])
        assert got[group].n == len(values)
        for i, q in enumerate(QS):
            assert got[group][f"q{i}"] == pytest.approx(float(np.quantile(values, q)), rel=1e-12, abs=1e-9)
