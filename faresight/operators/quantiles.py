"""Exact quantiles, interpolated between the two nearest ranks, computed
without gathering a column's values in one task.

1. Values are counted per distinct value (map-side combined).
2. Approximate quantiles give up to ``ranges`` boundaries per column, which
   split the values into ranges of similar size. Only these boundaries are
   brought to the driver.
3. A table of per-range counts (columns x ranges rows) gives each range's
   first rank, and so the range holding each wanted rank.
4. Only the ranges holding a wanted rank are ordered, each in its own task,
   to read off the values at those ranks.

The answer does not depend on the boundaries; they only spread the work.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def _boundaries(counted: DataFrame, group: str, ranges: int) -> dict:
    """Approximate quantiles of the distinct values: ranges then hold similar
    numbers of distinct values, which is what each range's task orders."""
    qs = [i / ranges for i in range(1, ranges)]
    rows = counted.groupBy(group).agg(F.percentile_approx("value", qs, 10 * ranges).alias("b")).collect()
    return {r[group]: sorted(set(r["b"])) for r in rows}


def exact_quantiles(
    long_values: DataFrame,
    quantiles: list[float],
    group: str = "column_name",
    ranges: int = DEFAULT_RANGES,
    counts: str | None = None,
) -> DataFrame:
    """``group``, ``n``, and one column ``q<i>`` per quantile, for a table of
    (``group``, ``value``) with NULL values already removed, or of
    (``group``, ``value``, ``counts``) already counted per distinct value. A
    quantile sits at position ``q * (n - 1)`` counted from 0, interpolated
    linearly between its neighbours."""
    spark = long_values.sparkSession
    if counts is None:
        counted = long_values.groupBy(group, "value").agg(F.count(F.lit(1)).alias("cnt"))
    else:
        counted = long_values.select(group, "value", F.col(counts).alias("cnt"))
    bounds = _boundaries(counted, group, ranges)
    value_type = long_values.schema["value"].dataType.simpleString()
    group_type = long_values.schema[group].dataType.simpleString()
    bound_df = spark.createDataFrame(list(bounds.items()), f"{group} {group_type}, bounds array<{value_type}>")
    qlit = [F.lit(Decimal(str(q))) for q in quantiles]
    # The boundary table has one row per group with at most ``ranges`` values.
    ranged = counted.join(F.broadcast(bound_df), group).withColumn(
        "rng", F.size(F.filter("bounds", lambda b: b < F.col("value")))
    ).drop("bounds")
    per_range = ranged.groupBy(group, "rng").agg(F.sum("cnt").alias("range_n"))
    w = Window.partitionBy(group).orderBy("rng")
    per_range = per_range.select(
        group, "rng", "range_n",
        (F.sum("range_n").over(w) - F.col("range_n")).alias("start"),
        F.sum("range_n").over(Window.partitionBy(group)).alias("n"),
    )
    targets = per_range.select(
        group, "n", "rng", "start", "range_n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("qi"), F.lit(k).alias("side"),
                     (F.floor if k == 0 else F.ceil)(qlit[i] * (F.col("n") - 1)).cast("bigint").alias("rank"))
            for i in range(len(quantiles)) for k in (0, 1)
        ])).alias("t"),
    ).filter((F.col("t.rank") >= F.col("start")) & (F.col("t.rank") < F.col("start") + F.col("range_n")))
    wanted_ranges = targets.select(group, "rng").distinct()
    within = Window.partitionBy(group, "rng").orderBy("value")
    located = (
        ranged.join(wanted_ranges, [group, "rng"], "left_semi")
        .withColumn("upto", F.sum("cnt").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(targets.select(group, "rng", "start", "n", "t.*"), [group, "rng"])
        .withColumn("_offset", F.col("rank") - F.col("start"))
        .filter((F.col("_offset") < F.col("upto")) & (F.col("_offset") >= F.col("upto") - F.col("cnt")))
    )
    picked = located.groupBy(group, "n", "qi").agg(
        F.max(F.when(F.col("side") == 0, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col("value"))).alias("hi"),
    )
    position = F.element_at(F.array(*qlit), F.col("qi") + 1) * (F.col("n") - 1)
    exact = picked.select(
        group, "n", "qi",
        (F.col("lo") + (F.col("hi") - F.col("lo")) * (position - F.floor(position))).alias("v"),
    )
    return exact.groupBy(group, "n").pivot("qi", list(range(len(quantiles)))).agg(F.first("v")).select(
        group, F.col("n").cast("bigint").alias("n"), *[F.col(str(i)).alias(f"q{i}") for i in range(len(quantiles))]
    )
