"""Running totals over a whole table that never gather it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.operators.quantiles import DEFAULT_RANGES


def running_totals(totals: DataFrame, ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Adds ``lower``, the sum of ``amount`` over all lower values, and
    ``total``, the sum over all.

    ``totals`` holds each ``value`` once, with its ``amount``; NULL is lower
    than any value. It is read more than once, so it should come from storage.
    Approximate quantiles cut the values into ranges of similar size, which are
    summed in tasks of their own; the result doesn't depend on the cuts. Only
    these cuts, fewer than ``ranges``, pass through the driver."""
    wanted = [i / ranges for i in range(1, ranges)]
    cuts = totals.agg(F.percentile_approx("value", wanted, 10 * ranges)).first()[0] or []
    value_type = totals.schema["value"].dataType.simpleString()
    cuts = totals.sparkSession.createDataFrame([(sorted(set(cuts)),)], f"cuts array<{value_type}>")
    ranged = totals.crossJoin(F.broadcast(cuts)).withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))))
    # One row for each range.
    sums = ranged.groupBy("range").agg(F.sum("amount").alias("range_amount"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        "range",
        F.coalesce(F.sum("range_amount").over(earlier), F.lit(0)).alias("range_lower"),
        F.sum("range_amount").over(Window.partitionBy()).alias("total"),
    )
    within = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("amount").over(within), F.lit(0))
    return ranged.withColumn("lower", lower).join(F.broadcast(sums), "range").select(
        "value", "amount", (F.col("lower") + F.col("range_lower")).alias("lower"), "total"
    )
