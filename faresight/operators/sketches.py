"""Approximate summaries with bounded memory per group.

Distinct counts use HyperLogLog and quantiles use Greenwald-Khanna
summaries, both merged from partial aggregates, so each group's state stays a
few kilobytes however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import month_key

# Logarithm of the registers of a distinct-count sketch: 32 KB and an error of
# about half a per cent for each group.
DISTINCT_LOG_REGISTERS = 15
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def monthly_active_customers(rides: DataFrame, log_registers: int = DISTINCT_LOG_REGISTERS) -> DataFrame:
    """``mnth``, ``active_customers``: estimated distinct booking customers per month."""
    ts, customer = F.col("booking_timestamp"), F.col("customer_id")
    return (
        rides.filter(ts.isNotNull() & customer.isNotNull())
        .groupBy(month_key(ts).alias("mnth"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(customer, log_registers)).cast("bigint").alias("active_customers"))
    )


def distance_quantiles(rides: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``vehicle_type``, ``n``, ``p25``, ``p50``, ``p75``, ``p95`` of ride distance."""
    q = F.percentile_approx("ride_distance_km", list(QUANTILES), accuracy)
    out = rides.groupBy("vehicle_type").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in QUANTILES]
    return out.select(
        "vehicle_type", "n", *[F.col("_q")[i].cast(DecimalType(8, 2)).alias(n) for i, n in enumerate(names)]
    )


def frequent_pickup_zones(rides: DataFrame, share: float = 0.01) -> DataFrame:
    """``pickup_location``, ``est_rides`` for every pickup holding at least
    ``share`` of all rows. Counts are exact: zones are few, so a grouped count
    with map-side combining is cheaper than a sketch pass and has no error."""
    counts = rides.groupBy("pickup_location").agg(F.count(F.lit(1)).alias("est_rides"))
    total = rides.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("est_rides") >= F.col("_n") * F.lit(share))
        .select("pickup_location", F.col("est_rides").cast("bigint"))
    )
