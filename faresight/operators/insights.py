"""Notebook insights over the joined frame of cleaned rides and their status.

These follow the notebook conventions: NULL group keys are dropped, an empty
sum is 0, unrounded figures are given to 6 decimal places, and grouped
results come sorted by their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import (
    CANCELLED,
    INCOMPLETE,
    count_where,
    mean_half_up,
    pct_half_up,
    ratio_half_up,
    status_is,
)
from faresight.operators.features import delay_all
from faresight.schemas import STATUS_DETAIL_COLUMNS

D = DecimalType
REVENUE = D(20, 3)


def rides_with_status(rides: DataFrame, ride_status: DataFrame) -> DataFrame:
    """Every ride with its status details (NULL when unmatched) and the delay
    on every row. A NULL booking id matches the status row whose id is NULL.

    Both sides hold one row per booking, so the join never multiplies rows.
    Known ids use a plain equi-join on ``booking_id``, which reuses the hash
    partitioning both deduplications already produced instead of shuffling
    again; the NULL id, at most one row a side, is joined on its own."""
    known = F.col("booking_id").isNotNull()
    details = ["booking_id", *STATUS_DETAIL_COLUMNS]
    with_id = rides.filter(known).join(ride_status.filter(known).select(*details), "booking_id", "left")
    without_id = rides.filter(~known).join(
        ride_status.filter(~known).select(*STATUS_DETAIL_COLUMNS), how="left"
    )
    columns = [*rides.columns, *STATUS_DETAIL_COLUMNS]
    return with_id.select(*columns).unionByName(without_id.select(*columns)).transform(delay_all)


def _paid_sum() -> F.Column:
    return F.coalesce(F.sum("final_paid_amount"), F.lit(0)).cast(REVENUE)


def business_overview(joined: DataFrame) -> DataFrame:
    """One row: revenue (0 when none), bookings, cancellation and incomplete
    rates, and mean delay over all statuses; rates and mean to 6 places."""
    n = F.count(F.lit(1))
    delay = F.col("delay_min")
    return joined.agg(
        _paid_sum().alias("total_revenue"),
        n.cast("bigint").alias("total_rides"),
        pct_half_up(count_where(status_is(CANCELLED)), n, 6, D(20, 6)).alias("cancellation_rate_pct"),
        pct_half_up(count_where(status_is(INCOMPLETE)), n, 6, D(20, 6)).alias("incomplete_rate_pct"),
        mean_half_up(F.sum(delay), F.count(delay), 6, D(20, 6), D(20, 0)).alias("avg_delay_min"),
    )


def revenue_by_status(joined: DataFrame) -> DataFrame:
    """Amount paid per non-NULL booking status, 0 when none."""
    return (
        joined.filter(F.col("booking_status").isNotNull())
        .groupBy("booking_status")
        .agg(_paid_sum().alias("revenue"))
        .orderBy("booking_status")
    )


def leakage_breakdown(joined: DataFrame) -> DataFrame:
    """Each loss, and both, as a percentage of total quoted fare; the losses
    are summed separately before they are added."""
    sums = joined.agg(
        F.sum("estimated_fare").alias("f"),
        F.coalesce(F.sum("operational_loss"), F.lit(0)).alias("o"),
        F.coalesce(F.sum("cancellation_loss"), F.lit(0)).alias("c"),
    )

    def pct(x: F.Column) -> F.Column:
        return ratio_half_up(x * F.lit(100), F.col("f"), 6, D(38, 6), num_type=D(26, 3), den_type=D(20, 2))

    return sums.select(
        pct(F.col("o")).alias("operational_leakage_pct"),
        pct(F.col("c")).alias("cancellation_opportunity_pct"),
        pct(F.col("o") + F.col("c")).alias("total_revenue_impact_pct"),
    )


def status_mix_by_peak(joined: DataFrame) -> DataFrame:
    """Fraction of each status within each peak flag. The share is taken over
    the grouped counts, a handful of rows per flag."""
    counts = (
        joined.filter(F.col("peak_hour_flag").isNotNull() & F.col("booking_status").isNotNull())
        .groupBy("peak_hour_flag", "booking_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_flag = F.sum("n").over(Window.partitionBy("peak_hour_flag"))
    return counts.select(
        "peak_hour_flag",
        "booking_status",
        ratio_half_up(F.col("n"), per_flag, 6, D(20, 6)).alias("proportion"),
    )


def delay_by_vehicle(joined: DataFrame) -> DataFrame:
    """Mean delay over all statuses per booked vehicle type (NULL types dropped), to 6 places."""
    delay = F.col("delay_min")
    return (
        joined.filter(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(mean_half_up(F.sum(delay), F.count(delay), 6, D(20, 6), D(20, 0)).alias("avg_delay_min"))
        .orderBy("vehicle_type")
    )


def top_pickup_locations(joined: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup locations that earned the most, ties by name."""
    per_location = (
        joined.filter(F.col("pickup_location").isNotNull())
        .groupBy("pickup_location")
        .agg(_paid_sum().alias("revenue"))
    )
    return per_location.orderBy(F.col("revenue").desc(), F.col("pickup_location").asc()).limit(n)


def repeat_customer_share(joined: DataFrame) -> DataFrame:
    """Share of known customers with more than one booking, in percent to 6 places."""
    counts = (
        joined.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.agg(
        pct_half_up(count_where(F.col("n") > 1), F.count(F.lit(1)), 6, D(20, 6)).alias("repeat_customer_pct")
    )
