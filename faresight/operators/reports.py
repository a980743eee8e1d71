"""Warehouse business reports over cleaned rides.

Inputs are the outputs of the warehouse cleaning. Sums skip NULL amounts and
are NULL when nothing is summed; NULL group keys form their own group.
Rounded figures are rounded half away from zero from exact quotients.
Reports come sorted for reading (by month, hour or day name, or by the
headline figure, largest first); the sort runs over the grouped rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import (
    CANCELLED,
    COMPLETED,
    count_where,
    mean_half_up,
    month_key,
    pct_half_up,
    ratio_half_up,
    status_is,
)
from faresight.operators.ranking import running_totals
from faresight.sources.tables import materialize

D = DecimalType
REVENUE = D(20, 3)
PAID_SUM = D(20, 3)


def _revenue():
    return F.sum("final_paid_amount").cast(REVENUE)


def total_revenue(rides: DataFrame) -> DataFrame:
    """One row: the sum of amounts paid, every status included."""
    return rides.agg(_revenue().alias("total_revenue"))


def total_rides(rides: DataFrame) -> DataFrame:
    """One row: the number of cleaned bookings."""
    return rides.agg(F.count(F.lit(1)).cast("bigint").alias("total_rides"))


def _status_rate(rides: DataFrame, status: str, name: str) -> DataFrame:
    return rides.agg(pct_half_up(count_where(status_is(status)), F.count(F.lit(1)), 2, D(10, 2)).alias(name))


def completion_rate(rides: DataFrame) -> DataFrame:
    """One row: percentage of bookings whose status is exactly Completed."""
    return _status_rate(rides, COMPLETED, "completion_rate_pct")


def cancellation_rate(rides: DataFrame) -> DataFrame:
    """One row: percentage of bookings whose status is exactly Cancelled."""
    return _status_rate(rides, CANCELLED, "cancellation_rate_pct")


def revenue_leakage(rides: DataFrame) -> DataFrame:
    """Both losses, added per row, as a percentage of total quoted fare."""
    loss = F.sum(F.col("operational_loss") + F.col("cancellation_loss"))
    fare = F.sum("estimated_fare")
    return rides.agg(
        ratio_half_up(loss * F.lit(100), fare, 6, D(38, 6), num_type=D(24, 2), den_type=D(20, 2)).alias(
            "revenue_leak_pct"
        )
    )


def avg_ride_value(rides: DataFrame) -> DataFrame:
    """One row: mean amount paid, cancelled rides counting at zero, to 2 places."""
    paid = F.col("final_paid_amount")
    return rides.agg(mean_half_up(F.sum(paid), F.count(paid), 2, D(14, 2), PAID_SUM).alias("avg_ride_value"))


def avg_ride_distance(rides: DataFrame) -> DataFrame:
    """One row: mean ride distance after imputation, to 2 places."""
    km = F.col("ride_distance_km")
    return rides.agg(mean_half_up(F.sum(km), F.count(km), 2, D(12, 2), D(20, 2)).alias("avg_ride_distance_km"))


def _customer_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))


def repeat_customer_rate(rides: DataFrame) -> DataFrame:
    """Share of customers (NULL one of them) with more than one booking."""
    return _customer_counts(rides).agg(
        pct_half_up(count_where(F.col("n") > 1), F.count(F.lit(1)), 2, D(10, 2)).alias("repeat_cust_pct")
    )


def _avg_delay(scale: int, out: DecimalType) -> F.Column:
    delay = F.col("delay_min")
    return mean_half_up(F.sum(delay), F.count(delay), scale, out, D(20, 0))


def avg_delay(rides: DataFrame) -> DataFrame:
    """One row: mean delay of Completed bookings in minutes, to 4 places."""
    return rides.filter(status_is(COMPLETED)).agg(_avg_delay(4, D(14, 4)).alias("avg_delay_mins"))


def _previous_month_change(monthly: DataFrame, partition: list[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("mnth").asc_nulls_first())
    return monthly.withColumn("prev_rev", F.lag("revenue").over(w))


def monthly_revenue_growth(rides: DataFrame) -> DataFrame:
    """Revenue per month and percent change from the previous month present.

    The lag runs over one row per month, so the unpartitioned window holds a
    few hundred rows at most."""
    monthly = rides.groupBy(month_key().alias("mnth")).agg(_revenue().alias("revenue"))
    with_prev = _previous_month_change(monthly, [])
    growth = ratio_half_up(
        (F.col("revenue") - F.col("prev_rev")) * F.lit(100),
        F.col("prev_rev"),
        2,
        D(38, 2),
        num_type=D(25, 3),
        den_type=D(20, 3),
    )
    return with_prev.select("mnth", "revenue", growth.alias("mom_grwth_pct")).orderBy("mnth")


def weekday_revenue(rides: DataFrame) -> DataFrame:
    """Bookings and revenue per weekday name."""
    return (
        rides.groupBy("ride_day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_rides"), _revenue().alias("revenue"))
        .orderBy("ride_day")
    )


def hourly_rides(rides: DataFrame) -> DataFrame:
    """Bookings per hour of day; hours without bookings are absent."""
    return rides.groupBy("ride_hour").agg(F.count(F.lit(1)).cast("bigint").alias("ride_count")).orderBy("ride_hour")


def hourly_delay(rides: DataFrame) -> DataFrame:
    """Mean delay of Completed bookings per hour of day, to 2 places."""
    return (
        rides.filter(status_is(COMPLETED))
        .groupBy("ride_hour")
        .agg(_avg_delay(2, D(14, 2)).alias("avg_delay"))
        .orderBy("ride_hour")
    )


def monthly_cancellation_rate(rides: DataFrame) -> DataFrame:
    """Cancellation percentage per calendar month."""
    return (
        rides.groupBy(month_key().alias("mnth"))
        .agg(pct_half_up(count_where(status_is(CANCELLED)), F.count(F.lit(1)), 2, D(10, 2)).alias("cancellation_rate"))
        .orderBy("mnth")
    )


def _top_by_revenue(per_key: DataFrame, key: str, rev: str, n: int, rank_name: str) -> DataFrame:
    """The first ``n`` keys by revenue (NULL last), ties by key (NULL first),
    ranked with gaps. The sort-with-limit keeps ``n`` rows per task, and the
    rank then runs over those ``n`` rows only; every row that outranks a kept
    row is itself kept, so ranks equal a rank over all keys."""
    top = per_key.orderBy(F.col(rev).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col(rev).desc_nulls_last())
    return top.withColumn(rank_name, F.rank().over(w).cast("int"))


def top_customers(rides: DataFrame, n: int = 7) -> DataFrame:
    """Top ``n`` customers by revenue with rank and share of all customer revenue."""
    per_customer = rides.groupBy("customer_id").agg(_revenue().alias("rev"))
    total = per_customer.agg(F.sum("rev").alias("_total"))
    top = _top_by_revenue(per_customer, "customer_id", "rev", n, "rev_rank")
    share = ratio_half_up(F.col("rev") * F.lit(100), F.col("_total"), 2, D(38, 2), num_type=D(24, 3), den_type=D(20, 3))
    return (
        top.crossJoin(F.broadcast(total))
        .select("customer_id", "rev", "rev_rank", share.alias("rev_share_pct"))
        .orderBy("rev_rank", F.col("customer_id").asc_nulls_first())
    )


def ride_frequency_distribution(rides: DataFrame) -> DataFrame:
    """Number of customers per bookings-per-customer count."""
    return (
        _customer_counts(rides)
        .groupBy(F.col("n").cast("bigint").alias("ride_count"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_cust"))
        .orderBy("ride_count")
    )


def revenue_by_city(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer home city over rides whose customer is known.

    Rides are summed per customer before the join, so the join sees one row
    per customer and a customer holding a large share of rides is no hotspot."""
    per_customer = (
        rides.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("final_paid_amount").alias("_rev"))
    )
    return (
        per_customer.join(customers.select("customer_id", "customer_city"), "customer_id")
        .groupBy("customer_city")
        .agg(F.sum("_rev").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc())
    )


def customer_monthly_revenue(rides: DataFrame) -> DataFrame:
    """Revenue per customer and month beside the customer's previous active month.

    The window is partitioned by customer over monthly totals, so even the
    largest customer contributes at most one row per month."""
    monthly = rides.groupBy("customer_id", month_key().alias("mnth")).agg(_revenue().alias("revenue"))
    return _previous_month_change(monthly, ["customer_id"]).select(
        "customer_id", "mnth", "revenue", F.col("prev_rev").cast(REVENUE)
    )


def rides_by_driver(rides: DataFrame) -> DataFrame:
    """Bookings per driver, all statuses."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).cast("bigint").alias("total_ride")).orderBy(
        F.col("total_ride").desc(), "driver_id"
    )


def top_drivers(rides: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` highest-revenue drivers with a rank that has gaps at ties."""
    per_driver = rides.groupBy("driver_id").agg(_revenue().alias("driver_rev"))
    return (
        _top_by_revenue(per_driver, "driver_id", "driver_rev", n, "drvr_rnk")
        .select("driver_id", "driver_rev", "drvr_rnk")
        .orderBy("drvr_rnk", F.col("driver_id").asc_nulls_first())
    )


def driver_cancellation_rate(rides: DataFrame, ride_status: DataFrame) -> DataFrame:
    """Per driver, the percentage of bookings with a status row that the driver cancelled."""
    status = ride_status.filter(F.col("booking_id").isNotNull()).select("booking_id", "cancelled_by_driver")
    matched = rides.filter(F.col("booking_id").isNotNull()).select("booking_id", "driver_id").join(status, "booking_id")
    return matched.groupBy("driver_id").agg(
        pct_half_up(count_where(F.col("cancelled_by_driver") == 1), F.count(F.lit(1)), 2, D(10, 2)).alias(
            "driver_cancel_rate"
        )
    ).orderBy(F.col("driver_cancel_rate").desc(), "driver_id")


def driver_performance(rides: DataFrame) -> DataFrame:
    """Completed bookings, revenue (2 places) and mean delay (4 places) per driver."""
    return (
        rides.filter(status_is(COMPLETED))
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_rides"),
            F.round(F.sum("final_paid_amount"), 2).cast(D(20, 2)).alias("revenue"),
            _avg_delay(4, D(14, 4)).alias("avg_delay"),
        )
        .orderBy(F.col("revenue").desc())
    )


def _per_vehicle(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Sums and counts per vehicle type, kept only for types on the rate card.

    Rides are aggregated before the join, so the join pairs one row per type
    with the rate card and no broadcast of a growing table is needed."""
    agg = rides.groupBy("vehicle_type").agg(
        F.count("booking_id").alias("n_ids"),
        F.sum("final_paid_amount").alias("paid_sum"),
        F.count("final_paid_amount").alias("paid_n"),
        F.sum("ride_distance_km").alias("km_sum"),
        F.count("ride_distance_km").alias("km_n"),
        F.sum("estimated_fare").alias("fare_sum"),
        F.count("estimated_fare").alias("fare_n"),
    )
    card = vehicles.select("vehicle_type").filter(F.col("vehicle_type").isNotNull()).distinct()
    return agg.join(card, "vehicle_type")


def vehicle_economics(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Bookings, revenue and mean distance per vehicle type on the rate card."""
    v = _per_vehicle(rides, vehicles)
    return v.select(
        "vehicle_type",
        F.col("n_ids").cast("bigint").alias("total_rides"),
        F.col("paid_sum").cast(REVENUE).alias("revenue"),
        mean_half_up(F.col("km_sum"), F.col("km_n"), 6, D(12, 6), D(20, 2)).alias("avg_distance"),
    ).orderBy(F.col("revenue").desc())


def fare_vs_revenue(rides: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Mean quoted fare against mean amount paid per vehicle type on the rate card."""
    v = _per_vehicle(rides, vehicles)
    return v.select(
        "vehicle_type",
        mean_half_up(F.col("fare_sum"), F.col("fare_n"), 6, D(14, 6), D(20, 2)).alias("avg_estimated_fare"),
        mean_half_up(F.col("paid_sum"), F.col("paid_n"), 7, D(14, 7), D(20, 3)).alias("avg_final_fare"),
    )


def cancellation_reasons(ride_status: DataFrame) -> DataFrame:
    """Status rows with either cancellation flag set, counted per reason."""
    either = (F.col("cancelled_by_customer") == 1) | (F.col("cancelled_by_driver") == 1)
    return (
        ride_status.filter(F.coalesce(either, F.lit(False)))
        .groupBy("cancellation_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_cancellations"))
        .orderBy(F.col("total_cancellations").desc())
    )


def driver_revenue_pareto(rides: DataFrame, share: int = 80) -> DataFrame:
    """Top-earning drivers of completed rides whose revenue, with all drivers
    earning at least as much, is at most ``share`` percent of the total."""
    per_driver = (
        rides.filter(status_is(COMPLETED))
        .groupBy("driver_id")
        .agg(F.sum("final_paid_amount").cast(REVENUE).alias("driver_revenue"))
        .filter(F.col("driver_revenue").isNotNull())
    )
    per_driver = materialize(per_driver, "driver_revenue")
    earned = per_driver.groupBy(F.col("driver_revenue").alias("value")).agg(F.sum("driver_revenue").alias("amount"))
    cum, total = F.col("total") - F.col("lower"), F.col("total")
    keep = F.when(total > 0, cum * F.lit(100) <= total * F.lit(share)).otherwise(exact_pct(cum, total) <= F.lit(share))
    top = running_totals(earned).filter(keep).select(
        F.col("value").alias("driver_revenue"),
        ratio_half_up(cum * F.lit(100), total, 2, D(38, 2), num_type=D(26, 3), den_type=D(22, 3)).alias("cumulative_revenue_pct"),
    )
    return per_driver.join(top, "driver_revenue").select("driver_id", "driver_revenue", "cumulative_revenue_pct").orderBy(
        F.col("driver_revenue").desc()
    )


def exact_pct(part: F.Column, whole: F.Column) -> F.Column:
    """``100 * part / whole`` as an exact decimal; NULL when ``whole`` is 0."""
    return F.when(whole != 0, part.cast(D(26, 3)) * F.lit(100) / whole.cast(D(22, 3)))


def length_category_summary(rides: DataFrame) -> DataFrame:
    """Bookings, revenue and mean distance per ride length category."""
    km = F.col("ride_distance_km")
    return rides.groupBy("ride_length_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rides"),
        _revenue().alias("revenue"),
        mean_half_up(F.sum(km), F.count(km), 6, D(12, 6), D(20, 2)).alias("avg_distance"),
    ).orderBy(F.col("revenue").desc())


def peak_hour_revenue(rides: DataFrame) -> DataFrame:
    """Bookings, revenue and mean amount paid per peak-hour flag."""
    paid = F.col("final_paid_amount")
    return rides.groupBy("peak_hour_flag").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rides"),
        _revenue().alias("revenue"),
        mean_half_up(F.sum(paid), F.count(paid), 7, D(14, 7), PAID_SUM).alias("avg_ride_value"),
    )


def supply_demand_gap(rides: DataFrame) -> DataFrame:
    """Requests, completions and their difference per hour of day."""
    completed = count_where(status_is(COMPLETED))
    return rides.groupBy("ride_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_requests"),
        completed.cast("bigint").alias("completed_rides"),
        (F.count(F.lit(1)) - completed).cast("bigint").alias("demand_supply_gap"),
    ).orderBy(F.col("demand_supply_gap").desc())
