"""Summaries that follow customers: the dashboard's summary table by home
city, how many customers of each starting month return, and scores that tell
good customers from lost ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import month_key, pct_half_up
from faresight.operators.ranking import running_totals
from faresight.sources.tables import materialize

# Sums of the summary table, by ride column.
MEASURES = {
    "revenue": ("final_paid_amount", "decimal(20,3)"),
    "quoted_fare": ("estimated_fare", "decimal(20,2)"),
    "distance_km": ("ride_distance_km", "decimal(18,2)"),
    "delay_min": ("delay_min", "bigint"),
    "operational_loss": ("operational_loss", "decimal(20,2)"),
    "cancellation_loss": ("cancellation_loss", "decimal(20,2)"),
}
MART_COLUMNS = [
    "mnth", "customer_city", "vehicle_type", "booking_status", "peak_hour_flag", "ride_length_category",
    "rides", "revenue", "quoted_fare", "distance_km", "delay_min", "delay_rides", "operational_loss", "cancellation_loss",
]


def dashboard_mart(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """Additive measures of cleaned rides by month, home city, vehicle type,
    status, peak flag and length category. Every ride counts once; an unknown
    customer has a NULL city.

    Rides are summed for each customer before the city is looked up, so a
    customer with very many rides is a few rows in that join."""
    groups = ["mnth", "vehicle_type", "booking_status", "peak_hour_flag", "ride_length_category"]
    sums = [F.sum(c).cast(kind).alias(name) for name, (c, kind) in MEASURES.items()]
    per_customer = (
        rides.withColumn("mnth", month_key())
        .groupBy("customer_id", *groups)
        .agg(F.count("*").alias("rides"), F.count("delay_min").alias("delay_rides"), *sums)
    )
    located = per_customer.join(customers.select("customer_id", "customer_city"), "customer_id", "left")
    again = [F.sum(name).cast(kind).alias(name) for name, (_, kind) in MEASURES.items()]
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("rides", "delay_rides")]
    return located.groupBy("customer_city", *groups).agg(*counts, *again).select(*MART_COLUMNS)


def customer_retention(rides: DataFrame) -> DataFrame:
    """Customers of each starting month who book again ``months_since`` months
    later, as a count and a share, and what those bookings bring in.

    Bookings are first summed by customer and month, so one customer is never
    more rows than there are months."""
    known = rides.where("customer_id is not null and booking_timestamp is not null")
    number = F.year("booking_timestamp") * 12 + F.month("booking_timestamp")
    monthly = known.groupBy("customer_id", month_key().alias("mnth"), number.alias("number")).agg(F.sum("final_paid_amount").alias("revenue"))
    own = Window.partitionBy("customer_id")
    followed = monthly.select(
        F.min("mnth").over(own).alias("cohort_mnth"), (F.col("number") - F.min("number").over(own)).alias("months_since"), "revenue"
    )
    cohorts = followed.groupBy("cohort_mnth", "months_since").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").cast("decimal(20,3)").alias("revenue")
    )
    # Everyone books in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_mnth"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_mnth",
        "months_since",
        "cohort_size",
        "active_customers",
        pct_half_up(F.col("active_customers"), F.col("cohort_size"), 2, DecimalType(10, 2)).alias("retention_pct"),
        "revenue",
    )


def _fifth(customers: DataFrame, measure: str) -> DataFrame:
    """One row, ``<measure>_from``: the lowest values of the second to the fifth
    fifth of customers. A fifth that no value starts has NULL."""
    counts = customers.groupBy(F.col(measure).alias("value")).agg(F.count("*").alias("amount"))
    starts = [F.min(F.when(5 * F.col("lower") >= i * F.col("total"), F.col("value"))) for i in range(1, 5)]
    return running_totals(counts).agg(F.array(*starts).alias(f"{measure}_from"))


def customer_segments(rides: DataFrame) -> DataFrame:
    """Last booking, bookings and revenue of each customer, each with a score
    from 1 (lowest fifth of customers) to 5. Equal values get equal scores, and
    a missing value counts as the lowest."""
    customers = rides.where("customer_id is not null").groupBy("customer_id").agg(
        F.max("booking_timestamp").alias("last_booking"),
        F.count("*").alias("bookings"),
        F.sum("final_paid_amount").cast("decimal(20,3)").alias("revenue"),
    )
    customers = scored = materialize(customers, "customer_totals")
    scores = {"last_booking": "recency_score", "bookings": "frequency_score", "revenue": "revenue_score"}
    for measure, score in scores.items():
        reached = F.size(F.filter(f"{measure}_from", lambda start: start <= F.col(measure)))
        scored = scored.crossJoin(F.broadcast(_fifth(customers, measure))).withColumn(score, reached + 1)
    return scored.select(*customers.columns, *scores.values())
