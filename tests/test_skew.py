"""Jobs stay exact when one booking, customer or driver holds a third of the
rows. The rides here are made up for the test: 30,000 rows where one booking
is copied 10,000 times, one customer books a third of the rest, one driver
drives half, and some ids and timestamps are missing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from faresight.plans import jobs, jobs_sql

from helpers import duck_over, duck_rows, rows_of

NAMES = [
    "warehouse_clean_rides", "notebook_joined_rides", "dedup_report", "duplicate_row_count", "top_customers",
    "revenue_by_city", "customer_monthly_revenue", "driver_revenue_pareto", "repeat_customer_rate",
    "driver_cancellation_rate", "foreign_key_violations", "missing_ride_keys", "signup_after_first_ride",
    "customer_segments", "driver_trip_overlaps", "profile_differences",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    base = os.path.join(data_root, "sf0.001")
    for name in ("customers", "drivers", "vehicles"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    i = F.col("id")
    hot_copy = i < 10000
    statuses = F.element_at(F.array(*[F.lit(s) for s in ("Completed", "Completed", "Cancelled", "Incomplete")]),
                            (i % 4 + 1).cast("int"))
    rides = spark.range(30000).select(
        F.when(i % 997 == 5, F.lit(None)).when(hot_copy, F.lit("RB_HOT"))
        .otherwise(F.format_string("RB%010d", i)).alias("booking_id"),
        F.when(i % 1009 == 7, F.lit(None)).otherwise(
            F.timestamp_seconds(F.lit(1672531200) + (i * 7919) % (730 * 86400)).cast("timestamp_ntz")
        ).alias("booking_timestamp"),
        F.when(i % 3 == 0, F.lit("CU000000000")).when(i % 503 == 1, F.lit(None))
        .otherwise(F.format_string("CU%09d", i % 180)).alias("customer_id"),
        F.when(i % 2 == 0, F.lit("DR00000001")).otherwise(F.format_string("DR%08d", i % 12)).alias("driver_id"),
        F.element_at(F.array(F.lit("Mini"), F.lit("Auto"), F.lit("Bike"), F.lit("mini ")), (i % 4 + 1).cast("int"))
        .alias("vehicle_type"),
        F.when(i % 50 == 0, F.lit(None)).otherwise(F.format_string("Zone %d", i % 23)).alias("pickup_location"),
        F.format_string("Zone %d", i % 29).alias("drop_location"),
        F.when(i % 77 == 0, F.lit(None)).otherwise(((i * 37) % 5000 / 100).cast("decimal(8,2)")).alias("ride_distance_km"),
        F.lit("Cash").alias("payment_method"),
        (i % 2).cast("int").alias("peak_hour_flag"),
        F.lit(1.25).cast("decimal(10,2)").alias("surge_multiplier"),
        (10 + i % 40).cast("int").alias("estimated_ride_min"),
        F.when(i % 9 == 0, F.lit(None)).otherwise(8 + i % 45).cast("int").alias("actual_ride_min"),
        ((i * 13) % 90000 / 100 + 20).cast("decimal(10,2)").alias("estimated_fare"),
        statuses.alias("booking_status"),
        F.when(i % 11 == 0, F.lit(None)).otherwise(((i * 17) % 90000 / 100).cast("decimal(10,3)")).alias("final_paid_amount"),
        (i + 1).alias("source_order"),
    )
    rides.write.parquet(os.path.join(out, "rides.parquet"))
    status = spark.read.parquet(os.path.join(out, "rides.parquet")).select(
        "booking_id",
        (F.col("booking_status") == "Cancelled").cast("int").alias("cancelled_by_customer"),
        ((F.col("booking_status") == "Cancelled") & (F.col("source_order") % 3 == 0)).cast("int").alias("cancelled_by_driver"),
        F.when(F.col("booking_status") == "Cancelled", F.lit("Changed plans")).alias("cancellation_reason"),
        F.lit(None).cast("string").alias("incomplete_reason"),
        "source_order",
    ).filter(F.col("source_order") % 101 != 0)
    status.write.parquet(os.path.join(out, "ride_status.parquet"))
    return out


@pytest.mark.parametrize("name", NAMES)
def test_skewed_tables_match_reference_sql(spark, skewed_dir, name):
    df = getattr(jobs, name)(spark, skewed_dir)
    cols, expected = duck_rows(duck_over(skewed_dir, names=("rides", "ride_status", "customers", "drivers", "vehicles")),
                               getattr(jobs_sql, name.upper()))
    assert df.columns == cols
    assert rows_of(df) == expected
