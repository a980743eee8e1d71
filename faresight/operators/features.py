"""Derived ride features: time parts, delay, length category and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import (
    CANCELLED,
    COMPLETED,
    INCOMPLETE,
    floor_at_zero,
    status_is,
    weekday_name,
)

# Distance limits (km) of the length categories.
SHORT_KM = 5
MEDIUM_KM = 15
LONG_KM = 100


def time_features(rides: DataFrame) -> DataFrame:
    """Booking date, month 1-12, English weekday name and hour 0-23."""
    ts = F.col("booking_timestamp")
    return rides.withColumns(
        {
            "ride_date": F.to_date(ts),
            "ride_month": F.month(ts),
            "ride_day": weekday_name(ts),
            "ride_hour": F.hour(ts),
        }
    )


def delay_completed(rides: DataFrame) -> DataFrame:
    """Actual minus estimated minutes for Completed rides, NULL otherwise."""
    delay = F.when(status_is(COMPLETED), F.col("actual_ride_min") - F.col("estimated_ride_min"))
    return rides.withColumn("delay_min", delay.cast("int"))


def delay_all(rides: DataFrame) -> DataFrame:
    """Actual minus estimated minutes on every row."""
    return rides.withColumn(
        "delay_min", (F.col("actual_ride_min") - F.col("estimated_ride_min")).cast("int")
    )


def length_category_thresholds(rides: DataFrame) -> DataFrame:
    """Below 5 km Short, 5 to 15 km inclusive Medium, everything else Long."""
    km = F.col("ride_distance_km")
    category = (
        F.when(km < SHORT_KM, F.lit("Short"))
        .when(km.between(SHORT_KM, MEDIUM_KM), F.lit("Medium"))
        .otherwise(F.lit("Long"))
    )
    return rides.withColumn("ride_length_category", category)


def length_category_bins(rides: DataFrame) -> DataFrame:
    """(0, 5] Short, (5, 15] Medium, (15, 100] Long; anything else NULL."""
    km = F.col("ride_distance_km")
    category = (
        F.when((km > 0) & (km <= SHORT_KM), F.lit("Short"))
        .when((km > SHORT_KM) & (km <= MEDIUM_KM), F.lit("Medium"))
        .when((km > MEDIUM_KM) & (km <= LONG_KM), F.lit("Long"))
    )
    return rides.withColumn("ride_length_category", category)


def operational_loss_completed(rides: DataFrame) -> DataFrame:
    """Completed rides: fare minus paid, floored at 0 (NULL if either is
    missing); other rides 0."""
    shortfall = floor_at_zero(F.col("estimated_fare") - F.col("final_paid_amount"))
    loss = F.when(status_is(COMPLETED), shortfall).otherwise(F.lit(0))
    return rides.withColumn("operational_loss", loss.cast(DecimalType(10, 2)))


def operational_loss_incomplete(rides: DataFrame) -> DataFrame:
    """Incomplete rides: fare minus paid, which may be negative; others 0."""
    shortfall = F.col("estimated_fare") - F.col("final_paid_amount")
    loss = F.when(status_is(INCOMPLETE), shortfall).otherwise(F.lit(0))
    return rides.withColumn("operational_loss", loss.cast(DecimalType(11, 3)))


def cancellation_loss(rides: DataFrame) -> DataFrame:
    """Cancelled rides lose their whole fare; others 0."""
    loss = F.when(status_is(CANCELLED), F.col("estimated_fare")).otherwise(F.lit(0))
    return rides.withColumn("cancellation_loss", loss.cast(DecimalType(10, 2)))
