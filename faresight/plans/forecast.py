"""Forecast of booking requests by vehicle type and hour of the week.

A type's weekly level comes from its own bookings of the last weeks, recent
ones counting more. How the level spreads over the 168 hours of a week is
learned from the type itself and from all types together: a type with few
bookings follows the common pattern, a type with many its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS = 7 * 24
# Weeks that are looked back on, and how much each counts next to the one after it.
WEEKS = 12
DECAY = 0.9
# Bookings of its own that a type needs to count as much as the common pattern.
COMMON_BOOKINGS = 2000


def demand_forecast(rides: DataFrame, vehicles: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``vehicle_type``, ``hour_start``, ``forecast_requests`` for each type of
    ``vehicles`` and each hour of the seven days from ``cutoff``, a full hour.

    Rides count whatever their status. Only those booked before the cutoff are
    read, so the forecast can be checked against what came later. Without
    bookings it is 0."""
    at = F.lit(cutoff)
    before = F.datediff(at, "booking_timestamp") * 24 + F.hour(at) - F.hour("booking_timestamp")
    past = rides.where((F.col("booking_timestamp") < at) & (F.col("booking_timestamp") >= F.lit(cutoff - dt.timedelta(weeks=WEEKS))))
    counts = past.groupBy("vehicle_type", before.alias("hours_before")).count()
    week = F.floor((F.col("hours_before") - 1) / HOURS)
    counts = counts.withColumn("week", week).withColumn("hour", F.pmod(-F.col("hours_before"), F.lit(HOURS)))
    counts = counts.withColumn("weighted", F.col("count") * F.pow(F.lit(DECAY), "week"))

    # All weeks back to the first booking count, also those in which a type had none.
    seen = counts.agg((F.coalesce(F.max("week"), F.lit(0)) + 1).alias("weeks"), F.sum("weighted").alias("all_bookings"))
    weight = (1 - F.pow(F.lit(DECAY), "weeks")) / (1 - DECAY)
    common = counts.groupBy("hour").agg(F.sum("weighted").alias("common"))
    level = counts.groupBy("vehicle_type").agg(F.sum("weighted").alias("level"))
    own = counts.groupBy("vehicle_type", "hour").agg(F.sum("weighted").alias("own"))

    hours = vehicles.select("vehicle_type").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
    known = hours.join(level, "vehicle_type", "left").join(own, ["vehicle_type", "hour"], "left").join(common, "hour", "left").crossJoin(seen)
    pattern = F.coalesce("own", F.lit(0.0)) + COMMON_BOOKINGS * F.coalesce("common", F.lit(0.0)) / F.col("all_bookings")
    expected = F.col("level") / weight * pattern / (F.col("level") + COMMON_BOOKINGS)
    return known.select(
        "vehicle_type",
        (at + F.make_dt_interval(hours=F.col("hour").cast("int"))).cast("timestamp_ntz").alias("hour_start"),
        F.coalesce(expected, F.lit(0.0)).alias("forecast_requests"),
    )
