"""How long a booked ride will take, learned from past rides.

The recorded estimate is off by some minutes that depend on the vehicle, the
route and the hour. This delay is learned level by level: over all rides, per
vehicle type, per route and per hour of the day on a route. Each level starts
from the one above and moves away from it only as far as its number of rides and
the differences found between its groups justify, so a rare route keeps the delay
of its vehicle type. Rides are counted per group first; all levels come from that
small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.expressions import COMPLETED
from faresight.sources.tables import materialize

LEVELS = (["vehicle"], ["vehicle", "pickup", "drop"], ["vehicle", "pickup", "drop", "hour"])


def _label(column: str) -> Column:
    """A label without regard to case and outer spaces; a missing one is empty."""
    return F.coalesce(F.lower(F.trim(column)), F.lit(""))


def _with_delay(groups: DataFrame, noise: float) -> DataFrame:
    """Adds ``delay`` to groups of ``rides`` with a ``total`` delay and the delay
    ``above`` them; ``noise`` is the variance between rides of one group.

    Groups differ from the level above by real differences and by noise; what
    noise alone doesn't explain decides how much their own mean counts."""
    off = F.col("total") / F.col("rides") - F.col("above")
    # Decimal sums don't depend on the order of rows, so neither do predictions.
    squares = F.sum((off * off * F.col("rides")).cast("decimal(38,10)"))
    found = groups.agg(squares.alias("squares"), F.count("*").alias("groups"), F.sum("rides").alias("rides")).first()
    real = max(0.0, (float(found["squares"] or 0) - found["groups"] * noise) / (found["rides"] or 1))
    weight = F.col("rides") * real / (F.col("rides") * real + noise) if real else F.lit(0.0)
    return groups.withColumn("delay", F.col("above") + weight * off)


def ride_time_estimate(rides: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``booking_id`` and ``predicted_ride_min`` of each ride booked from ``cutoff`` on.

    ``rides`` has one row per booking. Completed rides from before the cutoff are
    learned from; of later ones only what is known at booking is read. A ride without a recorded
    estimate gets the usual pace for its distance, at most the longest past
    ride, and without a distance the median time. Without past rides the
    estimate stays as it is, or is 0 where there is none."""
    known = rides.select(
        "booking_id",
        "booking_timestamp",
        "booking_status",
        "actual_ride_min",
        "estimated_ride_min",
        F.when(F.col("ride_distance_km") > 0, F.col("ride_distance_km")).alias("km"),
        _label("vehicle_type").alias("vehicle"),
        _label("pickup_location").alias("pickup"),
        _label("drop_location").alias("drop"),
        F.hour("booking_timestamp").alias("hour"),
    )
    past = known.where((F.col("booking_timestamp") < F.lit(cutoff)) & (F.col("booking_status") == COMPLETED) & (F.col("actual_ride_min") >= 0))
    # Rounded, so that the exact medians count few different values.
    usual = past.agg(
        F.percentile(F.round(F.col("actual_ride_min") / F.col("km"), 2), F.lit(0.5)).alias("pace"),
        F.percentile("actual_ride_min", F.lit(0.5)).alias("minutes"),
        F.max("actual_ride_min").alias("longest"),
    ).first()

    delay = F.col("actual_ride_min").cast("long") - F.col("estimated_ride_min")
    counted = past.where(delay.isNotNull()).groupBy(*LEVELS[-1])
    counted = materialize(counted.agg(F.count("*").alias("rides"), F.sum(delay).alias("total"), F.sum(delay * delay).alias("squares")), "ride_delays")
    within = (F.col("squares") - F.col("total") * F.col("total") / F.col("rides")).cast("decimal(38,10)")
    sums = counted.agg(F.sum("rides").alias("rides"), F.sum("total").alias("total"), F.count("*").alias("groups"), F.sum(within).alias("within")).first()
    noise = float(sums["within"] or 0) / max(1, (sums["rides"] or 0) - sums["groups"])
    overall = sums["total"] / sums["rides"] if sums["rides"] else 0.0

    later = known.where(F.col("booking_timestamp") >= F.lit(cutoff)).drop("booking_status", "actual_ride_min")
    above, upper = None, []
    for level, keys in enumerate(LEVELS):
        groups = counted.groupBy(*keys).agg(F.sum("rides").alias("rides"), F.sum("total").alias("total"))
        groups = groups.join(above, upper) if upper else groups.withColumn("above", F.lit(overall))
        delays = _with_delay(groups, noise)
        above, upper = delays.select(*keys, F.col("delay").alias("above")), keys
        later = later.join(delays.select(*keys, F.col("delay").alias(f"delay_{level}")), keys, "left")

    learned = F.coalesce(*[f"delay_{level}" for level in reversed(range(len(LEVELS)))], F.lit(overall))
    by_distance = F.least(F.col("km").cast("double") * F.lit(usual["pace"]), F.lit(usual["longest"]).cast("double"))
    by_distance = F.when(F.col("km").isNotNull() & F.lit(usual["pace"]).isNotNull(), by_distance)
    minutes = F.coalesce(F.col("estimated_ride_min") + learned, by_distance, F.lit(usual["minutes"]), F.lit(0.0))
    return later.select("booking_id", F.greatest(minutes, F.lit(0.0)).alias("predicted_ride_min"))
