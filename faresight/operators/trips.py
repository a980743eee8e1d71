"""Where and when trips take place: trips of one driver that overlap in time,
and drivers gained and lost by each zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.functions.expressions import COMPLETED, INCOMPLETE, status_is, weekday_name
from faresight.sources.tables import materialize

# Lengths of time slots in minutes. Each trip uses the shortest that is longer
# than itself, so it lies in two slots at most; the last exceeds any int.
SLOT_MINUTES = [16 * 4**i for i in range(15)]


def trip_end() -> Column:
    """When a trip ends that starts at its booking."""
    return F.col("booking_timestamp") + F.make_dt_interval(mins=F.col("actual_ride_min"))


def driver_trip_overlaps(rides: DataFrame) -> DataFrame:
    """Pairs of trips of one driver that share more than a single moment.

    Of two overlapping trips, the later one starts during the earlier one. So
    each trip is listed in the time slots that it touches, and the start of
    each trip is looked up there. Trips are only compared within a slot little
    longer than themselves, also those of a driver with very many."""
    driven = rides.where(
        (status_is(COMPLETED) | status_is(INCOMPLETE)) & (F.col("actual_ride_min") > 0)
    ).where("booking_id is not null and driver_id is not null and booking_timestamp is not null")
    start = F.col("booking_timestamp")
    minute = F.unix_date(start.cast("date")).cast("long") * 1440 + F.hour(start) * 60 + F.minute(start)
    slots = F.array(*[F.lit(m).cast("long") for m in SLOT_MINUTES])
    trips = driven.select(
        "driver_id",
        "booking_id",
        start.alias("start"),
        trip_end().alias("end"),
        minute.alias("minute"),
        (F.col("actual_ride_min") + minute).alias("last_minute"),
        F.element_at(F.filter(slots, lambda m: m > F.col("actual_ride_min")), 1).alias("length"),
    )
    trips = materialize(trips, "driven_trips")
    slot = lambda m: F.floor(F.col(m) / F.col("length"))
    earlier = trips.withColumn("slot", F.explode(F.array_distinct(F.array(slot("minute"), slot("last_minute")))))
    # At most one row for each of SLOT_MINUTES.
    lengths = trips.select("length").distinct()
    later = trips.drop("length").crossJoin(F.broadcast(lengths)).withColumn("slot", slot("minute"))
    a, b = earlier.alias("a"), later.alias("b")
    same_slot = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("driver_id", "length", "slot")]
    follows = (F.col("b.start") > F.col("a.start")) | (
        (F.col("b.start") == F.col("a.start")) & (F.col("b.booking_id") > F.col("a.booking_id"))
    )
    return a.join(b, [*same_slot, follows, F.col("b.start") < F.col("a.end")]).select(
        "a.driver_id",
        F.col("a.booking_id").alias("first_booking_id"),
        F.col("b.booking_id").alias("second_booking_id"),
        F.col("b.start").alias("overlap_start"),
        F.least("a.end", "b.end").alias("overlap_end"),
    )


def zone_balance(rides: DataFrame) -> DataFrame:
    """Completed rides that leave and reach each zone by weekday and hour, and
    the drivers that it gains by them. A ride arrives in the hour in which it ends."""
    done = rides.where(status_is(COMPLETED)).where("booking_timestamp is not null and actual_ride_min is not null")
    move = lambda zone, time, leaves: F.struct(
        F.col(zone).alias("zone"), time.alias("time"), F.lit(leaves).alias("departures"), F.lit(1 - leaves).alias("arrivals")
    )
    moves = F.array(move("pickup_location", F.col("booking_timestamp"), 1), move("drop_location", trip_end(), 0))
    counts = (
        done.select(F.explode(moves).alias("m"))
        .groupBy("m.zone", weekday_name("m.time").alias("ride_day"), F.hour("m.time").alias("ride_hour"))
        .agg(F.sum("m.departures").alias("departures"), F.sum("m.arrivals").alias("arrivals"))
    )
    return counts.withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
