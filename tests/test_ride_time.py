"""Ride times: better than the recorded estimate, and blind to what is only
known after the ride."""

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from faresight.operators.cleaning import dedup_first
from faresight.plans.ride_time import ride_time_estimate
from faresight.schemas import RIDES_SCHEMA
from faresight.sources.tables import read_table

CUTOFF = dt.datetime(2024, 7, 1)


def _predicted(rides, cutoff=CUTOFF):
    return {r.booking_id: r.predicted_ride_min for r in ride_time_estimate(rides, cutoff).collect()}


def _errors(rides, found):
    """Squared errors of the predictions and of the recorded estimates."""
    ended = [r for r in rides if r.booking_id in found and r.booking_status == "Completed" and None not in (r.actual_ride_min, r.estimated_ride_min)]
    error = lambda guess: sum((guess(r) - r.actual_ride_min) ** 2 for r in ended)
    return error(lambda r: found[r.booking_id]), error(lambda r: r.estimated_ride_min)


def test_stored_rides(spark, data_root):
    rides = dedup_first(read_table(spark, os.path.join(data_root, "sf0.01"), "rides"))
    found = _predicted(rides)
    rows = rides.collect()
    assert set(found) == {r.booking_id for r in rows if r.booking_timestamp and r.booking_timestamp >= CUTOFF}
    assert all(minutes >= 0 for minutes in found.values())
    own, recorded = _errors(rows, found)
    assert own < 0.95 * recorded

    # Outcomes of later rides, and later rides themselves, change nothing.
    later = F.coalesce(F.col("booking_timestamp") >= F.lit(CUTOFF), F.lit(False))
    hidden = {name: F.when(~later, F.col(name)) for name in ("booking_status", "actual_ride_min", "final_paid_amount")}
    assert _predicted(rides.withColumns(hidden)) == found
    some = _predicted(rides.where(~later | (F.crc32("booking_id") % 3 == 0)).repartition(5))
    assert some and some == {k: found[k] for k in some}


def _ride(i, at, vehicle, route, km, estimated, actual, status="Completed"):
    return (f"B{i}", at, "C1", "D1", vehicle, *route, km, "Cash", 0, Decimal(1), estimated, actual, Decimal(50), status, Decimal(50))


def test_planted_delays_and_odd_rides(spark):
    """Made-up rides: one route is 20 minutes late in the evening, one vehicle type 5 minutes early."""
    rng, rows = random.Random(3), []
    late, other = ("Harbour", "Station"), ("Park", "Museum")
    for i in range(6000):
        at = CUTOFF - dt.timedelta(days=150) + dt.timedelta(minutes=50 * i)
        vehicle, route = rng.choice(["Bike", "Sedan"]), rng.choice([late, other])
        delay = 20 * (route == late and at.hour >= 17) - 5 * (vehicle == "Bike") + rng.gauss(0, 3)
        rows.append(_ride(i, at, vehicle, route, Decimal(10), 30, round(30 + delay)))
    odd = {
        "new route": ("Bike", ("Zoo", None), Decimal(10), 30),
        "new type": ("Boat", late, None, 30),
        "no estimate": (" bike", other, Decimal(5), None),
        "far": ("Bike", other, Decimal(999999), None),
        "nothing": (None, (None, None), None, None),
        "short": ("Bike", other, Decimal(1), 0),
    }
    rows += [_ride(f" {name}", CUTOFF, *values, None, None) for name, values in odd.items()]
    rows.append(_ride("no time", None, "Bike", other, Decimal(1), 5, 5))
    rides = spark.createDataFrame(rows, RIDES_SCHEMA)
    found = _predicted(rides)
    own, recorded = _errors(rides.collect(), found)
    assert len(found) > 1500 and "Bno time" not in found
    assert own < 12 * len(found) < recorded
    assert 22 < found["B new route"] < 33 and 28 < found["B new type"] < 40
    assert 12 < found["B no estimate"] < 18 and found["B far"] < 70 and 20 < found["B nothing"] < 40 and found["B short"] == 0

    # Without past rides there is nothing to learn.
    unlearned = _predicted(rides.where(F.col("booking_timestamp") >= F.lit(CUTOFF)))
    assert unlearned["B new route"] == 30 and unlearned["B nothing"] == 0
    assert _predicted(rides.limit(0)) == {}
