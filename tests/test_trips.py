"""Overlapping trips and zone balances against plain Python."""

import datetime as dt
import os
from collections import Counter

from faresight.operators import trips
from faresight.plans import jobs, warehouse

START = dt.datetime(2024, 3, 30, 23, 50)


def test_trips_of_any_length_overlap(spark):
    # Made up: trips of a minute to years, many starting at the same time.
    lengths = [1, 15, 16, 17, 63, 64, 300, 5_000, 3_000_000, 2**31 - 1, 0, -5, None]
    rows = [(f"d{i % 2}", f"b{i:03}", START + dt.timedelta(minutes=i * i % 97, seconds=i % 3), lengths[i % 13], "Completed") for i in range(150)]
    rows += [("d0", "x1", START, 90, "Cancelled"), ("d0", None, START, 90, "Completed"), ("d0", "x2", None, 90, "Completed"), (None, "x3", START, 90, "Completed")]
    rides = spark.createDataFrame(rows, "driver_id string, booking_id string, booking_timestamp timestamp_ntz, actual_ride_min int, booking_status string")
    driven = sorted((s, b, d, s + dt.timedelta(minutes=m)) for d, b, s, m, _ in rows[:150] if m and m > 0)
    expected = [
        (d, b, b2, s2, min(e, e2))
        for i, (s, b, d, e) in enumerate(driven) for s2, b2, d2, e2 in driven[i + 1:] if d == d2 and s2 < e
    ]
    assert sorted(map(tuple, trips.driver_trip_overlaps(rides).collect())) == sorted(expected)
    assert trips.driver_trip_overlaps(rides.limit(0)).count() == 0


def test_zone_balance(spark, data_root):
    for name in ("sf0.001", "odd"):
        tables = os.path.join(data_root, name)
        cleaned = warehouse.clean_rides(jobs.conformed_rides(spark, tables)).where("booking_status = 'Completed'").collect()
        leaves, reaches = Counter(), Counter()
        for r in cleaned:
            if r.booking_timestamp is not None and r.actual_ride_min is not None:
                end = r.booking_timestamp + dt.timedelta(minutes=r.actual_ride_min)
                leaves[r.pickup_location, f"{r.booking_timestamp:%A}", r.booking_timestamp.hour] += 1
                reaches[r.drop_location, f"{end:%A}", end.hour] += 1
        expected = [(*k, leaves[k], reaches[k], reaches[k] - leaves[k]) for k in leaves.keys() | reaches.keys()]
        assert sorted(map(tuple, jobs.zone_balance(spark, tables).collect())) == sorted(expected)
