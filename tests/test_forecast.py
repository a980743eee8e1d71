"""The demand forecast: better than last week's numbers, and blind to what
comes after its cutoff."""

import datetime as dt
import os

from pyspark.sql import functions as F

from faresight.operators.cleaning import dedup_first
from faresight.plans.forecast import HOURS, demand_forecast
from faresight.sources.tables import read_table

CUTOFF = dt.datetime(2024, 12, 25)


def _hourly(rides, start):
    last = start + dt.timedelta(days=7)
    hour = F.date_trunc("hour", "booking_timestamp").cast("timestamp_ntz").alias("hour")
    rows = rides.where((F.col("booking_timestamp") >= F.lit(start)) & (F.col("booking_timestamp") < F.lit(last)))
    return {(r.vehicle_type, r.hour): r["count"] for r in rows.groupBy("vehicle_type", hour).count().collect()}


def test_forecast_beats_last_week(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    rides, vehicles = dedup_first(read_table(spark, tables, "rides")), read_table(spark, tables, "vehicles")
    for cutoff in (CUTOFF, dt.datetime(2024, 9, 11, 5)):
        found = {(r.vehicle_type, r.hour_start): r.forecast_requests for r in demand_forecast(rides, vehicles, cutoff).collect()}
        assert len(found) == HOURS * vehicles.count() and min(found.values()) >= 0
        actual, week = _hourly(rides, cutoff), dt.timedelta(days=7)
        naive = _hourly(rides, cutoff - week)
        error = lambda guess: sum((guess(v, h) - actual.get((v, h), 0)) ** 2 for v, h in found)
        assert error(lambda v, h: found[v, h]) < 0.75 * error(lambda v, h: naive.get((v, h - week), 0))


def test_later_rides_change_nothing(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rides, vehicles = read_table(spark, tables, "rides"), read_table(spark, tables, "vehicles")
    earlier = rides.where(F.col("booking_timestamp") < F.lit(CUTOFF))
    forecast = lambda df: sorted(tuple(r) for r in demand_forecast(df, vehicles, CUTOFF).collect())
    assert forecast(rides) == forecast(earlier)
    assert {r[2] for r in forecast(rides.limit(0))} == {0.0}
