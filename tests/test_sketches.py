"""Approximate summaries stay within their stated error of the exact values."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faresight.functions.expressions import month_key
from faresight.operators import sketches
from faresight.plans import warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rides(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "rides.parquet"))


def test_monthly_active_customers_within_three_percent(rides):
    exact = rides.filter("booking_timestamp IS NOT NULL AND customer_id IS NOT NULL").groupBy(
        month_key().alias("mnth")).agg(F.countDistinct("customer_id").alias("exact"))
    est = sketches.monthly_active_customers(rides)
    joined = exact.join(est, "mnth", "full").collect()
    assert joined
    for r in joined:
        assert abs(r.active_customers - r.exact) <= 0.03 * r.exact


def test_distance_quantiles_within_one_percent_of_rank(rides):
    clean = warehouse.clean_rides(rides)
    est = {r.vehicle_type: r for r in sketches.distance_quantiles(clean).collect()}
    ranked = clean.select(
        "vehicle_type", "ride_distance_km",
        F.rank().over(Window.partitionBy("vehicle_type").orderBy("ride_distance_km")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy("vehicle_type").orderBy("ride_distance_km")
                               .rangeBetween(Window.unboundedPreceding, 0)).alias("hi"),
        F.count(F.lit(1)).over(Window.partitionBy("vehicle_type")).alias("n"),
    ).collect()
    spans = {}
    for r in ranked:
        spans.setdefault((r.vehicle_type, r.ride_distance_km), (r.lo, r.hi, r.n))
    for vt, r in est.items():
        for q, name in zip(sketches.QUANTILES, ("p25", "p50", "p75", "p95")):
            lo, hi, n = spans[(vt, r[name])]
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_frequent_pickup_zones(rides):
    clean = warehouse.clean_rides(rides)
    n = clean.count()
    exact = {r.pickup_location: r["count"] for r in clean.groupBy("pickup_location").count().collect()}
    got = {r.pickup_location: r.est_rides for r in sketches.frequent_pickup_zones(clean).collect()}
    for zone, c in exact.items():
        if c >= 0.01 * n:
            assert zone in got
        if c < 0.009 * n:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.001 * n
