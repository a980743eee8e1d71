"""A seven-row worked example with hand-computed answers for both profiles.

The rides below are made up for the test. b1 is booked twice; b2 lacks a
distance, a payment and actual minutes; b3 is a cancellation flagged by both
parties; b4 is an incomplete ride without payment; b5 is an incomplete ride
that paid more than its fare; b6 has a negative delay.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from faresight.operators import cleaning, insights, reports
from faresight.plans import notebook, warehouse
from pyspark.sql.types import LongType, StructField, StructType

from faresight.schemas import RIDE_STATUS_SCHEMA, RIDES_SCHEMA


def with_order(schema):
    return StructType(schema.fields + [StructField("source_order", LongType())])

RIDE_ROWS = [
    # order, booking, time, customer, driver, vehicle, pickup, km, peak, estimate, actual, fare, status, paid
    (1, "b1", "2024-01-01 08:00:00", "c1", "d1", "v1", "Z1", "5.00", 1, 10, 12, "100.00", "Completed", "90"),
    (2, "b1", "2024-01-02 09:00:00", "c1", "d1", "v1", "Z1", "5.00", 1, 10, 14, "100.00", "Completed", "80"),
    (3, "b2", "2024-01-03 12:00:00", "c1", "d2", "v1", None, None, 0, 20, None, "200.00", "Completed", None),
    (4, "b3", "2024-02-05 18:00:00", "c2", "d2", "v2", "Z2", "0.00", 1, 15, None, "150.00", "Cancelled", "30"),
    (5, "b4", "2024-04-06 12:00:00", "c3", "d3", "v2", "Z2", "15.00", 0, 30, None, "100.01", "Incomplete", None),
    (6, "b5", "2024-04-07 08:00:00", "c3", "d3", "v1", "Z3", "120.00", 1, 40, 50, "100.00", "Incomplete", "120"),
    (7, "b6", "2024-05-08 23:00:00", "c4", "d3", "v2", "Z1", "100.00", 0, 60, 55, "70.00", "Completed", "80"),
]


def _dec(x):
    return None if x is None else D(x)


@pytest.fixture(scope="module")
def raw(spark):
    rides = [
        (b, dt.datetime.fromisoformat(ts), c, d, v, p, "Z9", _dec(km), "Cash", peak, D("1.00"), est, act,
         _dec(fare), status, _dec(paid), order)
        for order, b, ts, c, d, v, p, km, peak, est, act, fare, status, paid in RIDE_ROWS
    ]
    rides_df = spark.createDataFrame(rides, with_order(RIDES_SCHEMA))
    status = [(b, 1 if b == "b3" else 0, 1 if b == "b3" else 0, None, None, i)
              for i, b in enumerate(["b1", "b2", "b3", "b4", "b5", "b6"])]
    status_df = spark.createDataFrame(status, with_order(RIDE_STATUS_SCHEMA))
    return {"rides": rides_df, "ride_status": status_df}


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_warehouse_cleaned_values(raw):
    got = {r.booking_id: r for r in warehouse.clean_rides(raw["rides"]).collect()}
    expected = {
        "b1": ("5.00", 14, "80.000", 4, "Medium", "20.00", "0.00"),
        "b2": ("48.00", 20, "200.000", 0, "Long", "0.00", "0.00"),
        "b3": ("0.00", 0, "0.000", None, "Short", "0.00", "150.00"),
        "b4": ("15.00", 0, "50.010", None, "Medium", "0.00", "0.00"),
        "b5": ("120.00", 50, "120.000", None, "Long", "0.00", "0.00"),
        "b6": ("100.00", 55, "80.000", -5, "Long", "0.00", "0.00"),
    }
    for b, (km, actual, paid, delay, cat, op, canc) in expected.items():
        r = got[b]
        assert (r.ride_distance_km, r.actual_ride_min, r.final_paid_amount, r.delay_min) == (D(km), actual, D(paid), delay)
        assert (r.ride_length_category, r.operational_loss, r.cancellation_loss) == (cat, D(op), D(canc))


def test_notebook_cleaned_values(raw):
    got = {r.booking_id: r for r in notebook.joined_rides(raw["rides"], raw["ride_status"]).collect()}
    expected = {
        "b1": ("5.000", 12, "90.000", 2, "Short", "0.000", "0.00"),
        "b2": ("15.000", 20, "200.000", 0, "Medium", "0.000", "0.00"),
        "b3": ("0.000", 15, "0.000", 0, None, "0.000", "150.00"),
        "b4": ("15.000", 30, "50.005", 0, "Medium", "50.005", "0.00"),
        "b5": ("120.000", 50, "50.000", 10, None, "-20.000", "0.00"),
        "b6": ("100.000", 55, "80.000", -5, "Long", "0.000", "0.00"),
    }
    for b, (km, actual, paid, delay, cat, op, canc) in expected.items():
        r = got[b]
        assert (r.ride_distance_km, r.actual_ride_min, r.final_paid_amount, r.delay_min) == (D(km), actual, D(paid), delay)
        assert (r.ride_length_category, r.operational_loss, r.cancellation_loss) == (cat, D(op), D(canc))


def test_warehouse_reports(raw):
    rides = warehouse.clean_rides(raw["rides"])
    status = cleaning.clean_ride_status(raw["ride_status"])
    assert one(reports.total_revenue(rides)).total_revenue == D("530.010")
    assert one(reports.total_rides(rides)).total_rides == 6
    assert one(reports.completion_rate(rides)).completion_rate_pct == D("50.00")
    assert one(reports.cancellation_rate(rides)).cancellation_rate_pct == D("16.67")
    assert one(reports.revenue_leakage(rides)).revenue_leak_pct == D("23.610783")
    assert one(reports.avg_ride_value(rides)).avg_ride_value == D("88.34")
    assert one(reports.avg_ride_distance(rides)).avg_ride_distance_km == D("48.00")
    assert one(reports.repeat_customer_rate(rides)).repeat_cust_pct == D("50.00")
    assert one(reports.avg_delay(rides)).avg_delay_mins == D("-0.3333")
    growth = {r.mnth: (r.revenue, r.mom_grwth_pct) for r in reports.monthly_revenue_growth(rides).collect()}
    assert growth == {
        "2024-01": (D("280.000"), None),
        "2024-02": (D("0.000"), D("-100.00")),
        "2024-04": (D("170.010"), None),
        "2024-05": (D("80.000"), D("-52.94")),
    }
    top = [tuple(r) for r in reports.top_customers(rides, n=2).collect()]
    assert top == [("c1", D("280.000"), 1, D("52.83")), ("c3", D("170.010"), 2, D("32.08"))]
    rates = {r.driver_id: r.driver_cancel_rate for r in reports.driver_cancellation_rate(rides, status).collect()}
    assert set(rates.values()) == {D("0.00")}
    assert [tuple(r) for r in reports.cancellation_reasons(status).collect()] == [("Not Applicable", 1)]
    pareto = [tuple(r) for r in reports.driver_revenue_pareto(rides).collect()]
    assert pareto == [("d2", D("200.000"), D("55.56"))]


def test_notebook_insights(raw):
    joined = notebook.joined_rides(raw["rides"], raw["ride_status"])
    overview = one(insights.business_overview(joined))
    assert tuple(overview) == (D("470.005"), 6, D("16.666667"), D("33.333333"), D("1.166667"))
    leak = one(insights.leakage_breakdown(joined))
    assert tuple(leak) == (D("4.167303"), D("20.833044"), D("25.000347"))


def test_pareto_excludes_everyone_when_one_driver_dominates(spark, raw):
    rides = warehouse.clean_rides(raw["rides"]).filter("driver_id = 'd2'")
    assert reports.driver_revenue_pareto(rides).count() == 0


def test_top_n_ties_share_rank(spark):
    rows = [("a", D("10.000")), ("b", D("10.000")), ("c", D("5.000")), ("d", None)]
    df = spark.createDataFrame(
        [(c, "Completed", p) for c, p in rows], "customer_id string, booking_status string, final_paid_amount decimal(10,3)"
    )
    top = [tuple(r)[:3] for r in reports.top_customers(df, n=2).collect()]
    assert top == [("a", D("10.000"), 1), ("b", D("10.000"), 1)]
    top4 = [tuple(r)[:3] for r in reports.top_customers(df, n=4).collect()]
    assert top4[-1] == ("d", None, 4)
