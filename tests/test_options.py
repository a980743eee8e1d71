"""Optional warehouse behaviours: case- and accent-insensitive labels, and
keeping repeated status rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql.types import LongType, StructField, StructType

from faresight.operators import reports
from faresight.plans import warehouse
from faresight.schemas import CUSTOMERS_SCHEMA, DRIVERS_SCHEMA, RIDE_STATUS_SCHEMA, RIDES_SCHEMA, VEHICLES_SCHEMA


def _tables(spark):
    # Rides, statuses and dimensions made up for the test.
    def ride(b, status, paid, order):
        return (b, dt.datetime(2024, 1, order, 10), "C1", "D1", "Mini", "A", "B", D("3.00"), "Cash", 0, D("1.00"),
                10, None, D("50.00"), status, paid, order)

    with_order = lambda schema: StructType(schema.fields + [StructField("source_order", LongType())])
    rides = spark.createDataFrame(
        [ride("B1", "Completed", None, 1), ride("B2", "completed", None, 2), ride("B3", "CANCELLED", D("9.000"), 3)],
        with_order(RIDES_SCHEMA),
    )
    status = spark.createDataFrame(
        [("B1", 0, 0, None, None, 1), ("B1", 0, 0, None, None, 2), ("B3", 1, 0, "x", None, 3)],
        with_order(RIDE_STATUS_SCHEMA),
    )
    customers = spark.createDataFrame([("C1", dt.datetime(2023, 1, 1), "Brückenau")], CUSTOMERS_SCHEMA)
    drivers = spark.createDataFrame([("D1", dt.date(2020, 1, 1), 3, "X")], DRIVERS_SCHEMA)
    vehicles = spark.createDataFrame([("Mini", D("40.00"), D("12.00"))], VEHICLES_SCHEMA)
    return {"rides": rides, "ride_status": status, "customers": customers, "drivers": drivers, "vehicles": vehicles}


def test_exact_matching_is_the_default(spark):
    rides = warehouse.clean_tables(_tables(spark))["rides"]
    assert reports.completion_rate(rides).first()[0] == D("33.33")
    paid = {r.booking_id: r.final_paid_amount for r in rides.collect()}
    assert paid == {"B1": D("50.000"), "B2": None, "B3": D("9.000")}


def test_collation_makes_statuses_case_insensitive(spark):
    rides = warehouse.clean_tables(_tables(spark), collation="UNICODE_CI_AI")["rides"]
    assert reports.completion_rate(rides).first()[0] == D("66.67")
    assert reports.cancellation_rate(rides).first()[0] == D("33.33")
    paid = {r.booking_id: r.final_paid_amount for r in rides.collect()}
    assert paid == {"B1": D("50.000"), "B2": D("50.000"), "B3": D("0.000")}


def test_keeping_repeated_status_rows_fails_the_key_check(spark):
    kept = warehouse.key_checks(warehouse.clean_tables(_tables(spark), dedup_status=False))
    assert [(r.table_name, r.key_value, r.row_count) for r in kept.filter("table_name = 'ride_status'").collect()] == [
        ("ride_status", "B1", 2)
    ]
    assert warehouse.key_checks(warehouse.clean_tables(_tables(spark))).filter("table_name = 'ride_status'").count() == 0
