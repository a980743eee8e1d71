"""Properties that hold between reports, and plan checks for scale."""

import os
import re

import pytest
from pyspark.sql import functions as F

from faresight.operators import insights, reports
from faresight.operators.ranking import running_totals
from faresight.plans import jobs, notebook, warehouse


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rides(spark, tables_dir):
    return warehouse.clean_rides(spark.read.parquet(os.path.join(tables_dir, "rides.parquet")))


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_grouped_revenue_adds_up(rides):
    total = reports.total_revenue(rides).first().total_revenue
    for report in (reports.monthly_revenue_growth, reports.weekday_revenue, reports.length_category_summary,
                   reports.peak_hour_revenue):
        assert _sum(report(rides), "revenue") == total
    assert _sum(reports.hourly_rides(rides), "ride_count") == reports.total_rides(rides).first().total_rides
    dist = reports.ride_frequency_distribution(rides)
    assert _sum(dist.withColumn("x", F.col("ride_count") * F.col("number_of_cust")), "x") == rides.count()


def test_status_mix_adds_up_per_flag(spark, tables_dir):
    joined = notebook.joined_rides(spark.read.parquet(os.path.join(tables_dir, "rides.parquet")),
                                   spark.read.parquet(os.path.join(tables_dir, "ride_status.parquet")))
    for r in insights.status_mix_by_peak(joined).groupBy("peak_hour_flag").agg(F.sum("proportion").alias("s")).collect():
        assert abs(float(r.s) - 1.0) < 1e-5


def test_results_do_not_depend_on_partitions_or_time_zone(spark, tables_dir):
    raw = spark.read.parquet(os.path.join(tables_dir, "rides.parquet"))
    before = sorted(reports.monthly_revenue_growth(warehouse.clean_rides(raw)).collect(), key=str)
    old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(reports.monthly_revenue_growth(warehouse.clean_rides(raw)).collect(), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])
    assert before == after


UNPARTITIONED_WINDOW = re.compile(r"\bWindow \[.*\], \[\], \[")


def _built_from_raw(spark, tables_dir, name):
    from faresight.operators import cleaning
    from faresight.sources.tables import read_tables

    raw = read_tables(spark, tables_dir)
    clean = warehouse.clean_rides(raw["rides"])
    status = cleaning.clean_ride_status(raw["ride_status"])
    return {
        "warehouse_clean_rides": lambda: clean,
        "notebook_joined_rides": lambda: notebook.joined_rides(raw["rides"], raw["ride_status"]),
        "customer_monthly_revenue": lambda: reports.customer_monthly_revenue(clean),
        "revenue_by_city": lambda: reports.revenue_by_city(clean, cleaning.warehouse_clean_customers(raw["customers"])),
        "driver_cancellation_rate": lambda: reports.driver_cancellation_rate(clean, status),
        "dedup_report": lambda: jobs.dedup_report(spark, tables_dir),
    }[name]()


@pytest.mark.parametrize("name", ["warehouse_clean_rides", "notebook_joined_rides", "customer_monthly_revenue",
                                  "revenue_by_city", "driver_cancellation_rate", "dedup_report"])
def test_plans_have_no_python_and_no_single_task_window(spark, tables_dir, name):
    df = _built_from_raw(spark, tables_dir, name)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert not UNPARTITIONED_WINDOW.search(plan)


def test_running_totals_are_summed_by_range(spark):
    # Made up: half of all amounts belong to small values, one value is missing.
    rows = [(None, 7)] + [(i if i < 500 else i * i, 1 + i % 3) for i in range(1000)]
    totals = spark.createDataFrame(rows, "value bigint, amount bigint")
    found = running_totals(totals, ranges=8)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Window \[.*\], \[range#\d+\], \[value#\d+L? ASC", plan)
    lower, expected = 0, []
    for value, amount in rows:
        expected.append((value, amount, lower, sum(a for _, a in rows)))
        lower += amount
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[2], r[1])) == expected
    assert running_totals(totals.limit(0)).count() == 0


def test_filters_reach_the_scan(spark, tables_dir):
    df = jobs.cancelled_payment_errors(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(booking_status), EqualTo(booking_status,Cancelled)" in plan
    assert "ReadSchema: struct<booking_id:string,booking_status:string,final_paid_amount:decimal(10,3),source_order:bigint>" in plan
