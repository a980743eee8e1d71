"""Whole warehouse and notebook jobs: reports, gating and exports."""

import os
import tempfile

from pyspark.sql import functions as F

from faresight.plans import notebook, warehouse
from faresight.sources.tables import read_tables


def test_warehouse_does_not_publish_with_broken_keys(spark, data_root, scratch):
    raw = read_tables(spark, os.path.join(data_root, "sf0.001"))
    out = tempfile.mkdtemp(dir=scratch)
    run = warehouse.run(spark, raw, out)
    assert not run.published
    assert run.violations.count() > 0
    assert not os.path.exists(os.path.join(out, "rides"))
    assert spark.read.parquet(run.snapshot_path).count() == raw["rides"].count()
    after = {r.table_name: r.duplicate_cnt for r in run.duplicate_keys_after.collect()}
    assert after["rides"] == 0 and after["ride_status"] == 0


def test_warehouse_publishes_when_keys_hold(spark, data_root, scratch):
    raw = read_tables(spark, os.path.join(data_root, "sf0.001"))
    rides = raw["rides"].join(raw["customers"].select("customer_id"), "customer_id", "left_semi")
    rides = rides.join(raw["drivers"].select("driver_id"), "driver_id", "left_semi")
    rides = rides.join(raw["vehicles"].select("vehicle_type"), "vehicle_type", "left_semi")
    rides = rides.filter(F.col("booking_id").isNotNull())
    status = raw["ride_status"].filter(F.col("booking_id").isNotNull())
    raw = dict(raw, rides=rides, ride_status=status)
    out = tempfile.mkdtemp(dir=scratch)
    run = warehouse.run(spark, raw, out)
    assert run.published
    assert spark.read.parquet(run.output_paths["rides"]).count() == warehouse.clean_rides(rides).count()


def test_notebook_run_reports_and_exports(spark, data_root, scratch):
    raw = read_tables(spark, os.path.join(data_root, "odd"))
    out = tempfile.mkdtemp(dir=scratch)
    run = notebook.run(raw, out)
    report = {r.table_name: (r.duplicates_before, r.duplicates_after) for r in run.dedup_report.collect()}
    assert report["rides"][1] == 0 and report["ride_status"][1] == 0
    rules = {(r.stage, r.rule): r.violations for r in run.rule_violations.collect()}
    assert rules[("after_repair", "incomplete_payment")] == 0
    assert rules[("after_repair", "cancelled_payment")] == 0
    assert rules[("after_repair", "double_cancellation")] == 0
    assert rules[("before_repair", "incomplete_payment")] > 0
    assert set(run.export_paths) == {"rides", "ride_status", "customers", "drivers", "vehicles"}
    exported = spark.read.csv(run.export_paths["rides"], header=True)
    assert exported.count() == run.tables["rides"].count()
    assert run.missing_keys.count() > 0


def test_key_reports_read_stored_rows(spark, data_root, scratch):
    """Counting keys in the tasks that also deduplicate takes the memory of both."""
    raw = read_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    tables = warehouse.clean_tables(raw)
    assert "Window" in plan(warehouse.key_checks(tables))
    checks = warehouse.key_checks(warehouse.with_stored_keys(tables))
    assert "Window" not in plan(checks)
    assert sorted(checks.collect()) == sorted(warehouse.key_checks(tables).collect())
    run = warehouse.run(spark, raw, tempfile.mkdtemp(dir=scratch))
    assert "Window" not in plan(run.duplicate_keys_after)


def test_notebook_job_deduplicates_once(spark, data_root, scratch):
    """Its reports and tables read the stored first rows of each booking."""
    raw = read_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    run = notebook.run(raw, tempfile.mkdtemp(dir=scratch))
    for df in (run.dedup_report, run.rule_violations, run.joined, *run.tables.values()):
        assert "Window" not in plan(df)
    lazy = notebook.run(raw)
    assert "Window" in plan(lazy.dedup_report)
    for name in ("dedup_report", "rule_violations"):
        assert sorted(getattr(run, name).collect()) == sorted(getattr(lazy, name).collect())
