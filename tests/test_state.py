"""Shared state folders, lineage cutting and the command line."""

import os

from pyspark.sql import functions as F

from faresight.plans import jobs
from faresight.__main__ import job_names
from faresight.sources import tables


def test_state_root_follows_the_session(spark):
    assert tables.state_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_job_folder_is_stable_and_input_specific(spark):
    a = tables.job_folder(spark, "job", "/data/x")
    assert a == tables.job_folder(spark, "job", "/data/x")
    assert a != tables.job_folder(spark, "job", "/data/y")
    assert a.startswith(tables.state_root(spark))


def test_materialize_keeps_rows(spark, data_root):
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "vehicles.parquet"))
    assert sorted(tables.materialize(df).collect()) == sorted(df.collect())


def test_materialized_rows_are_read_by_column(spark):
    kept = tables.materialize(spark.range(5).withColumn("wide", F.repeat(F.lit("x"), 1000)))
    assert kept.schema.names == ["id", "wide"] and len(kept.select("id").inputFiles()) > 0


def test_run_ids_are_unique():
    assert len({tables.run_id() for _ in range(50)}) == 50


def test_command_line_lists_every_job():
    names = job_names()
    assert "monthly_revenue_growth" in names and "dashboard_refresh" in names
    assert len(names) >= 79


def test_jobs_read_the_given_tables(spark, data_root, scratch):
    """A file replaced by another of the same size changes the result."""
    import tempfile

    rides = tables.read_table(spark, os.path.join(data_root, "sf0.001"), "rides").limit(40)
    folder = tempfile.mkdtemp(dir=scratch)
    for prefix in ("RB-A", "RB-B"):
        own = rides.withColumn("booking_id", F.concat(F.lit(prefix), F.col("source_order").cast("string")))
        own.coalesce(1).write.mode("overwrite").parquet(f"{folder}/rides.parquet/part=1")
        spark.catalog.refreshByPath(f"{folder}/rides.parquet")
        shown = jobs.rides_by_driver(spark, folder)
        assert shown.agg(F.sum("total_ride")).first()[0] == 40
        found = jobs._warehouse_rides(spark, folder)
        assert found.where(F.col("booking_id").startswith(prefix)).count() == 40


def test_warehouse_and_notebook_jobs_write_their_outputs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job, name, outputs in (
        (jobs.warehouse_clean_rides, "warehouse", ["raw_rides_snapshot", "reports/null_counts", "reports/violations"]),
        (jobs.notebook_clean_rides, "notebook", ["reports/dedup_report", "reports/missing_keys"]),
    ):
        rows = [job(spark, folder).count() for _ in range(2)]
        assert rows[0] == rows[1] > 0
        root = tables.job_folder(spark, name, folder)
        for output in outputs:
            assert len(tables.complete_folders(spark, root, output)) >= 2
