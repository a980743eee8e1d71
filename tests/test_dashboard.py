"""The dashboard refresh writes exactly what the reports return when
computed straight from the raw tables."""

import os
import tempfile

from faresight.plans import dashboard, jobs

from helpers import rows_of


def test_refresh_matches_direct_reports(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(dir=scratch)
    rows = dashboard.refresh(spark, tables, out).collect()
    listing = {r.table_name: r.row_count for r in rows}
    run = rows[0].run
    assert os.listdir(out) == [run]
    names = list(dashboard.WAREHOUSE_REPORTS) + list(dashboard.NOTEBOOK_INSIGHTS) + [
        "revenue_by_city", "driver_cancellation_rate", "vehicle_economics", "fare_vs_revenue", "cancellation_reasons",
    ]
    for name in names:
        stored = spark.read.parquet(os.path.join(out, run, "reports", name))
        direct = getattr(jobs, name)(spark, tables)
        assert rows_of(stored) == rows_of(direct), name
        assert listing[f"reports/{name}"] == direct.count()
    assert listing["clean/warehouse_rides"] == jobs.warehouse_clean_rides(spark, tables).count()
    assert listing["reports/key_violations"] == jobs.warehouse_key_checks(spark, tables).count()
    assert dashboard.latest_refresh(spark, out).endswith(run)
    # A stopped run has tables, but not yet their list.
    spark.range(1).write.parquet(os.path.join(out, "99990101T000000-stopped", "clean", "ride_status"))
    assert dashboard.latest_refresh(spark, out).endswith(run)
    assert dashboard.latest_refresh(spark, os.path.join(out, "nothing")) is None
