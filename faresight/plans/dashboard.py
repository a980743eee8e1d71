"""The scheduled dashboard refresh.

One job rebuilds every table a dashboard reads from the raw tables:

1. clean with both profiles and write the cleaned tables once, so every
   report reads stored, pruned Parquet instead of recomputing the cleaning;
2. compute each warehouse report and notebook insight from the stored tables
   and write it under its own name;
3. write the key and rule checks beside them, so the dashboard can show data
   quality next to the figures;
4. write the list of all tables with their row counts, counted from storage.

Each refresh writes a new run folder under the output folder, so a reader of
an earlier refresh is never disturbed and nothing is deleted. The list comes
last, so a run that was stopped has none, and ``latest_refresh`` skips it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import cleaning, insights, reports, validation
from faresight.plans import notebook, warehouse
from faresight.sources.tables import complete_folders, read_tables, run_id

LISTING = "written_tables"

WAREHOUSE_REPORTS = {
    "total_revenue": reports.total_revenue,
    "total_rides": reports.total_rides,
    "completion_rate": reports.completion_rate,
    "cancellation_rate": reports.cancellation_rate,
    "revenue_leakage": reports.revenue_leakage,
    "avg_ride_value": reports.avg_ride_value,
    "avg_ride_distance": reports.avg_ride_distance,
    "repeat_customer_rate": reports.repeat_customer_rate,
    "avg_delay": reports.avg_delay,
    "monthly_revenue_growth": reports.monthly_revenue_growth,
    "weekday_revenue": reports.weekday_revenue,
    "hourly_rides": reports.hourly_rides,
    "hourly_delay": reports.hourly_delay,
    "monthly_cancellation_rate": reports.monthly_cancellation_rate,
    "top_customers": reports.top_customers,
    "ride_frequency_distribution": reports.ride_frequency_distribution,
    "customer_monthly_revenue": reports.customer_monthly_revenue,
    "rides_by_driver": reports.rides_by_driver,
    "top_drivers": reports.top_drivers,
    "driver_performance": reports.driver_performance,
    "driver_revenue_pareto": reports.driver_revenue_pareto,
    "length_category_summary": reports.length_category_summary,
    "peak_hour_revenue": reports.peak_hour_revenue,
    "supply_demand_gap": reports.supply_demand_gap,
}

NOTEBOOK_INSIGHTS = {
    "business_overview": insights.business_overview,
    "revenue_by_status": insights.revenue_by_status,
    "leakage_breakdown": insights.leakage_breakdown,
    "status_mix_by_peak": insights.status_mix_by_peak,
    "delay_by_vehicle": insights.delay_by_vehicle,
    "top_pickup_locations": insights.top_pickup_locations,
    "repeat_customer_share": insights.repeat_customer_share,
}


def refresh(spark: SparkSession, tables_dir: str, out_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Rebuild all dashboard tables in a new run folder under ``out_dir``.

    Returns ``run``, ``table_name`` and ``row_count`` of each written table."""
    run = run_id()
    out = f"{out_dir.rstrip('/')}/{run}"
    raw = read_tables(spark, tables_dir)

    def store(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    rides = store("clean/warehouse_rides", warehouse.clean_rides(raw["rides"]))
    status = store("clean/ride_status", cleaning.clean_ride_status(raw["ride_status"]))
    customers = store("clean/warehouse_customers", cleaning.warehouse_clean_customers(raw["customers"]))
    joined = store(
        "clean/notebook_joined_rides", insights.rides_with_status(notebook.clean_rides(raw["rides"]), status)
    )
    vehicles = raw["vehicles"]

    outputs: dict[str, DataFrame] = {}
    for name, report in WAREHOUSE_REPORTS.items():
        outputs[name] = report(rides)
    outputs["revenue_by_city"] = reports.revenue_by_city(rides, customers)
    outputs["driver_cancellation_rate"] = reports.driver_cancellation_rate(rides, status)
    outputs["vehicle_economics"] = reports.vehicle_economics(rides, vehicles)
    outputs["fare_vs_revenue"] = reports.fare_vs_revenue(rides, vehicles)
    outputs["cancellation_reasons"] = reports.cancellation_reasons(status)
    for name, insight in NOTEBOOK_INSIGHTS.items():
        outputs[name] = insight(joined)
    outputs["key_violations"] = warehouse.key_checks(
        {"rides": rides, "ride_status": status, "customers": customers,
         "drivers": raw["drivers"], "vehicles": vehicles}
    )
    outputs["cancelled_payment_errors"] = validation.cancelled_payment_errors(raw["rides"])

    written = [(f"clean/{n}", df) for n, df in (("warehouse_rides", rides), ("ride_status", status),
                                                 ("warehouse_customers", customers),
                                                 ("notebook_joined_rides", joined))]
    # Reports are small jobs over the stored tables; submitting several at once
    # keeps the cluster busy instead of waiting on each job's last task.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        stored = pool.map(lambda item: (f"reports/{item[0]}", store(f"reports/{item[0]}", item[1])),
                          outputs.items())
        written += list(stored)
    listing = reduce(
        lambda a, b: a.unionByName(b),
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(run).alias("run"), F.lit(n).alias("table_name"), "row_count")
         for n, df in written],
    )
    return store(LISTING, listing.coalesce(1))


def latest_refresh(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest refresh that wrote all its tables, if there is one."""
    runs = complete_folders(spark, out_dir, LISTING)
    return runs[-1] if runs else None
