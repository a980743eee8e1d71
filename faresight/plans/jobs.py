"""Named jobs: each reads the stored tables under ``tables_dir`` and returns
one result DataFrame.

Warehouse reports read the warehouse-cleaned rides, notebook insights read
the notebook's joined frame, and audits and rule checks read the raw tables.
Nothing is collected; every job is a lazy plan until its caller acts on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.functions.expressions import CANCELLED, COMPLETED, INCOMPLETE
from faresight.operators import audit, cleaning, customers, history, insights, labels, reports, sketches, trips, validation
from faresight.plans import comparison, dashboard, export_load, feed_load, feed_upsert, forecast, notebook, propensity, refresh, ride_time, warehouse
from faresight.schemas import LABEL_COLUMNS, RAW_TABLES, RIDES_COLUMNS
from faresight.sources import catalog, feed
from faresight.sources.tables import content_hash, job_folder, materialize, read_table, read_tables, run_id, table_path
from faresight.streaming import feed_stream, rides_stream


def _raw(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_tables(spark, tables_dir, names or RAW_TABLES)


def _warehouse_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse-cleaned rides."""
    return warehouse.clean_rides(read_table(spark, tables_dir, "rides"))


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's joined frame."""
    raw = _raw(spark, tables_dir, "rides", "ride_status")
    return notebook.joined_rides(raw["rides"], raw["ride_status"])


def _new_run(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A new output folder for one run of a job."""
    return f"{job_folder(spark, job, tables_dir)}/{run_id()}"


# --- cleaned tables -------------------------------------------------------


def warehouse_clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse-rule cleaning of raw rides, one row per booking.

    Runs the whole warehouse job: it backs up the raw rides, writes the
    duplicate, NULL and key reports, and publishes the five cleaned tables if
    all keys hold. The cleaned rides are returned either way."""
    return warehouse.run(spark, _raw(spark, tables_dir), _new_run(spark, "warehouse", tables_dir)).tables["rides"]


def clean_ride_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status rows, one per booking, reasons filled, double cancellations resolved."""
    return cleaning.clean_ride_status(read_table(spark, tables_dir, "ride_status"))


def warehouse_clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a missing home city labelled Unknown."""
    return cleaning.warehouse_clean_customers(read_table(spark, tables_dir, "customers"))


def notebook_clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with signup reduced to its date and a missing city labelled Unknown."""
    return cleaning.notebook_clean_customers(read_table(spark, tables_dir, "customers"))


def notebook_clean_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook-rule cleaning of raw rides, one row per booking.

    Runs the whole notebook job: it writes its reports and exports the five
    cleaned tables as CSV."""
    return notebook.run(_raw(spark, tables_dir), _new_run(spark, "notebook", tables_dir)).tables["rides"]


def notebook_joined_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook-cleaned rides beside their status details, with delay on every row."""
    return _joined(spark, tables_dir)


# --- warehouse reports ----------------------------------------------------


def _on_rides(report):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return report(_warehouse_rides(spark, tables_dir))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


total_revenue = _on_rides(reports.total_revenue)
total_rides = _on_rides(reports.total_rides)
completion_rate = _on_rides(reports.completion_rate)
cancellation_rate = _on_rides(reports.cancellation_rate)
revenue_leakage = _on_rides(reports.revenue_leakage)
avg_ride_value = _on_rides(reports.avg_ride_value)
avg_ride_distance = _on_rides(reports.avg_ride_distance)
repeat_customer_rate = _on_rides(reports.repeat_customer_rate)
avg_delay = _on_rides(reports.avg_delay)
monthly_revenue_growth = _on_rides(reports.monthly_revenue_growth)
weekday_revenue = _on_rides(reports.weekday_revenue)
hourly_rides = _on_rides(reports.hourly_rides)
hourly_delay = _on_rides(reports.hourly_delay)
monthly_cancellation_rate = _on_rides(reports.monthly_cancellation_rate)
top_customers = _on_rides(reports.top_customers)
ride_frequency_distribution = _on_rides(reports.ride_frequency_distribution)
customer_monthly_revenue = _on_rides(reports.customer_monthly_revenue)
rides_by_driver = _on_rides(reports.rides_by_driver)
top_drivers = _on_rides(reports.top_drivers)
driver_performance = _on_rides(reports.driver_performance)
driver_revenue_pareto = _on_rides(reports.driver_revenue_pareto)
length_category_summary = _on_rides(reports.length_category_summary)
peak_hour_revenue = _on_rides(reports.peak_hour_revenue)
supply_demand_gap = _on_rides(reports.supply_demand_gap)


def revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer home city for bookings whose customer is known."""
    city = cleaning.warehouse_clean_customers(read_table(spark, tables_dir, "customers"))
    return reports.revenue_by_city(_warehouse_rides(spark, tables_dir), city)


def driver_cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver, the percentage of bookings with a status row that the driver cancelled."""
    return reports.driver_cancellation_rate(
        _warehouse_rides(spark, tables_dir), clean_ride_status(spark, tables_dir)
    )


def vehicle_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, revenue and mean distance per vehicle type on the rate card."""
    return reports.vehicle_economics(_warehouse_rides(spark, tables_dir), read_table(spark, tables_dir, "vehicles"))


def fare_vs_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean quoted fare against mean amount paid per vehicle type on the rate card."""
    return reports.fare_vs_revenue(_warehouse_rides(spark, tables_dir), read_table(spark, tables_dir, "vehicles"))


def cancellation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of cancellations per stated reason."""
    return reports.cancellation_reasons(clean_ride_status(spark, tables_dir))


# --- notebook insights ----------------------------------------------------


def _on_joined(insight):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return insight(_joined(spark, tables_dir))

    job.__name__ = insight.__name__
    job.__doc__ = insight.__doc__
    return job


business_overview = _on_joined(insights.business_overview)
revenue_by_status = _on_joined(insights.revenue_by_status)
leakage_breakdown = _on_joined(insights.leakage_breakdown)
status_mix_by_peak = _on_joined(insights.status_mix_by_peak)
delay_by_vehicle = _on_joined(insights.delay_by_vehicle)
top_pickup_locations = _on_joined(insights.top_pickup_locations)
repeat_customer_share = _on_joined(insights.repeat_customer_share)


def notebook_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment and double-cancellation rule breaches before and after the
    notebook's overpayment repair."""
    raw = _raw(spark, tables_dir, "rides", "ride_status")
    return notebook.rule_report(raw["rides"], raw["ride_status"])


def joined_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing check of the joined frame: size, columns with NULLs, surplus copies."""
    return audit.quality_summary(_joined(spark, tables_dir))


# --- audits of the raw tables -----------------------------------------------


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each of the five raw tables."""
    return audit.row_counts(_raw(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and data-column count of each raw table."""
    return audit.table_shape(_raw(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema listing of each raw table."""
    return audit.column_types(_raw(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every data column of every raw table, zeros kept."""
    return audit.column_null_counts(_raw(spark, tables_dir))


def nonzero_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns with missing values and their counts, per raw table."""
    return audit.nonzero_null_counts(_raw(spark, tables_dir))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus identical rows in each raw table."""
    return audit.duplicate_row_count(_raw(spark, tables_dir))


def duplicate_key_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once in each raw table."""
    return audit.duplicate_key_count(_raw(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of each numeric column of raw rides."""
    return audit.describe_numeric(read_table(spark, tables_dir, "rides"))


def describe_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency per text column of raw customers."""
    return audit.describe_text(read_table(spark, tables_dir, "customers"))


def table_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One long report per raw table: shape, types, NULL columns, copies and statistics."""
    return audit.table_audit_report(_raw(spark, tables_dir))


def dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus identical rows of rides and ride_status before and after first-in-file deduplication."""
    raw = _raw(spark, tables_dir, "rides", "ride_status")
    return audit.dedup_report(raw, {n: cleaning.dedup_first(df) for n, df in raw.items()})


def distinct_booking_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct booking ids in rides and in ride_status."""
    return audit.distinct_key_counts(_raw(spark, tables_dir, "rides", "ride_status"))


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five raw rides in export order."""
    return audit.preview(read_table(spark, tables_dir, "rides"))


# --- key and rule checks --------------------------------------------------------


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the raw tables that are NULL or repeated."""
    return validation.primary_key_violations(_raw(spark, tables_dir))


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, driver and vehicle references of cleaned rides missing from their tables."""
    raw = _raw(spark, tables_dir, "customers", "drivers", "vehicles")
    return validation.foreign_key_violations(
        _warehouse_rides(spark, tables_dir), raw["customers"], raw["drivers"], raw["vehicles"]
    )


def warehouse_key_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key violations of the five warehouse-cleaned tables and broken
    customer, driver and vehicle references of cleaned rides: the check that
    must come back empty before the warehouse publishes."""
    return warehouse.key_checks(warehouse.with_stored_keys(warehouse.clean_tables(_raw(spark, tables_dir))))


def missing_ride_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys used by notebook-cleaned rides that ride_status, customers or drivers lack."""
    raw = _raw(spark, tables_dir, "rides", "ride_status", "customers", "drivers")
    return validation.missing_ride_keys(
        notebook.clean_rides(raw["rides"]), raw["ride_status"], raw["customers"], raw["drivers"]
    )


def text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels stored under several spellings that differ only in case or
    white space, with each spelling's row count."""
    return validation.text_variants(_raw(spark, tables_dir, *LABEL_COLUMNS), LABEL_COLUMNS)


def signup_after_first_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose recorded signup comes after their first booking."""
    raw = _raw(spark, tables_dir, "rides", "customers")
    return validation.signup_after_first_ride(raw["rides"], raw["customers"])


def cancelled_payment_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cancelled rides with a payment other than zero, a missing one included."""
    return validation.cancelled_payment_errors(read_table(spark, tables_dir, "rides"))


def incomplete_payment_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw incomplete rides that paid at least the quoted fare."""
    return validation.incomplete_payment_errors(read_table(spark, tables_dir, "rides"))


def double_cancellation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw status rows where both the customer and the driver cancelled."""
    return validation.double_cancellation_errors(read_table(spark, tables_dir, "ride_status"))


# --- CSV hand-over ---------------------------------------------------------------


def clean_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's cleaned rides as the warehouse loads them from CSV files.

    All five cleaned tables are exported and loaded into typed tables; rows
    that don't fit go to a quarantine, and a report counts both."""
    return export_load.run(spark, _raw(spark, tables_dir), _new_run(spark, "export_load", tables_dir)).tables["rides"]


# --- export feed ---------------------------------------------------------------


def ride_feed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every accepted export line, with file and line.

    Files that are new or changed since the last call are appended to a landing
    table, their rejected lines to the quarantine beside it."""
    lines = read_table(spark, tables_dir, "ride_feed")
    root = job_folder(spark, "feed_load", table_path(tables_dir, "ride_feed"))
    feed_load.load(lines, root)
    landed = feed_load.accepted(spark, root).join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return landed.select(*feed.LINE_COLUMNS, *RIDES_COLUMNS)


def ride_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines a typed load rejects, with the first failing reason."""
    return feed.quarantine_feed(read_table(spark, tables_dir, "ride_feed"))


def ride_feed_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far behind their booking time accepted export lines arrive, per
    arrival date and booking month."""
    return feed.late_arrivals(feed.load_feed(read_table(spark, tables_dir, "ride_feed")))


def ride_feed_inferred_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded with types inferred from the data, NA tokens missing."""
    lines = read_table(spark, tables_dir, "ride_feed")
    return feed.infer_typed_lines(lines, feed.header_names(lines))


# --- continuous jobs -----------------------------------------------------------
#
# Each continuous job keeps its checkpoint and output in a folder derived from
# its input path under the session's shared state folder. A call processes
# whatever has arrived since the previous call and returns the whole result.


def _ride_stream(spark: SparkSession, tables_dir: str):
    path = table_path(tables_dir, "rides")
    return rides_stream.run(spark, path, job_folder(spark, "ride_stream", path))


def streaming_first_seen_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First row seen per booking, kept continuously as rides arrive."""
    return rides_stream.first_seen_rides(spark, _ride_stream(spark, tables_dir))


def streaming_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and completions per clock hour over first-seen rides."""
    return rides_stream.hourly_demand(spark, _ride_stream(spark, tables_dir))


def streaming_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed rides and revenue per booking date over first-seen rides."""
    return rides_stream.daily_revenue(spark, _ride_stream(spark, tables_dir))


def ride_feed_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of export lines, loaded continuously as files land."""
    path = table_path(tables_dir, "ride_feed")
    layout = feed_stream.run(spark, path, job_folder(spark, "feed_stream", path))
    return feed_stream.landed(spark, layout)


def ride_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored, deduplicated rides table after merging the export feed.

    Each version of the raw rides starts a stored table of its own."""
    rides = read_table(spark, tables_dir, "rides")
    version = rides.agg(content_hash(*rides.columns).alias("version")).first().version
    root = job_folder(spark, "feed_upsert", table_path(tables_dir, "rides"), version, table_path(tables_dir, "ride_feed"))
    feed_upsert.ensure_table(spark, root, rides)
    return feed_upsert.upsert(spark, root, read_table(spark, tables_dir, "ride_feed"))


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue of each month before and after a refresh.

    Merges the export feed into the stored rides, cleans all five tables and
    publishes them together if every key holds."""
    merged = ride_feed_upsert(spark, tables_dir).select(*RIDES_COLUMNS)
    others = _raw(spark, tables_dir, *[name for name in RAW_TABLES if name != "rides"])
    cleaned = refresh.refresh(spark, job_folder(spark, "refresh", tables_dir), merged, others)
    return refresh.restated_months(_warehouse_rides(spark, tables_dir), cleaned["rides"])


def booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each booking across the raw export and the later feed."""
    later = feed.load_feed(read_table(spark, tables_dir, "ride_feed"))
    return history.booking_history(read_table(spark, tables_dir, "rides"), later)


def conformed_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rides with one spelling for each label. Vehicle types are spelled as
    on the rate card. Customers with conformed cities are written beside."""
    raw = _raw(spark, tables_dir, "rides", "customers", "vehicles")
    cities = labels.conform(raw["customers"], {"customer_city": "city"})
    cities.write.parquet(f"{_new_run(spark, 'conformed', tables_dir)}/customers")
    statuses = spark.createDataFrame([("booking_status", s) for s in (COMPLETED, CANCELLED, INCOMPLETE)], "kind string, spelling string")
    types = raw["vehicles"].select(F.lit("vehicle_type").alias("kind"), F.col("vehicle_type").alias("spelling"))
    return labels.conform(raw["rides"], labels.RIDES_LABELS, types.unionByName(statuses))


# --- planning and self-service ---------------------------------------------------


def dashboard_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary table behind an interactive dashboard, written and read back."""
    city = cleaning.warehouse_clean_customers(read_table(spark, tables_dir, "customers"))
    path = f"{_new_run(spark, 'mart', tables_dir)}/mart"
    customers.dashboard_mart(_warehouse_rides(spark, tables_dir), city).write.parquet(path)
    return spark.read.parquet(path)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each starting month's customers who still book in later months."""
    return customers.customer_retention(_warehouse_rides(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How recently, how often and for how much each customer booked, with scores."""
    return customers.customer_segments(_warehouse_rides(spark, tables_dir))


def driver_trip_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trips of one driver that overlap in time."""
    return trips.driver_trip_overlaps(_warehouse_rides(spark, tables_dir))


def zone_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers gained and lost by each zone at each hour of the week, with one
    spelling for each zone."""
    rides = materialize(conformed_rides(spark, tables_dir), "conformed_rides")
    return trips.zone_balance(warehouse.clean_rides(rides))


def profile_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that warehouse and notebook cleaning leave with different values."""
    return comparison.profile_differences(read_table(spark, tables_dir, "rides"))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected booking requests per vehicle type and hour of the last week of 2024."""
    first_seen = streaming_first_seen_rides(spark, tables_dir)
    return forecast.demand_forecast(first_seen, read_table(spark, tables_dir, "vehicles"), dt.datetime(2024, 12, 25))


def ride_time_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected minutes of each ride booked since July 2024, learned from earlier ones."""
    return ride_time.ride_time_estimate(streaming_first_seen_rides(spark, tables_dir), dt.datetime(2024, 7, 1))


def catalog_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and repeated keys of the tables that SQL users find by name: the raw
    tables, the deduplicated rides and a copy of the raw ones."""
    folder = job_folder(spark, "catalog", tables_dir)
    names = catalog.publish(spark, _raw(spark, tables_dir), f"ride_exports_{folder[-8:]}", folder)
    return catalog.key_counts(spark, names)


def inferred_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is found in the columns of the raw tables when they are loaded from
    CSV files without declared types."""
    return export_load.run_inferred(spark, _raw(spark, tables_dir), _new_run(spark, "inferred_load", tables_dir))


# --- approximate summaries, model and scheduled refresh ------------------------


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct booking customers per month."""
    return sketches.monthly_active_customers(read_table(spark, tables_dir, "rides"))


def approx_distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distance quartiles and 95th percentile per vehicle type."""
    return sketches.distance_quantiles(_warehouse_rides(spark, tables_dir))


def approx_top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup locations holding at least one percent of bookings, with their counts."""
    return sketches.frequent_pickup_zones(_warehouse_rides(spark, tables_dir))


def cancellation_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancellation probability of every booking from a model trained on the
    earlier bookings."""
    raw = _raw(spark, tables_dir, "rides", "customers", "drivers")
    return propensity.train_and_score(raw["rides"], raw["customers"], raw["drivers"]).scores


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every dashboard table from the raw tables; lists what was written."""
    return dashboard.refresh(spark, tables_dir, job_folder(spark, "dashboard", tables_dir))


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "dt", "DataFrame", "SparkSession"}]
