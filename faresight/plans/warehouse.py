"""The warehouse profile: raw export tables to keyed, published tables.

``clean_rides`` is the rule chain every warehouse report reads. ``run``
is the whole scheduled job: it snapshots the raw rides, reports duplicates
and NULLs, cleans all five tables, checks keys and publishes the cleaned
tables only when every check passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators import audit, cleaning, features, validation
from faresight.schemas import LABEL_COLUMNS, RIDES_COLUMNS, TABLE_KEYS, WAREHOUSE_FEATURES
from faresight.sources.tables import materialize, run_id


def clean_rides(rides: DataFrame) -> DataFrame:
    """Warehouse rules: newest row per booking, fills, imputations, payment
    rules and eight derived features."""
    return (
        rides.transform(cleaning.dedup_latest)
        .transform(cleaning.fill_unknown, ["pickup_location", "drop_location", "payment_method"])
        .transform(cleaning.impute_distance_mean)
        .transform(cleaning.impute_duration_by_status)
        .transform(cleaning.zero_cancelled_payment)
        .transform(cleaning.impute_incomplete_payment, 2)
        .transform(cleaning.impute_completed_payment)
        .transform(features.time_features)
        .transform(features.delay_completed)
        .transform(features.length_category_thresholds)
        .transform(features.operational_loss_completed)
        .transform(features.cancellation_loss)
        .select(*RIDES_COLUMNS, *WAREHOUSE_FEATURES)
    )


def clean_tables(
    raw: dict[str, DataFrame], dedup_status: bool = True, collation: str | None = None
) -> dict[str, DataFrame]:
    """All five tables after warehouse cleaning.

    ``collation`` (for example ``UNICODE_CI_AI``) makes label columns compare
    without regard to case or accents, as a database with such a default
    collation would. ``dedup_status=False`` keeps repeated status rows, which
    then fail the primary-key check, as they would when a key is added to a
    table that still holds them."""
    if collation:
        raw = {n: cleaning.with_collation(df, LABEL_COLUMNS.get(n, []), collation) for n, df in raw.items()}
    status = (
        cleaning.clean_ride_status(raw["ride_status"])
        if dedup_status
        else raw["ride_status"]
        .transform(cleaning.fill_not_applicable)
        .transform(cleaning.resolve_double_cancellation)
        .transform(cleaning.drop_source_order)
    )
    return {
        "rides": clean_rides(raw["rides"]),
        "ride_status": status,
        "customers": cleaning.warehouse_clean_customers(raw["customers"]),
        "drivers": cleaning.drop_source_order(raw["drivers"]),
        "vehicles": cleaning.drop_source_order(raw["vehicles"]),
    }


def with_stored_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables with the keys and references of rides and the keys of
    ride_status stored, for ``key_checks``. Cleaning then runs once, and no
    task has to sort rows for it and count keys at the same time."""
    keys = {"rides": ["booking_id", "customer_id", "driver_id", "vehicle_type"], "ride_status": ["booking_id"]}
    return tables | {name: materialize(tables[name].select(*columns), f"{name}_keys") for name, columns in keys.items()}


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys of all five tables and the customer, driver and vehicle
    references of rides, as one table of violations: ``check``, ``table_name``,
    ``column_name``, ``key_value``, ``row_count``. Empty means every check passes."""
    pk = validation.primary_key_violations(tables).select(
        F.lit("primary_key").alias("check"),
        "table_name",
        F.create_map(*[F.lit(x) for pair in TABLE_KEYS.items() for x in pair])[F.col("table_name")].alias("column_name"),
        "key_value",
        "row_count",
    )
    fk = validation.foreign_key_violations(
        tables["rides"], tables["customers"], tables["drivers"], tables["vehicles"]
    ).select(F.lit("foreign_key").alias("check"), F.lit("rides").alias("table_name"), F.col("child_column").alias("column_name"), "key_value", "row_count")
    return pk.unionByName(fk)


@dataclass
class WarehouseRun:
    """What one warehouse job produced."""

    tables: dict[str, DataFrame]
    duplicate_keys_before: DataFrame
    duplicate_keys_after: DataFrame
    null_counts: DataFrame
    violations: DataFrame
    published: bool = False
    snapshot_path: str | None = None
    output_paths: dict[str, str] = field(default_factory=dict)


def run(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    output_dir: str | None = None,
    mode: str = "errorifexists",
    dedup_status: bool = True,
    collation: str | None = None,
    snapshot: bool = True,
) -> WarehouseRun:
    """Run the warehouse job. With ``output_dir`` it writes an untouched
    snapshot of raw rides (unless ``snapshot`` is off) and the reports, then the cleaned tables, each as
    Parquet, only if no key check fails. The list ``published`` is written
    last; without it the tables of a run are incomplete and not for use. The
    cleaned rides and status rows are written once and read back, so the
    reports, the checks and the publication share one computation."""
    tables = clean_tables(raw, dedup_status=dedup_status, collation=collation)
    result = WarehouseRun(
        tables=tables,
        duplicate_keys_before=audit.duplicate_key_count(raw),
        duplicate_keys_after=audit.duplicate_key_count(tables),
        null_counts=audit.column_null_counts(raw),
        violations=key_checks(tables),
    )
    if output_dir is None:
        return result
    out = output_dir.rstrip("/")
    if snapshot:
        result.snapshot_path = f"{out}/raw_rides_snapshot"
        raw["rides"].write.mode(mode).parquet(result.snapshot_path)
    staging = f"{out}/_staging/{run_id()}"
    for name in ("rides", "ride_status"):
        tables[name].write.mode("errorifexists").parquet(f"{staging}/{name}")
        tables = tables | {name: spark.read.schema(tables[name].schema).parquet(f"{staging}/{name}")}
    result.tables = tables
    result.duplicate_keys_after = audit.duplicate_key_count(tables)
    result.violations = key_checks(tables)
    reports = ("duplicate_keys_before", "duplicate_keys_after", "null_counts", "violations")
    for name in reports:
        getattr(result, name).write.mode(mode).parquet(f"{out}/reports/{name}")
    result.violations = spark.read.parquet(f"{out}/reports/violations")
    if result.violations.isEmpty():
        for name, df in tables.items():
            path = f"{out}/{name}"
            df.write.mode(mode).parquet(path)
            result.output_paths[name] = path
        listed = spark.createDataFrame(list(result.output_paths.items()), "table_name string, path string")
        listed.coalesce(1).write.mode(mode).parquet(f"{out}/published")
        result.published = True
    return result
