"""The notebook profile: first-in-file deduplication, median imputation,
features, an overpayment repair, rule reports and a CSV export.

``clean_rides`` and ``joined_rides`` are what the notebook insights read;
``run`` is the whole job with its reports and export.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.operators import audit, cleaning, features, insights, validation
from faresight.schemas import NOTEBOOK_FEATURES, RIDES_COLUMNS
from faresight.sources import csv_io


def clean_rides(rides: DataFrame) -> DataFrame:
    """Notebook rules, in the notebook's order: the losses are computed before
    the overpayment repair and are not recomputed after it."""
    return rides.transform(cleaning.dedup_first).transform(clean_kept_rides)


def clean_kept_rides(rides: DataFrame) -> DataFrame:
    """The rules of ``clean_rides`` for rows that are deduplicated already."""
    return (
        rides.transform(cleaning.fill_unknown, ["pickup_location", "drop_location", "payment_method"])
        .transform(cleaning.impute_distance_median)
        .transform(cleaning.impute_duration_from_estimate)
        .transform(cleaning.zero_cancelled_payment)
        .transform(cleaning.impute_incomplete_payment, None)
        .transform(cleaning.impute_completed_payment)
        .transform(features.time_features)
        .transform(features.operational_loss_incomplete)
        .transform(features.cancellation_loss)
        .transform(features.length_category_bins)
        .transform(cleaning.repair_incomplete_overpayment)
        .select(*RIDES_COLUMNS, *NOTEBOOK_FEATURES)
    )


def joined_rides(rides: DataFrame, ride_status: DataFrame) -> DataFrame:
    """Cleaned rides beside their cleaned status, with delay on every row."""
    return insights.rides_with_status(clean_rides(rides), cleaning.clean_ride_status(ride_status))


def rule_violations(rides: DataFrame, ride_status: DataFrame, stage: str) -> DataFrame:
    """``stage``, ``rule``, ``violations``: counts of payment and
    double-cancellation rule breaches."""
    def count(df: DataFrame, rule: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(stage).alias("stage"), F.lit(rule).alias("rule"), "violations"
        )

    return (
        count(validation.cancelled_payment_errors(rides), "cancelled_payment")
        .unionByName(count(validation.incomplete_payment_errors(rides), "incomplete_payment"))
        .unionByName(count(validation.double_cancellation_errors(ride_status), "double_cancellation"))
    )


def deduplicated(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rides and status rows, the first of each booking in export order."""
    return {name: cleaning.dedup_first(raw[name]) for name in ("rides", "ride_status")}


def rule_report(raw_rides: DataFrame, raw_status: DataFrame, kept: dict[str, DataFrame] | None = None) -> DataFrame:
    """``stage``, ``rule``, ``violations`` before and after the overpayment repair.
    ``kept`` are the ``deduplicated`` tables, if they are at hand.

    Before the repair the payment rules have run but not the repair; after it,
    the rides are fully cleaned and the status table is cleaned."""
    kept = kept or deduplicated({"rides": raw_rides, "ride_status": raw_status})
    before = (
        kept["rides"]
        .transform(cleaning.zero_cancelled_payment)
        .transform(cleaning.impute_incomplete_payment, None)
        .transform(cleaning.impute_completed_payment)
    )
    no_order = F.lit(None).cast("bigint")
    after_rides = clean_kept_rides(kept["rides"]).withColumn("source_order", no_order)
    after_status = cleaning.clean_kept_status(kept["ride_status"]).withColumn("source_order", no_order)
    return rule_violations(before, raw_status, "before_repair").unionByName(
        rule_violations(after_rides, after_status, "after_repair")
    )


@dataclass
class NotebookRun:
    tables: dict[str, DataFrame]
    joined: DataFrame
    dedup_report: DataFrame
    missing_keys: DataFrame
    rule_violations: DataFrame
    export_paths: dict[str, str] = field(default_factory=dict)


def clean_tables(raw: dict[str, DataFrame], kept: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """All five tables after notebook cleaning. ``kept`` are the
    ``deduplicated`` tables, if they are at hand."""
    kept = kept or deduplicated(raw)
    return {
        "rides": clean_kept_rides(kept["rides"]),
        "ride_status": cleaning.clean_kept_status(kept["ride_status"]),
        "customers": cleaning.notebook_clean_customers(raw["customers"]),
        "drivers": cleaning.drop_source_order(raw["drivers"]),
        "vehicles": cleaning.drop_source_order(raw["vehicles"]),
    }


def run(raw: dict[str, DataFrame], export_dir: str | None = None) -> NotebookRun:
    """Run the notebook job; with ``export_dir`` write the five cleaned tables
    as CSV folders with a header row, and the reports beside them. The
    deduplicated rides and status rows are then written once. The export, the
    reports and the result read them back, as all other rules work row by row."""
    kept = deduplicated(raw)
    if export_dir is not None:
        for name, df in kept.items():
            path = f"{export_dir.rstrip('/')}/deduplicated/{name}"
            df.write.parquet(path)
            kept[name] = df.sparkSession.read.schema(df.schema).parquet(path)
    tables = clean_tables(raw, kept)
    rides = tables["rides"]
    result = NotebookRun(
        tables=tables,
        joined=insights.rides_with_status(rides, tables["ride_status"]),
        dedup_report=audit.dedup_report({name: raw[name] for name in kept}, kept),
        missing_keys=validation.missing_ride_keys(rides, raw["ride_status"], raw["customers"], raw["drivers"]),
        rule_violations=rule_report(raw["rides"], raw["ride_status"], kept),
    )
    if export_dir is not None:
        result.export_paths = csv_io.export_clean_csv(tables, export_dir)
        for name in ("dedup_report", "missing_keys", "rule_violations"):
            getattr(result, name).write.parquet(f"{export_dir.rstrip('/')}/reports/{name}")
    return result
