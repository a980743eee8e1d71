"""Bringing the published warehouse up to date with arrived export files.

The files are merged into the stored rides, and the merged rides are cleaned
with the other four tables. Each refresh writes to a folder of its own; the
five tables come into effect together, by the list that is written last and
only if every key check passes::

    <root>/<run>-<inputs>/{rides,ride_status,customers,drivers,vehicles}/
    <root>/<run>-<inputs>/reports/
    <root>/<run>-<inputs>/published/

``inputs`` names what the tables were made from. A refresh that finds its
inputs published already returns those tables, so a second run changes nothing,
and a rerun after a stop starts a new folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.plans import warehouse
from faresight.sources.tables import complete_folders, content_hash, run_id


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The tables in effect under ``root``; None before the first publication."""
    folders = complete_folders(spark, root, "published")
    if not folders:
        return None
    listed = spark.read.parquet(f"{folders[-1]}/published").collect()
    return {r.table_name: spark.read.parquet(f"{folders[-1]}/{r.table_name}") for r in listed}


def refresh(spark: SparkSession, root: str, merged_rides: DataFrame, others: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean the merged rides and the other raw tables, publish them under
    ``root`` if every key holds, and return the cleaned tables."""
    raw = {"rides": merged_rides, **others}
    contents = [df.agg(content_hash(*df.columns)).first()[0] for df in raw.values()]
    inputs = hashlib.sha1("\n".join(contents).encode()).hexdigest()[:16]
    newest = next(reversed(complete_folders(spark, root, "published")), "")
    if newest.endswith(f"-{inputs}"):
        return published_tables(spark, root)
    return warehouse.run(spark, raw, f"{root}/{run_id()}-{inputs}", snapshot=False).tables


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """``mnth``, ``rides_before``, ``rides_after``, ``revenue_before``,
    ``revenue_after`` of every month in either table of cleaned rides. Rides
    without a booking time form month NULL."""
    month = F.date_format("booking_timestamp", "yyyy-MM").alias("mnth")
    both = before.select(month, F.lit(False).alias("late"), "final_paid_amount").unionByName(
        after.select(month, F.lit(True).alias("late"), "final_paid_amount")
    )
    paid = lambda late: F.sum(F.when(F.col("late") == late, F.col("final_paid_amount"))).cast("decimal(20,3)")
    return (
        both.groupBy("mnth")
        .agg(
            F.count_if(~F.col("late")).alias("rides_before"),
            F.count_if("late").alias("rides_after"),
            paid(False).alias("revenue_before"),
            paid(True).alias("revenue_after"),
        )
        .orderBy("mnth")
    )
