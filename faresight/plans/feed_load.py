"""Batch load of export lines: accepted rows go to a typed landing table and
rejected lines to a quarantine, both with their arrival date.

Each load appends a batch in a folder of its own: the accepted rows, the
rejected lines, and last the names of its files with a hash of their lines.
Only batches with that list count, so what a stopped load left behind is never
read, and a rerun loads its files again. Files that are loaded already are
skipped; a file that has changed is loaded again and takes the place of its
earlier version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.sources import feed
from faresight.sources.tables import complete_folders, materialize, run_id

ARRIVAL = "arrival_date"


def _batches(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """One table of all complete batches, with the ``batch`` of each row."""
    folders = complete_folders(spark, root, "files")
    tables = [spark.read.parquet(f"{folder}/{name}").withColumn("batch", F.lit(i)) for i, folder in enumerate(folders)]
    return reduce(DataFrame.unionByName, tables) if tables else None


def loaded_files(spark: SparkSession, root: str) -> DataFrame | None:
    """``file_name``, ``content`` and ``batch`` of the latest version of each file."""
    files = _batches(spark, root, "files")
    return files and files.groupBy("file_name").agg(F.max_by("content", "batch").alias("content"), F.max("batch").alias("batch"))


def _current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    rows = _batches(spark, root, name)
    return rows and rows.join(loaded_files(spark, root), ["file_name", "batch"], "left_semi").drop("batch")


def accepted(spark: SparkSession, root: str) -> DataFrame | None:
    """The landing table: typed rows of all loaded files, None before the first load."""
    return _current(spark, root, "accepted")


def rejected(spark: SparkSession, root: str) -> DataFrame | None:
    """The quarantine: rejected lines with their reasons, None before the first load."""
    return _current(spark, root, "rejected")


def load(lines: DataFrame, root: str) -> str | None:
    """Load ``lines`` (``file_name``, ``line_no``, ``line``) of new and changed
    files as a new batch under ``root``, and return the batch's folder, or None
    if there are none."""
    spark = lines.sparkSession
    files, loaded = feed.file_contents(lines), loaded_files(spark, root)
    if loaded is not None:
        files = files.join(loaded, ["file_name", "content"], "left_anti")
    # Fixed first, so that all three tables see the same files.
    files = materialize(files, "feed_pending_files")
    if files.isEmpty():
        return None
    parsed = feed.parse_lines(lines.join(files, "file_name", "left_semi")).withColumn(ARRIVAL, feed.arrival_date(F.col("file_name")))
    keep = feed.LINE_COLUMNS + [ARRIVAL]
    batch = f"{root}/{run_id()}"
    feed.accepted(parsed, keep).write.parquet(f"{batch}/accepted")
    feed.rejected(parsed, keep).write.parquet(f"{batch}/rejected")
    files.write.parquet(f"{batch}/files")
    return batch
