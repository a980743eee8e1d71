"""Merging the export feed into the stored, deduplicated rides table.

The stored table is Parquet partitioned by each booking's home month (the
month of its booking time when it was first stored) and a hash bucket of
``booking_id``. A booking never changes partition: a later version is written
to the stored row's home even if its time moved. A merge therefore rewrites
only the partitions that receive feed rows, which for a daily feed are the
recent months.

Nothing that was written is ever changed. Each merge writes the new contents
of its partitions to a folder of its own and, last of all, a manifest that
lists the folder of every partition. Readers use the newest complete manifest,
so a merge that stops on its way leaves the table as it was, and its files are
merged by the next run::

    <table>/rides/run=<run>/home_month=<month>/key_bucket=<n>/
    <table>/runs/<run>/{parsed,quarantine,incoming,files,manifest}/

Every booking keeps the place of the line it came from: the arrival date in the
file name, then file name, then line. Only a later line replaces it, so files
may arrive in any order. The runs of one table must follow each other; folders
that no manifest in use lists can be removed by hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from faresight.operators.cleaning import dedup_latest
from faresight.schemas import RIDES_COLUMNS, RIDES_SCHEMA
from faresight.sources import feed
from faresight.sources.tables import complete_folders

BUCKET = "key_bucket"
HOME = "home_month"
PARTITIONS = [HOME, BUCKET]
# Rides for each bucket, over all months. A month of a few years of rides then
# has about a million rows in each bucket.
BUCKET_RIDES = 25_000_000

STORED_COLUMNS = [*RIDES_COLUMNS, "last_source", "file_name", "line_no", *PARTITIONS]
STORED_SCHEMA = (
    StructType([RIDES_SCHEMA[c] for c in RIDES_COLUMNS])
    .add("last_source", StringType())
    .add("file_name", StringType())
    .add("line_no", IntegerType())
    .add(HOME, StringType())
    .add(BUCKET, IntegerType())
)
FILES_SCHEMA = "file_name string, content string"
MANIFEST_SCHEMA = f"{HOME} string, {BUCKET} int, run string"

# The run that holds each partition, by home month and bucket.
Manifest = dict[tuple[str, int], str]


def key_bucket(buckets: int) -> F.Column:
    """Hash bucket of the booking id, in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(F.col("booking_id")), F.lit(buckets)).cast("int")


def own_month() -> F.Column:
    """Month of the booking time, ``none`` when it is missing."""
    return F.coalesce(F.date_format("booking_timestamp", "yyyy-MM"), F.lit("none"))


def line_place(file_name: str = "file_name", line_no: str = "line_no") -> F.Column:
    """Place of an export line in the order of arrival."""
    return F.struct(feed.arrival_date(F.col(file_name)), F.col(file_name), F.col(line_no))


def initial_table(rides: DataFrame, buckets: int) -> DataFrame:
    """Raw rides reduced to one row per booking, newest timestamp first."""
    return (
        dedup_latest(rides)
        .select(*RIDES_COLUMNS)
        .withColumn("last_source", F.lit("table"))
        .withColumn("file_name", F.lit(None).cast("string"))
        .withColumn("line_no", F.lit(None).cast("int"))
        .withColumn(HOME, own_month())
        .withColumn(BUCKET, key_bucket(buckets))
    )


def latest_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """The last-arriving feed row of every booking with a non-NULL id."""
    row = F.struct(*RIDES_COLUMNS, F.lit("feed").alias("last_source"), "file_name", F.col("line_no").cast("int").alias("line_no"))
    known = feed_rows.filter(F.col("booking_id").isNotNull())
    return known.groupBy(F.col("booking_id").alias("_key")).agg(F.max_by(row, line_place()).alias("_row")).select("_row.*")


def incoming_rows(stored: DataFrame, latest: DataFrame, buckets: int) -> DataFrame:
    """Feed rows that are new or later than the stored row, with their home.

    Rows of stored bookings go to the stored row's home; new bookings go to
    their own month. Only keys and places of the stored table are read."""
    homes = stored.select(
        "booking_id", *PARTITIONS, F.col("file_name").alias("_file"), F.col("line_no").alias("_line")
    ).join(latest.select("booking_id"), "booking_id", "left_semi")
    return (
        latest.join(homes, "booking_id", "left")
        .filter(F.col("_file").isNull() | (line_place("_file", "_line") <= line_place()))
        .withColumn(HOME, F.coalesce(F.col(HOME), own_month()))
        .withColumn(BUCKET, F.coalesce(F.col(BUCKET), key_bucket(buckets)))
        .select(*STORED_COLUMNS)
    )


def _newest(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete run."""
    return max(complete_folders(spark, f"{table_path}/runs", "manifest"), default=None)


def _manifest(spark: SparkSession, run_folder: str) -> Manifest:
    """One entry for each partition of the table."""
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{run_folder}/manifest").collect()
    return {(r[HOME], r[BUCKET]): r.run for r in rows}


def _partitions(spark: SparkSession, table_path: str, manifest: Manifest) -> DataFrame:
    """The stored rows of the partitions in ``manifest``. The condition is on
    partition columns alone, so files of others are not read."""
    if not manifest:
        return spark.createDataFrame([], STORED_SCHEMA)
    root = f"{table_path}/rides"
    runs = [f"{root}/run={run}" for run in sorted(set(manifest.values()))]
    rows = spark.read.schema(StructType([*STORED_SCHEMA.fields, StructField("run", StringType())])).option("basePath", root).parquet(*runs)
    wanted = [f"{run}/{month}/{bucket}" for (month, bucket), run in manifest.items()]
    return rows.where(F.concat_ws("/", "run", *PARTITIONS).isin(wanted)).select(*STORED_COLUMNS)


def _next_run(newest: str | None) -> str:
    """A name for the next run; names sort in the order of the runs."""
    number = int(newest.rsplit("/", 1)[-1].split("-")[0]) + 1 if newest else 1
    return f"{number:010d}-{uuid.uuid4().hex}"


def _publish(spark: SparkSession, table_path: str, run: str, rows: DataFrame, files: DataFrame, manifest: Manifest) -> None:
    """Write the partitions in ``rows``, the files merged so far and then the
    manifest, which puts the run into effect."""
    # Rows of a partition meet in one task, or in several if there are many.
    rows.hint("rebalance", *PARTITIONS).write.partitionBy(*PARTITIONS).parquet(f"{table_path}/rides/run={run}")
    files.coalesce(1).write.parquet(f"{table_path}/runs/{run}/files")
    touched = spark.read.schema(STORED_SCHEMA).parquet(f"{table_path}/rides/run={run}").select(*PARTITIONS).distinct().collect()
    current = manifest | {(r[HOME], r[BUCKET]): run for r in touched}
    listed = spark.createDataFrame([(*place, name) for place, name in current.items()], MANIFEST_SCHEMA)
    listed.coalesce(1).write.parquet(f"{table_path}/runs/{run}/manifest")


def ensure_table(spark: SparkSession, table_path: str, rides: DataFrame, buckets: int | None = None) -> None:
    """Create the stored table from raw rides unless it is complete already,
    with as many buckets a month as the number of rides asks for."""
    if _newest(spark, table_path) is None:
        buckets = buckets or 1 + rides.count() // BUCKET_RIDES
        _publish(spark, table_path, _next_run(None), initial_table(rides, buckets), spark.createDataFrame([], FILES_SCHEMA), {})


def upsert(spark: SparkSession, table_path: str, feed_lines: DataFrame) -> DataFrame:
    """Merge the export files that are new or changed since the last merge into
    the table at ``table_path``, and return the table. Rejected lines go to the
    quarantine, see ``read_quarantine``. Without new files nothing is written."""
    newest = _newest(spark, table_path)
    if newest is None:
        raise ValueError(f"no stored rides table at {table_path}")
    merged = spark.read.schema(FILES_SCHEMA).parquet(f"{newest}/files")
    files = feed.file_contents(feed_lines)
    new = files.join(merged, (files.file_name.eqNullSafe(merged.file_name)) & (files.content == merged.content), "left_anti")
    run = _next_run(newest)
    folder = f"{table_path}/runs/{run}"
    if new.isEmpty():
        return read_table(spark, table_path)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    names = new.select(F.col("file_name").alias("_new"))
    lines = feed_lines.join(names, F.col("file_name").eqNullSafe(F.col("_new")), "left_semi")
    parsed = stored(feed.parse_lines(lines), "parsed")
    stored(feed.rejected(parsed), "quarantine")
    manifest = _manifest(spark, newest)
    buckets = 1 + max((bucket for _, bucket in manifest), default=0)
    latest = latest_feed_rows(feed.accepted(parsed))
    incoming = stored(incoming_rows(_partitions(spark, table_path, manifest), latest, buckets), "incoming")

    touched = {(r[HOME], r[BUCKET]) for r in incoming.select(*PARTITIONS).distinct().collect()}
    before = _partitions(spark, table_path, {place: name for place, name in manifest.items() if place in touched})
    kept = before.join(incoming.select("booking_id"), "booking_id", "left_anti").select(*STORED_COLUMNS)
    older = merged.join(new.select("file_name"), "file_name", "left_anti")
    _publish(spark, table_path, run, kept.unionByName(incoming), older.unionByName(new), manifest)
    return read_table(spark, table_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table: the 16 ride columns and ``last_source``."""
    manifest = _manifest(spark, _newest(spark, table_path))
    return _partitions(spark, table_path, manifest).select(*RIDES_COLUMNS, "last_source")


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """The rejected lines of all merged files, with the reason. A file that was
    merged again after a change is there with each version."""
    runs = f"{table_path}/runs"
    merges = set(complete_folders(spark, runs, "manifest")) & set(complete_folders(spark, runs, "quarantine"))
    schema = "file_name string, line_no int, line string, reason string"
    if not merges:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{run}/quarantine" for run in sorted(merges)])
