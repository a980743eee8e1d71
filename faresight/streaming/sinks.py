"""Stream sources and idempotent micro-batch sinks.

A micro-batch sink writes each batch to its own ``batch_id=N`` folder in
overwrite mode. When a job stops and restarts, Structured Streaming replays
an unfinished batch with the same id and the same input, which rewrites the
same folder, so nothing is emitted or counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.sources.tables import is_directory

BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream, oldest first. A dataset stored as one file is
    streamed from its folder with a filter naming that file."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial
    write of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only by batches before ``before``),
    or None when nothing has been written."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return None
    if BATCH_COLUMN not in df.columns:
        return None
    if before is not None:
        df = df.filter(F.col(BATCH_COLUMN) < before)
    return df


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes all input available now, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
