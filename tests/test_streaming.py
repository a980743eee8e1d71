"""Continuous jobs: results after a stop and restart equal the batch results,
and a rerun with nothing new changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faresight.operators.cleaning import dedup_first
from faresight.sources import feed
from faresight.streaming import feed_stream, rides_stream

from helpers import rows_of

CHUNKS = 4


def _write_chunks(df, order_col, folder, chunks):
    """Split a table into files by export position, oldest first."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + chunks - 1) // chunks
    paths = []
    for i in range(chunks):
        part = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        out = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def _land(src, dest_dir, i):
    """Move one written chunk's data file into the stream's input folder."""
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(src, f), os.path.join(dest_dir, f"chunk-{i}-{f}"))


@pytest.fixture(scope="module")
def rides(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "rides.parquet"))


def test_ride_stream_survives_a_restart(spark, rides, scratch):
    work = tempfile.mkdtemp(dir=scratch)
    chunks = _write_chunks(rides, "source_order", os.path.join(work, "chunks"), CHUNKS)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    root = os.path.join(work, "job")
    for i in range(2):
        _land(chunks[i], incoming, i)
    rides_stream.run(spark, incoming, root, max_files_per_trigger=1)
    for i in range(2, CHUNKS):
        _land(chunks[i], incoming, i)
    layout = rides_stream.run(spark, incoming, root, max_files_per_trigger=1)

    expected = dedup_first(rides.filter(F.col("booking_id").isNotNull()))
    first_seen = rides_stream.first_seen_rides(spark, layout)
    assert first_seen.columns == rides.columns
    assert rows_of(first_seen) == rows_of(expected)

    kept = expected.filter(F.col("booking_timestamp").isNotNull())
    hourly = kept.groupBy(F.date_trunc("hour", "booking_timestamp").cast("timestamp_ntz").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("booking_status") == "Completed").alias("completed")
    )
    assert rows_of(rides_stream.hourly_demand(spark, layout)) == rows_of(hourly)

    daily = kept.filter(F.col("booking_status") == "Completed").groupBy(
        F.to_date("booking_timestamp").alias("ride_date")
    ).agg(F.count(F.lit(1)).alias("completed_rides"), F.sum("final_paid_amount").cast("decimal(20,3)").alias("revenue"))
    assert rows_of(rides_stream.daily_revenue(spark, layout)) == rows_of(daily)

    before = rows_of(rides_stream.hourly_demand(spark, layout))
    rides_stream.run(spark, incoming, root)
    assert rows_of(rides_stream.hourly_demand(spark, layout)) == before


def test_replayed_batch_is_not_counted_twice(spark, rides, scratch):
    """A batch that is processed again with the same id rewrites its own output."""
    work = tempfile.mkdtemp(dir=scratch)
    layout = rides_stream.RideStreamLayout(work)
    process = rides_stream._process(layout)
    batch = dedup_first(rides.filter("booking_id IS NOT NULL")).withColumn("_is_new", F.lit(True))
    process(batch, 0)
    process(batch, 0)
    total = rides_stream.hourly_demand(spark, layout).agg(F.sum("requests")).first()[0]
    assert total == batch.filter("booking_timestamp IS NOT NULL").count()


def test_feed_stream_equals_batch_load(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "ride_feed.parquet"))
    lines = lines.withColumn("_order", F.dense_rank().over(Window.orderBy("file_name")))
    work = tempfile.mkdtemp(dir=scratch)
    chunks = _write_chunks(lines, "_order", os.path.join(work, "chunks"), CHUNKS)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    root = os.path.join(work, "job")
    _land(chunks[0], incoming, 0)
    feed_stream.run(spark, incoming, root, max_files_per_trigger=1)
    for i in range(1, CHUNKS):
        _land(chunks[i], incoming, i)
    layout = feed_stream.run(spark, incoming, root, max_files_per_trigger=1)
    feed_stream.run(spark, incoming, root)
    batch = lines.drop("_order")
    assert rows_of(feed_stream.landed(spark, layout)) == rows_of(feed.load_feed(batch))
    assert rows_of(feed_stream.quarantined(spark, layout)) == rows_of(feed.quarantine_feed(batch))


def test_state_keeps_no_rides(spark, scratch):
    """The state has the place of each booking only; rows come from the files,
    the lowest ``source_order`` of a batch once, even if it is there twice."""
    work = tempfile.mkdtemp(dir=scratch)
    rows = [("a", 3, "late"), ("a", 1, "first"), ("a", 1, "first"), ("b", 2, None), (None, 0, "no booking")]
    incoming = os.path.join(work, "incoming")
    rides = spark.createDataFrame(rows, "booking_id string, source_order long, booking_status string")
    rides = rides.withColumn("booking_timestamp", F.lit("2024-01-01").cast("timestamp_ntz")).withColumn("final_paid_amount", F.lit(1).cast("decimal(10,3)"))
    rides.coalesce(1).write.parquet(incoming)
    layout = rides_stream.run(spark, incoming, os.path.join(work, "job"))
    rides.filter("source_order = 3").withColumn("source_order", F.lit(0).cast("long")).write.mode("append").parquet(incoming)
    layout = rides_stream.run(spark, incoming, layout.root)
    found = rides_stream.first_seen_rides(spark, layout).select("booking_id", "source_order", "booking_status").collect()
    assert sorted(map(tuple, found)) == [("a", 1, "first"), ("b", 2, None)]
    state = spark.read.format("statestore").load(layout.checkpoint)
    assert "booking_status" not in state.schema.simpleString() and state.count() == 2
