"""Continuous jobs over arriving rides.

One stream keeps the first row seen per booking and, from the rows it newly
keeps, the hourly demand and the daily completed revenue.

The stream is a stateful aggregation keyed by ``booking_id``: per booking the
state store keeps the lowest ``source_order`` and the micro-batch times at
which the booking was first and last seen, but not its row. In update mode each
batch emits only the bookings it touched; for those first seen in this batch
(first equals last) the rows are read again from the arrived files, between
the lowest and the highest ``source_order`` of these bookings. While rides
arrive about in order, work per batch is proportional to the batch, however
long the stream has run; late rides widen the range that is read.

Each batch writes its new rows, then their hourly and daily counts, to the
batch's own folders. A late row of a booking never seen before still counts
in its own hour and day, however late it is. Results are read by summing the
per-batch counts: one row per hour or day touched by each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import COMPLETED, count_where, status_is
from faresight.streaming import sinks

REVENUE = DecimalType(20, 3)


@dataclass(frozen=True)
class RideStreamLayout:
    """Folders of one continuous ride job."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def new_bookings(self) -> str:
        return f"{self.root}/new_bookings"

    @property
    def first_seen(self) -> str:
        return f"{self.root}/first_seen"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_counts"


def hourly_counts(rides: DataFrame) -> DataFrame:
    """Requests and Completed bookings per clock hour of booking time."""
    ts = F.col("booking_timestamp")
    return (
        rides.filter(ts.isNotNull())
        .groupBy(F.date_trunc("hour", ts).cast("timestamp_ntz").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("requests"), count_where(status_is(COMPLETED)).alias("completed"))
    )


def daily_completed(rides: DataFrame) -> DataFrame:
    """Completed bookings and their revenue per booking date."""
    ts = F.col("booking_timestamp")
    return (
        rides.filter(ts.isNotNull() & status_is(COMPLETED))
        .groupBy(F.to_date(ts).alias("ride_date"))
        .agg(F.count(F.lit(1)).alias("completed_rides"), F.sum("final_paid_amount").alias("revenue"))
    )


def first_places(stream: DataFrame) -> DataFrame:
    """Per booking touched by a micro-batch: its lowest ``source_order`` so far,
    and whether the booking was first seen in this micro-batch."""
    per_booking = (
        stream.filter(F.col("booking_id").isNotNull())
        .select("booking_id", "source_order", F.current_timestamp().alias("_seen_at"))
        .groupBy("booking_id")
        .agg(
            F.min("source_order").alias("source_order"),
            F.min("_seen_at").alias("_first_seen"),
            F.max("_seen_at").alias("_last_seen"),
        )
    )
    return per_booking.select("booking_id", "source_order", (F.col("_first_seen") == F.col("_last_seen")).alias("_is_new"))


def rows_at(rides: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``rides`` at the given ``booking_id`` and ``source_order``, one for each."""
    low, high = places.agg(F.min("source_order"), F.max("source_order")).first()
    near = rides.filter(F.col("source_order").between(F.lit(low), F.lit(high)))
    found = near.join(places, ["booking_id", "source_order"], "left_semi")
    # Copies of a row are together after the join, so no further shuffle is needed.
    copies = Window.partitionBy("booking_id", "source_order").orderBy("source_order")
    return found.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").select(*rides.columns)


def _process(layout: RideStreamLayout):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.filter("_is_new").drop("_is_new")
        sinks.write_batch(new, layout.first_seen, batch_id)
        kept = spark.read.parquet(sinks.batch_folder(layout.first_seen, batch_id))
        sinks.write_batch(hourly_counts(kept), layout.hourly, batch_id)
        sinks.write_batch(daily_completed(kept), layout.daily, batch_id)

    return process


def run(spark: SparkSession, rides_path: str, root: str, max_files_per_trigger: int | None = None) -> RideStreamLayout:
    """Process every ride file available now, resuming from the checkpoint."""
    layout = RideStreamLayout(root.rstrip("/"))
    stream = first_places(sinks.read_stream(spark, rides_path, max_files_per_trigger))
    keep = _process(layout)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sinks.write_batch(batch.filter("_is_new").drop("_is_new"), layout.new_bookings, batch_id)
        places = session.read.parquet(sinks.batch_folder(layout.new_bookings, batch_id))
        keep(rows_at(session.read.parquet(rides_path), places).withColumn("_is_new", F.lit(True)), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process)
    sinks.run_available(writer, layout.checkpoint)
    return layout


def first_seen_rides(spark: SparkSession, layout: RideStreamLayout) -> DataFrame:
    """One row per booking: the first row seen, all columns as stored."""
    df = sinks.read_batches(spark, layout.first_seen)
    return df.drop(sinks.BATCH_COLUMN)


def hourly_demand(spark: SparkSession, layout: RideStreamLayout) -> DataFrame:
    """Requests and completions per clock hour over all first-seen rides so far."""
    df = sinks.read_batches(spark, layout.hourly)
    return df.groupBy("hour_start").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("completed").cast("bigint").alias("completed")
    )


def daily_revenue(spark: SparkSession, layout: RideStreamLayout) -> DataFrame:
    """Completed rides and revenue per booking date over all first-seen rides so far."""
    df = sinks.read_batches(spark, layout.daily)
    return df.groupBy("ride_date").agg(
        F.sum("completed_rides").cast("bigint").alias("completed_rides"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
