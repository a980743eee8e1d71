"""The versions of each booking, from the first export to the latest feed line.

A row begins a new version if it differs from the row before it. One booking
can hold a large part of all rows, so its rows are first compared within
stretches of the input. The stretches of a booking are then lined up by a
narrow table that holds only how each begins and ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.schemas import RIDES_COLUMNS, SOURCE_ORDER
from faresight.sources import feed

# Lines of one source that are compared in one task at most.
STRETCH = 1_000_000


def _in_order(rides: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Rows of both sources with ``stretch`` and ``line``, which order them."""
    no_file = F.lit(None).cast("string")
    stretch = lambda date, file, line: F.struct(
        date.alias("date"), file.alias("file"), F.floor(F.col(line) / STRETCH).alias("part")
    ).alias("stretch")
    raw = rides.select(no_file.alias("source_file"), stretch(F.lit(None).cast("date"), no_file, SOURCE_ORDER), F.col(SOURCE_ORDER).alias("line"), *RIDES_COLUMNS)
    name = F.col("file_name")
    # A file without a date in its name still comes after all raw rides.
    arrived = F.coalesce(feed.arrival_date(name), F.lit("0001-01-01").cast("date"))
    later = feed_rows.select(name.alias("source_file"), stretch(arrived, name, "line_no"), F.col("line_no").cast("long").alias("line"), *RIDES_COLUMNS)
    return raw.unionByName(later).where("booking_id is not null")


def booking_history(rides: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """``booking_id``, ``version`` from 1, ``source_file`` and the other ride
    columns of every version of each booking.

    Raw rides come first in the order of their export, then feed rows by the
    date in their file name, file name and line. ``source_file`` is NULL for a
    version that a raw ride began. Rows without a booking id are left out."""
    # As text, a timestamp keeps all parts of a second.
    values = [F.col(c).cast("string").alias(c) if c == "booking_timestamp" else c for c in RIDES_COLUMNS]
    state = F.sha2(F.to_json(F.struct(*values)), 256)
    rows = _in_order(rides, feed_rows).withColumn("state", state)
    within = Window.partitionBy("booking_id", "stretch").orderBy("line")
    before = F.lag("state").over(within)
    rows = rows.withColumn("first", before.isNull()).withColumn("changed", before.isNotNull() & (before != F.col("state")))
    rows = rows.withColumn("changes", F.count_if("changed").over(within.rowsBetween(Window.unboundedPreceding, 0)))

    edges = rows.groupBy("booking_id", "stretch").agg(
        F.min_by("state", "line").alias("begins"), F.max_by("state", "line").alias("ends"), F.max("changes").alias("inside")
    )
    along = Window.partitionBy("booking_id").orderBy("stretch")
    edges = edges.withColumn("new", ~F.col("begins").eqNullSafe(F.lag("ends").over(along)))
    total = F.sum(F.col("inside") + F.col("new").cast("int")).over(along.rowsBetween(Window.unboundedPreceding, 0))
    edges = edges.select("booking_id", "stretch", "new", (total - F.col("inside")).alias("base"))

    begun = rows.where("first or changed").join(edges, ["booking_id", "stretch"]).where("changed or new")
    version = (F.col("base") + F.col("changes")).cast("int").alias("version")
    return begun.select("booking_id", version, "source_file", *RIDES_COLUMNS[1:])
