"""Continuous typed load of export lines as they land.

Parsing is stateless, so each arriving line is parsed on its own and routed
to the typed landing table or to the quarantine. Both outputs are Spark's
file sinks, which commit each micro-batch in a log beside the data: readers
see only committed batches, and a restart resumes after the last committed
one without losing or repeating a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from faresight.sources import feed
from faresight.streaming import sinks


@dataclass(frozen=True)
class FeedStreamLayout:
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint_{name}"


def run(spark: SparkSession, feed_path: str, root: str, max_files_per_trigger: int | None = None) -> FeedStreamLayout:
    """Load every export line available now into the landing table and the
    quarantine, resuming from the checkpoints."""
    layout = FeedStreamLayout(root.rstrip("/"))
    parsed = feed.parse_lines(sinks.read_stream(spark, feed_path, max_files_per_trigger))
    for name, rows, path in (
        ("landing", feed.accepted(parsed), layout.landing),
        ("quarantine", feed.rejected(parsed), layout.quarantine),
    ):
        sinks.run_available(rows.writeStream.format("parquet").option("path", path), layout.checkpoint(name))
    return layout


def landed(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """Every typed row the stream has committed to the landing table."""
    return spark.read.parquet(layout.landing)


def quarantined(spark: SparkSession, layout: FeedStreamLayout) -> DataFrame:
    """Every rejected line the stream has committed to the quarantine."""
    return spark.read.parquet(layout.quarantine)
