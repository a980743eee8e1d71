"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from faresight.sources.tables import state_root


def shared_path(spark, name: str) -> str:
    """A new path in the shared folder; no two calls return the same one."""
    return f"{state_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block leave no shuffle files behind.

    Otherwise the files stay until the garbage collector of Spark's driver
    finds them unused, and those of many steps fill the disks meanwhile."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written as Parquet and read back.

    Later uses read the file instead of repeating the work, and a lost
    executor loses nothing that was written. The shuffles behind it are not
    needed any more and go at once.
    """
    return _written(df, shared_path(df.sparkSession, name))


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``stored`` returns it, for the time of a block.

    The table goes at the end of the block, so it takes no disk while later
    steps run. Whatever needs it must be stored or collected before.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
