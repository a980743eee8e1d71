"""Reading the stored ride tables.

Every table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Reads are
lazy, so the filters and column selections of each job reach the scan.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Several stored tables by name."""
    return {name: read_table(spark, tables_dir, name) for name in names}


def state_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints, staged tables and published output.

    The cluster names it in ``spark.checkpoint.dir``. A session on one machine
    can do without and then uses its warehouse folder; elsewhere that folder
    may be local to each machine, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_faresight"
    return configured.rstrip("/")


# Version of the layout of job folders; a new layout starts from fresh state.
STATE_LAYOUT = 5


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs, so a rerun resumes there."""
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{state_root(spark)}/v{STATE_LAYOUT}/{job}/{digest}"


def content_hash(*columns: str) -> Column:
    """Aggregate that tells tables with different rows apart, whatever the
    order of their rows. It reads the values, not the dates or sizes of files."""
    total = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return F.concat_ws("-", F.count(F.lit(1)), total)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any Hadoop file system."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_id() -> str:
    """A fresh name for one run's output folder: time first, so runs sort."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once and cut its lineage, so later reuse reads stored
    rows instead of recomputing them, and a lost executor does not force a
    recomputation from the raw tables. The rows are a Parquet copy under the
    shared state folder: compressed, read by column, and of a known size, so
    that joins with small ones need no shuffle."""
    spark = df.sparkSession
    path = f"{state_root(spark)}/materialized/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def complete_folders(spark: SparkSession, root: str, marker: str) -> list[str]:
    """Folders under ``root`` that hold the completely written table ``marker``,
    which jobs write last, oldest first."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    folders = [status.getPath().toString() for status in fs.listStatus(path) if status.isDirectory()]
    written = lambda folder: fs.exists(sc._jvm.org.apache.hadoop.fs.Path(f"{folder}/{marker}/_SUCCESS"))
    return sorted(folder for folder in folders if written(folder))
