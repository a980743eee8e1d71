"""Tables in the session catalog, for use from SQL.

The data of a table lies in a folder that is written once. A new version goes
to a new folder, and only then is the table's location changed. That is one
step of the catalog: users find the old version or the new one, and a job that
stops on its way can simply run again. Nothing is dropped or overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.operators.cleaning import dedup_latest
from faresight.schemas import TABLE_KEYS
from faresight.sources.tables import run_id

# The untouched rides beside the deduplicated ones.
RAW_COPY = "ridec"


def put_table(spark: SparkSession, name: str, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` to a new folder under ``root`` and show it as table ``name``.

    ``df`` may read the table itself. A table keeps its columns: another
    schema raises an error."""
    path = f"{root.rstrip('/')}/{name.replace('`', '').split('.')[-1]}/{run_id()}"
    df.write.parquet(path)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    elif spark.table(name).dtypes != df.dtypes:
        raise ValueError(f"{name} has other columns than its new version")
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def register_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, root: str) -> list[str]:
    """Create ``database`` if needed and show each table there under its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in tables.items():
        put_table(spark, f"`{database}`.`{name}`", df, root)
    return [f"{database}.{name}" for name in tables]


def publish(spark: SparkSession, tables: dict[str, DataFrame], database: str, root: str) -> list[str]:
    """Show the five raw tables in ``database``, with one row per booking in
    ``rides``: the newest by booking time. All raw rides stay in ``ridec``,
    which is complete before ``rides`` changes."""
    others = {name: df for name, df in tables.items() if name != "rides"}
    names = register_tables(spark, {**others, RAW_COPY: tables["rides"]}, database, root)
    return names + register_tables(spark, {"rides": dedup_latest(spark.table(f"`{database}`.{RAW_COPY}"))}, database, root)


def key_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """``table_name``, ``row_count`` and ``repeated_keys`` of tables in the catalog."""
    counts = []
    for name in names:
        short = name.split(".")[-1]
        key = TABLE_KEYS["rides" if short == RAW_COPY else short]
        keys = spark.table(name).groupBy(F.col(key).alias("key")).count()
        repeated = F.count_if(F.col("key").isNotNull() & (F.col("count") > 1))
        rows = F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
        counts.append(keys.agg(rows.alias("row_count"), repeated.alias("repeated_keys")).select(F.lit(short).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def scan_table(spark: SparkSession, name: str, limit: int | None = None, order_by: str | None = None) -> DataFrame:
    """A whole stored table, or its first ``limit`` rows by ``order_by``
    (default: the table's key)."""
    df = spark.table(name)
    if limit is None:
        return df
    key = order_by or TABLE_KEYS.get(name.split(".")[-1], df.columns[0])
    return df.orderBy(key).limit(limit)
