"""From the notebook to the warehouse by way of CSV files.

The notebook's five cleaned tables are exported as CSV files and loaded from
them into typed tables. Each run has a folder of its own::

    <root>/export/<table>_clean/    the CSV files
    <root>/loaded/<table>/          the typed tables
    <root>/rejected/<table>/        rows that don't fit, with the reason
    <root>/report/                  loaded and rejected rows of each table

The report is written last; a run without it stopped on its way.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.plans import notebook
from faresight.schemas import SOURCE_ORDER
from faresight.sources import csv_io


@dataclass
class ExportLoad:
    """The loaded tables, the rejected rows and the row counts of one run."""

    tables: dict[str, DataFrame]
    rejected: dict[str, DataFrame]
    report: DataFrame


def load_tables(spark: SparkSession, paths: dict[str, str], root: str) -> ExportLoad:
    """Load the exported CSV files of each table into typed tables under ``root``.

    The export writes a missing value as an empty field, so the words ``NULL``
    and ``\\\\N`` are text."""
    tables, rejected, counts = {}, {}, []
    for name, path in paths.items():
        rows, bad = csv_io.load_csv(spark, path, name, missing=("",))
        rows.drop(SOURCE_ORDER).write.parquet(f"{root}/loaded/{name}")
        bad.write.parquet(f"{root}/rejected/{name}")
        tables[name] = spark.read.schema(rows.drop(SOURCE_ORDER).schema).parquet(f"{root}/loaded/{name}")
        rejected[name] = spark.read.schema(bad.schema).parquet(f"{root}/rejected/{name}")
        count = lambda df, column: df.agg(F.count("*").alias(column))
        both = count(tables[name], "loaded_rows").crossJoin(count(rejected[name], "rejected_rows"))
        counts.append(both.select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.unionByName, counts).write.parquet(f"{root}/report")
    return ExportLoad(tables, rejected, spark.read.parquet(f"{root}/report"))


def run(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> ExportLoad:
    """Clean, export and load the five raw tables in a new folder ``root``."""
    tables = notebook.clean_tables(raw)
    return load_tables(spark, csv_io.export_clean_csv(tables, f"{root}/export"), root)


# Columns that hold dates or times; no other type is inferred for them.
TIME_COLUMNS = ("booking_timestamp", "customer_signup_date", "driver_joining_date")


def run_inferred(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the raw tables as CSV files in a new folder ``root`` and load them
    without declared types.

    The loaded tables lie in ``<root>/loaded`` with ``source_order``. Returns
    ``table_name``, ``column_name``, ``inferred_type``, ``row_count`` and
    ``missing_count`` of every column."""
    found = []
    for name, path in csv_io.export_clean_csv(raw, f"{root}/export").items():
        rows, columns = csv_io.load_csv_typed_by_content(spark, path, TIME_COLUMNS)
        rows.write.parquet(f"{root}/loaded/{name}")
        found += [(name, *column) for column in columns]
    schema = "table_name string, column_name string, inferred_type string, row_count bigint, missing_count bigint"
    return spark.createDataFrame(found, schema)
