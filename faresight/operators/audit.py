"""Profiling and audit reports over the raw tables.

Every report is a DataFrame. Per-table measures are computed with a single
aggregate per table (one scan), and tables are stacked with ``unionByName``.
The export bookkeeping column is never profiled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from faresight.operators.quantiles import exact_quantiles
from faresight.schemas import RAW_TABLES, RIDES_NUMERIC_COLUMNS, SOURCE_ORDER, TABLE_KEYS, data_columns
from faresight.sources.tables import materialize

_NUMERIC = (DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType)


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _ordered(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    names = [n for n in RAW_TABLES if n in tables] + [n for n in tables if n not in RAW_TABLES]
    return [(n, tables[n]) for n in names]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count``: all rows of each table."""
    return _stack(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
         for n, df in _ordered(tables)]
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count``, ``column_count`` (data columns only)."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"),
                "row_count",
                F.lit(len(data_columns(df.columns))).cast("int").alias("column_count"),
            )
            for n, df in _ordered(tables)
        ]
    )


def column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``position``, ``column_name``, ``data_type`` of each data column."""
    spark = next(iter(tables.values())).sparkSession
    rows = [
        (n, i + 1, f.name, f.dataType.simpleString())
        for n, df in _ordered(tables)
        for i, f in enumerate(x for x in df.schema.fields if x.name != SOURCE_ORDER)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def null_audit(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """``table_name``, ``column_name``, ``null_count`` for the given columns
    (default: every data column), zeros kept. One aggregate, then unpivot."""
    cols = columns or data_columns(df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def column_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every data column of every table, zeros kept."""
    return _stack([null_audit(df, n) for n, df in _ordered(tables)])


def nonzero_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Only the columns that have missing values."""
    return column_null_counts(tables).filter(F.col("null_count") > 0)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row, ``duplicate_rows``: surplus identical rows (three copies count 2).

    Rows are grouped by 128 bits of hash over every data column, so whole rows
    are not shuffled; text under a collation is grouped as it stands, since
    equal text can differ in its bytes. Partial aggregation folds copies
    map-side, so even a group of copies holding a large share of the table
    never reaches one task whole."""
    cols = data_columns(df.columns)
    collated = [c for c in cols if getattr(df.schema[c].dataType, "collation", "UTF8_BINARY") != "UTF8_BINARY"]
    # A hash skips nulls, so it also takes in which columns are null.
    parts = [x for c in cols if c not in collated for x in (F.col(c), F.col(c).isNull())]
    return (
        df.groupBy(*collated, F.xxhash64(F.lit(0), *parts).alias("_hash"), F.xxhash64(F.lit(1), *parts).alias("_hash2"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    )


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``duplicate_rows`` for each table."""
    return _stack(
        [duplicate_rows(df).select(F.lit(n).alias("table_name"), "duplicate_rows") for n, df in _ordered(tables)]
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """One row, ``duplicate_cnt``: non-NULL key values occurring in two or more rows."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_cnt"))
    )


def duplicate_key_count(tables: dict[str, DataFrame], keys: dict[str, str] = TABLE_KEYS) -> DataFrame:
    """``table_name``, ``duplicate_cnt`` for each table with a known key."""
    return _stack(
        [
            duplicate_keys(df, keys[n]).select(F.lit(n).alias("table_name"), "duplicate_cnt")
            for n, df in _ordered(tables)
            if n in keys
        ]
    )


def distinct_key_counts(tables: dict[str, DataFrame], key: str = "booking_id") -> DataFrame:
    """``table_name``, ``distinct_keys``: exact number of distinct non-NULL keys."""
    return _stack(
        [
            df.filter(F.col(key).isNotNull())
            .select(key)
            .distinct()
            .agg(F.count(F.lit(1)).alias("distinct_keys"))
            .select(F.lit(n).alias("table_name"), "distinct_keys")
            for n, df in _ordered(tables)
        ]
    )


def dedup_report(raw: dict[str, DataFrame], deduped: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``duplicates_before``, ``duplicates_after`` of each table."""
    frames = []
    for n, df in _ordered(raw):
        before = duplicate_rows(df).withColumnRenamed("duplicate_rows", "duplicates_before")
        after = duplicate_rows(deduped[n]).withColumnRenamed("duplicate_rows", "duplicates_after")
        frames.append(
            before.crossJoin(after).select(F.lit(n).alias("table_name"), "duplicates_before", "duplicates_after")
        )
    return _stack(frames)


def numeric_columns(df: DataFrame) -> list[str]:
    """Data columns of a numeric type."""
    return [f.name for f in df.schema.fields if f.name != SOURCE_ORDER and isinstance(f.dataType, _NUMERIC)]


def text_columns(df: DataFrame) -> list[str]:
    """Data columns of a text type."""
    return [f.name for f in df.schema.fields if f.name != SOURCE_ORDER and isinstance(f.dataType, StringType)]


def _long_values(df: DataFrame, columns: list[str], value_type: str) -> DataFrame:
    """Unpivot ``columns`` to (column_name, value), NULL values dropped."""
    return (
        df.select(*[F.col(c).cast(value_type).alias(c) for c in columns])
        .unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per
    numeric column, NULLs skipped, all as doubles."""
    cols = columns or [c for c in RIDES_NUMERIC_COLUMNS if c in df.columns] or numeric_columns(df)
    return describe_numeric_tables({"": (df, cols)}).drop("table_name")


def describe_numeric_tables(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``table_name`` plus the numeric profile of the given columns of several
    tables, computed together.

    Values are counted per distinct value first, and these counts are stored,
    so the tables are read once. The deviation is a two-pass sum over the
    counts, and the quartiles are exact selections that never gather a
    column's values in one task."""
    spark = next(iter(tables.values()))[0].sparkSession
    long_values = _stack([
        _long_values(df, cols, "double").select(
            F.lit(name).alias("table_name"), F.col("column_name"), F.col("value")
        )
        for name, (df, cols) in tables.items() if cols
    ]).select(F.concat_ws("\u0001", "table_name", "column_name").alias("column_name"), "value")
    values = materialize(long_values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")), "counted_values")
    means = values.groupBy("column_name").agg(
        F.sum("n").alias("count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    )
    # ``means`` has one row per profiled column.
    stats = (
        values.join(F.broadcast(means), "column_name")
        .groupBy("column_name")
        .agg(
            F.first("count").alias("count"),
            F.first("mean").alias("mean"),
            F.when(
                F.first("count") > 1,
                F.sqrt(F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2) / (F.first("count") - 1)),
            ).alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
    )
    quartiles = exact_quantiles(values, [0.25, 0.5, 0.75], counts="n").drop("n")
    names = spark.createDataFrame(
        [(f"{name}\u0001{c}", name, c) for name, (_, cols) in tables.items() for c in cols],
        "column_name string, table_name string, column string",
    )
    return names.join(stats, "column_name", "left").join(quartiles, "column_name", "left").select(
        "table_name",
        F.col("column").alias("column_name"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0").alias("p25"),
        F.col("q1").alias("p50"),
        F.col("q2").alias("p75"),
        "max",
    )


def describe_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Non-NULL count, distinct values, most frequent value (ties to the
    smallest) and its frequency, per text column."""
    cols = columns or text_columns(df)
    freq = _long_values(df, cols, "string").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("n_unique"),
        F.min_by("value", F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.max("n").cast("bigint").alias("freq"),
    )


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """One row, ``null_columns``: names of columns holding a NULL, in column
    order, joined by ``', '`` (empty when none)."""
    cols = data_columns(df.columns)
    flags = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in cols])
    names = [F.when(F.col(c) == 1, F.lit(c)) for c in cols]
    return flags.select(F.concat_ws(", ", *names).alias("null_columns"))


def quality_summary(df: DataFrame) -> DataFrame:
    """``row_count``, ``column_count``, ``null_columns``, ``duplicate_rows`` of a frame.

    All four come from one grouping of identical rows: the row count is the
    sum of group sizes, the surplus copies the sum of sizes minus one, and a
    column holds a NULL exactly when some group holds one there."""
    cols = data_columns(df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    flags = [F.max(F.col(c).isNull().cast("int")).alias(f"_null_{i}") for i, c in enumerate(cols)]
    summary = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        *flags,
    )
    names = [F.when(F.col(f"_null_{i}") == 1, F.lit(c)) for i, c in enumerate(cols)]
    return summary.select(
        "row_count",
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.concat_ws(", ", *names).alias("null_columns"),
        "duplicate_rows",
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in export order."""
    return df.orderBy(SOURCE_ORDER).limit(n)


def _report_rows(frame: DataFrame, column: str | None, sections: dict[str, list[str]]) -> DataFrame:
    """Report rows of the metrics of each section, read from one row of ``frame``
    for each table or column."""
    col_expr = F.col(column) if column else F.lit(None).cast("string")
    return frame.select(
        "table_name",
        col_expr.cast("string").alias("column_name"),
        F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
            for section, metrics in sections.items() for m in metrics
        ])).alias("_m"),
    ).select("table_name", "_m.section", "column_name", "_m.metric", "_m.value")


def audit_table(df: DataFrame, table_name: str) -> DataFrame:
    """One long report of a table: ``table_name``, ``section``, ``column_name``,
    ``metric``, ``value`` covering shape, types, NULL columns, duplicates and
    statistics (numeric, or text when no column is numeric)."""
    return table_audit_report({table_name: df})


def table_audit_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The long audit report of every table. The numeric profiles of all
    tables are computed together, in one set of jobs."""
    ordered = _ordered(tables)
    spark = ordered[0][1].sparkSession
    parts = []
    for name, df in ordered:
        shape = quality_summary(df).withColumn("table_name", F.lit(name))
        types = spark.createDataFrame(
            [(name, f.name, f.dataType.simpleString()) for f in df.schema.fields if f.name != SOURCE_ORDER],
            "table_name string, column_name string, data_type string",
        )
        parts += [
            _report_rows(shape, None, {
                "shape": ["row_count", "column_count"], "nulls": ["null_columns"], "duplicates": ["duplicate_rows"],
            }),
            _report_rows(types, "column_name", {"types": ["data_type"]}),
        ]
        if not numeric_columns(df):
            text = describe_text(df).withColumn("table_name", F.lit(name))
            parts.append(_report_rows(text, "column_name", {"statistics": ["count", "n_unique", "top", "freq"]}))
    numeric = {name: (df, numeric_columns(df)) for name, df in ordered if numeric_columns(df)}
    if numeric:
        stats = describe_numeric_tables(numeric)
        parts.append(_report_rows(stats, "column_name", {
            "statistics": ["count", "mean", "std", "min", "p25", "p50", "p75", "max"],
        }))
    return _stack(parts)
