"""CSV files in and out.

Export files are read in blocks by several tasks, and their lines are numbered
across the blocks, so every row keeps its place in its file. A quoted field may
hold line breaks; its lines are put together again before they are parsed. All
tables go through the same typed parser as the export feed: rows that don't fit
their table are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.schemas import SOURCE_ORDER, TABLE_SCHEMAS, TEXT_LIMITS, data_columns
from faresight.sources import feed
from faresight.sources.tables import materialize

# Export files may hold parts of a second.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Most lines of one row. A quote that is never closed would otherwise draw in
# the rest of its file; such lines are parsed one by one and set aside.
MOST_LINES = 10_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path``, ``file_name``, ``line_no`` (1-based), ``line`` of every
    line of the text files under ``path``. Large files are read in blocks by
    several tasks; a trailing newline does not make an extra line."""
    block = ["file_path", "block_start"]
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("read_order"),
    )
    # Stored once, so that lines and blocks are numbered from the same read.
    read = materialize(read, "csv_lines")
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy(*block).agg(F.count("*").alias("n"), F.min("read_order").alias("first"))
    blocks = blocks.select(*block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # One row for each block, so the lines stay where they are.
    return read.join(F.broadcast(blocks), block).select(
        "file_path", F.element_at(F.split("file_path", "/"), -1).alias("file_name"), (F.col("read_order") + F.col("shift")).alias("line_no"), "line"
    )


def _multi_line_rows(lines: DataFrame) -> DataFrame:
    """``file_path``, ``first`` and ``last`` line of the rows with line breaks.

    Only a line with an odd number of quotes opens or closes such a row. These
    lines are ranked over their file: each odd rank opens a row, the next
    closes it. Ranks are counted in stretches, so no task ranks a whole file."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    turns = lines.where(quotes % 2 == 1).select("file_path", "line_no", F.floor(F.col("line_no") / 1_000_000).alias("stretch"))
    earlier = Window.partitionBy("file_path").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("file_path", "stretch").agg(F.count("*").alias("n"))
    before = before.select("file_path", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("file_path", "stretch").orderBy("line_no"))
    ranked = turns.withColumn("rank", rank).join(before, ["file_path", "stretch"])
    rows = ranked.groupBy("file_path", F.floor((F.col("before") + F.col("rank") - 1) / 2))
    rows = rows.agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    return rows.where((F.col("last") > F.col("first")) & (F.col("last") - F.col("first") < MOST_LINES))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the CSV files under ``path``, with the columns of
    ``read_lines``. A row with line breaks inside quotes is one ``line`` and
    has the number of its first line."""
    lines = read_lines(spark, path)
    # Stored, so that a few such rows don't make all lines move to be joined.
    rows = materialize(_multi_line_rows(lines), "csv_multi_line_rows")
    parts = rows.select("file_path", "first", F.explode(F.sequence("first", "last")).alias("line_no"))
    found = lines.join(parts, ["file_path", "line_no"], "left")
    joined = found.where("first is not null").groupBy("file_path", "file_name", "first")
    joined = joined.agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    joined = joined.select("file_path", "file_name", F.col("first").alias("line_no"), F.array_join("parts.line", "\n").alias("line"))
    return found.where("first is null").select(*joined.columns).unionByName(joined)


def with_source_order(lines: DataFrame) -> DataFrame:
    """Adds ``source_order``: the rank of the file by its path in the upper 32
    bits, line number in the lower. Paths are ranked over the distinct files
    only, a table with one row per file."""
    files = lines.select("file_path").distinct()
    ranked = files.withColumn("_file_idx", F.row_number().over(Window.orderBy("file_path")))
    order = F.col("_file_idx").cast("bigint") * F.lit(1 << 32) + F.col("line_no")
    return lines.join(F.broadcast(ranked), "file_path").withColumn(SOURCE_ORDER, order.cast("bigint")).drop("_file_idx")


def _field_names(spark: SparkSession, path: str, wanted: list[str]) -> tuple[str, ...]:
    """Fields of the files in order, from the header of the first. Files that
    name their columns otherwise hold those of the table in its order."""
    names = [name.strip().lower() for name in spark.read.option("header", True).csv(path).columns]
    if set(wanted) <= set(names):
        return tuple(names)
    if len(names) == len(wanted):
        return tuple(wanted)
    raise ValueError(f"{path} lacks the columns {sorted(set(wanted) - set(names))}")


def load_csv(
    spark: SparkSession, path: str, table: str, blank_text_as_null: bool = True, missing: tuple[str, ...] = feed.NULL_TOKENS
) -> tuple[DataFrame, DataFrame]:
    """Typed load of CSV files with a header row: ``(rows, rejected)``.

    ``table`` is one of the five ride tables and gives columns, types and text
    limits; other columns of the files are left out. Rows carry
    ``source_order``, their order over all files. Rejected rows keep their text
    and the first failing reason. The fields in ``missing`` are NULL; with
    ``blank_text_as_null=False`` empty text stays an empty string."""
    schema = TABLE_SCHEMAS[table]
    names = _field_names(spark, path, schema.names)
    layout = feed.LineLayout(schema, names, TEXT_LIMITS[table], missing, TIMESTAMP_PATTERN)
    lines = with_source_order(read_records(spark, path))
    parsed = feed.parse_lines(lines, blank_text_as_null=blank_text_as_null, layout=layout)
    rows = parsed.filter(F.col("reason").isNull()).select(*schema.names, SOURCE_ORDER)
    return rows, feed.rejected(parsed, ["file_path", "line_no"])


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Names from the header, types inferred from the data, missing-value
    tokens read as missing, and ``file_name`` and ``line_no`` kept so file
    order can be recovered."""
    lines = read_records(spark, path)
    return feed.infer_typed_lines(lines, feed.header_names(lines))


def load_csv_typed_by_content(
    spark: SparkSession, path: str, times: tuple[str, ...] = ()
) -> tuple[DataFrame, list[tuple[str, str, int, int]]]:
    """Load CSV files whose types nobody declared.

    Returns the rows with ``source_order``, and for each column its name, type
    (``integer``, ``decimal``, ``timestamp`` or ``text``), rows and missing
    values. A column is a number if all its values are written as one; the
    columns in ``times`` are timestamps, and text there that is none stops the
    load. Missing-value tokens are read as missing, all other text as it is."""
    names = spark.read.option("header", True).csv(path).columns
    lines = with_source_order(read_records(spark, path)).where("line_no > 1")
    fields = lines.select(feed.split_fields(feed.strip_line(F.col("line"))).alias("f"), SOURCE_ORDER)
    text = fields.select(
        *[F.when(~F.get("f", i).isin(*feed.NA_TOKENS), F.get("f", i)).alias(name) for i, name in enumerate(names)], SOURCE_ORDER
    )
    counts = [F.count("*").alias("rows")]
    for i, name in enumerate(names):
        value = F.col(f"`{name}`")
        decimals = F.length(F.regexp_extract(value, r"\.([0-9]*)", 1))
        counts += [
            F.count(value).alias(f"present{i}"),
            F.count_if(~value.rlike(r"^-?[0-9]+\z")).alias(f"no_integer{i}"),
            F.count_if(~value.rlike(r"^-?[0-9]+(\.[0-9]*)?\z")).alias(f"no_decimal{i}"),
            F.coalesce(F.max(F.length(value)), F.lit(0)).alias(f"longest{i}"),
            F.coalesce(F.max(decimals), F.lit(0)).alias(f"decimals{i}"),
        ]
    seen = text.agg(*counts).first()
    typed, found = [], []
    for i, name in enumerate(names):
        value = F.col(f"`{name}`")
        if name in times:
            kind, unread = "timestamp", F.raise_error(F.concat(F.lit(f"{name} is no time: "), value))
            value = F.when(value.isNotNull(), F.coalesce(value.try_cast("timestamp_ntz"), unread.cast("timestamp_ntz")))
        elif not seen[f"present{i}"] or seen[f"no_decimal{i}"]:
            kind = "text"
        elif seen[f"no_integer{i}"]:
            # Longer numbers than a decimal holds exactly become doubles.
            kind = "decimal"
            value = value.cast(f"decimal(38,{seen[f'decimals{i}']})" if seen[f"longest{i}"] <= 38 else "double")
        else:
            kind = "integer"
            value = value.cast("bigint" if seen[f"longest{i}"] <= 18 else "decimal(38,0)" if seen[f"longest{i}"] <= 38 else "double")
        typed.append(value.alias(name))
        found.append((name, kind, seen["rows"], seen["rows"] - seen[f"present{i}"]))
    return text.select(*typed, SOURCE_ORDER), found


def export_clean_csv(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write each table as a CSV folder ``<out_dir>/<name>_clean`` with a
    header row, text written exactly as stored, without ``source_order``."""
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}_clean"
        # As text, a timestamp has parts of a second only where there are any.
        times = {c: F.col(c).cast("string") for c, kind in df.dtypes if kind.startswith("timestamp")}
        (
            df.withColumns(times)
            .select(*data_columns(df.columns))
            .write.mode(mode)
            .option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path)
        )
        paths[name] = path
    return paths
