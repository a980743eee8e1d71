"""Typed loading of ride export lines.

An export file is a header line followed by comma-separated ride lines in the
rides column order. Lines are parsed with built-in expressions only (a regular
expression splits fields, ``try_cast`` types them), so parsing runs inside
whole-stage code generation on the executors and works the same on a batch
table of lines, on files, and on a stream.

A line is accepted when it has exactly 16 fields and every field is valid;
otherwise it is rejected with the first failing reason, in this order:
``field_count``, ``bad_number``, ``bad_timestamp``, ``too_long``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructType, TimestampNTZType

from faresight.schemas import RIDES_COLUMNS, RIDES_SCHEMA, RIDES_TEXT_LIMITS
from faresight.sources.tables import content_hash

# One CSV field after its separator: a quoted field that runs to the next
# separator, or any run of non-separator characters. The line is prefixed
# with one separator so that every field, the first included, follows one.
# Possessive repeats never go back, so long fields need no deep recursion.
FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
# Text that stands for a missing value.
NULL_TOKENS = ("", "\\N", "NULL")
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

REJECT_REASONS = ("field_count", "bad_number", "bad_timestamp", "too_long")
LINE_COLUMNS = ["file_name", "line_no"]


@dataclass(frozen=True)
class LineLayout:
    """How the lines of a table are written: the columns to take, the names of
    all fields in their order, the longest texts allowed, the fields that stand
    for a missing value, and what a timestamp looks like."""

    schema: StructType = RIDES_SCHEMA
    names: tuple[str, ...] = tuple(RIDES_COLUMNS)
    text_limits: dict[str, int] = field(default_factory=lambda: RIDES_TEXT_LIMITS)
    missing: tuple[str, ...] = NULL_TOKENS
    timestamp_pattern: str = TIMESTAMP_PATTERN


RIDES_LAYOUT = LineLayout()


def strip_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Array of the line's fields, quotes removed and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _number(f: Column, dtype) -> Column:
    """Typed value of a numeric field; integers accept a decimal like 12.0,
    rounded half up."""
    s = F.trim(f)
    if isinstance(dtype, IntegerType):
        return F.round(s.try_cast(DecimalType(38, 10)), 0).try_cast(IntegerType())
    return s.try_cast(dtype)


def typed_fields(
    fields: Column, blank_text_as_null: bool = True, layout: LineLayout = RIDES_LAYOUT
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Typed value and validity flags of each column, from an array of fields.

    Text is kept as it is, outer spaces included; a number or time of spaces
    only is missing. With ``blank_text_as_null=False`` an empty text field
    stays an empty string, as a database load of the file would keep it.
    Returns ``(values, checks)``; ``checks`` holds boolean columns
    ``bad_number``, ``bad_timestamp`` and ``too_long``."""
    values: dict[str, Column] = {}
    checks = {name: F.lit(False) for name in REJECT_REASONS[1:]}
    for column in layout.schema.fields:
        f = F.get(fields, layout.names.index(column.name))
        missing = f.isin(*layout.missing)
        if isinstance(column.dataType, StringType):
            if not blank_text_as_null:
                missing = missing & (f != F.lit(""))
            value, reason = f, "too_long"
            bad = F.length(f) > F.lit(layout.text_limits[column.name])
        else:
            missing = missing | (F.trim(f) == F.lit(""))
            if isinstance(column.dataType, (TimestampNTZType, DateType)):
                pattern = DATE_PATTERN if isinstance(column.dataType, DateType) else layout.timestamp_pattern
                value, reason = F.when(f.rlike(pattern), f.try_cast(column.dataType)), "bad_timestamp"
            else:
                value, reason = _number(f, column.dataType), "bad_number"
            bad = value.isNull()
        values[column.name] = F.when(~missing, value)
        checks[reason] = checks[reason] | (~missing & bad)
    return values, checks


def parse_lines(
    lines: DataFrame, header_line: int = 1, blank_text_as_null: bool = True, layout: LineLayout = RIDES_LAYOUT
) -> DataFrame:
    """Parse a table of (``file_name``, ``line_no``, ``line``) into candidate
    rows: the typed columns plus ``reason`` (NULL when accepted).
    Header and empty lines are dropped."""
    body = strip_line(F.col("line"))
    parsed = lines.filter((F.col("line_no") != header_line) & (body != F.lit(""))).withColumn(
        "_fields", split_fields(body)
    )
    values, checks = typed_fields(F.col("_fields"), blank_text_as_null, layout)
    reason = F.when(F.size("_fields") != len(layout.names), F.lit("field_count"))
    for name, failed in checks.items():
        reason = reason.when(failed, F.lit(name))
    return parsed.select(
        *lines.columns,
        *[values[c.name].cast(c.dataType).alias(c.name) for c in layout.schema.fields],
        reason.alias("reason"),
    )


def accepted(parsed: DataFrame, keep: list[str] = LINE_COLUMNS) -> DataFrame:
    """Rows of lines that passed every check, with their line coordinates."""
    return parsed.filter(F.col("reason").isNull()).select(*keep, *RIDES_COLUMNS)


def rejected(parsed: DataFrame, keep: list[str] = LINE_COLUMNS) -> DataFrame:
    """Lines that failed, with the raw text and the first failing reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def load_feed(ride_feed: DataFrame) -> DataFrame:
    """Typed rides of every accepted export line, with ``file_name`` and ``line_no``."""
    return accepted(parse_lines(ride_feed))


def quarantine_feed(ride_feed: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line``, ``reason`` of every rejected line."""
    return rejected(parse_lines(ride_feed))


def arrival_date(file_name: Column) -> Column:
    """Arrival date encoded in an export file name ``ride_export_YYYY-MM-DD_sNN.csv``."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def file_contents(feed_lines: DataFrame) -> DataFrame:
    """``file_name`` and a hash of all lines of each export file."""
    return feed_lines.groupBy("file_name").agg(content_hash("line_no", "line").alias("content"))


def late_arrivals(feed_rows: DataFrame) -> DataFrame:
    """``arrival_date``, ``booking_month``, ``feed_rows``, ``distinct_bookings``,
    ``max_days_late`` over typed feed rows: how far behind their booking time
    export lines arrive, which bounds how many recent months a merge of the
    feed touches. Rows without a booking time form month NULL."""
    arrival = arrival_date(F.col("file_name"))
    ts = F.col("booking_timestamp")
    return (
        feed_rows.select(
            arrival.alias("arrival_date"),
            F.date_format(ts, "yyyy-MM").alias("booking_month"),
            "booking_id",
            F.datediff(arrival, F.to_date(ts)).alias("_days_late"),
        )
        .groupBy("arrival_date", "booking_month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("feed_rows"),
            F.countDistinct("booking_id").cast("bigint").alias("distinct_bookings"),
            F.max("_days_late").cast("int").alias("max_days_late"),
        )
        .orderBy("arrival_date", "booking_month")
    )


# Tokens the notebook reader treats as missing, besides the empty field.
NA_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Candidate types tried in order when inferring a column's type.
_INFER_ORDER = ("bigint", "double", "timestamp_ntz")


def infer_typed_lines(ride_feed: DataFrame, header_names: list[str]) -> DataFrame:
    """Notebook-style load: NA tokens become NULL and each column gets the
    narrowest of bigint, double, timestamp or string that every non-missing
    value parses as. Surplus fields of longer lines are kept in the list
    ``extra_fields``; shorter lines are padded with NULL. The type choice is one aggregate over
    all lines; only that one-row result reaches the driver."""
    n = len(header_names)
    body = strip_line(F.col("line"))
    fields = ride_feed.filter((F.col("line_no") != 1) & (body != F.lit(""))).withColumn(
        "_fields", split_fields(body)
    )
    extra = F.when(F.size("_fields") > n, F.slice("_fields", n + 1, F.greatest(F.size("_fields") - n, F.lit(0))))
    text = fields.select(
        "file_name",
        "line_no",
        *[F.when(~F.coalesce(F.get("_fields", i), F.lit("")).isin(*NA_TOKENS), F.get("_fields", i)).alias(name)
          for i, name in enumerate(header_names)],
        extra.alias("extra_fields"),
    )
    probes = []
    for name in header_names:
        for t in _INFER_ORDER:
            probes.append(
                F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(t).isNull()).alias(f"{name}|{t}")
            )
    failures = text.agg(*probes).first().asDict()
    out = []
    for name in header_names:
        chosen = next((t for t in _INFER_ORDER if failures[f"{name}|{t}"] == 0), "string")
        out.append(F.col(name).cast(chosen).alias(name) if chosen != "string" else F.col(name))
    return text.select("file_name", "line_no", *out, "extra_fields")


def header_names(ride_feed: DataFrame) -> list[str]:
    """Column names from the header line of the export files, which all files
    must share."""
    headers = ride_feed.filter(F.col("line_no") == 1).select(strip_line(F.col("line")).alias("h")).distinct().take(2)
    if len(headers) > 1:
        raise ValueError(f"export files have different headers: {headers[0].h!r} and {headers[1].h!r}")
    return [f.strip() for f in headers[0].h.split(",")] if headers else list(RIDES_COLUMNS)
