"""The typed feed loader against a line-by-line Python parser."""

import csv
import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from faresight.schemas import RIDES_COLUMNS, RIDES_SCHEMA, RIDES_TEXT_LIMITS
from faresight.sources import feed

NULLS = {"", "\\N", "NULL"}
TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _number(text, dtype):
    s = text.strip(" ")
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None, True
    if not d.is_finite():
        return None, True
    if dtype.simpleString() == "int":
        v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        return (v, False) if -(2**31) <= v < 2**31 else (None, True)
    scale = dtype.scale
    v = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** (dtype.precision - scale):
        return None, True
    return v, False


def brute_force(line):
    """(values, reason) of one data line, parsed with the csv module."""
    body = line[:-1] if line.endswith("\r") else line
    fields = next(csv.reader([body], quotechar='"', doublequote=True, strict=False))
    if len(fields) != 16:
        return None, "field_count"
    values, bad_num, bad_ts, too_long = {}, False, False, False
    for f, field in zip(fields, RIDES_SCHEMA.fields):
        t = field.dataType.simpleString()
        if f in NULLS or (t != "string" and not f.strip(" ")):
            values[field.name] = None
        elif t == "string":
            values[field.name] = f
            too_long |= len(f) > RIDES_TEXT_LIMITS[field.name]
        elif t == "timestamp_ntz":
            try:
                values[field.name] = dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S") if TS.match(f) else None
            except ValueError:
                values[field.name] = None
            bad_ts |= values[field.name] is None
        else:
            values[field.name], bad = _number(f, field.dataType)
            bad_num |= bad
    for flag, reason in ((bad_num, "bad_number"), (bad_ts, "bad_timestamp"), (too_long, "too_long")):
        if flag:
            return None, reason
    return values, None


# Lines made up for the test, covering the accepted text variants and defects.
ODD_LINES = [
    'B1,2024-01-01 10:00:00,C1,D1,Mini,"Gate 2, North","Say ""hi""",12.0,Cash,1,1.50,12.0,\\N,100.00,Completed,  ',
    "B2,2024-01-01 10:00:00,C1,D1,Mini,A,B,12,5 km,Cash,1,1.50,12,13,100.00,Completed,90\r",
    "B3,01/02/2024,C1,D1,Mini,A,B,1.00,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B4,2024-02-30 10:00:00,C1,D1,Mini,A,B,1.00,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B5,2024-01-01 10:00:00,C1,D1,Mini," + "x" * 101 + ",B,1.00,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B6,2024-01-01 10:00:00,C1,D1,Mini,A,B,n/a,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B7,2024-01-01 10:00:00,C1,D1,Mini,A,B,1.00,Cash,0,1.00,5,6",
    ",,,,,,,,,,,,,,,",
    "B9,2024-01-01 10:00:00,   , NULL ,Mini,  ," + " " * 100 + ",  ,Cash,  ,1.00,5,6,10.00,  ,  ",
    "B10,2024-01-01 10:00:00,C1,D1,Mini," + " " * 101 + ",B,1.00,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B11,   ,C1,D1,Mini,A,B, NULL ,Cash,0,1.00,5,6,10.00,Cancelled,0",
    "B8,2024-01-01 10:00:00,C1,D1,Mini,A,B,1.005,NULL,0,1.00,12.5,6,10.00,Completed,1.0005",
]


def _check(spark, lines):
    rows = [("f.csv", i + 2, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = {(r.file_name, r.line_no): r for r in feed.parse_lines(df).collect()}
    for name, no, line in rows:
        values, reason = brute_force(line)
        got = parsed[(name, no)]
        assert got.reason == reason, line
        if reason is None:
            assert {c: got[c] for c in RIDES_COLUMNS} == values, line


def test_odd_lines(spark):
    _check(spark, ODD_LINES)


def test_every_line_of_the_feed(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "ride_feed.parquet"))
    data = [r.line for r in lines.filter("line_no > 1").collect() if r.line.rstrip("\r") != ""]
    _check(spark, data)


def test_header_and_empty_lines_are_skipped(spark):
    rows = [("f.csv", 1, "Booking_ID,x"), ("f.csv", 2, ""), ("f.csv", 3, "\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert feed.parse_lines(df).count() == 0


@pytest.mark.parametrize("name", ["ride_export_2023-01-11_s00.csv"])
def test_arrival_date(spark, name):
    from pyspark.sql import functions as F

    got = spark.range(1).select(feed.arrival_date(F.lit(name)).alias("d")).first().d
    assert got == dt.date(2023, 1, 11)


def test_blank_text_can_stay_empty(spark):
    # A line made up for the test: blank pickup, \N drop, spaces-only distance.
    line = "B1,2024-01-01 10:00:00,C1,D1,Mini,,\\N,   ,Cash,0,1.00,5,6,10.00,Completed,1"
    df = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no int, line string")
    default = feed.parse_lines(df).first()
    literal = feed.parse_lines(df, blank_text_as_null=False).first()
    assert (default.pickup_location, default.drop_location) == (None, None)
    assert (literal.pickup_location, literal.drop_location) == ("", None)
    assert default.reason is None and literal.reason is None


def test_late_arrivals_match_a_brute_force(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "ride_feed.parquet"))
    rows = feed.load_feed(lines).select("file_name", "booking_id", "booking_timestamp").collect()
    expected = {}
    for r in rows:
        arrival = dt.date.fromisoformat(re.search(r"(\d{4}-\d{2}-\d{2})", r.file_name).group(1))
        month = r.booking_timestamp.strftime("%Y-%m") if r.booking_timestamp else None
        late = (arrival - r.booking_timestamp.date()).days if r.booking_timestamp else None
        n, ids, worst = expected.get((arrival, month), (0, set(), None))
        if r.booking_id is not None:
            ids = ids | {r.booking_id}
        if late is not None:
            worst = late if worst is None else max(worst, late)
        expected[(arrival, month)] = (n + 1, ids, worst)
    got = feed.late_arrivals(feed.load_feed(lines)).collect()
    assert {(r.arrival_date, r.booking_month): (r.feed_rows, r.distinct_bookings, r.max_days_late) for r in got} == {
        k: (n, len(ids), worst) for k, (n, ids, worst) in expected.items()
    }
    assert [(r.arrival_date, r.booking_month or "") for r in got] == sorted(
        (r.arrival_date, r.booking_month or "") for r in got
    )


def test_long_and_unusual_quoted_fields(spark):
    """Export lines made up for the test."""
    def line(place):
        return f'B1,2024-01-01 10:00:00,C1,D1,Mini,"{place}",B,5.00,Cash,0,1.00,10,10,50.00,Completed,50.000'

    places = ["x" * 1_000_000, "a\u0085b, c", "a\u2028b", 'say ""hi""']
    rows = [("ride_export_2024-01-01_s00.csv", i + 2, line(p)) for i, p in enumerate(places)]
    parsed = feed.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    found = {r.line_no: (r.reason, r.pickup_location) for r in parsed.collect()}
    assert found[2][0] == "too_long"
    assert [found[i] for i in (3, 4, 5)] == [(None, "a\u0085b, c"), (None, "a\u2028b"), (None, 'say "hi"')]


def test_surplus_fields_are_kept(spark):
    """Export lines made up for the test."""
    rows = [("f", 1, "a,b"), ("f", 2, "1,x"), ("f", 3, "2,y,left,over")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    loaded = feed.infer_typed_lines(lines, feed.header_names(lines))
    assert {(r.a, r.b, tuple(r.extra_fields or ())) for r in loaded.collect()} == {(1, "x", ()), (2, "y", ("left", "over"))}
    other = spark.createDataFrame([("g", 1, "a,c")], lines.schema)
    with pytest.raises(ValueError):
        feed.header_names(lines.union(other))
