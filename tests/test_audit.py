"""Audits without reference SQL, checked against pandas."""

import csv
import math
import os

import pytest

from faresight.operators import audit
from faresight.schemas import RIDES_NUMERIC_COLUMNS
from faresight.sources import feed
from faresight.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return read_tables(spark, os.path.join(data_root, request.param))


def test_describe_numeric_matches_pandas(tables):
    pdf = tables["rides"].select(*RIDES_NUMERIC_COLUMNS).toPandas().astype("float64")
    expected = pdf.describe()
    got = {r.column_name: r for r in audit.describe_numeric(tables["rides"]).collect()}
    assert set(got) == set(RIDES_NUMERIC_COLUMNS)
    for c in RIDES_NUMERIC_COLUMNS:
        e = expected[c]
        r = got[c]
        assert r["count"] == int(e["count"])
        for ours, theirs in (("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"),
                             ("p75", "75%"), ("max", "max")):
            assert math.isclose(r[ours], e[theirs], rel_tol=1e-9, abs_tol=1e-9), (c, ours)


def test_audit_report_covers_every_table(tables):
    report = audit.table_audit_report(tables)
    sections = {(r.table_name, r.section) for r in report.select("table_name", "section").distinct().collect()}
    for name in tables:
        for section in ("shape", "types", "nulls", "duplicates", "statistics"):
            assert (name, section) in sections
    customers = report.filter("table_name = 'customers' AND section = 'statistics'")
    assert {r.metric for r in customers.collect()} == {"count", "n_unique", "top", "freq"}


def test_column_types_lists_data_columns(tables):
    listed = audit.column_types(tables).collect()
    assert len(listed) == sum(len([c for c in df.columns if c != "source_order"]) for df in tables.values())
    rides = [r.data_type for r in listed if r.table_name == "rides"]
    assert rides[1] == "timestamp_ntz" and rides[7] == "decimal(8,2)"


def test_inferred_feed_load_types(tables, spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "ride_feed.parquet"))
    df = feed.infer_typed_lines(lines, feed.header_names(lines))
    types = dict(df.dtypes)
    assert types["Booking_ID"] == "string"
    assert types["Estimated_Fare"] == "double"
    body = [r.line[:-1] if r.line.endswith("\r") else r.line for r in lines.filter("line_no > 1").collect()]
    fitting = [b for b in body if b != "" and len(next(csv.reader([b]))) <= 16]
    assert df.count() == len(fitting)


def test_duplicate_rows_are_counted_by_hashes(spark):
    rows = [("a", None, 1), (None, "a", 2), ("a", None, 3), (None, None, 4), (None, None, 5), ("a", "a", 6)]
    df = spark.createDataFrame(rows, "x string, y string, source_order long")
    found = audit.duplicate_rows(df)
    assert found.first().duplicate_rows == 2
    shuffled = found._jdf.queryExecution().sparkPlan().toString()
    assert "keys=[x#" not in shuffled
    text = spark.createDataFrame([("a",), ("A",), ("b",)], "x string").selectExpr("collate(x, 'UTF8_LCASE') AS x")
    assert audit.duplicate_rows(text).first().duplicate_rows == 1
