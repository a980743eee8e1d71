"""Feed merge against a brute-force merge in pandas; order of files, stops and reruns."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql.types import LongType, StructField, StructType

from faresight.plans import feed_upsert
from faresight.schemas import RIDES_COLUMNS, RIDES_SCHEMA
from faresight.sources import feed

from helpers import rows_of


def _expected(rides: pd.DataFrame, feed_rows: pd.DataFrame) -> set:
    target = rides.assign(_null_ts=rides.booking_timestamp.isna()).sort_values(
        ["_null_ts", "booking_timestamp", "source_order"], ascending=[True, False, True]
    )
    target = target.groupby(target.booking_id.fillna("\0null"), sort=False).head(1)
    target = {(r.booking_id if isinstance(r.booking_id, str) else None): r for r in target.itertuples()}
    fr = feed_rows[feed_rows.booking_id.notna()].copy()
    fr["_date"] = fr.file_name.str.extract(r"(\d{4}-\d{2}-\d{2})", expand=False)
    fr = fr.sort_values(["_date", "file_name", "line_no"])
    merged = {k: tuple(getattr(r, c) for c in RIDES_COLUMNS) + ("table",) for k, r in target.items()}
    for r in fr.itertuples():
        merged[r.booking_id] = tuple(getattr(r, c) for c in RIDES_COLUMNS) + ("feed",)
    return merged


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def test_merge_matches_brute_force_and_is_idempotent(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    rides = spark.read.parquet(os.path.join(tables, "rides.parquet"))
    lines = spark.read.parquet(os.path.join(tables, "ride_feed.parquet"))
    work = tempfile.mkdtemp(dir=scratch)
    table = os.path.join(work, "rides")
    feed_upsert.ensure_table(spark, table, rides, buckets=8)
    result = feed_upsert.upsert(spark, table, lines)

    expected = _expected(rides.toPandas(), feed.load_feed(lines).toPandas())
    got = {r.booking_id: tuple(r) for r in result.collect()}
    assert len(got) == result.count()
    assert set(got) == set(expected)
    for k, row in got.items():
        assert tuple(_norm(v) for v in row) == tuple(_norm(v) for v in expected[k]), k

    first, files = rows_of(result), _files(table)
    assert rows_of(feed_upsert.upsert(spark, table, lines)) == first
    assert _files(table) == files, "a run without new files writes nothing"
    assert rows_of(feed_upsert.read_quarantine(spark, table)) == rows_of(feed.quarantine_feed(lines))


HEADER = ",".join(RIDES_COLUMNS)


def _files(folder: str) -> set:
    return {os.path.join(place, name) for place, _, names in os.walk(folder) for name in names}


def _export(spark, *files):
    """Export lines made up for the test: a file for each (date, lines), with
    (booking, time, status) for each line."""
    rows = []
    for date, lines in files:
        name = f"ride_export_{date}_s00.csv"
        rows.append((name, 1, HEADER))
        for n, (booking, time, status) in enumerate(lines, 2):
            rows.append((name, n, f"{booking},{time},C1,D1,Mini,A,B,,Cash,0,,10,10,,{status},5"))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _stored_rides(spark, scratch):
    """A new stored table with two bookings made up for the test."""
    table = os.path.join(tempfile.mkdtemp(dir=scratch), "rides")
    schema = StructType(RIDES_SCHEMA.fields + [StructField("source_order", LongType())])
    ride = lambda booking, time, order: (
        booking, time, "C1", "D1", "Mini", "A", "B", None, "Cash", 0, None, 10, 10, None, "Completed", None, order
    )
    rides = spark.createDataFrame([ride("B1", dt.datetime(2024, 1, 5, 10), 1), ride("B2", dt.datetime(2024, 3, 5, 10), 2)], schema)
    return table, rides


def _statuses(df) -> dict:
    return {r.booking_id: r.booking_status for r in df.collect()}


FEBRUARY = ("2024-02-10", [("B1", "2024-02-09 08:00:00", "Cancelled"), ("B3", "2024-02-09 09:00:00", "Completed")])


def test_moved_booking_stays_home_and_other_partitions_are_not_rewritten(spark, scratch):
    table, rides = _stored_rides(spark, scratch)
    feed_upsert.ensure_table(spark, table, rides, buckets=2)
    before = _files(table)
    result = {r.booking_id: r for r in feed_upsert.upsert(spark, table, _export(spark, FEBRUARY)).collect()}
    assert set(result) == {"B1", "B2", "B3"}
    assert result["B1"].booking_status == "Cancelled" and result["B1"].last_source == "feed"
    assert result["B1"].booking_timestamp == dt.datetime(2024, 2, 9, 8)
    assert result["B2"].last_source == "table"
    written = {f.split("home_month=")[1].split("/")[0] for f in _files(table) - before if "home_month=" in f}
    assert written == {"2024-01", "2024-02"}


def test_an_older_file_never_replaces_a_later_line(spark, scratch):
    table, rides = _stored_rides(spark, scratch)
    feed_upsert.ensure_table(spark, table, rides)
    feed_upsert.upsert(spark, table, _export(spark, FEBRUARY))
    older = ("2024-02-01", [("B1", "2024-02-01 08:00:00", "Incomplete"), ("B2", "2024-02-01 08:00:00", "Incomplete")])
    merged = feed_upsert.upsert(spark, table, _export(spark, older, FEBRUARY))
    assert _statuses(merged) == {"B1": "Cancelled", "B2": "Incomplete", "B3": "Completed"}


def test_a_changed_file_is_merged_again(spark, scratch):
    table, rides = _stored_rides(spark, scratch)
    feed_upsert.ensure_table(spark, table, rides)
    feed_upsert.upsert(spark, table, _export(spark, FEBRUARY))
    changed = (FEBRUARY[0], [("B1", "2024-02-09 08:00:00", "Completed!"), FEBRUARY[1][1]])
    assert _statuses(feed_upsert.upsert(spark, table, _export(spark, changed)))["B1"] == "Completed!"


def test_a_stop_at_any_write_leaves_the_table_and_the_rerun_completes_it(spark, scratch, monkeypatch):
    table, rides = _stored_rides(spark, scratch)
    lines = _export(spark, FEBRUARY, ("2024-02-11", [("B4", "not a time", "Completed")]))
    writer = type(rides.write)
    write = writer.parquet

    def stops_at(last):
        """Ends a run at one of its writes, which leaves a part of its output."""
        done = []

        def parquet(self, path, *args, **kwargs):
            done.append(path)
            write(self, path, *args, **kwargs)
            if len(done) == last:
                os.rename(os.path.join(path, "_SUCCESS"), os.path.join(path, "_unfinished"))
                raise InterruptedError(path)

        monkeypatch.setattr(writer, "parquet", parquet)

    for last in (1, 2, 3):
        stops_at(last)
        with pytest.raises(InterruptedError):
            feed_upsert.ensure_table(spark, table, rides)
    monkeypatch.setattr(writer, "parquet", write)
    feed_upsert.ensure_table(spark, table, rides)
    for last in range(1, 7):
        stops_at(last)
        with pytest.raises(InterruptedError):
            feed_upsert.upsert(spark, table, lines)
        assert _statuses(feed_upsert.read_table(spark, table)) == {"B1": "Completed", "B2": "Completed"}
    monkeypatch.setattr(writer, "parquet", write)
    merged = feed_upsert.upsert(spark, table, lines)
    assert _statuses(merged) == {"B1": "Cancelled", "B2": "Completed", "B3": "Completed"}
    assert [r.reason for r in feed_upsert.read_quarantine(spark, table).collect()] == ["bad_timestamp"]
