"""CSV export and load round trips, catalog tables and the batch feed load."""

import csv
import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

import pytest
from pyspark.errors import PySparkException

from faresight.operators.cleaning import dedup_first, dedup_latest
from faresight.plans import export_load, feed_load, notebook
from faresight.schemas import RIDES_COLUMNS, RIDES_TEXT_LIMITS, TABLE_SCHEMAS, TEXT_LIMITS
from faresight.sources import catalog, csv_io, feed
from faresight.sources.tables import read_tables

from helpers import rows_of


def test_lines_of_one_file_are_numbered_across_tasks(spark, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    files = {"a.csv": [f"line {i}" * (i % 5) for i in range(3000)] + ["", "end\r"], "b.csv": ["ä", "", "x"]}
    for name, lines in files.items():
        with open(os.path.join(out, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n" * (name == "a.csv"))
    changed = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        rows = csv_io.read_lines(spark, out).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    expected = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == expected
    assert len({r.task for r in rows if r.file_name == "a.csv"}) > 1


def test_rides_csv_round_trip_keeps_file_order(spark, data_root, scratch):
    rides = spark.read.parquet(os.path.join(data_root, "odd", "rides.parquet"))
    out = tempfile.mkdtemp(dir=scratch)
    # Every row is written, in export order, to one file.
    csv_io.export_clean_csv({"rides": rides.orderBy("source_order").drop("source_order").coalesce(1)}, out)
    loaded, rejected = csv_io.load_csv(spark, os.path.join(out, "rides_clean"), "rides")
    too_long = None
    for c, n in RIDES_TEXT_LIMITS.items():
        cond = F.coalesce(F.length(c) > n, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    # Empty text reads back as missing, as in any CSV reader.
    fits = rides.filter(~too_long).select(
        *[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) if c in RIDES_TEXT_LIMITS else F.col(c)
          for c in rides.columns]
    )
    assert set(r.reason for r in rejected.collect()) <= {"too_long"}
    assert rejected.count() == rides.filter(too_long).count()
    assert rows_of(loaded.drop("source_order")) == rows_of(fits.drop("source_order"))
    first = dedup_first(loaded).select(*RIDES_COLUMNS)
    assert rows_of(first) == rows_of(dedup_first(fits).select(*RIDES_COLUMNS))


@pytest.mark.parametrize("name", ["ride_status", "customers", "drivers", "vehicles"])
def test_dimension_csv_round_trip(spark, data_root, scratch, name):
    out = tempfile.mkdtemp(dir=scratch)
    df = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")).drop("source_order")
    csv_io.export_clean_csv({name: df}, out)
    loaded, rejected = csv_io.load_csv(spark, os.path.join(out, f"{name}_clean"), name)
    # Empty text reads back as missing, as in any CSV reader.
    expected = df.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in df.columns])
    fits = lambda r: all(len(r[c] or "") <= n for c, n in TEXT_LIMITS[name].items())
    assert rows_of(loaded.drop("source_order")) == [r for r in rows_of(expected) if fits(dict(zip(df.columns, r)))]
    assert rejected.count() == len([r for r in expected.collect() if not fits(r)])


# Customers made up for the test: quotes, commas, line breaks and spaces.
CITIES = ["Rome", "a\nb", 'say "x",\n\n"', '"', '\n', "  x ", "NULL", "\\N", "back\\slash", "é, \r\nü", '""\n""', "end\r", "x" * 101, "a\nb" * 40, " ", "\u2028"]


@pytest.mark.parametrize("block", [64, 100_000])
def test_quoted_line_breaks_survive_any_split(spark, scratch, block):
    """Two folders with files of one name, read in blocks of a few lines."""
    out = tempfile.mkdtemp(dir=scratch)
    rows = [(f"C{i}", None, city) for i, city in enumerate(CITIES * 3)]
    for folder, part in (("b", rows[20:]), ("a", rows[:20])):
        os.makedirs(os.path.join(out, folder))
        with open(os.path.join(out, folder, "customers.csv"), "w", encoding="utf-8", newline="") as f:
            writer = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL)
            writer.writerows([("Customer_ID", "customer_signup_date", "customer_city"), *part])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
        loaded, rejected = csv_io.load_csv(spark, f"{out}/*", "customers", missing=("",))
        found, bad = loaded.orderBy("source_order").collect(), rejected.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [tuple(r)[:3] for r in found] == [r for r in rows if len(r[2]) <= 100]
    assert [r.reason for r in bad] == ["too_long"] * len([r for r in rows if len(r[2]) > 100])


def test_a_quote_that_stays_open_takes_no_other_rows(spark, scratch, monkeypatch):
    """Made-up rates; the second line lacks its closing quote."""
    monkeypatch.setattr(csv_io, "MOST_LINES", 5)
    out = tempfile.mkdtemp(dir=scratch)
    lines = ["vehicle_type,base_fare,per_km_rate", '"Mini,1,2', *[f"V{i},{i},1.5" for i in range(20)], '"Last,3,4', "End,1,1"]
    with open(os.path.join(out, "v.csv"), "w") as f:
        f.write("\n".join(lines))
    loaded, _ = csv_io.load_csv(spark, out, "vehicles")
    assert {f"V{i}" for i in range(20)} | {"End"} <= {r.vehicle_type for r in loaded.collect()}


def test_files_need_the_columns_of_the_table(spark, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    spark.range(1).write.option("header", True).csv(f"{out}/x")
    with pytest.raises(ValueError):
        csv_io.load_csv(spark, f"{out}/x", "vehicles")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cleaned_tables_load_from_their_export(spark, data_root, scratch, name):
    raw = read_tables(spark, os.path.join(data_root, name))
    # Places made up for the test.
    places = F.when(F.col("source_order") % 7 == 0, F.lit('Gate "2",\n North ')).when(F.col("source_order") % 7 == 1, F.lit("NULL"))
    raw["rides"] = raw["rides"].withColumn("pickup_location", F.coalesce(places, "pickup_location"))
    result = export_load.run(spark, raw, tempfile.mkdtemp(dir=scratch))
    report = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in result.report.collect()}
    for table, df in notebook.clean_tables(raw).items():
        limits = TEXT_LIMITS[table]
        expected = [r.asDict() for r in df.select(*TABLE_SCHEMAS[table].names).collect()]
        fits = [r for r in expected if all(len(r[c] or "") <= n for c, n in limits.items())]
        for r in fits:
            for c in limits:
                r[c] = r[c] or None
            if table == "rides" and r["ride_distance_km"] is not None:
                r["ride_distance_km"] = r["ride_distance_km"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        key = lambda r: str(sorted(r.items()))
        assert sorted([r.asDict() for r in result.tables[table].collect()], key=key) == sorted(fits, key=key)
        assert result.tables[table].schema == TABLE_SCHEMAS[table]
        assert report[table] == (len(fits), len(expected) - len(fits)) and result.rejected[table].count() == len(expected) - len(fits)


def test_catalog_tables_change_in_one_step(spark, data_root, scratch, monkeypatch):
    raw = read_tables(spark, os.path.join(data_root, "sf0.001"))
    root, rides = tempfile.mkdtemp(dir=scratch), "rides_db.rides"

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("dedup_latest", "run_id"):  # stopped after the copy of the raw rides, and before the first write
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(catalog, step, stop)
            catalog.publish(spark, raw, "rides_db", root)
    assert rows_of(spark.table("rides_db.ridec")) == rows_of(raw["rides"])
    deduped = rows_of(dedup_latest(raw["rides"]))
    for _ in range(2):
        names = catalog.publish(spark, raw, "rides_db", root)
        assert rows_of(spark.table(rides)) == deduped
        assert rows_of(spark.table("rides_db.ridec")) == rows_of(raw["rides"])
    assert sorted(names) == sorted(f"rides_db.{t.name}" for t in spark.catalog.listTables("rides_db"))

    # A new version may read the one it replaces; a version with other columns is refused.
    half = catalog.put_table(spark, rides, spark.table(rides).where("source_order % 2 = 0"), root)
    assert 0 < half.count() < len(deduped)
    with pytest.raises(ValueError):
        catalog.put_table(spark, rides, raw["drivers"], root)
    assert catalog.scan_table(spark, rides, limit=5).count() == 5


def test_inferred_load_of_raw_tables(spark, data_root, scratch):
    raw = read_tables(spark, os.path.join(data_root, "odd"))
    # Cities made up for the test.
    odd = F.element_at(F.array(*map(F.lit, ["NA", " NA", "a\n,b", "-nan", "1.5"])), (F.hash("customer_id") % 2 + 3).cast("int"))
    raw["customers"] = raw["customers"].withColumn("customer_city", odd)
    root = tempfile.mkdtemp(dir=scratch)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in export_load.run_inferred(spark, raw, root).collect()}
    for name, df in raw.items():
        rows = df.drop("source_order").collect()
        for column, kind in df.drop("source_order").dtypes:
            values = [str(r[column]) for r in rows if r[column] is not None and str(r[column]) not in feed.NA_TOKENS]
            expected = "text"
            if kind in ("timestamp_ntz", "date"):
                expected = "timestamp"
            elif values and all(re.fullmatch("-?[0-9]+", v) for v in values):
                expected = "integer"
            elif values and all(re.fullmatch(r"-?[0-9]+(\.[0-9]*)?", v) for v in values):
                expected = "decimal"
            assert found.pop((name, column)) == (expected, len(rows), len(rows) - len(values))
    assert not found
    assert rows_of(spark.read.parquet(f"{root}/loaded/drivers").select("driver_id")) == rows_of(raw["drivers"].select("driver_id"))


def test_inferred_load_stops_at_a_wrong_time(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("id,seen\n1,2024-01-01\n2,31/01/2024\n")
    rows, _ = csv_io.load_csv_typed_by_content(spark, folder, ("seen",))
    with pytest.raises(PySparkException):
        rows.collect()


def test_batch_feed_load_is_rerunnable(spark, data_root, scratch, monkeypatch):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "ride_feed.parquet"))
    out = tempfile.mkdtemp(dir=scratch)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    feed_load.load(lines.filter(F.col("file_name").isin(names[: len(names) // 2])), out)

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("accepted", "rejected"):  # stopped before each of the writes
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(feed, step, stop)
            feed_load.load(lines, out)
    for _ in range(2):
        feed_load.load(lines, out)
    landed = feed_load.accepted(spark, out).drop(feed_load.ARRIVAL)
    assert rows_of(landed) == rows_of(feed.load_feed(lines))
    assert rows_of(feed_load.rejected(spark, out).drop(feed_load.ARRIVAL)) == rows_of(feed.quarantine_feed(lines))
    assert feed_load.load(lines, out) is None, "nothing new, nothing written"

    # A file that changes takes the place of its earlier version, also back and forth.
    changed = lines.where(~((F.col("file_name") == names[0]) & (F.col("line_no") % 2 == 0)))
    for version in (changed, lines, changed):
        feed_load.load(version, out)
        assert rows_of(feed_load.accepted(spark, out).drop(feed_load.ARRIVAL)) == rows_of(feed.load_feed(version))


def test_inferred_csv_load_keeps_line_order(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # Export lines made up for the test, with NA tokens, a quoted comma and a
    # numeric column that must stay text because one value is not a number.
    lines = [
        "Booking_ID,Fare,Paid,When,Note",
        'B1,10.50,NA,2024-01-01 10:00:00,"a, b"',
        "B2,7,n/a,2024-01-02 11:00:00,x",
        "B3,,12,2024-01-03 12:00:00,NULL",
        "B4,3.25,abc,,y",
    ]
    with open(os.path.join(folder, "export.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    df = csv_io.load_csv_inferred(spark, folder)
    types = dict(df.dtypes)
    assert types["Fare"] == "double" and types["Paid"] == "string" and types["When"] == "timestamp_ntz"
    rows = df.orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5]
    assert [r.Paid for r in rows] == [None, None, "12", "abc"]
    assert rows[0].Note == "a, b" and rows[2].Note is None and rows[2].Fare is None


def test_parse_timestamps_is_strict(spark):
    import pytest
    from pyspark.errors import PySparkException

    from faresight.operators.cleaning import parse_timestamps

    good = spark.createDataFrame([("2024-01-01 10:00:00",)], "t string")
    assert parse_timestamps(good, ["t"]).first().t.hour == 10
    bad = spark.createDataFrame([("31/01/2024",)], "t string")
    with pytest.raises(PySparkException):
        parse_timestamps(bad, ["t"]).collect()


def test_csv_lines_stay_in_place_while_rows_are_put_together(spark, scratch):
    """A few rows with line breaks must not send all lines through a shuffle."""
    folder = tempfile.mkdtemp(dir=scratch)
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write('id,note\n1,"a\nb"\n2,c\n')
    lines = csv_io.with_source_order(csv_io.read_records(spark, folder))
    assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
    assert [(r.line_no, r.line) for r in lines.orderBy("source_order").collect()] == [(1, "id,note"), (2, '1,"a\nb"'), (4, "2,c")]
