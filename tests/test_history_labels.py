"""Booking versions, label spellings and warehouse refreshes against plain
Python, on the stored tables and on rows made up for the tests."""

import os
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from faresight.operators import history, labels
from faresight.plans import jobs, refresh, warehouse
from faresight.schemas import RIDES_COLUMNS
from faresight.sources import feed
from faresight.sources.tables import read_table, read_tables

from helpers import rows_of


def versions(rides, feed_rows):
    """Rows of (booking_id, version, source_file, other columns)."""
    found = defaultdict(list)
    for r in sorted(rides, key=lambda r: r.source_order):
        found[r.booking_id].append((None, *[r[c] for c in RIDES_COLUMNS[1:]]))
    date = lambda r: re.search(r"\d{4}-\d{2}-\d{2}", r.file_name)[0]
    for r in sorted(feed_rows, key=lambda r: (date(r), r.file_name, r.line_no)):
        found[r.booking_id].append((r.file_name, *[r[c] for c in RIDES_COLUMNS[1:]]))
    out = []
    for booking, rows in found.items():
        kept = [row for i, row in enumerate(rows) if i == 0 or row[1:] != rows[i - 1][1:]]
        out += [(booking, i, *row) for i, row in enumerate(kept, 1) if booking is not None]
    return sorted(map(repr, out))


@pytest.mark.parametrize("stretch", [3, 1_000_000])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_booking_history(spark, data_root, monkeypatch, name, stretch):
    monkeypatch.setattr(history, "STRETCH", stretch)
    tables = os.path.join(data_root, name)
    rides = read_table(spark, tables, "rides")
    # One booking holds a third of all rows; its status comes and goes.
    rides = rides.withColumn("booking_id", F.when(F.col("source_order") % 3 == 0, "RB1").otherwise(F.col("booking_id")))
    turned = F.when(F.col("source_order") % 9 < 6, F.lit("Completed"))
    same = [F.lit(None).cast(t).alias(c) for c, t in rides.dtypes if c not in ("booking_id", "booking_status", "source_order")]
    hot = rides.where("booking_id = 'RB1'").select("booking_id", turned.alias("booking_status"), "source_order", *same)
    rides = rides.where("booking_id is null or booking_id != 'RB1'").unionByName(hot)
    later = feed.load_feed(read_table(spark, tables, "ride_feed"))
    found = history.booking_history(rides, later)
    assert sorted(repr(tuple(r)) for r in found.collect()) == versions(rides.collect(), later.collect())


def spellings(columns, fixed=()):
    """{text: spelling} for the texts of several columns counted together."""
    prepared = lambda t: unicodedata.normalize("NFC", t.strip())
    counts = Counter(prepared(t) for texts in columns for t in texts if t is not None)
    own = {prepared(t).upper(): t for t in sorted(fixed, reverse=True)}
    groups = defaultdict(list)
    for text, n in counts.items():
        groups[text.upper()].append((-n, text))
    return lambda t: None if t is None else own.get(prepared(t).upper(), min(groups[prepared(t).upper()])[1])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_labels_get_one_spelling(spark, data_root, name):
    tables = os.path.join(data_root, name)
    # Places made up for the test.
    odd = F.element_at(F.array(*map(F.lit, ["Straße", " STRASSE", "Café", "café ", "CAFÉ", " \t", "", "ı", "I"])), (F.col("source_order") % 9 + 1).cast("int"))
    rides = read_table(spark, tables, "rides").withColumn("drop_location", F.when(F.col("source_order") % 5 == 0, odd).otherwise(F.col("drop_location")))
    fixed = spark.createDataFrame([("vehicle_type", "Mini"), ("vehicle_type", "sEdan"), ("booking_status", "Completed")], "kind string, spelling string")
    found = labels.conform(rides, labels.RIDES_LABELS, fixed)
    rows = rides.collect()
    column = lambda c: [r[c] for r in rows]
    place = spellings([column("pickup_location"), column("drop_location")])
    rule = {
        "vehicle_type": spellings([column("vehicle_type")], ["Mini", "sEdan"]),
        "pickup_location": place,
        "drop_location": place,
        "payment_method": spellings([column("payment_method")]),
        "booking_status": spellings([column("booking_status")], ["Completed"]),
    }
    expected = [tuple(rule.get(c, lambda x: x)(r[c]) for c in rides.columns) for r in rows]
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)) for r in found.collect())
    assert rows_of(labels.conform(found, labels.RIDES_LABELS, fixed)) == rows_of(found)


def test_conformed_rides_spell_types_as_the_rate_card(spark, data_root):
    tables = os.path.join(data_root, "odd")
    known = {r.vehicle_type for r in read_table(spark, tables, "vehicles").collect()}
    found = jobs.conformed_rides(spark, tables).select("vehicle_type", "booking_status").distinct().collect()
    folded = {k.upper() for k in known}
    assert all(r.vehicle_type in known for r in found if r.vehicle_type and r.vehicle_type.upper() in folded)
    assert len({r.booking_status for r in found}) == len({(r.booking_status or "?").upper() for r in found})


def _sound_tables(spark, tables):
    """Raw tables whose keys all hold: unknown references and ids are removed."""
    raw = read_tables(spark, tables)
    raw["rides"] = raw["rides"].where("booking_id is not null")
    raw["ride_status"] = raw["ride_status"].where("booking_id is not null")
    for table, key in (("customers", "customer_id"), ("drivers", "driver_id"), ("vehicles", "vehicle_type")):
        raw["rides"] = raw["rides"].join(raw[table].select(key), key, "left_semi")
    return raw


def test_refresh_publishes_all_tables_together(spark, data_root, scratch, monkeypatch):
    raw = _sound_tables(spark, os.path.join(data_root, "sf0.001"))
    rides, others = raw.pop("rides"), raw
    root = tempfile.mkdtemp(dir=scratch)
    assert refresh.published_tables(spark, root) is None
    first = refresh.refresh(spark, root, rides, others)
    assert {n: rows_of(t) for n, t in refresh.published_tables(spark, root).items()} == {n: rows_of(t) for n, t in first.items()}

    folders = os.listdir(root)
    refresh.refresh(spark, root, rides, others)
    assert os.listdir(root) == folders, "a second run writes nothing"

    def stop(*_):
        raise RuntimeError("stopped")

    fewer = rides.where("source_order % 2 = 0")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse, "key_checks", stop)
        refresh.refresh(spark, root, fewer, others)
    assert rows_of(refresh.published_tables(spark, root)["rides"]) == rows_of(first["rides"])
    second = refresh.refresh(spark, root, fewer, others)
    assert rows_of(refresh.published_tables(spark, root)["rides"]) == rows_of(second["rides"]) != rows_of(first["rides"])

    # Broken keys: the tables in effect stay.
    refresh.refresh(spark, root, rides, dict(others, drivers=others["drivers"].limit(1)))
    assert rows_of(refresh.published_tables(spark, root)["rides"]) == rows_of(second["rides"])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_restated_months(spark, data_root, name):
    tables = os.path.join(data_root, name)
    found = {r.mnth: tuple(r)[1:] for r in jobs.warehouse_refresh(spark, tables).collect()}
    merged = jobs.ride_feed_upsert(spark, tables).select(*RIDES_COLUMNS)
    expected = defaultdict(lambda: [0, 0, None, None])
    for i, df in enumerate((read_table(spark, tables, "rides"), merged)):
        for r in warehouse.clean_rides(df).collect():
            month = expected[r.booking_timestamp and r.booking_timestamp.strftime("%Y-%m")]
            month[i] += 1
            if r.final_paid_amount is not None:
                month[i + 2] = (month[i + 2] or 0) + r.final_paid_amount
    assert found == {k: tuple(v) for k, v in expected.items()}
    assert sum(v[1] for v in found.values()) == merged.count()
