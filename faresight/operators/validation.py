"""Key and business-rule checks. Each returns the offending keys or rows;
an empty result is a pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.functions.expressions import CANCELLED, INCOMPLETE, status_is
from faresight.schemas import RAW_TABLES, TABLE_KEYS


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """``key_value``, ``row_count`` for key values that are NULL or repeated."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.col(key).cast("string").alias("key_value"), "row_count")
    )


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, str] = TABLE_KEYS) -> DataFrame:
    """``table_name``, ``key_value``, ``row_count`` over every table with a key."""
    names = [n for n in RAW_TABLES if n in tables and n in keys]
    return reduce(
        lambda a, b: a.unionByName(b),
        [key_violations(tables[n], keys[n]).select(F.lit(n).alias("table_name"), "key_value", "row_count") for n in names],
    )


def reference_violations(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """``key_value``, ``row_count``: non-NULL references of ``child`` that the
    parent does not hold. The child is counted per key first, so the anti join
    sees one row per distinct reference and a heavily used key is no hotspot."""
    pk = parent_key or key
    used = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    known = parent.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull())
    return used.join(known, key, "left_anti").select(F.col(key).alias("key_value"), "row_count")


def _references(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """(``name``, ``key_value``) for every value of ``columns``, NULLs kept, in
    one pass over ``df``."""
    refs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias("key_value")) for c in columns])
    return df.select(F.explode(refs).alias("_r")).select(f"_r.{name}", "_r.key_value")


def _tagged_keys(parents: list[tuple[str, DataFrame, str]], name: str) -> DataFrame:
    return reduce(
        lambda a, b: a.unionByName(b),
        [p.select(F.lit(tag).alias(name), F.col(key).cast("string").alias("key_value")) for tag, p, key in parents],
    )


def foreign_key_violations(
    rides: DataFrame, customers: DataFrame, drivers: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """``child_column``, ``key_value``, ``row_count`` for the customer, driver and
    vehicle references of rides.

    Rides are read once: their three references are unpivoted and counted per
    (column, value), then one anti join against all parent keys, tagged by the
    column they serve, finds the dangling ones."""
    columns = ["customer_id", "driver_id", "vehicle_type"]
    used = (
        _references(rides, columns, "child_column")
        .filter(F.col("key_value").isNotNull())
        .groupBy("child_column", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    known = _tagged_keys(
        [("customer_id", customers, "customer_id"), ("driver_id", drivers, "driver_id"),
         ("vehicle_type", vehicles, "vehicle_type")],
        "child_column",
    ).filter(F.col("key_value").isNotNull())
    return used.join(known, ["child_column", "key_value"], "left_anti")


def missing_keys(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """``key_value``: distinct keys of ``left`` absent from ``right``. NULL is
    reported unless ``right`` also holds a NULL (set difference semantics)."""
    rk = right_key or key
    l = left.select(F.col(key).alias("key_value")).distinct()
    r = right.select(F.col(rk).alias("_k")).distinct()
    return l.join(r, l["key_value"].eqNullSafe(r["_k"]), "left_anti")


def missing_ride_keys(
    rides: DataFrame, ride_status: DataFrame, customers: DataFrame, drivers: DataFrame
) -> DataFrame:
    """``check_name``, ``key_value``: bookings without a status row, and customer
    and driver ids that their tables lack."""
    checks = [
        ("status", "booking_id", ride_status),
        ("customer", "customer_id", customers),
        ("driver", "driver_id", drivers),
    ]
    tags = F.create_map(*[x for name, key, _ in checks for x in (F.lit(key), F.lit(name))])
    used = (
        _references(rides, [key for _, key, _ in checks], "_column")
        .select(tags[F.col("_column")].alias("check_name"), "key_value")
        .distinct()
    )
    known = _tagged_keys([(name, other, key) for name, key, other in checks], "check_name").distinct()
    cond = (used["check_name"] == known["check_name"]) & used["key_value"].eqNullSafe(known["key_value"])
    return used.join(known, cond, "left_anti")


def cancelled_payment_errors(rides: DataFrame) -> DataFrame:
    """Cancelled rides whose amount is missing or not zero."""
    paid = F.col("final_paid_amount")
    return rides.filter(status_is(CANCELLED) & ~F.coalesce(paid == 0, F.lit(False))).select(
        "source_order", "booking_id", "final_paid_amount"
    )


def incomplete_payment_errors(rides: DataFrame) -> DataFrame:
    """Incomplete rides that paid at least the quoted fare."""
    return rides.filter(
        status_is(INCOMPLETE) & F.coalesce(F.col("final_paid_amount") >= F.col("estimated_fare"), F.lit(False))
    ).select("source_order", "booking_id", "estimated_fare", "final_paid_amount")


def double_cancellation_errors(ride_status: DataFrame) -> DataFrame:
    """Status rows where both the customer and the driver cancelled."""
    both = (F.col("cancelled_by_customer") == 1) & (F.col("cancelled_by_driver") == 1)
    return ride_status.filter(F.coalesce(both, F.lit(False))).select(
        "source_order", "booking_id", "cancellation_reason"
    )


def signup_after_first_ride(rides: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id``, ``customer_signup_date``, ``first_booking``,
    ``bookings``: customers whose recorded signup is later than their first
    booking. Repeated rows of a booking count once. Rides are reduced to one row per customer before the join, so a
    customer holding many rides is one row there."""
    per_customer = (
        rides.filter(F.col("customer_id").isNotNull() & F.col("booking_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("booking_timestamp").alias("first_booking"), F.countDistinct("booking_id").cast("bigint").alias("bookings"))
    )
    signups = customers.select("customer_id", "customer_signup_date")
    return (
        per_customer.join(signups, "customer_id")
        .filter(F.col("first_booking") < F.col("customer_signup_date"))
        .select("customer_id", "customer_signup_date", "first_booking", "bookings")
    )


def _spelling_key(c: F.Column) -> F.Column:
    """Text compared without case and with runs of white space collapsed."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def text_variants(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """``table_name``, ``column_name``, ``spelling_key``, ``raw_value``,
    ``row_count``: every stored spelling of a label that has more than one
    spelling once case and white space are ignored. Counting is per distinct
    raw value first, so only distinct spellings reach the grouping by key."""
    frames = []
    for name, cols in columns.items():
        df = tables[name]
        refs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols])
        frames.append(
            df.select(F.explode(refs).alias("_r"))
            .select(F.lit(name).alias("table_name"), "_r.column_name", "_r.raw_value")
            .filter(F.col("raw_value").isNotNull())
            .groupBy("table_name", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        )
    counted = reduce(lambda a, b: a.unionByName(b), frames).withColumn("spelling_key", _spelling_key(F.col("raw_value")))
    spellings = counted.groupBy("table_name", "column_name", "spelling_key").agg(F.count(F.lit(1)).alias("_spellings"))
    return (
        counted.join(spellings.filter(F.col("_spellings") > 1), ["table_name", "column_name", "spelling_key"])
        .select("table_name", "column_name", "spelling_key", "raw_value", "row_count")
    )
