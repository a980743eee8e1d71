"""Deduplication, fills, imputations and payment rules.

Each function takes a table and returns it with one rule applied, so the
pipelines read as a chain of ``DataFrame.transform`` calls. Statuses are
matched exactly; rows with other or NULL statuses pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from faresight.functions.expressions import (
    CANCELLED,
    COMPLETED,
    HALF,
    INCOMPLETE,
    NOT_APPLICABLE,
    UNKNOWN,
    blank_to,
    mean_half_up,
    status_is,
)
from faresight.schemas import SOURCE_ORDER


def _keep_first(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key value (NULL keys form one group), the first by ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated keys are thinned out map-side."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def _tie_breakers(df: DataFrame, exclude: list[str]) -> list[Column]:
    if SOURCE_ORDER in df.columns:
        return [F.col(SOURCE_ORDER).asc()]
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude]


def dedup_latest(df: DataFrame, key: str = "booking_id", ts: str = "booking_timestamp") -> DataFrame:
    """Keep the newest row per key: latest timestamp, NULL timestamps losing,
    ties to the lowest export position."""
    return _keep_first(df, key, [F.col(ts).desc_nulls_last()] + _tie_breakers(df, [key, ts]))


def dedup_first(df: DataFrame, key: str = "booking_id") -> DataFrame:
    """Keep the first row per key in export order."""
    return _keep_first(df, key, _tie_breakers(df, [key]))


def with_collation(df: DataFrame, columns: list[str], collation: str = "UNICODE_CI_AI") -> DataFrame:
    """The given text columns under ``collation``; every later comparison,
    status test and grouping on them follows it. ``UNICODE_CI_AI`` ignores
    case and accents, so ``completed`` is a Completed ride and ``Bruckenau``
    the same city as ``Brückenau``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.collate(F.col(c), collation) for c in present})


def drop_source_order(df: DataFrame) -> DataFrame:
    """The table without its export-position column."""
    return df.drop(SOURCE_ORDER)


def fill_unknown(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL or empty text in ``columns`` becomes ``Unknown``."""
    return df.withColumns({c: blank_to(c, UNKNOWN) for c in columns})


def fill_not_applicable(ride_status: DataFrame) -> DataFrame:
    """A NULL cancellation or stop reason becomes ``Not Applicable``."""
    return ride_status.withColumns(
        {
            c: F.coalesce(F.col(c), F.lit(NOT_APPLICABLE))
            for c in ("cancellation_reason", "incomplete_reason")
        }
    )


def _fill_distance(rides: DataFrame, fill_value: DataFrame, out_type: DecimalType) -> DataFrame:
    """Fill NULL distances from a one-row aggregate, used as a scalar subquery:
    it is computed once, and reports that never read the distance drop it
    together with the column."""
    fill = fill_value.scalar().cast(out_type)
    return rides.withColumn("ride_distance_km", F.coalesce(F.col("ride_distance_km").cast(out_type), fill))


def impute_distance_mean(rides: DataFrame) -> DataFrame:
    """NULL distance becomes the mean distance, rounded half up to 2 places."""
    mean = rides.agg(
        mean_half_up(
            F.sum("ride_distance_km"), F.count("ride_distance_km"), 2, DecimalType(8, 2), DecimalType(20, 2)
        ).alias("_fill")
    )
    return _fill_distance(rides, mean, DecimalType(8, 2))


def impute_distance_median(rides: DataFrame) -> DataFrame:
    """NULL distance becomes the exact median distance (the mean of the two
    middle values for an even count), kept at 3 places.

    The median is taken over per-distance counts, so the final aggregate holds
    one entry per distinct distance, not per ride: a two-decimal distance has
    at most about a million plausible values. ``exact_quantiles`` serves
    columns without such a bound."""
    counts = rides.filter(F.col("ride_distance_km").isNotNull()).groupBy("ride_distance_km").count()
    median = counts.agg(
        F.expr("percentile(ride_distance_km, 0.5, count)").cast(DecimalType(9, 3)).alias("_fill")
    )
    return _fill_distance(rides, median, DecimalType(9, 3))


def impute_duration_by_status(rides: DataFrame) -> DataFrame:
    """NULL actual minutes: the estimate if Completed, 0 if Cancelled or Incomplete."""
    fill = (
        F.when(status_is(COMPLETED), F.col("estimated_ride_min"))
        .when(status_is(CANCELLED) | status_is(INCOMPLETE), F.lit(0))
    )
    return rides.withColumn("actual_ride_min", F.coalesce(F.col("actual_ride_min"), fill))


def impute_duration_from_estimate(rides: DataFrame) -> DataFrame:
    """NULL actual minutes become the estimate, whatever the status."""
    return rides.withColumn(
        "actual_ride_min", F.coalesce(F.col("actual_ride_min"), F.col("estimated_ride_min"))
    )


_PAID = DecimalType(10, 3)


def zero_cancelled_payment(rides: DataFrame) -> DataFrame:
    """Cancelled rides pay 0, even when an amount was recorded."""
    paid = F.when(status_is(CANCELLED), F.lit(0).cast(_PAID)).otherwise(F.col("final_paid_amount"))
    return rides.withColumn("final_paid_amount", paid.cast(_PAID))


def impute_incomplete_payment(rides: DataFrame, scale: int | None = 2) -> DataFrame:
    """Incomplete rides with no amount pay half the fare; ``scale`` rounds it
    half up (``None`` keeps the exact half)."""
    half = F.col("estimated_fare") * F.lit(HALF)
    if scale is not None:
        half = F.round(half, scale)
    paid = (
        F.when(status_is(INCOMPLETE) & F.col("final_paid_amount").isNull(), half.cast(_PAID))
        .otherwise(F.col("final_paid_amount"))
    )
    return rides.withColumn("final_paid_amount", paid.cast(_PAID))


def impute_completed_payment(rides: DataFrame) -> DataFrame:
    """Completed rides with no amount pay the full fare."""
    paid = (
        F.when(status_is(COMPLETED) & F.col("final_paid_amount").isNull(), F.col("estimated_fare").cast(_PAID))
        .otherwise(F.col("final_paid_amount"))
    )
    return rides.withColumn("final_paid_amount", paid.cast(_PAID))


def repair_incomplete_overpayment(rides: DataFrame) -> DataFrame:
    """Incomplete rides that paid at least the fare are reset to half the fare."""
    over = status_is(INCOMPLETE) & (F.col("final_paid_amount") >= F.col("estimated_fare"))
    paid = F.when(over, (F.col("estimated_fare") * F.lit(HALF)).cast(_PAID)).otherwise(
        F.col("final_paid_amount")
    )
    return rides.withColumn("final_paid_amount", paid.cast(_PAID))


def resolve_double_cancellation(ride_status: DataFrame) -> DataFrame:
    """When both parties are marked as cancelling, the driver flag is cleared."""
    both = (F.col("cancelled_by_customer") == 1) & (F.col("cancelled_by_driver") == 1)
    flag = F.when(F.coalesce(both, F.lit(False)), F.lit(0)).otherwise(F.col("cancelled_by_driver"))
    return ride_status.withColumn("cancelled_by_driver", flag.cast("int"))


def parse_timestamps(df: DataFrame, columns: list[str], fmt: str | None = None) -> DataFrame:
    """Text columns to timestamps without a time zone (ISO text by default, or
    ``fmt``); text that does not parse raises an error, as a strict load should."""
    def parse(c: str) -> Column:
        return F.to_timestamp_ntz(F.col(c), F.lit(fmt)) if fmt else F.col(c).cast("timestamp_ntz")

    return df.withColumns({c: parse(c) for c in columns})


def truncate_signup_date(customers: DataFrame) -> DataFrame:
    """Signup time becomes midnight of the same calendar date."""
    return customers.withColumn(
        "customer_signup_date", F.to_date(F.col("customer_signup_date")).cast("timestamp_ntz")
    )


def clean_ride_status(ride_status: DataFrame) -> DataFrame:
    """Status cleaning shared by both profiles: first row per booking in export
    order, reasons filled, double cancellations resolved."""
    return ride_status.transform(dedup_first).transform(clean_kept_status)


def clean_kept_status(ride_status: DataFrame) -> DataFrame:
    """The rules of ``clean_ride_status`` for rows that are deduplicated already."""
    return (
        ride_status.transform(fill_not_applicable)
        .transform(resolve_double_cancellation)
        .transform(drop_source_order)
    )


def warehouse_clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with a missing home city labelled ``Unknown``."""
    return customers.transform(fill_unknown, ["customer_city"]).transform(drop_source_order)


def notebook_clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with signup reduced to its date and a missing city labelled ``Unknown``."""
    return (
        customers.transform(truncate_signup_date)
        .transform(fill_unknown, ["customer_city"])
        .transform(drop_source_order)
    )
