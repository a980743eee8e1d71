"""Schemas, keys and column lists of the ride-booking tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The five tables of one export, in the order reports list them.
RAW_TABLES = ("rides", "ride_status", "customers", "drivers", "vehicles")

# Primary key of each table.
TABLE_KEYS = {
    "rides": "booking_id",
    "ride_status": "booking_id",
    "customers": "customer_id",
    "drivers": "driver_id",
    "vehicles": "vehicle_type",
}

# Bookkeeping column: position of a row in its export, never repeated.
SOURCE_ORDER = "source_order"

RIDES_SCHEMA = StructType(
    [
        StructField("booking_id", StringType()),
        StructField("booking_timestamp", TimestampNTZType()),
        StructField("customer_id", StringType()),
        StructField("driver_id", StringType()),
        StructField("vehicle_type", StringType()),
        StructField("pickup_location", StringType()),
        StructField("drop_location", StringType()),
        StructField("ride_distance_km", DecimalType(8, 2)),
        StructField("payment_method", StringType()),
        StructField("peak_hour_flag", IntegerType()),
        StructField("surge_multiplier", DecimalType(10, 2)),
        StructField("estimated_ride_min", IntegerType()),
        StructField("actual_ride_min", IntegerType()),
        StructField("estimated_fare", DecimalType(10, 2)),
        StructField("booking_status", StringType()),
        StructField("final_paid_amount", DecimalType(10, 3)),
    ]
)

RIDE_STATUS_SCHEMA = StructType(
    [
        StructField("booking_id", StringType()),
        StructField("cancelled_by_customer", IntegerType()),
        StructField("cancelled_by_driver", IntegerType()),
        StructField("cancellation_reason", StringType()),
        StructField("incomplete_reason", StringType()),
    ]
)

CUSTOMERS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_signup_date", TimestampNTZType()),
        StructField("customer_city", StringType()),
    ]
)

DRIVERS_SCHEMA = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("driver_joining_date", DateType()),
        StructField("driver_experience_years", IntegerType()),
        StructField("driver_base_city", StringType()),
    ]
)

VEHICLES_SCHEMA = StructType(
    [
        StructField("vehicle_type", StringType()),
        StructField("base_fare", DecimalType(10, 2)),
        StructField("per_km_rate", DecimalType(10, 2)),
    ]
)

TABLE_SCHEMAS = {
    "rides": RIDES_SCHEMA,
    "ride_status": RIDE_STATUS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "drivers": DRIVERS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
}

RIDES_COLUMNS = [f.name for f in RIDES_SCHEMA.fields]
RIDE_STATUS_COLUMNS = [f.name for f in RIDE_STATUS_SCHEMA.fields]
STATUS_DETAIL_COLUMNS = RIDE_STATUS_COLUMNS[1:]

# Text limits of the columns (characters).
RIDES_TEXT_LIMITS = {
    "booking_id": 20,
    "customer_id": 20,
    "driver_id": 20,
    "vehicle_type": 50,
    "pickup_location": 100,
    "drop_location": 100,
    "payment_method": 50,
    "booking_status": 20,
}
TEXT_LIMITS = {
    "rides": RIDES_TEXT_LIMITS,
    "ride_status": {"booking_id": 20, "cancellation_reason": 255, "incomplete_reason": 255},
    "customers": {"customer_id": 20, "customer_city": 100},
    "drivers": {"driver_id": 20, "driver_base_city": 100},
    "vehicles": {"vehicle_type": 50},
}

# Numeric columns of raw rides that a numeric profile covers.
RIDES_NUMERIC_COLUMNS = [
    "ride_distance_km",
    "peak_hour_flag",
    "surge_multiplier",
    "estimated_ride_min",
    "actual_ride_min",
    "estimated_fare",
    "final_paid_amount",
]

# Features the warehouse cleaning appends to rides, in order.
WAREHOUSE_FEATURES = [
    "ride_date",
    "ride_month",
    "ride_day",
    "ride_hour",
    "delay_min",
    "ride_length_category",
    "operational_loss",
    "cancellation_loss",
]

# Features the notebook cleaning appends to rides, in order.
NOTEBOOK_FEATURES = [
    "ride_date",
    "ride_month",
    "ride_day",
    "ride_hour",
    "operational_loss",
    "cancellation_loss",
    "ride_length_category",
]

SOURCE_ORDER_TYPE = LongType()


def data_columns(columns: list[str]) -> list[str]:
    """Columns that carry data, i.e. all but the export bookkeeping column."""
    return [c for c in columns if c != SOURCE_ORDER]


# Text columns holding labels (as opposed to ids and free-text reasons), per
# table; these are the columns a collation applies to.
LABEL_COLUMNS = {
    "rides": ["vehicle_type", "pickup_location", "drop_location", "payment_method", "booking_status"],
    "customers": ["customer_city"],
    "drivers": ["driver_base_city"],
}
