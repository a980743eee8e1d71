"""Reference SQL for the jobs, written for DuckDB over views named after the
tables (``rides``, ``ride_status``, ``customers``, ``drivers``, ``vehicles``).

Each constant states in plain SQL what the job of the same name returns, and
the tests compare the Spark job with it. Rounded figures use integer
arithmetic, ``sign(n) * ((2 * |n| * 10^s + d) // (2 * d))``, so the SQL
rounds the exact quotient half away from zero and cannot share a floating
point rounding mistake with the job.
"""

from __future__ import annotations


def _half_up(num: str, den: str, scale: int, out: str) -> str:
    """Exact ``num / den`` rounded half up to ``scale`` places, where ``num``
    and ``den`` are integer expressions; NULL when ``den`` is 0 or NULL."""
    m = 10**scale
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) * {m} + {d}) // (2 * {d})))"
    unit = f"CAST({1 / m if scale else 1:.{scale}f} AS DECIMAL({scale + 1}, {scale}))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({q} AS DECIMAL(30, 0)) * {unit} AS {out}) END)"


def _units(x: str, scale: int) -> str:
    """A decimal of the given scale as an exact integer count of its units."""
    return f"CAST(({x}) * {10 ** scale} AS HUGEINT)"


_BLANK_TO_UNKNOWN = "CASE WHEN {c} IS NULL OR {c} = '' THEN 'Unknown' ELSE {c} END AS {c}"

WAREHOUSE_CLEAN_RIDES = f"""
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY booking_id ORDER BY booking_timestamp DESC NULLS LAST, source_order) AS rn
    FROM rides) WHERE rn = 1
), km AS (
  SELECT {_half_up(_units('sum(ride_distance_km)', 2), 'count(ride_distance_km) * 100', 2, 'DECIMAL(8, 2)')} AS fill
  FROM kept
), filled AS (
  SELECT booking_id, booking_timestamp, customer_id, driver_id, vehicle_type,
    {_BLANK_TO_UNKNOWN.format(c='pickup_location')},
    {_BLANK_TO_UNKNOWN.format(c='drop_location')},
    CAST(coalesce(ride_distance_km, (SELECT fill FROM km)) AS DECIMAL(8, 2)) AS ride_distance_km,
    {_BLANK_TO_UNKNOWN.format(c='payment_method')},
    peak_hour_flag, surge_multiplier, estimated_ride_min,
    CAST(coalesce(actual_ride_min, CASE WHEN booking_status = 'Completed' THEN estimated_ride_min
      WHEN booking_status IN ('Cancelled', 'Incomplete') THEN 0 END) AS INTEGER) AS actual_ride_min,
    estimated_fare, booking_status,
    CAST(CASE WHEN booking_status = 'Cancelled' THEN 0
      WHEN booking_status = 'Incomplete' AND final_paid_amount IS NULL
        THEN {_half_up('CAST(estimated_fare * 100 AS HUGEINT)', '200', 2, 'DECIMAL(12, 2)')}
      WHEN booking_status = 'Completed' AND final_paid_amount IS NULL THEN estimated_fare
      ELSE final_paid_amount END AS DECIMAL(10, 3)) AS final_paid_amount
  FROM kept
)
SELECT *,
  CAST(booking_timestamp AS DATE) AS ride_date,
  CAST(month(booking_timestamp) AS INTEGER) AS ride_month,
  dayname(booking_timestamp) AS ride_day,
  CAST(hour(booking_timestamp) AS INTEGER) AS ride_hour,
  CAST(CASE WHEN booking_status = 'Completed' THEN actual_ride_min - estimated_ride_min END AS INTEGER) AS delay_min,
  CASE WHEN ride_distance_km < 5 THEN 'Short' WHEN ride_distance_km BETWEEN 5 AND 15 THEN 'Medium'
    ELSE 'Long' END AS ride_length_category,
  CASE WHEN booking_status = 'Completed' THEN
    CASE WHEN estimated_fare - final_paid_amount < 0 THEN CAST(0 AS DECIMAL(10, 2)) ELSE
      {_half_up(_units('estimated_fare - final_paid_amount', 3), '1000', 2, 'DECIMAL(10, 2)')} END
    ELSE CAST(0 AS DECIMAL(10, 2)) END AS operational_loss,
  CAST(CASE WHEN booking_status = 'Cancelled' THEN estimated_fare ELSE 0 END AS DECIMAL(10, 2)) AS cancellation_loss
FROM filled
"""

CLEAN_RIDE_STATUS = """
SELECT booking_id, cancelled_by_customer,
  CAST(CASE WHEN cancelled_by_customer = 1 AND cancelled_by_driver = 1 THEN 0 ELSE cancelled_by_driver END AS INTEGER)
    AS cancelled_by_driver,
  coalesce(cancellation_reason, 'Not Applicable') AS cancellation_reason,
  coalesce(incomplete_reason, 'Not Applicable') AS incomplete_reason
FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY source_order) AS rn FROM ride_status)
WHERE rn = 1
"""

WAREHOUSE_CLEAN_CUSTOMERS = f"""
SELECT customer_id, customer_signup_date, {_BLANK_TO_UNKNOWN.format(c='customer_city')} FROM customers
"""

NOTEBOOK_CLEAN_CUSTOMERS = f"""
SELECT customer_id, CAST(CAST(customer_signup_date AS DATE) AS TIMESTAMP) AS customer_signup_date,
  {_BLANK_TO_UNKNOWN.format(c='customer_city')} FROM customers
"""

NOTEBOOK_CLEAN_RIDES = f"""
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY source_order) AS rn FROM rides) WHERE rn = 1
), med AS (
  SELECT CAST(quantile_cont(CAST(ride_distance_km AS DECIMAL(18, 3)), 0.5) AS DECIMAL(9, 3)) AS fill FROM kept
), filled AS (
  SELECT booking_id, booking_timestamp, customer_id, driver_id, vehicle_type,
    {_BLANK_TO_UNKNOWN.format(c='pickup_location')},
    {_BLANK_TO_UNKNOWN.format(c='drop_location')},
    CAST(coalesce(CAST(ride_distance_km AS DECIMAL(9, 3)), (SELECT fill FROM med)) AS DECIMAL(9, 3)) AS ride_distance_km,
    {_BLANK_TO_UNKNOWN.format(c='payment_method')},
    peak_hour_flag, surge_multiplier, estimated_ride_min,
    coalesce(actual_ride_min, estimated_ride_min) AS actual_ride_min,
    estimated_fare, booking_status,
    CAST(CASE WHEN booking_status = 'Cancelled' THEN 0
      WHEN booking_status = 'Incomplete' AND final_paid_amount IS NULL THEN estimated_fare * 0.5
      WHEN booking_status = 'Completed' AND final_paid_amount IS NULL THEN estimated_fare
      ELSE final_paid_amount END AS DECIMAL(10, 3)) AS final_paid_amount
  FROM kept
), featured AS (
  SELECT *,
    CAST(booking_timestamp AS DATE) AS ride_date,
    CAST(month(booking_timestamp) AS INTEGER) AS ride_month,
    dayname(booking_timestamp) AS ride_day,
    CAST(hour(booking_timestamp) AS INTEGER) AS ride_hour,
    CAST(CASE WHEN booking_status = 'Incomplete' THEN estimated_fare - final_paid_amount ELSE 0 END
      AS DECIMAL(11, 3)) AS operational_loss,
    CAST(CASE WHEN booking_status = 'Cancelled' THEN estimated_fare ELSE 0 END AS DECIMAL(10, 2)) AS cancellation_loss,
    CASE WHEN ride_distance_km > 0 AND ride_distance_km <= 5 THEN 'Short'
      WHEN ride_distance_km > 5 AND ride_distance_km <= 15 THEN 'Medium'
      WHEN ride_distance_km > 15 AND ride_distance_km <= 100 THEN 'Long' END AS ride_length_category
  FROM filled
)
SELECT * REPLACE (
  CAST(CASE WHEN booking_status = 'Incomplete' AND final_paid_amount >= estimated_fare
    THEN estimated_fare * 0.5 ELSE final_paid_amount END AS DECIMAL(10, 3)) AS final_paid_amount)
FROM featured
"""

NOTEBOOK_JOINED_RIDES = f"""
SELECT r.*, s.cancelled_by_customer, s.cancelled_by_driver, s.cancellation_reason, s.incomplete_reason,
  CAST(r.actual_ride_min - r.estimated_ride_min AS INTEGER) AS delay_min
FROM ({NOTEBOOK_CLEAN_RIDES}) r
LEFT JOIN ({CLEAN_RIDE_STATUS}) s ON r.booking_id IS NOT DISTINCT FROM s.booking_id
"""

_R = f"({WAREHOUSE_CLEAN_RIDES})"
_J = f"({NOTEBOOK_JOINED_RIDES})"
_S = f"({CLEAN_RIDE_STATUS})"
_REV = "CAST(sum(final_paid_amount) AS DECIMAL(20, 3))"


def _pct(part: str, whole: str, scale: int, out: str) -> str:
    return _half_up(f"({part}) * 100", whole, scale, out)


TOTAL_REVENUE = f"SELECT {_REV} AS total_revenue FROM {_R}"
TOTAL_RIDES = f"SELECT CAST(count(*) AS BIGINT) AS total_rides FROM {_R}"
COMPLETION_RATE = f"""SELECT {_pct("count_if(booking_status = 'Completed')", 'count(*)', 2, 'DECIMAL(10, 2)')}
  AS completion_rate_pct FROM {_R}"""
CANCELLATION_RATE = f"""SELECT {_pct("count_if(booking_status = 'Cancelled')", 'count(*)', 2, 'DECIMAL(10, 2)')}
  AS cancellation_rate_pct FROM {_R}"""
REVENUE_LEAKAGE = f"""SELECT {_half_up(_units('sum(operational_loss + cancellation_loss)', 2) + ' * 100',
                                       _units('sum(estimated_fare)', 2), 6, 'DECIMAL(38, 6)')} AS revenue_leak_pct FROM {_R}"""
AVG_RIDE_VALUE = f"""SELECT {_half_up(_units('sum(final_paid_amount)', 3), 'count(final_paid_amount) * 1000', 2,
                                      'DECIMAL(14, 2)')} AS avg_ride_value FROM {_R}"""
AVG_RIDE_DISTANCE = f"""SELECT {_half_up(_units('sum(ride_distance_km)', 2), 'count(ride_distance_km) * 100', 2,
                                         'DECIMAL(12, 2)')} AS avg_ride_distance_km FROM {_R}"""
REPEAT_CUSTOMER_RATE = f"""SELECT {_pct('count_if(n > 1)', 'count(*)', 2, 'DECIMAL(10, 2)')} AS repeat_cust_pct
FROM (SELECT customer_id, count(*) AS n FROM {_R} GROUP BY customer_id)"""
AVG_DELAY = f"""SELECT {_half_up('sum(delay_min)', 'count(delay_min)', 4, 'DECIMAL(14, 4)')} AS avg_delay_mins
FROM {_R} WHERE booking_status = 'Completed'"""
MONTHLY_REVENUE_GROWTH = f"""
WITH m AS (SELECT strftime(booking_timestamp, '%Y-%m') AS mnth, {_REV} AS revenue FROM {_R} GROUP BY 1),
p AS (SELECT *, lag(revenue) OVER (ORDER BY mnth ASC NULLS FIRST) AS prev FROM m)
SELECT mnth, revenue,
  {_half_up(_units('(revenue - prev)', 3) + ' * 100', _units('prev', 3), 2, 'DECIMAL(38, 2)')} AS mom_grwth_pct
FROM p"""
WEEKDAY_REVENUE = f"""SELECT ride_day, CAST(count(*) AS BIGINT) AS total_rides, {_REV} AS revenue
FROM {_R} GROUP BY ride_day"""
HOURLY_RIDES = f"SELECT ride_hour, CAST(count(*) AS BIGINT) AS ride_count FROM {_R} GROUP BY ride_hour"
HOURLY_DELAY = f"""SELECT ride_hour, {_half_up('sum(delay_min)', 'count(delay_min)', 2, 'DECIMAL(14, 2)')} AS avg_delay
FROM {_R} WHERE booking_status = 'Completed' GROUP BY ride_hour"""
MONTHLY_CANCELLATION_RATE = f"""SELECT strftime(booking_timestamp, '%Y-%m') AS mnth,
  {_pct("count_if(booking_status = 'Cancelled')", 'count(*)', 2, 'DECIMAL(10, 2)')} AS cancellation_rate
FROM {_R} GROUP BY 1"""
TOP_CUSTOMERS = f"""
WITH c AS (SELECT customer_id, {_REV} AS rev FROM {_R} GROUP BY customer_id),
t AS (SELECT sum(rev) AS total FROM c),
k AS (SELECT * FROM c ORDER BY rev DESC NULLS LAST, customer_id ASC NULLS FIRST LIMIT 7)
SELECT customer_id, rev, CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS rev_rank,
  {_half_up(_units('rev', 3) + ' * 100', _units('total', 3), 2, 'DECIMAL(38, 2)')} AS rev_share_pct
FROM k, t"""
RIDE_FREQUENCY_DISTRIBUTION = f"""SELECT CAST(n AS BIGINT) AS ride_count, CAST(count(*) AS BIGINT) AS number_of_cust
FROM (SELECT customer_id, count(*) AS n FROM {_R} GROUP BY customer_id) GROUP BY n"""
REVENUE_BY_CITY = f"""SELECT c.customer_city, {_REV} AS revenue
FROM {_R} r JOIN ({WAREHOUSE_CLEAN_CUSTOMERS}) c ON r.customer_id = c.customer_id GROUP BY c.customer_city"""
CUSTOMER_MONTHLY_REVENUE = f"""
WITH m AS (SELECT customer_id, strftime(booking_timestamp, '%Y-%m') AS mnth, {_REV} AS revenue FROM {_R} GROUP BY 1, 2)
SELECT customer_id, mnth, revenue,
  lag(revenue) OVER (PARTITION BY customer_id ORDER BY mnth ASC NULLS FIRST) AS prev_rev FROM m"""
RIDES_BY_DRIVER = f"SELECT driver_id, CAST(count(*) AS BIGINT) AS total_ride FROM {_R} GROUP BY driver_id"
TOP_DRIVERS = f"""
WITH d AS (SELECT driver_id, {_REV} AS driver_rev FROM {_R} GROUP BY driver_id),
k AS (SELECT * FROM d ORDER BY driver_rev DESC NULLS LAST, driver_id ASC NULLS FIRST LIMIT 7)
SELECT driver_id, driver_rev, CAST(rank() OVER (ORDER BY driver_rev DESC NULLS LAST) AS INTEGER) AS drvr_rnk FROM k"""
DRIVER_CANCELLATION_RATE = f"""SELECT r.driver_id,
  {_pct('count_if(s.cancelled_by_driver = 1)', 'count(*)', 2, 'DECIMAL(10, 2)')} AS driver_cancel_rate
FROM {_R} r JOIN {_S} s ON r.booking_id = s.booking_id GROUP BY r.driver_id"""
DRIVER_PERFORMANCE = f"""SELECT driver_id, CAST(count(*) AS BIGINT) AS total_rides,
  {_half_up(_units('sum(final_paid_amount)', 3), '1000', 2, 'DECIMAL(20, 2)')} AS revenue,
  {_half_up('sum(delay_min)', 'count(delay_min)', 4, 'DECIMAL(14, 4)')} AS avg_delay
FROM {_R} WHERE booking_status = 'Completed' GROUP BY driver_id"""
_VEHICLE_ROWS = f"SELECT r.* FROM {_R} r JOIN vehicles v ON r.vehicle_type = v.vehicle_type"
VEHICLE_ECONOMICS = f"""SELECT vehicle_type, CAST(count(booking_id) AS BIGINT) AS total_rides, {_REV} AS revenue,
  {_half_up(_units('sum(ride_distance_km)', 2), 'count(ride_distance_km) * 100', 6, 'DECIMAL(12, 6)')} AS avg_distance
FROM ({_VEHICLE_ROWS}) GROUP BY vehicle_type"""
FARE_VS_REVENUE = f"""SELECT vehicle_type,
  {_half_up(_units('sum(estimated_fare)', 2), 'count(estimated_fare) * 100', 6, 'DECIMAL(14, 6)')} AS avg_estimated_fare,
  {_half_up(_units('sum(final_paid_amount)', 3), 'count(final_paid_amount) * 1000', 7, 'DECIMAL(14, 7)')} AS avg_final_fare
FROM ({_VEHICLE_ROWS}) GROUP BY vehicle_type"""
CANCELLATION_REASONS = f"""SELECT cancellation_reason, CAST(count(*) AS BIGINT) AS total_cancellations
FROM {_S} WHERE cancelled_by_customer = 1 OR cancelled_by_driver = 1 GROUP BY cancellation_reason"""
DRIVER_REVENUE_PARETO = f"""
WITH d AS (SELECT driver_id, {_REV} AS driver_revenue FROM {_R} WHERE booking_status = 'Completed'
           GROUP BY driver_id HAVING sum(final_paid_amount) IS NOT NULL),
c AS (SELECT *, sum(driver_revenue) OVER (ORDER BY driver_revenue DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(driver_revenue) OVER () AS total FROM d)
SELECT driver_id, driver_revenue,
  {_half_up(_units('cum', 3) + ' * 100', _units('total', 3), 2, 'DECIMAL(38, 2)')} AS cumulative_revenue_pct
FROM c WHERE cum * 100 <= total * 80"""
LENGTH_CATEGORY_SUMMARY = f"""SELECT ride_length_category, CAST(count(*) AS BIGINT) AS total_rides, {_REV} AS revenue,
  {_half_up(_units('sum(ride_distance_km)', 2), 'count(ride_distance_km) * 100', 6, 'DECIMAL(12, 6)')} AS avg_distance
FROM {_R} GROUP BY ride_length_category"""
PEAK_HOUR_REVENUE = f"""SELECT peak_hour_flag, CAST(count(*) AS BIGINT) AS total_rides, {_REV} AS revenue,
  {_half_up(_units('sum(final_paid_amount)', 3), 'count(final_paid_amount) * 1000', 7, 'DECIMAL(14, 7)')} AS avg_ride_value
FROM {_R} GROUP BY peak_hour_flag"""
SUPPLY_DEMAND_GAP = f"""SELECT ride_hour, CAST(count(*) AS BIGINT) AS total_requests,
  CAST(count_if(booking_status = 'Completed') AS BIGINT) AS completed_rides,
  CAST(count(*) - count_if(booking_status = 'Completed') AS BIGINT) AS demand_supply_gap
FROM {_R} GROUP BY ride_hour"""

_PAID0 = "CAST(coalesce(sum(final_paid_amount), 0) AS DECIMAL(20, 3))"
BUSINESS_OVERVIEW = f"""SELECT {_PAID0} AS total_revenue, CAST(count(*) AS BIGINT) AS total_rides,
  {_pct("count_if(booking_status = 'Cancelled')", 'count(*)', 6, 'DECIMAL(20, 6)')} AS cancellation_rate_pct,
  {_pct("count_if(booking_status = 'Incomplete')", 'count(*)', 6, 'DECIMAL(20, 6)')} AS incomplete_rate_pct,
  {_half_up('sum(delay_min)', 'count(delay_min)', 6, 'DECIMAL(20, 6)')} AS avg_delay_min
FROM {_J}"""
REVENUE_BY_STATUS = f"""SELECT booking_status, {_PAID0} AS revenue FROM {_J}
WHERE booking_status IS NOT NULL GROUP BY booking_status"""
LEAKAGE_BREAKDOWN = f"""
WITH s AS (SELECT {_units('sum(estimated_fare)', 3)} AS f,
  {_units('coalesce(sum(operational_loss), 0)', 3)} AS o, {_units('coalesce(sum(cancellation_loss), 0)', 3)} AS c FROM {_J})
SELECT {_half_up('o * 100', 'f', 6, 'DECIMAL(38, 6)')} AS operational_leakage_pct,
  {_half_up('c * 100', 'f', 6, 'DECIMAL(38, 6)')} AS cancellation_opportunity_pct,
  {_half_up('(o + c) * 100', 'f', 6, 'DECIMAL(38, 6)')} AS total_revenue_impact_pct FROM s"""
STATUS_MIX_BY_PEAK = f"""
WITH c AS (SELECT peak_hour_flag, booking_status, count(*) AS n FROM {_J}
           WHERE peak_hour_flag IS NOT NULL AND booking_status IS NOT NULL GROUP BY 1, 2)
SELECT peak_hour_flag, booking_status,
  {_half_up('n', 'sum(n) OVER (PARTITION BY peak_hour_flag)', 6, 'DECIMAL(20, 6)')} AS proportion FROM c"""
DELAY_BY_VEHICLE = f"""SELECT vehicle_type, {_half_up('sum(delay_min)', 'count(delay_min)', 6, 'DECIMAL(20, 6)')} AS avg_delay_min
FROM {_J} WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type"""
TOP_PICKUP_LOCATIONS = f"""SELECT pickup_location, {_PAID0} AS revenue FROM {_J}
WHERE pickup_location IS NOT NULL GROUP BY pickup_location ORDER BY revenue DESC, pickup_location ASC LIMIT 10"""
REPEAT_CUSTOMER_SHARE = f"""SELECT {_pct('count_if(n > 1)', 'count(*)', 6, 'DECIMAL(20, 6)')} AS repeat_customer_pct
FROM (SELECT customer_id, count(*) AS n FROM {_J} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

_TABLES = ("rides", "ride_status", "customers", "drivers", "vehicles")
_KEYS = {"rides": "booking_id", "ride_status": "booking_id", "customers": "customer_id",
         "drivers": "driver_id", "vehicles": "vehicle_type"}
_COLUMNS = {
    "rides": ["booking_id", "booking_timestamp", "customer_id", "driver_id", "vehicle_type", "pickup_location",
              "drop_location", "ride_distance_km", "payment_method", "peak_hour_flag", "surge_multiplier",
              "estimated_ride_min", "actual_ride_min", "estimated_fare", "booking_status", "final_paid_amount"],
    "ride_status": ["booking_id", "cancelled_by_customer", "cancelled_by_driver", "cancellation_reason",
                    "incomplete_reason"],
    "customers": ["customer_id", "customer_signup_date", "customer_city"],
    "drivers": ["driver_id", "driver_joining_date", "driver_experience_years", "driver_base_city"],
    "vehicles": ["vehicle_type", "base_fare", "per_km_rate"],
}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


RAW_ROW_COUNTS = _union([f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _TABLES])
TABLE_SHAPE = _union([
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST({len(_COLUMNS[t])} AS INTEGER) AS column_count FROM {t}"
    for t in _TABLES
])
COLUMN_NULL_COUNTS = _union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS null_count FROM {t}"
    for t in _TABLES for c in _COLUMNS[t]
])
NONZERO_NULL_COUNTS = f"SELECT * FROM ({COLUMN_NULL_COUNTS}) WHERE null_count > 0"


def _dup_rows(t: str, columns_of: str | None = None) -> str:
    cols = ", ".join(_COLUMNS[columns_of or t])
    return f"(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {t} GROUP BY {cols}))"


DUPLICATE_ROW_COUNT = _union([f"SELECT '{t}' AS table_name, {_dup_rows(t)} AS duplicate_rows" for t in _TABLES])
DUPLICATE_KEY_COUNT = _union([
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS duplicate_cnt FROM
      (SELECT {_KEYS[t]} FROM {t} WHERE {_KEYS[t]} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""
    for t in _TABLES
])
PRIMARY_KEY_VIOLATIONS = _union([
    f"""SELECT '{t}' AS table_name, CAST({_KEYS[t]} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
      FROM {t} GROUP BY {_KEYS[t]} HAVING {_KEYS[t]} IS NULL OR count(*) > 1"""
    for t in _TABLES
])
FOREIGN_KEY_VIOLATIONS = _union([
    f"""SELECT '{c}' AS child_column, r.{c} AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM {_R} r
      WHERE r.{c} IS NOT NULL AND r.{c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL) GROUP BY r.{c}"""
    for c, p in (("customer_id", "customers"), ("driver_id", "drivers"), ("vehicle_type", "vehicles"))
])
MISSING_RIDE_KEYS = _union([
    f"""SELECT '{name}' AS check_name, key_value FROM (
      SELECT DISTINCT {k} AS key_value FROM ({NOTEBOOK_CLEAN_RIDES})
      EXCEPT SELECT DISTINCT {k} FROM {other})"""
    for name, k, other in (("status", "booking_id", "ride_status"), ("customer", "customer_id", "customers"),
                           ("driver", "driver_id", "drivers"))
])
DISTINCT_BOOKING_COUNTS = _union([
    f"SELECT '{t}' AS table_name, CAST(count(DISTINCT booking_id) AS BIGINT) AS distinct_keys FROM {t}"
    for t in ("rides", "ride_status")
])


def _dedup_first(t: str) -> str:
    return f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY source_order) AS rn FROM {t}) WHERE rn = 1)"


DEDUP_REPORT = _union([
    f"""SELECT '{t}' AS table_name, {_dup_rows(t)} AS duplicates_before,
      {_dup_rows(_dedup_first(t), t)} AS duplicates_after"""
    for t in ("rides", "ride_status")
])
TABLE_PREVIEW = "SELECT * FROM rides ORDER BY source_order LIMIT 5"
CANCELLED_PAYMENT_ERRORS = """SELECT source_order, booking_id, final_paid_amount FROM rides
WHERE booking_status = 'Cancelled' AND (final_paid_amount IS NULL OR final_paid_amount <> 0)"""
INCOMPLETE_PAYMENT_ERRORS = """SELECT source_order, booking_id, estimated_fare, final_paid_amount FROM rides
WHERE booking_status = 'Incomplete' AND final_paid_amount >= estimated_fare"""
DOUBLE_CANCELLATION_ERRORS = """SELECT source_order, booking_id, cancellation_reason FROM ride_status
WHERE cancelled_by_customer = 1 AND cancelled_by_driver = 1"""
DESCRIBE_TEXT = _union([
    f"""SELECT '{c}' AS column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS n_unique,
      arg_min(v, (-n, v)) AS top, CAST(max(n) AS BIGINT) AS freq
      FROM (SELECT {c} AS v, count(*) AS n FROM customers WHERE {c} IS NOT NULL GROUP BY 1)"""
    for c in ("customer_id", "customer_city")
])
JOINED_QUALITY_SUMMARY_COLUMNS = _COLUMNS["rides"] + [
    "ride_date", "ride_month", "ride_day", "ride_hour", "operational_loss", "cancellation_loss",
    "ride_length_category", "cancelled_by_customer", "cancelled_by_driver", "cancellation_reason",
    "incomplete_reason", "delay_min",
]
JOINED_QUALITY_SUMMARY = f"""
WITH j AS {_J}
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(28 AS INTEGER) AS column_count,
  concat_ws(', ', {", ".join(f"CASE WHEN count_if({c} IS NULL) > 0 THEN '{c}' END" for c in JOINED_QUALITY_SUMMARY_COLUMNS)}) AS null_columns,
  (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM j
     GROUP BY {", ".join(JOINED_QUALITY_SUMMARY_COLUMNS)})) AS duplicate_rows
FROM j"""

_CLEAN_FOR_KEYS = {
    "rides": _R,
    "ride_status": _S,
    "customers": f"({WAREHOUSE_CLEAN_CUSTOMERS})",
    "drivers": "drivers",
    "vehicles": "vehicles",
}
WAREHOUSE_KEY_CHECKS = _union([
    f"""SELECT 'primary_key' AS "check", '{t}' AS table_name, '{_KEYS[t]}' AS column_name, CAST({_KEYS[t]} AS VARCHAR) AS key_value,
      CAST(count(*) AS BIGINT) AS row_count FROM {src} GROUP BY {_KEYS[t]} HAVING {_KEYS[t]} IS NULL OR count(*) > 1"""
    for t, src in _CLEAN_FOR_KEYS.items()
] + [f"""SELECT 'foreign_key' AS "check", 'rides' AS table_name, child_column AS column_name, key_value, row_count
      FROM ({FOREIGN_KEY_VIOLATIONS})"""])


def _rule_counts(rides: str, status: str, stage: str) -> str:
    return _union([
        f"""SELECT '{stage}' AS stage, 'cancelled_payment' AS rule, CAST(count(*) AS BIGINT) AS violations FROM {rides}
          WHERE booking_status = 'Cancelled' AND (final_paid_amount IS NULL OR final_paid_amount <> 0)""",
        f"""SELECT '{stage}' AS stage, 'incomplete_payment' AS rule, CAST(count(*) AS BIGINT) AS violations FROM {rides}
          WHERE booking_status = 'Incomplete' AND final_paid_amount >= estimated_fare""",
        f"""SELECT '{stage}' AS stage, 'double_cancellation' AS rule, CAST(count(*) AS BIGINT) AS violations FROM {status}
          WHERE cancelled_by_customer = 1 AND cancelled_by_driver = 1""",
    ])


_NOTEBOOK_PAID_RULES = f"""(SELECT * REPLACE (
    CAST(CASE WHEN booking_status = 'Cancelled' THEN 0
      WHEN booking_status = 'Incomplete' AND final_paid_amount IS NULL THEN estimated_fare * 0.5
      WHEN booking_status = 'Completed' AND final_paid_amount IS NULL THEN estimated_fare
      ELSE final_paid_amount END AS DECIMAL(10, 3)) AS final_paid_amount) FROM {_dedup_first('rides')})"""
NOTEBOOK_RULE_VIOLATIONS = _union([
    _rule_counts(_NOTEBOOK_PAID_RULES, "ride_status", "before_repair"),
    _rule_counts(f"({NOTEBOOK_CLEAN_RIDES})", _S, "after_repair"),
])

SIGNUP_AFTER_FIRST_RIDE = """
SELECT c.customer_id, c.customer_signup_date, r.first_booking, r.bookings FROM
  (SELECT customer_id, min(booking_timestamp) AS first_booking, CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings FROM rides
   WHERE customer_id IS NOT NULL AND booking_timestamp IS NOT NULL GROUP BY customer_id) r
JOIN customers c ON r.customer_id = c.customer_id
WHERE r.first_booking < c.customer_signup_date"""

_LABELS = {
    "rides": ["vehicle_type", "pickup_location", "drop_location", "payment_method", "booking_status"],
    "customers": ["customer_city"],
    "drivers": ["driver_base_city"],
}
TEXT_VARIANTS = f"""
WITH counted AS ({_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, cols in _LABELS.items() for c in cols
])}),
keyed AS (SELECT *, lower(trim(regexp_replace(raw_value, '\\s+', ' ', 'g'))) AS spelling_key FROM counted)
SELECT table_name, column_name, spelling_key, raw_value, row_count FROM keyed
WHERE (table_name, column_name, spelling_key) IN (
  SELECT table_name, column_name, spelling_key FROM keyed GROUP BY 1, 2, 3 HAVING count(*) > 1)"""

DASHBOARD_MART = f"""
SELECT strftime(booking_timestamp, '%Y-%m') AS mnth, c.customer_city, vehicle_type, booking_status, peak_hour_flag,
  ride_length_category, count(*) AS rides, CAST(sum(final_paid_amount) AS DECIMAL(20, 3)) AS revenue,
  CAST(sum(estimated_fare) AS DECIMAL(20, 2)) AS quoted_fare, CAST(sum(ride_distance_km) AS DECIMAL(18, 2)) AS distance_km,
  CAST(sum(delay_min) AS BIGINT) AS delay_min, count(delay_min) AS delay_rides,
  CAST(sum(operational_loss) AS DECIMAL(20, 2)) AS operational_loss,
  CAST(sum(cancellation_loss) AS DECIMAL(20, 2)) AS cancellation_loss
FROM {_R} r LEFT JOIN ({WAREHOUSE_CLEAN_CUSTOMERS}) c ON r.customer_id = c.customer_id
GROUP BY ALL
"""

CUSTOMER_RETENTION = f"""
WITH r AS (
  SELECT customer_id, date_trunc('month', booking_timestamp) AS m, final_paid_amount FROM {_R}
  WHERE customer_id IS NOT NULL AND booking_timestamp IS NOT NULL
), cohort AS (SELECT customer_id, min(m) AS c FROM r GROUP BY customer_id
), sizes AS (SELECT c, count(*) AS n FROM cohort GROUP BY c)
SELECT strftime(c, '%Y-%m') AS cohort_mnth, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, n AS cohort_size,
  count(DISTINCT customer_id) AS active_customers,
  {_half_up('count(DISTINCT customer_id) * 100', 'n', 2, 'DECIMAL(10, 2)')} AS retention_pct,
  CAST(sum(final_paid_amount) AS DECIMAL(20, 3)) AS revenue
FROM r JOIN cohort USING (customer_id) JOIN sizes USING (c)
GROUP BY c, m, n
"""

CATALOG_PUBLICATION = """
WITH keys AS (
  SELECT 'ridec' AS table_name, booking_id AS k FROM rides
  UNION ALL SELECT 'rides', k FROM (SELECT DISTINCT booking_id AS k FROM rides)
  UNION ALL SELECT 'ride_status', booking_id FROM ride_status
  UNION ALL SELECT 'customers', customer_id FROM customers
  UNION ALL SELECT 'drivers', driver_id FROM drivers
  UNION ALL SELECT 'vehicles', vehicle_type FROM vehicles
), counts AS (SELECT table_name, k, count(*) AS n FROM keys GROUP BY ALL)
SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) FILTER (k IS NOT NULL AND n > 1) AS repeated_keys
FROM counts GROUP BY table_name
"""

CUSTOMER_SEGMENTS = f"""
WITH c AS (
  SELECT customer_id, max(booking_timestamp) AS last_booking, count(*) AS bookings,
    CAST(sum(final_paid_amount) AS DECIMAL(20, 3)) AS revenue
  FROM {_R} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_booking NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM c
"""

DRIVER_TRIP_OVERLAPS = f"""
WITH t AS (
  SELECT driver_id, booking_id, booking_timestamp AS s, booking_timestamp + to_minutes(actual_ride_min) AS e
  FROM {_R} WHERE booking_status IN ('Completed', 'Incomplete') AND actual_ride_min > 0
    AND booking_id IS NOT NULL AND driver_id IS NOT NULL AND booking_timestamp IS NOT NULL
)
SELECT a.driver_id, a.booking_id AS first_booking_id, b.booking_id AS second_booking_id,
  b.s AS overlap_start, least(a.e, b.e) AS overlap_end
FROM t a JOIN t b ON a.driver_id = b.driver_id AND (a.s, a.booking_id) < (b.s, b.booking_id) AND b.s < a.e
"""

_SHARED = """booking_timestamp customer_id driver_id vehicle_type pickup_location drop_location ride_distance_km
payment_method peak_hour_flag surge_multiplier estimated_ride_min actual_ride_min estimated_fare booking_status
final_paid_amount ride_date ride_month ride_day ride_hour ride_length_category operational_loss cancellation_loss""".split()
PROFILE_DIFFERENCES = f"""
WITH d AS (
  SELECT w.booking_id, w.final_paid_amount AS warehouse_paid, n.final_paid_amount AS notebook_paid,
    list_filter([{', '.join(f"CASE WHEN w.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _SHARED)}],
      lambda x: x IS NOT NULL) AS differing_columns
  FROM {_R} w JOIN ({NOTEBOOK_CLEAN_RIDES}) n ON w.booking_id IS NOT DISTINCT FROM n.booking_id
), kept AS (
  SELECT DISTINCT booking_id,
    first_value(source_order) OVER (PARTITION BY booking_id ORDER BY booking_timestamp DESC NULLS LAST, source_order)
      = min(source_order) OVER (PARTITION BY booking_id) AS same_raw_row
  FROM rides
)
SELECT d.booking_id, differing_columns, same_raw_row, warehouse_paid, notebook_paid
FROM d JOIN kept k ON d.booking_id IS NOT DISTINCT FROM k.booking_id WHERE len(differing_columns) > 0
"""
