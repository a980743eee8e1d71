"""The cancellation model learns a planted signal and scores every booking.

The bookings below are made up for the test: late-night bookings with a high
surge cancel far more often than others."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import LongType, StructField, StructType

from faresight.plans import propensity
from faresight.schemas import CUSTOMERS_SCHEMA, DRIVERS_SCHEMA, RIDES_SCHEMA


def test_model_beats_chance_on_later_bookings(spark):
    rng = random.Random(11)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(4000):
        ts = start + dt.timedelta(minutes=37 * i)
        risky = ts.hour >= 22 or ts.hour < 3
        surge = Decimal("2.50") if risky else Decimal("1.00")
        cancelled = rng.random() < (0.7 if risky else 0.1)
        status = "Cancelled" if cancelled else "Completed"
        rows.append((f"B{i}", ts, f"C{i % 50}", f"D{i % 20}", "Mini", "A", "B", Decimal("5.00"), "Cash",
                     0, surge, 10, 10, Decimal("50.00"), status, Decimal("50.000"), i))
    schema = StructType(RIDES_SCHEMA.fields + [StructField("source_order", LongType())])
    rides = spark.createDataFrame(rows, schema)
    customers = spark.createDataFrame([(f"C{i}", start, "X") for i in range(50)], CUSTOMERS_SCHEMA)
    drivers = spark.createDataFrame([(f"D{i}", start.date(), 3, "X") for i in range(20)], DRIVERS_SCHEMA)
    run = propensity.train_and_score(rides, customers, drivers)
    # About 21% of hours are risky, so a perfect model reaches an AUC of about
    # 0.78 on this signal; chance is 0.5.
    assert run.holdout_auc is not None and run.holdout_auc > 0.7
    scores = run.scores
    assert scores.count() == 4000
    assert scores.filter("cancel_probability < 0 OR cancel_probability > 1").count() == 0
    assert scores.filter("is_train").count() < 4000


def test_random_outcomes_teach_nothing(spark):
    """Rates must not hold a booking's own outcome: with random outcomes the
    scores of training bookings are no better than chance."""
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [
        (f"B{i}", start + dt.timedelta(minutes=37 * i) if i % 400 else None, f"C{i % 700}", f"D{i % 300}", "Mini", "A", "B",
         Decimal("5.00"), "Cash", 0, Decimal("1.00"), 10, 10, Decimal("50.00"), rng.choice(["Cancelled", "Completed"]), Decimal("50.000"), i)
        for i in range(4000)
    ]
    rides = spark.createDataFrame(rows, StructType(RIDES_SCHEMA.fields + [StructField("source_order", LongType())]))
    customers, drivers = (spark.createDataFrame([], s) for s in (CUSTOMERS_SCHEMA, DRIVERS_SCHEMA))
    scores = propensity.train_and_score(rides, customers, drivers).scores.collect()
    assert len(scores) == 4000
    ranked = sorted((r for r in scores if r.is_train), key=lambda r: r.cancel_probability)
    positive = [i for i, r in enumerate(ranked, 1) if r.cancelled]
    n = len(positive)
    auc = (sum(positive) - n * (n + 1) / 2) / (n * (len(ranked) - n))
    assert 0.45 <= auc <= 0.55
