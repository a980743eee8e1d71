"""Cancellation propensity: the chance that a booking ends cancelled, from
what is known when it is booked.

Bookings are split in time: the earliest ``train_share`` of booking times
train a logistic regression, and every booking is scored. The
cancellation rates of its customer and driver count earlier days only and are
smoothed toward the overall rate, so neither its own outcome nor a later one
is among a booking's features. All steps are Spark ML stages over distributed data; the only
values brought to the driver are the time cutoff, the category labels and the
model coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.functions.expressions import CANCELLED, status_is
from faresight.operators.cleaning import dedup_latest
from faresight.sources.tables import materialize

NUMERIC_FEATURES = [
    "hour",
    "weekday",
    "month",
    "peak_hour_flag",
    "surge_multiplier",
    "estimated_ride_min",
    "estimated_fare",
    "ride_distance_km",
    "customer_tenure_days",
    "driver_experience_years",
    "driver_tenure_days",
    "customer_cancel_rate",
    "driver_cancel_rate",
]
CATEGORICAL_FEATURES = ["vehicle", "payment"]
# Weight of the overall rate when smoothing a customer's or driver's rate.
SMOOTHING = 20.0


def _category(c: F.Column) -> F.Column:
    """Case- and space-insensitive category label; blank becomes NULL."""
    v = F.lower(F.trim(c))
    return F.when(v != F.lit(""), v)


def booking_features(rides: DataFrame, customers: DataFrame, drivers: DataFrame) -> DataFrame:
    """One row per booking with its label and booking-time features."""
    ts = F.col("booking_timestamp")
    base = dedup_latest(rides)
    cust = customers.select("customer_id", F.col("customer_signup_date").alias("_signup"))
    drv = drivers.select("driver_id", F.col("driver_joining_date").alias("_joined"), "driver_experience_years")
    return (
        base.join(cust, "customer_id", "left")
        .join(drv, "driver_id", "left")
        .select(
            "booking_id",
            "booking_timestamp",
            "customer_id",
            "driver_id",
            F.coalesce(status_is(CANCELLED), F.lit(False)).cast("double").alias("label"),
            F.hour(ts).cast("double").alias("hour"),
            F.dayofweek(ts).cast("double").alias("weekday"),
            F.month(ts).cast("double").alias("month"),
            F.col("peak_hour_flag").cast("double").alias("peak_hour_flag"),
            F.col("surge_multiplier").cast("double").alias("surge_multiplier"),
            F.col("estimated_ride_min").cast("double").alias("estimated_ride_min"),
            F.col("estimated_fare").cast("double").alias("estimated_fare"),
            F.col("ride_distance_km").cast("double").alias("ride_distance_km"),
            F.datediff(F.to_date(ts), F.to_date("_signup")).cast("double").alias("customer_tenure_days"),
            F.col("driver_experience_years").cast("double").alias("driver_experience_years"),
            F.datediff(F.to_date(ts), F.col("_joined")).cast("double").alias("driver_tenure_days"),
            _category(F.col("vehicle_type")).alias("vehicle"),
            _category(F.col("payment_method")).alias("payment"),
        )
    )


def _earlier_rate(bookings: DataFrame, key: str, prior: DataFrame, name: str) -> DataFrame:
    """For each key and day, the smoothed cancellation rate of the days before.

    Bookings are counted by day first, so a key with many bookings is a few
    rows, and joining the result by key and day spreads its bookings."""
    daily = bookings.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_c"))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    past = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    counted = daily.where(F.col(key).isNotNull() & F.col("_day").isNotNull()).select(key, "_day", past("_n").alias("_n"), past("_c").alias("_c"))
    return counted.crossJoin(F.broadcast(prior)).select(
        key, "_day", ((F.col("_c") + F.lit(SMOOTHING) * F.col("_prior")) / (F.col("_n") + F.lit(SMOOTHING))).alias(name)
    )


@dataclass
class PropensityRun:
    scores: DataFrame
    model: PipelineModel
    cutoff: object
    holdout_auc: float | None


def train_and_score(
    rides: DataFrame, customers: DataFrame, drivers: DataFrame, train_share: float = 0.8
) -> PropensityRun:
    """Train on the earliest bookings and score every booking; returns scores, model, cutoff and held-out AUC."""
    feats = materialize(booking_features(rides, customers, drivers), "propensity_features")
    cutoff = feats.agg(F.percentile_approx("booking_timestamp", train_share, 10_000).alias("c")).first()["c"]
    earlier = F.coalesce(F.col("booking_timestamp") < F.lit(cutoff), F.lit(False))
    feats = feats.withColumn("is_train", earlier).withColumn("_day", F.to_date("booking_timestamp"))
    train = feats.filter("is_train")
    prior = train.agg(F.avg("label").alias("_prior"))
    feats = (
        feats.join(_earlier_rate(feats, "customer_id", prior, "customer_cancel_rate"), ["customer_id", "_day"], "left")
        .join(_earlier_rate(feats, "driver_id", prior, "driver_cancel_rate"), ["driver_id", "_day"], "left")
        .crossJoin(F.broadcast(prior))
    )
    filled = feats.select(
        "booking_id",
        "booking_timestamp",
        "is_train",
        "label",
        *[F.coalesce(F.col(c), F.col("_prior") if c.endswith("cancel_rate") else F.lit(0.0)).alias(c)
          for c in NUMERIC_FEATURES],
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
    )
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                                outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                                     standardization=True))
    filled = materialize(filled, "propensity_inputs")
    model = Pipeline(stages=stages).fit(filled.filter("is_train"))
    scored = model.transform(filled)
    holdout = scored.filter(~F.col("is_train"))
    auc = None
    if not holdout.select("label").distinct().limit(2).count() < 2:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(holdout)
    scores = scored.select(
        "booking_id",
        "booking_timestamp",
        F.col("is_train"),
        F.col("label").cast("int").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"),
    )
    return PropensityRun(scores=scores, model=model, cutoff=cutoff, holdout_auc=auc)
