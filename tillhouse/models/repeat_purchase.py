"""Predict each customer's repeat purchase probability."""

from __future__ import annotations

from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.reports.customers import filter_purchases
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir

HORIZON_DAYS = 90
TRAINING_CUTOFFS = 3
# Half-lives, in days, of the two exponentially decayed order counts.
HALF_LIVES = {"recent_orders": 45, "lasting_orders": 180}
_MICRO = 1_000_000


def _snapshot_cutoffs(history_days: int, horizon: int) -> Column:
    """Build an array of snapshot cutoffs: one for scoring (`days_back` 0) and earlier ones for training.

    Training cutoffs are one horizon apart. With a short history they are closer together, and their follow-up windows
    are truncated at the scoring cutoff. `exposure` adjusts for the window length and the history available at each.
    """
    training_offsets = {
        min(step * horizon, history_days * (step + 1) // 6)
        for step in range(1, TRAINING_CUTOFFS + 1)
    }

    def build_cutoff(days_back: int) -> Column:
        follow_up = min(days_back, horizon) or horizon
        exposure = log(
            follow_up / horizon / (1 - 0.5 ** ((history_days - days_back) / horizon))
        )
        fields = {"days_back": days_back, "follow_up": follow_up, "exposure": exposure}
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    return F.array(*map(build_cutoff, sorted({0, *training_offsets})))


def _build_customer_snapshots(purchases: DataFrame, horizon: int) -> DataFrame:
    """Compute customer features as of each cutoff, labelled by whether they purchased in the follow-up window."""
    day, age = F.unix_date("order_date"), F.col("age")
    first_day, last_day = purchases.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    cutoffs = _snapshot_cutoffs(max(last_day - horizon - first_day + 1, 1), horizon)
    # Sum integer millionths so the result does not depend on row order.
    decayed_counts = (
        (F.sum(F.floor(_MICRO * F.pow(0.5, age / days))) / _MICRO).alias(name)
        for name, days in HALF_LIVES.items()
    )
    return (
        purchases.select("customer_id", "order_id", "order_date", F.inline(cutoffs))
        .withColumn("age", last_day - horizon - F.col("days_back") - day)
        .filter(age >= -F.col("follow_up"))
        .groupBy("days_back", "exposure", "customer_id", "order_id")
        .agg(
            F.min(F.when(age >= 0, age)).alias("age"),
            F.max(age < 0).alias("bought_again"),
        )
        .groupBy("days_back", "exposure", "customer_id")
        .agg(
            F.min(age).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.count(age).alias("order_count"),
            *decayed_counts,
            F.max("bought_again").alias("bought_again"),
        )
        .filter(F.col("order_count") > 0)
    )


def _features(horizon: int) -> dict[str, Column]:
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    orders = F.col("order_count")
    base_cols = ["recency_days", "tenure_days", "order_count", *HALF_LIVES]
    orders_missed = recency * orders / (tenure - recency + horizon)
    return {f"log_{name}": F.log1p(name) for name in base_cols} | {
        "log_orders_missed": F.log1p(orders_missed)
    }


def _fit(train_df: DataFrame, num_examples: int, features: dict[str, Column]) -> Column:
    """Fit a lightly regularized binomial GLM on `bought_again` and return the expected order count expression."""
    labelled = train_df.withColumns(
        {**features, "label": F.col("bought_again").cast("double")}
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )
    regression = GeneralizedLinearRegression(
        family="binomial", link="cloglog", offsetCol="exposure"
    )
    model = regression.setRegParam(1 / num_examples).fit(vectors)
    terms = (
        round(float(weight), 6) * feature
        for weight, feature in zip(model.coefficients, features.values())
    )
    return F.exp(sum(terms, F.col("exposure") + round(model.intercept, 6)))


def repeat_probabilities(
    order_lines: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Estimate each customer's probability of buying after a cutoff `horizon` days before the latest order date.

    The model trains on earlier cutoffs, so no later data leaks into training or scoring. If the training data has
    only one class, the estimate falls back to each customer's smoothed repeat order rate.
    """
    is_training = F.col("days_back") > 0
    snapshots, train_counts = ScratchDir(order_lines.sparkSession).save_measured(
        _build_customer_snapshots(filter_purchases(order_lines), horizon),
        all=F.count_if(is_training),
        returned=F.count_if(is_training & F.col("bought_again")),
    )
    if 0 < train_counts["returned"] < train_counts["all"]:
        expected_orders = _fit(
            snapshots.filter(is_training), train_counts["all"], _features(horizon)
        )
    else:
        expected_orders = (
            (F.col("order_count") - 0.5)
            * horizon
            / (F.col("tenure_days") + horizon / 3)
        )
    return snapshots.filter(~is_training).select(
        "customer_id",
        "recency_days",
        "order_count",
        "bought_again",
        (-F.expm1(-expected_orders)).alias("probability"),
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of buying again within 90 days, to identify churn risk."""
    return repeat_probabilities(Inputs(spark, data_dir).order_lines)
