"""Order cancellation risk model, trained on completed and cancelled orders.

A logistic regression predicts cancellation from order value, country and category. A per-customer
offset then adjusts for customers who cancel more or less often than predicted.
"""

from datetime import date
from math import log

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    zeroifnull,
)

from orderstrata.functions.text import standardise_text
from orderstrata.operators.lookup import join_stored_lookup
from orderstrata.rules import CANCELLED, COMPLETED
from orderstrata.sources.workspace import materialise

_NUMERIC_FEATURES = ["log_value", "has_value"]
_HASHED_FEATURES = ["country_slot", "category_slot"]

# Feature hashing bounds the model size regardless of the cardinality of the text columns.
_NUM_HASH_BUCKETS = 1021
# Bins per unit of log order value. Binning lets similar orders aggregate into one training row.
_VALUE_STEPS = 4
# Strength of the prior that regularises the coefficients and customer offsets.
_PRIOR_PRECISION = 5.0


def score_cancellations(silver: DataFrame, training_cutoff: date) -> DataFrame:
    """Return a ``cancel_probability`` for every order outside the training set.

    The model is trained on completed and cancelled orders dated before ``training_cutoff``. Later,
    undated and open orders are scored. Status is not used as a feature.
    """
    status = F.col("status")
    revenue = F.col("net_revenue").cast("double")
    is_training = status.isin(COMPLETED, CANCELLED) & (
        F.col("order_date") < training_cutoff
    )
    log_value = (
        F.round(log1p(greatest(revenue, lit(0.0))) * _VALUE_STEPS) / _VALUE_STEPS
    )
    orders = silver.select(
        "order_id",
        "customer_id",
        "status",
        log_value.alias("log_value"),
        (revenue > 0).eqNullSafe(True).cast("double").alias("has_value"),
        _hash_bucket(F.col("country")).alias("country_slot"),
        _hash_bucket(standardise_text("category")).alias("category_slot"),
        when(is_training, (status == CANCELLED).cast("double")).alias("label"),
    )
    orders = materialise(orders, "cancellation-features")
    has_label = F.col("label").isNotNull()
    orders = orders.withColumn("log_odds", _fit_log_odds(orders.filter(has_label)))

    residuals = materialise(
        _aggregate_customer_residuals(orders.filter(has_label)), "cancellation-records"
    )
    probability = _logistic(F.col("log_odds") + _customer_offset(residuals))
    return join_stored_lookup(
        orders.filter(~has_label), residuals, ["customer_id"], "left"
    ).select("order_id", "status", probability.alias("cancel_probability"))


def _hash_bucket(text: Column) -> Column:
    return pmod(F.hash(text), lit(_NUM_HASH_BUCKETS))


def _fit_log_odds(training_df: DataFrame) -> Column:
    """Fit the regression and return its log odds as a Column, so that scoring stays in codegen.

    Orders with identical features are pre-aggregated to avoid scanning them on every iteration.
    """
    weighted_df = materialise(
        training_df.groupBy(*_NUMERIC_FEATURES, *_HASHED_FEATURES, "label").count(),
        "cancellation-cells",
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return lit(log((label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)))

    one_hot_cols = [f"{name}_one_hot" for name in _HASHED_FEATURES]
    penalty = _PRIOR_PRECISION / sum(label_counts.values())
    stages = [
        OneHotEncoder(
            inputCols=_HASHED_FEATURES, outputCols=one_hot_cols, dropLast=False
        ),
        VectorAssembler(
            inputCols=_NUMERIC_FEATURES + one_hot_cols, outputCol="features"
        ),
        LogisticRegression(
            weightCol="count", regParam=penalty, standardization=False, tol=1e-4
        ),
    ]
    encoder, _, regression = Pipeline(stages=stages).fit(weighted_df).stages

    weights = regression.coefficients.toArray()
    terms = [
        F.col(name) * float(weights[index])
        for index, name in enumerate(_NUMERIC_FEATURES)
    ]
    start = len(_NUMERIC_FEATURES)
    for name, size in zip(_HASHED_FEATURES, encoder.categorySizes, strict=True):
        terms.append(coalesce(get(lit(weights[start : start + size]), name), lit(0.0)))
        start += size
    return sum(terms, lit(regression.intercept))


def _aggregate_customer_residuals(training_df: DataFrame) -> DataFrame:
    """Sum each customer's positive (``above``) and negative (``below``) residual magnitudes.

    Their ratio is the Mantel-Haenszel estimate of the customer's odds ratio.
    """
    label = F.col("label")
    probability = _logistic(F.col("log_odds"))
    return training_df.groupBy("customer_id").agg(
        F.sum(label * (1 - probability)).alias("above"),
        F.sum((1 - label) * probability).alias("below"),
    )


def _customer_offset(residuals: DataFrame) -> Column:
    """Return each customer's log odds ratio, shrunk towards that of a typical customer.

    A few large accounts can dominate the overall risk, so the prior ratio is estimated rather than
    fixed at 1. Residuals are normalised so that customers have roughly equal weight in the estimate.
    """
    positive = zeroifnull("above")
    negative = zeroifnull("below")
    denominator = negative + _PRIOR_PRECISION
    pos_sum, neg_sum = (
        zeroifnull(F.sum(col / denominator)) + 1 for col in (positive, negative)
    )
    prior_ratio = residuals.agg(pos_sum / neg_sum).first()[0]
    return F.log((positive + prior_ratio * _PRIOR_PRECISION) / denominator)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
