"""Anomaly scoring for orders that pass all rule-based checks but are statistical outliers.

The model counts how often each feature value (``trait``) occurs in its context, such as a price
bucket among a product's orders. An order's score reflects how much rarer its values are than the
most frequent ones, so a price of 5,000 is normal for a sofa but anomalous for a pencil.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lit,
    log2,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderstrata.functions.text import standardise_text
from orderstrata.operators.lookup import join_stored_lookup
from orderstrata.operators.sieve import split_by_bloom_filter
from orderstrata.sources.workspace import materialise


class _Signal(NamedTuple):
    context: str
    trait: str


_SIGNALS = {
    "price_for_product": _Signal("product", "unit_price"),
    "quantity_for_product": _Signal("product", "quantity"),
    "category_for_product": _Signal("product", "category"),
    "quantity_for_customer": _Signal("customer_id", "quantity"),
    "country_for_customer": _Signal("customer_id", "country"),
    "country_for_product": _Signal("product", "country"),
    "product_for_customer": _Signal("customer_id", "product"),
}
# Amounts are compared by bucket, and other features by value.
_AMOUNT_COLUMNS = ("unit_price", "quantity")

# A value must be at least this many times rarer than the mode to contribute to the score.
_BASELINE_RARITY = 4


def score_anomalies(silver: DataFrame) -> DataFrame:
    """Return each order with its ``anomaly_score`` and the ``main_reason`` for it.

    The score is the sum, over all signals, of log2 of how many times rarer the order's value is
    than the mode. Normal orders score 0 and have a null reason. Missing values are left to the
    null checks and are not scored.
    """
    output_columns = [
        "order_id",
        "customer_id",
        "product",
        "category",
        "quantity",
        "unit_price",
        "country",
    ]
    orders = materialise(silver.select(*output_columns), "anomaly-orders")
    features = _extract_features(orders)
    top_signal = min_by("signal", struct(-col("bits"), "signal"))
    # Few values are rare and few orders have one, so Bloom filters prune most rows from both joins.
    rare_features = materialise(_score_rare_features(features), "rare-traits")
    join_keys = ["signal", "context", "trait"]
    candidate_features, _ = split_by_bloom_filter(features, rare_features, join_keys)
    totals = (
        join_stored_lookup(
            materialise(candidate_features, "suspect-traits"), rare_features, join_keys
        )
        .groupBy("order_id")
        .agg(
            # Decimal addition is order-independent, which keeps the scores deterministic.
            F.sum(col("bits").cast("decimal(8,4)"))
            .cast("double")
            .alias("anomaly_score"),
            lit(list(_SIGNALS))[top_signal].alias("main_reason"),
        )
    )
    scores = materialise(totals, "anomaly-scores")
    candidate_orders, normal_orders = split_by_bloom_filter(
        orders, scores, ["order_id"]
    )
    scored_orders = candidate_orders.join(scores, "order_id", "left")
    return scored_orders.unionByName(normal_orders, allowMissingColumns=True).fillna(
        {"anomaly_score": 0.0}
    )


def _extract_features(orders: DataFrame) -> DataFrame:
    """Unpivot to one numerically encoded row per order and signal, so all signals share shuffles."""
    feature_structs = [
        struct(
            lit(signal_id).alias("signal"),
            xxhash64(signal.context).alias("context"),
            (_log2_bucket if signal.trait in _AMOUNT_COLUMNS else _hash_text)(
                col(signal.trait)
            ).alias("trait"),
        )
        for signal_id, signal in enumerate(_SIGNALS.values())
    ]
    return orders.select("order_id", inline(array(*feature_structs))).dropna(
        subset="trait"
    )


def _log2_bucket(amount: Column) -> Column:
    """Bucket on a log2 scale. Zero and negative amounts get two sentinel buckets far from the rest."""
    return when(amount < 0, -200).when(amount == 0, -100).otherwise(floor(log2(amount)))


def _hash_text(text: Column) -> Column:
    return when(text.isNotNull(), xxhash64(standardise_text(text)))


def _score_rare_features(features: DataFrame) -> DataFrame:
    """Return the feature values that are rare in their context, with their rarity in ``bits``."""
    value = col("trait")
    bucketed_signals = [
        signal_id
        for signal_id, signal in enumerate(_SIGNALS.values())
        if signal.trait in _AMOUNT_COLUMNS
    ]
    # Smooth counts over adjacent buckets, so a value just past a bucket boundary is not flagged.
    radius = col("signal").isin(bucketed_signals).cast("int")
    support = (
        features.groupBy("signal", "context", "trait")
        .count()
        .withColumn("trait", explode(sequence(value - radius, value + radius)))
        .groupBy("signal", "context", "trait")
        .agg(F.sum("count").alias("count"))
    )
    # Only score contexts with a dominant value. The guest account, for example, buys from every country.
    baselines = (
        support.groupBy("signal", "context")
        .agg(
            F.max("count").alias("usual"),
            (F.sum("count") / (2 * radius + 1)).alias("orders"),
        )
        .filter(col("usual") * 2 >= col("orders"))
    )
    rarity = col("usual") / col("count")
    return (
        support.join(baselines, ["signal", "context"])
        .filter(rarity >= _BASELINE_RARITY)
        .select("signal", "context", "trait", log2(rarity).alias("bits"))
    )
