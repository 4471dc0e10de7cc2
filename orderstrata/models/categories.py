"""Prediction of an order's category, which determines its discount and its Gold group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    nullif,
    regexp_extract_all,
    struct,
    when,
)

from orderstrata.functions.text import standardise_text
from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise


def predict_categories(silver: DataFrame, training_cutoff: date) -> DataFrame:
    """Return a ``predicted_category`` for every order outside the training set.

    The model is trained on categorised orders dated before ``training_cutoff``. A known product
    gets its most frequent category. A new or misspelled product is classified by a weighted vote
    over the words in its name, falling back to the most frequent category if no word is known.
    """
    known_category = nullif(standardise_text("category"), lit(""))
    orders = silver.select(
        "order_id",
        "product",
        known_category.alias("known_category"),
        when(col("order_date") < training_cutoff, known_category).alias("label"),
    )
    orders = materialise(orders, "category-orders")
    label_counts = orders.groupBy("product", "label").agg(count("*").alias("votes"))
    label_counts = materialise(label_counts, "category-votes")
    is_unlabelled = col("label").isNull()
    training_df = label_counts.filter(~is_unlabelled)

    by_product = training_df.groupBy("product").agg(
        _majority_label().alias("predicted")
    )
    unseen = (
        label_counts.filter(is_unlabelled)
        .select("product")
        .join(training_df, "product", "anti")
    )
    predictions = by_product.unionByName(_vote_by_words(training_df, unseen))
    fallback = (
        training_df.groupBy("label")
        .agg(F.sum("votes").alias("votes"))
        .agg(_majority_label())
    )
    return join_lookup(
        orders.filter(is_unlabelled), predictions, ["product"], "left"
    ).select(
        "order_id",
        "product",
        "known_category",
        coalesce("predicted", fallback.scalar()).alias("predicted_category"),
    )


def _vote_by_words(training_df: DataFrame, products: DataFrame) -> DataFrame:
    """Predict each product's category by a weighted vote over the words in its name.

    Each word maps to the most common category among products containing it, weighted by the odds
    of that category. A specific word like KETTLE therefore outweighs DELUXE or a brand name.
    """
    top_count, total = F.max("votes"), F.sum("votes")
    word_labels = (
        training_df.select(_explode_words(), "label")
        .groupBy("word", "label")
        .agg(count("*").alias("votes"))
        .groupBy("word")
        .agg(
            _majority_label().alias("label"),
            (top_count / (total - top_count + 1)).alias("odds"),
        )
    )
    return (
        join_lookup(products.select("product", _explode_words()), word_labels, ["word"])
        .groupBy("product", "label")
        # Decimal sums are order-independent, which keeps tie-breaking deterministic.
        .agg(F.sum(col("odds").cast("decimal(24,6)")).alias("votes"))
        .groupBy("product")
        .agg(_majority_label().alias("predicted"))
    )


def _explode_words() -> Column:
    words = regexp_extract_all("product", lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return explode(array_distinct(words)).alias("word")


def _majority_label() -> Column:
    """Return an aggregate for the label with the most votes, breaking ties by smallest label."""
    return min_by("label", struct(-col("votes"), "label"))
