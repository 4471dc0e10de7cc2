"""Model tests covering held-out evaluation, baseline comparisons and degenerate training data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from orderstrata import to_silver
from orderstrata.history import build_silver_history
from orderstrata.models import queries, sql
from orderstrata.models.anomalies import score_anomalies
from orderstrata.models.cancellation import score_cancellations
from orderstrata.models.categories import predict_categories
from orderstrata.models.forecast import check_volumes, forecast_orders
from orderstrata.models.queries import FORECAST_START_DATE, TRAINING_CUTOFF_DATE
from orderstrata.models.segments import segment_customers
from orderstrata.operators import lookup
from tests.support import (
    LARGE_PAYLOAD_BYTES,
    assert_matches_sql,
    assert_same_rows,
    create_large_payload_orders,
    column,
    create_dataframe,
    order,
    run_sql,
    measure_shuffle_bytes,
)

LATER_DATE = "2024-11-01"


def build_silver(spark, rows):
    return to_silver(
        create_dataframe(spark, [row | {"order_id": n} for n, row in enumerate(rows)])
    )


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_every_purchasing_customer_gets_a_segment(spark, data_dir):
    expected = f"SELECT *, true AS segment FROM ({sql.RFM_FEATURES})"
    segments = queries.customer_segments(spark, data_dir)
    in_range = segments.withColumn("segment", col("segment").between(0, 4))
    assert_matches_sql(in_range, expected, data_dir)


def test_segments_are_compact_clusters_ordered_by_revenue(spark, shop_data):
    customers = queries.customer_segments(spark, shop_data).toPandas()
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert list(centroids.sort_values("revenue").index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.98
    assert distances[customers.index, customers.segment].sum() <= 0.4 * features.size


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_share_one_segment(spark, customers):
    silver = build_silver(spark, [order(0, customer_id=n) for n in range(customers)])
    assert [row.segment for row in segment_customers(silver).collect()] == [
        0
    ] * customers


def test_every_non_training_order_gets_a_cancellation_probability(spark, data_dir):
    expected = f"SELECT *, true AS cancel_probability FROM ({sql.ORDERS_TO_SCORE})"
    scores = queries.cancellation_risk(spark, data_dir)
    in_range = scores.withColumn(
        "cancel_probability", col("cancel_probability").between(0, 1)
    )
    assert_matches_sql(in_range, expected, data_dir)


def test_cancellation_risk_is_calibrated_and_beats_order_value_baseline(
    spark, shop_data
):
    order_values = (
        build_silver_history(spark, shop_data)
        .select("order_id", "net_revenue")
        .fillna(0)
    )
    scores = queries.cancellation_risk(spark, shop_data).where("status != 'PENDING'")
    held_out = scores.join(order_values, "order_id").toPandas()
    is_cancelled = held_out.status == "CANCELLED"
    baseline_auc = compute_roc_auc(held_out.net_revenue.astype(float), is_cancelled)
    assert abs(held_out.cancel_probability.mean() - is_cancelled.mean()) < 0.02
    assert (
        compute_roc_auc(held_out.cancel_probability, is_cancelled) > baseline_auc + 0.02
    )


def test_cancellation_scores_have_no_label_leakage(spark, awkward_data):
    silver = build_silver_history(spark, awkward_data)
    is_before_cutoff = col("order_date") < TRAINING_CUTOFF_DATE
    masked = silver.withColumn(
        "status", when(is_before_cutoff, col("status")).otherwise("CANCELLED")
    )
    scores = column(
        score_cancellations(silver, TRAINING_CUTOFF_DATE), "cancel_probability"
    )
    masked_scores = column(
        score_cancellations(masked, TRAINING_CUTOFF_DATE), "cancel_probability"
    )
    assert masked_scores == pytest.approx(scores, abs=1e-6)


def test_high_volume_customer_does_not_bias_risk_for_other_customers(spark):
    def make_settled_order(customer_id: int, is_cancelled: bool) -> dict:
        return order(
            0,
            customer_id=customer_id,
            status="Cancelled" if is_cancelled else "Completed",
        )

    rows = [make_settled_order(0, n % 2 == 0) for n in range(1000)]
    rows += [make_settled_order(n, n % 10 == 0) for n in range(1, 2001)]
    rows += [order(0, customer_id=n, status="Pending") for n in (0, 5000)]
    risks = column(
        score_cancellations(build_silver(spark, rows), TRAINING_CUTOFF_DATE),
        "cancel_probability",
    )
    assert risks == pytest.approx({3000: 0.5, 3001: 0.1}, abs=0.02)


def test_history_without_cancellations_yields_low_risk(spark):
    silver = build_silver(spark, [order(0)] * 50 + [order(0, status="Pending")])
    assert (
        0
        < score_cancellations(silver, TRAINING_CUTOFF_DATE).first().cancel_probability
        < 0.05
    )


def test_every_non_training_order_gets_a_known_category(spark, data_dir):
    labels = run_sql(sql.TRAINING_CATEGORIES, data_dir)
    predictions = queries.category_imputation(spark, data_dir)
    assert_matches_sql(
        predictions.drop("predicted_category"), sql.ORDERS_TO_CATEGORISE, data_dir
    )
    assert set(predictions.select("predicted_category").collect()) <= set(
        labels.fetchall()
    )


def test_predicted_categories_beat_product_lookup_baseline(spark, shop_data):
    lookup = run_sql(sql.USUAL_CATEGORY_BY_PRODUCT, shop_data)
    held_out = queries.category_imputation(spark, shop_data).dropna().toPandas()
    baseline = held_out["product"].map(dict(lookup.fetchall()))
    accuracy = (held_out.predicted_category == held_out.known_category).mean()
    assert accuracy > (baseline == held_out.known_category).mean()


def test_unseen_products_are_classified_by_name_without_label_leakage(spark):
    training_labels = {
        "Red Kettle": "Kitchen",
        "Blue Kettle": "Kitchen",
        "Red Hose": "Garden",
    }
    rows = [
        order(0, product=name, category=category)
        for name, category in training_labels.items()
    ]
    rows += [order(0, product="Rake", category="garden ")] * 2
    test_products = ["Red Hose", "Green Kettle", "Redd Kettle", "Unheard Of", ""]
    rows += [
        order(0, product=name, category="Toys", order_date=LATER_DATE)
        for name in test_products
    ]
    predictions = predict_categories(build_silver(spark, rows), TRAINING_CUTOFF_DATE)
    assert column(predictions, "predicted_category", by="product") == {
        "RED HOSE": "GARDEN",
        "GREEN KETTLE": "KITCHEN",
        "REDD KETTLE": "KITCHEN",
        "UNHEARD OF": "GARDEN",
        "": "GARDEN",
    }


def test_every_known_country_gets_four_weeks_of_forecasts(spark, data_dir):
    expected = f"SELECT *, true AS forecast_orders FROM ({sql.DAYS_TO_FORECAST})"
    forecasts = queries.order_volume_forecast(spark, data_dir)
    in_range = forecasts.withColumn(
        "forecast_orders", col("forecast_orders").between(0, 1e6)
    )
    assert_matches_sql(in_range, expected, data_dir)


def test_forecast_beats_prior_year_mean_baseline(spark, larger_shop_data):
    baseline = dict(run_sql(sql.MEAN_DAILY_ORDERS, larger_shop_data).fetchall())
    days = queries.order_volume_forecast(spark, larger_shop_data).collect()
    error = sum(abs(day.actual_orders - day.forecast_orders) for day in days)
    assert error < 0.7 * sum(
        abs(day.actual_orders - baseline.get(day.country, 0)) for day in days
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_data):
    silver = build_silver_history(spark, awkward_data)
    history = silver.where(col("order_date") < FORECAST_START_DATE)
    assert_same_rows(
        forecast_orders(history, FORECAST_START_DATE).drop("actual_orders"),
        forecast_orders(silver, FORECAST_START_DATE).drop("actual_orders"),
    )


@pytest.mark.parametrize("imported", [0, 1000])
def test_forecast_captures_weekly_seasonality_despite_bulk_import(spark, imported):
    days = [date(2024, 12, 31) - timedelta(offset) for offset in range(140)]
    rows = [
        order(0, order_date=str(day))
        for day in days
        for _ in range(5 + 3 * day.weekday())
    ]
    rows += [order(0, order_date="2024-11-21")] * imported
    for day in forecast_orders(
        build_silver(spark, rows), FORECAST_START_DATE
    ).collect():
        assert day.forecast_orders == pytest.approx(day.actual_orders, rel=0.02)


def test_every_forecast_day_gets_a_threshold_and_check_result(spark, data_dir):
    days = queries.check_expected_volume(spark, data_dir).collect()
    assert_same_rows(
        [day[:3] for day in days], run_sql(sql.DAYS_TO_FORECAST, data_dir).fetchall()
    )
    for day in days:
        assert 0 <= day.min_orders <= day.forecast_orders
        assert day.passed == (day.actual_orders >= day.min_orders)


def test_volume_check_has_low_false_positive_rate(spark, larger_shop_data):
    results = queries.check_expected_volume(spark, larger_shop_data).where(
        "min_orders > 0"
    )
    pass_flags = [day.passed for day in results.collect()]
    assert len(pass_flags) > 100
    assert np.mean(pass_flags) >= 0.99


def test_missing_day_fails_volume_check_except_for_low_volume_countries(spark):
    missing_day = date(2024, 12, 10)
    days = [date(2024, 12, 31) - timedelta(offset) for offset in range(84)]
    rows = [
        order(0, country=country, order_date=str(day))
        for day in days
        for country in [None] * 30 + [""]
        if day != missing_day
    ]
    results = check_volumes(
        forecast_orders(build_silver(spark, rows), FORECAST_START_DATE)
    )
    assert column(results.where("NOT passed"), "forecast_date", by="country") == {
        None: missing_day
    }


def test_every_order_gets_an_anomaly_score(spark, data_dir):
    scores = queries.order_anomaly_scores(spark, data_dir)
    score = col("anomaly_score")
    is_valid = (score >= 0) & ((score > 0) == col("main_reason").isNotNull())
    expected = f"SELECT *, true AS is_sound FROM ({sql.ORDER_IDS})"
    assert_matches_sql(
        scores.select("order_id", is_valid.alias("is_sound")), expected, data_dir
    )


def test_unusual_combinations_of_common_values_are_flagged(spark):
    pencils = order(
        0, product="Pencil", category="Office", unit_price="1.99", quantity=100
    )
    sofa = order(0, product="Sofa", customer_id=2, unit_price="5000", country="Marnesk")
    outliers = [
        pencils | {"unit_price": sofa["unit_price"]},
        sofa | {"quantity": 100, "customer_id": 1, "country": "Veldoria"},
        sofa | {"category": "Office"},
        pencils | {"customer_id": 2, "country": "Marnesk"},
        sofa | {"country": "Veldoria"},
    ]
    inliers = [
        pencils | {"unit_price": pencils["unit_price"] + 1},
        sofa | {"quantity": None, "customer_id": 3},
    ]
    scores = score_anomalies(
        build_silver(spark, outliers + inliers + [pencils, sofa] * 50)
    )
    assert column(scores.where("anomaly_score > 0"), "main_reason") == {
        0: "price_for_product",
        1: "quantity_for_product",
        2: "category_for_product",
        3: "quantity_for_customer",
        4: "country_for_customer",
    }


def test_unusual_product_country_and_customer_product_pairs_are_flagged(spark):
    skis = [
        order(0, product="Ski", customer_id=n, country="Alpine")
        for n in range(100, 300)
    ]
    guest = [
        order(0, product=f"Item {n % 9}", country=f"Land {n % 5}") for n in range(180)
    ]
    office = [
        order(0, product="Item 0", customer_id=2, country=f"Land {n % 5}")
        for n in range(50)
    ]
    outliers = [
        order(0, product="Ski", customer_id=3, country="Desert"),
        order(0, product="Item 1", customer_id=2, country="Land 1"),
    ]
    rare_for_guest = [order(0, product="Ski", country="Alpine")]
    scores = score_anomalies(
        build_silver(spark, outliers + rare_for_guest + skis + guest + office)
    )
    assert column(scores.where("anomaly_score > 0"), "main_reason") == {
        0: "country_for_product",
        1: "product_for_customer",
    }


@pytest.mark.usefixtures("as_if_large")
def test_anomaly_scoring_does_not_shuffle_inliers(spark):
    inliers = create_large_payload_orders(spark)
    outlier = inliers.where("order_id = 0").withColumns(
        {"order_id": lit(-1), "quantity": lit(500)}
    )
    scores = score_anomalies(inliers.unionByName(outlier))
    assert measure_shuffle_bytes(scores) < LARGE_PAYLOAD_BYTES / 10
    anomaly_flags = {
        key: score > 0 for key, score in column(scores, "anomaly_score").items()
    }
    assert anomaly_flags == dict.fromkeys(range(1000), False) | {-1: True}


def test_rare_country_is_not_flagged_for_multi_country_customer(spark):
    countries = ["A", "B", "C"] * 20 + ["Seldom"]
    scores = score_anomalies(
        build_silver(spark, [order(0, country=name) for name in countries])
    )
    assert scores.where("anomaly_score > 0").isEmpty()


def test_injected_price_errors_rank_above_unmodified_orders(spark, shop_data):
    is_injected = (pmod(F.hash("order_id"), lit(200)) == 0) & (col("unit_price") > 0)
    price = col("unit_price") * when(is_injected, 10).otherwise(1)
    scores = score_anomalies(
        build_silver_history(spark, shop_data).withColumn("unit_price", price)
    )
    scored = scores.select(
        "anomaly_score", is_injected.eqNullSafe(True).alias("planted")
    ).toPandas()
    assert compute_roc_auc(scored.anomaly_score, scored.planted) > 0.85
