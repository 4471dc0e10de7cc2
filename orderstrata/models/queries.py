"""Queries that apply the models to the order history in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderstrata.history import build_silver_history
from orderstrata.models.anomalies import score_anomalies
from orderstrata.models.cancellation import score_cancellations
from orderstrata.models.categories import predict_categories
from orderstrata.models.forecast import check_volumes, forecast_orders
from orderstrata.models.segments import segment_customers

# By default the models hold out the last quarter of the history, and the forecast the last four
# weeks, so that predictions can be compared with actuals.
TRAINING_CUTOFF_DATE = date(2024, 10, 1)
FORECAST_START_DATE = date(2024, 12, 4)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(build_silver_history(spark, data_dir))


def cancellation_risk(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Predict the cancellation probability of each recent, undated or pending order.

    Use it to weight pending revenue and estimate how much will reach Gold.
    """
    return score_cancellations(build_silver_history(spark, data_dir), training_cutoff)


def category_imputation(
    spark: SparkSession, data_dir: str, training_cutoff: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Predict a category for each recent, undated or uncategorised order.

    ``known_category`` is included where available, so that accuracy can be measured.
    """
    return predict_categories(build_silver_history(spark, data_dir), training_cutoff)


def order_volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Return forecast and actual daily order counts per country for four weeks.

    A count far below forecast signals data loss well before the fixed row-count threshold does.
    """
    return forecast_orders(build_silver_history(spark, data_dir), start_date)


def check_expected_volume(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START_DATE
) -> DataFrame:
    """Check each country's daily order count against a forecast-based minimum."""
    return check_volumes(order_volume_forecast(spark, data_dir, start_date))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score relative to its product and customer, with the reason."""
    return score_anomalies(build_silver_history(spark, data_dir))
