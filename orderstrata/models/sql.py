"""DuckDB reference SQL for the tests: the rows each model must score, and simple baselines."""

from orderstrata.models.queries import FORECAST_START_DATE, TRAINING_CUTOFF_DATE
from orderstrata.operators.sql import SILVER, standard, total

RFM_FEATURES = f"""
    SELECT customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count, {total("net_revenue")} AS revenue
    FROM {SILVER} WHERE status = 'COMPLETED' AND order_date NOTNULL GROUP BY customer_id"""

ORDERS_TO_SCORE = f"""
    SELECT order_id, status FROM {SILVER}
    WHERE (status <> 'PENDING' AND order_date < '{TRAINING_CUTOFF_DATE}') IS NOT TRUE"""

_LABELLED = f"""(
    SELECT *, nullif({standard("category")}, '') AS known_category,
        (order_date < '{TRAINING_CUTOFF_DATE}' AND known_category NOTNULL) IS TRUE AS is_training
    FROM {SILVER})"""

ORDERS_TO_CATEGORISE = f"""
    SELECT order_id, product, known_category FROM {_LABELLED} WHERE NOT is_training"""

TRAINING_CATEGORIES = (
    f"SELECT DISTINCT known_category FROM {_LABELLED} WHERE is_training"
)

USUAL_CATEGORY_BY_PRODUCT = f"""
    SELECT product, mode({standard("category")}) FROM {SILVER}
    WHERE order_date < '{TRAINING_CUTOFF_DATE}' GROUP BY product"""

DAYS_TO_FORECAST = f"""
    WITH silver AS {SILVER}
    SELECT country, DATE '{FORECAST_START_DATE}' + day::INTEGER AS forecast_date,
        (SELECT count(*) FROM silver WHERE country IS NOT DISTINCT FROM known.country
            AND order_date = DATE '{FORECAST_START_DATE}' + day::INTEGER) AS actual_orders
    FROM (
        SELECT country, unnest(range(28)) AS day
        FROM (SELECT DISTINCT country FROM silver WHERE order_date < '{FORECAST_START_DATE}')) AS known"""

MEAN_DAILY_ORDERS = f"""
    SELECT country, count(*) / 364 FROM {SILVER}
    WHERE DATE '{FORECAST_START_DATE}' - order_date BETWEEN 1 AND 364 GROUP BY country"""

ORDER_IDS = f"SELECT order_id FROM {SILVER}"
