"""DuckDB reference queries that tests use to verify the dashboard reports."""

from orderstrata.operators.sql import GOLD_MEASURES, SILVER, total

_SALES = f"(SELECT * FROM {SILVER} WHERE status = 'COMPLETED')"
_DATED_SALES = f"(SELECT * FROM {_SALES} WHERE order_date IS NOT NULL)"
_ORDERS_AND_REVENUE = f"count(*) AS order_count, {total('net_revenue')} AS revenue"

GOLD_CUBE = f"""
    SELECT
        ['country,product,category', 'country,product', 'country,category', 'country',
            'product,category', 'product', 'category', 'total'
        ][grouping(country, product, category) + 1] AS grouped_by,
        country, product, category, {GOLD_MEASURES}
    FROM {_SALES} GROUP BY CUBE (country, product, category) HAVING count(*) > 0"""

TOP_PRODUCTS_BY_COUNTRY = f"""
    SELECT country,
        (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product))::INTEGER
            AS product_rank,
        product, order_count, revenue,
        revenue / nullif(sum(revenue) OVER (PARTITION BY country), 0) AS revenue_share
    FROM (SELECT country, product, {_ORDERS_AND_REVENUE} FROM {_SALES} GROUP BY ALL)
    QUALIFY product_rank <= 10"""

MONTHLY_REVENUE_GROWTH = f"""
    WITH months AS (
        SELECT country, date_trunc('month', order_date)::DATE AS order_month,
            count(*) AS order_count, {total("total_revenue")} AS gross_revenue,
            {total("net_revenue")} AS revenue
        FROM {_DATED_SALES} GROUP BY ALL)
    SELECT this.*, this.gross_revenue - this.revenue AS discount_cost,
        (this.revenue - month_ago.revenue) / nullif(month_ago.revenue, 0) AS month_growth,
        (this.revenue - year_ago.revenue) / nullif(year_ago.revenue, 0) AS year_growth
    FROM months AS this
    LEFT JOIN months AS month_ago ON month_ago.country IS NOT DISTINCT FROM this.country
        AND month_ago.order_month = this.order_month - INTERVAL 1 MONTH
    LEFT JOIN months AS year_ago ON year_ago.country IS NOT DISTINCT FROM this.country
        AND year_ago.order_month = this.order_month - INTERVAL 12 MONTH"""

DAILY_REVENUE_RUNNING = f"""
    SELECT *,
        sum(revenue) OVER (
            PARTITION BY country ORDER BY order_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7_days,
        sum(revenue) OVER (PARTITION BY country, year(order_date) ORDER BY order_date)
            AS revenue_year_to_date
    FROM (SELECT country, order_date, {_ORDERS_AND_REVENUE} FROM {_DATED_SALES} GROUP BY ALL)"""

STATUS_MIX = f"""
    SELECT country, category,
        count(*) FILTER (status = 'COMPLETED') AS completed_orders,
        count(*) FILTER (status = 'PENDING') AS pending_orders,
        count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
        {total("if(status = 'COMPLETED', net_revenue, NULL)")} AS completed_revenue,
        {total("if(status = 'PENDING', net_revenue, NULL)")} AS pending_revenue,
        {total("if(status = 'CANCELLED', net_revenue, NULL)")} AS cancelled_revenue,
        cancelled_orders / nullif(completed_orders + cancelled_orders, 0) AS cancellation_rate
    FROM {SILVER} GROUP BY country, category"""

CUSTOMER_VALUE_RANKING = f"""
    SELECT *, row_number() OVER by_value AS value_rank,
        sum(revenue) OVER by_value / nullif(sum(revenue) OVER (), 0) AS cumulative_share
    FROM (
        SELECT customer_id, {_ORDERS_AND_REVENUE},
            min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM {_SALES} GROUP BY customer_id)
    WINDOW by_value AS (ORDER BY revenue DESC, customer_id)"""

CUSTOMER_ORDER_SEQUENCE = f"""
    SELECT order_id, customer_id, order_date, row_number() OVER history AS purchase_no,
        (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
        sum(coalesce(net_revenue, 0)) OVER history AS revenue_to_date
    FROM {_DATED_SALES}
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH sales AS (
        SELECT *,
            date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
                AS cohort_month
        FROM {_DATED_SALES}),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
        count(DISTINCT customer_id) AS active_customers, {total("net_revenue")} AS revenue,
        cohort_size, active_customers / cohort_size AS retention
    FROM sales JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_size"""

# Exact baselines for validating the approximate reports.

EXACT_DISTINCT_CUSTOMERS = f"""
    SELECT
        CASE grouping(country, category)
            WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
        country, category, count(*) AS order_count, count(DISTINCT customer_id) AS customers
    FROM {_SALES} GROUP BY ROLLUP (country, category) HAVING count(*) > 0"""

EXACT_ROLLING_CUSTOMERS = f"""
    WITH sales AS {_DATED_SALES}
    SELECT days.country, days.order_date, count(*) AS orders_30_days,
        count(DISTINCT customer_id) AS customers
    FROM (SELECT DISTINCT country, order_date FROM sales) AS days
    JOIN sales ON sales.country IS NOT DISTINCT FROM days.country
        AND sales.order_date BETWEEN days.order_date - 29 AND days.order_date
    GROUP BY ALL"""

SORTED_ORDER_VALUES = f"""
    SELECT country, list(net_revenue ORDER BY net_revenue) AS order_values
    FROM {_SALES} WHERE net_revenue IS NOT NULL GROUP BY country"""
