"""DuckDB reference queries that give the tests each streaming job's expected final output."""

from orderstrata.changes.sql import TIMESTAMPED_UPDATES
from orderstrata.operators.sql import (
    HAS_REQUIRED_KEYS,
    LATEST_UPDATES,
    ORDER,
    VALID_STATUS,
    enrich,
    gold,
    total,
)

STREAM_SILVER_UPSERT = f"""
    SELECT {ORDER}, total_revenue, discount, net_revenue, update_id, updated_at
    FROM {LATEST_UPDATES}"""

STREAM_GOLD_SUMMARY = f"SELECT * FROM {gold(LATEST_UPDATES)}"

STREAM_HOURLY_ACTIVITY = f"""
    SELECT date_trunc('hour', updated_at) AS hour_start, country, status,
        count(*) AS update_count, {total("net_revenue")} AS update_value
    FROM {TIMESTAMPED_UPDATES} GROUP BY ALL"""

STREAM_QUALITY_MONITOR = f"""
    SELECT sent_date, verdict, count(*) AS row_count
    FROM (
        SELECT sent_at::DATE AS sent_date,
            CASE
                WHEN row_number() OVER (PARTITION BY update_id) > 1 THEN 'repeated'
                WHEN NOT ({HAS_REQUIRED_KEYS}) THEN 'null_key'
                WHEN ({VALID_STATUS}) IS NOT TRUE THEN 'invalid_status'
                WHEN net_revenue < 0 THEN 'negative_revenue'
                ELSE 'accepted'
            END AS verdict
        FROM {enrich("order_updates")})
    GROUP BY ALL"""

STREAM_PENDING_OVERDUE = f"""
    WITH updates AS {TIMESTAMPED_UPDATES},
    pending AS (
        SELECT order_id, min(updated_at) AS pending_since,
            pending_since + INTERVAL 72 HOURS AS due_at
        FROM updates WHERE status = 'PENDING' GROUP BY order_id),
    waits AS (
        SELECT *, (
            SELECT min(updated_at) FROM updates
            WHERE order_id = pending.order_id AND status <> 'PENDING'
                AND updated_at >= pending_since) AS settled_at
        FROM pending)
    SELECT * FROM waits
    WHERE settled_at > due_at
        OR (settled_at IS NULL AND due_at < (SELECT max(updated_at) FROM updates))"""
