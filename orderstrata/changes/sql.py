"""Reference DuckDB SQL for the change reports, used by the tests to compute expected results."""

from orderstrata.operators.sql import DAILY_SILVER, ORDER, SILVER, VALID_UPDATES, total
from orderstrata.schemas import ORDER_COLUMNS

TIMESTAMPED_UPDATES = f"(SELECT * FROM {VALID_UPDATES} WHERE updated_at IS NOT NULL)"

_EXPORT_PAIRS = """(
    SELECT lag(export_date) OVER (ORDER BY export_date) AS earlier, export_date AS later
    FROM (SELECT DISTINCT export_date FROM daily_exports) QUALIFY earlier IS NOT NULL)"""

_DIFFERING_COLUMNS = ", ".join(
    f"if(was.{c} IS DISTINCT FROM now.{c}, '{c}', NULL)" for c in ORDER_COLUMNS
)

EXPORT_ORDER_CHANGES = f"""
    WITH silver AS {DAILY_SILVER}, pairs AS {_EXPORT_PAIRS},
    compared AS (
        SELECT later AS export_date, order_id,
            CASE WHEN was.status IS NULL THEN 'added' WHEN now.status IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
            was.status AS old_status, now.status AS new_status,
            concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
        FROM (SELECT * FROM silver JOIN pairs ON export_date = earlier) AS was
        FULL JOIN (SELECT * FROM silver JOIN pairs ON export_date = later) AS now
            USING (later, order_id))
    SELECT * EXCLUDE (differing), if(change_type = 'changed', differing, NULL) AS changed_columns
    FROM compared WHERE differing <> ''"""

GOLD_RESTATEMENTS = f"""
    WITH sides AS (
        SELECT later, export_date = later AS is_new, country, product, category, net_revenue
        FROM {DAILY_SILVER} JOIN {_EXPORT_PAIRS} ON export_date IN (earlier, later)
        WHERE status = 'COMPLETED')
    SELECT later AS export_date, country, product, category,
        count(*) FILTER (NOT is_new) AS old_orders, count(*) FILTER (is_new) AS new_orders,
        {total("if(is_new, NULL, net_revenue)")} AS old_revenue,
        {total("if(is_new, net_revenue, NULL)")} AS new_revenue,
        new_revenue - old_revenue AS revenue_change
    FROM sides GROUP BY 1, 2, 3, 4
    HAVING old_orders <> new_orders OR old_revenue <> new_revenue"""

EXPORT_VALUE_DRIFT = f"""
    WITH counts AS (
        SELECT later, column_name, text,
            count(*) FILTER (export_date = earlier) AS was,
            count(*) FILTER (export_date = later) AS now
        FROM (
            SELECT * FROM daily_exports
            UNPIVOT INCLUDE NULLS (text FOR column_name IN (product, category, country, status)))
        JOIN {_EXPORT_PAIRS} ON export_date IN (earlier, later)
        GROUP BY ALL),
    shares AS (
        SELECT *, now / sum(now) OVER mix - was / sum(was) OVER mix AS shift
        FROM counts WINDOW mix AS (PARTITION BY later, column_name))
    SELECT later AS export_date, column_name,
        count(*) FILTER (was = 0) AS new_values, count(*) FILTER (now = 0) AS vanished_values,
        sum(abs(shift)) / 2 AS share_shift, sum(now) / sum(was) AS row_ratio
    FROM shares GROUP BY ALL"""

ORDER_STATUS_HISTORY = f"""
    WITH runs AS (
        SELECT *,
            row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
            row_number() OVER (PARTITION BY order_id, status ORDER BY updated_at, update_id)
                AS place_in_status
        FROM {TIMESTAMPED_UPDATES})
    SELECT order_id, (row_number() OVER periods)::INTEGER AS period_no, status,
        min(updated_at) AS valid_from, lead(min(updated_at)) OVER periods AS valid_to,
        count(*) AS update_count
    FROM runs GROUP BY order_id, status, place - place_in_status
    WINDOW periods AS (PARTITION BY order_id ORDER BY min(place))"""

PENDING_BACKLOG_BY_DAY = f"""
    WITH updates AS {TIMESTAMPED_UPDATES},
    states AS (
        SELECT backlog_date, status, net_revenue
        FROM (SELECT DISTINCT updated_at::DATE AS backlog_date FROM updates)
        JOIN updates ON updated_at::DATE <= backlog_date
        QUALIFY row_number() OVER (
            PARTITION BY backlog_date, order_id ORDER BY updated_at DESC, update_id DESC) = 1)
    SELECT backlog_date, count(*) AS known_orders,
        count(*) FILTER (status = 'PENDING') AS pending_orders,
        {total("if(status = 'PENDING', net_revenue, NULL)")} AS pending_revenue
    FROM states GROUP BY backlog_date"""

LATE_UPDATE_REPORT = """
    WITH updates AS (
        SELECT update_id, order_id, sent_at, updated_at, count(*) AS sendings
        FROM order_updates GROUP BY ALL),
    judged AS (
        SELECT *, floor((epoch_us(sent_at) - epoch_us(updated_at)) / 1e6)::BIGINT AS delay,
            EXISTS (
                SELECT 1 FROM updates AS other
                WHERE other.order_id = updates.order_id AND other.sent_at < updates.sent_at
                    AND other.updated_at > updates.updated_at) AS is_overtaken
        FROM updates)
    SELECT sent_at::DATE AS sent_date, count(*) AS update_count,
        sum(sendings - 1)::BIGINT AS repeated_rows, count(*) FILTER (delay > 3600) AS late_updates,
        max(delay) AS max_delay_seconds, count(*) FILTER (is_overtaken) AS overtaken_updates
    FROM judged GROUP BY sent_date"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, to_status, count(*) AS transitions,
        avg(seconds) / 3600 AS mean_hours, max(seconds) / 3600 AS max_hours
    FROM (
        SELECT status AS from_status, floor(epoch(valid_to - valid_from)) AS seconds,
            lead(status) OVER (PARTITION BY order_id ORDER BY period_no) AS to_status
        FROM ({ORDER_STATUS_HISTORY}))
    WHERE to_status IS NOT NULL GROUP BY ALL"""

SILVER_AS_OF = f"""
    WITH changed AS (
        SELECT * FROM {VALID_UPDATES} WHERE sent_at < '2025-02-01'
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)
    SELECT {ORDER}, total_revenue, discount, net_revenue, update_id FROM changed
    UNION ALL
    SELECT *, NULL FROM {SILVER}
    WHERE order_id NOT IN (SELECT order_id FROM changed)
        AND least(order_date, (SELECT min(sent_at) FROM order_updates)) < '2025-02-01'"""
