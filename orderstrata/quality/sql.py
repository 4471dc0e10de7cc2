"""DuckDB reference queries that the tests use to validate the data quality reports."""

from orderstrata.operators.sql import (
    CLEAN_ORDERS_ANY_CASE,
    DAILY_SILVER,
    ORDER,
    SILVER,
    VALID_STATUS,
    as_date,
    enrich,
    gold,
    silver,
    standard,
    standardise,
    total,
    filter_valid,
)
from orderstrata.schemas import ORDER_COLUMNS, TEXT_COLUMNS
from orderstrata.sources.sql import PARSED_FILES


def unpivot_columns(relation: str, columns: tuple[str, ...]) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and a ``text`` value."""
    selects = (
        f"SELECT '{c}' AS column_name, {c}::VARCHAR AS text FROM {relation}"
        for c in columns
    )
    return f"({' UNION ALL '.join(selects)})"


CHECK_MIN_ROWS = """
    SELECT export_date, count(*) AS row_count, 100::BIGINT AS min_rows, count(*) >= 100 AS passed
    FROM daily_exports GROUP BY export_date"""

CHECK_NOT_NULL = """
    WITH counts(column_no, column_name, null_count) AS (
        SELECT 1, 'order_id', count(*) FROM raw_orders WHERE order_id IS NULL
        UNION ALL SELECT 2, 'customer_id', count(*) FROM raw_orders WHERE customer_id IS NULL
        UNION ALL SELECT 3, 'product', count(*) FROM raw_orders WHERE product IS NULL
        UNION ALL SELECT 4, 'status', count(*) FROM raw_orders WHERE status IS NULL)
    SELECT *, null_count = 0 AS passed,
        column_no IS NOT DISTINCT FROM min(column_no) FILTER (null_count > 0) OVER () AS stops_run
    FROM counts"""

CHECK_UNIQUE_KEY = """
    SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
        row_count - distinct_keys AS duplicate_rows, duplicate_rows = 0 AS passed
    FROM (SELECT count(*) AS copies FROM raw_orders GROUP BY order_id)"""

CHECK_ALLOWED_VALUES = f"""
    SELECT status AS unexpected_value, count(*) AS row_count,
        (sum(count(*)) OVER ())::BIGINT AS invalid_rows
    FROM raw_orders WHERE NOT {VALID_STATUS} GROUP BY status"""

CHECK_NON_NEGATIVE_REVENUE = f"""
    SELECT count(*) AS row_count,
        count(*) FILTER (net_revenue < 0) AS negative_rows,
        count(*) FILTER (net_revenue = 0) AS zero_rows,
        count(*) FILTER (net_revenue IS NULL) AS null_rows,
        negative_rows = 0 AS passed
    FROM {enrich("raw_orders")}"""

SILVER_QUALITY_GATE = f"""
    WITH counts AS (
        SELECT export_date, [
            count(present),
            count(present) - count(order_id),
            count(present) - count(customer_id),
            count(present) - count(product),
            count(present) - count(status),
            count(present) - count(DISTINCT order_id),
            count(*) FILTER (status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')),
            count(*) FILTER (net_revenue < 0)] AS figures
        FROM (SELECT DISTINCT export_date FROM daily_exports)
        LEFT JOIN (SELECT *, true AS present FROM {DAILY_SILVER}) USING (export_date)
        GROUP BY export_date),
    checks(check_no, check_name, column_name) AS (VALUES
        (1, 'min_rows', NULL), (2, 'not_null', 'order_id'), (3, 'not_null', 'customer_id'),
        (4, 'not_null', 'product'), (5, 'not_null', 'status'), (6, 'unique', 'order_id'),
        (7, 'allowed_values', 'status'), (8, 'non_negative', 'net_revenue')),
    verdicts AS (
        SELECT export_date, checks.*, figures[check_no] AS observed,
            if(check_no = 1, observed >= 100, observed = 0) AS passed
        FROM counts, checks)
    SELECT *,
        check_no IS NOT DISTINCT FROM
            min(check_no) FILTER (NOT passed) OVER (PARTITION BY export_date) AS stops_run
    FROM verdicts"""

QUALITY_RULE_REPORT = f"""
    WITH silver AS (SELECT {ORDER}, net_revenue FROM {SILVER}),
    layer_columns AS (
        SELECT 'bronze' AS layer, column_name, column_type FROM (DESCRIBE raw_orders)
        UNION ALL SELECT 'silver', column_name, column_type FROM (DESCRIBE SELECT * FROM silver)),
    layer_cells AS (
        SELECT 'bronze' AS layer, true AS present, * FROM {unpivot_columns("raw_orders", ORDER_COLUMNS)}
        UNION ALL SELECT 'silver', true, * FROM {unpivot_columns("silver", (*ORDER_COLUMNS, "net_revenue"))}),
    counts AS (
        SELECT rule_name, layer, step_no, check_name, min_rows,
            CASE
                WHEN check_name = 'min_rows' AND min_rows IS NOT NULL THEN CASE layer
                    WHEN 'bronze' THEN (SELECT count(*) FROM raw_orders)
                    WHEN 'silver' THEN (SELECT count(*) FROM silver) END
                WHEN column_type IS NULL THEN NULL
                WHEN check_name = 'not_null' THEN count(present) - count(text)
                WHEN check_name = 'unique'
                    THEN count(present) - count(DISTINCT [text]) FILTER (present)
                WHEN check_name = 'allowed_values' AND column_type = 'VARCHAR'
                        AND allowed_values IS NOT NULL
                    THEN count(text) - count(*) FILTER (list_contains(allowed_values, text))
                WHEN check_name = 'non_negative' AND column_type NOT IN ('VARCHAR', 'DATE')
                    THEN count(*) FILTER (text LIKE '-%')
            END AS observed
        FROM quality_rules
        LEFT JOIN layer_columns USING (layer, column_name)
        LEFT JOIN layer_cells USING (layer, column_name)
        GROUP BY rule_name, layer, step_no, check_name, min_rows, allowed_values, column_type),
    verdicts AS (
        SELECT *, if(check_name = 'min_rows', observed >= min_rows, observed = 0) IS TRUE AS passed
        FROM counts)
    SELECT rule_name, layer, observed, passed,
        NOT passed AND
            row_number() OVER (PARTITION BY layer ORDER BY passed, step_no, rule_name) = 1
            AS stops_run
    FROM verdicts"""

NEGATIVE_REVENUE_ORDERS = f"""
    WITH silver AS {DAILY_SILVER}
    SELECT bad.export_date, bad.order_id, bad.product, bad.quantity, bad.unit_price,
        bad.net_revenue, max(good.export_date) AS last_good_export,
        arg_max(good.unit_price, good.export_date) AS last_good_price
    FROM silver AS bad
    LEFT JOIN silver AS good ON good.order_id = bad.order_id
        AND good.export_date < bad.export_date AND good.net_revenue >= 0
    WHERE bad.net_revenue < 0
    GROUP BY ALL"""

STATUS_FILTER_LOSS = f"""
    SELECT country, count(*) AS completed_orders, count(*) FILTER (recovered) AS lost_orders,
        {total("if(recovered, net_revenue, NULL)")} AS lost_revenue
    FROM {enrich(f"({CLEAN_ORDERS_ANY_CASE})")}
    WHERE status = 'COMPLETED' GROUP BY country"""

_VARYING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)" for c in ORDER_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
    SELECT order_id, count(*) AS row_count, count(DISTINCT ({ORDER})) AS version_count,
        concat_ws(',', {_VARYING_COLUMNS}) AS differing_columns,
        min(net_revenue) AS min_net_revenue, max(net_revenue) AS max_net_revenue
    FROM {enrich(standardise(filter_valid("raw_orders")))}
    GROUP BY order_id HAVING version_count > 1"""

DOUBLE_SUBMITTED_ORDERS = f"""
    SELECT order_id, customer_id, order_date,
        min(order_id) OVER alike AS first_order_id, count(*) OVER alike AS group_size
    FROM {SILVER}
    WHERE status <> 'CANCELLED'
        AND quantity IS NOT NULL AND unit_price IS NOT NULL AND order_date IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, product, quantity, unit_price, order_date, country)
    QUALIFY order_id > first_order_id"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
        count(*) FILTER (trim({c}::VARCHAR, ' ') = '') AS blank_count,
        count(DISTINCT {c}) AS distinct_count,
        min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value,
        max(if(typeof({c}) = 'VARCHAR', length({c}::VARCHAR), NULL))::INTEGER AS max_length
    FROM raw_orders""" for c in ORDER_COLUMNS)

ORDER_DATE_FAILURES = f"""
    SELECT
        regexp_replace(regexp_replace(order_date, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g')
            AS shape,
        count(*) AS row_count, count(DISTINCT order_date) AS distinct_values,
        min(order_date) AS example
    FROM raw_orders WHERE order_date IS NOT NULL AND {as_date("order_date")} IS NULL
    GROUP BY shape"""

TEXT_SPELLING_VARIANTS = f"""
    WITH spellings AS (
        SELECT column_name, text, count(*) AS n FROM {unpivot_columns("raw_orders", TEXT_COLUMNS)}
        WHERE text IS NOT NULL GROUP BY ALL)
    SELECT column_name, {standard("text")} AS standard_value, count(*) AS spelling_count,
        sum(n)::BIGINT AS row_count, first(text ORDER BY n DESC, text) AS usual_spelling,
        row_count - max(n) AS other_rows
    FROM spellings GROUP BY 1, 2 HAVING spelling_count > 1"""

EXACT_ORDER_COUNTS = """
    SELECT export_date, count(*) AS row_count, count(DISTINCT [order_id]) AS orders
    FROM daily_exports GROUP BY export_date"""

EXACT_KEY_COUNTS = f"""
    SELECT column_name, text AS key_value, count(*) AS row_count
    FROM {unpivot_columns("raw_orders", ("order_id", "customer_id", "product", "country"))}
    WHERE text IS NOT NULL GROUP BY ALL"""

CSV_HEADER_VALIDATION = f"""
    WITH compared AS (
        SELECT file_name, names, {list(ORDER_COLUMNS)} AS expected,
            list_filter(expected, lambda name: NOT list_contains(names, name)) AS missing,
            list_filter(names, lambda name, place:
                NOT list_contains(expected, name) OR list_position(names, name) < place)
                AS unexpected
        FROM {PARSED_FILES})
    SELECT file_name,
        array_to_string(missing, ',') AS missing_columns,
        array_to_string(unexpected, ',') AS unexpected_columns,
        CASE
            WHEN len(names) = 0 THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(unexpected) > 0 THEN 'extra_columns'
            WHEN names <> expected THEN 'reordered'
            ELSE 'exact'
        END AS verdict
    FROM compared"""

CSV_INGEST_METRICS = f"""
    SELECT file_name, len(header)::INTEGER AS column_count, len(data_records) AS row_count,
        len(list_filter(data_records, lambda fields: len(fields) <> len(header))) AS ragged_rows,
        if(len(data_records) > 0, nullif(first_value(file_name) OVER copies, file_name), NULL)
            AS copy_of
    FROM {PARSED_FILES}
    WINDOW copies AS (PARTITION BY file_text ORDER BY landed_at, file_name)"""

CSV_SCHEMA_INFERENCE = rf"""
    WITH files AS {PARSED_FILES},
    headers AS (
        SELECT file_name, generate_subscripts(header, 1)::INTEGER AS column_no,
            unnest(header) AS column_name
        FROM files),
    texts AS (
        SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS is_whole
        FROM (
            SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS column_no,
                unnest(fields) AS text
            FROM (SELECT file_name, unnest(data_records) AS fields FROM files))
        WHERE text <> '')
    SELECT file_name, column_no, column_name, count(text) AS value_count,
        CASE
            WHEN count(text) = 0 THEN 'string'
            WHEN bool_and(is_whole AND try_cast(text AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(is_whole AND length(ltrim(text, '+-')) <= 38) THEN 'decimal'
            WHEN bool_and(
                regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            WHEN bool_and({as_date("text")} IS NOT NULL) THEN 'date'
            ELSE 'string'
        END AS inferred_type
    FROM headers LEFT JOIN texts USING (file_name, column_no)
    GROUP BY ALL"""

PRICE_OUTLIERS = f"""
    WITH priced AS (SELECT order_id, product, unit_price FROM {SILVER} WHERE unit_price NOTNULL),
    medians AS (
        SELECT product, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
        FROM priced GROUP BY product HAVING count(*) >= 5)
    SELECT priced.*, median_price, if(unit_price > median_price, 'high', 'low') AS direction
    FROM priced JOIN medians USING (product)
    WHERE median_price > 0 AND (unit_price >= 5 * median_price OR 5 * unit_price <= median_price)"""

ORDER_ID_GAPS = """
    SELECT previous + 1 AS first_missing, order_id - 1 AS last_missing,
        (order_id::HUGEINT - previous - 1)::DECIMAL(20, 0) AS missing_ids
    FROM (
        SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS previous
        FROM raw_orders WHERE order_id <> 0)
    WHERE missing_ids > 0"""

_MISMATCHED_COLUMNS = ", ".join(
    f"if(found.{c} IS DISTINCT FROM recorded.{c}, '{c}', NULL)" for c in ORDER_COLUMNS
)

EXPORT_HISTORY_MISMATCHES = f"""
    SELECT export_date, order_id,
        CASE
            WHEN recorded.status IS NULL THEN 'missing'
            WHEN found.status = 'PENDING' AND concat({_MISMATCHED_COLUMNS}) = 'status' THEN 'settled'
            ELSE 'different'
        END AS finding,
        if(finding <> 'missing', concat_ws(',', {_MISMATCHED_COLUMNS}), NULL) AS differing_columns,
        found.net_revenue, recorded.net_revenue AS recorded_net_revenue
    FROM {DAILY_SILVER} AS found LEFT JOIN {SILVER} AS recorded USING (order_id)
    WHERE differing_columns IS DISTINCT FROM ''"""

REPAIRED_ORDERS = rf"""
    WITH usual AS (
        SELECT {standard("category")} AS meant, first(category ORDER BY n DESC, category) AS text
        FROM (SELECT category, count(*) AS n FROM raw_orders GROUP BY category) GROUP BY meant),
    repairs AS (
        SELECT raw_orders.*, usual.text AS new_category, trim(order_date, ' ') AS bare,
            CASE
                WHEN regexp_full_match(bare, '\d{{4}}-\d\d?-\d\d?([ T]\d\d:\d\d:\d\d)?')
                    THEN try_strptime(regexp_extract(bare, '[\d-]+'), '%Y-%m-%d')
                WHEN regexp_full_match(bare, '\d{{8}}|\d\d[./]\d\d[./]\d{{4}}')
                    THEN try_strptime(bare, ['%Y%m%d', '%d.%m.%Y', '%m/%d/%Y'])
            END::DATE::VARCHAR AS new_date,
            CASE {standard("status")}
                WHEN 'COMPLETED' THEN 'Completed'
                WHEN 'PENDING' THEN 'Pending'
                WHEN 'CANCELLED' THEN 'Cancelled'
            END AS new_status
        FROM raw_orders LEFT JOIN usual ON meant = {standard("category")})
    SELECT order_id, customer_id, product, new_category AS category, quantity, unit_price,
        coalesce(new_date, order_date) AS order_date, country,
        coalesce(new_status, status) AS status,
        concat_ws(',',
            if(new_category <> repairs.category, 'category', NULL),
            if(new_date <> repairs.order_date, 'order_date', NULL),
            if(new_status <> repairs.status, 'status', NULL)) AS repaired_columns
    FROM repairs"""

REPAIRED_GOLD_SUMMARY = f"SELECT * FROM {gold(silver(f'({REPAIRED_ORDERS})'))}"
