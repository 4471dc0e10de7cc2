"""DuckDB reference queries that give the tests the expected output of each batch job."""

from orderstrata.operators.sql import (
    DAILY_SILVER,
    HAS_REQUIRED_KEYS,
    DEDUPE_SORT_ORDER,
    LATEST_UPDATES,
    ORDER,
    SILVER,
    VALID_STATUS,
    VALID_UPDATES,
    gold,
    least,
    silver,
    standard,
    standardise,
    stored_gold,
    total,
    filter_valid,
)
from orderstrata.schemas import ORDER_COLUMNS
from orderstrata.sources.sql import LANDED_RECORDS, LINE_RECORDS, PARSED_FILES

TRANSFORM_STAGE = f"SELECT * FROM {SILVER}"

QUALITY_STAGE = f"""
    WITH silver AS {SILVER},
    counts(check_no, check_name, column_name, observed) AS (
        SELECT 1, 'min_rows', NULL, count(*) FROM silver
        UNION ALL SELECT 2, 'not_null', 'order_id', count(*) FROM silver WHERE order_id IS NULL
        UNION ALL SELECT 3, 'not_null', 'product', count(*) FROM silver WHERE product IS NULL
        UNION ALL SELECT 4, 'not_null', 'status', count(*) FROM silver WHERE status IS NULL
        UNION ALL
        SELECT 5, 'non_negative', 'net_revenue', count(*) FROM silver WHERE net_revenue < 0)
    SELECT *, if(check_no = 1, observed >= 100, observed = 0) AS passed FROM counts"""

LOAD_STAGE = f"SELECT * FROM {stored_gold(SILVER)}"

GOLD_COUNTRY_READ = f"{LOAD_STAGE} WHERE country IN ('VELDORIA', 'MARNESK/SOUTH', '02')"

LAYER_METRICS = f"""
    WITH silver AS {SILVER}
    SELECT source_rows, 9 AS source_columns, silver_rows, source_rows - silver_rows AS dropped_rows,
        completed_rows, gold_rows
    FROM (SELECT
        (SELECT count(*) FROM raw_orders) AS source_rows,
        (SELECT count(*) FROM silver) AS silver_rows,
        (SELECT count(*) FROM silver WHERE status = 'COMPLETED') AS completed_rows,
        (SELECT count(*) FROM {gold("silver")}) AS gold_rows)"""

REPROCESS_WITH_RULE_SETS = f"""
    WITH kept AS (
        SELECT * FROM raw_orders JOIN business_rules ON list_contains(valid_statuses, status)
        WHERE {HAS_REQUIRED_KEYS}),
    priced AS (
        SELECT *, round(
            quantity::HUGEINT * unit_price
                * if(category = discount_category, 1 - discount_rate, 1), 2) AS net_revenue
        FROM {least(standardise("kept"), "rule_set, order_id")})
    SELECT * FROM {gold("priced", "rule_set, country, product, category")}"""

REJECTED_ROWS_QUARANTINE = f"""
    WITH candidates AS (SELECT *, struct_pack({ORDER}) AS raw FROM {filter_valid("raw_orders")}),
    duplicates AS (
        SELECT raw FROM {standardise("candidates")}
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY {DEDUPE_SORT_ORDER}, raw.product, raw.order_date NULLS FIRST, raw.country) > 1)
    SELECT raw.*, 'duplicate' AS reason FROM duplicates
    UNION ALL
    SELECT *,
        CASE
            WHEN order_id IS NULL THEN 'null_order_id'
            WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN product IS NULL THEN 'null_product'
            ELSE 'invalid_status'
        END
    FROM raw_orders WHERE ({HAS_REQUIRED_KEYS} AND {VALID_STATUS}) IS NOT TRUE"""

LAYER_RECONCILIATION = f"""
    WITH fates AS (
        SELECT {standard("country")} AS country, reason AS fate, NULL AS revenue
        FROM ({REJECTED_ROWS_QUARANTINE})
        UNION ALL
        SELECT country, 'silver ' || status, if(status = 'COMPLETED', net_revenue, NULL)
        FROM {SILVER})
    SELECT nullif(country, '') AS country,
        count(*) AS bronze_rows,
        count(*) FILTER (fate LIKE 'null%') AS null_key_rows,
        count(*) FILTER (fate = 'invalid_status') AS bad_status_rows,
        count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
        count(*) FILTER (fate LIKE 'silver%') AS silver_rows,
        count(*) FILTER (fate = 'silver COMPLETED') AS completed_orders,
        {total("revenue")} AS silver_revenue,
        completed_orders AS gold_orders,
        silver_revenue AS gold_revenue
    FROM fates GROUP BY 1"""

CSV_MALFORMED_QUARANTINE = f"""
    SELECT * FROM (
        SELECT file_name, line_no, line_text,
            CASE
                WHEN line_text = header THEN 'repeated_header'
                WHEN len(fields) < 9 THEN 'too_few_fields'
                WHEN len(fields) > 9 THEN 'too_many_fields'
                WHEN fields[1] <> '' AND order_id IS NULL THEN 'bad_order_id'
                WHEN fields[2] <> '' AND customer_id IS NULL THEN 'bad_customer_id'
                WHEN fields[5] <> '' AND quantity IS NULL THEN 'bad_quantity'
                WHEN fields[6] <> '' AND unit_price IS NULL THEN 'bad_unit_price'
            END AS reason
        FROM {LINE_RECORDS}
        LEFT JOIN (SELECT file_name, line_text AS header FROM order_csv_lines WHERE line_no = 1)
            USING (file_name))
    WHERE reason IS NOT NULL"""

ADMITTED_LANDED_ORDERS = f"""
    SELECT * FROM {LANDED_RECORDS}
    WHERE file_name IN (
        SELECT first(file_name ORDER BY landed_at, file_name) FROM {PARSED_FILES}
        WHERE list_has_all(names, {list(ORDER_COLUMNS)}) GROUP BY file_text)"""

RERUN_OVERWRITE = f"""
    WITH latest AS (
        SELECT * FROM {DAILY_SILVER}
        WHERE export_date = (SELECT max(export_date) FROM daily_exports))
    SELECT * FROM {stored_gold("latest")}"""

DAILY_RUN_OUTCOMES = f"""
    WITH counts AS (
        SELECT export_date, source_rows,
            count(order_id) AS silver_rows,
            count(*) FILTER (net_revenue < 0) AS negative_rows,
            count(*) FILTER (status = 'COMPLETED') AS completed_rows,
            count(DISTINCT (country, product, category)) FILTER (status = 'COMPLETED') AS groups
        FROM (SELECT export_date, count(*) AS source_rows FROM daily_exports GROUP BY ALL)
        LEFT JOIN {DAILY_SILVER} USING (export_date)
        GROUP BY ALL)
    SELECT * EXCLUDE (groups),
        CASE
            WHEN silver_rows < 100 THEN 'min_rows'
            WHEN negative_rows > 0 THEN 'non_negative'
            WHEN completed_rows = 0 THEN 'no_completed'
            ELSE 'published'
        END AS outcome,
        if(outcome = 'published', groups, NULL) AS gold_rows
    FROM counts"""

DAILY_RUN_LAST_GOOD_GOLD = f"""
    WITH published AS (SELECT export_date FROM ({DAILY_RUN_OUTCOMES}) WHERE outcome = 'published'),
    last_good AS (
        SELECT * FROM {DAILY_SILVER} WHERE export_date = (SELECT max(export_date) FROM published))
    SELECT * FROM {stored_gold("last_good", "export_date, country, product, category")}"""

RUN_CHECK_LOG = f"""
    WITH checks(check_no, check_name, column_name) AS (VALUES
        (1, 'min_rows', NULL), (2, 'not_null', 'order_id'), (3, 'not_null', 'customer_id'),
        (4, 'not_null', 'product'), (5, 'not_null', 'status'), (6, 'unique', 'order_id'),
        (7, 'allowed_values', 'status'), (8, 'non_negative', 'net_revenue'),
        (9, 'has_completed', 'status'))
    SELECT export_date, checks.*,
        CASE check_no
            WHEN 1 THEN silver_rows WHEN 8 THEN negative_rows WHEN 9 THEN completed_rows ELSE 0
        END AS observed,
        CASE check_no
            WHEN 1 THEN observed >= 100 WHEN 9 THEN observed > 0 ELSE observed = 0
        END AS passed
    FROM ({DAILY_RUN_OUTCOMES}) JOIN checks
        ON check_no <= CASE outcome WHEN 'min_rows' THEN 1 WHEN 'non_negative' THEN 8 ELSE 9 END"""

SCHEDULED_RUN_HISTORY = f"""
    WITH days AS (
        SELECT *, outcome IN ('min_rows', 'non_negative') AS check_failed,
            last_value(gold_rows IGNORE NULLS) OVER so_far AS stored_gold,
            max(export_date) FILTER (outcome = 'published') OVER so_far AS gold_export
        FROM ({DAILY_RUN_OUTCOMES}) WINDOW so_far AS (ORDER BY export_date))
    SELECT export_date, 'extract' AS stage, 'succeeded' AS state, source_rows AS stored_rows,
        export_date AS stored_export
    FROM days
    UNION ALL SELECT export_date, 'transform', 'succeeded', silver_rows, export_date FROM days
    UNION ALL
    SELECT export_date, 'check', if(check_failed, 'failed', 'succeeded'), silver_rows, export_date
    FROM days
    UNION ALL
    SELECT export_date, 'load',
        if(check_failed, 'skipped', if(outcome = 'published', 'succeeded', 'failed')),
        stored_gold, gold_export
    FROM days"""

BRONZE_AUDIT_TRAIL = f"""
    SELECT order_id, min(export_date) AS first_export, max(export_date) AS last_export,
        count(DISTINCT export_date) AS export_count, count(*) AS row_count,
        count(DISTINCT ({ORDER})) AS version_count
    FROM daily_exports GROUP BY order_id"""

SILVER_UPSERT = f"""
    WITH history AS {SILVER}, newest AS {LATEST_UPDATES}
    SELECT {ORDER}, total_revenue, discount, net_revenue, update_id,
        if(order_id IN (SELECT order_id FROM history), 'updated', 'inserted') AS merge_action
    FROM newest
    UNION ALL
    SELECT *, NULL, 'untouched' FROM history WHERE order_id NOT IN (SELECT order_id FROM newest)"""

# The stored row count depends on how updates are batched, so that column is omitted.
SILVER_COMPACTION_TOTALS = f"""
    WITH phases(phase, sent_before) AS (VALUES
        ('merged', DATE '2025-02-01'), ('compacted', DATE '2025-02-01'),
        ('resumed', DATE 'infinity')),
    versions AS (
        SELECT order_id, net_revenue, update_id, updated_at, sent_at FROM {VALID_UPDATES}
        UNION ALL SELECT order_id, net_revenue, NULL, NULL, DATE '-infinity' FROM {SILVER}),
    newest AS (
        SELECT * FROM phases LEFT JOIN versions ON sent_at < sent_before
        QUALIFY row_number() OVER (
            PARTITION BY phase, order_id
            ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1)
    SELECT phase, count(order_id) AS order_count, count(update_id) AS updated_orders,
        {total("net_revenue")} AS net_revenue
    FROM newest GROUP BY phase"""

GOLD_INCREMENTAL_REFRESH = f"SELECT * FROM {stored_gold(f'({SILVER_UPSERT})')}"

ALL_CHANNELS_GOLD = f"""
    WITH bronze AS (
        SELECT 'web_shop' AS channel, {ORDER} FROM raw_orders
        UNION ALL SELECT 'csv_channel', {ORDER} FROM {LINE_RECORDS}
        UNION ALL SELECT 'stores', {ORDER} FROM {LANDED_RECORDS}),
    silver AS {silver("bronze", "channel, order_id")}
    SELECT * FROM {stored_gold("silver", "channel, country, product, category")}"""
