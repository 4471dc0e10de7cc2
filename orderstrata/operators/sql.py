"""Reference DuckDB SQL for the core queries, used to compute expected results in tests.

The functions return subqueries that other packages use to build their SQL statements.
"""

ORDER = "order_id, customer_id, product, category, quantity, unit_price, order_date, country, status"
HAS_REQUIRED_KEYS = (
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND product IS NOT NULL"
)
VALID_STATUS = "status IN ('Completed', 'Pending', 'Cancelled')"
DEDUPE_SORT_ORDER = ", ".join(f"{column} NULLS FIRST" for column in ORDER.split(", "))


def standard(expr: str) -> str:
    """Uppercase and trim text. DuckDB's ``upper`` doesn't expand Latin letters such as sharp s."""
    for letter in map(chr, range(0x250)):
        if len(letter.upper()) > 1:
            expr = f"replace({expr}, '{letter}', '{letter.upper()}')"
    return f"trim(upper({expr}), ' ')"


def as_date(expr: str) -> str:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def total(amount: str) -> str:
    """Sum a monetary amount, defaulting to 0 when there are no non-null values."""
    return f"coalesce(sum({amount}), 0)::DECIMAL(38, 2)"


def filter_valid(relation: str) -> str:
    """Select rows with all required keys and a valid status."""
    return f"(SELECT * FROM {relation} WHERE {HAS_REQUIRED_KEYS} AND {VALID_STATUS})"


def standardise(relation: str) -> str:
    """Standardise product, country and status, and parse the order date."""
    return f"""(
        SELECT * REPLACE (
            {standard("product")} AS product, {standard("country")} AS country,
            {standard("status")} AS status, {as_date("order_date")} AS order_date)
        FROM {relation})"""


def least(relation: str, keys: str = "order_id") -> str:
    """Deduplicate by ``keys``, keeping the first row in ``DEDUPE_SORT_ORDER``."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {DEDUPE_SORT_ORDER}) = 1)"""


def enrich(relation: str) -> str:
    """Add the revenue columns using the standard business rules."""
    return f"""(
        SELECT *,
            (quantity::HUGEINT * unit_price)::DECIMAL(24, 2) AS total_revenue,
            if(category = 'Electronics', total_revenue * 0.10, 0)::DECIMAL(26, 4) AS discount,
            round(total_revenue - discount, 2)::DECIMAL(24, 2) AS net_revenue
        FROM {relation})"""


def silver(relation: str, keys: str = "order_id") -> str:
    """Filter, standardise, deduplicate and enrich raw rows to produce Silver."""
    return enrich(least(standardise(filter_valid(relation)), keys))


# Decimal division returns a double, so the average is rounded using integer cents.
GOLD_MEASURES = """
    sum(net_revenue)::DECIMAL(38, 2) AS total_revenue,
    sum(quantity)::BIGINT AS units_sold,
    count(*) AS order_count,
    (sign(sum(net_revenue))
        * (((200 * abs(sum(net_revenue)))::HUGEINT + count(*)) // (2 * count(*)))
        * 0.01)::DECIMAL(24, 2) AS avg_order_value"""


def gold(orders: str, keys: str = "country, product, category") -> str:
    """Aggregate completed Silver orders into the Gold summary."""
    return f"""(
        SELECT {keys}, {GOLD_MEASURES} FROM {orders} WHERE status = 'COMPLETED' GROUP BY {keys})"""


def stored_gold(orders: str, keys: str = "country, product, category") -> str:
    """Select Gold as read back from its country partitions, where an empty country becomes null."""
    return (
        f"(SELECT * REPLACE (nullif(country, '') AS country) FROM {gold(orders, keys)})"
    )


SILVER = silver("raw_orders")

DAILY_SILVER = silver("daily_exports", "export_date, order_id")

VALID_UPDATES = enrich(
    standardise(filter_valid("(SELECT DISTINCT * FROM order_updates)"))
)

LATEST_UPDATES = f"""(
    SELECT * FROM {VALID_UPDATES}
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1)"""

VALID_ORDER_ROWS = f"SELECT * FROM {filter_valid('raw_orders')}"

STANDARDISE_ORDERS = f"SELECT * FROM {standardise('raw_orders')}"

DEDUPE_ORDERS = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS copies FROM raw_orders)
    SELECT * FROM {least("counted")}"""

CLEAN_ORDERS = f"SELECT {ORDER} FROM {SILVER}"

CLEAN_ORDERS_ANY_CASE = f"""
    WITH keyed AS (SELECT * FROM raw_orders WHERE {HAS_REQUIRED_KEYS}),
    kept AS (
        SELECT * FROM {standardise("keyed")} WHERE status IN ('COMPLETED', 'PENDING', 'CANCELLED'))
    SELECT *, order_id NOT IN (SELECT order_id FROM {filter_valid("raw_orders")}) AS recovered
    FROM {least("kept")}"""

ENRICH_ORDERS = f"SELECT * FROM {enrich('raw_orders')}"

COMPLETED_ORDERS = f"SELECT * FROM {SILVER} WHERE status = 'COMPLETED'"

GOLD_SUMMARY_RANKED = f"""
    SELECT
        row_number() OVER (
            ORDER BY total_revenue DESC NULLS LAST,
                country NULLS FIRST, product NULLS FIRST, category NULLS FIRST) AS revenue_rank,
        *
    FROM {gold(SILVER)}"""
