from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from orderstrata import QualityError, build_gold, enrich_orders, gold_summary, to_silver
from orderstrata.functions.money import average_amount
from orderstrata.operators.queries import enrich_orders_float
from orderstrata.schemas import ORDER_COLUMNS, TOTAL_AMOUNT_TYPE, record
from orderstrata.sources.tables import read_table
from tests.support import assert_same_rows, column, create_dataframe, order

AMOUNT_COLUMNS = ("total_revenue", "discount", "net_revenue")
CENT = Decimal("0.01")


def test_discount_requires_exact_category_match(spark):
    categories = ["Electronics", "electronics", "Electronics ", "Garden", None]
    rows = [order(n, category=name, quantity=3) for n, name in enumerate(categories)]
    enriched = enrich_orders(create_dataframe(spark, rows))
    assert column(enriched, "discount") == {0: 3, 1: 0, 2: 0, 3: 0, 4: 0}
    assert column(enriched, "net_revenue") == {0: 27, 1: 30, 2: 30, 3: 30, 4: 30}


@pytest.mark.parametrize(
    ("quantity", "price", "rate", "expected"),
    [
        (1, "0.05", 0.1, ("0.05", "0.005", "0.05")),
        (-1, "0.05", 0.1, ("-0.05", "-0.005", "-0.05")),
        (1, "0.01", Decimal("0.5001"), ("0.01", "0.005001", "0.00")),
        (-2, "-4.00", 0, ("8", "0", "8")),
        (
            2**31 - 1,
            "9999999999.99",
            0.1,
            (
                "21474836469978525163.53",
                "2147483646997852516.353",
                "19327352822980672647.18",
            ),
        ),
    ],
)
def test_decimal_amounts_are_exact_and_rounded_once(
    spark, quantity, price, rate, expected
):
    orders = create_dataframe(spark, [order(1, quantity=quantity, unit_price=price)])
    enriched = enrich_orders(orders, rate, "Kitchen")
    assert enriched.select(*AMOUNT_COLUMNS).first() == tuple(map(Decimal, expected))


def test_null_quantity_or_price_yields_null_revenue(spark):
    rows = [order(1, quantity=None, category="Electronics"), order(2, unit_price=None)]
    enriched = enrich_orders(create_dataframe(spark, rows)).select(
        "order_id", *AMOUNT_COLUMNS
    )
    assert_same_rows(enriched, [(1, None, None, None), (2, None, Decimal(0), None)])


def test_null_discount_category_does_not_match_null_category(spark):
    enriched = enrich_orders(
        create_dataframe(spark, [order(1, category=None)]), 0.5, None
    )
    assert column(enriched, "net_revenue") == {1: 10}


@pytest.mark.parametrize(
    ("price_type", "rate", "types", "expected"),
    [
        ("bigint", 0.10, ["bigint", "double", "double"], (1998, 199.8, 1798.2)),
        ("int", 0, ["bigint", "bigint", "bigint"], (1998, 0, 1998)),
        (
            "double",
            Decimal("0.10"),
            ["double", "double", "double"],
            (1998.0, 199.8, 1798.2),
        ),
    ],
)
def test_amount_types_are_derived_from_price_type(
    spark, price_type, rate, types, expected
):
    orders = create_dataframe(spark, [order(1, quantity=2, unit_price="999")])
    orders = orders.withColumn("unit_price", col("unit_price").cast(price_type))
    amounts = enrich_orders(orders, rate, "Kitchen").select(*AMOUNT_COLUMNS)
    assert [dtype for _, dtype in amounts.dtypes] == types
    assert amounts.first() == expected


def test_raw_to_gold_with_inferred_schema(spark):
    rows = [
        (7, 70, "Camera", "Electronics", 3, 333, "2024-05-06", "Veldoria", "Completed"),
        (7, 70, "Camera", "Electronics", 3, 333, "2024-05-06", "Veldoria", "Completed"),
        (8, 80, "Tripod", "Photo", 2, 21, "2024-05-07", "Marnesk", "Completed"),
        (9, 90, "Tripod", "Photo", 1, 21, "2024-05-08", "Marnesk", None),
    ]
    gold = build_gold(to_silver(spark.createDataFrame(rows, ORDER_COLUMNS)))
    assert gold.collect() == [
        ("VELDORIA", "CAMERA", "Electronics", 899.1, 3, 1, 899.1),
        ("MARNESK", "TRIPOD", "Photo", 42.0, 2, 1, 42.0),
    ]


def test_float_revenue_is_within_half_a_cent(spark, data_dir):
    rows = enrich_orders_float(spark, data_dir).collect()
    assert len(rows) == read_table(spark, data_dir, "raw_orders").count()
    for row in rows:
        rate = 0.1 if row.category == "Electronics" else 0
        if row.quantity is None or row.unit_price is None:
            assert row[-3:] == (None, None if rate else 0, None)
        else:
            gross = row.quantity * row.unit_price
            assert (row.total_revenue, row.discount) == (gross, gross * rate)
            assert (
                abs(row.net_revenue - gross * (1 - rate)) <= 0.005 + abs(gross) * 1e-12
            )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**21), 10**21), st.integers(1, 10**12)), min_size=50
    )
)
def test_average_rounding_matches_exact_arithmetic(spark, cases):
    just_under_half_a_cent = [(500_000, 1_000_001), (-500_000, 1_000_001)]
    cases = [*cases, *just_under_half_a_cent, (1, 2), (-1, 2)]
    rows = [{"total": cents * CENT, "count": count} for cents, count in cases]
    totals = create_dataframe(
        spark, rows, record(total=TOTAL_AMOUNT_TYPE, count=LongType())
    )
    averages = totals.select("*", average_amount(col("total"), col("count"))).collect()
    with localcontext(prec=80):
        for total, count, average in averages:
            assert average == (total / count).quantize(CENT, ROUND_HALF_UP)


def test_gold_sums_net_revenue_of_completed_orders_and_sorts_descending(spark):
    rows = [
        order(1, product="Radio", category="Electronics", quantity=2),
        order(2, product="Radio", category="Electronics", quantity=None),
        order(3, product="Radio", category="Electronics", status="Pending"),
        order(4, product="Mystery", quantity=None),
        order(5, quantity=5),
    ]
    gold = build_gold(to_silver(create_dataframe(spark, rows))).drop(
        "country", "category"
    )
    assert gold.collect() == [
        ("KETTLE", 50, 5, 1, 50),
        ("RADIO", 18, 2, 2, 9),
        ("MYSTERY", None, None, 1, None),
    ]


def test_gold_preserves_floating_point_amounts(spark):
    orders = create_dataframe(spark, [order(1), order(2), order(3, quantity=0)])
    gold = gold_summary(to_silver(orders.withColumn("unit_price", lit(10.0))))
    assert gold.select("total_revenue", "avg_order_value").collect() == [(20.0, 6.67)]


def test_build_gold_raises_without_completed_orders(spark):
    with pytest.raises(QualityError, match="no order is COMPLETED"):
        build_gold(to_silver(create_dataframe(spark, [order(1, status="Pending")])))
