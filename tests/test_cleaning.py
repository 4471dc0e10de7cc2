import random
from datetime import date

import pytest
from pyspark.sql.functions import lit

from orderstrata import clean_orders, clean_orders_any_case
from orderstrata.operators.cleaning import drop_null_keys, invalid_reason, standardise
from orderstrata.operators.survivors import least_row_per_key, split_first_per_key
from orderstrata.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    get_final_plan,
    create_dataframe,
    order,
)


def test_cleaning_removes_duplicate_and_invalid_orders(spark):
    rows = [
        order(1),
        order(1),
        order(2, status="Pending"),
        order(3, status="Cancelled"),
        order(4, status=None),
    ]
    cleaned_df = clean_orders(create_dataframe(spark, rows))
    assert column(cleaned_df, "status") == {
        1: "COMPLETED",
        2: "PENDING",
        3: "CANCELLED",
    }


def test_each_invalid_row_has_rejection_reason(spark):
    rows = [
        order(None, customer_id=None),
        order(1, customer_id=None, product=None),
        order(2, product=None, status=None),
        order(3, status=None),
        order(4, status="completed"),
        order(5, status=" Completed"),
        order(
            6,
            category=None,
            quantity=None,
            unit_price=None,
            order_date=None,
            country=None,
        ),
    ]
    orders_df = create_dataframe(spark, rows)
    assert column(orders_df.withColumn("reason", invalid_reason()), "reason") == {
        None: "null_order_id",
        1: "null_customer_id",
        2: "null_product",
        3: "invalid_status",
        4: "invalid_status",
        5: "invalid_status",
        6: None,
    }
    assert set(column(clean_orders(orders_df), "status")) == {6}


def test_statuses_and_required_columns_are_configurable(spark):
    orders_df = create_dataframe(
        spark, [order(1), order(2, status="On Hold", country=None)]
    )
    assert column(clean_orders(orders_df, ["On Hold"]), "status") == {2: "ON HOLD"}
    assert clean_orders(orders_df, []).isEmpty()
    assert set(column(drop_null_keys(orders_df, ["country"]), "status")) == {1}


def test_standardise_uppercases_text_and_trims_only_spaces(spark):
    expected_by_input = {
        " Kettle  ": "KETTLE",
        "   ": "",
        "\tab\n": "\tAB\n",
        "\xa0Maß": "\xa0MASS",
    }
    rows = [
        order(1, product=text, country=text, category=text)
        for text in expected_by_input
    ]
    standardised_df = standardise(create_dataframe(spark, rows))
    assert column(standardised_df, "product", by="category") == expected_by_input
    assert column(standardised_df, "country", by="category") == expected_by_input


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_strict_iso_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    invalid_dates = [
        "2024-1-5",
        " 2024-01-15",
        "2024-01-15\n",
        "2023-02-29",
        "01/15/2024",
        "2024",
    ]
    rows = [
        order(1, order_date=text, category=text)
        for text in ["2024-02-29", *invalid_dates]
    ]
    dates = column(
        standardise(create_dataframe(spark, rows)), "order_date", by="category"
    )
    assert dates == {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid_dates)


def test_preserves_date_typed_column(spark):
    orders_df = create_dataframe(spark, [order(1)]).withColumn(
        "order_date", lit(date(2024, 5, 6))
    )
    assert column(clean_orders(orders_df), "order_date") == {1: date(2024, 5, 6)}


def test_deduplication_keeps_one_intact_valid_row_per_key(spark):
    rows = [
        order(1, customer_id=1, quantity=1, status="Refunded"),
        order(1, customer_id=2, quantity=9),
        order(1, customer_id=3, quantity=2),
        order(2, quantity=1),
        order(2, quantity=None),
    ]
    deduplicated_df = clean_orders(create_dataframe(spark, rows)).select(
        "order_id", "customer_id", "quantity"
    )
    assert_same_rows(deduplicated_df, [(1, 2, 9), (2, 1, None)])


def test_result_is_independent_of_row_order_and_partitioning(spark):
    rows = generate_edge_case_tables()["raw_orders"]
    shuffled_df = create_dataframe(
        spark, random.Random(1).sample(rows, len(rows))
    ).repartition(5)
    assert_same_rows(
        clean_orders(shuffled_df), clean_orders(create_dataframe(spark, rows))
    )


def test_only_case_insensitive_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = clean_orders_any_case(
        read_table(spark, awkward_data, "raw_orders")
    ).drop("recovered")
    assert clean_orders(cleaned_df).isEmpty()
    assert_same_rows(clean_orders_any_case(cleaned_df).drop("recovered"), cleaned_df)


def test_split_preserves_all_rows_and_matches_deduplication(
    spark, awkward_data, as_if_large
):
    orders_df = read_table(spark, awkward_data, "raw_orders")
    deduplicated_df, duplicates_df = split_first_per_key(
        orders_df.repartition(7), ["order_id"], orders_df.columns
    )
    assert_same_rows(deduplicated_df.union(duplicates_df), orders_df)
    assert_same_rows(deduplicated_df, least_row_per_key(orders_df, ["order_id"]))


def test_cleaning_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, awkward_data
):
    plan = get_final_plan(clean_orders(read_table(spark, awkward_data, "raw_orders")))
    assert plan.count("Exchange") == 1
    before_shuffle = plan.split("Exchange")[1]
    assert "partial_min" in before_shuffle
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id)" in before_shuffle
    )
