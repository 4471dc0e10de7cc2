"""Tests for raw order repairs and ID gap detection. The malformed values are synthetic."""

from orderstrata import BusinessRules
from orderstrata.quality.completeness import find_id_gaps
from orderstrata.quality.repairs import repair_orders
from orderstrata.sources.tables import read_table
from tests.support import assert_same_rows, column, create_dataframe, order


def test_parseable_dates_are_normalized_and_others_are_unchanged(spark):
    parseable = [
        "2024-3-4",
        " 2024-03-04",
        "2024-03-04T10:30:00",
        "20240304",
        "04.03.2024",
    ]
    unparseable = ["30.02.2024", "13/01/2024", "4 March 2024", "2024-03", "", None]
    raw_dates = [*parseable, "03/04/2024", *unparseable]
    rows = [order(n, order_date=raw_date) for n, raw_date in enumerate(raw_dates)]
    dates = column(repair_orders(create_dataframe(spark, rows)), "order_date")
    assert [dates[n] for n in range(len(raw_dates))] == ["2024-03-04"] * 6 + unparseable


def test_repaired_columns_are_recorded(spark):
    rows = [
        order(1),
        order(2, status="Refunded"),
        order(3, category=" kitchen", status="PENDING "),
        order(4, category=None, status=None),
    ]
    repaired = repair_orders(create_dataframe(spark, rows))
    assert_same_rows(
        repaired.select("order_id", "category", "status", "repaired_columns"),
        [
            (1, "Kitchen", "Completed", ""),
            (2, "Kitchen", "Refunded", ""),
            (3, "Kitchen", "Pending", "category,status"),
            (4, None, None, ""),
        ],
    )


def test_status_repair_uses_configured_valid_statuses(spark):
    orders = create_dataframe(spark, [order(1, status="done"), order(2, status="DONE")])
    both_valid = repair_orders(orders, BusinessRules(valid_statuses=["Done", "done"]))
    assert column(both_valid, "status") == {1: "done", 2: "Done"}
    none_valid = repair_orders(orders, BusinessRules(valid_statuses=[]))
    assert column(none_valid, "status") == {1: "done", 2: "DONE"}


def test_repair_is_idempotent(spark, awkward_data):
    repaired = repair_orders(read_table(spark, awkward_data, "raw_orders")).drop(
        "repaired_columns"
    )
    assert repair_orders(repaired).filter("repaired_columns != ''").isEmpty()


def test_id_gaps_ignore_duplicates_and_cover_full_bigint_range(spark):
    ids = [-(2**63), 2**63 - 5, 2**63 - 4, 2**63 - 4, None, 2**63 - 1]
    assert_same_rows(
        find_id_gaps(create_dataframe(spark, map(order, ids))),
        [(1 - 2**63, 2**63 - 6, 2**64 - 6), (2**63 - 3, 2**63 - 2, 2)],
    )
