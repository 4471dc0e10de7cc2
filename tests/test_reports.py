"""Tests for report queries using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderstrata.changes import queries as changes
from orderstrata.plans import queries as plans
from orderstrata.plans.reprocess import gold_by_rule_set
from orderstrata.quality import queries as quality
from orderstrata.schemas import RULE_SET_SCHEMA
from tests.support import (
    CSV_HEADER,
    FEED_START,
    assert_same_rows,
    create_dataframe,
    order,
    update,
    write_tables,
)

MONDAY = date(2024, 12, 2)
THURSDAY = date(2024, 12, 5)

# Order 1 is completed, reopened and cancelled. Order 2 stays pending; its quantity rises on day 3.
CHANGE_FEED = [
    update(1, 1, hour=0, status="Pending"),
    update(2, 1, hour=2, status="Pending"),
    *[update(3, 1, hour=30)] * 2,
    update(4, 1, hour=50, status="Pending"),
    update(5, 1, hour=50, status="Cancelled"),
    update(6, 2, hour=1, status="Pending", quantity=2),
    update(7, 2, hour=60, status="Pending", quantity=3),
    update(8, 2, hour=70, status="Refunded"),
    update(9, 2, hour=None),
]


def timestamp_at_hour(hour: float) -> datetime:
    return FEED_START + timedelta(hours=hour)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, *args, **tables: query(
        spark, write_tables(tmp_path, **tables), *args
    )


def test_id_gaps_ignore_placeholder_id(report):
    rows = [order(n) for n in (0, 0, None, 1001, 1002, 1002, 1005, 1007)]
    gaps = report(quality.order_id_gaps, raw_orders=rows)
    assert_same_rows(gaps, [(1003, 1004, 2), (1006, 1006, 1)])


def test_missing_order_id_count_in_shop_data(spark, shop_data):
    assert (
        sum(
            gap.missing_ids for gap in quality.order_id_gaps(spark, shop_data).collect()
        )
        == 120
    )


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (datetime(2024, 3, 1, 12), []),
        (datetime(2024, 6, 1), [(1, 1, None)]),
        (timestamp_at_hour(24), [(1, 2, 1), (2, 1, None), (3, 1, None)]),
        (timestamp_at_hour(99), [(1, 3, 2), (2, 1, None), (3, 1, None), (4, 1, 3)]),
    ],
)
def test_silver_as_of_excludes_later_orders_and_updates(report, moment, expected):
    history = [order(1), order(2, order_date="2024-09-01"), order(3, order_date=None)]
    late_update = update(2, 1, hour=2, quantity=3) | {"sent_at": timestamp_at_hour(48)}
    feed = [update(1, 1, hour=1, quantity=2), late_update, update(3, 4, hour=24)]
    silver = report(
        changes.silver_as_of, moment, raw_orders=history, order_updates=feed
    )
    assert_same_rows(silver.select("order_id", "quantity", "update_id"), expected)


def test_export_reconciliation_distinguishes_settled_orders_from_conflicts(report):
    history = [order(1), order(2), order(3, status="Pending"), order(4, quantity=2)]
    rows = [
        order(1),
        order(2, status="Pending"),
        order(3),
        order(4, status="Pending"),
        order(5),
    ]
    exports = [row | {"export_date": MONDAY} for row in rows]
    assert_same_rows(
        report(
            quality.export_history_mismatches, raw_orders=history, daily_exports=exports
        ),
        [
            (MONDAY, 2, "settled", "status", 10, 10),
            (MONDAY, 3, "different", "status", 10, 10),
            (MONDAY, 4, "different", "quantity,status", 10, 20),
            (MONDAY, 5, "missing", None, 10, None),
        ],
    )


def test_status_periods(report):
    assert_same_rows(
        report(changes.order_status_history, order_updates=CHANGE_FEED),
        [
            (1, 1, "PENDING", timestamp_at_hour(0), timestamp_at_hour(30), 2),
            (1, 2, "COMPLETED", timestamp_at_hour(30), timestamp_at_hour(50), 1),
            (1, 3, "PENDING", timestamp_at_hour(50), timestamp_at_hour(50), 1),
            (1, 4, "CANCELLED", timestamp_at_hour(50), None, 1),
            (2, 1, "PENDING", timestamp_at_hour(1), None, 2),
        ],
    )


def test_status_transitions(report):
    extra_updates = [update(10, 3, hour=0, status="Pending"), update(11, 3, hour=10)]
    assert_same_rows(
        report(changes.status_transitions, order_updates=CHANGE_FEED + extra_updates),
        [
            ("PENDING", "COMPLETED", 2, 20.0, 30.0),
            ("COMPLETED", "PENDING", 1, 20.0, 20.0),
            ("PENDING", "CANCELLED", 1, 0.0, 0.0),
        ],
    )


def test_pending_backlog(report):
    assert_same_rows(
        report(changes.pending_backlog_by_day, order_updates=CHANGE_FEED),
        [
            (date(2025, 1, 1), 2, 2, 30),
            (date(2025, 1, 2), 2, 1, 20),
            (date(2025, 1, 3), 2, 1, 30),
        ],
    )


def test_late_duplicate_and_out_of_order_updates(report):
    feed = [
        update(1, 1, hour=5) | {"sent_at": timestamp_at_hour(6)},
        *[update(2, 1, hour=1) | {"sent_at": timestamp_at_hour(25)}] * 3,
        update(3, 2, hour=1) | {"sent_at": timestamp_at_hour(26)},
        update(4, 1, hour=None) | {"sent_at": timestamp_at_hour(50)},
    ]
    assert_same_rows(
        report(changes.late_update_report, order_updates=feed),
        [
            (date(2025, 1, 1), 1, 0, 0, 3600, 0),
            (date(2025, 1, 2), 2, 2, 2, 25 * 3600, 1),
            (date(2025, 1, 3), 1, 0, 0, None, 0),
        ],
    )


def test_changes_between_exports(report):
    snapshots = {
        MONDAY: [order(1), order(2, status="Pending", quantity=None), order(3)],
        THURSDAY: [order(1, product=" kettle"), order(2), order(4, status="Pending")],
    }
    exports = [
        row | {"export_date": day} for day, rows in snapshots.items() for row in rows
    ]
    assert_same_rows(
        report(changes.export_order_changes, daily_exports=exports),
        [
            (THURSDAY, 2, "changed", "PENDING", "COMPLETED", "quantity,status"),
            (THURSDAY, 3, "removed", "COMPLETED", None, None),
            (THURSDAY, 4, "added", None, "PENDING", None),
        ],
    )


def test_drift_between_exports(report):
    before = [order(1), order(2, status="Pending")]
    after = [
        order(n, category="Home", country=None if n else "Veldoria") for n in range(4)
    ]
    snapshots = {MONDAY: before, THURSDAY: after}
    exports = [
        row | {"export_date": day} for day, rows in snapshots.items() for row in rows
    ]
    assert_same_rows(
        report(changes.export_value_drift, daily_exports=exports),
        [
            (THURSDAY, "product", 0, 0, 0.0, 2.0),
            (THURSDAY, "category", 1, 1, 1.0, 2.0),
            (THURSDAY, "country", 1, 0, 0.75, 2.0),
            (THURSDAY, "status", 0, 1, 0.5, 2.0),
        ],
    )


def test_orders_are_deduplicated_per_channel(report):
    line = "1,1,Kettle,Electronics,{},10.00,2024-03-01,Veldoria,Completed"
    texts = enumerate([CSV_HEADER, line.format(2), line.format(9)], start=1)
    lines = [
        {"file_name": "a", "line_no": line_no, "line_text": text}
        for line_no, text in texts
    ]
    files = [{"file_name": "b", "file_text": f"{CSV_HEADER}\n{line.format(3)}"}]
    tables = {"raw_orders": [order(1)], "order_csv_lines": lines, "order_files": files}
    assert_same_rows(
        report(plans.all_channels_gold, **tables),
        [
            ("web_shop", "VELDORIA", "KETTLE", "Kitchen", 10, 1, 1, 10),
            ("csv_channel", "VELDORIA", "KETTLE", "Electronics", 18, 2, 1, 18),
            ("stores", "VELDORIA", "KETTLE", "Electronics", 27, 3, 1, 27),
        ],
    )


def test_repairs_recover_orders_and_discounts(report):
    rows = [
        order(1, category="Electronics"),
        order(2, category="Electronics", status=" completed"),
        order(3, category="electronics "),
        order(4, category="Electronics", status="Refunded"),
    ]
    gold = report(quality.repaired_gold_summary, raw_orders=rows)
    assert_same_rows(gold, [("VELDORIA", "KETTLE", "Electronics", 27, 3, 3, 9)])


def test_quality_rule_report(report):
    def make_rule(name, layer, step, check, column=None, **params):
        fields = {
            "layer": layer,
            "step_no": step,
            "check_name": check,
            "column_name": column,
        }
        return {"rule_name": name} | fields | params

    rules = [
        make_rule("enough", "bronze", 1, "min_rows", min_rows=4),
        make_rule(
            "known",
            "bronze",
            2,
            "allowed_values",
            "status",
            allowed_values=["Completed"],
        ),
        make_rule("once", "bronze", 2, "unique", "order_id"),
        make_rule("filled", "silver", 1, "not_null", "order_id"),
        make_rule("typo", "silver", 2, "not_null", "order_number"),
        make_rule("paid", "silver", 3, "non_negative", "net_revenue"),
    ]
    rows = [order(1), order(1), order(None, status="Lost"), order(2, unit_price="-1")]
    assert_same_rows(
        report(quality.quality_rule_report, raw_orders=rows, quality_rules=rules),
        [
            ("enough", "bronze", 4, True, False),
            ("known", "bronze", 1, False, True),
            ("once", "bronze", 1, False, False),
            ("filled", "silver", 0, True, False),
            ("typo", "silver", None, False, True),
            ("paid", "silver", 1, False, False),
        ],
    )


def test_reprocessing_scales_to_thousands_of_rule_sets(spark):
    base_rules = {
        "valid_statuses": ["Completed", "Pending", "Lost"],
        "discount_category": "Kitchen",
    }
    rule_sets = [
        base_rules | {"rule_set": str(n), "discount_rate": Decimal(n) / 10_000}
        for n in range(3334)
    ]
    bronze = create_dataframe(spark, [order(1, unit_price="10000")])
    gold = gold_by_rule_set(bronze, create_dataframe(spark, rule_sets, RULE_SET_SCHEMA))
    expected = [(str(n), 10_000 - n) for n in range(3334)]
    assert_same_rows(gold.select("rule_set", "total_revenue"), expected)
