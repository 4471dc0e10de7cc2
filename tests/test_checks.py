import pickle

import pytest

from orderstrata import (
    AllowedValues,
    BusinessRules,
    MinRows,
    NonNegative,
    NotNull,
    QualityError,
    Unique,
    enforce,
    quality_report,
    read_layer,
    silver_checks,
    to_silver,
)
from orderstrata.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    get_final_plan,
    create_dataframe,
    order,
)


@pytest.fixture
def faulty(spark):
    rows = [
        order(1, product="", quantity=0),
        order(1, product=None, status="Lost"),
        order(None, quantity=-1, status="Lost"),
        order(None, quantity=None, status=None),
        order(2, status=""),
    ]
    return create_dataframe(spark, rows)


@pytest.mark.parametrize(
    ("check", "observed", "message"),
    [
        (MinRows(6), 5, "min_rows check: it has 5 rows and needs 6"),
        (NotNull("product"), 1, "not_null check: product is null in 1 rows"),
        (Unique("order_id"), 2, "unique check: 2 rows repeat the order_id"),
        (
            AllowedValues("status", ["Completed"]),
            3,
            "in 3 rows, most often ['Lost', '']",
        ),
        (
            NonNegative("quantity"),
            1,
            "non_negative check: quantity is below zero in 1 rows",
        ),
    ],
)
def test_error_reports_layer_column_and_count(faulty, check, observed, message):
    with pytest.raises(ValueError, match="^Bronze fails the") as exc_info:
        enforce(faulty, [check], "Bronze")
    error = pickle.loads(pickle.dumps(exc_info.value))
    assert (error.check, error.column, error.observed) == (
        check.name,
        check.column,
        observed,
    )
    assert message in str(error)


@pytest.mark.parametrize("stores_report", [False, True])
def test_error_details_contain_all_unexpected_values(spark, tmp_path, stores_report):
    orders_df = create_dataframe(
        spark, [order(n, status=f"Odd {n % 50}") for n in range(100)]
    )
    report_path = f"{tmp_path}/report" if stores_report else None
    with pytest.raises(
        QualityError, match="50 unexpected values in 100 rows"
    ) as exc_info:
        enforce(
            orders_df, [AllowedValues("status", ["Completed"])], "Bronze", report_path
        )
    details_df = read_layer(spark, exc_info.value.details_path)
    assert_same_rows(details_df, [(f"Odd {n}", 2) for n in range(50)])
    assert not stores_report or read_layer(spark, report_path).count() == 1


def test_thresholds_are_inclusive_and_nulls_are_not_violations(faulty):
    checks = [
        MinRows(5),
        NonNegative("order_id"),
        AllowedValues("product", ["Kettle", ""]),
    ]
    enforce(faulty, checks, "Bronze")


def test_raises_first_failure_and_writes_full_report(spark, faulty, tmp_path):
    checks = [MinRows(1), Unique("order_id"), NotNull("status")]
    with pytest.raises(QualityError, match="unique"):
        enforce(faulty, checks, "Bronze", report_path=f"{tmp_path}/report")
    report_df = read_layer(spark, f"{tmp_path}/report")
    assert column(report_df, "passed", by="check_no") == {1: True, 2: False, 3: False}
    assert column(report_df, "stops_run", by="check_no") == {
        1: False,
        2: True,
        3: False,
    }


def test_empty_layer_fails_only_min_rows_check(spark):
    report_rows = quality_report(
        to_silver(create_dataframe(spark, [])), silver_checks()
    ).collect()
    assert [row.observed for row in report_rows] == [0] * 8
    assert [row.check_name for row in report_rows if not row.passed] == ["min_rows"]


def test_silver_checks_respect_business_rules(spark):
    rules = BusinessRules(valid_statuses=["On Hold "], min_silver_rows=1)
    silver_df = to_silver(create_dataframe(spark, [order(1, status="On Hold ")]), rules)
    enforce(silver_df, silver_checks(rules), "Silver")


def test_all_checks_share_one_scan(spark, awkward_data):
    silver_df = to_silver(read_table(spark, awkward_data, "raw_orders"))
    assert (
        get_final_plan(quality_report(silver_df, silver_checks())).count("FileScan")
        == 1
    )
