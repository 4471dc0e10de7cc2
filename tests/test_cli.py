import json
import re
from datetime import date
from pathlib import Path

import pytest

from orderstrata import cli, read_gold, read_layer
from orderstrata.catalog import discover_queries
from tests.support import column, order, update, write_csv, write_tables


@pytest.fixture
def command(spark, capsys):
    def run_command(command_line: str) -> tuple[int, dict]:
        exit_code = cli.execute(spark, cli.parse_arguments(command_line.split()))
        return exit_code, json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def paths(tmp_path) -> str:
    write_csv(
        tmp_path / "source" / "orders.csv", [order(1), order(2, status="completed")]
    )
    return f"--source {tmp_path}/source --layers {tmp_path}/layers"


@pytest.mark.parametrize("name", ["run", "staged", "stream"])
def test_job_applies_business_rules_from_cli_options(
    spark, tmp_path, command, paths, name
):
    rule_options = "--min-rows 2 --discount-rate 0.25 --discount-category Kitchen"
    exit_code, _ = command(
        f"{name} {paths} {rule_options} --statuses Completed completed"
    )
    gold_df = read_gold(spark, f"{tmp_path}/layers/gold")
    assert (exit_code, column(gold_df, "total_revenue", by="country")) == (
        0,
        {"VELDORIA": 15},
    )


def test_failed_check_returns_dedicated_exit_code(command, paths):
    assert command(f"stage extract {paths}") == (
        0,
        {"source_rows": 2, "source_columns": 9},
    )
    command(f"stage transform {paths}")
    expected_failure = {
        "layer": "Silver",
        "check": "min_rows",
        "column": None,
        "observed": 1,
    }
    assert command(f"stage check {paths}") == (
        cli.EXIT_CHECK_FAILED,
        {"failed": expected_failure},
    )


@pytest.mark.parametrize(
    ("name", "checks"), [("run", 9), ("staged --require-completed", 6)]
)
def test_source_without_completed_orders_preserves_gold_and_writes_report(
    spark, tmp_path, command, paths, name, checks
):
    command_line = f"{name} {paths} --min-rows 1 --report {tmp_path}/report"
    assert command(command_line)[0] == 0
    write_csv(tmp_path / "source" / "orders.csv", [order(3, status="Pending")])
    assert command(command_line)[0] == cli.EXIT_CHECK_FAILED
    assert read_gold(spark, f"{tmp_path}/layers/gold").count() == 1
    report_rows = sorted(read_layer(spark, f"{tmp_path}/report").collect())
    assert report_rows[-1] == (checks, "has_completed", "status", 0, False, True)


@pytest.mark.parametrize("layout", ["header", "landing"])
def test_columns_can_be_matched_by_name(spark, tmp_path, command, layout):
    row = {"note": "gift"} | dict(reversed(order(1).items()))
    (tmp_path / "in.csv").write_text(
        ",".join(row) + "\n" + ",".join(map(str, row.values()))
    )
    command(
        f"run --source {tmp_path}/in.csv --layout {layout} --layers {tmp_path}/to --min-rows 1"
    )
    gold_df = read_gold(spark, f"{tmp_path}/to/gold")
    assert column(gold_df, "total_revenue", by="country") == {"VELDORIA": 10}


def test_stored_bronze_is_quarantined_and_reprocessed(
    tmp_path, command, paths, awkward_data
):
    command(f"stage extract {paths}")
    path_options = f"--layers {tmp_path}/layers --out {tmp_path}/out"
    assert command(f"quarantine {path_options}") == (
        0,
        {"silver_rows": 1, "rejected_rows": 1},
    )
    assert command(f"reprocess {path_options} --data {awkward_data}") == (
        0,
        {"gold_rows": 5},
    )


def test_daily_job_fails_only_if_latest_export_fails(tmp_path, command):
    def run_daily_job(*prices: str, since: str = "2024-12-01") -> tuple[int, dict]:
        rows = [
            order(1, unit_price=price, export_date=date(2024, 12, day))
            for day, price in enumerate(prices, start=1)
        ]
        data_dir = write_tables(tmp_path, daily_exports=rows)
        return command(
            f"daily --data {data_dir} --since {since} --layers {tmp_path}/to --min-rows 1"
        )

    exit_code, results_by_date = run_daily_job("-1", "1")
    assert (exit_code, results_by_date["2024-12-01"]["failed"]["check"]) == (
        0,
        "non_negative",
    )
    assert results_by_date["2024-12-02"]["gold_rows"] == 1
    assert run_daily_job("1", "-1")[0] == cli.EXIT_CHECK_FAILED
    assert run_daily_job("-1", since="2024-12-02") == (0, {})


def test_merge_loads_history_once_and_can_skip_old_updates(spark, tmp_path, command):
    options = f"--layers {tmp_path}/layers --bucket-span 2 --since 2025-01-01"
    for version in (1, 2):
        updates = [update(0, 9, hour=-1), update(version, version + 1, hour=0)]
        data_dir = write_tables(tmp_path, raw_orders=[order(1)], order_updates=updates)
        result = command(f"merge --data {data_dir} {options}")
        assert result == (0, {"silver_version": version})
    gold_df = read_gold(spark, f"{tmp_path}/layers/gold")
    assert column(gold_df, "order_count", by="country") == {"VELDORIA": 3}


def test_compaction_runs_as_standalone_command(tmp_path, command):
    data_dir = write_tables(
        tmp_path, raw_orders=[order(1)], order_updates=[update(1, 1, hour=0)]
    )
    command(f"merge --data {data_dir} --layers {tmp_path}/to")
    assert command(f"compact --layers {tmp_path}/to") == (
        0,
        {"rows_before": 2, "rows_after": 1},
    )


def test_streaming_job_processes_backlog_and_writes_result(tmp_path, command):
    data_dir = write_tables(
        tmp_path, order_updates=[update(1, 1, hour=1), update(2, 1, hour=2)]
    )
    command_line = f"follow silver-upsert --data {data_dir} --folder {tmp_path}/job --out {tmp_path}/out"
    assert command(command_line) == (0, {"rows": 1})


def test_command_cleans_up_its_checkpoint_files(spark, tmp_path, command, awkward_data):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    command(f"query gold_summary_ranked --data {awkward_data} --out {tmp_path}/ranked")
    assert set(checkpoint_dir.iterdir()) == entries_before
    assert not read_layer(spark, f"{tmp_path}/ranked").isEmpty()


def test_query_command_writes_result(spark, tmp_path, command, awkward_data):
    command_line = f"query check_not_null --data {awkward_data} --out {tmp_path}/nulls"
    assert command(command_line) == (0, {"rows": 4})
    assert read_layer(spark, f"{tmp_path}/nulls").count() == 4


@pytest.mark.parametrize("line", ["run", "staged", "stage extract", "stream"])
def test_missing_source_is_usage_error(line):
    with pytest.raises(SystemExit, match="2"):
        cli.parse_arguments([*line.split(), "--layers", "somewhere"])


def test_list_command_prints_query_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "Each country's ten best-selling products." in capsys.readouterr().out


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", documentation, re.MULTILINE)) == set(
        discover_queries()
    )
