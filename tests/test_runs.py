from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderstrata import (
    BusinessRules,
    IncompleteLayerError,
    Layers,
    QualityError,
    StageOptions,
    read_gold,
    read_layer,
    run_layers,
    run_stage,
    run_stages,
    to_silver,
)
from orderstrata.operators import sql
from orderstrata.plans import daily, layered, quarantine, stages
from orderstrata.quality.audit import compute_control_totals, reconcile
from orderstrata.schemas import DAILY_EXPORT_SCHEMA, LANDED_FILE_SCHEMA
from orderstrata.sources.landing import read_landed_orders
from orderstrata.sources.sql import LINE_RECORDS
from orderstrata.sources.tables import read_table
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    assert_same_rows,
    column,
    list_parquet_files,
    create_dataframe,
    order,
    write_csv,
)

RULES = BusinessRules(min_silver_rows=2)
BASELINE_BATCH = [
    order(1),
    order(1),
    order(2, country="Marnesk"),
    order(3, status="Pending"),
    order(None),
]
BASELINE_BATCH_COUNTS = {
    "source_rows": 5,
    "source_columns": 9,
    "bronze_rows": 5,
    "silver_rows": 3,
    "dropped_rows": 2,
    "gold_rows": 2,
}
NEXT_DAY_BATCH = [order(4), order(5)]
NEGATIVE_PRICE_BATCH = [order(4), order(5, unit_price="-1")]
PENDING_ONLY_BATCH = [order(6, status="Pending"), order(7, status="Pending")]
OVERLONG_COUNTRY_BATCH = [order(8), order(9, country="X" * 300)]


@pytest.fixture
def layers(tmp_path) -> Layers:
    return Layers.under(f"{tmp_path}/layers")


@pytest.fixture
def source(tmp_path):
    return lambda rows: write_csv(tmp_path / "orders.csv", rows)


def read_revenue_by_country(spark, layers):
    return column(read_gold(spark, layers.gold), "total_revenue", by="country")


@pytest.mark.parametrize("run", [run_layers, run_stages])
def test_layered_and_staged_runs_match_reference_gold(
    spark, shop_data, tmp_path, layers, run
):
    (tmp_path / "source").mkdir()
    lines = (
        pq.read_table(f"{shop_data}/order_csv_lines.parquet")
        .sort_by("line_no")
        .to_pandas()
    )
    for name, file_lines in lines.groupby("file_name"):
        (tmp_path / "source" / name).write_text(
            "\n".join(file_lines.line_text), encoding="utf-8"
        )
    run(spark, f"{tmp_path}/source", layers)
    expected_sql = f"SELECT * FROM {sql.stored_gold(sql.silver(LINE_RECORDS))}"
    assert_matches_sql(read_gold(spark, layers.gold), expected_sql, shop_data)


def test_run_returns_counts_and_rerun_overwrites_all_layers(spark, source, layers):
    assert (
        run_layers(spark, source(BASELINE_BATCH), layers, RULES)
        == BASELINE_BATCH_COUNTS
    )
    assert read_revenue_by_country(spark, layers) == {"VELDORIA": 10, "MARNESK": 10}
    run_layers(spark, source(NEXT_DAY_BATCH), layers, RULES)
    layer_dfs = read_layer(spark, layers.bronze), read_layer(spark, layers.silver)
    assert_same_rows(
        compute_control_totals(*layer_dfs, read_gold(spark, layers.gold)),
        [("bronze", 2, 2, None), ("silver", 2, 2, 20), ("gold", 1, 2, 20)],
    )
    assert not Path(layers.gold, "country=MARNESK").exists()


@pytest.mark.parametrize(
    ("rows", "check"),
    [
        ([order(4)], "min_rows"),
        (NEGATIVE_PRICE_BATCH, "non_negative"),
        (PENDING_ONLY_BATCH, "has_completed"),
        (OVERLONG_COUNTRY_BATCH, "folder_name"),
    ],
)
def test_failed_check_leaves_silver_and_gold_unchanged(
    spark, source, layers, rows, check
):
    run_layers(spark, source(BASELINE_BATCH), layers, RULES)
    files_before = list_parquet_files(layers.silver), list_parquet_files(layers.gold)
    with pytest.raises(QualityError, match=check):
        run_layers(spark, source(rows), layers, RULES)
    assert (
        list_parquet_files(layers.silver),
        list_parquet_files(layers.gold),
    ) == files_before
    assert read_layer(spark, layers.bronze).count() == len(rows)


def test_gold_is_not_built_without_a_completed_order(spark, source, layers):
    rows = [order(1, status="Pending"), order(2, status="Cancelled")]
    with pytest.raises(QualityError, match="has_completed"):
        run_layers(spark, source(rows), layers, RULES)
    assert not Path(layers.gold).exists()


def test_silver_is_written_once_and_each_passed_check_is_logged(
    spark, source, layers, monkeypatch, caplog
):
    def write_and_record_files(df, path, original_write=layered.write_layer):
        row_count = original_write(df, path)
        files_per_write.append(list_parquet_files(path))
        return row_count

    files_per_write = []
    monkeypatch.setattr(layered, "write_layer", write_and_record_files)
    with caplog.at_level("INFO", "orderstrata"):
        run_layers(spark, source(BASELINE_BATCH), layers, RULES)
    assert files_per_write == [list_parquet_files(layers.silver)]
    pass_logs = [message for message in caplog.messages if " passes " in message]
    assert (len(pass_logs), pass_logs[-1]) == (
        9,
        "Silver passes the has_completed check on status: 2.",
    )


def test_require_completed_is_enforced_on_full_run_resume_and_standalone_load(
    spark, source, layers, tmp_path
):
    options = StageOptions(require_completed=True, report_path=f"{tmp_path}/report")
    run_stages(spark, source(BASELINE_BATCH), layers, RULES, options=options)
    files_before = list_parquet_files(layers.gold)
    for resume in (False, True):
        with pytest.raises(QualityError, match="has_completed"):
            run_stages(
                spark,
                source(PENDING_ONLY_BATCH),
                layers,
                RULES,
                options=options,
                resume=resume,
            )
    with pytest.raises(QualityError, match="has_completed"):
        run_stage("load", spark, None, layers, RULES, options=options)
    assert list_parquet_files(layers.gold) == files_before
    check_results = column(
        read_layer(spark, options.report_path), "passed", by="check_no"
    )
    assert check_results == {1: True, 2: True, 3: True, 4: True, 5: True, 6: False}


def test_extract_reports_actual_source_columns(spark, tmp_path, layers, caplog):
    (tmp_path / "narrow.csv").write_text(
        'customer_id,order_id,"product, name"\n1,2,Pan\n'
    )
    counts = stages.extract(spark, f"{tmp_path}/narrow.csv", layers)
    assert counts == {"source_rows": 1, "source_columns": 3}
    assert "has the columns ['customer_id', 'order_id', 'product, name']" in caplog.text


def test_stages_run_in_separate_spark_sessions(spark, source, layers):
    counts = {}
    for name in stages.STAGES:
        counts |= run_stage(
            name, spark.newSession(), source(BASELINE_BATCH), layers, RULES
        )
    assert counts == BASELINE_BATCH_COUNTS | {"checks_passed": 5}


def test_failed_check_stage_is_not_retried_and_blocks_load(spark, source, layers):
    for resume in (False, True):
        with pytest.raises(QualityError, match="net_revenue is below zero in 1 rows"):
            run_stages(
                spark, source(NEGATIVE_PRICE_BATCH), layers, RULES, resume=resume
            )
    assert not Path(layers.gold).exists()


@pytest.mark.parametrize(("failures", "finishes"), [(2, True), (3, False)])
def test_failed_stage_is_retried_twice(
    spark, source, layers, monkeypatch, failures, finishes
):
    attempts = []
    original_transform = stages.transform

    def flaky_transform(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise OSError("storage is away")
        return original_transform(*args)

    monkeypatch.setattr(stages, "transform", flaky_transform)
    try:
        run_stages(spark, source(BASELINE_BATCH), layers, RULES, retry_delay_seconds=0)
    except OSError:
        assert not finishes
    assert len(attempts) == 3
    assert Path(layers.gold).exists() == finishes


def test_run_resumes_without_source_after_transform_failure(spark, source, layers):
    stages.extract(spark, source(BASELINE_BATCH), layers)
    writer = to_silver(create_dataframe(spark, BASELINE_BATCH[:1])).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        layers.silver
    )
    with pytest.raises(IncompleteLayerError):
        stages.load(spark, layers)

    assert stages.find_first_unfinished_stage(spark, layers) == "transform"
    assert run_stages(spark, None, layers, RULES, resume=True)["silver_rows"] == 3
    assert read_revenue_by_country(spark, layers) == {"VELDORIA": 10, "MARNESK": 10}
    assert run_stages(spark, None, layers, RULES, resume=True) == {}


def test_resume_rebuilds_stale_layers_from_previous_run(spark, source, layers):
    run_stages(spark, source(BASELINE_BATCH), layers, RULES)
    stages.extract(spark, source(NEXT_DAY_BATCH), layers)
    run_stages(spark, None, layers, RULES, resume=True)
    assert read_revenue_by_country(spark, layers) == {"VELDORIA": 20}


def test_landing_folder_extract_feeds_downstream_stages(spark, tmp_path, layers):
    landing_dir = tmp_path / "landing"
    write_csv(landing_dir / "a.csv", NEXT_DAY_BATCH)
    (landing_dir / "b.csv").write_text(
        "Status,product,customer_id,order_id\nPending,x,1,7"
    )
    assert (
        stages.extract(spark, str(landing_dir), layers, read_landed_orders)[
            "source_rows"
        ]
        == 3
    )
    assert run_stages(spark, None, layers, RULES, resume=True)["silver_rows"] == 3


def build_daily_exports(spark, rows_by_day: dict[int, list[dict]]):
    rows = [
        {"export_date": date(2024, 12, day)} | row
        for day in rows_by_day
        for row in rows_by_day[day]
    ]
    return create_dataframe(spark, rows, DAILY_EXPORT_SCHEMA)


def test_failed_day_is_reported_and_does_not_block_next_day(spark, layers):
    exports_df = build_daily_exports(
        spark,
        {4: NEGATIVE_PRICE_BATCH, 1: BASELINE_BATCH, 2: [order(9)], 3: NEXT_DAY_BATCH},
    )
    reports = daily.run_daily(exports_df, layers, RULES)
    failures = [
        report.failure and (report.failure.check, report.failure.observed)
        for report in reports
    ]
    assert failures == [None, ("min_rows", 1), None, ("non_negative", 1)]
    assert read_revenue_by_country(spark, layers) == {"VELDORIA": 20}
    assert daily.read_last_good_gold(spark, layers).first().export_date == date(
        2024, 12, 3
    )
    assert column(
        daily.predict_outcomes(exports_df, RULES), "outcome", by="export_date"
    ) == {
        report.export_date: report.failure.check if report.failure else "published"
        for report in reports
    }


def test_failed_write_does_not_block_next_day(spark, layers, monkeypatch):
    def fail_once(*args, **kwargs):
        monkeypatch.undo()
        raise OSError("storage is away")

    monkeypatch.setattr(stages, "write_gold", fail_once)
    exports_df = build_daily_exports(
        spark, {1: BASELINE_BATCH, 2: NEXT_DAY_BATCH, 3: OVERLONG_COUNTRY_BATCH}
    )
    reports = daily.run_daily(exports_df, layers, RULES)
    assert [type(report.failure) for report in reports] == [
        OSError,
        type(None),
        QualityError,
    ]
    assert read_revenue_by_country(spark, layers) == {"VELDORIA": 20}


def test_rerunning_a_day_overwrites_only_its_report(spark, layers, tmp_path):
    log_path = f"{tmp_path}/log"
    daily.run_daily(
        build_daily_exports(spark, {1: [order(1)], 2: [order(1)]}),
        layers,
        RULES,
        log_path,
    )
    daily.run_daily(
        build_daily_exports(spark, {2: BASELINE_BATCH}), layers, RULES, log_path
    )
    log_rows = daily.read_check_log(spark, log_path).collect()
    assert Counter((row.export_date.day, row.passed) for row in log_rows) == {
        (1, False): 1,
        (2, True): 9,
    }


def test_daily_run_reads_only_its_date_partition(spark, layers):
    daily.archive_exports(
        build_daily_exports(spark, {1: BASELINE_BATCH}), layers.bronze
    )
    for file in Path(layers.bronze).rglob("*.parquet"):
        file.write_text("Damaged on purpose for this test.")
    [report] = daily.run_daily(
        build_daily_exports(spark, {2: NEXT_DAY_BATCH}), layers, RULES
    )
    assert report.counts == {
        "bronze_rows": 2,
        "silver_rows": 2,
        "dropped_rows": 0,
        "gold_rows": 1,
    }


def test_rearchiving_a_day_overwrites_only_its_partition(spark, tmp_path):
    path = f"{tmp_path}/archive"
    daily.archive_exports(
        build_daily_exports(spark, {1: BASELINE_BATCH, 2: BASELINE_BATCH}), path
    )
    first_day_files = list_parquet_files(f"{path}/export_date=2024-12-01")
    daily.archive_exports(build_daily_exports(spark, {2: NEXT_DAY_BATCH}), path)
    counts_by_day = Counter(
        row.export_date.day for row in daily.read_archive(spark, path).collect()
    )
    assert counts_by_day == {1: 5, 2: 2}
    assert list_parquet_files(f"{path}/export_date=2024-12-01") == first_day_files


def test_quarantine_and_silver_counts_sum_to_bronze_count(
    spark, awkward_data, tmp_path
):
    bronze_df = read_table(spark, awkward_data, "raw_orders").repartition(5)
    counts = quarantine.transform_with_quarantine(
        bronze_df, f"{tmp_path}/silver", f"{tmp_path}/bad"
    )
    assert_same_rows(read_layer(spark, f"{tmp_path}/silver"), to_silver(bronze_df))
    assert counts["silver_rows"] + counts["rejected_rows"] == bronze_df.count()


def test_valid_lines_are_stored_as_typed_records(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, "order_csv_lines")
    quarantine.parse_with_quarantine(lines_df, f"{tmp_path}/records", f"{tmp_path}/bad")
    expected_sql = f"""
        SELECT file_name, line_no, {sql.ORDER} FROM {LINE_RECORDS}
        ANTI JOIN '{tmp_path}/bad/*.parquet' USING (file_name, line_no)"""
    assert_matches_sql(
        read_layer(spark, f"{tmp_path}/records"), expected_sql, awkward_data
    )


def test_rejected_files_are_listed_with_reasons(spark, tmp_path):
    valid_csv = f"{CSV_HEADER}\n1,1,Pan,,,,,,Pending"
    file_contents = {
        "a": valid_csv,
        "b": valid_csv,
        "c": CSV_HEADER,
        "d": "order_id\n2",
        "e": "",
    }
    rows = [
        {"file_name": name, "file_text": text} for name, text in file_contents.items()
    ]
    counts = quarantine.extract_with_quarantine(
        create_dataframe(spark, rows, LANDED_FILE_SCHEMA),
        f"{tmp_path}/bronze",
        f"{tmp_path}/bad",
    )
    assert (counts["source_rows"], counts["refused_files"]) == (1, 4)
    assert column(read_layer(spark, f"{tmp_path}/bad"), "reason", by="file_name") == {
        "b": "resent",
        "c": "no_records",
        "d": "missing_columns",
        "e": "no_records",
    }


def test_reconciliation_detects_stale_gold(spark, source, layers):
    run_layers(spark, source(BASELINE_BATCH), layers, RULES)
    bronze_df = create_dataframe(spark, NEXT_DAY_BATCH)
    reconciliation_df = reconcile(
        bronze_df, to_silver(bronze_df), read_gold(spark, layers.gold)
    )
    assert_same_rows(
        reconciliation_df.select("country", "completed_orders", "gold_orders"),
        [("VELDORIA", 2, 1), ("MARNESK", 0, 1)],
    )
