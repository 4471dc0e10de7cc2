from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, xxhash64

from orderstrata import (
    IncompleteLayerError,
    QualityError,
    gold_summary,
    read_gold,
    read_layer,
    to_silver,
    write_gold,
    write_layer,
)
from orderstrata.operators.survivors import latest_row_per_key
from orderstrata.schemas import RAW_ORDER_SCHEMA
from orderstrata.sources import layers, versioned
from orderstrata.sources.layers import clear_gold_country
from orderstrata.sources.versioned import AppendTable, Buckets, UpsertTable
from orderstrata.sources.workspace import materialise, get_shared_folder, work_scope
from tests.support import (
    LARGE_PAYLOAD_BYTES,
    assert_same_rows,
    create_large_payload_orders,
    column,
    list_parquet_files,
    create_dataframe,
    order,
    measure_shuffle_bytes,
    track_shuffle_bytes_per_write,
)

COUNTRIES = ["02", "2", "A/B", "50% X", "%41", "K=V", "O'DAL", "МИР", "", None]

deduplicate_by_max_quantity = partial(latest_row_per_key, recency=["quantity"])


def build_gold(spark, countries):
    rows = [order(n, country=country) for n, country in enumerate(countries)]
    return gold_summary(to_silver(create_dataframe(spark, rows)))


def read_gold_countries(spark, path, countries=None):
    return sorted(
        (row.country for row in read_gold(spark, path, countries).collect()), key=str
    )


def test_layer_write_read_round_trip(spark, tmp_path):
    df = create_dataframe(spark, [order(1), order(1), order(None, product=" x\n")])
    assert write_layer(df, f"{tmp_path}/bronze") == 3
    assert_same_rows(read_layer(spark, f"{tmp_path}/bronze"), df)


def test_reading_incomplete_layer_raises(spark, tmp_path):
    with pytest.raises(IncompleteLayerError):
        read_layer(spark, f"{tmp_path}/silver")
    write_layer(create_dataframe(spark, [order(1)]), f"{tmp_path}/silver")
    (tmp_path / "silver" / "_SUCCESS").unlink()
    with pytest.raises(IncompleteLayerError):
        read_layer(spark, f"{tmp_path}/silver")


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_layer(create_dataframe(spark, [order(1)]), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_country_partition_values_are_read_as_strings(spark, tmp_path):
    path = f"{tmp_path}/gold"
    assert write_gold(build_gold(spark, COUNTRIES), path) == len(COUNTRIES)
    assert read_gold_countries(spark, path) == sorted(
        (name or None for name in COUNTRIES), key=str
    )
    assert read_gold_countries(spark, path, ["02", None, "ELSEWHERE"]) == [
        "02",
        None,
        None,
    ]
    assert read_gold_countries(spark, path, []) == []


def test_failed_write_leaves_gold_unchanged(spark, tmp_path):
    path = f"{tmp_path}/gold"
    write_gold(build_gold(spark, ["OLD"]), path)
    failing_df = build_gold(spark, ["NEW"]).withColumn(
        "units_sold", raise_error("stop").cast("long")
    )
    with pytest.raises(PySparkException):
        write_gold(failing_df, path)
    assert read_gold_countries(spark, path) == ["OLD"]
    assert [entry.name for entry in tmp_path.iterdir()] == ["gold"]


@pytest.mark.parametrize("keep_others", [False, True])
def test_overlong_partition_name_is_rejected_before_gold_changes(
    spark, tmp_path, keep_others
):
    path = f"{tmp_path}/gold"
    max_length_country = "/" * 81 + "ЖЖ"
    write_gold(build_gold(spark, [max_length_country]), path)
    with pytest.raises(QualityError, match="folder name of 256 bytes"):
        write_gold(
            build_gold(spark, ["NEW", max_length_country + "X"]), path, keep_others
        )
    assert read_gold_countries(spark, path) == [max_length_country]


def test_previous_gold_is_backed_up_and_restored_if_swap_fails(
    spark, tmp_path, monkeypatch
):
    def fail_to_publish(spark, src, dst, original_rename=layers.rename):
        if ".staged-" in src:
            raise OSError("storage is away")
        original_rename(spark, src, dst)

    path = f"{tmp_path}/gold"
    write_gold(build_gold(spark, ["FIRST"]), path)
    write_gold(build_gold(spark, ["SECOND"]), path)
    monkeypatch.setattr(layers, "rename", fail_to_publish)
    with pytest.raises(OSError, match="away"):
        write_gold(build_gold(spark, ["THIRD"]), path)
    [backup_dir] = (tmp_path / "gold.earlier").iterdir()
    assert read_gold_countries(spark, str(backup_dir)) == ["FIRST"]
    assert read_gold_countries(spark, path) == ["SECOND"]


def test_country_filter_prunes_other_partitions(spark, tmp_path):
    write_gold(build_gold(spark, ["02", "2"]), f"{tmp_path}/gold")
    for file in (tmp_path / "gold" / "country=2").glob("*.parquet"):
        file.write_text("Damaged on purpose for this test.")
    assert read_gold_countries(spark, f"{tmp_path}/gold", ["02"]) == ["02"]


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_session_partition_overwrite_mode_is_ignored(
    spark, tmp_path, configure, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    path = f"{tmp_path}/gold"
    write_gold(build_gold(spark, ["OLD"]), path)
    write_gold(build_gold(spark, ["02", "2", None]), path)
    write_gold(build_gold(spark, ["O'DAL/X", "2"]), path, keep_other_countries=True)
    assert read_gold_countries(spark, path) == ["02", "2", None, "O'DAL/X"]
    for country in ["02", None, "O'DAL/X", "ABSENT"]:
        clear_gold_country(spark, path, country)
    assert read_gold_countries(spark, path) == ["2"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    [file] = materialise(
        create_dataframe(spark, [order(1)]).coalesce(1), "test"
    ).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_work_scope_cleans_up_only_its_own_files(spark):
    def create_intermediate_file() -> Path:
        [file] = materialise(spark.range(1).coalesce(1), "test").inputFiles()
        return Path(urlparse(file).path)

    unscoped_file = create_intermediate_file()
    with work_scope(spark):
        outer_file = create_intermediate_file()
        with pytest.raises(OSError, match="stopped"), work_scope(spark):
            inner_file = create_intermediate_file()
            raise OSError("stopped for this test")
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    table = UpsertTable(
        spark, f"{tmp_path}/table", RAW_ORDER_SCHEMA, Buckets(span=10, count=4)
    )
    table.merge(
        create_dataframe(spark, [order(1), order(2), order(11)]),
        deduplicate_by_max_quantity,
    )
    return table


def test_merge_writes_only_changed_rows(spark, table):
    table.merge(
        create_dataframe(spark, [order(1), order(2, quantity=5), order(41)]),
        deduplicate_by_max_quantity,
    )
    assert column(table.read(), "quantity") == {1: 1, 2: 5, 11: 1, 41: 1}
    before_df, after_df = table.changes(since=0, until=1)
    assert column(before_df, "quantity") == {2: 1}
    assert column(after_df, "quantity") == {2: 5, 41: 1}
    assert table.stored_rows().count() == 5


def test_merge_reads_only_affected_buckets(spark, table):
    for file in Path(table.path).rglob("bucket_10x4=1/*.parquet"):
        file.write_text("Damaged on purpose for this test.")
    table.merge(
        create_dataframe(spark, [order(2, quantity=5)]), deduplicate_by_max_quantity
    )


@pytest.mark.usefixtures("as_if_large")
def test_merge_and_read_do_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, f"{tmp_path}/table", RAW_ORDER_SCHEMA)
    table.merge(create_large_payload_orders(spark), deduplicate_by_max_quantity)
    shuffle_bytes = track_shuffle_bytes_per_write(monkeypatch, versioned)
    table.merge(
        create_dataframe(spark, [order(2, quantity=5)]), deduplicate_by_max_quantity
    )
    assert max(shuffle_bytes) < LARGE_PAYLOAD_BYTES / 10
    assert measure_shuffle_bytes(table.read()) < LARGE_PAYLOAD_BYTES / 10
    assert column(table.read(), "quantity") == dict.fromkeys(range(1000), 1) | {2: 5}


def test_compaction_preserves_read_results_even_if_interrupted(spark, table):
    table.merge(
        create_dataframe(spark, [order(2, quantity=5)]), deduplicate_by_max_quantity
    )
    table.compact()
    Path(table.path, "series=0", "versions=0-1", "_SUCCESS").unlink()
    assert column(table.read(), "quantity") == {1: 1, 2: 5, 11: 1}
    table.compact()
    assert column(table.stored_rows(), "quantity") == {1: 1, 2: 5, 11: 1}

    table.merge(
        create_dataframe(spark, [order(2, quantity=3), order(11, quantity=2)]),
        deduplicate_by_max_quantity,
    )
    assert column(table.changes(since=0, until=2)[1], "quantity") == {2: 5, 11: 2}
    superseded = table.superseded_folders(keep_from=2)
    assert [Path(folder).name for folder in superseded] == [
        "versions=0-0",
        "versions=1-1",
    ]
    assert not any(
        folder in file for folder in superseded for file in table.read().inputFiles()
    )


@pytest.mark.usefixtures("as_if_large")
def test_compaction_shuffles_unchanged_rows_only_above_file_limit(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, f"{tmp_path}/table", RAW_ORDER_SCHEMA)
    table.merge(create_large_payload_orders(spark), deduplicate_by_max_quantity)
    table.merge(
        create_dataframe(spark, [order(n, quantity=5) for n in range(20)]),
        deduplicate_by_max_quantity,
    )
    file_count_before = len(table.stored_rows().inputFiles())
    shuffle_bytes = track_shuffle_bytes_per_write(monkeypatch, versioned)
    table.compact()
    assert shuffle_bytes[-1] < LARGE_PAYLOAD_BYTES / 10
    assert len(table.stored_rows().inputFiles()) < file_count_before
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    monkeypatch.setattr(versioned, "_MAX_FILES_PER_BUCKET", 1)
    table.merge(
        create_dataframe(spark, [order(20, quantity=5)]), deduplicate_by_max_quantity
    )
    table.compact()
    assert shuffle_bytes[-1] > LARGE_PAYLOAD_BYTES / 2
    assert len(table.stored_rows().inputFiles()) <= 4
    assert column(table.stored_rows(), "quantity") == {
        n: 5 if n <= 20 else 1 for n in range(1000)
    }


def test_auto_compaction_skips_large_old_segment(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SEGMENTS", 2)
    df = spark.range(50_000).select(
        col("id").alias("order_id"), xxhash64("id").alias("load")
    )
    table = AppendTable(spark, f"{tmp_path}/table", df.schema)
    for version, batch_df in enumerate([df, df.limit(1), df.limit(2)]):
        table.append(batch_df, version)
    segments = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert (segments, table.read().count()) == (
        {"versions=0-0", "versions=1-2"},
        50_003,
    )


def test_failed_merge_leaves_table_unchanged(spark, table):
    failing_df = create_dataframe(spark, [order(2)]).withColumn(
        "quantity", raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df, deduplicate_by_max_quantity)
    assert column(table.read(), "quantity") == {1: 1, 2: 1, 11: 1}


def test_uncommitted_merge_files_are_ignored_then_overwritten(spark, table):
    table.merge(
        create_dataframe(spark, [order(2, quantity=9)]), deduplicate_by_max_quantity
    )
    Path(table.path, "series=0", "versions=1-1", "_SUCCESS").unlink()
    assert column(table.read(), "quantity") == {1: 1, 2: 1, 11: 1}
    table.merge(
        create_dataframe(spark, [order(11, quantity=3)]), deduplicate_by_max_quantity
    )
    assert column(table.read(), "quantity") == {1: 1, 2: 1, 11: 3}


def test_merge_into_unversioned_layer_is_rejected(spark, tmp_path):
    df = create_dataframe(spark, [order(1)])
    write_layer(df, f"{tmp_path}/silver")
    with pytest.raises(FileExistsError, match="plain layer"):
        UpsertTable(spark, f"{tmp_path}/silver", RAW_ORDER_SCHEMA).merge(
            df, deduplicate_by_max_quantity
        )


def test_mismatched_bucket_spec_is_rejected(table):
    with pytest.raises(ValueError, match="laid out as bucket_10x4"):
        replace(table, buckets=Buckets(span=20, count=4)).read()


def test_append_skips_replayed_batch_and_rejects_older_version(spark, tmp_path):
    table = AppendTable(
        spark, f"{tmp_path}/table", RAW_ORDER_SCHEMA, Buckets(span=10, count=4)
    )
    table.append(create_dataframe(spark, [order(1), order(11)]), version=0)
    table.append(create_dataframe(spark, [order(2)]), version=1)
    files_before = list_parquet_files(table.path)
    table.append(create_dataframe(spark, [order(2)]), version=1)
    assert list_parquet_files(table.path) == files_before
    assert set(
        column(table.near(create_dataframe(spark, [order(3)]), before=1), "status")
    ) == {1}
    with pytest.raises(ValueError, match="older"):
        table.append(create_dataframe(spark, [order(3)]), version=0)
