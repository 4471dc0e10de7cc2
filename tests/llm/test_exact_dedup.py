from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderstrata.llm import exact_dedup
from orderstrata.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from orderstrata.llm.queries import exact_duplicate_groups
from orderstrata.llm.sql import EXACT_DUPLICATE_GROUPS
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ids,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, assert_same_rows


def land(directory: Path, name: str, rows: list[tuple]) -> str:
    directory.mkdir(exist_ok=True)
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    pq.write_table(
        create_arrow_table(records, DOCUMENT_SCHEMA), directory / f"{name}.parquet"
    )
    return str(directory)


def run_reference_sql(path_glob: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.read_parquet(path_glob).create_view("documents")
    return connection.sql(EXACT_DUPLICATE_GROUPS).fetchall()


def test_duplicate_groups_match_reference_sql(spark, corpus_data):
    expected = run_reference_sql(f"{corpus_data}/documents.parquet")
    assert_same_rows(exact_duplicate_groups(spark, corpus_data), expected)


def test_recovers_state_after_crash_and_keeps_late_arriving_lower_id(
    spark, tmp_path, monkeypatch
):
    def write_then_fail(df, path, original_write=exact_dedup.write_layer):
        original_write(df, path)
        raise OSError("stopped for this test")

    def create_job():
        return StreamingDeduplicator(spark, source, f"{tmp_path}/job")

    source = land(tmp_path / "new docs", "day 1+%41", [(5, "a b"), (6, "c"), (7, " c")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(exact_dedup, "write_layer", write_then_fail)
        create_job().catch_up()
    land(tmp_path / "new docs", "day 2", [(1, "a\r\n\tb"), (8, "c"), (9, "C")])
    assert_same_rows(
        create_job().catch_up().drop("locator"),
        run_reference_sql(f"{source}/*.parquet"),
    )
    assert list((tmp_path / "job/checkpoint/state").rglob("*.changelog"))
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_merge_or_split_groups(spark, tmp_path):
    land(tmp_path / "docs", "first", [(n, f"text {n % 400}") for n in range(600)])
    source = land(
        tmp_path / "docs", "second", [(-n, f"text  {n}") for n in range(300, 700)]
    )
    job = StreamingDeduplicator(spark, source, f"{tmp_path}/job", digest_bytes=1)
    assert_same_rows(
        job.catch_up(batch_bytes=1).drop("locator"),
        run_reference_sql(f"{source}/*.parquet"),
    )


def test_verifies_hash_matches_when_file_names_contain_glob_characters(spark, tmp_path):
    land(tmp_path / "docs", "crawl[1]", [(n, f"text {n}") for n in range(40)])
    source = land(
        tmp_path / "docs", "crawl{2,3}", [(-n, f"text {n}") for n in range(30, 90)]
    )
    job = StreamingDeduplicator(spark, source, f"{tmp_path}/job", digest_bytes=1)
    assert ids(job.catch_up().filter("NOT kept")) == list(range(30, 40))


def test_hash_match_is_not_a_duplicate_when_original_row_is_missing(spark, tmp_path):
    source = land(tmp_path / "docs", "first", [(n, f"text {n}") for n in range(60)])
    job = StreamingDeduplicator(spark, source, f"{tmp_path}/job", digest_bytes=1)
    job.catch_up()
    land(tmp_path / "docs", "first", [])
    land(tmp_path / "docs", "second", [(n, f"text {n}") for n in range(60, 120)])
    assert ids(job.catch_up().filter("kept")) == list(range(120))


def test_deduplicates_across_partition_directories(spark, tmp_path):
    docs = documents(
        spark, [(1, "a", None, "web"), (2, "a", None, "books"), (3, "b", None, None)]
    )
    docs.write.parquet(f"{tmp_path}/docs", partitionBy="source")
    job = StreamingDeduplicator(spark, f"{tmp_path}/docs", f"{tmp_path}/job")
    job.catch_up()
    assert_same_rows(job.kept_rows(DOCUMENT_SCHEMA), docs.filter("doc_id != 2"))


def test_streaming_query_scans_source_once(spark, tmp_path, capsys):
    source = land(tmp_path / "docs", "only", [(1, "a")])
    query = StreamingDeduplicator(spark, source, f"{tmp_path}/job").start()
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_deduplicates_edge_case_rows(spark):
    similar_rows = [
        (8, LONG_TEXT.replace("\n", " ")),
        (9, LONG_TEXT + "!"),
        (None, "x"),
        (10, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + similar_rows))
    deduped_df = drop_exact_duplicates(docs)
    assert (deduped_df.dtypes, ids(deduped_df)) == (
        docs.dtypes,
        [1, 3, 4, 5, 6, 7, 7, 9, 10, None],
    )


def test_reuses_source_files_unless_input_is_transformed(spark, tmp_path):
    source_df = spark.read.parquet(
        land(tmp_path / "docs", "only", [(1, "a"), (2, "a"), (3, "a")])
    )
    deduped_df = drop_exact_duplicates(source_df)
    assert ids(deduped_df) == [1]
    assert set(source_df.inputFiles()) <= set(deduped_df.inputFiles())
    assert ids(drop_exact_duplicates(source_df.filter("doc_id > 1"))) == [2]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
