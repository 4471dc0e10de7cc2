import pytest

from orderstrata.llm.__main__ import execute, parse_arguments


def test_runs_query_by_name_and_writes_output(spark, corpus_data, tmp_path):
    command = f"chat_perspectives --data {corpus_data} --out {tmp_path}/out"
    result = execute(spark, parse_arguments(command.split()))
    assert result["rows"] == spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_rejects_operator_name_as_query():
    with pytest.raises(SystemExit, match="2"):
        parse_arguments(["mix_sources", "--data", "in", "--out", "out"])
