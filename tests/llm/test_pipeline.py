import pytest

import corpus_pipeline
from orderstrata.sources.workspace import materialise
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tests.test_lost_executors import losing_shuffle_output

QUESTION = generate_text(500, 30)
CLEAN_ROWS = [
    (n, generate_text(n, 60), "north", "web" if n % 4 else "books")
    for n in range(100, 140)
]
INJECTED_ROWS = [
    (200, generate_text(100, 60).replace(" ", "\t"), "north", "web"),
    (201, f"{LONG_TEXT} kravik", None, "web"),
    (202, f"{generate_text(202, 60)} {QUESTION}", "north", None),
]


def write_data_folder(spark, directory, rows) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    benchmark_df = documents(spark, [(1, QUESTION)]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def planted_data(spark, tmp_path_factory) -> str:
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("planted"),
        CLEAN_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS,
    )


@pytest.fixture(scope="module")
def outputs(spark, planted_data) -> dict:
    results = {
        "input": (docs := spark.read.parquet(f"{planted_data}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialise(stage(spark, docs, planted_data), name)
    return results


@pytest.mark.parametrize(
    ("stage", "others"),
    [
        ("language_id", [5, 6, 6, 7, 7, 200, 201, 202, None]),
        ("exact_dedup", [5, 6, 7, 7, 201, 202, None]),
        ("near_dedup", [5, 6, 7, 7, 202, None]),
        ("decontamination", [5, 6, 7, 7, None]),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_schema(outputs, stage, others):
    assert ids(outputs[stage]) == ids(CLEAN_ROWS + [(doc_id,) for doc_id in others])
    assert outputs[stage].dtypes == outputs["input"].dtypes


def test_mixture_contains_all_documents_that_pass_filters(outputs):
    first_epoch_df = outputs["mixing"].filter("epoch = 0").select("doc_id", "text")
    assert_same_rows(
        first_epoch_df, outputs["decontamination"].select("doc_id", "text")
    )


def test_mixture_is_unchanged_after_shuffle_output_loss(spark, planted_data, outputs):
    with losing_shuffle_output(spark):
        assert_same_rows(corpus_pipeline.run(spark, planted_data), outputs["mixing"])


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).isEmpty()
