"""Tests for toxicity scoring. The insults are synthetic test data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import IntegerType, LongType

from orderstrata.llm.queries import document_toxicity
from orderstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from orderstrata.schemas import record
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe

INSULTS = ["dunce", "blockhead", "blockheads", "nitwit"]


def labels(spark, rows):
    schema = record(doc_id=LongType(), toxic=IntegerType())
    return create_dataframe(
        spark, [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows], schema
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for n in range(100, 400):
        sentences = [
            f"you {generate_text(rng.random(), 6)}" for _ in range(rng.randint(1, 20))
        ]
        if n % 4 == 0:
            sentences[rng.randrange(len(sentences))] += " " + rng.choice(INSULTS)
        rows.append((n, ". ".join(sentences)))
    edge_case_labels = [(1, 1), (2, 1), (4, None), (6, 0), (6, 1), (None, 1), (999, 1)]
    labels_df = labels(
        spark, [(n, int(n % 4 == 0)) for n, _ in rows] + edge_case_labels
    )
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    return fit_toxicity_model(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    text = "Nice 🫖 weather. You NITWIT, you! See v1.2 later\nSo blockheaded a plan"
    result = score_toxicity(documents(spark, [(1, text)]), model).first()
    flagged_sentences = [
        text[sentence.start_char : sentence.end_char] for sentence in result.sentences
    ]
    assert flagged_sentences == ["You NITWIT, you", "So blockheaded a plan"]
    assert result.score > 0.9


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    docs_df = documents(spark, [(1, "Fine. A blockade? Or a dunce")])
    result = score_toxicity(docs_df, model, min_sentence_score=0).first()
    non_toxic_probs = [1 - sentence.score for sentence in result.sentences]
    assert [prob < 1 for prob in non_toxic_probs] == [False, True, True]
    assert 1 - result.score == pytest.approx(
        np.prod(non_toxic_probs) / (1 + np.exp(model.leak))
    )


def test_flags_end_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, f"{LONG_TEXT} Dunce")]
    scores = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert ids(scores) == ids(rows)
    assert ids(row for row in scores if row.score >= 0.5 or row.sentences) == [8]
    assert ids(row for row in scores if row.score == 0) == [1, 2, 3, None]


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_single_class_or_empty_labels_give_constant_prediction(spark, marks):
    docs_df = documents(spark, [(1, "some words"), (2, "more words")])
    model = fit_toxicity_model(docs_df, labels(spark, marks))
    expected = any(toxic for _, toxic in marks)
    assert {row.score >= 0.5 for row in score_toxicity(docs_df, model).collect()} == {
        expected
    }


def test_empty_input_returns_no_scores(spark):
    docs_df = documents(spark, [])
    assert score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, [(1, 1)]))
    ).isEmpty()


def test_held_out_recall_and_precision_exceed_thresholds(spark, larger_shop_data):
    labels_pdf = pd.read_parquet(f"{larger_shop_data}/labels.parquet")
    result_pdf = (
        document_toxicity(spark, larger_shop_data)
        .where("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    assert result_pdf.predicted[result_pdf.toxic == 1].mean() > 0.85
    assert result_pdf.toxic[result_pdf.predicted == 1].mean() > 0.95
