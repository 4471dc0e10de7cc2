import math
import zlib

import numpy as np
import pytest

from orderstrata.llm.language import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from orderstrata.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column

TRAINING_ROWS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate([*SYLLABLES] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, None, "west"),
        (101, "1234", "west"),
        (None, "wq", "west"),
        (102, "wq", None),
    ]
    rows = TRAINING_ROWS + TRAINING_ROWS[:2] + invalid_rows
    return fit_language_model(with_conflicting_columns(documents(spark, rows)))


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    def extract_ngrams(text):
        padded = f"   {text}   "
        return {
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - 2)
        }

    left, right = "the cat sat", "that hat"
    kernel = SpectrumKernel(longest_ngram=3, feature_bits=20)
    features, letter_counts = kernel.presence(["The CAT,sat", right])
    assert letter_counts.tolist() == [9, 7]
    assert features[0] @ features[1] == len(
        extract_ngrams(left) & extract_ngrams(right)
    )
    cosine = kernel.project([left], features[1:].T / math.sqrt(features[1].sum()))[0]
    expected = len(extract_ngrams(left) & extract_ngrams(right)) / math.sqrt(
        len(extract_ngrams(left)) * len(extract_ngrams(right))
    )
    assert cosine[0, 0] == pytest.approx(expected)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    def extract_features(texts):
        features = model.kernel.presence(texts)[0].astype(float)
        return features / np.linalg.norm(features, axis=1, keepdims=True)

    x_train = extract_features([text for _, text, _ in TRAINING_ROWS])
    test_texts = [generate_text(99, 9, "south"), "kra la"]
    targets = [[lang == name for name in model.languages] for *_, lang in TRAINING_ROWS]
    dual_coef = np.linalg.solve(
        x_train @ x_train.T + 0.01 * np.eye(len(x_train)), np.array(targets, float)
    )
    outputs, _ = model.kernel.project(test_texts, model.weights)
    assert outputs == pytest.approx(
        extract_features(test_texts) @ x_train.T @ dual_coef, abs=1e-3
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = generate_text(1, 2000, "south") + " " + generate_text(2, 20_000, "east")
    result = identify_languages(documents(spark, [(1, text)]), model).first()
    assert result.lang_pred == "east"
    assert 0.7 < result.score < 0.97


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    result = identify_languages(docs, model)
    alphabetic_rows = [row for row in EDGE_CASE_ROWS if row[1] and row[1][0].isalpha()]
    expected = [
        (row[0], "north" if row in alphabetic_rows else "und") for row in EDGE_CASE_ROWS
    ]
    assert model.languages == ["east", "north", "south"]
    assert_same_rows(
        result.where("(score = 0) = (lang_pred = 'und')").drop("score"), expected
    )
    filtered_df = filter_by_language_score(docs, model)
    assert (filtered_df.schema, ids(filtered_df)) == (docs.schema, ids(alphabetic_rows))


def test_filters_out_text_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(3, 30, language) for language in SYLLABLES)
    assert ids(
        filter_by_language_score(
            documents(spark, [(1, mixed_text), (2, generate_text(3, 5))]), model
        )
    ) == [2]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).isEmpty()
    docs = documents(spark, [(1, "words"), (2, "1234")])
    assert column(identify_languages(docs, model), "lang_pred", by="doc_id") == {
        1: "und",
        2: "und",
    }
    assert ids(filter_by_language_score(docs, model)) == [1]


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    held_out = corpus.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    corpus.assign(lang=corpus.lang.mask(held_out, "xx")).to_parquet(
        tmp_path / "documents.parquet"
    )
    result = corpus.merge(
        document_languages(spark, str(tmp_path)).toPandas(), validate="1:1"
    )
    assert result.held_out.tolist() == held_out.tolist()
    assert (result.lang == result.lang_pred)[held_out].mean() > 0.98
    assert result.score.between(0, 1).all()
