import math
import random

import numpy as np
import pytest

from orderstrata.llm import pseudo_likelihood
from orderstrata.llm.pseudo_likelihood import (
    TrainingConfig,
    score_documents,
    train_masked_model,
)
from orderstrata.llm.queries import document_pseudo_likelihoods
from orderstrata.llm.window_network import NetworkConfig, WindowNetwork
from tests.llm.support import EDGE_CASE_ROWS, documents, ids, with_conflicting_columns
from tests.support import column

SMALL_NETWORK = NetworkConfig(
    reach=1, embedding=8, hidden=16, classes=17, class_size=16
)
TINY_NETWORK = NetworkConfig(reach=2, embedding=3, hidden=4, classes=3, class_size=4)


@pytest.fixture
def network() -> WindowNetwork:
    network = WindowNetwork(TINY_NETWORK)
    network.weights[:] = np.random.default_rng(0).normal(0, 0.5, len(network.weights))
    return network


@pytest.fixture(scope="module")
def model(spark):
    """Train on a synthetic corpus in which each colour and the noun after it determine each other."""
    rng = random.Random(0)
    pairs = ["red rose", "blue sky", "green leaf", "white snow"]
    rows = [(n, " , ".join(rng.choices(pairs, k=30))) for n in range(240)]
    training_config = TrainingConfig(rounds=2, batch_tokens=64)
    return train_masked_model(
        documents(spark, rows).repartition(3), SMALL_NETWORK, training_config
    )


def test_token_probabilities_sum_to_one(network):
    windows = np.array(
        [[token, 3, 1, TINY_NETWORK.tokens, 7] for token in range(TINY_NETWORK.tokens)]
    )
    assert np.exp(network.log_probabilities(windows)).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(1).integers(TINY_NETWORK.tokens, size=(20, 5))
    gradient = network.gradient(windows)
    differences = []
    for perturbation in np.eye(len(gradient), dtype=np.float32) * 0.01:
        plus, minus = (
            WindowNetwork(TINY_NETWORK, network.weights + sign * perturbation)
            for sign in (1, -1)
        )
        differences.append(
            (minus.log_probabilities(windows) - plus.log_probabilities(windows)).sum()
        )
    assert gradient == pytest.approx(np.array(differences) / 0.02, abs=0.01)


def test_large_batch_matches_per_window_results(network):
    windows = np.random.default_rng(2).integers(TINY_NETWORK.tokens, size=(3000, 5))
    single_windows = windows[:, None]
    scores = np.concatenate(
        [network.log_probabilities(window) for window in single_windows]
    )
    assert network.log_probabilities(windows) == pytest.approx(scores, abs=1e-5)
    assert network.gradient(windows) == pytest.approx(
        sum(map(network.gradient, single_windows)), abs=0.01
    )


def test_scores_stay_finite_with_large_weights(network):
    network.weights *= 1000
    windows = np.random.default_rng(3).integers(TINY_NETWORK.tokens, size=(200, 5))
    assert np.isfinite(network.log_probabilities(windows)).all()


def test_predicts_tokens_from_left_and_right_context(model):
    windows, _ = model.vocabulary.windows(
        [", red rose , red sky ,"], SMALL_NETWORK.reach
    )
    _, colour, noun, _, wrong_colour, wrong_noun, _ = model.network.log_probabilities(
        windows
    )
    assert min(colour, noun) > math.log(0.8)
    assert max(wrong_colour, wrong_noun) < math.log(0.1)


def test_score_sums_over_tokens_independently_of_other_texts(model):
    text = "blue sky , green leaf"
    windows, _ = model.vocabulary.windows([text], SMALL_NETWORK.reach)
    scores = model.score(["red", text, "", "rose"])
    assert scores["n_tokens"].tolist() == [1, 5, 0, 1]
    expected = model.network.log_probabilities(windows).sum()
    assert scores["pseudo_log_likelihood"][1] == pytest.approx(expected, rel=1e-5)


def test_fluent_text_has_lower_perplexity_than_shuffled_text_and_gibberish(
    spark, model
):
    texts = [
        "red rose , white snow , blue sky",
        "rose white , sky red , snow blue",
        "qx zv , jk",
    ]
    scores_df = score_documents(documents(spark, enumerate(texts)), model)
    perplexity = column(scores_df, "pseudo_perplexity", by="doc_id")
    assert 5 * perplexity[0] < min(perplexity[1], perplexity[2])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("held", [0, 17, 100])
def test_pooled_token_is_scored_by_its_own_frequency(spark, monkeypatch, held):
    monkeypatch.setattr(pseudo_likelihood, "_HELD_COUNTS", held, raising=False)
    # Synthetic words: sixteen use up the dedicated token IDs, so those prefixed with "zq" share a pool.
    words = (
        [f"w{n}" for n in range(16)] * 200
        + ["zqoften"] * 100
        + ["zqsome"] * 9
        + ["zqonce"]
    )
    model = train_masked_model(
        documents(spark, [(0, " ".join(words))]),
        SMALL_NETWORK,
        TrainingConfig(epochs=0),
    )
    texts = ["zqoften", "zqsome", "zqonce", "zqnever", "zqsome w1 zqsome zqoften", ""]
    rows = sorted(score_documents(documents(spark, enumerate(texts)), model).collect())
    scores = np.array([row.pseudo_log_likelihood for row in rows])
    pool_log_prob = model.network.log_probabilities(
        model.vocabulary.windows(["zq"], SMALL_NETWORK.reach)[0]
    )
    assert np.exp(scores[:4] - pool_log_prob) == pytest.approx(
        np.array([101, 10, 2, 1]) / 114, rel=1e-5
    )
    assert model.score(texts)["pseudo_log_likelihood"] == pytest.approx(
        scores, rel=1e-5
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    model = train_masked_model(docs_df, SMALL_NETWORK, TrainingConfig(rounds=1))
    scores = score_documents(docs_df, model).collect()
    assert ids(scores) == ids(EDGE_CASE_ROWS)
    assert sorted(row.n_tokens for row in scores) == [
        0,
        0,
        0,
        0,
        6,
        30,
        30,
        30,
        30,
        30,
        78_000,
    ]
    assert model.vocabulary.counts.sum() == sum(row.n_tokens for row in scores)
    for row in scores:
        assert row.pseudo_perplexity > 1 if row.n_tokens else row[2:] == (0, None)


def test_empty_input_produces_uniform_model(spark):
    model = train_masked_model(
        documents(spark, []), SMALL_NETWORK, TrainingConfig(rounds=1)
    )
    assert score_documents(documents(spark, []), model).isEmpty()
    scored_row = score_documents(documents(spark, [(1, "any words")]), model).first()
    assert scored_row.pseudo_perplexity == pytest.approx(SMALL_NETWORK.tokens, rel=1e-4)


def test_trained_model_outperforms_unigram_baseline_on_corpus(
    spark, corpus, corpus_data
):
    docs_df = spark.read.parquet(f"{corpus_data}/documents.parquet")
    baseline_df = score_documents(
        docs_df, train_masked_model(docs_df, training=TrainingConfig(epochs=0))
    )
    trained_pdf = document_pseudo_likelihoods(spark, corpus_data).toPandas()
    gain = (
        trained_pdf.pseudo_log_likelihood.sum()
        - baseline_df.toPandas().pseudo_log_likelihood.sum()
    )
    assert len(trained_pdf) == len(corpus)
    assert gain / trained_pdf.n_tokens.sum() > 0.5
