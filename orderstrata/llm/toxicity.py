"""Document- and sentence-level toxicity scoring, trained on document labels only.

This is multiple-instance learning. A logistic model gives each sentence a probability of being
toxic, and a document is clean only if all its sentences are (noisy-OR). Maximising the likelihood
of the document labels attributes them to the sentences that explain them. A leak term absorbs
labels that no sentence explains, so the model does not learn to treat length alone as toxic.

Sentence features (cues) are words and word prefixes, which cover inflections. Spark counts them in
a bounded sample and selects those associated with toxic documents. The optimiser then receives
only feature and sentence indices, with no text.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, log

from orderstrata.llm.batches import Columns, count_hashes, apply_text_udf
from orderstrata.llm.corpus import sample_labelled_documents
from orderstrata.llm.words import SPACE, Words

# Word prefix lengths used as features. None means the whole word.
_STEM_LENGTHS = (4, 5, 6, 7, None)

# Break characters always end a sentence; end punctuation does so only before whitespace.
_SENTENCE_BREAK_CHARS = "\n\r。！？"
_SENTENCE_END_PUNCTUATION = ".!?"

_MIN_TOXIC_OCCURRENCES = 2
_MIN_LIFT = 4
_FIT_STEPS = 400
_LEARNING_RATE = 0.2
_INITIAL_BIAS_AND_LEAK = (-5.0, -5.0)

_SCORES_SCHEMA = "score double, sentences array<struct<start_char: int, end_char: int, score: double>>"


class _Sentences(NamedTuple):
    """The sentences in a batch of texts, stored as first-word indices and text indices."""

    words: Words
    first_words: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Self:
        words = Words.of(texts)
        code_points = words.characters.codes
        char_classes = words.characters.kinds
        is_sentence_end = _is_any_of(code_points, _SENTENCE_BREAK_CHARS)
        is_sentence_end[:-1] |= _is_any_of(
            code_points[:-1], _SENTENCE_END_PUNCTUATION
        ) & (char_classes[1:] == SPACE)
        boundaries = np.unique(
            words.starts.searchsorted(np.append(0, np.flatnonzero(is_sentence_end)))
        )
        return cls(
            words,
            boundaries[:-1],
            words.bounds.searchsorted(boundaries[:-1], "right") - 1,
        )

    def find(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and feature indices of each distinct (sentence, feature) match."""
        feature_ids = vocabulary.get_indexer(_hash_stem_features(self.words).ravel())
        matches = np.flatnonzero(feature_ids >= 0)
        sentence_ids = (
            self.first_words.searchsorted(matches % len(self.words.starts), "right") - 1
        )
        return np.divmod(
            np.unique(sentence_ids * len(vocabulary) + feature_ids[matches]),
            len(vocabulary),
        )

    def span(self, sentence_id: int) -> tuple[int, int]:
        """Return a sentence's character offsets in its text, from its first word through its last."""
        next_start = self.first_words[sentence_id + 1 : sentence_id + 2]
        last_word = next_start[0] - 1 if len(next_start) else -1
        offset = self.words.characters.offsets[self.texts[sentence_id]]
        start = self.words.starts[self.first_words[sentence_id]]
        return start - offset, self.words.ends[last_word] - offset


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model whose sentence logit is ``bias`` plus the ``weights`` of matching ``cues``.

    A sentence with no matching features scores 0. ``leak`` is the log-odds that a document with
    only such sentences is still toxic.
    """

    cues: pd.Index
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, texts: list[str], min_sentence_score: float) -> Columns:
        """Return each text's noisy-OR score and its sentences that reach ``min_sentence_score``."""
        sentences = _Sentences.of(texts)
        sentence_ids, feature_ids = sentences.find(self.cues)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.texts)
        )
        hazards = np.logaddexp(0, logits) * (logits > self.bias)
        scores = -np.expm1(-hazards)
        toxic_spans = [[] for _ in texts]
        for sentence_id in np.flatnonzero(scores >= min_sentence_score):
            toxic_spans[sentences.texts[sentence_id]].append(
                (*sentences.span(sentence_id), scores[sentence_id])
            )
        leak_hazards = np.logaddexp(0, self.leak) * (
            np.diff(sentences.words.bounds) > 0
        )
        clean_probs = np.exp(
            -np.bincount(sentences.texts, hazards, len(texts)) - leak_hazards
        )
        return {"score": 1 - clean_probs, "sentences": toxic_spans}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_features: int = 4096,
    l1_penalty: float = 15.0,
) -> ToxicityModel:
    """Train on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Rows with a null id, label or text are ignored. A duplicate id counts once, and as clean if its
    labels conflict. If there are no toxic documents, the model scores every text 0.

    Args:
        max_documents: Maximum training sample size. The sample is balanced across both labels
            and reweighted to the true class proportions.
        max_features: Maximum number of candidate features.
        l1_penalty: L1 regularisation strength, which drives most weights to zero. It is divided by
            each feature's weight of evidence, favouring words shared by many toxic documents over
            spurious ones.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    sample = sample_labelled_documents(docs, binary_labels, max_documents)
    evidence = _compute_weight_of_evidence(sample, max_features)
    vocabulary = evidence.index

    def extract_features(texts: list[str]) -> Columns:
        sentences = _Sentences.of(texts)
        sentence_ids, feature_ids = sentences.find(vocabulary)
        split_indices = sentences.texts[sentence_ids].searchsorted(
            np.arange(1, len(texts))
        )
        return {
            "has_words": np.diff(sentences.words.bounds) > 0,
            "sentences": np.split(sentence_ids, split_indices),
            "cues": np.split(feature_ids, split_indices),
        }

    features = apply_text_udf(
        extract_features, "has_words boolean, sentences array<long>, cues array<long>"
    )
    bags = sample.withColumn("bag", features).select(
        "doc_id", "label", "label_count", "bag.*"
    )
    penalties = l1_penalty / evidence.to_numpy()
    weights, bias, leak = _fit_noisy_or(bags.toArrow().sort_by("doc_id"), penalties)
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.2
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and toxic ``sentences``.

    ``sentences`` lists all that reach ``min_sentence_score``, in order, each with its score and its
    span from ``start_char`` (zero-based) to ``end_char`` (exclusive). Texts without words, including
    null and empty ones, score 0. Long texts are not truncated. Rows are scored independently, so
    duplicate rows and null ids are preserved, and empty input returns an empty result.
    """
    scored = apply_text_udf(
        partial(model.score, min_sentence_score=min_sentence_score), _SCORES_SCHEMA
    )
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _is_any_of(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce(
        [code_points == ord(character) for character in characters]
    )


def _hash_stem_features(words: Words) -> np.ndarray:
    """Return one row of hashes per stem length, offset so that each length has distinct features."""
    return np.stack([words.hashes(length) + (length or 0) for length in _STEM_LENGTHS])


def _distinct_features(texts: list[str]) -> np.ndarray:
    """Return the features of each text's distinct words. A shared stem counts once per word."""
    words = Words.of(texts)
    features = _hash_stem_features(words)
    return features[
        :, ~pd.Index(features[-1] + words.text_numbers()).duplicated()
    ].ravel()


def _compute_weight_of_evidence(sample: DataFrame, max_features: int) -> pd.Series:
    """Return the weight of evidence of the top features with high lift in toxic documents."""
    class_counts = dict(sample.groupBy("label").count().collect())
    toxic_counts = count_hashes(sample.where("label"), _distinct_features).toDF(
        "hash", "toxic"
    )
    clean_counts = count_hashes(sample.where("NOT label"), _distinct_features).toDF(
        "hash", "clean"
    )
    clean_rate = (coalesce("clean", lit(0)) + 0.5) / (class_counts.get(False, 0) + 1)
    lift = col("toxic") / class_counts.get(True, 1) / clean_rate
    top_features = (
        toxic_counts.where(col("toxic") >= _MIN_TOXIC_OCCURRENCES)
        .join(clean_counts, "hash", "left")
        .where(lift >= _MIN_LIFT)
        .withColumn("evidence", col("toxic") * log(lift))
        .orderBy(desc("evidence"), "hash")
        .take(max_features)
    )
    vocabulary = pd.Index([row.hash for row in top_features], np.int64)
    return pd.Series([row.evidence for row in top_features], vocabulary, float)


def _fit_noisy_or(
    bags: pa.Table, penalties: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative feature weights, the bias and the leak term using projected Adam.

    A sentence's hazard is its negative log-probability of being clean, so a document's hazard is
    the sum of its sentence hazards and the leak hazard.
    """
    bags = bags.filter(pc.field("has_words"))
    is_toxic = bags["label"].to_numpy()
    if not is_toxic.any():
        return np.zeros_like(penalties), -np.inf, -np.inf
    sample_weights = bags["label_count"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    sample_weights /= sample_weights[is_toxic][0]

    feature_ids = pc.list_flatten(bags["cues"]).to_numpy()
    sentence_keys = [
        pc.list_parent_indices(bags["cues"]),
        pc.list_flatten(bags["sentences"]),
    ]
    (bag_ids, _), sentence_ids = np.unique(sentence_keys, axis=1, return_inverse=True)

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        sentence_hazards = np.logaddexp(
            0, bias + np.bincount(sentence_ids, weights[feature_ids])
        )
        leak_hazard = np.logaddexp(0, leak)
        bag_hazards = np.bincount(bag_ids, sentence_hazards, len(bags)) + leak_hazard
        bag_grad = sample_weights * np.where(
            is_toxic, np.exp(-bag_hazards) / np.expm1(-bag_hazards), 1
        )
        logit_grad = bag_grad[bag_ids] * -np.expm1(-sentence_hazards)
        weight_grad = (
            np.bincount(feature_ids, logit_grad[sentence_ids], len(weights)) + penalties
        )
        return np.append(
            weight_grad, [logit_grad.sum(), bag_grad.sum() * -np.expm1(-leak_hazard)]
        )

    params = np.append(np.zeros_like(penalties), _INITIAL_BIAS_AND_LEAK)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(_FIT_STEPS):
        gradient = compute_gradient(params[:-2], *params[-2:])
        first_moment += (gradient - first_moment) * max(0.1, 1 / (step + 1))
        second_moment += (gradient**2 - second_moment) * max(0.05, 1 / (step + 1))
        params -= (
            _LEARNING_RATE
            * (1 - step / _FIT_STEPS)
            * first_moment
            / np.sqrt(second_moment + 1e-12)
        )
        params[:-2] = params[:-2].clip(min=0)
    return params[:-2], *params[-2:].tolist()
