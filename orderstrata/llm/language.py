"""Language identification with a string kernel.

The blended-spectrum presence kernel measures passage similarity by shared character n-grams of all
lengths up to a maximum. A one-vs-rest kernel ridge regression model is fitted in the span of a
small set of landmark passages (the Nystroem method). Training therefore collects only a small
matrix from each task, and inference requires no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_instr, substring

from orderstrata.llm.batches import (
    Batches,
    Columns,
    apply_text_udf,
    sum_over_partitions,
    text_bytes,
    iter_text_chunks,
)
from orderstrata.llm.corpus import sample_labelled_documents
from orderstrata.llm.words import LETTER, MARK, Characters

UNDETERMINED = "und"

_HAS_LETTER = r"\p{L}"
_PASSAGES_PER_MATMUL = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    """Cosine similarity between sets of hashed character n-grams, ignoring case and non-letters.

    A very long text would contain nearly every n-gram, so texts are split into equal passages of at
    most ``passage_chars``. A text's kernel is the mean over its passages, weighted by letter count.
    """

    longest_ngram: int = 4
    feature_bits: int = 15
    passage_chars: int = 2048

    def presence(self, passages: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a binary n-gram feature vector and a letter count for each passage."""
        # Padding prevents n-grams from crossing passage boundaries.
        padding = " " * (self.longest_ngram - 1)
        characters = Characters.of(
            [*(padding + passage for passage in passages), padding]
        )
        offsets = characters.offsets[:-1]
        end = characters.offsets[-2]
        codes = characters.codes * (characters.kinds >= MARK) + np.uint32(1)
        row_offsets = np.repeat(
            np.arange(len(passages)) << self.feature_bits, np.diff(offsets)
        )

        features = np.zeros(len(passages) << self.feature_bits, np.float32)
        ngrams = np.zeros(end, np.uint32)
        for position in range(self.longest_ngram):
            ngrams = (ngrams + codes[position : position + end]) * _HASH_MULTIPLIER
            features[row_offsets + (ngrams >> (32 - self.feature_bits))] = 1
        letter_counts = np.add.reduceat(
            characters.kinds >= LETTER, offsets[:-1], dtype=np.int32
        )
        return features.reshape(len(passages), -1), letter_counts

    def project(
        self, texts: list[str], projection: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return text features times ``projection`` (one row per feature), and letter counts."""
        passages = [
            (i, passage) for i, text in enumerate(texts) for passage in self._cut(text)
        ]
        weighted_sums = np.zeros((len(texts), projection.shape[1]))
        letter_counts = np.zeros(len(texts))
        for start in range(0, len(passages), _PASSAGES_PER_MATMUL):
            text_indices, batch = map(
                list, zip(*passages[start : start + _PASSAGES_PER_MATMUL])
            )
            features, batch_letter_counts = self.presence(batch)
            scale = batch_letter_counts / np.sqrt(features.sum(axis=1))
            np.add.at(
                weighted_sums, text_indices, (features @ projection) * scale[:, None]
            )
            np.add.at(letter_counts, text_indices, batch_letter_counts)
        return weighted_sums / np.maximum(letter_counts, 1)[:, None], letter_counts

    def _cut(self, text: str) -> list[str]:
        count = math.ceil(len(text) / self.passage_chars)
        return [
            text[len(text) * n // count : len(text) * (n + 1) // count]
            for n in range(count)
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has one row per feature and one column per language.

    The weights are the landmark features multiplied by their regression coefficients. Precomputing
    this product is equivalent to evaluating the kernel between each text and every landmark.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> Columns:
        """Return each text's top language and its score, normalised over all positive scores."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        raw_scores, letter_counts = self.kernel.project(texts, self.weights)
        predictions = np.array(self.languages)[raw_scores.argmax(axis=1)]
        scores = raw_scores.clip(min=1e-9)
        return {
            "lang_pred": np.where(letter_counts > 0, predictions, UNDETERMINED),
            "score": np.where(
                letter_counts > 0, scores.max(axis=1) / scores.sum(axis=1), 0.0
            ),
        }


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    num_landmarks: int = 256,
    ridge: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Train a classifier that predicts a document's ``lang`` from its ``text``.

    Rows with a null id, a null language or no letters are ignored. If no rows remain, the returned
    model has no languages.

    Args:
        max_documents: Maximum size of the training sample, which is balanced across languages.
        num_landmarks: Number of sampled passages used as the basis. Allow a few dozen per language.
        ridge: L2 regularisation strength for each one-vs-rest function.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels, max_documents).filter(
        col("text").rlike(_HAS_LETTER)
    )
    languages = sorted(row.label for row in sample.select("label").distinct().collect())
    if not languages:
        return LanguageModel(
            kernel, [], np.zeros((2**kernel.feature_bits, 0), np.float32)
        )

    first_letter = regexp_instr("text", lit(_HAS_LETTER))
    passages = sample.withColumn(
        "text", substring("text", first_letter, kernel.passage_chars)
    )
    landmarks = [
        row.text for row in passages.orderBy("draw", "doc_id").take(num_landmarks)
    ]
    gram, rhs = np.hsplit(
        _normal_equations(sample, landmarks, languages, kernel), [len(landmarks)]
    )

    basis = _landmark_features(landmarks, kernel).astype(np.float64)
    # Use least squares because duplicate landmarks can make the system rank-deficient.
    coefficients = np.linalg.lstsq(gram + ridge * (basis.T @ basis), rhs, rcond=1e-10)[
        0
    ]
    return LanguageModel(kernel, languages, (basis @ coefficients).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text and return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null, empty or have no letters get ``und`` with a score of 0, as do all texts if
    the model has no languages. Ties are broken by language name. Rows are scored independently, so
    duplicates and null ids are preserved, and an empty input gives an empty result.
    """
    return docs.select("doc_id", _prediction(model).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a detected language scoring at least ``min_score``, preserving all columns.

    A model with no languages can't score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_HAS_LETTER))
    return docs.filter(_prediction(model)["score"] >= max(min_score, math.ulp(0)))


def _prediction(model: LanguageModel) -> Column:
    return apply_text_udf(model.predict, "lang_pred string, score double")


def _landmark_features(landmarks: list[str], kernel: SpectrumKernel) -> np.ndarray:
    """Return a feature matrix with one L2-normalised column per landmark."""
    features, _ = kernel.presence(landmarks)
    features /= np.sqrt(features.sum(axis=1, keepdims=True))
    return features.T


def _normal_equations(
    sample: DataFrame,
    landmarks: list[str],
    languages: list[str],
    kernel: SpectrumKernel,
) -> np.ndarray:
    """Compute [K'K | K'Y] for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def accumulate(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            basis = _landmark_features(landmarks, kernel)
            chunks = iter_text_chunks(batch["text"])
            similarity = np.vstack(
                [kernel.project(texts, basis)[0] for texts in chunks]
            )
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            total += similarity.T @ np.hstack([similarity, targets])
        return total

    return sum_over_partitions(sample.select("label", text_bytes()), accumulate, shape)
