"""Score documents by pseudo-log-likelihood under a masked language model.

Each token is masked in turn and predicted from its left and right context. A document's score is
the sum of those log-probabilities (Salazar et al., "Masked Language Model Scoring", 2020). Tokens
are lowercased words and runs of punctuation.

The model is trained on the whole corpus with parameter averaging. Each round covers one shard of
the documents: every task trains a copy of the network on its partition, and the weights are averaged.

Every token in the corpus gets its own probability. The network predicts frequent tokens directly.
For any other token it predicts a hash bucket, whose probability is divided among its tokens by
count. The counts grow with the corpus, so they stay in a lookup table that rare tokens are joined
to. Document text is never shuffled.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from orderstrata.llm.batches import (
    Batches,
    Columns,
    count_hashes,
    iter_partition_chunks,
    apply_text_udf,
    rebatch_arrays,
    sum_over_partitions,
    text_bytes,
)
from orderstrata.llm.window_network import NetworkConfig, WindowNetwork
from orderstrata.llm.words import Words
from orderstrata.operators.lookup import join_stored_lookup
from orderstrata.sources.workspace import materialise

# Number of hash buckets for out-of-vocabulary tokens, assigned by their first two characters.
_POOLS = 256
_SHUFFLED_WINDOWS = 2**18
# Each task's update is weighted by its token count divided by this value, to keep the sums small.
_TOKEN_UNIT = 2**20
# Maximum number of token counts cached per task. Cached tokens skip the join; scores are unaffected.
_HELD_COUNTS = 2**18
# Fixed-point scale for the joined log counts, so that their sum is independent of row order.
_LOG_UNIT = 2**32


@dataclass(frozen=True)
class Vocabulary:
    """Ids for the most frequent tokens, followed by one id per out-of-vocabulary bucket.

    Attributes:
        common: Keys of the tokens with a dedicated id, in descending order of frequency.
        counts: Corpus frequency of each id.
        log_shares: Log-probability of an unseen token within each bucket, and 0 for other ids.
            With add-one smoothing, a token seen n times is n + 1 times as likely.
    """

    common: pd.Index
    counts: np.ndarray
    log_shares: np.ndarray

    def windows(self, texts: list[str], reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context window and the index of its source text."""
        keys, text_indices = _tokenize(texts)
        return self.windows_of(keys, text_indices, reach), text_indices

    def windows_of(
        self, keys: np.ndarray, text_indices: np.ndarray, reach: int
    ) -> np.ndarray:
        """Build context windows from token ``keys`` and the indices of their source texts."""
        vocab_size = len(self.counts)
        num_texts = text_indices.max(initial=0) + 1
        ids = self.common.get_indexer(keys)
        positions = np.arange(len(ids)) + reach * (text_indices + 1)
        padded = np.full(
            len(ids) + reach * (num_texts + 1),
            vocab_size,
            np.min_scalar_type(vocab_size),
        )
        padded[positions] = np.where(
            ids >= 0, ids, vocab_size - _POOLS + (keys & (_POOLS - 1))
        )
        offsets = [0, *range(-reach, 0), *range(1, reach + 1)]
        return np.stack([padded.take(positions + offset) for offset in offsets], axis=1)


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model and its vocabulary.

    Attributes:
        held_counts: In-memory counts of the most frequent tokens, indexed by token key.
        stored_counts: The ``hash`` and ``count`` of all other tokens. These are read from a work
            directory, so only use the model within the ``work_scope`` it was trained in.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    held_counts: pd.Series
    stored_counts: DataFrame

    def score(self, texts: list[str]) -> Columns:
        """Return the token count and pseudo-log-likelihood of each text in a small batch."""
        scores = _score_with_cached_counts(
            self.vocabulary, self.network, self.held_counts, texts
        )
        rare_tokens = scores.pop("rare")
        keys = rare_tokens.flatten().to_pylist()
        text_indices = rare_tokens.value_parent_indices().to_numpy()
        counts = dict(self.stored_counts.where(col("hash").isin(keys)).collect())
        corrections = np.log1p([counts.get(key, 0) for key in keys])
        np.add.at(scores["pseudo_log_likelihood"], text_indices, corrections)
        return scores


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for per-task AdaGrad, with weights averaged ``rounds`` times per epoch."""

    epochs: int = 1
    rounds: int = 3
    batch_tokens: int = 4096
    learning_rate: float = 0.1


def train_masked_model(
    docs: DataFrame,
    network_config: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedModel:
    """Count the tokens in the corpus, then train on every token once per epoch.

    Null and empty texts are ignored, and duplicate rows count once per occurrence. If the corpus
    has no tokens, the model predicts a uniform distribution over ids. Training is deterministic
    for a given partitioning.

    Raises:
        ValueError: If the vocabulary size does not exceed the number of out-of-vocabulary buckets.
    """
    if network_config.tokens <= _POOLS:
        raise ValueError(f"The network must predict more than {_POOLS} tokens.")
    hash_counts_df = count_hashes(
        docs, lambda texts: _token_keys(Words.of(texts, with_symbols=True))
    )
    token_counts_df = materialise(hash_counts_df, "token-counts")
    vocabulary = _build_vocabulary(token_counts_df, network_config.tokens)
    network = WindowNetwork.from_counts(network_config, vocabulary.counts)
    shard = pmod(xxhash64("doc_id"), lit(training.rounds))
    for round_number in range(training.epochs * training.rounds):
        texts = docs.where(shard == round_number % training.rounds).select(text_bytes())
        train_fn = partial(
            _train_partition, vocabulary, network, training, round_number
        )
        weighted_sum = sum_over_partitions(texts, train_fn, (len(network.weights) + 1,))
        if weighted_sum[-1] > 0:
            averaged_weights = network.weights + (
                weighted_sum[:-1] / weighted_sum[-1]
            ).astype(np.float32)
            network = WindowNetwork(network_config, averaged_weights)
    return MaskedModel(vocabulary, network, *_split_token_counts(token_counts_df))


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Perplexity is per token, and is lower for text that resembles the corpus. A text with no tokens,
    such as a null or empty one, has a log-likelihood of 0 and a null perplexity. Long texts are
    not truncated. Rows are scored independently, so duplicate rows and null ids are preserved, and
    empty input gives an empty result.
    """
    score_col = apply_text_udf(
        partial(
            _score_with_cached_counts,
            model.vocabulary,
            model.network,
            model.held_counts,
        ),
        "n_tokens long, pseudo_log_likelihood double, rare array<long>",
    )
    indexed_df = docs.select("doc_id", score_col.alias("scored")).select(
        "doc_id", "scored.*", monotonically_increasing_id().alias("row")
    )
    scored_df = materialise(indexed_df, "token-scores")
    rare_tokens_df = scored_df.select("row", explode("rare").alias("hash"))
    corrections_df = (
        join_stored_lookup(rare_tokens_df, model.stored_counts, ["hash"])
        .groupBy("row")
        .agg(
            (F.sum((log1p("count") * _LOG_UNIT).cast("long")) / _LOG_UNIT).alias("gain")
        )
    )
    log_likelihood = col("pseudo_log_likelihood") + coalesce("gain", lit(0.0))
    perplexity = exp(-try_divide("pseudo_log_likelihood", "n_tokens"))
    return (
        scored_df.join(corrections_df, "row", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("pseudo_log_likelihood"))
        .withColumn("pseudo_perplexity", perplexity)
    )


def _score_with_cached_counts(
    vocabulary: Vocabulary,
    network: WindowNetwork,
    cached_counts: pd.Series,
    texts: list[str],
) -> dict:
    """Score texts, treating uncached bucketed tokens as unseen and listing them in ``rare``."""
    keys, text_indices = _tokenize(texts)
    windows = vocabulary.windows_of(keys, text_indices, network.shape.reach)
    scores = network.log_probabilities(windows) + vocabulary.log_shares[windows[:, 0]]
    oov_indices = np.flatnonzero(windows[:, 0] >= len(vocabulary.counts) - _POOLS)
    cache_positions = cached_counts.index.get_indexer(keys[oov_indices])
    is_cached = cache_positions >= 0
    scores[oov_indices[is_cached]] += np.log1p(
        cached_counts.to_numpy()[cache_positions[is_cached]]
    )
    rare_indices = oov_indices[~is_cached]
    offsets = (
        text_indices[rare_indices]
        .searchsorted(np.arange(len(texts) + 1))
        .astype(np.int32)
    )
    return {
        "n_tokens": np.bincount(text_indices, minlength=len(texts)),
        "pseudo_log_likelihood": np.bincount(text_indices, scores, len(texts)).astype(
            float
        ),
        "rare": pa.ListArray.from_arrays(offsets, keys[rare_indices]),
    }


def _tokenize(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's key and the index of its source text."""
    words = Words.of(texts, with_symbols=True)
    return _token_keys(words), words.text_numbers()


def _token_keys(words: Words) -> np.ndarray:
    """Return each token's hash, with its bucket id in the low bits."""
    return (words.hashes() & -_POOLS) | (words.hashes(first=2) & (_POOLS - 1))


def _split_token_counts(token_counts_df: DataFrame) -> tuple[pd.Series, DataFrame]:
    """Split counts into a cache and a lookup table at the lowest threshold that fits the cache."""
    cumulative_distinct, threshold = 0, 0
    for count, num_distinct in sorted(
        token_counts_df.groupBy("count").agg(F.count("*")).collect()
    )[::-1]:
        cumulative_distinct += num_distinct
        if cumulative_distinct > _HELD_COUNTS:
            threshold = count
            break
    frequent_tokens = token_counts_df.where(col("count") > threshold).toArrow()
    cached_counts = pd.Series(
        frequent_tokens["count"].to_numpy(), frequent_tokens["hash"].to_numpy()
    )
    return cached_counts, token_counts_df.where(col("count") <= threshold)


def _build_vocabulary(token_counts_df: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary from token counts, collecting only one row per id to the driver."""
    top_tokens = token_counts_df.orderBy(desc("count"), "hash").take(size - _POOLS)
    bucket_stats_df = token_counts_df.groupBy(pmod("hash", lit(_POOLS))).agg(
        F.sum("count"), F.count("*")
    )

    # Each bucket also reserves probability mass for unseen tokens.
    counts = np.zeros(size)
    denominators = np.ones(size)
    for bucket, count, num_distinct in bucket_stats_df.collect():
        counts[bucket - _POOLS] += count
        denominators[bucket - _POOLS] += num_distinct
    for token_id, (key, count) in enumerate(top_tokens):
        counts[token_id] = count
        counts[key % _POOLS - _POOLS] -= count
        denominators[key % _POOLS - _POOLS] -= 1
    denominators[-_POOLS:] += counts[-_POOLS:]
    return Vocabulary(
        pd.Index([key for key, _ in top_tokens], np.int64),
        counts,
        -np.log(denominators),
    )


def _train_partition(
    vocabulary: Vocabulary,
    start: WindowNetwork,
    training: TrainingConfig,
    round_number: int,
    batches: Batches,
) -> np.ndarray:
    """Train on a partition. Return the weight delta times the scaled token count, then that count."""
    network = WindowNetwork(start.shape, start.weights.copy())
    learning_rate = training.learning_rate / math.sqrt(1 + round_number)
    rng = np.random.default_rng(round_number)
    num_tokens = 0
    squared_grad_sum = np.ones_like(network.weights)
    scratch = np.empty_like(network.weights)

    chunks = iter_partition_chunks(batches)
    windows = (vocabulary.windows(texts, start.shape.reach)[0] for texts in chunks)
    for shuffle_buffer in rebatch_arrays(windows, _SHUFFLED_WINDOWS):
        num_steps = math.ceil(len(shuffle_buffer) / training.batch_tokens)
        for batch_indices in np.array_split(
            rng.permutation(len(shuffle_buffer)), num_steps
        ):
            grad = network.gradient(shuffle_buffer.take(batch_indices, axis=0))
            squared_grad_sum += np.square(grad, out=scratch)
            grad *= learning_rate
            grad /= np.sqrt(squared_grad_sum, out=scratch)
            network.weights -= grad
        num_tokens += len(shuffle_buffer)
    return np.append(network.weights - start.weights, 1) * (num_tokens / _TOKEN_UNIT)
