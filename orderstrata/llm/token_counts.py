"""Exact token counts without tokenizing the full corpus.

Byte-level BPE splits a text into pre-tokens, roughly words, and encodes each independently. A
document's token count is therefore the sum of frequency times subword count over its pre-tokens,
and the expensive encoding is needed only once per distinct pre-token in the corpus.

Frequencies are joined to subword counts in two stages. A bounded cache of the most frequent
pre-tokens is sent to every task and resolves most of a document map-side, so common words are never
shuffled. The remaining pre-tokens go through a regular join.
"""

import json
import re
from collections import Counter
from collections.abc import Iterable
from functools import partial
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    map_keys,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from orderstrata.llm.batches import Columns, apply_text_udf
from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise

# Byte-level BPE pre-tokenization: contractions, then runs of a single character class.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[{symbol}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHAR_CLASS_EXAMPLES = {"letter": "a", "number": "1", "symbol": "!", "space": " "}
_CHARACTERS_PER_BLOCK = 256

_MAX_COMMON_BYTES = 32


class BytePairTokenizer:
    """A byte-level BPE ``tokenizer.json`` with separate pre-tokenization and encoding steps.

    Raises:
        ValueError: If the tokenizer's counts are not additive over pre-tokens.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        special_tokens = sorted(
            _get_special_tokens(json.loads(config_json)), key=len, reverse=True
        )
        self._library = Tokenizer.from_str(config_json)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = re.compile(
            "(" + ("|".join(map(re.escape, special_tokens)) or "(?!)") + ")"
        )
        self._ranges = dict.fromkeys(_CHAR_CLASS_EXAMPLES, "")
        self._learn(_CHAR_CLASS_EXAMPLES.values())

    def pre_tokens(self, text: str) -> Counter[str]:
        """Return pre-token frequencies, treating each special token as a single pre-token."""
        if unknown_chars := self._unknown.findall(text):
            self._learn(unknown_chars)
        parts = self._special.split(text)
        counts = Counter(parts[1::2])
        for part in parts[::2]:
            counts.update(self._pre_token.findall(part))
        return counts

    def piece_counts(self, pre_tokens: list[str]) -> Columns:
        """Return the subword count of each pre-token as ``pieces``."""
        encode = partial(self._library.encode, add_special_tokens=False)
        return {"pieces": [len(encode(pre_token)) for pre_token in pre_tokens]}

    def _learn(self, characters: Iterable[str]) -> None:
        """Extend the regex character classes with the code point blocks containing ``characters``."""
        for block in {
            ord(character) // _CHARACTERS_PER_BLOCK for character in characters
        }:
            code_points = range(
                block * _CHARACTERS_PER_BLOCK, (block + 1) * _CHARACTERS_PER_BLOCK
            )
            for char_class, group in groupby(map(chr, code_points), self._kind):
                run = list(group)
                self._ranges[char_class] += f"{re.escape(run[0])}-{re.escape(run[-1])}"
        self._pre_token = re.compile(_PRE_TOKEN_PATTERN.format(**self._ranges))
        self._unknown = re.compile(f"[^{''.join(self._ranges.values())}]")

    def _kind(self, character: str) -> str:
        """Classify a character by which example the library's pre-tokenizer groups it with.

        That pre-tokenizer is several times slower than ``re``, but it has to define the classes
        because other regex engines may use a different Unicode version.
        """
        split = self._library.pre_tokenizer.pre_tokenize_str
        return next(
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(split(example + character)) == 1
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    max_cache_size: int = 200_000,
    sample_size: int = 5000,
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, adding no special tokens.

    A special token that appears in a text counts as one token. Null and empty texts count as zero,
    and no text is truncated. Rows are counted independently, so duplicate rows and null ids are
    preserved, and empty input returns an empty result.

    Args:
        max_cache_size: Maximum number of pre-tokens whose subword counts are sent to every task.
        sample_size: Approximate number of documents sampled to build that cache. Neither
            parameter affects the result.
    """
    tokenizer = BytePairTokenizer(tokenizer_path)
    cache = _build_subword_count_cache(docs, tokenizer, max_cache_size, sample_size)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    pre_tokenized = materialise(
        docs.select(
            "doc_id", n_bytes, _count_pre_tokens(tokenizer, cache).alias("split")
        ).select(
            "doc_id", "n_bytes", "split.*", monotonically_increasing_id().alias("row")
        ),
        "pre-tokens",
    )

    cache_misses = pre_tokenized.select(
        "row", explode("rare").alias("pre_token", "frequency")
    )
    subword_counts = _add_subword_counts(
        cache_misses.select("pre_token").distinct(), tokenizer
    )
    uncached_totals = (
        join_lookup(cache_misses, subword_counts, ["pre_token"])
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return pre_tokenized.join(uncached_totals, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_subword_count_cache(
    docs: DataFrame, tokenizer: BytePairTokenizer, max_cache_size: int, sample_size: int
) -> dict[str, int]:
    """Return subword counts for the short pre-tokens with the highest sampled document frequency."""
    sample = docs.sample(min(1.0, sample_size / max(docs.count(), 1)), seed=0)
    doc_frequencies = (
        sample.select(_count_pre_tokens(tokenizer, {}).alias("split"))
        .select(explode(map_keys("split.rare")).alias("pre_token"))
        .filter(octet_length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .count()
        .filter(col("count") > 1)
    )
    most_frequent = (
        _add_subword_counts(doc_frequencies, tokenizer)
        .orderBy(desc("count"))
        .limit(max_cache_size)
    )
    columns = most_frequent.toArrow().to_pydict()
    return dict(zip(columns["pre_token"], columns["pieces"], strict=True))


def _count_pre_tokens(tokenizer: BytePairTokenizer, cache: dict[str, int]) -> Column:
    """Return each text's token total for cached pre-tokens and the frequencies of uncached ones."""

    def count_batch(texts: list[str]) -> Columns:
        cached_totals, misses_by_text = [], []
        for counts in map(tokenizer.pre_tokens, texts):
            total, misses = 0, []
            for pre_token, frequency in counts.items():
                if subword_count := cache.get(pre_token):
                    total += frequency * subword_count
                else:
                    misses.append((pre_token, frequency))
            cached_totals.append(total)
            misses_by_text.append(misses)
        return {"common_tokens": cached_totals, "rare": misses_by_text}

    return apply_text_udf(count_batch, "common_tokens long, rare map<string, int>")


def _add_subword_counts(
    pre_tokens: DataFrame, tokenizer: BytePairTokenizer
) -> DataFrame:
    counts = apply_text_udf(tokenizer.piece_counts, "pieces long", "pre_token")
    return pre_tokens.withColumn("pieces", counts["pieces"])


def _get_special_tokens(config: dict) -> list[str]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by pre-token."
        )
    return [token["content"] for token in added_tokens]
