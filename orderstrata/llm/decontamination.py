"""Finding copies of benchmark items in training documents, edited ones included.

An item's seeds are those of its word n-grams that are unlikely to arise by chance, going by the
frequencies of their words in the whole corpus. Rarity is judged by words and not by the n-gram's
own count, so that an item stays findable however often it has leaked. Passages that contain a seed
are joined to its items, and Smith-Waterman alignment then scores each such pair.

Documents are only scanned. A Bloom filter of the seeds decides which few passages leave the task.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    percent_rank,
    posexplode,
    size,
    struct,
    xxhash64,
)

from orderstrata.llm.alignment import Alignment, align
from orderstrata.llm.batches import Columns, count_hashes, apply_text_udf
from orderstrata.llm.bloom import BloomFilter
from orderstrata.llm.corpus import DOCUMENT_KEY, document_key, filter_by_document_keys
from orderstrata.llm.words import Words, ngram_hashes
from orderstrata.operators.lookup import join_lookup, join_stored_lookup
from orderstrata.sources.workspace import materialise

# The hash under which all words that no item has are counted together.
_OOV_WORD_ID = 0

_PASSAGES_SCHEMA = """passages array<struct<
    seeds: array<long>, passage_words: array<int>, starts: array<int>, ends: array<int>>>"""


@dataclass(frozen=True)
class ContaminationRules:
    """What counts as a copy. Case, punctuation and white space never matter.

    An alignment scores 1 for each equal word and loses 0.5 for each edited one. It is a copy if it
    reaches ``min_similarity`` times the item's words, but at least ``min_score`` and at most
    ``ample_score`` is asked. A shorter item must occur whole, and one shorter than a seed can't
    be told from ordinary text and is never found.

    Attributes:
        seed_words: The length of a seed. A copy must have one seed intact.
        max_chance: An n-gram is a seed if its words' frequencies multiply to no more than this. The
            rarer half of an item's n-grams always are.
        margin_words: How far beyond a seed an alignment can reach at least, on either side. A
            longer copy is reported by its best passage.
    """

    min_similarity: float = 0.5
    min_score: float = 8
    ample_score: float = 13
    seed_words: int = 3
    max_chance: float = 1e-9
    margin_words: int = 64

    def required_score(self, item_words: Column) -> Column:
        """The score from which an alignment with an item of so many words is a copy."""
        scaled = least(item_words * self.min_similarity, lit(self.ample_score))
        return least(item_words, greatest(scaled, lit(self.min_score))).cast("double")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """One row for each document and each item that it copies, with their best alignment.

    Null and empty texts match nothing, on either side, and whole texts are searched. Items with the
    same text are one item, under the least ``item_id``. Rows with the same id and text are one
    document. Null ids are reported as null. Of tied alignments the first counts. If either table
    is empty, so is the result.

    Returns:
        ``doc_id``, ``text_hash``, ``item_id``, ``score``, its ``similarity`` as a share of the
        item's words, and the copy's characters from ``start_char`` (from 0) up to ``end_char``.
    """
    items = materialise(_tokenize_benchmark(benchmark, rules), "items")
    seeds = materialise(_select_rare_seeds(docs, items, rules), "seeds")
    find_passages = partial(
        _extract_candidate_passages, BloomFilter.of(seeds.select("seed")), rules
    )
    passages = materialise(
        docs.select(
            *document_key(),
            apply_text_udf(find_passages, _PASSAGES_SCHEMA).alias("found")
        )
        .select(*DOCUMENT_KEY, inline("found.passages"))
        .withColumn("passage", monotonically_increasing_id()),
        "passages",
    )

    hits = passages.select("passage", explode("seeds").alias("seed"))
    candidates = (
        join_stored_lookup(hits, seeds, ["seed"]).select("passage", "item").distinct()
    )
    pairs = join_stored_lookup(
        passages.drop("seeds").join(candidates, "passage"),
        items.drop("ngrams"),
        ["item"],
    )
    return _select_best_matches(pairs, rules)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """For each row of ``docs``: whether it is ``contaminated``, and the best of its ``find_leaks``.

    A clean row has no ``leaked_items``, a score and similarity of 0, and no item or characters.
    """
    leak = struct("item_id", "score", "similarity", "start_char", "end_char")
    worst = (
        find_benchmark_matches(docs, benchmark, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("leaked_items"),
            min_by(leak, struct(-col("similarity"), leak)).alias("leak"),
        )
    )
    return (
        join_lookup(
            docs.select(*document_key()), worst, DOCUMENT_KEY, "left", salt=False
        )
        .select(
            "doc_id", isnotnull("leak").alias("contaminated"), "leaked_items", "leak.*"
        )
        .fillna(0, ["leaked_items", "score", "similarity"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds nothing."""
    leaked = (
        find_benchmark_matches(docs, benchmark, rules).select(*DOCUMENT_KEY).distinct()
    )
    return filter_by_document_keys(docs, leaked, "anti")


def _tokenize_benchmark(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    def split(texts: list[str]) -> Columns:
        words = Words.of(texts)
        hashes = np.split(words.hashes(), words.bounds[1:-1])
        ngrams = [ngram_hashes(item, rules.seed_words) for item in hashes]
        return {"item_words": hashes, "ngrams": ngrams}

    return (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn(
            "split", apply_text_udf(split, "item_words array<long>, ngrams array<long>")
        )
        .select(xxhash64("item_id", "text").alias("item"), "item_id", "split.*")
    )


def _select_rare_seeds(
    docs: DataFrame, items: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Each distinct ``seed`` of each ``item``."""
    words = items.select(
        "item", "ngrams", posexplode("item_words").alias("place", "hash")
    )
    words = words.withColumn("seed", get("ngrams", "place")).drop("ngrams")
    vocabulary = BloomFilter.of(words.select("hash").distinct())

    def item_words_in(texts: list[str]) -> np.ndarray:
        hashes = Words.of(texts).hashes()
        known = np.full_like(hashes, _OOV_WORD_ID)
        found = vocabulary.find(hashes)
        known[found] = hashes[found]
        return known

    counts = materialise(count_hashes(docs, item_words_in), "word-counts")
    all_words = counts.agg(F.sum("count")).first()[0] or 1
    frequency = log(coalesce("count", lit(0.5)) / all_words)
    item = Window.partitionBy("item")
    chance = col("log_chance")
    return (
        join_stored_lookup(words, counts, ["hash"], "left")
        .withColumn(
            "log_chance",
            F.sum(frequency).over(
                item.orderBy("place").rowsBetween(0, rules.seed_words - 1)
            ),
        )
        .filter(col("seed").isNotNull())
        .withColumn("rank", percent_rank().over(item.orderBy(chance)))
        .filter((chance <= math.log(rules.max_chance)) | (col("rank") <= 0.5))
        .select("seed", "item")
        .distinct()
    )


def _extract_candidate_passages(
    seeds: BloomFilter, rules: ContaminationRules, texts: list[str]
) -> Columns:
    """Cut texts into blocks of a margin's length. One with a seed, and margins, is a passage."""
    words = Words.of(texts)
    margin = rules.margin_words
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, rules.seed_words)
    hits = seeds.find(ngrams)

    blocks: dict[tuple[int, int], set[int]] = {}
    for hit, text in zip(
        hits, words.bounds.searchsorted(hits, "right") - 1, strict=True
    ):
        if hit + rules.seed_words <= words.bounds[text + 1]:
            block = hit - (hit - words.bounds[text]) % margin
            blocks.setdefault((text, block), set()).add(ngrams[hit])

    passages = [[] for _ in texts]
    for (text, block), found in blocks.items():
        first, end = words.bounds[text : text + 2]
        span = slice(
            max(block - margin, first), min(block + 2 * margin + rules.seed_words, end)
        )
        offset = words.characters.offsets[text]
        passages[text].append(
            {
                "seeds": sorted(found),
                "passage_words": hashes[span].astype(np.int32),
                "starts": (words.starts[span] - offset).astype(np.int32),
                "ends": (words.ends[span] - offset).astype(np.int32),
            }
        )
    return {"passages": passages}


def _select_best_matches(pairs: DataFrame, rules: ContaminationRules) -> DataFrame:
    required = rules.required_score(size("item_words"))
    aligned = arrow_udf(_align_pairs, "struct<score: double, start: long, end: long>")
    # Marked so that the planner doesn't run it once for the filter and again for the result.
    best = aligned.asNondeterministic()("item_words", "passage_words", required)
    score = col("best.score")
    copy = struct(
        score,
        (score / size("item_words")).alias("similarity"),
        get("starts", col("best.start").cast("int")).alias("start_char"),
        get("ends", col("best.end").cast("int") - 1).alias("end_char"),
    )
    return (
        pairs.withColumn("best", best)
        .filter(score >= required)
        .groupBy(*DOCUMENT_KEY, "item", "item_id")
        .agg(min_by(copy, struct(-score, copy)).alias("copy"))
        .select(*DOCUMENT_KEY, "item_id", "copy.*")
    )


def _align_pairs(items: pa.Array, passages: pa.Array, required: pa.Array) -> pa.Array:
    """Align each pair, unless it shares too few words to reach the ``required`` score."""
    found = []
    for item, passage, enough in zip(
        items, passages, required.to_pylist(), strict=True
    ):
        item, passage = (
            item.values.to_numpy().astype(np.int32),
            passage.values.to_numpy(),
        )
        present = set(passage.tolist())
        shared = sum(word in present for word in item.tolist())
        found.append(align(item, passage) if shared >= enough else Alignment(0.0, 0, 0))
    return pa.array([alignment._asdict() for alignment in found])
