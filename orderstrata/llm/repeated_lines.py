"""Deduplicate runs of lines across the corpus using winnowing.

The minimum of each window of consecutive line hashes is a fingerprint (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical runs select the same line, so any duplicate at least one window
long is guaranteed to share a fingerprint with its first occurrence. Windows need fewer lines when
the lines are long, so a single copied paragraph is also detected.

Only positions with a repeated fingerprint are candidates. Each is expanded left and right into all
possible windows, which are matched to the earliest identical window. This uses an aggregation and
a lookup join instead of pairwise comparison, so even a line that occurs in a third of all documents
costs no more than any other. Overlapping or adjacent matches are merged into a single run.

A duplicate passage may start and end mid-line, leaving too few complete lines to form a window.
Short lines are therefore also compared together with their surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import IntegerType, LongType

from orderstrata.llm.batches import Batches
from orderstrata.llm.corpus import DOCUMENT_KEY, document_key
from orderstrata.operators.lookup import join_lookup
from orderstrata.schemas import record
from orderstrata.sources.workspace import materialise

_PADDING = " \t\r\x0b\x0c"
_PASSAGES_PER_BATCH = 2**15


@dataclass(frozen=True)
class _WindowSize:
    """Window thresholds: ``lines`` consecutive lines, or fewer with at least ``words`` words."""

    lines: int
    words: int

    def windows(self, lines: Column) -> Column:
        """Return all windows in an array of hashed lines."""

        def is_full_window(run: Column) -> Column:
            word_count = aggregate(run["words"], lit(0), lambda acc, x: acc + x)
            return (size(run) == self.lines) | (word_count >= self.words)

        def build_windows_at(_: Column, index: Column) -> Column:
            lengths = sequence(lit(1), least(size(lines) - index, lit(self.lines)))
            return F.filter(
                transform(lengths, lambda n: F.slice(lines, index + 1, n)),
                is_full_window,
            )

        return flatten(transform(lines, build_windows_at))


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicates of earlier runs with at least ``min_lines`` lines or ``min_words`` words.

    The first occurrence is kept. A run is earlier if its document has a lower id, or if it ends
    before the duplicate starts in the same document. Null ids sort last, and ties are broken by
    text hash. Lines are split on line feeds, trimmed and compared by 64-bit hash. Blank lines
    neither count towards nor interrupt a run, and are removed only inside a match. Words are split
    on whitespace. Matching words before and after a duplicate line count towards ``min_words``,
    even if they cover only part of their own lines. Only whole lines are removed.

    Null and empty texts are returned unchanged with a line count of 0. A fully duplicated text
    becomes empty. Rows with the same id and text are treated as one document, and each gets the
    same result. Cost per text is linear in its line count. Empty input returns an empty result.

    Returns:
        For each row: ``doc_id``, the remaining ``text``, the original ``n_lines``, the number of
        ``removed_lines``, and the ``removed_runs`` as one-based ``first`` and ``last`` lines.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1.")
    window_size = _WindowSize(min_lines, min_words)
    positions = materialise(
        _select_fingerprint_positions(docs, window_size), "line-fingerprints"
    )
    repeated_fingerprints = (
        positions.groupBy("fingerprint").count().filter(col("count") > 1).drop("count")
    )
    windows = _expand_to_windows(
        join_lookup(positions, repeated_fingerprints, ["fingerprint"], "semi"),
        window_size,
    )
    window_matches = _find_repeated_windows(windows).select(
        *DOCUMENT_KEY, "first", "last"
    )
    passage_matches = _find_repeated_windows(_build_passages(docs, min_words)).select(
        *DOCUMENT_KEY, "number", "number"
    )
    runs = _merge_windows(window_matches.union(passage_matches))
    return _remove_runs(
        join_lookup(
            docs.select(*document_key(), "text"), runs, DOCUMENT_KEY, "left", salt=False
        )
    )


def _select_fingerprint_positions(
    docs: DataFrame, window_size: _WindowSize
) -> DataFrame:
    """Return each selected line's hash and the ``context`` lines that may share its window."""
    lines = col("lines")

    def with_context(position: Column) -> Column:
        start = greatest(position - window_size.lines + 1, lit(1))
        return struct(
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, start, position + window_size.lines - start).alias(
                "context"
            ),
        )

    min_hash_positions = transform(
        window_size.windows(lines), lambda window: array_min(window)["place"]
    )
    return docs.select(
        *document_key(), _hashed_lines(window_size.words).alias("lines")
    ).select(
        *DOCUMENT_KEY,
        inline(transform(array_distinct(min_hash_positions), with_context)),
    )


def _hashed_lines(word_limit: int) -> Column:
    """Return each non-blank line's ``hash``, position among them (``place``) and line ``number``.

    The ``words`` count is capped at ``word_limit``, at which point a line forms a window by itself.
    """
    return transform(
        _non_blank_lines(),
        lambda line, index: struct(
            xxhash64(line["content"]).alias("hash"),
            (index + 1).alias("place"),
            line["number"].alias("number"),
            size(split(line["content"], r"\s+", word_limit)).alias("words"),
        ),
    )


def _non_blank_lines() -> Column:
    """Return the ``number`` and trimmed ``content`` of each non-blank line."""
    numbered_lines = transform(
        _lines(),
        lambda line, index: struct(
            (index + 1).alias("number"), btrim(line, lit(_PADDING)).alias("content")
        ),
    )
    return F.filter(numbered_lines, lambda line: line["content"] != "")


def _expand_to_windows(positions: DataFrame, window_size: _WindowSize) -> DataFrame:
    """Return the ``hashes``, ``first`` and ``last`` line of each window that selected a position."""
    return (
        positions.withColumn("window", explode(window_size.windows(col("context"))))
        .filter(array_min("window.hash") == col("fingerprint"))
        .select(
            *DOCUMENT_KEY,
            col("window.hash").alias("hashes"),
            array_min("window.number").alias("first"),
            array_max("window.number").alias("last"),
        )
    )


def _build_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Build passages of ``min_words`` around short lines, with ``first`` and ``last`` word indices.

    Identical passages have at least half of their context words on one side of the line. Only
    lines that repeat together with such a half are therefore expanded into all possible passages.
    """
    texts = docs.select(
        *document_key(), make_valid_utf8("text").cast("binary").alias("text")
    )
    half_passages = materialise(
        _hash_short_line_passages(texts, min_words, in_halves=True).drop("first"),
        "line-halves",
    )
    repeated_hashes = (
        half_passages.groupBy("hashes").count().filter(col("count") > 1).drop("count")
    )
    candidate_lines = (
        join_lookup(half_passages, repeated_hashes, ["hashes"], "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set("number").alias("numbers"))
    )
    candidate_docs = join_lookup(texts, candidate_lines, DOCUMENT_KEY, salt=False)
    passages = _hash_short_line_passages(candidate_docs, min_words, in_halves=False)
    return materialise(passages, "line-passages").withColumn(
        "last", col("first") + min_words - 1
    )


def _hash_short_line_passages(
    texts: DataFrame, min_words: int, in_halves: bool
) -> DataFrame:
    """Apply ``_iter_passage_hashes`` to all lines if ``in_halves``, else to those in ``numbers``."""
    key_schema = texts.select(*DOCUMENT_KEY).schema
    schema = record(
        key_schema, number=IntegerType(), first=IntegerType(), hashes=LongType()
    )

    def iter_batch_passages(batch: pa.RecordBatch) -> Iterator[tuple[int, ...]]:
        for row_index, text in enumerate(batch["text"]):
            line_numbers = None if in_halves else batch["numbers"][row_index].as_py()
            for passage in _iter_passage_hashes(
                text.as_py() or b"", line_numbers, min_words, in_halves
            ):
                yield row_index, *passage

    def expand_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = chain.from_iterable(iter_batch_passages(batch))
            while len(
                chunk := np.fromiter(islice(values, 4 * _PASSAGES_PER_BATCH), np.uint64)
            ):
                row_indices, line_numbers, passage_starts, hashes = (
                    chunk.view(np.int64).reshape(-1, 4).T
                )
                columns = [batch[name].take(row_indices) for name in DOCUMENT_KEY]
                columns += [
                    line_numbers.astype(np.int32),
                    passage_starts.astype(np.int32),
                    hashes,
                ]
                yield pa.record_batch(columns, schema.fieldNames())

    return texts.mapInArrow(expand_batches, schema)


def _iter_passage_hashes(
    text: bytes, line_numbers: list[int] | None, min_words: int, in_halves: bool
) -> Iterator[tuple[int, int, int]]:
    """Yield the line number, first word index and hash of each passage around a short line.

    The context words needed to reach ``min_words`` are split between left and right in every
    possible way. With ``in_halves``, only half as many are used, all from one side or the other.
    """
    lines = text.split(b"\n")
    words = text.split()
    end = 0
    selected_lines = (
        range(1, len(lines) + 1) if line_numbers is None else set(line_numbers)
    )
    for line_number, line in enumerate(lines, 1):
        start, end = end, end + len(line.split())
        words_needed = min_words - (end - start)
        if start == end or words_needed <= 0 or line_number not in selected_lines:
            continue
        context_size = (words_needed + 1) // 2 if in_halves else words_needed
        line_hash = xxhash.xxh64_intdigest(line.strip())
        for left_size in (0, context_size) if in_halves else range(context_size + 1):
            passage_start = start - left_size
            passage_end = end + context_size - left_size
            if passage_start >= 0 and passage_end <= len(words):
                passage = b" ".join(words[passage_start:passage_end])
                yield line_number, passage_start, xxhash.xxh64_intdigest(
                    passage, line_hash ^ left_size
                )


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that start after the earliest identical window ends."""

    def build_sort_key(position_col: str) -> Column:
        return struct(
            isnull("doc_id").alias("lacks_id"),
            *DOCUMENT_KEY,
            col(position_col).alias("line"),
        )

    first_occurrences = (
        windows.groupBy("hashes")
        .agg(
            F.min(build_sort_key("last")).alias("first_end"),
            F.max(build_sort_key("first")).alias("last_start"),
        )
        .filter(col("first_end") < col("last_start"))
        .drop("last_start")
    )
    return join_lookup(windows, first_occurrences, ["hashes"]).filter(
        col("first_end") < build_sort_key("first")
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into maximal runs.

    A run ends where the number of window ends equals the number of window starts.
    """
    starts = col("firsts")
    ends = col("lasts")
    at_boundary = lit(True)
    run_starts = F.filter(
        starts, lambda line, i: coalesce(line > get(ends, i - 1) + 1, at_boundary)
    )
    run_ends = F.filter(
        ends, lambda line, i: coalesce(line + 1 < get(starts, i + 1), at_boundary)
    )
    return (
        windows.groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("first", "last")).alias("spans"))
        .withColumns(
            {"firsts": sort_array("spans.first"), "lasts": sort_array("spans.last")}
        )
        .select(*DOCUMENT_KEY, run_starts.alias("first"), run_ends.alias("last"))
        .select(*DOCUMENT_KEY, arrays_zip("first", "last").alias("runs"))
    )


def _remove_runs(docs: DataFrame) -> DataFrame:
    lines, runs = col("lines"), col("runs")
    retained_segments = zip_with(
        array_prepend(runs["last"], 0),
        array_append(runs["first"], size(lines) + 1),
        lambda prev_end, next_start: F.slice(
            lines, prev_end + 1, next_start - prev_end - 1
        ),
    )
    deduplicated_text = when(runs.isNull(), col("text")).otherwise(
        array_join(flatten(retained_segments), "\n")
    )
    removed_runs = coalesce(runs, array())
    return docs.withColumn("lines", _lines()).select(
        "doc_id",
        deduplicated_text.alias("text"),
        when(col("text") != "", size(lines)).otherwise(0).alias("n_lines"),
        aggregate(
            removed_runs, lit(0), lambda acc, run: acc + run["last"] - run["first"] + 1
        ).alias("removed_lines"),
        removed_runs.alias("removed_runs"),
    )


def _lines() -> Column:
    return split("text", "\n")
