import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderstrata.llm.alignment import align
from orderstrata.llm.decontamination import (
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from orderstrata.llm.queries import benchmark_contamination
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

QUESTION = generate_text(500, 40, "south")
ESSAY = generate_text(501, 600, "south")


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_alignment_score(left, right) -> float:
    scores = np.zeros((len(left) + 1, len(right) + 1))
    for i, j in np.ndindex(len(left), len(right)):
        diagonal_score = scores[i, j] + (1 if left[i] == right[j] else -0.5)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 0.5, scores[i + 1, j] - 0.5
        )
    return scores.max()


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14).map(np.array)] * 2)
def test_alignment_matches_smith_waterman_reference(item, passage):
    alignment = align(item, passage)
    assert alignment.score == reference_alignment_score(item, passage)
    assert alignment.score == reference_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


def test_finds_edited_copies_and_their_offsets(spark):
    words = QUESTION.split()
    copies = {
        1: QUESTION,
        2: ",\n".join(words).upper(),
        3: " ".join("other" if n % 4 == 1 else word for n, word in enumerate(words)),
        4: " ".join([*words[:9], "added", "words", *words[9:20], *words[23:]]),
        5: " ".join(words[10:24]),
    }
    non_matches = {6: " ".join(words[:7]), 7: " ".join(reversed(words))}
    texts = {
        n: f"{generate_text(n, 50)} {passage}. {generate_text(9, 90)}"
        for n, passage in (copies | non_matches).items()
    }
    matches_df = find_benchmark_matches(
        documents(spark, texts.items()), benchmark(spark, [(70, QUESTION)])
    )
    matches_by_id = {row.doc_id: row for row in matches_df.collect()}
    assert {
        n: texts[n][row.start_char : row.end_char] for n, row in matches_by_id.items()
    } == copies
    assert {n: row.score for n, row in matches_by_id.items()} == {
        1: 40,
        2: 40,
        3: 25,
        4: 34.5,
        5: 14,
    }


@pytest.mark.usefixtures("as_if_large")
def test_detects_item_leaked_into_a_third_of_the_corpus(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {QUESTION if n % 3 == 0 else ''}")
        for n in range(300)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, QUESTION), (2, ESSAY)]))
    assert (clean_df.dtypes, ids(clean_df)) == (
        docs.dtypes,
        [n for n in range(300) if n % 3],
    )


def test_flagging_handles_edge_case_documents_and_items(spark):
    items = [
        (3, QUESTION),
        (2, QUESTION),
        (2, QUESTION),
        (None, ESSAY),
        (4, None),
        (5, "12 7"),
    ]
    single_match_rows = [
        (8, f"{LONG_TEXT} {QUESTION}"),
        (None, QUESTION),
        (9, ESSAY),
        (9, ESSAY),
    ]
    multi_match_rows = [(7, f"{ESSAY} {QUESTION}")]
    flags = flag_contaminated(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS + single_match_rows + multi_match_rows)
        ),
        with_conflicting_columns(benchmark(spark, items)),
    )
    expected_clean = [(doc_id, False, 0, None) for doc_id, _ in EDGE_CASE_ROWS]
    expected_contaminated = [
        (8, True, 1, 2),
        (None, True, 1, 2),
        *[(9, True, 1, None)] * 2,
        (7, True, 2, 2),
    ]
    assert_same_rows(
        flags.select(flags.columns[:4]), expected_clean + expected_contaminated
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_returns_no_matches_when_either_input_is_empty(spark, rows, items):
    assert find_benchmark_matches(
        documents(spark, rows), benchmark(spark, items)
    ).isEmpty()


def test_flags_corpus_documents_containing_benchmark_items(spark, corpus, corpus_data):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text)
        for text in pd.read_parquet(f"{corpus_data}/benchmark.parquet").text
    ]
    expected_ids = corpus.doc_id[
        [
            any(item in text for item in items)
            for text in map(normalise_text, corpus.text)
        ]
    ]
    flags = benchmark_contamination(spark, corpus_data).toPandas()
    assert len(flags) == len(corpus)
    assert set(flags.doc_id[flags.contaminated]) == set(expected_ids) != set()
