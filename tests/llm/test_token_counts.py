import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderstrata.llm.queries import TOKENIZER_FILE, document_token_counts
from orderstrata.llm.token_counts import BytePairTokenizer, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "<|endoftext|>",
    "a",
    "é",
    "7",
    "]",
]


@pytest.fixture(scope="module")
def path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


@pytest.fixture(scope="module")
def library_count(path):
    reference_tokenizer = Tokenizer.from_file(path)
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def tokenizer(path) -> BytePairTokenizer:
    return BytePairTokenizer(path)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_subword_counts_of_pre_tokens_sum_to_reference_count(
    tokenizer, library_count, text
):
    frequencies = tokenizer.pre_tokens(text)
    subword_counts = tokenizer.piece_counts(list(frequencies))["pieces"]
    assert sum(map(int.__mul__, frequencies.values(), subword_counts)) == library_count(
        text
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_common", [0, 20])
def test_edge_case_counts_match_reference_tokenizer(
    spark, path, library_count, max_common
):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a<|endoftext|> b  <|endoftext|>"),
        (9, "x" * 5000),
        (10, "\0 🫖"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), path, max_common
    )
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df, expected)


def test_empty_input_returns_no_counts(spark, path):
    assert count_tokens(documents(spark, []), path).isEmpty()


def test_rejects_tokenizer_with_normalisation():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_corpus_counts_match_reference_tokenizer(
    spark, corpus, corpus_data, library_count
):
    reference_rows = zip(
        corpus.doc_id, corpus.text, map(library_count, corpus.text), strict=True
    )
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in reference_rows
    ]
    assert_same_rows(document_token_counts(spark, corpus_data), expected)
