import subprocess
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, xxhash64

from orderstrata.llm.batches import sum_over_partitions
from orderstrata.llm.bloom import BloomFilter
from orderstrata.llm.corpus import sample_labelled_documents
from orderstrata.llm.language import SpectrumKernel
from orderstrata.llm.pseudo_likelihood import MaskedModel
from orderstrata.llm.token_counts import BytePairTokenizer
from orderstrata.llm.toxicity import ToxicityModel
from orderstrata.llm.words import Words
from tests.llm.support import documents, ids
from tests.support import column


def extract_words(text: str, **options) -> list[str]:
    words = Words.of([text], **options)
    return [
        text[start:end] for start, end in zip(words.starts, words.ends, strict=True)
    ]


def test_extracts_words_across_unicode_scripts():
    assert extract_words("Größe 42, नमस्ते—東京!") == [
        "Größe",
        "42",
        "नमस्ते",
        "東",
        "京",
    ]
    assert extract_words("well... ok?!", with_symbols=True) == [
        "well",
        "...",
        "ok",
        "?!",
    ]
    assert extract_words("") == extract_words(" \n") == []


@settings(max_examples=50, deadline=None, database=None)
@given(st.lists(st.text("abAé ,\n", max_size=12), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = [word.lower() for text in texts for word in extract_words(text)]
    hashes = Words.of(texts).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    assert hashes == [Words.of([word]).hashes()[0] for word in words]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(21_000).select("id", xxhash64("id").alias("hash"))
    bloom = BloomFilter.of(hashes_df.filter("id < 1000").select("hash"))
    matched_indices = bloom.find(hashes_df.toArrow().sort_by("id")["hash"].to_numpy())
    assert set(matched_indices) >= set(range(1000))
    assert len(matched_indices) < 1010


def test_sum_over_partitions_returns_exact_totals(spark):
    def summarise(batches):
        numbers = [number for batch in batches for number in batch["id"].to_pylist()]
        return np.array([sum(numbers) / 4, len(numbers)])

    total = sum_over_partitions(spark.range(5, numPartitions=8), summarise, (2,))
    assert total.tolist() == [2.5, 5]


def test_sample_is_bounded_stratified_and_deterministic(spark):
    docs = documents(
        spark, [(n, "text", "rare" if n < 20 else "common") for n in range(2000)]
    )
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_labelled_documents(docs, labels, 100)
    label_counts = column(sample.groupBy("label").count(), "count", by="label")
    assert label_counts == {"rare": 20, "common": 80}
    assert ids(sample) == ids(
        sample_labelled_documents(docs.repartition(3), labels.repartition(5), 100)
    )


def test_executor_code_unpickles_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [SpectrumKernel, MaskedModel, ToxicityModel, BytePairTokenizer]
    )
    script = "import pickle, sys; sys.modules['orderstrata'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
