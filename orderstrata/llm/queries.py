"""Queries that run the text operators with standard settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderstrata.llm.chat import render_per_participant
from orderstrata.llm.corpus import is_held_out, read_corpus_table
from orderstrata.llm.decontamination import flag_contaminated
from orderstrata.llm.exact_dedup import StreamingDeduplicator
from orderstrata.llm.language import fit_language_model, identify_languages
from orderstrata.llm.mixing import mix_sources, temperature_shares
from orderstrata.llm.pseudo_likelihood import score_documents, train_masked_model
from orderstrata.llm.repeated_lines import remove_repeated_runs
from orderstrata.llm.simhash import near_duplicate_groups
from orderstrata.llm.token_counts import count_tokens
from orderstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from orderstrata.sources.workspace import new_work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding ``held_out`` documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=3, max_distance=2)


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of at least three lines or fifty words that occur earlier in the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_runs(docs, min_lines=3, min_words=50)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    work_dir = new_work_path(spark, "exact-dedup")
    deduplicator = StreamingDeduplicator(
        spark, f"{data_dir}/documents.parquet", work_dir
    )
    return deduplicator.catch_up().drop("locator")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that copy a benchmark item, with the matched item, location and similarity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def document_pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and list toxic sentences. Training excludes ``held_out`` labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "sentences",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a read order using temperature-scaled weights so that large sources don't dominate."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_shares(docs))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    return render_per_participant(read_corpus_table(spark, data_dir, "conversations"))
