"""Utilities for reading corpus tables, sampling training data and filtering documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise

# Composite key that identifies a document even when its id is null or not unique. Rows that match
# on both columns are duplicates of the same document.
DOCUMENT_KEY = ("doc_id", "text_hash")

_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split that is excluded from classifier training."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(False))


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [col("doc_id"), xxhash64("text").alias("text_hash")]


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join against ``keys`` on ``DOCUMENT_KEY``."""
    keyed_docs = docs.select(struct("*").alias("row"), *document_key())
    joined = join_lookup(
        keyed_docs, keys.select(*DOCUMENT_KEY), DOCUMENT_KEY, how, salt=False
    )
    return joined.select("row.*")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Materialise a deterministic, roughly class-balanced sample of at most ``max_documents``.

    Rows with a null id, label or text are excluded. The sample is deduplicated by id, keeping the
    row that sorts first by label and text.

    Args:
        labels: The ``label`` for some or all ``doc_id`` values.

    Returns:
        ``doc_id``, ``text``, ``label``, ``label_count`` (the label's count in ``labels``) and
        ``draw`` (the sampling key). Taking the lowest ``draw`` values gives a balanced subsample.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = valid_labels.groupBy("label").agg(count("*").alias("label_count"))
    sampled_labels = (
        join_lookup(valid_labels, label_counts, ["label"])
        .withColumn("draw", pmod(xxhash64("doc_id"), col("label_count")))
        .filter(col("draw") < max_documents)
        .orderBy("draw", "doc_id", "label")
        .limit(max_documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct("label", "text", "label_count", "draw")).alias("least"))
        .select("doc_id", "least.*")
    )
    num_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return materialise(
        sample.repartition(num_partitions).sortWithinPartitions("doc_id"), "sample"
    )
