"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return a subset of their input rows, preserving values and any extra columns.

Texts are evaluated without truncation. Null or empty texts have no language and are dropped in the
first stage, but a null id, language or source does not cause a row to be dropped. The second stage
deduplicates repeated rows. Different texts that share an id are treated as separate documents. All
five stages accept empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderstrata.llm.corpus import is_held_out, read_corpus_table
from orderstrata.llm.decontamination import drop_contaminated
from orderstrata.llm.exact_dedup import drop_exact_duplicates
from orderstrata.llm.language import fit_language_model, filter_by_language_score
from orderstrata.llm.mixing import mix_sources, temperature_shares
from orderstrata.llm.simhash import drop_near_duplicates
from orderstrata.session import create_job_session
from orderstrata.sources.workspace import new_work_path, work_scope


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain no letters or have no majority language."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out())), min_score=0.5
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document its positions in the mixture, upsampling small sources.

    The position metadata columns overwrite any input columns with the same names.
    """
    return mix_sources(docs, temperature_shares(docs))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        # A stage's intermediate files are deleted as soon as its output is written.
        with work_scope(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    """Build the training mixture for a data directory and write it sorted by position."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args()
    with create_job_session("corpus-pipeline") as spark, work_scope(spark):
        run(spark, args.data_dir).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
