"""Incremental exact deduplication of a document directory using stateful streaming.

For every digest seen, Spark's RocksDB state store holds the id and locator (file path and row
index) of the first document with that digest. There is no watermark, so duplicates are detected no
matter how late they arrive. A digest match is only a candidate duplicate. It is confirmed by
fetching both texts by locator and comparing them byte for byte.

Texts are excluded from the state and its shuffle. The state is a streaming aggregation, so partial
aggregation reduces each task's duplicates to one row and large groups don't become hot keys.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StringType, StructType

from orderstrata.operators.lookup import join_lookup, join_stored_lookup
from orderstrata.schemas import record
from orderstrata.sources.folders import glob_paths
from orderstrata.sources.layers import SUCCESS_MARKER, write_layer
from orderstrata.sources.tables import create_empty_df, stream_parquet
from orderstrata.sources.workspace import materialise, new_work_path, work_scope

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_WHITE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_LOCATOR = record(file=StringType(), row=LongType())

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


class StreamingDeduplicator:
    """Finds documents with identical text after collapsing each whitespace run to one space.

    Null text is treated as empty, and texts are compared in full regardless of length. Reusing a
    ``folder`` resumes from its checkpoint and processes only new files.

    Args:
        source: Parquet file or directory with ``doc_id`` and ``text``. Files must stay in place.
        folder: Directory for the checkpoint and batch results. Must be accessible to all executors.
        digest_bytes: Length of the SHA-256 prefix used as the state key. Fewer bytes mean smaller
            state and more hash collisions, but the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        id_type: DataType = LongType(),
        digest_bytes: int = 32,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.digest_bytes = digest_bytes
        self._id_type = id_type

    def start(
        self, every: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), else ``availableNow``."""
        stream = stream_parquet(
            self.spark, self.source, self._document_schema, batch_bytes
        )
        sha256 = unhex(sha2(_normalised_text(), 256)).alias("sha256")
        # Both branches below share this shuffle, so each text is read and hashed only once.
        # Exchange reuse requires identical plans up to this point, which the column rename ensures.
        incoming = (
            stream.select(col("doc_id").alias("id"), _row_locator(stream), sha256)
            .repartition("locator")
            .withColumnRenamed("id", "doc_id")
            .withColumn("digest", substring("sha256", 1, self.digest_bytes))
        )
        state = (
            incoming.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("batch_time", *_dedup_sort_keys())).alias("first"))
        )

        writer = (
            incoming.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .foreachBatch(self._record_verdicts)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"availableNow": True}
                    if every is None
                    else {"processingTime": every}
                )
            )
        )
        with _with_default_conf(self.spark, _STATE_ON_DISK):
            return writer.start()

    def catch_up(self, batch_bytes: int | None = None) -> DataFrame:
        """Process all currently available files, stop the query and return ``groups``."""
        self.start(batch_bytes=batch_bytes).awaitTermination()
        return self.groups()

    def groups(self) -> DataFrame:
        """Return each processed row's duplicate group, independent of arrival order and batching.

        Exactly one row per group is ``kept``: the one with the lowest id, with nulls last. Ties,
        including fully duplicated rows, are broken by source position. Every row counts towards
        ``group_size``. An empty source gives an empty result.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator``.
        """
        results = self._verdicts()
        group_keys = ["original", "differing_text"]
        duplicate_groups = (
            results.groupBy(*group_keys)
            .agg(
                F.min(struct(*_dedup_sort_keys())).alias("keeper"),
                count("*").alias("group_size"),
            )
            .filter(col("group_size") > 1)
        )
        canonical_row = coalesce("keeper", struct(*_dedup_sort_keys()))
        return join_lookup(results, duplicate_groups, group_keys, "left").select(
            "doc_id",
            canonical_row["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_row["locator"] == col("locator")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "locator",
        )

    def kept_rows(self, schema: StructType) -> DataFrame:
        """Read the source with ``schema`` and drop the duplicates identified by ``groups``."""
        source_df = self.spark.read.schema(schema).parquet(self.source)
        rows = source_df.select(struct("*").alias("row"), _row_locator(source_df))
        duplicates = self.groups().filter(~col("kept")).select("locator")
        return join_lookup(rows, duplicates, ["locator"], "anti", salt=False).select(
            "row.*"
        )

    @property
    def _document_schema(self) -> StructType:
        return record(doc_id=self._id_type, text=StringType())

    def _record_verdicts(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each incoming row with ``original``, the first-seen locator for its digest.

        False positives also store ``differing_text``, which is used to group them separately.
        Writes are idempotent: a replayed micro-batch overwrites its own output.
        """
        with work_scope(self.spark):
            staged = materialise(batch_df, "arrivals")
            is_state = col("first").isNotNull()
            original = col("first.locator").alias("original")
            state = staged.filter(is_state).select("digest", original)
            incoming = join_lookup(
                staged.filter(~is_state).drop("first"), state, ["digest"]
            )
            incoming = materialise(incoming.drop("digest"), "arrivals")
            candidates = incoming.filter(col("locator") != col("original"))
            false_positives = self._false_hits(candidates.select("locator", "original"))
            results = join_lookup(
                incoming, false_positives, ["locator"], "left", salt=False
            )
            write_layer(results, f"{self.folder}/verdicts/batch-{batch_id}")

    def _false_hits(self, candidates: DataFrame) -> DataFrame:
        """Return candidates whose text differs from the original, reading only the files needed.

        If the original is no longer in its file, the unverifiable candidate is a false positive.
        """
        spark = candidates.sparkSession
        locators = candidates.union(
            candidates.select("original", "original").distinct()
        )
        # Safe to collect: one row per file, and Spark has already listed these for the stream.
        files = [
            _escape_glob(row.file)
            for row in locators.select("locator.file").distinct().collect()
        ]
        if not files:
            return create_empty_df(
                spark, record(locator=_LOCATOR, differing_text=StringType())
            )
        source_df = spark.read.schema(self._document_schema).parquet(*files)
        source_texts = source_df.select(_row_locator(source_df), "text")
        fetched = join_lookup(source_texts, locators, ["locator"], salt=False)
        texts = materialise(fetched.withColumn("text", _normalised_text()), "hit-texts")

        is_original = col("locator") == col("original")
        originals = texts.filter(is_original).selectExpr(
            "original", "text AS original_text"
        )
        return (
            join_stored_lookup(
                texts.filter(~is_original), originals, ["original"], "left"
            )
            .filter(~col("text").eqNullSafe(col("original_text")))
            .select("locator", col("text").alias("differing_text"))
        )

    def _verdicts(self) -> DataFrame:
        schema = record(doc_id=self._id_type, locator=_LOCATOR, original=_LOCATOR)
        schema = record(
            schema, StructType.fromDDL("sha256 binary, differing_text string")
        )
        markers = glob_paths(self.spark, f"{self.folder}/verdicts/*/{SUCCESS_MARKER}")
        batch_dirs = [marker.removesuffix(SUCCESS_MARKER) for marker in markers]
        if not batch_dirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*batch_dirs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` with a ``StreamingDeduplicator``, preserving all columns.

    Locators require file-backed rows, so ``docs`` is first staged in the shared work directory
    unless it is already a plain Parquet scan.
    """
    spark = docs.sparkSession
    work_dir = new_work_path(spark, "exact-dedup")
    source = _parquet_path(docs)
    if source is None:
        source = f"{work_dir}/documents"
        docs.write.parquet(source)
    deduplicator = StreamingDeduplicator(
        spark, source, work_dir, docs.schema["doc_id"].dataType
    )
    deduplicator.start().awaitTermination()
    return deduplicator.kept_rows(docs.schema)


def _parquet_path(docs: DataFrame) -> str | None:
    """Return the path if ``docs`` is a plain scan of one unpartitioned Parquet path, else None."""
    plan = docs._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or str(plan.relation()) != "parquet":
        return None
    path = plan.relation().options().get("path")
    return (
        path.get()
        if path.isDefined() and plan.relation().partitionSchema().isEmpty()
        else None
    )


def _escape_glob(file_url: str) -> str:
    """Decode a file URL and escape glob characters, since Spark treats every path as a glob."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file_url))


def _normalised_text() -> Column:
    return regexp_replace(coalesce("text", lit("")), _WHITE_SPACE, " ")


def _row_locator(source_df: DataFrame) -> Column:
    metadata = source_df.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")


def _dedup_sort_keys() -> list[Column]:
    return [isnull("doc_id").alias("lacks_id"), col("doc_id"), col("locator")]


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys. A stream copies its config on start."""
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
