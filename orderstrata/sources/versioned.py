"""Versioned Parquet tables with atomic, idempotent batch writes.

A table is a chain of segments. Each segment is a folder holding the rows inserted or updated by a
range of batches, and becomes visible only once Spark has committed it. A failed batch leaves the
table unchanged, and replaying a batch with the same version is a no-op. Each segment is partitioned
into buckets by key, so a batch reads only the buckets it affects.

When the chain gets long, its newest segments are compacted into one. This bounds the number of
segments a batch reads, and a large old segment is rewritten only once its successors reach a
comparable size. Committed folders are never modified or deleted, so readers get snapshot isolation.

Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, struct
from pyspark.sql.types import StructType

from orderstrata.operators.lookup import join_null_safe
from orderstrata.operators.sieve import split_by_bloom_filter
from orderstrata.operators.survivors import latest_row_per_key
from orderstrata.schemas import record
from orderstrata.sources.folders import list_entry_names, get_size_bytes
from orderstrata.sources.layers import get_completion_time, write_layer
from orderstrata.sources.tables import create_empty_df
from orderstrata.sources.workspace import cached

NO_VERSION = -1
MAX_SEGMENTS = 8

Resolver = Callable[[DataFrame, Sequence[str]], DataFrame]

# A batch can be skewed towards one bucket. AQE splits an oversized partition further.
_WRITERS_PER_BUCKET = 4
# Compaction adds a file to each changed bucket. Above this average, it repartitions all rows.
_MAX_FILES_PER_BUCKET = 6
# Exceeds the number of files one task reads under Spark's defaults. Each file holds one bucket.
_OPEN_FILES_PER_TASK = 40

# Segments are grouped into series by their last version to keep directory listings short.
_VERSIONS_PER_SERIES = 500
_SERIES_FOLDER = re.compile(r"series=(\d+)")
_SEGMENT_FOLDER = re.compile(r"versions=(\d+)-(\d+)")
_BUCKET_FOLDER = re.compile(r"(bucket_\w+)=(\d+)")


@dataclass(frozen=True)
class Buckets:
    """Assigns ranges of ``span`` consecutive key values to ``count`` buckets, round-robin.

    IDs increase over time and most changes affect recent ones, so range bucketing confines a batch
    to a few buckets, whereas hashing would spread it across all of them. Choose ``span`` so that
    ``span * count`` covers the table's expected key range.

    Attributes:
        key: A SQL expression that evaluates to a non-null integer.
    """

    key: str = "order_id"
    span: int = 2**17
    count: int = 1024

    @property
    def name(self) -> str:
        """The partition column name. It encodes the layout so that mismatches can be detected."""
        return f"bucket_{self.span}x{self.count}"

    def of_row(self) -> Column:
        """Return an expression that computes each row's bucket ID."""
        return pmod(expr(f"({self.key}) div {self.span}"), lit(self.count))

    def touched_by(self, rows: DataFrame) -> set[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return {row[0] for row in rows.select(self.of_row()).distinct().collect()}


class _Segment(NamedTuple):
    first: int
    last: int

    def under(self, path: str) -> str:
        series = self.last // _VERSIONS_PER_SERIES
        return f"{path}/series={series}/versions={self.first}-{self.last}"


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: StructType
    buckets: Buckets = Buckets()

    def latest_version(self) -> int:
        """Return the latest committed version, or ``NO_VERSION`` if there is none."""
        return next((segment.last for segment in self._walk_back()), NO_VERSION)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed version."""
        return reduce(DataFrame.unionByName, self._current_rows(self._chain()))

    def stored_rows(self) -> DataFrame:
        """Return all rows in the active segments, including superseded rows."""
        return self._read(self._chain())

    def compact(self) -> None:
        """Compact the table into one segment with a few large files. Readers are unaffected."""
        self._fold(self._chain())

    def superseded_folders(self, keep_from: int) -> list[str]:
        """List folders not needed by version ``keep_from`` or later, for a retention job."""
        retained = self._chain(keep_from)
        segments = (
            segment
            for series in self._series()
            for segment in self._segments_in(series)
        )
        older = (segment for segment in segments if segment.last < keep_from)
        return [
            segment.under(self.path)
            for segment in sorted(older)
            if segment not in retained
        ]

    def _current_rows(self, chain: list[_Segment]) -> tuple[DataFrame, DataFrame]:
        """Split the current rows into those read directly from the oldest segment and the rest."""
        return self._read(chain[:1]), self._read(chain[1:])

    def _chain(self, up_to: int | None = None) -> list[_Segment]:
        """Return the shortest segment chain for a version (default: latest), oldest first."""
        return sorted(self._walk_back(up_to))

    def _batches(self, since: int, until: int) -> list[_Segment]:
        """Return the original, uncompacted segments for the versions in ``(since, until]``."""
        return list(self._walk_back(until, down_to=since + 1, widest=False))

    def _walk_back(
        self, up_to: int | None = None, down_to: int = 0, widest: bool = True
    ) -> Iterator[_Segment]:
        """Yield contiguous committed segments, newest first, skipping out-of-range series."""
        max_version = float("inf") if up_to is None else up_to
        for series in sorted(self._series(), reverse=True):
            if max_version < max(down_to, series * _VERSIONS_PER_SERIES):
                continue
            by_width = sorted(self._segments_in(series), reverse=not widest)
            for segment in sorted(by_width, key=lambda segment: -segment.last):
                if down_to <= segment.last <= max_version and self._is_complete(
                    segment
                ):
                    yield segment
                    max_version = segment.first - 1

    def _series(self) -> list[int]:
        return [int(match[1]) for match in self._listed(self.path, _SERIES_FOLDER)]

    def _segments_in(self, series: int) -> list[_Segment]:
        matches = self._listed(f"{self.path}/series={series}", _SEGMENT_FOLDER)
        return [_Segment(int(match[1]), int(match[2])) for match in matches]

    def _listed(self, folder: str, pattern: re.Pattern) -> Iterator[re.Match]:
        return filter(
            None, map(pattern.fullmatch, list_entry_names(self.spark, folder))
        )

    def _is_complete(self, segment: _Segment) -> bool:
        return get_completion_time(self.spark, segment.under(self.path)) is not None

    def _read(
        self,
        segments: list[_Segment],
        buckets: Collection[int] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        paths = []
        schema = schema or self.schema
        layout = self.buckets.name
        for folder in (segment.under(self.path) for segment in segments):
            for match in self._listed(folder, _BUCKET_FOLDER):
                if match[1] != layout:
                    raise ValueError(
                        f"{folder} is laid out as {match[1]}, not {layout}."
                    )
                if buckets is None or int(match[2]) in buckets:
                    paths.append(f"{folder}/{match[0]}")
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _is_replay(self, version: int, chain: list[_Segment]) -> bool:
        latest = _last_version(chain)
        if version < latest:
            raise ValueError(
                f"Batch {version} is older than version {latest} of {self.path}."
            )
        return version == latest

    def _add(self, rows: DataFrame, version: int, chain: list[_Segment]) -> None:
        """Write a batch as a new segment, then compact if the chain exceeds ``MAX_SEGMENTS``."""
        if not chain and get_completion_time(self.spark, self.path) is not None:
            raise FileExistsError(
                f"{self.path} holds a plain layer, which cannot take versions."
            )
        chain = [*chain, _Segment(_last_version(chain) + 1, version)]
        self._write(self._gathered(rows), chain[-1])
        if len(chain) > MAX_SEGMENTS:
            sizes = [
                get_size_bytes(self.spark, segment.under(self.path))
                for segment in chain
            ]
            start = MAX_SEGMENTS - 1
            while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._fold(chain[start:])

    def _fold(self, segments: list[_Segment]) -> None:
        """Compact ``segments``. Base rows with few files per bucket skip the shuffle and sort."""
        if len(segments) <= 1:
            return
        base_df, remaining_df = self._current_rows(segments)
        target = _Segment(segments[0].first, segments[-1].last)
        if self._has_few_files(segments[0]):
            with _concurrent_output_writers(self.spark):
                self._write(
                    base_df.unionByName(self._gathered(remaining_df, writers=1)), target
                )
        else:
            self._write(self._gathered(base_df.unionByName(remaining_df)), target)

    def _has_few_files(self, segment: _Segment) -> bool:
        folders = [
            file.rpartition("/")[0] for file in self._read([segment]).inputFiles()
        ]
        return len(folders) <= _MAX_FILES_PER_BUCKET * len(set(folders))

    def _gathered(
        self, rows: DataFrame, writers: int = _WRITERS_PER_BUCKET
    ) -> DataFrame:
        """Rebalance ``rows`` into a few partitions per bucket to avoid small files."""
        salt = pmod(
            F.hash(*self.schema.fieldNames(), spark_partition_id()), lit(writers)
        )
        salted_df = rows.withColumn("_writer", self.buckets.of_row() * writers + salt)
        return salted_df.hint("rebalance", "_writer").drop("_writer")

    def _write(self, rows: DataFrame, segment: _Segment) -> None:
        bucketed_df = rows.withColumn(self.buckets.name, self.buckets.of_row())
        write_layer(bucketed_df, segment.under(self.path), self.buckets.name)


class AppendTable(_VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as batch ``version``, unless that batch is already committed."""
        chain = self._chain()
        if not self._is_replay(version, chain):
            self._add(rows.select(*self.schema.fieldNames()), version, chain)

    def append_new(self, rows: DataFrame, key: str, version: int) -> None:
        """Append only the ``rows`` whose ``key`` does not appear in an earlier batch."""
        with cached(rows):
            # Filter to the batch's keys first to avoid shuffling a large table.
            existing_df = self.near(rows, before=version).join(rows, key, "semi")
            self.append(rows.join(existing_df, key, "anti"), version)

    def added_in(self, version: int) -> DataFrame:
        """Return the rows appended by batch ``version``."""
        return self._read(self._batches(version - 1, version))

    def near(self, rows: DataFrame, before: int) -> DataFrame:
        """Read the batches preceding version ``before``, pruned to the buckets of ``rows``."""
        chain = self._chain(before - 1)
        return self._read(chain, self.buckets.touched_by(rows) if chain else ())


@dataclass(frozen=True)
class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per key, taken from the newest segment containing it.

    A batch stores only inserted or changed rows, each with its before-image, if any.
    """

    keys: Sequence[str] = ("order_id",)

    def merge(
        self, rows: DataFrame, resolve: Resolver, version: int | None = None
    ) -> None:
        """Upsert a batch into the table.

        Args:
            rows: The batch, with one row per key.
            resolve: Reduces the union of existing and incoming rows to one row per key.
            version: The batch version. Defaults to the next version. A replayed batch is skipped.
        """
        chain = self._chain()
        columns = self.schema.fieldNames()
        version = _last_version(chain) + 1 if version is None else version
        if self._is_replay(version, chain):
            return
        if not chain:
            self._add(rows.select(*columns), version, chain)
            return
        with cached(rows.select(*columns)) as batch_df, cached(
            self._matching(batch_df, chain)
        ) as existing_df:
            resolved_df = resolve(existing_df.unionByName(batch_df), self.keys).select(
                *columns
            )
            before_df = existing_df.select(
                *self.keys, struct(*columns).alias("_before")
            )
            joined_df = join_null_safe(resolved_df, before_df, self.keys, "left")
            is_changed = ~col("_before").eqNullSafe(struct(*columns))
            self._add(joined_df.filter(is_changed), version, chain)

    def changes(self, since: int, until: int) -> tuple[DataFrame, DataFrame]:
        """Return the before-images and after-images for the versions in ``(since, until]``."""
        schema = record(self.schema, _before=self.schema)
        cdc_df = self._read(self._batches(since, until), schema=schema)
        return cdc_df.filter("_before IS NOT NULL").select("_before.*"), cdc_df.drop(
            "_before"
        )

    def _matching(self, batch_df: DataFrame, chain: list[_Segment]) -> DataFrame:
        """Return the current rows for the keys in ``batch_df``."""
        buckets = self.buckets.touched_by(batch_df)
        keys_df = batch_df.select(*self.keys).distinct()
        candidate_dfs = (
            split_by_bloom_filter(self._read([segment], buckets), batch_df, self.keys)[
                0
            ]
            for segment in chain
        )
        # Avoid a semi join: Spark would push it below the Bloom filter and shuffle all stored rows.
        return self._newest(
            [join_null_safe(df, keys_df, self.keys, "inner") for df in candidate_dfs]
        )

    def _current_rows(self, chain: list[_Segment]) -> tuple[DataFrame, DataFrame]:
        """Resolve the current rows, joining only the base rows that may have changed.

        The base (oldest) segment holds most of the table.
        """
        base_df = self._read(chain[:1])
        delta_segments = chain[1:]
        if not delta_segments:
            return base_df, create_empty_df(self.spark, self.schema)
        delta_keys_df = self._read(delta_segments).select(*self.keys)
        candidate_df, unmatched_df = split_by_bloom_filter(
            base_df, delta_keys_df, self.keys
        )
        # Avoid an anti join: Spark would push it below the Bloom filter.
        flagged_df = join_null_safe(
            candidate_df, delta_keys_df.withColumn("_gone", lit(1)), self.keys, "left"
        )
        unchanged_df = flagged_df.filter("_gone IS NULL").drop("_gone")
        latest_df = self._newest([self._read([segment]) for segment in delta_segments])
        return unmatched_df, unchanged_df.unionByName(latest_df)

    def _newest(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        indexed_dfs = (
            df.withColumn("_part", lit(index)) for index, df in enumerate(dfs)
        )
        union_df = reduce(DataFrame.unionByName, indexed_dfs)
        return latest_row_per_key(union_df, self.keys, ["_part"]).drop("_part")


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per bucket instead of sorting its rows."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), _OPEN_FILES_PER_TASK))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _last_version(chain: list[_Segment]) -> int:
    return chain[-1].last if chain else NO_VERSION
