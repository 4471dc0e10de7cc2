"""Read and write the Bronze, Silver and Gold layers as Parquet directories."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self
from urllib.parse import quote, unquote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    octet_length,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from orderstrata.errors import IncompleteLayerError, QualityError
from orderstrata.schemas import GOLD_SCHEMA
from orderstrata.sources.folders import (
    list_entry_names,
    resolve_hadoop_path,
    get_modification_time,
    rename,
    touch,
)
from orderstrata.sources.tables import create_empty_df

# Spark writes this file last, and only if the whole job succeeded.
SUCCESS_MARKER = "_SUCCESS"

# Possible output of an incomplete write: markers, data files, and staging or partition directories.
_JOB_OUTPUT = re.compile(r"_.*|\..*\.crc|\.spark-staging-.*|part-.*\.parquet|\w+=.*")

_ORIGIN_MARKER = "_ORIGIN-"

_MAX_FOLDER_NAME_BYTES = 255
# Characters that Spark percent-encodes in partition directory names, taking three bytes each.
_ESCAPED = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_NAME_TOO_LONG = "bytes in a country's folder name: "


@dataclass(frozen=True)
class Layers:
    """Storage paths for the Bronze, Silver and Gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Self:
        """Build the three layer paths as subdirectories of ``root``."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


def write_layer(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> int:
    """Overwrite the layer at ``path`` and return the row count observed during the write.

    ``keep_other_partitions`` enables dynamic partition overwrite, which replaces only the
    partitions present in ``rows``. The session's partition overwrite mode is always ignored.

    Raises:
        FileExistsError: If ``path`` contains something other than an existing layer.
    """
    _require_replaceable(rows.sparkSession, path)
    write_metrics = Observation()
    (
        rows.observe(write_metrics, count("*").alias("rows"))
        .write.option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(path, mode="overwrite", partitionBy=partition_by)
    )
    return write_metrics.get["rows"]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces the layer if the ``with`` block succeeds.

    Readers see the existing layer until the swap, and it is left unchanged if the block fails.
    The previous version is archived under ``<path>.earlier``, named by its replacement timestamp.

    Raises:
        FileExistsError: If ``path`` contains something other than an existing layer.
    """
    path = path.rstrip("/")
    _require_replaceable(spark, path)
    staging_path = f"{path}.staged-{uuid.uuid4().hex}"
    try:
        yield staging_path
        _swap_staged_layer(spark, staging_path, path)
    except Exception:
        file_system, hadoop_path = resolve_hadoop_path(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise


def write_origin_marker(spark: SparkSession, path: str, origin: str | None) -> None:
    """Write a marker file recording the source delivery a new layer was built from, if known."""
    if origin is not None:
        touch(spark, f"{path}/{_ORIGIN_MARKER}{quote(origin, safe='')}")


def read_origin_marker(spark: SparkSession, path: str) -> str | None:
    """Return the origin recorded by ``write_origin_marker``, or None if there is no marker."""
    markers = (
        name
        for name in list_entry_names(spark, path)
        if name.startswith(_ORIGIN_MARKER)
    )
    return next((unquote(name.removeprefix(_ORIGIN_MARKER)) for name in markers), None)


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the ``_SUCCESS`` marker's timestamp, or None if the layer is missing or incomplete."""
    return get_modification_time(spark, f"{path}/{SUCCESS_MARKER}")


def read_layer(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a fully written layer. Partitioned layers require an explicit ``schema``.

    Raises:
        IncompleteLayerError: If the layer is missing or incomplete.
    """
    if get_completion_time(spark, path) is None:
        raise IncompleteLayerError(f"There is no completely written layer at {path}.")
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_gold(
    gold: DataFrame,
    path: str,
    keep_other_countries: bool = False,
    origin: str | None = None,
) -> int:
    """Write Gold partitioned by country and return the number of rows written.

    Data is replaced only after all new files are written, so a failed write leaves Gold unchanged.

    Raises:
        QualityError: If a country value is too long for a partition directory name.
    """
    if keep_other_countries:
        return _write_by_country(gold, path, keep_other_countries=True)
    with replacing(gold.sparkSession, path) as staging_path:
        row_count = _write_by_country(gold, staging_path, keep_other_countries=False)
        write_origin_marker(gold.sparkSession, staging_path, origin)
    return row_count


def read_gold(
    spark: SparkSession,
    path: str,
    countries: Collection[str | None] | None = None,
    schema: StructType = GOLD_SCHEMA,
) -> DataFrame:
    """Read Gold, pruning partitions to ``countries`` if given.

    The explicit schema prevents a country code such as ``02`` from being inferred as a number.
    Empty and null countries share the default partition and both read back as null.
    """
    gold = read_layer(spark, path, schema)
    return gold if countries is None else gold.filter(in_country_partitions(countries))


def country_partition_value() -> Column:
    """Return a row's Gold partition value: its country, with empty strings mapped to null."""
    return nullif("country", lit(""))


def in_country_partitions(countries: Collection[str | None]) -> Column:
    """Return a predicate that matches rows in the Gold partitions for ``countries``."""
    matches_country = col("country").isin([country for country in countries if country])
    return (
        matches_country
        if all(countries)
        else matches_country | country_partition_value().isNull()
    )


def clear_gold_country(spark: SparkSession, path: str, country: str | None) -> None:
    """Truncate the Gold partition for one country.

    Dynamic partition overwrite cannot do this, as it only replaces partitions with incoming rows.
    """
    _require_replaceable(spark, path)
    view = f"gold_{uuid.uuid4().hex}"
    existing_df = (
        spark.read.schema(GOLD_SCHEMA)
        .option("partitionOverwriteMode", "static")
        .parquet(path)
    )
    existing_df.createTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE {view} PARTITION (country = :country) SELECT * FROM {{nothing}}",
            args={"country": country},
            nothing=create_empty_df(spark, GOLD_SCHEMA).drop("country"),
        )
    finally:
        spark.catalog.dropTempView(view)


def _write_by_country(gold: DataFrame, path: str, keep_other_countries: bool) -> int:
    country = col("country")
    dir_name_bytes = (
        len("country=")
        + octet_length(country)
        + 2 * regexp_count(country, lit(_ESCAPED))
    )
    length_error = raise_error(
        concat(lit(_NAME_TOO_LONG), dir_name_bytes.cast("string"))
    )
    validated_country = when(
        dir_name_bytes > _MAX_FOLDER_NAME_BYTES, length_error
    ).otherwise(country)
    rebalanced_df = gold.withColumn("country", validated_country).hint(
        "rebalance", "country"
    )
    try:
        return write_layer(rebalanced_df, path, "country", keep_other_countries)
    except PySparkException as error:
        if not (error_match := re.search(rf"{_NAME_TOO_LONG}(\d+)", str(error))):
            raise
        message = f"a country needs a folder name of {error_match[1]} bytes, which no file system takes"
        raise QualityError(
            "Gold", "folder_name", "country", int(error_match[1]), message
        ) from error


def _swap_staged_layer(spark: SparkSession, staging_path: str, path: str) -> None:
    if get_modification_time(spark, path) is None:
        rename(spark, staging_path, path)
        return
    archive_path = f"{path}.earlier/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    rename(spark, path, archive_path)
    try:
        rename(spark, staging_path, path)
    except Exception:
        rename(spark, archive_path, path)
        raise


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Allow only Spark job output to be overwritten, to prevent data loss from a mistyped path."""
    if get_completion_time(spark, path) is not None:
        return
    for name in list_entry_names(spark, path):
        if not _JOB_OUTPUT.fullmatch(name):
            raise FileExistsError(
                f"{path} is not a layer and is left alone; it holds {name}."
            )
