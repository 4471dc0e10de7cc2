"""Readers for the landing directory: many small CSV files from stores, each with its own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lower,
    posexplode,
    transform,
    trim,
)

from orderstrata.functions import csv_text
from orderstrata.schemas import ORDER_COLUMNS
from orderstrata.sources.order_csv import source_file_name, cast_to_order_schema


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as one row of ``file_name``, ``landed_at`` and ``file_text``.

    Quoted fields may contain line breaks, so the files are not splittable and reads are
    parallelised by file. Use ``read_order_csv`` for large exports.
    """
    # The binaryFile source opens files much faster than the text source.
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        source_file_name().alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        col("content").cast("string").alias("file_text"),
    )


def read_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing directory into the order schema. See ``parse_landed_orders``.

    The files are read by many tasks, so the records are rebalanced to avoid writing small files
    downstream.
    """
    return parse_landed_orders(read_landed_files(spark, folder)).hint("rebalance")


def header_names(file_text: Column) -> Column:
    """Return a file's column names, trimmed and lower-cased."""
    return transform(csv_text.header(file_text), lambda name: lower(trim(name)))


def parse_landed_records(files_df: DataFrame, **file_columns: Column) -> DataFrame:
    """Explode files into one row per record, with ``file_name``, ``record_no`` and ``fields``.

    Record 0 is the header. ``file_columns`` are computed once per file and added to each record.
    """
    exploded_records = posexplode(csv_text.split_records(col("file_text"))).alias(
        "record_no", "record"
    )
    return (
        files_df.withColumns(file_columns)
        .select("file_name", *file_columns, exploded_records)
        .withColumn("fields", csv_text.fields(col("record")))
        .drop("record")
    )


def parse_landed_orders(files_df: DataFrame) -> DataFrame:
    """Parse file contents into the order schema, keeping each record's ``file_name``.

    Fields are matched by header name, so their order doesn't matter. Unknown columns are
    ignored; missing columns, empty fields and unparseable numbers become null. Requires no shuffle.
    """
    with_headers_df = files_df.withColumn("names", header_names(col("file_text")))
    positions = array(*(array_position("names", name) - 1 for name in ORDER_COLUMNS))
    records_df = parse_landed_records(
        with_headers_df, positions=positions.cast("array<int>")
    )
    raw_df = records_df.filter(col("record_no") > 0).select(
        "file_name",
        *(
            csv_text.unquote(get("fields", col("positions")[index])).alias(name)
            for index, name in enumerate(ORDER_COLUMNS)
        ),
    )
    return cast_to_order_schema(raw_df)
