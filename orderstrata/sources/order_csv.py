"""Readers for source CSV files with a header and the nine order columns.

Records don't span lines, so Spark can split a large file across tasks. For small files with
varying headers or multiline fields, see ``landing``.
"""

import csv
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    left,
    length,
    lit,
    replace,
    size,
    url_decode,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructType

from orderstrata.functions import csv_text
from orderstrata.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA, record
from orderstrata.sources.tables import MICRO_BATCH_BYTES

log = logging.getLogger(__name__)

MALFORMED_LINE = "malformed_line"

# Embedded quotes are escaped by doubling, and malformed lines keep their parseable fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}

# Spark's parser accepts numbers that the order format doesn't allow, and would not report the
# source line of a value rejected later. With a delimiter that never occurs in the data, it only
# splits files into lines and skips headers and blank lines.
_WHOLE_LINE_OPTIONS = _CSV_OPTIONS | {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
    "lineSep": "\n",
}


def read_order_csv(spark: SparkSession, source: str) -> DataFrame:
    """Read a CSV file, glob or directory tree with the order schema, keeping every record.

    Fields map to columns by position. Empty, missing and unparseable fields become null. Lines
    with an unparseable number or without exactly nine fields are also preserved verbatim in
    ``malformed_line``. Header mismatches are logged as warnings: on the driver for the first file,
    and on the executors for any file whose header differs from the first file's.
    """
    header = _read_first_line(spark, source)
    if (column_names := _parse_header(header)) not in ([], list(ORDER_COLUMNS)):
        log.warning(
            "%s has the columns %s, but is read as %s.",
            source,
            column_names,
            ORDER_COLUMNS,
        )
    orders_df = _parse_lines(
        _extract_line_text(
            spark.read.csv(source, _line_schema(header), **_WHOLE_LINE_OPTIONS)
        )
    )
    error_flags = [
        size("fields") != len(ORDER_COLUMNS),
        *unparseable_number_flags().values(),
    ]
    malformed_line = when(greatest(*error_flags), col("line_text")).alias(
        MALFORMED_LINE
    )
    return orders_df.select(*ORDER_COLUMNS, malformed_line)


def read_source_header(spark: SparkSession, source: str) -> list[str]:
    """Return the column names of the first CSV file at ``source``, reading only its header."""
    return _parse_header(_read_first_line(spark, source))


def read_order_csv_by_header(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV files, matching the order columns by header name and ignoring extra columns.

    All files must have the same header. A mismatch fails the job rather than misaligning columns.
    """
    raw_df = spark.read.csv(source, enforceSchema=False, **_CSV_OPTIONS)
    return cast_to_order_schema(raw_df.select(*ORDER_COLUMNS))


def read_csv_inferred(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV files with schema inference, taking column names from the header.

    Inference costs an extra pass, and one bad value makes the whole column a string. It is useful
    for exploring a new source, and the operators accept the inferred types. Pipeline runs use the
    declared schema.
    """
    return spark.read.csv(source, inferSchema=True, **_CSV_OPTIONS)


def stream_order_csv(
    spark: SparkSession, source: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read a directory of order CSV files as a stream, adding ``file_name`` to each record."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    lines_df = reader.options(**_WHOLE_LINE_OPTIONS).csv(
        source, _line_schema(",".join(ORDER_COLUMNS))
    )
    return _parse_lines(_extract_line_text(lines_df)).select(
        "file_name", *ORDER_COLUMNS
    )


def parse_order_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a table of raw CSV lines, adding ``fields`` and the order columns.

    ``lines_df`` must have ``line_no`` and ``line_text``. Headers and blank lines are dropped.
    """
    return _parse_lines(
        lines_df.filter((col("line_no") != 1) & ~csv_text.is_blank(col("line_text")))
    )


def unparseable_number_flags() -> dict[str, Column]:
    """Return a flag per numeric column that is true when a non-empty field was parsed as null."""
    return {
        field.name: col(field.name).isNull() & ~get("fields", index).isin("", '""')
        for index, field in enumerate(RAW_ORDER_SCHEMA)
        if isinstance(field.dataType, NumericType)
    }


def cast_to_order_schema(raw_df: DataFrame) -> DataFrame:
    """Cast string columns to the order schema. Empty and unparseable values become null."""
    return raw_df.withColumns(
        {
            field.name: csv_text.cast_field(col(field.name), field.dataType)
            for field in RAW_ORDER_SCHEMA
        }
    )


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    string_columns = {
        name: csv_text.unquote(get("fields", i)) for i, name in enumerate(ORDER_COLUMNS)
    }
    fields_df = lines_df.withColumn("fields", csv_text.fields(col("line_text")))
    return cast_to_order_schema(fields_df.withColumns(string_columns))


def _line_schema(header: str) -> StructType:
    """Build a single-column schema for reading whole lines, using ``header`` as the column name.

    Spark logs a warning for each file whose header doesn't match that name.
    """
    return record(**{header: StringType()})


def _extract_line_text(lines_df: DataFrame) -> DataFrame:
    """Return ``line_text`` and ``file_name``, stripping the carriage return from CRLF endings.

    A lone carriage return is not treated as a line separator.
    """
    line = col("line_text")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    renamed_df = lines_df.select("*", source_file_name()).toDF("line_text", "file_name")
    return renamed_df.withColumn("line_text", stripped_line)


def _read_first_line(spark: SparkSession, source: str) -> str:
    lines_df = spark.read.text(source, lineSep="\n", recursiveFileLookup=True)
    first_row = lines_df.filter(col("value").rlike(r"\S")).first()
    return "" if first_row is None else first_row.value


def _parse_header(line: str) -> list[str]:
    return next(csv.reader([line.replace("\r", "")]))
