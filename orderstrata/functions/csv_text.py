"""Column expressions for parsing raw CSV text.

``from_csv`` requires a fixed schema and does not expose a record's field count. These expressions
support reading files with differing headers and reporting on records with the wrong field count.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from orderstrata.functions.text import is_full_match

INTEGER = "[+-]?[0-9]+"
DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_BYTE_ORDER_MARK = r"(?:\A\x{FEFF})?+"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
_NEXT_RECORD = (
    rf"\G{_BYTE_ORDER_MARK}{_BLANK_LINES}({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
)
_NEXT_FIELD = rf"\G({_FIELD}),"


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return is_full_match(line, r"[ \t]*+")


def split_records(file_text: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, line endings and blank lines."""
    return regexp_extract_all(file_text, lit(_NEXT_RECORD), 1)


def fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Most are unquoted and use a plain split."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(field)


def header(file_text: Column) -> Column:
    """Return the column names as written in the header, or an empty array for an empty file."""
    first_record = nullif(regexp_extract(file_text, _NEXT_RECORD, 1), lit(""))
    return coalesce(
        transform(fields(first_record), unquote), array().cast("array<string>")
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to a string or numeric type. Empty strings and invalid numbers become null."""
    if isinstance(data_type, StringType):
        return nullif(text, lit(""))
    pattern = INTEGER if isinstance(data_type, IntegralType) else DECIMAL
    return when(is_full_match(text, pattern), text.try_cast(data_type))
