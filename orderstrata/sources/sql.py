"""CSV parsing subqueries for the DuckDB reference queries used in tests."""

from orderstrata.schemas import RAW_ORDER_SCHEMA


def split(record_expr: str) -> str:
    """Build a SQL expression that splits a CSV record into unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({record_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))"""


def order_columns(index_template: str) -> str:
    """Build a select list that extracts the nine typed order columns from the ``fields`` list.

    ``index_template`` is a format string for each field's 1-based index, and may use the
    ``{number}`` and ``{name}`` placeholders.
    """
    columns = []
    for number, field in enumerate(RAW_ORDER_SCHEMA, start=1):
        field_expr = f"fields[{index_template.format(number=number, name=field.name)}]"
        sql_type = field.dataType.simpleString()
        number_pattern = (
            r"[+-]?[0-9]+(\.[0-9]+)?"
            if sql_type.startswith("decimal")
            else "[+-]?[0-9]+"
        )
        if sql_type == "string":
            value_expr = f"nullif({field_expr}, '')"
        else:
            value_expr = f"if(regexp_full_match({field_expr}, '{number_pattern}'), try_cast({field_expr} AS {sql_type}), NULL)"
        columns.append(f"{value_expr} AS {field.name}")
    return ", ".join(columns)


LINE_RECORDS = f"""(
    SELECT *, {order_columns("{number}")}
    FROM (SELECT *, {split("line_text")} AS fields FROM order_csv_lines)
    WHERE line_no <> 1 AND trim(line_text, ' ' || chr(9)) <> '')"""

PARSED_FILES = rf"""(
    SELECT *, coalesce(records[1], []) AS header, records[2:] AS data_records,
        list_transform(header, lambda name: lower(trim(name, ' '))) AS names
    FROM (
        SELECT *, list_transform(
            list_filter(
                regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
                lambda record: trim(record, ' ' || chr(9)) <> ''),
            lambda record: {split("record")}) AS records
        FROM order_files))"""

LANDED_RECORDS = f"""(
    SELECT file_name, {order_columns("list_position(names, '{name}')")}
    FROM (SELECT file_name, names, unnest(data_records) AS fields FROM {PARSED_FILES}))"""
