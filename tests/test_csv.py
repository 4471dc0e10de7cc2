"""Tests for the CSV readers. The malformed lines and files are synthetic test data."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, transform

from orderstrata import (
    clean_orders,
    enrich_orders,
    gold_summary,
    read_csv_inferred,
    read_order_csv,
    read_order_csv_by_header,
    to_silver,
)
from orderstrata.functions import csv_text
from orderstrata.quality.csv_files import validate_lines
from orderstrata.schemas import CSV_LINE_SCHEMA, LANDED_FILE_SCHEMA, ORDER_COLUMNS
from orderstrata.sources.landing import parse_landed_orders, read_landed_files
from orderstrata.sources.tables import read_table
from orderstrata.streaming.layers import read_streamed_bronze, start_extract
from tests.support import (
    BYTE_ORDER_MARK,
    CSV_HEADER,
    assert_same_rows,
    column,
    get_final_plan,
    create_dataframe,
    order,
    write_csv,
)


def parse_csv_texts(spark, texts: list[str]) -> list[list[list[str]]]:
    rows = [{"file_name": str(n), "file_text": text} for n, text in enumerate(texts)]
    parsed_col = transform(
        csv_text.split_records(col("file_text")),
        lambda record: transform(csv_text.fields(record), csv_text.unquote),
    )
    files_df = create_dataframe(spark, rows, LANDED_FILE_SCHEMA).withColumn(
        "parsed", parsed_col
    )
    records_by_file = column(files_df, "parsed", by="file_name")
    return [records_by_file[row["file_name"]] for row in rows]


CSV_FIELD_STRATEGY = st.text('ab ,"\n\r\t\\é🫖', max_size=6)
CSV_FILE_STRATEGY = st.tuples(
    st.lists(st.lists(CSV_FIELD_STRATEGY, min_size=2, max_size=4), max_size=4),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(CSV_FILE_STRATEGY, min_size=20, max_size=40))
def test_parser_round_trips_csv_writer_output(spark, files):
    texts = []
    for records, line_terminator, quoting in files:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            records
        )
        texts.append(buffer.getvalue())
    assert parse_csv_texts(spark, texts) == [records for records, _, _ in files]


def test_skips_byte_order_marks_and_blank_lines(spark):
    content = '\na,b\r\n \r\n"x\n\ny",24" wide\n  '
    texts = ["", BYTE_ORDER_MARK, " \n\r\n\t", BYTE_ORDER_MARK + content]
    assert parse_csv_texts(spark, texts) == [
        [],
        [],
        [],
        [["a", "b"], ["x\n\ny", '24" wide']],
    ]


def test_parses_long_fields_and_records_without_truncation(spark):
    long_field = 'say "hi" ' * 100_000
    wide_record = ["x"] * 100_000
    text = '"' + long_field.replace('"', '""') + '"\n' + ",".join(wide_record)
    assert parse_csv_texts(spark, [text]) == [[[long_field], wide_record]]


def test_orders_round_trip_through_csv(spark, tmp_path):
    rows = [
        order(1, product=' 24" Pan, "big" \\'),
        order(None, quantity=None, country="02"),
    ]
    bronze_df = read_order_csv(spark, write_csv(tmp_path / "orders.csv", rows))
    assert_same_rows(
        bronze_df, create_dataframe(spark, rows).withColumn("malformed_line", lit(None))
    )


def test_malformed_line_retains_raw_text_and_parseable_fields(spark, tmp_path):
    lines = [
        "1,1,Pan,Kitchen,two,1.005,,,",
        "2,1,Pan",
        "3,1,Pan,Kitchen,1,2,,,,extra",
        CSV_HEADER,
    ]
    (tmp_path / "orders.csv").write_text("\n".join([CSV_HEADER, "", *lines]))
    bronze_rows = read_order_csv(spark, str(tmp_path)).collect()
    assert_same_rows(
        [
            (row.order_id, row.quantity, row.unit_price, row.malformed_line)
            for row in bronze_rows
        ],
        [
            (1, None, Decimal("1.01"), lines[0]),
            (2, None, None, lines[1]),
            (3, 1, Decimal("2.00"), lines[2]),
            (None, None, None, CSV_HEADER),
        ],
    )


def test_all_readers_parse_numbers_consistently(spark, tmp_path):
    invalid_prices = [".5", "-.5", "5.", "٥", "５", " 5"]
    lines = [f"{n},1,Pan,,1,{price},,," for n, price in enumerate(invalid_prices)]
    lines += ["6,1,Pan,,٥,+5.125,,,", "7,1,Two\rparts,,1,5,,,Pending "]
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "orders.csv").write_bytes(
        "\r\n".join([CSV_HEADER, *lines]).encode()
    )

    bronze_df = read_order_csv(spark, f"{tmp_path}/source")
    assert_same_rows(
        bronze_df.select(
            "order_id", "product", "quantity", "unit_price", "malformed_line"
        ),
        [(n, "Pan", 1, None, lines[n]) for n in range(6)]
        + [
            (6, "Pan", None, Decimal("5.13"), lines[6]),
            (7, "Two\rparts", 1, Decimal(5), None),
        ],
    )
    start_extract(spark, f"{tmp_path}/source", f"{tmp_path}/job").awaitTermination()
    numbered_lines = [
        {"file_name": "a", "line_no": n, "line_text": t} for n, t in enumerate(lines, 2)
    ]
    validated_df = validate_lines(
        create_dataframe(spark, numbered_lines, CSV_LINE_SCHEMA)
    )
    for orders_df in (read_streamed_bronze(spark, f"{tmp_path}/job"), validated_df):
        assert_same_rows(
            orders_df.select(*ORDER_COLUMNS), bronze_df.select(*ORDER_COLUMNS)
        )
    assert set(column(validated_df.filter("reason IS NULL"), "reason")) == {7}


def test_small_landed_files_are_partitioned_by_open_cost(spark, tmp_path):
    for n in range(600):
        (tmp_path / f"{n}.csv").write_text("order_id\n1")
    assert read_landed_files(spark, str(tmp_path)).rdd.getNumPartitions() >= 600 / 32


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    source_path = write_csv(tmp_path / "orders.csv", [order(n) for n in range(500)])
    bronze_df = read_order_csv(spark, source_path)
    assert bronze_df.rdd.getNumPartitions() > 4
    assert set(column(bronze_df, "status")) == set(range(500))


def test_read_by_header_rejects_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "usual.csv", [order(1), order(2)])
    assert set(column(read_order_csv_by_header(spark, str(tmp_path)), "status")) == {
        1,
        2,
    }
    swapped_header = CSV_HEADER.replace("order_id,customer_id", "customer_id,order_id")
    (tmp_path / "swapped.csv").write_text(f"{swapped_header}\n1,3,Pan,,,,,,")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_order_csv_by_header(spark, str(tmp_path)).collect()


def test_operators_accept_inferred_schema(spark, tmp_path):
    rows = [order(1, category="Electronics", quantity=2**31 - 1, unit_price="2.50")]
    orders_df = read_csv_inferred(spark, write_csv(tmp_path / "orders.csv", rows))
    inferred_types = [
        dtype
        for _, dtype in orders_df.select("order_id", "unit_price", "order_date").dtypes
    ]
    assert inferred_types == ["int", "double", "date"]
    assert column(enrich_orders(clean_orders(orders_df)), "net_revenue") == {
        1: 4831838205.75
    }


def test_unparseable_number_with_inferred_schema_gives_null_revenue(spark, tmp_path):
    rows = [
        order(1, quantity=2),
        order(2, quantity="two"),
        order(3) | {"unit_price": "$4.99"},
    ]
    silver_df = to_silver(
        read_csv_inferred(spark, write_csv(tmp_path / "orders.csv", rows))
    )
    assert column(silver_df, "net_revenue") == {1: 20, 2: None, 3: None}
    assert gold_summary(silver_df).select("total_revenue", "units_sold").collect() == [
        (20, 3)
    ]


def test_landed_file_columns_are_matched_by_header_name(spark, tmp_path):
    nonstandard_csv = ' STATUS ,note,order_id,status\r\n"Two\r\nlines",x,+1,second\r\n'
    files = {
        "store 1+ü%.csv": BYTE_ORDER_MARK + nonstandard_csv,
        "short.csv": 'order_id,quantity,status\n2\n3,1.0,""\n4,5,Pending,surplus',
        "header.csv": "order_id\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    orders_df = parse_landed_orders(read_landed_files(spark, str(tmp_path)))
    assert_same_rows(
        orders_df.select("file_name", "order_id", "quantity", "status", "product"),
        [
            ("store 1+ü%.csv", 1, None, "Two\r\nlines", None),
            ("short.csv", 2, None, None, None),
            ("short.csv", 3, None, None, None),
            ("short.csv", 4, 5, "Pending", None),
        ],
    )


def test_landed_files_are_parsed_in_the_jvm_without_a_shuffle(spark, awkward_data):
    plan = get_final_plan(
        parse_landed_orders(read_table(spark, awkward_data, "order_files"))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
