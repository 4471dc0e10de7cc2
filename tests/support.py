"""Helpers for building small test inputs and comparing results."""

import csv
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderstrata.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA
from orderstrata.sources.tables import TABLE_SCHEMAS

LARGE_PAYLOAD_BYTES = 10**6
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
CSV_HEADER = ",".join(ORDER_COLUMNS)
FEED_START = datetime(2025, 1, 1)

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def order(order_id: int | None, **changes) -> dict:
    """Build a valid raw order and apply ``changes`` as overrides. The price may be a string."""
    row = {
        "order_id": order_id,
        "customer_id": 1,
        "product": "Kettle",
        "category": "Kitchen",
        "quantity": 1,
        "unit_price": "10.00",
        "order_date": "2024-03-01",
        "country": "Veldoria",
        "status": "Completed",
    } | changes
    return row | {
        "unit_price": None if row["unit_price"] is None else Decimal(row["unit_price"])
    }


def update(update_id: int, order_id: int | None, hour: float | None, **changes) -> dict:
    """Build a valid order update with both timestamps ``hour`` hours after ``FEED_START``."""
    updated_at = None if hour is None else FEED_START + timedelta(hours=hour)
    metadata = {
        "update_id": update_id,
        "updated_at": updated_at,
        "sent_at": updated_at or FEED_START,
    }
    return metadata | order(order_id, **changes)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_ORDER_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every source table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(path: Path, orders: Iterable[dict]) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, ORDER_COLUMNS)
        writer.writeheader()
        writer.writerows(orders)
    return str(path)


def column(rows: DataFrame, column_name: str, by: str = "order_id") -> dict:
    """Collect a column into a dict keyed by the ``by`` column, which must be unique."""
    pairs = rows.select(by, column_name).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, ignoring small floating-point differences when ordering."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=lambda row: list(map(_sort_key, row)))


def _sort_key(value) -> str:
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB query's columns, types and rows, ignoring row order."""
    expected = run_sql(sql, data_dir)
    duckdb_types = (str(dtype).lower() for dtype in expected.types)
    spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
    assert df.dtypes == list(zip(expected.columns, spark_types, strict=True))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value() if name == "Exchange" else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_bytes(execution.executedPlan())


def track_shuffle_bytes_per_write(monkeypatch, module) -> list[int]:
    """Patch ``module.write_layer`` to append each write's shuffle bytes to the returned list."""
    shuffle_sizes = []
    original_write = module.write_layer

    def measure_and_write(rows: DataFrame, *args) -> int:
        shuffle_sizes.append(measure_shuffle_bytes(rows))
        return original_write(rows, *args)

    monkeypatch.setattr(module, "write_layer", measure_and_write)
    return shuffle_sizes


def create_large_payload_orders(spark: SparkSession) -> DataFrame:
    """Create valid orders with IDs 0-999 whose product names total ``LARGE_PAYLOAD_BYTES``."""
    return create_dataframe(
        spark,
        [order(n, product="K" * (LARGE_PAYLOAD_BYTES // 1000)) for n in range(1000)],
    )


def list_parquet_files(folder: str | Path) -> set[str]:
    """Return relative paths of the Parquet files under ``folder``. Each write uses new file names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}
