"""Data quality checks. Each is one aggregate, so they all run in a single pass over a layer."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    sequence,
)

from orderstrata.errors import QualityError
from orderstrata.operators.cleaning import REQUIRED_COLUMNS
from orderstrata.operators.gold import NO_COMPLETED_ORDERS_MESSAGE, is_completed
from orderstrata.rules import STANDARD_RULES, BusinessRules
from orderstrata.schemas import CHECK_REPORT_SCHEMA
from orderstrata.sources.layers import get_completion_time, read_layer, write_layer
from orderstrata.sources.tables import create_literal_df
from orderstrata.sources.workspace import new_work_path

log = logging.getLogger(__name__)

CRITICAL_COLUMNS = (*REQUIRED_COLUMNS, "status")

_MAX_VALUES_IN_MESSAGE = 20


class Check(ABC):
    """Base class for a quality check: an aggregate count over a layer and a pass condition."""

    name: ClassVar[str]
    column: str | None

    @abstractmethod
    def observed(self) -> Column:
        """Return the aggregate expression that computes the observed count."""

    def passes(self, observed: Column | int) -> Column | bool:
        """Evaluate a count or a column of counts. By default, no violations are allowed."""
        return observed == 0

    @abstractmethod
    def problem(self, observed: int, details: DataFrame | None) -> str:
        """Return the error message for a failed check."""

    def details(self, df: DataFrame) -> DataFrame | None:
        """Return details of the violations in ``df``, or None if the count is sufficient."""
        return None


@dataclass(frozen=True)
class MinRows(Check):
    """Check that the layer has at least ``minimum`` rows."""

    minimum: int
    name = "min_rows"
    column = None

    def observed(self) -> Column:
        return F.count("*")

    def passes(self, observed: Column | int) -> Column | bool:
        return observed >= self.minimum

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return f"it has {observed} rows and needs {self.minimum}"


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls. Empty strings don't count as null."""

    column: str
    name = "not_null"

    def observed(self) -> Column:
        return count_if(col(self.column).isNull())

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return f"{self.column} is null in {observed} rows"


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column has no duplicates. Null counts as one distinct value."""

    column: str
    name = "unique"

    def observed(self) -> Column:
        has_null = (F.count("*") > F.count(self.column)).cast("long")
        return F.count("*") - count_distinct(self.column) - has_null

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return f"{observed} rows repeat the {self.column} of another"


@dataclass(frozen=True)
class AllowedValues(Check):
    """Check that every non-null value in the column exactly matches one of ``values``."""

    column: str
    values: Sequence[str | None]
    name = "allowed_values"

    def observed(self) -> Column:
        return count_if(self._offends())

    def unexpected(self, df: DataFrame) -> DataFrame:
        """Return each unexpected value with its ``row_count`` and the ``invalid_rows`` total."""
        counts = (
            df.filter(self._offends())
            .groupBy(col(self.column).alias("unexpected_value"))
            .agg(F.count("*").alias("row_count"))
        )
        return counts.withColumn(
            "invalid_rows", counts.agg(F.sum("row_count")).scalar()
        )

    def details(self, df: DataFrame) -> DataFrame:
        return self.unexpected(df).drop("invalid_rows")

    def problem(self, observed: int, details: DataFrame | None) -> str:
        by_frequency = details.orderBy(desc("row_count"), "unexpected_value")
        top_values = [
            row.unexpected_value for row in by_frequency.take(_MAX_VALUES_IN_MESSAGE)
        ]
        return (
            f"{self.column} has {details.count()} unexpected values in {observed} rows, "
            f"most often {top_values}"
        )

    def _offends(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & ~value.isin(
            [item for item in self.values if item is not None]
        )


@dataclass(frozen=True)
class NonNegative(Check):
    """Check that the column has no negative values. Zero and null pass."""

    column: str
    name = "non_negative"

    def observed(self) -> Column:
        return count_if(col(self.column) < 0)

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return f"{self.column} is below zero in {observed} rows"


@dataclass(frozen=True)
class HasCompleted(Check):
    """Check that Silver has at least one completed order; otherwise Gold would be empty."""

    name = "has_completed"
    column = "status"

    def observed(self) -> Column:
        return count_if(is_completed())

    def passes(self, observed: Column | int) -> Column | bool:
        return observed > 0

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return NO_COMPLETED_ORDERS_MESSAGE


def silver_checks(rules: BusinessRules = STANDARD_RULES) -> list[Check]:
    """Return all the checks that Silver must pass before it is published."""
    statuses = tuple(status.strip(" ").upper() for status in rules.valid_statuses)
    return [
        MinRows(rules.min_silver_rows),
        *map(NotNull, CRITICAL_COLUMNS),
        Unique("order_id"),
        AllowedValues("status", statuses),
        NonNegative("net_revenue"),
    ]


def stage_checks(rules: BusinessRules = STANDARD_RULES) -> list[Check]:
    """Return the lightweight checks for stored Silver, which need no shuffle by key."""
    return [
        MinRows(rules.min_silver_rows),
        *map(NotNull, ("order_id", "product", "status")),
        NonNegative("net_revenue"),
    ]


def quality_report(
    df: DataFrame, checks: Sequence[Check], batches: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``checks`` in one pass and return one row per check.

    The columns are ``check_no`` (1-based), ``check_name``, ``column_name``, ``observed``,
    ``passed`` and ``stops_run``, which marks the first failure.

    Args:
        df: The layer to check.
        checks: At least one check, in the order in which failures should be reported.
        batches: Keys of batches in ``df`` to check separately, such as export dates. Empty
            batches are also checked, with an observed count of 0 for every check.
    """
    keys = [] if batches is None else batches.columns
    counts = array(*(check.observed() for check in checks))
    metrics = df.groupBy(*keys).agg(counts.alias("counts"))
    if batches is not None:
        zeros = array_repeat(lit(0).cast("long"), len(checks))
        metrics = batches.join(metrics, keys, "left")
        metrics = metrics.withColumn("counts", coalesce("counts", zeros))

    # Build one array per report column, with one element per check.
    report = {
        "check_no": sequence(lit(1), lit(len(checks))),
        "check_name": lit([check.name for check in checks]),
        "column_name": lit([check.column for check in checks]).cast("array<string>"),
        "observed": col("counts"),
        "passed": array(
            *(lit(check.passes(col("counts")[i])) for i, check in enumerate(checks))
        ),
    }
    first_failure = array_position("passed", False).alias("first_failure")
    return (
        metrics.withColumns(report)
        .select(*keys, first_failure, inline(arrays_zip(*report)))
        .select(
            *keys, *report, (col("check_no") == col("first_failure")).alias("stops_run")
        )
    )


def enforce(
    df: DataFrame,
    checks: Sequence[Check],
    layer: str,
    report_path: str | None = None,
    extend_report: bool = False,
) -> None:
    """Run ``checks`` on the named layer in one pass, and log each check that passes.

    Args:
        report_path: Where to write a report with one row per check, even if a check fails.
        extend_report: Preserve the existing report's rows for other checks.

    Raises:
        QualityError: For the first failed check, with the layer, column and observed count.
    """
    spark = df.sparkSession
    counts = df.agg(*(check.observed() for check in checks)).first()
    results = list(zip(checks, counts, strict=True))
    if report_path is not None:
        _store_report(spark, results, report_path, extend_report)

    for check, observed in results:
        if not check.passes(observed):
            raise _build_quality_error(check, observed, df, layer, report_path)
        target = check.column or "rows"
        log.info(
            "%s passes the %s check on %s: %d.", layer, check.name, target, observed
        )


def _build_quality_error(
    check: Check, observed: int, df: DataFrame, layer: str, report_path: str | None
) -> QualityError:
    """Build a failed check's error, writing any details under the report path or a work path."""
    spark = df.sparkSession
    details = check.details(df)
    path = None
    if details is not None:
        details_dir = (
            f"{report_path}/_details"
            if report_path
            else new_work_path(spark, "details")
        )
        path = f"{details_dir}/{check.name}"
        write_layer(details, path)
        details = read_layer(spark, path, details.schema)
    message = check.problem(observed, details)
    return QualityError(layer, check.name, check.column, observed, message, path)


def _store_report(
    spark: SparkSession, results: list[tuple[Check, int]], path: str, extend: bool
) -> None:
    rows = [
        (check.name, check.column, count, check.passes(count))
        for check, count in results
    ]
    if extend and get_completion_time(spark, path) is not None:
        existing_rows = (
            read_layer(spark, path, CHECK_REPORT_SCHEMA).drop("stops_run").collect()
        )
        updated_keys = {row[:2] for row in rows}
        rows = [
            row[1:] for row in sorted(existing_rows) if row[1:3] not in updated_keys
        ] + rows
    first_failure = next(
        (n for n, (*_, passed) in enumerate(rows, start=1) if not passed), None
    )
    numbered_rows = [
        (n, *row, n == first_failure) for n, row in enumerate(rows, start=1)
    ]
    write_layer(create_literal_df(spark, numbered_rows, CHECK_REPORT_SCHEMA), path)
