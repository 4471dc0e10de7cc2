"""Data quality checks configured in a table, so they can change without a release."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, element_at, lit
from pyspark.sql.types import BooleanType, LongType, NumericType, StringType

from orderstrata.quality.checks import (
    AllowedValues,
    Check,
    MinRows,
    NonNegative,
    NotNull,
    Unique,
    quality_report,
)
from orderstrata.schemas import record
from orderstrata.sources.tables import create_empty_df

RULE_REPORT_SCHEMA = record(
    rule_name=StringType(),
    layer=StringType(),
    observed=LongType(),
    passed=BooleanType(),
    stops_run=BooleanType(),
)


@dataclass(frozen=True)
class InvalidRule(Check):
    """A rule that cannot be evaluated. It always fails, so a typo cannot silently disable a check."""

    name = "unusable"
    column = None

    def observed(self) -> Column:
        return lit(None).cast("long")

    def passes(self, observed: Column | int) -> bool:
        return False

    def problem(self, observed: int, details: DataFrame | None) -> str:
        return "the rule does not fit the layer"


def build_check(rule: Row, layer_df: DataFrame | None) -> Check:
    """Build the check for a rule, or return ``InvalidRule`` if it cannot be applied to the layer."""
    if layer_df is None:
        return InvalidRule()
    column_type = {field.name: field.dataType for field in layer_df.schema}.get(
        rule.column_name
    )
    match rule.check_name, column_type:
        case "min_rows", _ if rule.min_rows is not None:
            return MinRows(rule.min_rows)
        case _, None:
            return InvalidRule()
        case "not_null", _:
            return NotNull(rule.column_name)
        case "unique", _:
            return Unique(rule.column_name)
        case "allowed_values", StringType() if rule.allowed_values is not None:
            return AllowedValues(rule.column_name, rule.allowed_values)
        case "non_negative", NumericType():
            return NonNegative(rule.column_name)
        case _:
            return InvalidRule()


def evaluate_declared_rules(
    rules: DataFrame, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate a table of rules against the named layers, with one pass over each layer.

    The hand-maintained rules table is collected to the driver to build the query plan.
    ``stops_run`` marks each layer's first failure, ordered by ``step_no`` and ``rule_name``.
    """
    empty_df = create_empty_df(rules.sparkSession, RULE_REPORT_SCHEMA)
    rules_by_layer = defaultdict(list)
    for rule in sorted(
        rules.collect(), key=lambda rule: (rule.step_no, rule.rule_name)
    ):
        rules_by_layer[rule.layer].append(rule)

    reports = []
    for layer_name, layer_rules in rules_by_layer.items():
        checks = [build_check(rule, layers.get(layer_name)) for rule in layer_rules]
        rule_names = lit([rule.rule_name for rule in layer_rules])
        report = quality_report(layers.get(layer_name, empty_df), checks).withColumns(
            {
                "rule_name": element_at(rule_names, col("check_no")),
                "layer": lit(layer_name),
            }
        )
        reports.append(report.select(*RULE_REPORT_SCHEMA.fieldNames()))
    return reduce(DataFrame.unionByName, reports, empty_df)
