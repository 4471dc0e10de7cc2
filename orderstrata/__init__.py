"""Spark pipeline for order data: raw CSV to Bronze, validated Silver and a Gold summary."""

from orderstrata.errors import IncompleteLayerError, QualityError
from orderstrata.operators.cleaning import clean_orders, clean_orders_any_case
from orderstrata.operators.gold import build_gold, gold_summary
from orderstrata.operators.revenue import enrich_orders
from orderstrata.operators.silver import to_silver
from orderstrata.plans.layered import run_layers
from orderstrata.plans.stages import StageOptions, run_stage, run_stages
from orderstrata.quality.checks import (
    AllowedValues,
    HasCompleted,
    MinRows,
    NonNegative,
    NotNull,
    Unique,
    enforce,
    quality_report,
    silver_checks,
)
from orderstrata.rules import BusinessRules
from orderstrata.sources.landing import read_landed_orders
from orderstrata.sources.layers import (
    Layers,
    read_gold,
    read_layer,
    write_gold,
    write_layer,
)
from orderstrata.sources.order_csv import (
    read_csv_inferred,
    read_order_csv,
    read_order_csv_by_header,
)
from orderstrata.sources.workspace import work_scope

__all__ = [
    "AllowedValues",
    "BusinessRules",
    "HasCompleted",
    "IncompleteLayerError",
    "Layers",
    "MinRows",
    "NonNegative",
    "NotNull",
    "QualityError",
    "StageOptions",
    "Unique",
    "build_gold",
    "clean_orders",
    "clean_orders_any_case",
    "enforce",
    "enrich_orders",
    "gold_summary",
    "quality_report",
    "read_csv_inferred",
    "read_gold",
    "read_landed_orders",
    "read_layer",
    "read_order_csv",
    "read_order_csv_by_header",
    "run_layers",
    "run_stage",
    "run_stages",
    "silver_checks",
    "to_silver",
    "work_scope",
    "write_gold",
    "write_layer",
]
