"""Repair raw orders before cleaning, where the intended value is unambiguous.

Cleaning drops rows whose status has the wrong case, nulls dates in other formats, and keeps category
variants that split Gold groups and miss the discount. Repaired rows keep the raw schema, so any job
can use them in place of Bronze.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderstrata.functions.dates import parse_date_lenient
from orderstrata.functions.text import (
    all_matching_labels,
    first_matching_label,
    standardise_text,
)
from orderstrata.operators.lookup import join_lookup
from orderstrata.quality.profiling import find_spelling_variants
from orderstrata.rules import STANDARD_RULES, BusinessRules


def repair_orders(
    bronze: DataFrame, rules: BusinessRules = STANDARD_RULES
) -> DataFrame:
    """Return all ``bronze`` rows with repairs applied and listed in ``repaired_columns``.

    Categories that differ only by case and padding are mapped to their most frequent spelling.
    Dates in a known format are rewritten as yyyy-MM-dd. Statuses that are valid apart from case
    and padding are mapped to the valid spelling. All other values are unchanged.
    """
    category_lookup = find_spelling_variants(bronze, ["category"]).select(
        "standard_value", "usual_spelling"
    )
    keyed_orders = bronze.withColumn("standard_value", standardise_text("category"))
    repair_exprs = {
        "category": col("usual_spelling"),
        "order_date": parse_date_lenient(col("order_date")).cast("string"),
        "status": _correct_status_spelling(col("status"), rules),
    }
    repair_struct = col("repair")
    repaired_columns = all_matching_labels(
        {name: repair_struct[name] != col(name) for name in repair_exprs}
    )
    return (
        join_lookup(keyed_orders, category_lookup, ["standard_value"], "left")
        .withColumn(
            "repair",
            struct(*(value.alias(name) for name, value in repair_exprs.items())),
        )
        .withColumn("repaired_columns", repaired_columns)
        .withColumns(
            {name: coalesce(repair_struct[name], name) for name in repair_exprs}
        )
        .select(*bronze.columns, "repaired_columns")
    )


def _correct_status_spelling(status: Column, rules: BusinessRules) -> Column:
    """Return the valid spelling of ``status``, or null if it is already valid or has no match."""
    if not rules.valid_statuses:
        return lit(None).cast("string")
    status_matches = {
        valid_status: standardise_text(status) == standardise_text(lit(valid_status))
        for valid_status in rules.valid_statuses
    }
    return when(
        ~status.isin(*rules.valid_statuses), first_matching_label(status_matches)
    )
