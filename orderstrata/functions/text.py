"""Column expressions for text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, regexp_replace, trim, upper, when


def standardise_text(text: Column | str) -> Column:
    """Upper-case ``text`` and trim surrounding spaces. Tabs and line breaks are preserved."""
    return upper(trim(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that ``pattern`` matches all of ``text``. Unlike ``$``, allow no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def format_mask(text: Column | str) -> Column:
    """Build a format mask by replacing ASCII digits with ``9`` and ASCII letters with ``a``."""
    return regexp_replace(regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "a")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if there is none."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose conditions are true as a comma-separated string."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated ``field_names`` whose values differ between two structs."""
    return all_matching_labels(
        {name: ~left[name].eqNullSafe(right[name]) for name in field_names}
    )
