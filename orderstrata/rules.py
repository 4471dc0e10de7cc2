"""Business rules for filtering orders and calculating revenue."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

# Standardised status values used in the Silver layer.
COMPLETED = "COMPLETED"
PENDING = "PENDING"
CANCELLED = "CANCELLED"

# Sentinel values that the source sends when the order ID is unknown.
PLACEHOLDER_ORDER_IDS = (0,)


@dataclass(frozen=True)
class BusinessRules:
    """Configuration for a pipeline run. Defaults to the shop's standard rules.

    Attributes:
        valid_statuses: Raw status values to keep. Matching is case- and whitespace-sensitive.
        discount_rate: Fractional discount applied to orders in ``discount_category``.
        discount_category: Category to discount (exact match), or None for no discount.
        min_silver_rows: Minimum Silver row count. A lower count suggests a truncated source
            and fails the run.
    """

    valid_statuses: Sequence[str] = ("Completed", "Pending", "Cancelled")
    discount_rate: Decimal | float = Decimal("0.10")
    discount_category: str | None = "Electronics"
    min_silver_rows: int = 100


STANDARD_RULES = BusinessRules()
