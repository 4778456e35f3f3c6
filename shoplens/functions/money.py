"""Order amounts arrive as text; these expressions validate and type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"


def is_amount_ok(amount: Column) -> Column:
    """Null, or a decimal number that fits the amount type once surrounding spaces are trimmed."""
    return amount.isNull() | (F.trim(amount).rlike(DECIMAL_PATTERN) & to_amount(amount).isNotNull())


def to_amount(amount: Column) -> Column:
    """The trimmed text as ``DECIMAL(18,2)``; null when null."""
    return F.trim(amount).try_cast(AMOUNT_TYPE)
