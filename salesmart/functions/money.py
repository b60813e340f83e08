"""Sales amounts: strict number text, exact decimals and cents."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schema import MAX_SALES_INTEGER_DIGITS, MONEY, WIDE_DECIMAL

# Optional sign, digits, optional fraction, optional exponent; nothing else.
SALES_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An amount keeps at most 8 integer digits once rounded half away from zero to
# cents exactly when its magnitude is below this bound.
_SALES_LIMIT = Decimal(10) ** MAX_SALES_INTEGER_DIGITS - Decimal("0.005")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sales_text(c: Column | str) -> Column:
    return _col(c).rlike(SALES_PATTERN)


def parse_sales(c: Column | str) -> Column:
    """Exact decimal of number text, null for anything that is not a plain number."""
    c = _col(c)
    return F.when(is_sales_text(c), c.try_cast(WIDE_DECIMAL))


def sales_in_range(amount: Column | str) -> Column:
    """True when the amount fits DECIMAL(10,2) after rounding to cents."""
    return F.abs(_col(amount)) < F.lit(_SALES_LIMIT).cast(WIDE_DECIMAL)


def cents(amount: Column | str) -> Column:
    """Amount rounded half away from zero to cents, as the stored DECIMAL(10,2)."""
    return F.round(_col(amount), 2).cast(MONEY)
