"""Exact monetary sums, and safe division that returns null instead of raising when the divisor is zero."""

from decimal import Decimal


def sum_money(amount: str) -> str:
    """Sum ``amount`` as DECIMAL(28,2), so monetary totals keep the same type across repeated aggregations."""
    return f"CAST(sum({amount}) AS DECIMAL(28,2))"


def ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded floating-point quotient."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, precision: int = 28
) -> str:
    """Return the exact quotient of two decimals or integers, rounded half away from zero.

    Decimal division already rounds, and double rounding can turn 0.00004999... into 0.0001. Subtracting the
    remainder first truncates the quotient to ``scale + 1`` decimal places, so it is rounded only once.
    """
    truncation_unit = f"{Decimal(1).scaleb(-scale - 1):f}"
    truncated = (
        f"({numerator}) - try_mod({numerator}, ({denominator}) * {truncation_unit})"
    )
    return f"try_cast(try_divide({truncated}, {denominator}) AS DECIMAL({precision},{scale}))"
