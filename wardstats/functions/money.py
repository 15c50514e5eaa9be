"""Money expressions: exact decimals only, never doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal (a Python float literal would be a double)."""
    return F.lit(Decimal(str(value)))


def round_cents(col: Column | str) -> Column:
    """Round to two places, halves away from zero (1.005 gives 1.01)."""
    return F.round(_c(col), 2)


def fits_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """True when a non-null value fits ``decimal(precision, scale)`` unchanged."""
    c = _c(col)
    return c.try_cast(f"decimal({precision},{scale})").isNotNull() | c.isNull()


def conform_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Round to ``scale`` places (halves away from zero); null if it overflows."""
    return F.round(_c(col), scale).try_cast(f"decimal({precision},{scale})")


def charge_total(pat_cost: Column | str = "adprc_pat_cost",
                 items_cost: Column | str = "adprc_items_cost") -> Column:
    """Patient cost plus items cost; null when either is null."""
    return _c(pat_cost) + _c(items_cost)


def format_money(amount: Column | str) -> Column:
    """Currency text: ``$76.00``, ``$1234.50``, ``$.50``; negatives as ``-$4.25``.

    The whole part has no leading zero and no thousands separator; two decimals.
    """
    a = _c(amount)
    digits = F.format_number(F.abs(a), 2)  # 1,234.50
    digits = F.regexp_replace(F.regexp_replace(digits, ",", ""), r"^0\.", ".")
    return F.concat(F.when(a < 0, F.lit("-$")).otherwise(F.lit("$")), digits)


def mean_minus(total: Column, count: Column, base: Column) -> Column:
    """``total / count - base`` rounded to cents, halves away from zero.

    The mean is not rounded before the subtraction: the decimal quotient keeps
    enough places that rounding the difference once is exact.
    """
    return F.round(total / count.cast("decimal(20,0)") - base, 2)
