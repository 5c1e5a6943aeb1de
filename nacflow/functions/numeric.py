"""Exact decimal rounding for ratios and percentages.

Ratios are computed on decimals, never doubles, so ``201/200`` rounds
half-up to ``1.01`` exactly as a reader expects.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(c) -> Column:
    return _col(c).cast("decimal(38,0)")


def _quotient_half_up(num: Column, den: Column, places: int) -> Column:
    """num/den of whole numbers to ``places`` decimals, rounded once; NULL when den is 0.

    A decimal division would round to its own scale first, so the half is
    added before dividing whole numbers.
    """
    top, bottom = F.abs(num) * (2 * 10 ** places), F.nullif(F.abs(den), F.lit(0).cast("decimal(38,0)"))
    units = F.call_function("div", top + bottom, bottom * 2)
    signed = F.when((num < 0) != (den < 0), -units).otherwise(units)
    return signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))


def ratio_half_up(num, den, places: int = 2, zero_when_empty: bool = True,
                  out: str = "decimal(10,2)") -> Column:
    """num/den rounded half-up; 0 (or NULL) when den is 0 or NULL."""
    value = _quotient_half_up(_dec(num), _dec(den), places).cast(out)
    if zero_when_empty:
        return F.when(_col(den) == 0, F.lit(0).cast(out)).otherwise(value)
    return value


def percent_half_up(part, whole, places: int = 0, out: str = "int") -> Column:
    """100*part/whole rounded half-up; NULL when whole is 0."""
    return _quotient_half_up(_dec(part) * 100, _dec(whole), places).cast(out)


def round_half_up(c, places: int = 0, out: str | None = None) -> Column:
    """Round a double half-up via its decimal text, not the binary value."""
    value = F.round(_col(c).cast("decimal(38,10)"), places)
    return value.cast(out) if out else value


def mean_half_up_whole(total, count) -> Column:
    """Mean of integers, rounded half-up to a whole number (NULL if count is 0)."""
    return _quotient_half_up(_dec(total), _dec(count), 0).cast("bigint")
