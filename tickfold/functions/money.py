"""Exact money: doubles to DECIMAL(18,4), and DECIMAL(18,4) to integer units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickfold.schemas import MONEY_SQL, UNITS_PER_MONEY


def money(c: Column | str) -> Column:
    """A stored double rounded to four decimals (half up) as DECIMAL(18,4).

    NaN, infinities and values beyond 18 digits become null.
    """
    c = F.col(c) if isinstance(c, str) else c
    finite = ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return F.when(finite, F.round(c, 4).try_cast(MONEY_SQL))


def to_units(c: Column | str) -> Column:
    """DECIMAL(18,4) as BIGINT ten-thousandths; exact."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast(MONEY_SQL) * F.lit(UNITS_PER_MONEY)).cast("bigint")


def from_units(c: Column | str) -> Column:
    """BIGINT ten-thousandths back to DECIMAL(18,4); exact."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(22,0)") / F.lit(UNITS_PER_MONEY).cast("decimal(5,0)")).cast(MONEY_SQL)


def round_price(c: Column | str, price_scale: int) -> Column:
    """Round a DECIMAL price to ``price_scale`` places, ties to even."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c.cast(MONEY_SQL), price_scale).cast(MONEY_SQL)


def fixed_decimals(c: Column | str, scale: int) -> Column:
    """Text of a decimal with exactly ``scale`` places (``12.5`` -> ``12.50``)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(f"decimal(18,{scale})").cast("string")
