"""Exact money arithmetic and money labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of every exact amount: wide enough for any sum of line values.
AMOUNT = "decimal(38,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_value(price: Column | str, quantity: Column | str) -> Column:
    """Exact price × quantity; a null price or quantity contributes 0."""
    return F.coalesce(_col(price) * _col(quantity), F.lit(0)).cast(AMOUNT)


def money_label(amount: Column | str) -> Column:
    """``$`` and the amount rounded half up to two places: ``$1862.80``, ``$-3.50``.

    Decimal rounding is exact (HALF_UP) and a decimal's text never uses
    exponents or thousands separators.
    """
    return F.concat(F.lit("$"), F.round(_col(amount), 2).cast("decimal(38,2)").cast("string"))


def delivered_label(amount: Column | str) -> Column:
    """The money label when the exact amount is above 0, otherwise ``-``."""
    a = _col(amount)
    return F.when(a > 0, money_label(a)).otherwise(F.lit("-"))
