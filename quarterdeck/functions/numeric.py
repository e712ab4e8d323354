"""Exact decimal arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals does exactly this)."""
    return F.round(_c(col), scale)


def fits_amount(col: Column | str, int_digits: int) -> Column:
    """True when a value needs at most ``int_digits`` digits before the point; NULL passes."""
    c = _c(col)
    limit = F.lit(10**int_digits).cast(f"decimal({int_digits + 1},0)")
    return c.isNull() | (F.abs(c) < limit)


def exact_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; NULL when den is NULL or 0.

    Operands are computed exactly in decimal and divided as doubles: Spark's decimal division
    of wide sums would keep only six decimal places.
    """
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def growth(current: Column | str, previous: Column | str) -> Column:
    """``(a - b) / |b|`` as a double; NULL when either is NULL or ``b`` is 0.

    The absolute value keeps the sign meaningful across losses: a move from -10 to 5 is 1.5.
    """
    a, b = _c(current), _c(previous)
    return F.when(b != 0, (a - b).cast("double") / F.abs(b).cast("double"))
