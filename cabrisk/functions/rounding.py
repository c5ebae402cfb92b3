"""Exact rounding helpers.

Three roundings meet in this project:

* cleaning rounds binary doubles to cents half-to-even (``rint(x * 100) / 100``),
  so 1.015 becomes 1.01 and 0.545 becomes 0.55, as pandas does;
* stored metrics are exact decimals rounded half-up (away from zero on a tie);
* driver scores are exact decimals rounded half-to-even.

Divisions by anything but a power of ten cannot be held exactly in a decimal,
so :func:`div_round` divides two integer-valued columns and rounds the exact
quotient with integer arithmetic: no intermediate truncation can move a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def cents_half_even(c: Column) -> Column:
    """Round a double to two places the way NumPy does: ``rint(x * 100) / 100``."""
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)


def to_units(c: Column, scale: int) -> Column:
    """An exact decimal with ``scale`` places as an integer count of its last place."""
    return (c * F.lit(10**scale)).cast(_INT)


def div_round(num: Column, den: Column, scale: int, mode: str = "half_up") -> Column:
    """``num / den`` rounded to ``scale`` places, exactly.

    ``num`` and ``den`` must hold integers (any integral or scale-0 decimal),
    with ``den > 0``; a zero or NULL denominator gives NULL.  ``mode`` is
    ``"half_up"`` (ties upward) or ``"half_even"``.  The quotient is a floor
    division by ``pmod``, so each input appears only a few times in the plan.
    The result is ``decimal(38, scale)``.
    """
    if mode not in ("half_up", "half_even"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    n = num.cast(_INT) * F.lit(10**scale).cast(_INT)
    d = den.cast(_INT)
    if mode == "half_up":
        # floor((2n + d) / 2d) rounds halves upward.
        a = n * F.lit(2) + d
        b = d * F.lit(2)
        units = (a - F.pmod(a, b)) / b
    else:
        r = F.pmod(n, d)
        q = ((n - r) / d).cast(_INT)
        twice = r * F.lit(2)
        units = q + F.when(twice > d, F.lit(1)).when(twice == d, F.pmod(q, F.lit(2))).otherwise(F.lit(0))
    value = (units.cast(_INT) / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(d > 0, value)


def double_half_up(c: Column, scale: int) -> Column:
    """Half-up rounding of a floating-point aggregate such as a standard deviation."""
    return F.round(c.cast("decimal(38,12)"), scale)
