"""Column expressions that read the all-text trip export.

Each text value is trimmed; an empty value or ``n/a`` (any case) is missing.
Numbers must be plain decimals with an optional sign and point: ``1,250.00`` and
``12abc`` are unreadable.  Integer columns also take an integral decimal such as
``2.0``.  Times are ``YYYY-MM-DD HH:MM:SS`` with an optional fraction and a space
or ``T`` between date and time; an impossible date or time is unreadable.
All checks are built-in expressions, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def nan_to_null(c: Column) -> Column:
    """NaN means missing in the raw feed."""
    return F.nanvl(c, F.lit(None).cast("double"))


def present_text(c: Column) -> Column:
    """Trimmed text, or NULL when empty or ``n/a``."""
    t = F.trim(c)
    return F.when((t == "") | (F.lower(t) == "n/a"), F.lit(None).cast("string")).otherwise(t)


def double_from_present(t: Column) -> Column:
    """A plain decimal as DOUBLE, from text already trimmed by :func:`present_text`."""
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def int_from_present(t: Column) -> Column:
    """An integral decimal (``2`` or ``2.0``) as INT, from trimmed text; fractions and overflow NULL."""
    num = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,10)"))
    return F.when(num == F.floor(num), num.try_cast("int"))


def timestamp_from_present(t: Column) -> Column:
    """A wall-clock time as TIMESTAMP_NTZ, from trimmed text; unreadable or impossible values NULL."""
    return F.when(t.rlike(TIME_PATTERN), F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def parse_double(c: Column) -> Column:
    """A plain decimal as DOUBLE; anything else NULL."""
    return double_from_present(present_text(c))


def parse_int(c: Column) -> Column:
    """An integral decimal (``2`` or ``2.0``) as INT; fractions and overflow NULL."""
    return int_from_present(present_text(c))


def parse_timestamp(c: Column) -> Column:
    """A wall-clock time as TIMESTAMP_NTZ; unreadable or impossible values NULL."""
    return timestamp_from_present(present_text(c))


def whole_seconds(ts: Column) -> Column:
    """Drop the fraction of a second from a TIMESTAMP_NTZ without any time-zone step."""
    sec = F.extract(F.lit("SECOND"), ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), sec - F.floor(sec))
