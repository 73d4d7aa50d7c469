"""Lenient parsing of text fields into typed columns.

Every parser is a column expression: text that does not parse becomes NULL
instead of failing the job.  The accepted forms are spelled out here rather
than left to a cast, because casts differ between engines on inputs such
as ``1.0``, ``1d``, ``NaN`` or ``24:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number with optional fraction and exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# year-month-day hour:minute:second, one or two digits for all but the year.
DATETIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _text(c: Column | str) -> Column:
    return F.trim(F.col(c) if isinstance(c, str) else c)


def whole_number(c: Column | str, dtype: str = "bigint") -> Column:
    """Parse a whole number written in decimal notation.

    ``1``, `` 1 ``, ``1.0``, ``+1``, ``1e3`` and ``1.5e1`` are accepted;
    ``1.5``, ``1e-30``, ``NaN``, ``inf``, ``1d``, ``x``, empty text and values
    outside ``dtype`` give NULL.  Whether a value is whole is read off its digits,
    so nothing is rounded first.
    """
    s = _text(c)
    exponent = F.coalesce(F.nullif(F.regexp_extract(s, r"[eE]([+-]?[0-9]+)\z", 1), F.lit("")), F.lit("0")).try_cast("int")
    fraction = F.regexp_extract(s, r"\.([0-9]*?)0*(?:[eE]|\z)", 1)
    zeros = F.length(F.regexp_extract(s, r"(0*)(?:\.0*)?(?:[eE]|\z)", 1))
    whole = F.when(fraction != "", exponent >= F.length(fraction)).otherwise(exponent >= -zeros)
    zero = s.rlike(r"^[+-]?[0.]+(?:[eE]|\z)")
    other = F.when(s.rlike(NUMBER) & (zero | whole), s.try_cast("decimal(38,18)").try_cast(dtype))
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast(dtype)).otherwise(other)


def finite_double(c: Column | str) -> Column:
    """Parse a decimal number to a finite double; anything else is NULL."""
    s = _text(c)
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER) & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_datetime(c: Column | str) -> Column:
    """Parse ``year-month-day hour:minute:second`` as a UTC timestamp.

    Month, day and time fields take one or two digits.  Hour 24, second 60,
    impossible dates such as 30 February and bare dates give NULL.
    """
    s = _text(c)
    return F.when(s.rlike(DATETIME), F.concat(s, F.lit("Z")).try_cast("timestamp"))
