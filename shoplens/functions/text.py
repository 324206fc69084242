"""Tolerant parsing of raw text columns.

Raw inputs arrive as text (a CSV read without type inference, or JSON
fields).  Spark's ANSI casts throw on bad text and its lenient double cast
accepts Java forms such as ``1d`` or ``0x1p3``, so every parser here first
checks the text against an explicit pattern and then uses ``try_cast``.
All expressions are built-in and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), and an optional exponent such as 1e3.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Words that name a non-finite double, in any letter case.
NON_FINITE_WORD = r"(?i)^[+-]?(nan|infinity)$"

# A whole number written as digits with an optional sign and an optional
# fraction made only of zeros, such as 12 or 12.0.
WHOLE_NUMBER = r"^[+-]?\d+(\.0+)?$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def is_finite(x: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def decimal_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal number, else NULL.

    Commas, words (``n/a``, ``NaN``, ``Infinity``) and Java-only forms give
    NULL.  A huge exponent can still give an infinite double, so callers that
    need a finite value combine this with :func:`is_finite`.
    """
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def whole_int(c: Column | str) -> Column:
    """Trimmed text as an int when it is a whole number within 32 bits, else NULL."""
    t = strip_space(c)
    digits = F.regexp_extract(t, r"^([+-]?\d+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def comma_decimal(c: Column | str) -> Column:
    """Number written with a decimal comma: every comma becomes a point first.

    ``0,15`` gives 0.15; ``1,234.5`` becomes ``1.234.5`` and gives NULL.
    """
    return decimal_number(F.regexp_replace(col_of(c), ",", "."))


def leading_iso_date(c: Column | str) -> Column:
    """The calendar date written at the start of a timestamp text.

    The first ten characters must form a valid ``yyyy-MM-dd`` date and be
    followed by nothing, a space or ``T``; anything else gives NULL.  The
    date is taken from the text itself, so no time zone can shift it.
    """
    t = col_of(c)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}([ T]|$)"),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def utc_timestamp(c: Column | str) -> Column:
    """Text written exactly as ``yyyy-MM-dd HH:mm:ss`` read as a UTC instant.

    The zone is part of the parsed text, so the session time zone does not
    change the instant.  Any other layout gives NULL.
    """
    t = col_of(c)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
