"""Parsing of the typed review fields and missing-value rules.

Everything here is ANSI-safe: unreadable input becomes null, never an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import strip_white_space

# Missing-value markers of the profiling rules: case-sensitive substrings.
GRADE_MARKERS = ("None", "Null")
TEXT_MARKERS = ("None", "NULL")


def parse_grade(c: Column) -> Column:
    """Whole-number grade 0..100 from its typed form, else null.

    Outer white space is removed; the rest must be one to three ASCII digits.
    So ``85.0``, ``-5``, ``101``, ``8/10`` and full-width digits are null.
    """
    s = strip_white_space(c)
    value = F.when(s.rlike(r"^[0-9]{1,3}$"), s.try_cast("int"))
    return F.when(value.between(0, 100), value).cast("int")


def parse_date(c: Column) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day (year 1 or later), else null."""
    s = strip_white_space(c)
    shaped = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(s, 1, 4) != "0000")
    return F.when(shaped, F.try_to_date(s, "yyyy-MM-dd"))


def tidy_publication(c: Column) -> Column:
    """Outlet name with outer white space removed; empty becomes null."""
    return F.nullif(strip_white_space(c), F.lit(""))


def publication_key(c: Column) -> Column:
    """Outlet name trimmed and lower-cased, so case and padding variants merge."""
    return F.lower(tidy_publication(c))


def reads_as_nan(c: Column) -> Column:
    """True when a string reads as a floating-point NaN (any case, padded)."""
    return F.lower(strip_white_space(c)).rlike(r"^[+-]?nan$")


def is_missing(c: Column, markers: Iterable[str] = ()) -> Column:
    """Null, empty, NaN-like, or containing one of ``markers`` (case-sensitive)."""
    cond = c.isNull() | (c == F.lit("")) | reads_as_nan(c)
    for m in markers:
        cond = cond | c.contains(m)
    return F.coalesce(cond, F.lit(True))


def round_half_up(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals with halves rounded up: floor(x*10^d + 0.5)/10^d."""
    scale = float(10**digits)
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
