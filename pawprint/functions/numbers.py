"""Text-to-number parsing column expressions.

Strict casts fail the job on bad text even when the session runs without
ANSI mode, because the failure is raised explicitly with ``raise_error``.
Lenient casts turn the same text into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, blank_to_null

# A number with an optional sign and an optional fraction: 12, -3, +4.5, 7., .5
# (\z, not $, so that a trailing newline is not accepted).
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Unsigned numbers as they appear in free-text measurements; no sign, no
# thousands separator: "-3" gives 3 and "1,200" gives 1 and 200.
MEASURE_NUMBER = r"[0-9]+\.?[0-9]*"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def is_number_text(c: Column | str) -> Column:
    """True when the (already trimmed) text is a number with sign and fraction."""
    return _col(c).rlike(NUMBER_TEXT)


def _rounded_int(c: Column) -> Column:
    """Numeric text rounded half away from zero to an int, NULL outside the int range."""
    dec = F.round(c.try_cast("decimal(38,18)"), 0)
    return F.when(dec.between(_INT_MIN, _INT_MAX), dec.cast("int"))


def int_of_text(t: Column | str) -> Column:
    """Already trimmed text (blank as NULL) to int, half away from zero; bad text is NULL."""
    t = _col(t)
    return F.when(is_number_text(t), _rounded_int(t))


def strict_int_of_text(t: Column | str, v: Column | str, what: str) -> Column:
    """``v`` (the int of trimmed text ``t``), raising when ``t`` is set but ``v`` is not."""
    t, v = _col(t), _col(v)
    return F.when(
        t.isNotNull() & v.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot cast {what} to int: '"), t, F.lit("'"))),
    ).otherwise(v)


def lenient_int(c: Column | str) -> Column:
    """Trimmed text to int, fractions rounded half away from zero; bad text is NULL."""
    return int_of_text(blank_to_null(c))


def int_cast_fails(c: Column | str) -> Column:
    """True when a non-blank value is not an int-castable number."""
    t = blank_to_null(c)
    return t.isNotNull() & int_of_text(t).isNull()


def strict_int(c: Column | str, what: str = "value") -> Column:
    """Trimmed text to int; non-numeric text raises and fails the job."""
    t = blank_to_null(c)
    return strict_int_of_text(t, int_of_text(t), what)


def range_part_of_text(whole: Column | str, index: int, sep: str = "-") -> Column:
    """The trimmed ``index``-th (1-based) part of already trimmed range text.

    A missing or blank part is the empty string (never NULL while the whole
    is set), so a cast of ``"12"``'s second part fails as it should.
    """
    whole = _col(whole)
    return F.when(
        whole.isNotNull(),
        F.coalesce(blank_to_null(F.split_part(whole, F.lit(sep), F.lit(index))), F.lit("")),
    )


def range_part(c: Column | str, index: int, sep: str = "-") -> Column:
    """The trimmed ``index``-th part of a separated range such as ``12-15``."""
    return range_part_of_text(blank_to_null(c), index, sep)


def lenient_range_part(c: Column | str, index: int, sep: str = "-") -> Column:
    """Int of one part of a range, NULL when the part is missing or not a number."""
    return int_of_text(range_part(c, index, sep))


def range_part_fails(c: Column | str, index: int, sep: str = "-") -> Column:
    part = range_part(c, index, sep)
    return part.isNotNull() & int_of_text(part).isNull()


def measure_numbers(c: Column | str) -> Column:
    """All unsigned numbers in a trimmed free-text measurement, as doubles."""
    t = blank_to_null(c)
    return F.transform(F.regexp_extract_all(t, F.lit(MEASURE_NUMBER), 0), lambda x: x.cast("double"))


def numeric_envelope(c: Column | str) -> tuple[Column, Column]:
    """Least and greatest number in a free-text measurement.

    ``"Male: 55-65; Female: 45-55"`` gives 45 and 65; one number gives
    min = max; text without digits gives NULLs.
    """
    nums = measure_numbers(c)
    return F.array_min(nums), F.array_max(nums)


def range_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """``(lo + hi) / 2`` as a double; NULL when either side is NULL."""
    return (_col(lo).cast("double") + _col(hi).cast("double")) / F.lit(2.0)


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double by scaling first, half away from zero: ``round(x * 10^n) / 10^n``.

    Spark's ``round`` on a double rounds the decimal value instead, so
    ``round(1.005, 2)`` is 1.01 there; scaling first matches the marts' rule.
    """
    scale = float(10**places)
    return F.round(_col(c).cast("double") * F.lit(scale), 0) / F.lit(scale)
