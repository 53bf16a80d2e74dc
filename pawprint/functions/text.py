"""Text cleaning column expressions.

Every function here maps ``Column -> Column`` and stays inside Spark's
whole-stage code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 17 characters of Unicode category Zs (space separators), in code-point
# order: U+0020, U+00A0, U+1680, U+2000..U+200A, U+202F, U+205F, U+3000.
# Tabs and newlines are not in Zs and are deliberately kept.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode space separators (category Zs)."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACES))


def blank_to_null(c: Column | str) -> Column:
    """Trim Unicode spaces, then turn the empty string into NULL."""
    return F.nullif(unicode_trim(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for a non-null value that is empty after trimming."""
    return _col(c).isNotNull() & (unicode_trim(c) == F.lit(""))


def partition_value(path: Column | str, key: str = "run_date") -> Column:
    """The run of digits and hyphens right after the first ``key=`` in a path.

    Gives ``''`` when none follows or there is no ``key=``, as the text is never cast.
    """
    return F.regexp_extract(_col(path), f"{key}=([0-9-]*)", 1)


def display_label(c: Column | str) -> Column:
    """Upper-case the first character only: ``good natured`` -> ``Good natured``.

    ``initcap`` would capitalise every word, so it is not used.
    """
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 1 << 30))
