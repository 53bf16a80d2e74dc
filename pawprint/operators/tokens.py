"""Delimited multi-value text fields expanded into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import unicode_trim


def explode_tokens(df: DataFrame, keys: Sequence[str], col: str, sep: str = ",", out: str = "item") -> DataFrame:
    """One row per ``sep``-separated item of ``col``, trimmed of Unicode spaces.

    Empty items stay (they are dropped or reported by the caller). A NULL
    field gives no rows. The split is a literal separator and the trim runs
    on the array before the explode, so no shuffle is involved.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    items = F.transform(F.split(F.col(col), pattern, -1), lambda t: unicode_trim(t))
    return df.where(F.col(col).isNotNull()).select(*keys, F.explode(items).alias(out))


def normalize_tokens(items: DataFrame, col: str = "item", out: str = "trait_key", max_len: int = 30) -> DataFrame:
    """Lower-case items into keys of 1 to ``max_len`` characters; others are dropped."""
    return items.withColumn(out, F.lower(F.col(col))).where(F.length(out).between(1, max_len))
