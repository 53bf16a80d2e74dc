"""Data-quality checks.

Each ``check_*`` returns the violating rows, so an empty result is a pass.
``check_report`` turns many checks into one ``(check, n_violations, passed)``
table; row-level checks on one table are fused into a single aggregate pass
instead of one job each.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import keys_not_in, tagged_union


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values occurring more than once, with their row counts ``n_rows``."""
    keyed = df
    for c in cols:
        keyed = keyed.where(F.col(c).isNotNull())
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case-sensitive), with counts ``n_rows``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``key`` of ``parent``."""
    parent_keys = parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(parent_keys, F.col(col) == F.col("_pk"), "left_anti")


def inverted_condition(pairs: Sequence[tuple[str, str]]) -> Column:
    """True when any ``lo > hi``; a comparison with a NULL side passes."""
    cond = None
    for lo, hi in pairs:
        c = F.coalesce(F.col(lo) > F.col(hi), F.lit(False))
        cond = c if cond is None else cond | c
    return cond


def check_ranges(df: DataFrame, pairs: Sequence[tuple[str, str]], keep: Sequence[str]) -> DataFrame:
    """Rows where any min/max pair is inverted, showing the ``keep`` columns."""
    return df.where(inverted_condition(pairs)).select(*keep)


def check_reconcile(source_keys: DataFrame, curated_keys: DataFrame, key: str) -> DataFrame:
    """Keys lost (``dropped_from_staging``) or invented (``extra_in_staging``).

    Each direction is a NULL-aware ``NOT IN``; duplicated keys on the checked
    side repeat the output row.
    """
    return tagged_union(
        {
            "dropped_from_staging": keys_not_in(source_keys, curated_keys, key).select(key),
            "extra_in_staging": keys_not_in(curated_keys, source_keys, key).select(key),
        },
        "issue",
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("n_violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def row_check_counts(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Violation counts of many row-level conditions in one aggregate pass.

    Returns ``(check, n_violations)`` with one row per condition.
    """
    names = list(conditions)
    agg = df.agg(*[F.count_if(conditions[n]).alias(f"_c{i}") for i, n in enumerate(names)])
    stacked = F.inline(
        F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"_c{i}").cast("long").alias("n_violations")) for i, n in enumerate(names)])
    )
    return agg.select(stacked)


def violation_count(name: str, violations: DataFrame, weight: str | None = None) -> DataFrame:
    """``(check, n_violations)`` for a violations frame: its rows, or the sum of ``weight``."""
    n = F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    return violations.agg(n.cast("long").alias("n_violations")).select(F.lit(name).alias("check"), "n_violations")


def check_report(counts: Sequence[DataFrame]) -> DataFrame:
    """Union ``(check, n_violations)`` frames and mark each check passed or failed."""
    out = None
    for c in counts:
        out = c if out is None else out.unionByName(c)
    return out.select("check", "n_violations", (F.col("n_violations") == 0).alias("passed"))
