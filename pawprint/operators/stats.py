"""Statistics as single-pass aggregates.

Every aggregate here is algebraic (count, sums, co-moments), so Spark
computes it with map-side partial aggregation and a final merge of one
partial row per task; no input row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import round_half_away


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL."""
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond) if cond is not None else df


def pearson_columns(x: str, y: str) -> list[Column]:
    """Aggregates ``n`` and ``r`` for the Pearson correlation of complete pairs.

    ``r`` is NULL with fewer than two pairs or a constant variable (the
    division by a zero standard deviation is a ``try_divide``).
    """
    return [
        F.count(F.lit(1)).alias("_n"),
        F.try_divide(
            F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)
        ).alias("_r"),
    ]


def pearson(df: DataFrame, x: str, y: str, digits: int | None = 3, n_col: str = "n", r_col: str = "r") -> DataFrame:
    """One row: the number of complete ``(x, y)`` pairs and their Pearson r."""
    pairs = complete_cases(df, [x, y])
    agg = pairs.agg(*pearson_columns(x, y))
    r = F.col("_r") if digits is None else round_half_away("_r", digits)
    return agg.select(F.col("_n").cast("long").alias(n_col), r.alias(r_col))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` over complete pairs.

    Returns ``n_points, slope, intercept, x_min, y_at_min, x_max, y_at_max``.
    The line is NULL with fewer than two points or a constant ``x``;
    ``x_min`` and ``x_max`` are NULL only with no points.
    """
    pairs = complete_cases(df, [x, y])
    agg = pairs.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("slope"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    with_line = agg.withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return with_line.select(
        F.col("n_points").cast("long"),
        "slope",
        "intercept",
        "x_min",
        (F.col("intercept") + F.col("slope") * F.col("x_min")).alias("y_at_min"),
        "x_max",
        (F.col("intercept") + F.col("slope") * F.col("x_max")).alias("y_at_max"),
    )


def two_variable_fit(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares ``y = b0 + b1 * x1 + b2 * x2`` over complete rows.

    Solved from the centred second moments (one aggregate pass) by
    Cramer's rule. Returns ``n_rows, intercept, b1, b2, r2``; all but
    ``n_rows`` are NULL when the design is singular or has fewer than three
    rows.
    """
    rows = complete_cases(df, [y, x1, x2])
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.avg(x1).alias("m1"),
        F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("s11"),
        F.var_pop(x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"),
        F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"),
        F.var_pop(y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    # Relative singularity test: the determinant vanishes against its scale.
    scale = F.col("s11") * F.col("s22")
    ok = (F.col("n") >= 3) & (det > F.lit(1e-12) * scale) & (scale > 0)
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    solved = m.select(
        "n",
        "my",
        "m1",
        "m2",
        "syy",
        "s1y",
        "s2y",
        F.when(ok, b1).alias("b1"),
        F.when(ok, b2).alias("b2"),
    )
    intercept = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    # Explained share of variance; residual = syy - (b1 s1y + b2 s2y) for OLS.
    r2 = F.try_divide(F.col("b1") * F.col("s1y") + F.col("b2") * F.col("s2y"), F.col("syy"))
    return solved.select(
        F.col("n").cast("long").alias("n_rows"),
        intercept.alias("intercept"),
        F.col("b1"),
        F.col("b2"),
        r2.alias("r2"),
    )


def group_profile(df: DataFrame, by: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Per group: ``breed_count`` rows plus the named aggregate measures.

    A NULL group key is a group of its own. The aggregation is partial on
    each task before the shuffle, so a group holding a third of all rows
    costs one partial row per task.
    """
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("long").alias("breed_count"), *[m.alias(n) for n, m in measures.items()])


def share_of_total(grouped: DataFrame, count_col: str, out: str, digits: int = 1) -> DataFrame:
    """``100 * count / sum of counts`` over an already aggregated (small) table."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(out, round_half_away(F.lit(100.0) * F.col(count_col) / total, digits))
