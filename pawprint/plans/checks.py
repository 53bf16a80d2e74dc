"""The assertions guarding the staged tables and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import WEIGHT_CLASSES, band_ordinal
from ..functions.numbers import strict_int
from ..operators.quality import (
    check_accepted_values,
    check_ranges,
    check_reconcile,
    check_relationship,
    check_report,
    check_unique,
    inverted_condition,
    row_check_counts,
    violation_count,
)

RANGE_PAIRS = (
    ("life_span_min_years", "life_span_max_years"),
    ("weight_imperial_min", "weight_imperial_max"),
    ("weight_min_kg", "weight_max_kg"),
    ("height_imperial_min", "height_imperial_max"),
    ("height_metric_min", "height_metric_max"),
)

REQUIRED_STAGED = ("breed_id", "breed_name", "source_file")


def _unaccepted(col: str) -> F.Column:
    return F.col(col).isNotNull() & ~F.col(col).isin(list(WEIGHT_CLASSES))


def inverted_ranges(staged: DataFrame) -> DataFrame:
    """Staged rows where any parsed minimum exceeds its maximum."""
    return check_ranges(staged, RANGE_PAIRS, ["breed_id", "breed_name"])


def missing_required_fields(staged: DataFrame) -> DataFrame:
    """One row per staged row and required column that is NULL, in one pass."""
    flags = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_STAGED]),
        lambda x: x.isNotNull(),
    )
    return staged.select("breed_id", "source_file", F.explode(flags).alias("column_name"))


def duplicate_breed_ids(staged: DataFrame) -> DataFrame:
    """Non-NULL breed ids on more than one staged row, with ``n_rows``."""
    return check_unique(staged, ["breed_id"]).select("breed_id", F.col("n_rows").cast("long"))


def unaccepted_weight_classes(staged: DataFrame, distribution: DataFrame) -> DataFrame:
    """Weight-class labels outside the five accepted ones, per table, with counts."""
    parts = []
    for name, df in (("stage_latest_breeds", staged), ("weight_distribution", distribution)):
        parts.append(
            check_accepted_values(df, "weight_class", WEIGHT_CLASSES).select(
                F.lit(name).alias("table_name"), "weight_class", F.col("n_rows").cast("long")
            )
        )
    return parts[0].unionByName(parts[1])


def orphan_trait_rows(bridge: DataFrame, staged: DataFrame) -> DataFrame:
    """Bridge rows whose non-NULL breed id has no staged breed."""
    return check_relationship(bridge, "breed_id", staged, "breed_id").select(
        "breed_id", "trait_key", "trait", "run_date"
    )


def landing_staging_reconcile(latest_records: DataFrame, staged: DataFrame) -> DataFrame:
    """Ids of the newest landed snapshot against the staged ids, NOT IN style."""
    landed = latest_records.select(strict_int("id", "id").alias("breed_id"))
    curated = staged.select("breed_id")
    return check_reconcile(landed, curated, "breed_id")


def staging_checks(staged: DataFrame, bridge: DataFrame, reconcile: DataFrame) -> DataFrame:
    """The ten staging assertions as ``(check, n_violations, passed)``."""
    staged_rows = row_check_counts(
        staged,
        {
            "not_null:breed_id": F.col("breed_id").isNull(),
            "not_null:breed_name": F.col("breed_name").isNull(),
            "not_null:source_file": F.col("source_file").isNull(),
            "accepted_values:weight_class": _unaccepted("weight_class"),
            "ranges_valid": inverted_condition(RANGE_PAIRS),
        },
    )
    bridge_rows = row_check_counts(
        bridge,
        {
            "bridge_not_null:breed_id": F.col("breed_id").isNull(),
            "bridge_not_null:trait_key": F.col("trait_key").isNull(),
        },
    )
    return check_report(
        [
            staged_rows,
            violation_count("unique:breed_id", check_unique(staged, ["breed_id"])),
            bridge_rows,
            violation_count("bridge_relationship:breed_id", check_relationship(bridge, "breed_id", staged, "breed_id")),
            violation_count("matches_landing_latest", reconcile),
        ]
    )


def mart_checks(distribution: DataFrame, scatter: DataFrame, correlation: DataFrame, longest: DataFrame) -> DataFrame:
    """The sixteen mart assertions as ``(check, n_violations, passed)``."""

    def not_null(mart: str, df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        return row_check_counts(df, {f"{mart}:not_null:{c}": F.col(c).isNull() for c in cols})

    wd = "weight_distribution"
    sc = "height_lifespan_scatter"
    return check_report(
        [
            row_check_counts(
                distribution,
                {
                    f"{wd}:not_null:weight_class": F.col("weight_class").isNull(),
                    f"{wd}:not_null:weight_rank": F.col("weight_rank").isNull(),
                    f"{wd}:not_null:breed_count": F.col("breed_count").isNull(),
                    f"{wd}:accepted_values:weight_class": _unaccepted("weight_class"),
                },
            ),
            violation_count(f"{wd}:unique:weight_class", check_unique(distribution, ["weight_class"])),
            violation_count(f"{wd}:unique:weight_rank", check_unique(distribution, ["weight_rank"])),
            not_null(sc, scatter, ("breed_id", "breed_name", "height_avg_cm", "life_span_avg_years")),
            violation_count(f"{sc}:unique:breed_id", check_unique(scatter, ["breed_id"])),
            not_null("height_lifespan_correlation", correlation, ("n_breeds", "pearson_r")),
            not_null("longest_lived_breeds", longest, ("breed_name", "life_span_avg_years", "life_span_rank")),
        ]
    )


def mart_checks_history(history: DataFrame) -> DataFrame:
    """The sixteen mart assertions for every snapshot day, as if each day's
    cleaned rows had been staged and its marts built.

    Computed with aggregates grouped by ``run_date`` (one pass for the
    row-level counts, one for duplicate ids, one for the correlation), not
    by building marts day by day. Returns ``(run_date, check, n_violations,
    passed)``.
    """
    wd, sc, hc, ll = "weight_distribution", "height_lifespan_scatter", "height_lifespan_correlation", "longest_lived_breeds"
    in_scatter = F.col("height_avg_cm").isNotNull() & F.col("life_span_avg_years").isNotNull()
    with_life = F.col("life_span_avg_years").isNotNull()
    classified = F.col("weight_class").isNotNull()
    rank_missing = classified & band_ordinal("weight_class").isNull()
    rows = history.groupBy("run_date").agg(
        F.count_if(F.lit(False)).alias(f"{wd}:not_null:weight_class"),
        F.count_if(rank_missing).alias(f"{wd}:not_null:weight_rank"),
        F.count_if(F.lit(False)).alias(f"{wd}:not_null:breed_count"),
        F.count_distinct(F.when(classified & _unaccepted("weight_class"), F.col("weight_class"))).alias(
            f"{wd}:accepted_values:weight_class"
        ),
        F.count_if(F.lit(False)).alias(f"{wd}:unique:weight_class"),
        F.count_if(F.lit(False)).alias(f"{wd}:unique:weight_rank"),
        F.count_if(in_scatter & F.col("breed_id").isNull()).alias(f"{sc}:not_null:breed_id"),
        F.count_if(in_scatter & F.col("breed_name").isNull()).alias(f"{sc}:not_null:breed_name"),
        F.count_if(F.lit(False)).alias(f"{sc}:not_null:height_avg_cm"),
        F.count_if(F.lit(False)).alias(f"{sc}:not_null:life_span_avg_years"),
        F.count_if(F.lit(False)).alias(f"{hc}:not_null:n_breeds"),
        F.count_if(with_life & F.col("breed_name").isNull()).alias(f"{ll}:not_null:breed_name"),
        F.count_if(F.lit(False)).alias(f"{ll}:not_null:life_span_avg_years"),
        F.count_if(F.lit(False)).alias(f"{ll}:not_null:life_span_rank"),
    )
    dup_ids = (
        history.where(in_scatter & F.col("breed_id").isNotNull())
        .groupBy("run_date", "breed_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_date")
        .agg(F.count_if(F.col("_n") > 1).alias(f"{sc}:unique:breed_id"))
    )
    x = F.when(in_scatter, F.col("height_avg_cm"))
    y = F.when(in_scatter, F.col("life_span_avg_years"))
    corr = history.groupBy("run_date").agg(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("_r")
    ).select("run_date", F.when(F.col("_r").isNull(), 1).otherwise(0).alias(f"{hc}:not_null:pearson_r"))
    names = [c for c in rows.columns if c != "run_date"] + [f"{sc}:unique:breed_id", f"{hc}:not_null:pearson_r"]
    joined = rows.join(dup_ids, "run_date", "left").join(corr, "run_date", "left")
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(n).alias("check"), F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("long").alias("n_violations"))
                for n in names
            ]
        )
    )
    return joined.select("run_date", stacked).select(
        "run_date", "check", "n_violations", (F.col("n_violations") == 0).alias("passed")
    )
