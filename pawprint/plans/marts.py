"""Marts: one table per question, built from the staged breeds.

Which breeds live longest, how breeds spread over weight classes, and
whether height relates to life span; plus the dashboard's derived figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import band_ordinal
from ..functions.numbers import round_half_away
from ..operators.intervals import disjoint_segments, segment_number
from ..operators.ranking import competition_rank, top_with_ties
from ..operators.stats import complete_cases, group_profile, linear_fit, pearson, share_of_total, two_variable_fit

WEIGHT_DISTRIBUTION_COLUMNS = (
    "weight_class",
    "weight_rank",
    "breed_count",
    "pct_of_breeds",
    "avg_weight_kg",
    "min_weight_kg",
    "max_weight_kg",
    "breeds_with_life_span",
    "avg_life_span_years",
    "min_life_span_years",
    "max_life_span_years",
)


def weight_distribution(staged: DataFrame) -> DataFrame:
    """Per weight class: count, share, weight and life-span summaries, in band order.

    Unclassified rows are left out of both the counts and the share's
    denominator. The share is a window over the (at most five) aggregated
    rows, never over input rows.
    """
    grouped = group_profile(
        staged.where(F.col("weight_class").isNotNull()),
        ["weight_class"],
        {
            "_avg_w": F.avg("weight_avg_kg"),
            "_min_w": F.min("weight_min_kg"),
            "_max_w": F.max("weight_max_kg"),
            "breeds_with_life_span": F.count("life_span_avg_years"),
            "_avg_l": F.avg("life_span_avg_years"),
            "min_life_span_years": F.min("life_span_min_years").cast("int"),
            "max_life_span_years": F.max("life_span_max_years").cast("int"),
        },
    )
    shared = share_of_total(grouped, "breed_count", "pct_of_breeds", 1)
    return shared.select(
        "weight_class",
        band_ordinal("weight_class").alias("weight_rank"),
        F.col("breed_count").cast("long"),
        "pct_of_breeds",
        round_half_away("_avg_w", 1).alias("avg_weight_kg"),
        round_half_away("_min_w", 1).alias("min_weight_kg"),
        round_half_away("_max_w", 1).alias("max_weight_kg"),
        F.col("breeds_with_life_span").cast("long"),
        round_half_away("_avg_l", 2).alias("avg_life_span_years"),
        "min_life_span_years",
        "max_life_span_years",
    ).orderBy(F.col("weight_rank").asc_nulls_last())


def height_lifespan_scatter(staged: DataFrame) -> DataFrame:
    """One point per staged row that has both an average height and a life span."""
    return (
        complete_cases(staged, ["height_avg_cm", "life_span_avg_years"])
        .select("breed_id", "breed_name", "height_avg_cm", "life_span_avg_years")
        .orderBy(F.col("height_avg_cm").asc(), F.col("breed_name").asc_nulls_last())
    )


def height_lifespan_correlation(scatter: DataFrame) -> DataFrame:
    """One row: the scatter's point count and Pearson r, rounded to 3 places."""
    return pearson(scatter, "height_avg_cm", "life_span_avg_years", 3, "n_breeds", "pearson_r")


def longest_lived_breeds(staged: DataFrame) -> DataFrame:
    """Every staged row with a life span, competition-ranked by its midpoint."""
    with_life = staged.where(F.col("life_span_avg_years").isNotNull()).select(
        "breed_name",
        "breed_group",
        "weight_class",
        "life_span_avg_years",
        "life_span_min_years",
        "life_span_max_years",
        "weight_avg_kg",
        "run_date",
    )
    ranked = competition_rank(with_life, "life_span_avg_years", "life_span_rank", descending=True)
    return ranked.select(
        "breed_name",
        "breed_group",
        "weight_class",
        "life_span_avg_years",
        "life_span_min_years",
        "life_span_max_years",
        "weight_avg_kg",
        "life_span_rank",
        "run_date",
    ).orderBy(F.col("life_span_avg_years").desc(), F.col("breed_name").asc_nulls_last())


def longest_lived_top(longest: DataFrame) -> DataFrame:
    """The joint longest-lived breeds: every row of rank one."""
    return top_with_ties(longest, "life_span_rank", 1).select("breed_name", "breed_group", "life_span_avg_years")


def dashboard_headline(distribution: DataFrame, longest: DataFrame) -> DataFrame:
    """One row: classified breeds in total and the snapshot date of the marts."""
    total = distribution.agg(F.coalesce(F.sum("breed_count"), F.lit(0)).cast("long")).scalar()
    latest = longest.agg(F.max("run_date")).scalar()
    return distribution.sparkSession.range(1).select(total.alias("total_breeds"), latest.alias("latest_run_date"))


def height_lifespan_fit_line(scatter: DataFrame) -> DataFrame:
    """The least-squares line of life span on height, with end points at the x range."""
    return linear_fit(scatter, "height_avg_cm", "life_span_avg_years")


def lifespan_size_regression(staged: DataFrame) -> DataFrame:
    """Life span fitted on average height and average weight together."""
    fit = two_variable_fit(staged, "life_span_avg_years", "height_avg_cm", "weight_avg_kg")
    return fit.select(
        "n_rows",
        "intercept",
        F.col("b1").alias("b_height"),
        F.col("b2").alias("b_weight"),
        "r2",
    )


def group_weight_profile(staged: DataFrame) -> DataFrame:
    """Per breed group (NULL is a group): counts, mean weight and mean life span."""
    return group_profile(
        staged,
        ["breed_group"],
        {
            "breeds_with_weight": F.count("weight_avg_kg").cast("long"),
            "avg_weight_kg": round_half_away(F.avg("weight_avg_kg"), 1),
            "breeds_with_life_span": F.count("life_span_avg_years").cast("long"),
            "avg_life_span_years": round_half_away(F.avg("life_span_avg_years"), 2),
        },
    )


def lifespan_rank_within_group(staged: DataFrame) -> DataFrame:
    """Competition rank by life span within each breed group (NULL is a group)."""
    rows = staged.where(F.col("life_span_avg_years").isNotNull()).select(
        "breed_id", "breed_name", "breed_group", "life_span_avg_years"
    )
    return competition_rank(
        rows, "life_span_avg_years", "group_rank", descending=True, partition_by=["breed_group"]
    ).select("breed_id", "breed_name", "breed_group", "life_span_avg_years", "group_rank")


def weight_class_from_bands(staged: DataFrame, bands: DataFrame) -> DataFrame:
    """Classify each staged row's weight midpoint by the cut points of a band table.

    A band matches ``v`` when ``min_kg <= v`` (or no lower bound) and
    ``v < max_kg`` (or no upper bound); the band with the smallest rank wins
    when several match. The band table is a setting and is read into memory.
    Its bands, however many and however they overlap, are first turned into
    disjoint segments; each row then finds its segment by binary search next
    to its other columns, with no join and no shuffle.
    """
    listed = [(b.min_kg, b.max_kg, b.weight_rank, b.weight_class) for b in bands.collect() if b.weight_rank is not None]
    cuts, segments = disjoint_segments(listed)
    at = segment_number(F.col("weight_avg_kg"), cuts) + 1
    labels = F.array(*[F.lit(s and s[3]).cast("string") for s in segments])
    ranks = F.array(*[F.lit(s and s[2]).cast("int") for s in segments])
    # An array without NULLs gives no NULL for a missing place, so missing weights are told apart first.
    held = lambda values: F.when(F.col("weight_avg_kg").isNotNull(), F.element_at(values, at))
    return staged.select("breed_id", "weight_avg_kg", held(labels).alias("weight_class"), held(ranks).alias("weight_rank"))
