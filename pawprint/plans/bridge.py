"""Trait bridge: one row per breed and normalised temperament trait."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import band_ordinal
from ..functions.text import display_label
from ..operators.ranking import competition_rank
from ..operators.tokens import explode_tokens, normalize_tokens

MAX_TRAIT_CHARS = 30


def trait_items(staged: DataFrame) -> DataFrame:
    """Trimmed comma-separated temperament items of each staged row."""
    return explode_tokens(staged, ["breed_id", "run_date"], "temperament", ",", "item")


def trait_bridge(staged: DataFrame) -> DataFrame:
    """Distinct ``(breed_id, trait_key, trait, run_date)``; case variants collapse.

    Items are trimmed of Unicode spaces only, empty items are dropped, and a
    lower-cased key longer than 30 characters is treated as prose and dropped.
    """
    keyed = normalize_tokens(trait_items(staged), "item", "trait_key", MAX_TRAIT_CHARS)
    return (
        keyed.select("breed_id", "trait_key", "run_date")
        .distinct()
        .select("breed_id", "trait_key", display_label("trait_key").alias("trait"), "run_date")
    )


def rejected_trait_tokens(staged: DataFrame) -> DataFrame:
    """Items the bridge discards: empty ones and prose longer than 30 characters."""
    items = trait_items(staged)
    reason = (
        F.when(F.col("item") == "", F.lit("empty"))
        .when(F.length(F.lower("item")) > MAX_TRAIT_CHARS, F.lit("too_long"))
    )
    return items.select("breed_id", "item", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()


def trait_frequency(bridge: DataFrame) -> DataFrame:
    """Distinct breeds per trait, competition-ranked by that count."""
    # count_distinct is planned as a de-duplication on (trait, breed) and a
    # count per trait, both partially aggregated before their shuffles.
    counted = bridge.groupBy("trait_key", "trait").agg(
        F.count_distinct("breed_id").cast("long").alias("n_breeds")
    )
    return competition_rank(counted, "n_breeds", "trait_rank", descending=True).select(
        "trait_key", "trait", "n_breeds", "trait_rank"
    )


def origin_bridge(staged: DataFrame) -> DataFrame:
    """Distinct ``(breed_id, place_key, place, run_date)`` from the comma-separated origin.

    Places are trimmed of Unicode spaces; empty items are dropped; the key
    is the lower-cased place, and the shown place is its first spelling in
    code-point order, so case variants of one place collapse to one row.
    """
    items = explode_tokens(staged, ["breed_id", "run_date"], "origin", ",", "place").where(F.col("place") != "")
    return items.groupBy("breed_id", F.lower("place").alias("place_key"), "run_date").agg(
        F.min("place").alias("place")
    ).select("breed_id", "place_key", "place", "run_date")


def trait_trend(bridge_history: DataFrame) -> DataFrame:
    """Per snapshot day and trait: breeds carrying it and their share of the day's breeds with traits.

    The bridge names each breed once per day and trait, so its rows are counted
    where they lie.
    """
    per_trait = bridge_history.groupBy("run_date", "trait_key").agg(F.count("breed_id").alias("n_breeds"))
    per_day = bridge_history.groupBy("run_date").agg(F.count_distinct("breed_id").alias("_day_breeds"))
    return per_trait.join(per_day, "run_date").select(
        "run_date",
        "trait_key",
        "n_breeds",
        F.try_divide(F.col("n_breeds").cast("double"), F.col("_day_breeds").cast("double")).alias("share_of_day"),
    )


def traits_by_weight_class(staged: DataFrame, bridge: DataFrame) -> DataFrame:
    """How common each trait is in each weight class, against its share among all breeds.

    Breeds without traits or without a class don't count; a breed with
    several classes counts in each. ``lift`` is above 1 where the trait is
    more common than overall. Every trait has a row for every class, also
    where no breed of the class carries it.
    """
    with_traits = bridge.select("breed_id").distinct()
    members = staged.where("breed_id IS NOT NULL AND weight_class IS NOT NULL").select("breed_id", "weight_class").distinct()
    members = members.join(with_traits, "breed_id", "left_semi")
    # At most one entry per weight class.
    classes = members.groupBy("weight_class").agg(F.count(F.lit(1)).alias("n_class"))
    classes = classes.agg(F.collect_list(F.struct("weight_class", "n_class")).alias("classes"), F.sum("n_class").alias("n_all"))
    traits = bridge.select("breed_id", "trait_key", "trait").distinct()
    carried = traits.join(members, "breed_id").groupBy("trait_key", "trait", "weight_class").agg(F.count(F.lit(1)).alias("n"))
    per_trait = carried.groupBy("trait_key", "trait").agg(
        F.map_from_entries(F.collect_list(F.struct("weight_class", "n"))).alias("carriers"), F.sum("n").alias("n_carriers")
    )
    grid = per_trait.select("*", classes.select("classes").scalar().alias("classes"), classes.select("n_all").scalar().alias("n_all"))
    rows = grid.select("*", F.inline("classes")).withColumn(
        "n_with_trait", F.coalesce(F.try_element_at("carriers", "weight_class"), F.lit(0)).cast("long")
    )
    shares = rows.withColumn("share", F.col("n_with_trait") / F.col("n_class")).withColumn(
        "overall_share", F.col("n_carriers") / F.col("n_all")
    )
    return shares.select(
        "trait_key",
        "trait",
        "weight_class",
        band_ordinal("weight_class").alias("weight_rank"),
        "n_class",
        "n_with_trait",
        "share",
        "overall_share",
        (F.col("share") / F.col("overall_share")).alias("lift"),
    )
