"""Findings about the source catalogue: what its records contradict, lose or list twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import band_classify
from ..functions.text import blank_to_null
from ..operators.components import connected_components

KG_PER_LB = 0.45359237
# Half a kilogram and half a pound: what rounding both units to whole numbers can explain.
ROUNDING_KG = 0.5 + KG_PER_LB / 2


def dropped_field_losses(landed: DataFrame) -> DataFrame:
    """Per snapshot day and dropped field: the rows whose value is found nowhere else.

    Staging drops five fields that repeat another one, always say the same or
    are always empty. All are counted in one pass over the landed rows.
    """
    nothing_new = {
        "country_codes": blank_to_null("country_code"),
        "image.id": blank_to_null("reference_image_id"),
        "species_id": F.lit("2"),
        "bred_for": F.lit(None),
        "perfect_for": F.lit(None),
    }
    lost = {
        field: F.count_if(blank_to_null(field).isNotNull() & ~blank_to_null(field).eqNullSafe(known))
        for field, known in nothing_new.items()
    }
    counts = F.array(*[F.struct(F.lit(field).alias("field"), n.alias("n_lost")) for field, n in lost.items()])
    days = landed.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"), counts.alias("counts"))
    return days.select("run_date", "n_rows", F.inline("counts")).select(
        "run_date", "field", "n_rows", "n_lost", (F.col("n_lost") == 0).alias("passed")
    )


def weight_unit_conflicts(staged: DataFrame) -> DataFrame:
    """Breeds whose pounds give another weight class than their kilograms, or the only one.

    Differences that rounding to whole pounds and kilograms explains are left out.
    """
    from_lb = F.col("weight_avg_kg_from_lb")
    differs = (F.col("class_from_lb") != F.col("weight_class")) & (F.abs(F.col("weight_avg_kg") - from_lb) > ROUNDING_KG)
    return (
        staged.select(
            "breed_id",
            "breed_name",
            "weight_avg_kg",
            "weight_class",
            ((F.col("weight_imperial_min") + F.col("weight_imperial_max")) / 2).alias("weight_avg_lb"),
        )
        .where("weight_avg_lb IS NOT NULL")
        .withColumn("weight_avg_kg_from_lb", F.col("weight_avg_lb") * KG_PER_LB)
        .withColumn("class_from_lb", band_classify("weight_avg_kg_from_lb"))
        .where(F.col("weight_class").isNull() | differs)
    )


def same_breed_groups(staged: DataFrame) -> DataFrame:
    """Ids that share a name or an alternative name, directly or over other ids.

    Case doesn't count. Each id is linked to the smallest id with the same
    name only, so a name that many ids share adds one link per id.
    """
    rows = staged.where("breed_id IS NOT NULL").select("breed_id", "breed_name", "alt_breed_name")
    names = rows.select("breed_id", F.explode(F.array(F.lower("breed_name"), F.lower("alt_breed_name"))).alias("name"))
    names = names.where("name IS NOT NULL").distinct()
    smallest = names.groupBy("name").agg(F.min("breed_id").alias("b"))
    groups = connected_components(names.join(smallest, "name").select(F.col("breed_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    shown = rows.groupBy("breed_id").agg(F.min("breed_name").alias("breed_name"))
    return (
        groups.join(sizes, "component")
        .join(shown, F.col("node") == F.col("breed_id"))
        .select("breed_id", "breed_name", F.col("component").alias("group_id"), "group_size")
    )
