"""Approximate summaries: distinct ids per day, weight quartiles, frequent traits.

All three are mergeable sketches computed JVM-side with partial
aggregation (HyperLogLog++, Greenwald-Khanna quantile summaries and a
frequent-items sketch), so each task ships one small summary per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import blank_to_null, unicode_trim
from .bridge import MAX_TRAIT_CHARS

# Relative standard deviation of the distinct-count sketch; 1% keeps the
# estimate well inside a 5% error at any size.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Frequent-items sketch: traits tracked, and traits returned before the
# share filter (at most 1 / min_share traits can reach the share).
TRAITS_TRACKED = 20_000


def approx_distinct_ids_per_day(landing: DataFrame) -> DataFrame:
    """Per snapshot day: exact row count and an estimate of distinct trimmed ids."""
    return landing.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct(blank_to_null("id"), DISTINCT_RSD).cast("long").alias("approx_ids"),
    )


def approx_weight_quantiles(staged: DataFrame) -> DataFrame:
    """Per weight class: row count and approximate quartiles of the weight midpoint."""
    rows = staged.where(F.col("weight_class").isNotNull() & F.col("weight_avg_kg").isNotNull())
    q = F.percentile_approx("weight_avg_kg", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rows.groupBy("weight_class").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        "weight_class",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def trait_key_items(history: DataFrame) -> DataFrame:
    """One item per staged row and distinct normalised trait of that row."""
    keys = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("temperament"), ",", -1), lambda t: F.lower(unicode_trim(t))),
            lambda k: F.length(k).between(1, MAX_TRAIT_CHARS),
        )
    )
    return history.where(F.col("temperament").isNotNull()).select(F.explode(keys).alias("trait_key"))


def approx_trait_counts(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Traits holding at least ``min_share`` of all items, with approximate counts.

    One aggregate pass returns the exact item total and a frequent-items
    sketch; the sketch's count error is a small fraction of the total, and
    the share threshold is applied halfway into the allowed error band.
    """
    items = trait_key_items(history)
    k = int(2 / min_share)
    summary = items.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.expr(f"approx_top_k(trait_key, {k}, {TRAITS_TRACKED})").alias("top"),
    )
    cut = 0.95 * min_share
    return (
        summary.select("n_items", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(cut) * F.col("n_items"))
        .select(F.col("t.item").alias("trait_key"), F.col("t.count").cast("long").alias("approx_count"))
    )
