"""Mix sources of documents to target weights.

Every document gets a random key from a hash, and each source is taken in key
order: whole passes over the source first, then documents until its budget is
used up. Prefix sums of sizes are computed range by range, so no source is
ever sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawprint.llm.numbering import running_total

WORD = r"[^\x20\x09-\x0D]+"
SEED = 7


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to (source, source_size) rows, one row per source.

    Sources in order of their code points, null last, weigh ``weights``,
    repeating. They divide ``share`` times the total size by weight. No target
    exceeds ``most_repeats`` times its source's size; what is cut off goes to
    the other sources by weight until none is above.
    """
    if share > most_repeats:
        raise ValueError("sources can't supply this share within the allowed repeats")
    # One row per source: small enough for windows over all sources.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * float(most_repeats))
    # The level is the size per weight at which the capped sources leave exactly the rest.
    by_room = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    room = F.col("_cap") / F.col("_weight")
    levels = capped.withColumn("_level", rest / F.sum("_weight").over(later)).withColumn("_room", room)
    fits = F.when(F.col("_level") <= F.col("_room") * (1 + 1e-12), F.struct("_room", "_level"))
    level = F.min(fits).over(everything)["_level"]
    return levels.withColumn("target", F.least("_cap", F.col("_weight") * F.coalesce(level, F.lit(0.0)))).select(
        "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame,
    key: str,
    source: str,
    size: str,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
) -> DataFrame:
    """(key, size, source, source_size, target, repeats) of every row of ``docs``.

    ``repeats`` is how often the mix takes the document, whole each time. A
    source's last document is taken if that brings its sum nearer the target.
    A null source is a source of its own; a null size counts as 0, and
    documents of size 0 are taken as often as the source is passed in full.
    """
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.col(source).alias("source")
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats).withColumnRenamed("source", "_source")
    hashed = rows.withColumn("_hash", F.xxhash64(F.lit(SEED), "key", "size"))
    placed = running_total(hashed, "source", "_hash", ["key", "size"], "size", "_before")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    extra = F.when((F.col("size") > 0) & (rest - F.col("_before") >= F.col("size") / 2), 1).otherwise(0)
    return (
        placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_passes", passes.cast("long"))
        .select(F.col("key").alias(key), "size", F.col("source").alias(source), "source_size", "target", (F.col("_passes") + extra).alias("repeats"))
    )
