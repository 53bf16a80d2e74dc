"""One catalogue from the newest stored snapshot of every feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..sources.landing import explode_payloads
from .staging import stage_records


def newest_per_feed(stored: DataFrame) -> DataFrame:
    """The stored snapshot with the greatest ``run_date`` of each feed; bodies aren't shuffled."""
    newest = stored.groupBy("feed").agg(F.max("run_date").alias("run_date"))
    return stored.join(broadcast_if_small(newest), ["feed", "run_date"], "left_semi")


def stage_newest_of_feeds(stored: DataFrame) -> DataFrame:
    """Staged rows of every feed's newest snapshot, with their ``feed`` and ``cast_ok``."""
    landed = explode_payloads(newest_per_feed(stored), keep=("feed", "run_date"))
    return stage_records(landed, strict=False, keep=("feed",))


def one_feed_per_breed(staged: DataFrame) -> DataFrame:
    """Keep each ``breed_id`` from one feed: that with the newest snapshot, then the first by name.

    Repeated rows within a feed stay, and so do all rows without an id.
    """
    # One row per id and feed is ranked, however many rows repeat them.
    holders = staged.where("breed_id IS NOT NULL").select("breed_id", "feed", "run_date").distinct()
    order = Window.partitionBy("breed_id").orderBy(F.desc("run_date"), "feed")
    chosen = holders.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("breed_id", "feed")
    return staged.join(chosen, ["breed_id", "feed"], "left_semi").select(staged.columns).union(staged.where("breed_id IS NULL"))
