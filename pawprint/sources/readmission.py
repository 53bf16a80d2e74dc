"""Readmitting snapshots that the fixed floor refused although they are complete.

A small feed may never reach the floor of elements. Such a snapshot is judged
by a stored day of the same feed instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .payloads import MIN_RECORDS, STORED_COLUMNS, snapshot_table
from .store import materialize

DAY = ("feed", "run_date")


def complete_after_all(verdict_rows: DataFrame, stored: DataFrame, min_percent: float) -> DataFrame:
    """The payload to readmit per feed and day, with the stored day it was compared with.

    Candidates were refused for too few elements only, on days without a
    stored snapshot. Each is compared with the feed's last stored day before
    it, else the first one after it, and needs ``min_percent`` of its elements.
    """
    days = stored.select(*DAY, F.struct("run_date", "n_records").alias("full"))
    short = verdict_rows.where("reject_reason = 'too_few'").join(days, list(DAY), "left_anti")
    # One row per feed and day, stored or short, so the windows stay small.
    timeline = days.unionByName(short.select(*DAY).distinct(), allowMissingColumns=True)
    by_day = Window.partitionBy("feed").orderBy("run_date")
    before = F.last("full", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("full", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing))
    compared = timeline.select(*DAY, "full", F.coalesce(before, after).alias("compared")).where("full IS NULL").drop("full")
    enough = short.join(compared, list(DAY)).where(100 * F.col("n_records") >= min_percent * F.col("compared.n_records"))
    payload = F.struct("payload_id", "fetched_at", "n_records", "compared")
    best = enough.groupBy(*DAY).agg(F.max_by(payload, F.struct("fetched_at", "payload_id")).alias("p"))
    return best.select(
        *DAY,
        *[F.col(f"p.{c}").alias(c) for c in ("payload_id", "fetched_at", "n_records")],
        F.col("p.compared.run_date").alias("compared_run_date"),
        F.col("p.compared.n_records").alias("compared_n_records"),
    )


def readmit_short_snapshots(
    spark: SparkSession, payloads: DataFrame, verdict_rows: DataFrame, store_path: str, work_dir: str, min_percent: float = 95
) -> DataFrame:
    """Add complete snapshots below the floor to the store; returns them with their bodies.

    Readmitted snapshots never serve for comparison, so a rerun decides alike.
    Days already stored keep their rows, and all changes appear at once.
    """
    store = snapshot_table(store_path)
    full = store.read(spark).where(F.col("n_records") >= MIN_RECORDS).drop("content")
    chosen = materialize(complete_after_all(verdict_rows, full, min_percent), f"{work_dir}/readmitted_ids")
    bodies = payloads.select("payload_id", "content").join(broadcast_if_small(chosen), "payload_id")
    readmitted = materialize(bodies.select(*chosen.columns, "content"), f"{work_dir}/readmitted")
    dates = {r.run_date: "" for r in chosen.select("run_date").distinct().collect()}
    others = store.read(spark, dates).join(broadcast_if_small(chosen.select(*DAY)), list(DAY), "left_anti")
    store.replace(spark, others.select(*STORED_COLUMNS).unionByName(readmitted.select(*STORED_COLUMNS)), dates)
    return readmitted
