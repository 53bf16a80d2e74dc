"""Publishing a day although some of its records are bad, with those set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import inverted_condition
from ..operators.snapshots import snapshot_as_of
from ..sources.store import commit_layer, materialize, new_layer_version
from . import bridge as bridge_plans
from . import checks as check_plans
from .publish import all_passed, build_marts, mart_report
from .staging import STAGED_COLUMNS, stage_records

LAYER = "catalogue"


def with_reasons(staged: DataFrame, row: str) -> DataFrame:
    """``staged`` with the ``reason`` to set a row aside, NULL for rows to publish.

    ``row`` names a unique column. Of equal rows the one with the least
    ``source_file`` stays; of different rows with one id none does.
    """
    fault = (
        F.when(~F.col("cast_ok"), "no_cast")
        .when(F.col("breed_id").isNull(), "no_id")
        .when(F.col("breed_name").isNull(), "no_name")
        .when(inverted_condition(check_plans.RANGE_PAIRS), "inverted")
    )
    judged = staged.withColumn("_fault", fault)
    content = F.sha2(F.to_json(F.struct(*[c for c in STAGED_COLUMNS if c != "source_file"])), 256)
    firsts = judged.where("_fault IS NULL").groupBy("breed_id", content.alias("_content")).agg(
        F.min(F.struct("source_file", row)).getField(row).alias(row)
    )
    holders = firsts.groupBy("breed_id").agg(F.count(F.lit(1)).alias("_holders"))
    kept = firsts.join(holders, "breed_id").select(row, "_holders")
    reason = (
        F.when(F.col("_fault").isNotNull(), F.col("_fault"))
        .when(F.col("_holders").isNull(), "repeated")
        .when(F.col("_holders") > 1, "conflicting_id")
    )
    return judged.join(kept, row, "left").withColumn("reason", reason).drop("_fault", "_holders")


def publish_with_quarantine(
    spark: SparkSession, landed: DataFrame, as_of: str, root: str, target: str, work_dir: str
) -> DataFrame:
    """Publish the newest day up to ``as_of`` without its bad records; returns those, with reasons.

    Staging, the trait bridge and the four marts form the layer ``catalogue``
    of the target. They are published together, and only if all checks pass;
    otherwise the earlier ones stay. The records set aside are kept in
    ``work_dir`` with all their landed columns.
    """
    # Written once, so that row numbers stay the same for every reader.
    numbered = snapshot_as_of(landed, as_of).withColumn("row_number", F.monotonically_increasing_id())
    day = materialize(numbered, f"{work_dir}/landed")
    staged = materialize(with_reasons(stage_records(day, strict=False, keep=("row_number",)), "row_number"), f"{work_dir}/staged")
    reasons = staged.where("reason IS NOT NULL").select("row_number", "reason")
    set_aside = materialize(day.join(reasons, "row_number").drop("row_number"), f"{work_dir}/set_aside")

    version, folder = new_layer_version(root, target, LAYER)
    published = materialize(staged.where("reason IS NULL").select(*STAGED_COLUMNS), f"{folder}/stage_latest_breeds")
    bridge = materialize(bridge_plans.trait_bridge(published), f"{folder}/trait_bridge")
    # Written first: the strict cast of ids must not see those set aside.
    kept = materialize(day.join(reasons, "row_number", "left_anti").select("id"), f"{work_dir}/kept_ids")
    reconcile = check_plans.landing_staging_reconcile(kept, published)
    if all_passed(check_plans.staging_checks(published, bridge, reconcile)):
        marts = build_marts(published, folder)
        if all_passed(mart_report(marts)):
            tables = {"stage_latest_breeds": published, "trait_bridge": bridge} | marts
            commit_layer(spark, tables, root, target, LAYER, version)
    return set_aside
