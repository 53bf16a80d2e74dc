"""Guarded publishing: tables replace their previous versions only when their
checks pass, a layer at a time.

All tables of a layer are built into the folder of a new version, checked
there and then committed together. A failing table is never visible to
readers, a failed check or a stopped run leaves every earlier table as it was,
and each table is written once, in its stated order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import land_snapshot_files, landing_from_files
from ..operators.snapshots import latest_snapshot
from ..sources import payloads as payload_plans
from ..sources.store import commit_layer, layer_scan, materialize, new_layer_version, publish_layer
from . import bridge as bridge_plans
from . import checks as check_plans
from . import marts as mart_plans
from . import staging as staging_plans

STAGING_TABLES = ("stage_latest_breeds", "trait_bridge")
MART_TABLES = ("weight_distribution", "height_lifespan_scatter", "height_lifespan_correlation", "longest_lived_breeds")


def all_passed(report: DataFrame) -> bool:
    """Whether every row of a check report passed (one tiny aggregate)."""
    return report.agg(F.coalesce(F.bool_and("passed"), F.lit(True))).first()[0]


def build_staging(landed: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """Staged breeds of the newest landed day and the trait bridge, each written once to ``work_dir``."""
    staged = materialize(staging_plans.stage_latest_landed(landed), f"{work_dir}/stage_latest_breeds")
    bridge = materialize(bridge_plans.trait_bridge(staged), f"{work_dir}/trait_bridge")
    return {"stage_latest_breeds": staged, "trait_bridge": bridge}


def publish_staging_if_clean(
    spark: SparkSession, landed: DataFrame, root: str, target: str, work_dir: str
) -> DataFrame:
    """Check fresh staging; publish it only when all ten assertions pass.

    ``landed`` is a landing table with ``run_date``; when it is partitioned
    by that column only the newest day is read. Returns the check report
    (materialised, so it reflects exactly the tables that were judged).
    """
    version, folder = new_layer_version(root, target, "staging")
    tables = build_staging(landed, folder)
    reconcile = check_plans.landing_staging_reconcile(
        latest_snapshot(landed, "run_date"), tables["stage_latest_breeds"]
    )
    report = materialize(
        check_plans.staging_checks(tables["stage_latest_breeds"], tables["trait_bridge"], reconcile),
        f"{work_dir}/staging_checks",
    )
    if all_passed(report):
        commit_layer(spark, tables, root, target, "staging", version)
    return report


def build_marts(staged: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    """The four marts from a staged table, each written once to ``work_dir``."""
    distribution = materialize(mart_plans.weight_distribution(staged), f"{work_dir}/weight_distribution")
    scatter = materialize(mart_plans.height_lifespan_scatter(staged), f"{work_dir}/height_lifespan_scatter")
    correlation = materialize(mart_plans.height_lifespan_correlation(scatter), f"{work_dir}/height_lifespan_correlation")
    longest = materialize(mart_plans.longest_lived_breeds(staged), f"{work_dir}/longest_lived_breeds")
    return {
        "weight_distribution": distribution,
        "height_lifespan_scatter": scatter,
        "height_lifespan_correlation": correlation,
        "longest_lived_breeds": longest,
    }


def mart_report(marts: dict[str, DataFrame]) -> DataFrame:
    return check_plans.mart_checks(
        marts["weight_distribution"],
        marts["height_lifespan_scatter"],
        marts["height_lifespan_correlation"],
        marts["longest_lived_breeds"],
    )


def publish_marts_if_clean(spark: SparkSession, root: str, target: str, work_dir: str) -> DataFrame:
    """Build the marts from published staging; publish all four only when all checks pass."""
    staged = layer_scan(spark, root, target, "staging", "stage_latest_breeds")
    version, folder = new_layer_version(root, target, "marts")
    marts = build_marts(staged, folder)
    report = materialize(mart_report(marts), f"{work_dir}/mart_checks")
    if all_passed(report):
        commit_layer(spark, marts, root, target, "marts", version)
    return report


def table_counts(tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """``(layer, table_name, n_rows)`` for named tables, one small aggregate each."""
    out = None
    for name, (layer, df) in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows"
        )
        out = row if out is None else out.unionByName(row)
    return out


def publish_landing(spark: SparkSession, landed: DataFrame, root: str, target: str) -> DataFrame:
    """Replace the target's landing table and return it; its days are partitions, so staging reads only the newest."""
    days = {"landing_from_files": ["run_date"]}
    publish_layer(spark, {"landing_from_files": landed}, root, target, "landing", partition_by=days)
    return layer_scan(spark, root, target, "landing", "landing_from_files")


def build_from_raw_files(spark: SparkSession, raw_root: str, root: str, target: str, work_dir: str) -> DataFrame:
    """Build a lasting target from a folder of raw snapshot files; returns its landing table.

    Landing is replaced on every run. Staging and the trait bridge, and then
    the marts, are replaced only if their checks pass; otherwise the target
    keeps the earlier ones. Other targets under ``root`` are never touched,
    and a snapshot file that can't be read fails the job before any change.
    """
    landing = publish_landing(spark, land_snapshot_files(spark, raw_root), root, target)
    if all_passed(publish_staging_if_clean(spark, landing, root, target, f"{work_dir}/staging")):
        publish_marts_if_clean(spark, root, target, f"{work_dir}/marts")
    return landing


def rebuild_target_layers(spark: SparkSession, records: DataFrame, root: str, target: str) -> DataFrame:
    """Rebuild landing, staging and marts into ``target``; each table replaced in full.

    Each layer is built from the layer below as published, so the target
    proves the whole chain. Other targets are never touched.
    """
    landing = publish_landing(spark, landing_from_files(records), root, target)
    version, folder = new_layer_version(root, target, "staging")
    commit_layer(spark, build_staging(landing, folder), root, target, "staging", version)
    version, folder = new_layer_version(root, target, "marts")
    marts = build_marts(layer_scan(spark, root, target, "staging", "stage_latest_breeds"), folder)
    commit_layer(spark, marts, root, target, "marts", version)
    names = {"landing_from_files": "landing"}
    names.update({n: "staging" for n in STAGING_TABLES})
    names.update({n: "marts" for n in MART_TABLES})
    return table_counts({n: (layer, layer_scan(spark, root, target, layer, n)) for n, layer in names.items()})


def full_daily_refresh(spark: SparkSession, payloads: DataFrame, run: str, target: str) -> DataFrame:
    """The daily job from raw payloads to published marts.

    Payloads are judged and stored, new or re-stored days are landed
    incrementally, the newest snapshot is staged and checked, and the marts
    are built from published staging and checked. Returns every check as
    ``(layer, check, n_violations, passed)``; marts are not built when
    staging fails.
    """
    verdicts = payload_plans.write_verdicts(payloads, f"{run}/verdicts")
    payload_plans.store_snapshots(payloads, verdicts, f"{run}/raw_store", f"{run}/reject_log", f"{run}/work_store")
    payload_plans.land_incrementally(
        spark, f"{run}/raw_store", f"{run}/landing", f"{run}/landed_manifest", f"{run}/work_landing"
    )
    landed = payload_plans.read_landing_by_day(spark, f"{run}/landing")
    root = f"{run}/warehouse"
    staging_report = publish_staging_if_clean(spark, landed, root, target, f"{run}/work_staging")
    report = staging_report.select(F.lit("staging").alias("layer"), "*")
    if all_passed(staging_report):
        marts_report = publish_marts_if_clean(spark, root, target, f"{run}/work_marts")
        report = report.unionByName(marts_report.select(F.lit("marts").alias("layer"), "*"))
    return report
