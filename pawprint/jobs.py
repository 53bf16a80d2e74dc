"""Runnable jobs: each takes a session and the folder holding the source tables.

The source folder holds one Parquet table per name (``breed_records``,
``breed_payloads``, ``weight_bands``, and the order tables used by the
generic checks). Jobs that must store tables write them under a fresh run
folder inside the session's ``spark.checkpoint.dir``; staged tables are
written before any mart reads them, so a mart never recomputes staging and
every job's lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import bridge as bridge_plans
from .plans import checks as check_plans
from .plans import feeds as feed_plans
from .plans import findings as finding_plans
from .plans import history as history_plans
from .plans import incremental as incremental_plans
from .plans import marts as mart_plans
from .plans import orders as order_plans
from .plans import publish as publish_plans
from .plans import quarantine as quarantine_plans
from .plans import release as release_plans
from .plans import replay as replay_plans
from .plans import sketches as sketch_plans
from .plans import staging as staging_plans
from .operators.partitioning import spread_if_underpartitioned
from .sources import payloads as payload_plans
from .sources.bodies import compact_snapshots
from .sources.landing import landing_from_files as _landing_from_files
from .sources.readmission import readmit_short_snapshots as _readmit_short_snapshots
from .sources.store import lasting_dir, materialize, new_run_dir, small_python_batches


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "breed_records")


class _Build:
    """Lazily materialised layers of one run, each written once and re-read."""

    def __init__(self, spark: SparkSession, source_dir: str, label: str):
        self.spark = spark
        self.source_dir = source_dir
        self.run = new_run_dir(spark, label)
        self._cache: dict[str, DataFrame] = {}

    def _keep(self, name: str, make) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = materialize(make(), f"{self.run}/{name}")
        return self._cache[name]

    @property
    def records(self) -> DataFrame:
        return _records(self.spark, self.source_dir)

    @property
    def staged(self) -> DataFrame:
        return self._keep("stage_latest_breeds", lambda: staging_plans.stage_latest_breeds(self.records))

    @property
    def history(self) -> DataFrame:
        """The lasting cleaned history, brought up to date first."""
        if "staged_history" not in self._cache:
            self._cache["staged_history"] = incremental_staged_history(self.spark, self.source_dir)
        return self._cache["staged_history"]

    @property
    def bridge(self) -> DataFrame:
        return self._keep("trait_bridge", lambda: bridge_plans.trait_bridge(self.staged))

    @property
    def distribution(self) -> DataFrame:
        return self._keep("weight_distribution", lambda: mart_plans.weight_distribution(self.staged))

    @property
    def scatter(self) -> DataFrame:
        return self._keep("height_lifespan_scatter", lambda: mart_plans.height_lifespan_scatter(self.staged))

    @property
    def correlation(self) -> DataFrame:
        return mart_plans.height_lifespan_correlation(self.scatter)

    @property
    def longest(self) -> DataFrame:
        return self._keep("longest_lived_breeds", lambda: mart_plans.longest_lived_breeds(self.staged))


# --- landing and staging -------------------------------------------------------


def landing_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of real snapshot files, with the snapshot date from each path."""
    return _landing_from_files(_records(spark, source_dir))


def latest_snapshot_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed records of the newest snapshot day, uncleaned."""
    return staging_plans.latest_snapshot_records(_records(spark, source_dir))


def stage_latest_breeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged breeds of the newest snapshot, written once and read back."""
    return _Build(spark, source_dir, "stage_latest_breeds").staged


def staged_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every snapshot cleaned and typed, written partitioned by ``run_date``."""
    build = _Build(spark, source_dir, "staged_history")
    path = f"{build.run}/staged_history"
    history = staging_plans.staged_history(build.records)
    history.write.partitionBy("run_date").parquet(path)
    # Read with the written schema so run_date stays text; an empty partition
    # value is stored as NULL by the file layout and restored here.
    df = spark.read.schema(history.schema).parquet(path)
    return df.select(*staging_plans.STAGED_COLUMNS, "cast_ok").withColumn(
        "run_date", F.coalesce(F.col("run_date"), F.lit(""))
    ).select(*staging_plans.STAGED_COLUMNS, "cast_ok")


def incremental_staged_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned history as a table that lasts; only new and changed days are staged again."""
    root, landed = lasting_dir(spark, "staged_history", source_dir), _landing(spark, source_dir)
    incremental_plans.refresh_staged_history(landed, root)
    return incremental_plans.read_staged_history(spark, landed, root)


def as_of_staging(spark: SparkSession, source_dir: str, as_of: str = "2026-01-20") -> DataFrame:
    """The staged breeds as they stood on ``as_of``."""
    return staging_plans.as_of_staging(_records(spark, source_dir), as_of)


# --- bridge --------------------------------------------------------------------


def trait_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Build(spark, source_dir, "trait_bridge").bridge


def rejected_trait_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return bridge_plans.rejected_trait_tokens(_Build(spark, source_dir, "rejected_trait_tokens").staged)


def trait_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return bridge_plans.trait_frequency(_Build(spark, source_dir, "trait_frequency").bridge)


# --- marts and dashboard figures ---------------------------------------------------


def weight_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Build(spark, source_dir, "weight_distribution").distribution


def height_lifespan_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Build(spark, source_dir, "height_lifespan_scatter").scatter


def height_lifespan_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Build(spark, source_dir, "height_lifespan_correlation").correlation


def longest_lived_breeds(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Build(spark, source_dir, "longest_lived_breeds").longest


def longest_lived_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.longest_lived_top(_Build(spark, source_dir, "longest_lived_top").longest)


def dashboard_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _Build(spark, source_dir, "dashboard_headline")
    return mart_plans.dashboard_headline(build.distribution, build.longest)


def height_lifespan_fit_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.height_lifespan_fit_line(_Build(spark, source_dir, "height_lifespan_fit_line").scatter)


def group_weight_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.group_weight_profile(_Build(spark, source_dir, "group_weight_profile").staged)


def weight_class_from_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = _Build(spark, source_dir, "weight_class_from_bands").staged
    return mart_plans.weight_class_from_bands(staged, table(spark, source_dir, "weight_bands"))


def lifespan_rank_within_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.lifespan_rank_within_group(_Build(spark, source_dir, "lifespan_rank_within_group").staged)


def lifespan_size_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.lifespan_size_regression(_Build(spark, source_dir, "lifespan_size_regression").staged)


# --- checks --------------------------------------------------------------------


def inverted_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_plans.inverted_ranges(_Build(spark, source_dir, "inverted_ranges").staged)


def missing_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_plans.missing_required_fields(_Build(spark, source_dir, "missing_required_fields").staged)


def duplicate_breed_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_plans.duplicate_breed_ids(_Build(spark, source_dir, "duplicate_breed_ids").staged)


def unaccepted_weight_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _Build(spark, source_dir, "unaccepted_weight_classes")
    return check_plans.unaccepted_weight_classes(build.staged, build.distribution)


def orphan_trait_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _Build(spark, source_dir, "orphan_trait_rows")
    return check_plans.orphan_trait_rows(build.bridge, build.staged)


def landing_staging_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _Build(spark, source_dir, "landing_staging_reconcile")
    return check_plans.landing_staging_reconcile(
        staging_plans.latest_snapshot_records(build.records), build.staged
    )


def _staging_checks(build: _Build) -> DataFrame:
    reconcile = check_plans.landing_staging_reconcile(
        staging_plans.latest_snapshot_records(build.records), build.staged
    )
    return check_plans.staging_checks(build.staged, build.bridge, reconcile)


def staging_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staging_checks(_Build(spark, source_dir, "staging_checks"))


def _mart_checks(build: _Build) -> DataFrame:
    return check_plans.mart_checks(build.distribution, build.scatter, build.correlation, build.longest)


def mart_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart_checks(_Build(spark, source_dir, "mart_checks"))


# --- payloads and ingest -------------------------------------------------------


def _payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "breed_payloads")


def _verdicts(spark: SparkSession, source_dir: str, label: str) -> DataFrame:
    """The verdict on every fetched payload, written once."""
    payloads = spread_if_underpartitioned(_payloads(spark, source_dir))
    return payload_plans.write_verdicts(payloads, f"{new_run_dir(spark, label)}/verdicts")


def payload_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every fetched payload."""
    return payload_plans.payload_gate(_verdicts(spark, source_dir, "payload_gate"))


def payload_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refused payloads as kept in the reject log."""
    store = ingest_all(spark, source_dir, "payload_quarantine")
    return payload_plans.read_rejects(spark, store["rejects"])


def ingest_all(spark: SparkSession, source_dir: str, label: str) -> dict[str, str]:
    """Judge every payload and store accepted snapshots and the reject log."""
    run = new_run_dir(spark, label)
    paths = {"store": f"{run}/raw_store", "rejects": f"{run}/reject_log", "run": run}
    payloads = _payloads(spark, source_dir)
    verdicts = payload_plans.write_verdicts(spread_if_underpartitioned(payloads), f"{run}/verdicts")
    payload_plans.store_snapshots(payloads, verdicts, paths["store"], paths["rejects"], f"{run}/work")
    return paths


def ingest_daily_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored snapshot per feed and day after ingesting every payload."""
    store = ingest_all(spark, source_dir, "ingest_daily_snapshots")
    return payload_plans.read_stored(spark, store["store"])


def snapshot_change_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ingest_all(spark, source_dir, "snapshot_change_flags")
    return payload_plans.snapshot_change_flags(payload_plans.read_stored(spark, store["store"]))


def completeness_vs_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ingest_all(spark, source_dir, "completeness_vs_previous")
    return payload_plans.completeness_vs_previous(payload_plans.read_stored(spark, store["store"]))


def feed_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    store = ingest_all(spark, source_dir, "feed_freshness")
    return payload_plans.feed_freshness(payload_plans.read_stored(spark, store["store"]))


def refetch_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feeds and days without a stored snapshot, and why the last attempt failed."""
    return payload_plans.refetch_worklist(_verdicts(spark, source_dir, "refetch_worklist"))


def compact_snapshot_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct snapshot body once, with the days that use it, in a store that lasts."""
    store = ingest_all(spark, source_dir, "compact_snapshot_store")
    stored = payload_plans.read_stored(spark, store["store"])
    return compact_snapshots(stored, lasting_dir(spark, "snapshot_bodies", source_dir))


def ingest_daily_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_plans.ingest_daily_report(_verdicts(spark, source_dir, "ingest_daily_report"))


def land_payload_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing table rebuilt in full from every stored snapshot body."""
    store = ingest_all(spark, source_dir, "land_payload_snapshots")
    landed = payload_plans.land_payload_snapshots(payload_plans.read_stored(spark, store["store"]))
    with small_python_batches(spark):
        return materialize(landed, f"{store['run']}/landing")


def incremental_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing maintained day by day from the store; a second run lands nothing."""
    store = ingest_all(spark, source_dir, "incremental_landing")
    run = store["run"]
    for attempt in range(2):
        payload_plans.land_incrementally(
            spark, store["store"], f"{run}/landing", f"{run}/landed_manifest", f"{run}/work_{attempt}"
        )
    return payload_plans.read_landing(spark, f"{run}/landing")


# --- history ---------------------------------------------------------------------


def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return _landing_from_files(_records(spark, source_dir))


def snapshot_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.snapshot_inventory(_records(spark, source_dir))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.snapshot_diff(_landing(spark, source_dir))


def breed_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.breed_change_log(_landing(spark, source_dir))


def breed_presence_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.breed_presence_spans(_landing(spark, source_dir))


def breed_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breed versions, written as a table and read back."""
    build = _Build(spark, source_dir, "breed_scd2_history")
    return materialize(history_plans.breed_scd2_history(build.history), f"{build.run}/breed_versions")


def breed_dimension_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-state breed table after merging every staged snapshot day."""
    build = _Build(spark, source_dir, "breed_dimension_merge")
    root = f"{build.run}/dimension"
    history_plans.apply_pending_days(spark, build.history, root)
    return history_plans.read_dimension(spark, root)


def snapshot_quality_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.snapshot_quality_trend(_Build(spark, source_dir, "snapshot_quality_trend").history)


def weight_class_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.weight_class_trend(_Build(spark, source_dir, "weight_class_trend").history)


def height_lifespan_correlation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    build = _Build(spark, source_dir, "height_lifespan_correlation_history")
    return history_plans.height_lifespan_correlation_history(build.history)


def release_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every table of the newest snapshot differs from that of the snapshot before."""
    build = _Build(spark, source_dir, "release_diff")
    return release_plans.release_diff(build.history, build.run)


def cast_failures_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.cast_failures_quarantine(_landing(spark, source_dir))


def sex_specific_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.sex_specific_ranges(staging_plans.latest_snapshot_records(_records(spark, source_dir)))


def field_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_plans.field_completeness(_landing(spark, source_dir))


# --- approximate summaries ---------------------------------------------------------


def approx_distinct_ids_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketch_plans.approx_distinct_ids_per_day(_landing(spark, source_dir))


def approx_weight_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketch_plans.approx_weight_quantiles(_Build(spark, source_dir, "approx_weight_quantiles").staged)


def approx_trait_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketch_plans.approx_trait_counts(_Build(spark, source_dir, "approx_trait_counts").history)


# --- order tables ------------------------------------------------------------------


def rank_parts_by_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.rank_parts_by_size(table(spark, source_dir, "part"))


def rank_orders_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.rank_orders_by_price(table(spark, source_dir, "orders"))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.orders_without_lines(table(spark, source_dir, "orders"), table(spark, source_dir, "lineitem"))


def lineitem_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.lineitem_duplicate_keys(table(spark, source_dir, "lineitem"))


def latest_events_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.latest_events_day(table(spark, source_dir, "events"))


def quantity_price_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_plans.quantity_price_fit(table(spark, source_dir, "lineitem"))


# --- guarded publishing and full builds ---------------------------------------------


def publish_staging_if_clean(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """Staging checks; staging is published into ``target`` only if all pass."""
    run = new_run_dir(spark, "publish_staging_if_clean")
    return publish_plans.publish_staging_if_clean(
        spark, _landing(spark, source_dir), f"{run}/warehouse", target, f"{run}/work"
    )


def publish_marts_if_clean(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """Mart checks over marts built from published staging; no rows when staging failed."""
    run = new_run_dir(spark, "publish_marts_if_clean")
    root = f"{run}/warehouse"
    staging_report = publish_plans.publish_staging_if_clean(
        spark, _landing(spark, source_dir), root, target, f"{run}/work_staging"
    )
    if not publish_plans.all_passed(staging_report):
        return staging_report.where(F.lit(False))
    return publish_plans.publish_marts_if_clean(spark, root, target, f"{run}/work_marts")


def rebuild_target_layers(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """Every layer rebuilt from the raw records into ``target``, with row counts."""
    run = new_run_dir(spark, "rebuild_target_layers")
    return publish_plans.rebuild_target_layers(spark, _records(spark, source_dir), f"{run}/warehouse", target)


def full_daily_refresh(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """Ingest, land, stage, check, build marts, check, publish: the daily job."""
    run = new_run_dir(spark, "full_daily_refresh")
    return publish_plans.full_daily_refresh(spark, _payloads(spark, source_dir), run, target)


# --- further catalogue datasets ----------------------------------------------------


def origin_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per staged breed and place of origin."""
    return bridge_plans.origin_bridge(_Build(spark, source_dir, "origin_bridge").staged)


def trait_bridge_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trait bridge over every cleaned snapshot day."""
    return bridge_plans.trait_bridge(_Build(spark, source_dir, "trait_bridge_history").history)


def trait_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trait popularity per snapshot day."""
    build = _Build(spark, source_dir, "trait_trend")
    bridge = materialize(bridge_plans.trait_bridge(build.history), f"{build.run}/trait_bridge_history")
    return bridge_plans.trait_trend(bridge)


def weight_class_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breeds whose weight class changed from their previous unambiguous day."""
    return history_plans.weight_class_changes(_Build(spark, source_dir, "weight_class_changes").history)


def breed_group_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each snapshot day's rows spread over breed groups."""
    return history_plans.breed_group_trend(_Build(spark, source_dir, "breed_group_trend").history)


def mart_checks_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart assertions for every snapshot day of the cleaned history."""
    return check_plans.mart_checks_history(_Build(spark, source_dir, "mart_checks_history").history)


def replay_daily_refreshes(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """What the dashboard showed after the refresh of every day on which responses arrived."""
    run = new_run_dir(spark, "replay_daily_refreshes")
    return replay_plans.replay_daily_refreshes(spark, _payloads(spark, source_dir), run, target)


def traits_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which temperaments go with which size."""
    build = _Build(spark, source_dir, "traits_by_weight_class")
    return bridge_plans.traits_by_weight_class(build.staged, build.bridge)


def dropped_field_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """What staging loses by dropping five source fields, per snapshot day."""
    return finding_plans.dropped_field_losses(_landing(spark, source_dir))


def weight_unit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breeds whose pounds and kilograms disagree on the weight class."""
    return finding_plans.weight_unit_conflicts(_Build(spark, source_dir, "weight_unit_conflicts").staged)


def same_breed_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breeds listed under several ids."""
    return finding_plans.same_breed_groups(_Build(spark, source_dir, "same_breed_groups").staged)


def publish_with_quarantine(
    spark: SparkSession, source_dir: str, as_of: str = "2026-01-20", target: str = "dev"
) -> DataFrame:
    """The records set aside when the day of ``as_of`` is published without its bad ones."""
    run = new_run_dir(spark, "publish_with_quarantine")
    aside = quarantine_plans.publish_with_quarantine(
        spark, _landing(spark, source_dir), as_of, f"{run}/warehouse", target, f"{run}/work"
    )
    return aside.select("id", "name", "source_file", "run_date", "reason")


def catalogue_across_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue from each feed's newest snapshot; its bridge and marts are built beside it."""
    store = ingest_all(spark, source_dir, "catalogue_across_feeds")
    folder = f"{store['run']}/catalogue"
    newest = feed_plans.stage_newest_of_feeds(payload_plans.read_stored(spark, store["store"]))
    with small_python_batches(spark):
        of_feeds = materialize(newest, f"{store['run']}/staged_feeds")
    staged = materialize(feed_plans.one_feed_per_breed(of_feeds), f"{folder}/staged")
    materialize(bridge_plans.trait_bridge(staged), f"{folder}/trait_bridge")
    publish_plans.build_marts(staged, folder)
    return staged


def payload_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and value types of every stored snapshot."""
    store = ingest_all(spark, source_dir, "payload_field_drift")
    drift = payload_plans.payload_field_drift(payload_plans.read_stored(spark, store["store"]))
    with small_python_batches(spark):
        return materialize(drift, f"{store['run']}/field_drift")


def readmit_short_snapshots(spark: SparkSession, source_dir: str, min_percent: float = 95) -> DataFrame:
    """Snapshots below the floor that are as complete as the feed's stored ones, now stored too."""
    store = ingest_all(spark, source_dir, "readmit_short_snapshots")
    verdict_rows = spark.read.parquet(f"{store['run']}/verdicts")
    return _readmit_short_snapshots(
        spark, _payloads(spark, source_dir), verdict_rows, store["store"], f"{store['run']}/readmission", min_percent
    )
