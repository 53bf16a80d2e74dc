"""Raw catalogue payloads: judging, storing accepted snapshots, the reject log,
and landing their records.

Stored snapshots are a lasting table of days with one row per
``(feed, run_date)``: the accepted payload with the greatest
``(fetched_at, payload_id)``. Every write merges the new payloads with the
already stored rows of the days they touch and replaces only those days, all
at once, so reruns and replays of the same payloads change nothing and a
stopped run leaves every stored day as it was.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_gate import json_array_field_types, json_array_shape
from ..operators.joins import broadcast_if_small
from .day_table import DayTable
from .landing import explode_payloads
from .schema import LANDING_COLUMNS, LANDING_SCHEMA, RECORD_SCHEMA
from .store import materialize, overwrite_partitions, read_or_empty, small_python_batches

MIN_RECORDS = 500
# Status codes worth another attempt: too many requests, and servers that are down for a while.
PASSING_FAILURES = (429, 500, 502, 503, 504)

STORED_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_records", T.IntegerType()),
        T.StructField("content", T.StringType()),
        T.StructField("run_date", T.StringType()),
    ]
)
STORED_COLUMNS = ("feed", "run_date", "payload_id", "fetched_at", "n_records", "content")

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("content_chars", T.IntegerType()),
        T.StructField("run_date", T.StringType()),
    ]
)
REJECT_COLUMNS = ("payload_id", "feed", "run_date", "fetched_at", "http_status", "reject_reason", "content_chars")


def judge_payloads(payloads: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """Add ``n_records``, ``accepted`` and the first ``reject_reason`` to each payload.

    A payload is accepted only with status 200 and a strict JSON array body
    of at least ``min_records`` elements; elements are not inspected.
    ``n_records`` is the element count whenever the body is a valid array,
    whatever the status. Each payload is judged alone.
    """
    judged = payloads.withColumn("_shape", json_array_shape(F.col("content")))
    is_array = F.col("_shape.shape") == F.lit("array")
    n_records = F.when(is_array, F.col("_shape.n_elements")).cast("int")
    reason = (
        F.when(F.col("http_status").isNull() | (F.col("http_status") != 200), F.lit("http_status"))
        .when(F.col("_shape.shape") == F.lit("malformed"), F.lit("malformed"))
        .when(F.col("_shape.shape") == F.lit("not_array"), F.lit("not_array"))
        .when(n_records < F.lit(min_records), F.lit("too_few"))
    )
    return (
        judged.withColumn("n_records", n_records)
        .withColumn("reject_reason", reason)
        .withColumn("accepted", F.col("reject_reason").isNull())
        .drop("_shape")
    )


def payload_gate(judged: DataFrame) -> DataFrame:
    """The verdict table: one row per payload."""
    return judged.select("payload_id", "feed", "run_date", "n_records", "accepted", "reject_reason")


VERDICT_COLUMNS = (
    "payload_id",
    "feed",
    "run_date",
    "fetched_at",
    "http_status",
    "n_records",
    "accepted",
    "reject_reason",
    "content_chars",
)


def verdicts(payloads: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """Every payload's verdict and size, without its body: a small table."""
    judged = judge_payloads(payloads, min_records)
    return judged.select(*VERDICT_COLUMNS[:-1], F.length("content").cast("int").alias("content_chars"))


def write_verdicts(payloads: DataFrame, path: str, min_records: int = MIN_RECORDS) -> DataFrame:
    """``verdicts`` written at ``path`` and read back; Python holds a few bodies at a time."""
    with small_python_batches(payloads.sparkSession):
        return materialize(verdicts(payloads, min_records), path)


def quarantine_rows(verdict_rows: DataFrame) -> DataFrame:
    """Refused payloads with their reason and size in characters."""
    return verdict_rows.where(~F.col("accepted")).select(*REJECT_COLUMNS)


def _best_fetch(candidates: DataFrame) -> DataFrame:
    """Per ``(feed, run_date)`` the candidate with the greatest ``(fetched_at, payload_id)``."""
    best = candidates.groupBy("feed", "run_date").agg(
        F.max_by(F.struct("payload_id", "fetched_at", "n_records"), F.struct("fetched_at", "payload_id")).alias("w")
    )
    return best.select(
        "feed",
        "run_date",
        F.col("w.payload_id").alias("payload_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.n_records").cast("int").alias("n_records"),
    )


def snapshot_table(store_path: str) -> DayTable:
    return DayTable(store_path, STORED_SCHEMA)


def reject_table(reject_path: str) -> DayTable:
    return DayTable(reject_path, REJECT_SCHEMA)


def read_stored(spark: SparkSession, store_path: str) -> DataFrame:
    """Stored snapshots (empty when nothing is stored yet), ``run_date`` as text."""
    return snapshot_table(store_path).read(spark).select(*STORED_COLUMNS)


def read_rejects(spark: SparkSession, reject_path: str) -> DataFrame:
    return reject_table(reject_path).read(spark).select(*REJECT_COLUMNS)


def _days_of(rows: DataFrame) -> dict[str, str]:
    """The days of some rows, each with an empty mark."""
    return {r.run_date: "" for r in rows.select("run_date").distinct().collect()}


def store_snapshots(
    payloads: DataFrame, verdict_rows: DataFrame, store_path: str, reject_path: str, work_dir: str
) -> DataFrame:
    """Store accepted payloads and log refused ones; returns the touched stored days.

    For each ``(feed, run_date)`` with a new accepted payload the winner is
    chosen among the new payloads and the one already stored, so a late
    arrival replaces a day only when it was fetched later. A refused payload
    never touches the store. The choice is made on the small verdict rows;
    bodies are read only for winners (from the new payloads or the store).
    Only days present in the new payloads are read and replaced, and readers
    see the new days only once all are written.
    """
    spark = payloads.sparkSession
    id_cols = ["feed", "run_date", "payload_id", "fetched_at", "n_records"]
    new_best = _best_fetch(verdict_rows.where(F.col("accepted")).select(*id_cols))
    store, days = snapshot_table(store_path), _days_of(new_best)
    previous = store.read(spark, days)
    winners = materialize(
        _best_fetch(previous.select(*id_cols).unionByName(new_best)), f"{work_dir}/winning_ids"
    )
    # Winners are one row per touched (feed, day); bodies come from the new
    # payloads, or from the store for days whose stored payload still wins.
    # Both joins broadcast the (counted) winner ids, so bodies never shuffle.
    new_ids = verdict_rows.select("payload_id")
    kept_ids = winners.select("payload_id").join(new_ids, "payload_id", "left_anti")
    new_rows = payloads.select("payload_id", "content").join(broadcast_if_small(winners), "payload_id", "inner")
    kept_rows = previous.join(broadcast_if_small(kept_ids), "payload_id", "left_semi")
    store.replace(spark, new_rows.select(*STORED_COLUMNS).unionByName(kept_rows.select(*STORED_COLUMNS)), days)

    log, rejects = reject_table(reject_path), quarantine_rows(verdict_rows)
    reject_days = _days_of(rejects)
    old_rejects = log.read(spark, reject_days).select(*REJECT_COLUMNS)
    log.replace(spark, old_rejects.unionByName(rejects).dropDuplicates(["payload_id"]), reject_days)
    return store.read(spark, days).select(*STORED_COLUMNS)


def content_digests(stored: DataFrame) -> DataFrame:
    """``(feed, run_date, content_sha256, content_chars)`` of stored bodies, row by row."""
    return stored.select(
        "feed",
        "run_date",
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        F.length("content").alias("content_chars"),
    )


def change_flags_from_digests(digests: DataFrame) -> DataFrame:
    """Flag each stored day whose digest differs from the feed's previous stored day.

    The window per feed carries short digests, never bodies, and holds one
    row per stored day of the feed.
    """
    w = Window.partitionBy("feed").orderBy("run_date")
    prev_sha = F.lag("content_sha256").over(w)
    prev_len = F.lag("content_chars").over(w)
    return digests.select(
        "feed",
        "run_date",
        F.lag("run_date").over(w).alias("prev_run_date"),
        "content_sha256",
        (prev_sha.isNull() | (prev_sha != F.col("content_sha256")) | (prev_len != F.col("content_chars"))).alias(
            "changed"
        ),
    )


def snapshot_change_flags(stored: DataFrame) -> DataFrame:
    """Flag each stored day whose body differs from the feed's previous stored day."""
    return change_flags_from_digests(content_digests(stored))


def completeness_vs_previous(stored: DataFrame) -> DataFrame:
    """Each stored day's record count against the feed's previous stored day."""
    w = Window.partitionBy("feed").orderBy("run_date")
    prev_n = F.lag("n_records").over(w)
    return stored.select(
        "feed",
        "run_date",
        F.col("n_records").cast("int").alias("n_records"),
        F.lag("run_date").over(w).alias("prev_run_date"),
        prev_n.cast("int").alias("prev_n_records"),
        F.try_divide(F.col("n_records").cast("double"), prev_n.cast("double")).alias("ratio"),
    )


def payload_field_drift(stored: DataFrame) -> DataFrame:
    """The keys and types of value that each stored snapshot carries, and which of them landing reads.

    Bodies are reduced to one row per key and type where they lie.
    """
    declared = F.col("parent").isNull() & F.col("field").isin(RECORD_SCHEMA.names)
    for outer in RECORD_SCHEMA:
        if isinstance(outer.dataType, T.StructType):
            declared |= F.col("parent").eqNullSafe(F.lit(outer.name)) & F.col("field").isin(outer.dataType.names)
    found = stored.select("feed", "run_date", F.inline(json_array_field_types("content")))
    return found.withColumn("declared", declared)


def utc_date_text(ts: str) -> F.Column:
    """``YYYY-MM-DD`` of a timestamp read in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def ingest_daily_report(judged: DataFrame) -> DataFrame:
    """Per run_date: fetches, acceptances, refusals by reason, late arrivals, feeds stored."""

    def n(cond: F.Column) -> F.Column:
        return F.count_if(cond).cast("long")

    reason = F.col("reject_reason")
    return judged.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_fetched"),
        n(F.col("accepted")).alias("n_accepted"),
        n(reason == "http_status").alias("n_http_status"),
        n(reason == "malformed").alias("n_malformed"),
        n(reason == "not_array").alias("n_not_array"),
        n(reason == "too_few").alias("n_too_few"),
        n(utc_date_text("fetched_at") > F.col("run_date")).alias("n_late"),
        F.count_distinct(F.when(F.col("accepted"), F.col("feed"))).cast("long").alias("n_feeds_stored"),
    )


def feed_freshness(stored: DataFrame) -> DataFrame:
    """Per feed: stored day range, days stored, calendar days missing, last fetch."""
    first, last = F.min("run_date"), F.max("run_date")
    agg = stored.groupBy("feed").agg(
        first.alias("first_run_date"),
        last.alias("last_run_date"),
        F.count_distinct("run_date").cast("long").alias("n_days_stored"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    span = F.datediff(F.try_to_date("last_run_date"), F.try_to_date("first_run_date")) + F.lit(1)
    return agg.select(
        "feed",
        "first_run_date",
        "last_run_date",
        "n_days_stored",
        (span - F.col("n_days_stored")).cast("long").alias("n_missing_days"),
        "last_fetched_at",
    )


def refetch_worklist(verdict_rows: DataFrame) -> DataFrame:
    """Every feed and day without an accepted payload, and how fetching it went.

    A feed is expected on every calendar day from its first one to the last
    day of any feed; ``run_date`` values that are no dates are ignored. The
    payloads are first reduced to one row per feed and day, which also tells
    what the last attempt met. ``needs_fix`` marks days whose last status
    isn't one that goes away by itself, so fetching again won't help.
    """
    real = F.col("run_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date("run_date").isNotNull()
    last = F.max_by(F.struct("http_status", "reject_reason"), F.struct("fetched_at", "payload_id")).alias("last")
    days = verdict_rows.where(real).groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.bool_or("accepted").alias("stored"), last
    )
    span = F.sequence(F.to_date(F.min("run_date")), F.to_date(days.agg(F.max("run_date")).scalar()))
    calendar = days.groupBy("feed").agg(span.alias("span")).select("feed", F.explode("span").alias("day"))
    expected = calendar.select("feed", F.date_format("day", "yyyy-MM-dd").alias("run_date"))
    return (
        expected.join(days, ["feed", "run_date"], "left")
        .where(~F.coalesce("stored", F.lit(False)))
        .select(
            "feed",
            "run_date",
            F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
            F.col("last.http_status").alias("last_http_status"),
            F.col("last.reject_reason").alias("last_reject_reason"),
            F.coalesce(~F.col("last.http_status").isin(200, *PASSING_FAILURES), F.lit(False)).alias("needs_fix"),
        )
    )


# ---------------------------------------------------------------------------
# Landing from stored payloads
# ---------------------------------------------------------------------------

LANDED_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("run_date", T.StringType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("landed_ms", T.LongType()),
    ]
)


def land_payload_snapshots(stored: DataFrame) -> DataFrame:
    """Every stored body expanded into one landing row per array element."""
    return explode_payloads(stored)


def _landing_partitions(stored: DataFrame) -> DataFrame:
    with_keys = stored.withColumn("_day", F.col("run_date")).withColumn("_feed", F.col("feed"))
    return explode_payloads(with_keys, keep=("_day", "_feed"))


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The incrementally maintained landing table, without its partition columns."""
    schema = T.StructType(
        LANDING_SCHEMA.fields + [T.StructField("_day", T.StringType()), T.StructField("_feed", T.StringType())]
    )
    return read_or_empty(spark, landing_path, schema).select(*LANDING_COLUMNS)


def read_landing_by_day(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landing table with ``run_date`` taken from its day partition.

    ``run_date`` equals the date in each row's ``source_file``; as a
    partition column, a filter on it (the newest day) prunes the scan.
    """
    schema = T.StructType(
        LANDING_SCHEMA.fields + [T.StructField("_day", T.StringType()), T.StructField("_feed", T.StringType())]
    )
    return read_or_empty(spark, landing_path, schema).select(*LANDING_COLUMNS, F.col("_day").alias("run_date"))


def land_incrementally(
    spark: SparkSession, store_path: str, landing_path: str, manifest_path: str, work_dir: str
) -> int:
    """Land stored days that are new or re-stored since they were last landed.

    The manifest is an append-only log of ``(feed, run_date, payload_id)``
    landed; the newest entry per day wins. A day is landed when its stored
    payload id differs from the manifest's. Its rows replace exactly the
    ``(day, feed)`` partition of the landing table, then the manifest entry
    is appended. A run stopped before the append simply lands the day again.
    Stored days already landed are only compared by id, never read again.
    Returns the number of days landed.
    """
    stored_ids = read_stored(spark, store_path).select("feed", "run_date", "payload_id")
    manifest = read_or_empty(spark, manifest_path, LANDED_MANIFEST_SCHEMA)
    landed_now = manifest.groupBy("feed", "run_date").agg(
        F.max_by("payload_id", F.struct("landed_ms", "payload_id")).alias("payload_id")
    )
    todo = materialize(
        stored_ids.join(landed_now, ["feed", "run_date", "payload_id"], "left_anti"), f"{work_dir}/days_to_land"
    )
    n_days = todo.count()
    if n_days == 0:
        return 0
    # Only the day partitions to land are read, and their ids are broadcast.
    stored = snapshot_table(store_path).read(spark, _days_of(todo)).join(
        broadcast_if_small(todo), ["feed", "run_date", "payload_id"], "left_semi"
    )
    with small_python_batches(spark):
        overwrite_partitions(_landing_partitions(stored), landing_path, ["_day", "_feed"])
    entries = todo.withColumn("landed_ms", F.lit(int(time.time() * 1000)).cast("long"))
    entries.select(*[f.name for f in LANDED_MANIFEST_SCHEMA.fields]).write.mode("append").parquet(manifest_path)
    return n_days
