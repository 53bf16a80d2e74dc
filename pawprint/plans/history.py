"""Breeds followed across snapshots: differences, change logs, presence,
versions (type-2 history), a merged current-state table, and daily trends.

Every per-breed window runs after the input has been reduced to at most one
row per breed and snapshot day (a partially aggregated ``groupBy``), so a
window partition holds at most as many rows as there are snapshot days,
however often a breed repeats within a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.bands import band_ordinal
from ..functions.numbers import (
    MEASURE_NUMBER,
    int_cast_fails,
    range_part_fails,
    round_half_away,
    strict_int,
)
from ..functions.text import blank_to_null, is_blank, partition_value, unicode_trim
from ..operators.quality import inverted_condition
from ..operators.stats import pearson_columns
from ..sources.schema import RECORD_FIELDS, TEXT_FIELDS
from ..sources.store import current_layer_version, layer_scan, publish_layer
from .checks import RANGE_PAIRS


def _snapshot_ids(landing: DataFrame) -> DataFrame:
    """Distinct ``(run_date, id)`` with ids trimmed; NULL or blank ids dropped."""
    return (
        landing.select("run_date", blank_to_null("id").alias("id")).where(F.col("id").isNotNull()).distinct()
    )


def _snapshot_days(landing: DataFrame) -> DataFrame:
    """Distinct snapshot days with their previous day and position.

    One row per day, so the unpartitioned window here sees a few thousand
    rows at most, never input rows.
    """
    days = landing.select("run_date").distinct()
    w = Window.orderBy("run_date")
    return days.select(
        "run_date",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.row_number().over(w).alias("day_index"),
    )


def snapshot_diff(landing: DataFrame) -> DataFrame:
    """Ids added or removed on each snapshot day relative to the previous day."""
    ids = _snapshot_ids(landing)
    days = _snapshot_days(landing).where(F.col("prev_run_date").isNotNull()).select("run_date", "prev_run_date")
    on_day = ids.join(days, "run_date")
    prev_ids = ids.select(F.col("run_date").alias("prev_run_date"), "id")
    added = on_day.join(prev_ids, ["prev_run_date", "id"], "left_anti").select(
        "run_date", "prev_run_date", "id", F.lit("added").alias("change")
    )
    # An id of day p is removed on the day d that follows p when d lacks it.
    following = days.select(F.col("prev_run_date").alias("run_date_p"), F.col("run_date").alias("next_day"))
    on_prev = ids.join(following, ids["run_date"] == following["run_date_p"]).select(
        F.col("next_day").alias("run_date"), F.col("run_date_p").alias("prev_run_date"), "id"
    )
    removed = on_prev.join(ids, ["run_date", "id"], "left_anti").select(
        "run_date", "prev_run_date", "id", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def breed_change_log(landing: DataFrame) -> DataFrame:
    """Declared fields that changed since each breed's previous (unambiguous) day.

    A day on which an id has several different records is a conflict: it is
    neither compared nor used as a previous state. Whether a day has one
    distinct record is decided by comparing the least and greatest record
    struct of the day, a single partial aggregate.
    """
    rec = F.struct(*[F.col(f) for f in RECORD_FIELDS])
    per_day = (
        landing.select("run_date", blank_to_null("id").alias("_key"), rec.alias("rec"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key", "run_date")
        .agg(F.min("rec").alias("lo"), F.max("rec").alias("hi"))
        .where(F.col("lo").eqNullSafe(F.col("hi")))
    )
    w = Window.partitionBy("_key").orderBy("run_date")
    with_prev = per_day.select(
        "_key",
        "run_date",
        F.col("lo").alias("cur"),
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag("lo").over(w).alias("prev"),
    ).where(F.col("prev_run_date").isNotNull())
    changed = F.filter(
        F.array(
            *[
                F.when(_null_safe_differs(F.col("cur")[f], F.col("prev")[f]), F.lit(f))
                for f in RECORD_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return with_prev.select(
        F.col("_key").alias("id"), "run_date", "prev_run_date", F.explode(changed).alias("field")
    )


def breed_presence_spans(landing: DataFrame) -> DataFrame:
    """Per id: first and last day seen, days present, absence gaps, presence on the newest day."""
    ids = _snapshot_ids(landing)
    days = _snapshot_days(landing).select("run_date", "day_index")
    last_index = days.agg(F.max("day_index")).scalar()
    indexed = ids.join(days, "run_date")
    w = Window.partitionBy("id").orderBy("day_index")
    gaps = indexed.withColumn("_gap", (F.col("day_index") - F.lag("day_index").over(w)) > 1)
    return gaps.groupBy("id").agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count(F.lit(1)).cast("long").alias("n_snapshots"),
        F.count_if(F.col("_gap")).cast("long").alias("n_gaps"),
        (F.max("day_index") == last_index).alias("in_latest"),
    )


SCD2_TRACKED = (
    "breed_name",
    "breed_group",
    "life_span_min_years",
    "life_span_max_years",
    "weight_min_kg",
    "weight_max_kg",
    "height_metric_min",
    "height_metric_max",
    "weight_class",
)


def _kept_days(history: DataFrame) -> DataFrame:
    """``(breed_id, run_date, t)``: the tracked tuple of each id on each day
    where it has exactly one distinct tuple (other days are ignored)."""
    tracked = F.struct(*[F.col(c) for c in SCD2_TRACKED])
    return (
        history.where(F.col("breed_id").isNotNull())
        .select("breed_id", "run_date", tracked.alias("t"))
        .groupBy("breed_id", "run_date")
        .agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
        .where(F.col("lo").eqNullSafe(F.col("hi")))
        .select("breed_id", "run_date", F.col("lo").alias("t"))
    )


def weight_class_changes(history: DataFrame) -> DataFrame:
    """Breeds whose weight class differs from their previous unambiguous day.

    Days are those kept by the version history (one distinct tracked tuple
    for the id that day); a change to or from no class counts.
    """
    per_day = _kept_days(history)
    w = Window.partitionBy("breed_id").orderBy("run_date")
    with_prev = per_day.select(
        "breed_id",
        "run_date",
        F.lag("run_date").over(w).alias("prev_run_date"),
        F.lag(F.col("t.weight_class")).over(w).alias("from_class"),
        F.col("t.weight_class").alias("to_class"),
    )
    return with_prev.where(F.col("prev_run_date").isNotNull() & ~F.col("from_class").eqNullSafe(F.col("to_class")))


def breed_group_trend(history: DataFrame) -> DataFrame:
    """Per snapshot day and breed group (NULL is a group): rows and share of the day's rows."""
    counts = history.groupBy("run_date", "breed_group").agg(F.count(F.lit(1)).cast("long").alias("breed_count"))
    day_total = F.sum("breed_count").over(Window.partitionBy("run_date"))
    return counts.select(
        "run_date",
        "breed_group",
        "breed_count",
        round_half_away(F.lit(100.0) * F.col("breed_count") / day_total, 1).alias("pct_of_day"),
    )


def breed_scd2_history(history: DataFrame) -> DataFrame:
    """Versions of each breed's tracked attributes with the days each version held.

    Days with several different tracked tuples for an id are ignored. A new
    version starts when the tuple differs from the id's previous kept day;
    absence in between does not split a version.
    """
    latest_day = history.agg(F.max("run_date")).scalar()
    per_day = _kept_days(history)
    w = Window.partitionBy("breed_id").orderBy("run_date")
    starts = per_day.withColumn(
        "_new", F.coalesce(_null_safe_differs(F.col("t"), F.lag("t").over(w)), F.lit(True)).cast("int")
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = starts.groupBy("breed_id", "_version").agg(
        F.min("run_date").alias("valid_from"),
        F.max("run_date").alias("valid_to"),
        F.first("t").alias("t"),
    )
    return versions.select(
        "breed_id",
        "valid_from",
        "valid_to",
        *[F.col("t")[c].alias(c) for c in SCD2_TRACKED],
        (F.col("valid_to") == latest_day).alias("is_current"),
    )


DIMENSION_VALUES = (
    "breed_name",
    "breed_group",
    "weight_class",
    "weight_avg_kg",
    "height_avg_cm",
    "life_span_avg_years",
)


def dimension_candidates(history_days: DataFrame) -> DataFrame:
    """Per breed id, its newest row among the given staged days, with first day seen."""
    return (
        history_days.where(F.col("breed_id").isNotNull())
        .groupBy("breed_id")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in DIMENSION_VALUES]), F.struct("run_date", "source_file")
            ).alias("v"),
            F.max("run_date").alias("last_run_date"),
            F.min("run_date").alias("first_run_date"),
        )
        .select("breed_id", *[F.col("v")[c].alias(c) for c in DIMENSION_VALUES], "first_run_date", "last_run_date")
    )


def merge_dimension(current: DataFrame, pending_days: DataFrame) -> DataFrame:
    """Upsert staged days into the current-state table, as if applied day by day.

    Applying days in ascending order leaves, per id, the values of its
    newest day and its earliest first day; that is what is computed here in
    one pass over the current table and the pending days, so applying a day
    again changes nothing.
    """
    incoming = dimension_candidates(pending_days).select(
        "breed_id", *DIMENSION_VALUES, "first_run_date", "last_run_date", F.lit(1).alias("_src")
    )
    kept = current.select("breed_id", *DIMENSION_VALUES, "first_run_date", "last_run_date", F.lit(0).alias("_src"))
    both = kept.unionByName(incoming)
    return both.groupBy("breed_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in DIMENSION_VALUES]), F.struct("last_run_date", "_src")).alias("v"),
        F.min("first_run_date").alias("first_run_date"),
        F.max("last_run_date").alias("last_run_date"),
    ).select("breed_id", *[F.col("v")[c].alias(c) for c in DIMENSION_VALUES], "first_run_date", "last_run_date")


def snapshot_quality_trend(history: DataFrame) -> DataFrame:
    """Per snapshot day, the counts that would fail the staging checks."""
    per_day = history.groupBy("run_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(F.col("breed_id").isNull()).cast("long").alias("n_null_ids"),
        F.count_if(F.col("breed_name").isNull()).cast("long").alias("n_null_names"),
        F.count_if(inverted_condition(RANGE_PAIRS)).cast("long").alias("n_inverted"),
        F.count_if(~F.col("cast_ok")).cast("long").alias("n_cast_failures"),
        F.count_if(F.col("weight_class").isNull()).cast("long").alias("n_unclassified"),
    )
    dups = (
        history.where(F.col("breed_id").isNotNull())
        .groupBy("run_date", "breed_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_date")
        .agg(F.count_if(F.col("_n") > 1).cast("long").alias("n_duplicate_ids"))
    )
    return per_day.join(dups, "run_date", "left").select(
        "run_date",
        "n_rows",
        F.coalesce("n_duplicate_ids", F.lit(0)).cast("long").alias("n_duplicate_ids"),
        "n_null_ids",
        "n_null_names",
        "n_inverted",
        "n_cast_failures",
        "n_unclassified",
    )


def weight_class_trend(history: DataFrame) -> DataFrame:
    """Per snapshot day and weight class: rows and share of the day's classified rows."""
    counts = (
        history.where(F.col("weight_class").isNotNull())
        .groupBy("run_date", "weight_class")
        .agg(F.count(F.lit(1)).cast("long").alias("breed_count"))
    )
    day_total = F.sum("breed_count").over(Window.partitionBy("run_date"))
    return counts.select(
        "run_date",
        "weight_class",
        band_ordinal("weight_class").alias("weight_rank"),
        "breed_count",
        round_half_away(F.lit(100.0) * F.col("breed_count") / day_total, 1).alias("pct_of_day"),
    )


def height_lifespan_correlation_history(history: DataFrame) -> DataFrame:
    """Height against life-span correlation for every snapshot day."""
    complete = F.col("height_avg_cm").isNotNull() & F.col("life_span_avg_years").isNotNull()
    x = F.when(complete, F.col("height_avg_cm"))
    y = F.when(complete, F.col("life_span_avg_years"))
    per_day = history.select("run_date", x.alias("_x"), y.alias("_y"), complete.alias("_c"))
    n_col, r_col = pearson_columns("_x", "_y")
    return per_day.groupBy("run_date").agg(
        F.count_if(F.col("_c")).cast("long").alias("n_breeds"),
        r_col,
    ).select("run_date", "n_breeds", round_half_away("_r", 3).alias("pearson_r"))


CAST_FIELDS = ("id", "image.width", "image.height")


def cast_failures_quarantine(landing: DataFrame) -> DataFrame:
    """Every landed value, on any day, that a strict integer cast would refuse."""
    failures = [
        F.when(int_cast_fails(f), F.struct(F.lit(f).alias("field"), F.col(f).alias("value"))) for f in CAST_FIELDS
    ]
    failures.append(
        F.when(
            range_part_fails("life_span", 1) | range_part_fails("life_span", 2),
            F.struct(F.lit("life_span").alias("field"), F.col("life_span").alias("value")),
        )
    )
    found = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return landing.select("source_file", "run_date", "id", F.explode(found).alias("f")).select(
        "source_file", "run_date", "id", F.col("f.field").alias("field"), F.col("f.value").alias("value")
    )


_SEXES = ("male", "female")
_MEASURES = (("weight_kg", "weight.metric"), ("height_cm", "height.metric"))


def _numbers(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(MEASURE_NUMBER), 0), lambda x: x.cast("double"))


def sex_specific_ranges(latest_records: DataFrame) -> DataFrame:
    """Male and female measurement ranges kept apart; ``all`` when a text has none.

    Each ``;``-separated segment labelled ``male:`` or ``female:`` gives its
    own row; a text without such a segment gives one row over the whole
    text. Segments without numbers give no row.
    """
    rows = []
    for measure, src in _MEASURES:
        text = blank_to_null(src)
        segments = F.transform(
            F.split(text, ";", -1),
            lambda s: F.struct(
                F.lower(unicode_trim(F.substring_index(s, ":", 1))).alias("label"),
                (F.instr(s, ":") > 0).alias("has_label"),
                _numbers(F.substr(s, F.instr(s, ":") + 1)).alias("nums"),
            ),
        )
        sexed = F.filter(segments, lambda s: s["has_label"] & s["label"].isin(list(_SEXES)))
        whole = F.array(F.struct(F.lit("all").alias("label"), F.lit(True).alias("has_label"), _numbers(text).alias("nums")))
        chosen = F.when(F.size(sexed) > 0, sexed).otherwise(F.when(text.isNotNull(), whole))
        rows.append(
            latest_records.select(
                strict_int("id", "id").alias("breed_id"),
                F.lit(measure).alias("measure"),
                F.explode(F.filter(chosen, lambda s: F.size(s["nums"]) > 0)).alias("s"),
            )
        )
    out = rows[0].unionByName(rows[1])
    return out.select(
        "breed_id",
        "measure",
        F.col("s.label").alias("sex"),
        F.array_min("s.nums").alias("min_value"),
        F.array_max("s.nums").alias("max_value"),
    )


COMPLETENESS_FIELDS = (*TEXT_FIELDS, "weight.imperial", "weight.metric", "height.imperial", "height.metric", "image.url")


def field_completeness(landing: DataFrame) -> DataFrame:
    """Per snapshot day and field: rows, NULLs, blanks and the missing share, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(COMPLETENESS_FIELDS):
        aggs += [F.count_if(F.col(f).isNull()).alias(f"_null{i}"), F.count_if(is_blank(f)).alias(f"_blank{i}")]
    per_day = landing.groupBy("run_date").agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.col(f"_null{i}").cast("long").alias("n_null"),
                    F.col(f"_blank{i}").cast("long").alias("n_blank"),
                )
                for i, f in enumerate(COMPLETENESS_FIELDS)
            ]
        )
    )
    return per_day.select("run_date", F.col("_rows").cast("long").alias("n_rows"), stacked).select(
        "run_date",
        "field",
        "n_rows",
        "n_null",
        "n_blank",
        ((F.col("n_null") + F.col("n_blank")) / F.col("n_rows")).alias("share_missing"),
    )


def snapshot_inventory(records: DataFrame) -> DataFrame:
    """Per day found in the raw store: snapshot files, records, distinct ids, stray rows."""
    real = F.col("source_file").endswith("/breeds.json")
    dated = records.select(
        partition_value("source_file").alias("run_date"), "source_file", "id", real.alias("_real")
    )
    return dated.groupBy("run_date").agg(
        F.count_distinct(F.when(F.col("_real"), F.col("source_file"))).cast("long").alias("n_files"),
        F.count_if(F.col("_real")).cast("long").alias("n_records"),
        F.count_distinct(F.when(F.col("_real"), F.col("id"))).cast("long").alias("n_distinct_ids"),
        F.count_if(~F.col("_real")).cast("long").alias("n_stray_rows"),
    )


# ---------------------------------------------------------------------------
# Current-state dimension, maintained by merging staged days
# ---------------------------------------------------------------------------

DIMENSION_TARGET = "current"
DIMENSION_LAYER = "dimension"


def _empty_dimension(history: DataFrame) -> DataFrame:
    return history.where(F.lit(False)).select(
        "breed_id", *DIMENSION_VALUES, F.col("run_date").alias("first_run_date"), F.col("run_date").alias("last_run_date")
    )


def apply_pending_days(spark: SparkSession, history: DataFrame, root: str) -> int:
    """Merge every staged day not yet applied into the stored dimension.

    The dimension and the list of applied days are published together as
    one version, so a stopped run leaves the previous version in place and
    the next run resumes from the last applied day; days already applied
    are skipped, so re-applying a snapshot is a no-op. Returns the number
    of days applied.
    """
    current = current_layer_version(spark, root, DIMENSION_TARGET, DIMENSION_LAYER)
    if current is None:
        dim = _empty_dimension(history)
        applied = history.where(F.lit(False)).select("run_date")
    else:
        dim = layer_scan(spark, root, DIMENSION_TARGET, DIMENSION_LAYER, "breed_dimension")
        applied = layer_scan(spark, root, DIMENSION_TARGET, DIMENSION_LAYER, "applied_days")
    pending = history.join(applied, "run_date", "left_anti")
    new_days = pending.select("run_date").distinct()
    n_new = new_days.count()
    if n_new == 0:
        return 0
    publish_layer(
        spark,
        {
            "breed_dimension": merge_dimension(dim, pending),
            "applied_days": applied.unionByName(new_days).distinct(),
        },
        root,
        DIMENSION_TARGET,
        DIMENSION_LAYER,
    )
    return n_new


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The stored dimension with ``is_current`` against the newest applied day."""
    dim = layer_scan(spark, root, DIMENSION_TARGET, DIMENSION_LAYER, "breed_dimension")
    applied = layer_scan(spark, root, DIMENSION_TARGET, DIMENSION_LAYER, "applied_days")
    newest = applied.agg(F.max("run_date")).scalar()
    return dim.select(
        "breed_id",
        *DIMENSION_VALUES,
        "first_run_date",
        "last_run_date",
        (F.col("last_run_date") == newest).alias("is_current"),
    )
