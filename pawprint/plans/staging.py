"""Staging: clean, type, parse and classify landed catalogue records.

``stage_records`` is the one place that knows the record layout. It works
row by row with column expressions only, so it never shuffles; the newest
snapshot is chosen before it with a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import band_classify
from ..functions.numbers import (
    MEASURE_NUMBER,
    int_of_text,
    range_midpoint,
    range_part_of_text,
    strict_int_of_text,
)
from ..functions.text import blank_to_null
from ..operators.snapshots import latest_snapshot, snapshot_as_of
from ..sources.landing import landing_from_files

STAGED_COLUMNS = (
    "breed_id",
    "breed_name",
    "life_span_min_years",
    "life_span_max_years",
    "life_span_avg_years",
    "temperament",
    "origin",
    "country_code",
    "description",
    "breed_group",
    "history",
    "breed_image_id",
    "image_url",
    "image_width",
    "image_height",
    "weight_imperial_min",
    "weight_imperial_max",
    "weight_min_kg",
    "weight_max_kg",
    "height_imperial_min",
    "height_imperial_max",
    "height_metric_min",
    "height_metric_max",
    "alt_breed_code",
    "alt_breed_name",
    "run_date",
    "source_file",
    "weight_avg_kg",
    "height_avg_cm",
    "weight_class",
)

# Raise this number when a staging rule changes, so that stored days are staged again.
STAGING_RULES = 1

# Free-text measurements parsed into a least/greatest envelope.
_MEASURES = {
    "weight_imperial": ("weight.imperial", "weight_imperial_min", "weight_imperial_max"),
    "weight_metric": ("weight.metric", "weight_min_kg", "weight_max_kg"),
    "height_imperial": ("height.imperial", "height_imperial_min", "height_imperial_max"),
    "height_metric": ("height.metric", "height_metric_min", "height_metric_max"),
}

# Text fields kept under a name, trimmed and with blanks as NULL.
_TEXTS = {
    "breed_name": "name",
    "temperament": "temperament",
    "origin": "origin",
    "country_code": "country_code",
    "description": "description",
    "breed_group": "breed_group",
    "history": "history",
    "breed_image_id": "reference_image_id",
    "image_url": "image.url",
    "alt_breed_code": "venom_code",
    "alt_breed_name": "venom_name",
}


# Text fields cast to int, trimmed first: output name -> source field.
_INTS = {"breed_id": "id", "image_width": "image.width", "image_height": "image.height"}


def stage_records(landed: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn landed text records (with ``run_date``) into typed staged rows.

    One output row per input row; nothing is dropped or merged. With
    ``strict`` a non-integer id, image size or life-span part raises and
    fails the job; otherwise it becomes NULL and ``cast_ok`` is false.
    ``keep`` columns are carried along in front.

    The work is split into successive projections (trim, then split and
    extract, then cast and compare) so each trimmed value and each regex
    runs once per row; Catalyst keeps such projections apart rather than
    duplicating their expressions.
    """
    trimmed = landed.select(
        *keep,
        *[blank_to_null(src).alias("_t_" + n) for n, src in _INTS.items()],
        blank_to_null("life_span").alias("_t_life_span"),
        *[blank_to_null(src).alias(n) for n, src in _TEXTS.items()],
        *[blank_to_null(src).alias("_t_" + key) for key, (src, _, _) in _MEASURES.items()],
        "run_date",
        "source_file",
    )
    parts = trimmed.select(
        "*",
        range_part_of_text("_t_life_span", 1).alias("_t_ls1"),
        range_part_of_text("_t_life_span", 2).alias("_t_ls2"),
        *[
            F.transform(F.regexp_extract_all("_t_" + key, F.lit(MEASURE_NUMBER), 0), lambda x: x.cast("double")).alias(
                "_n_" + key
            )
            for key in _MEASURES
        ],
    )
    int_sources = {**{n: "_t_" + n for n in _INTS}, "life_span_min_years": "_t_ls1", "life_span_max_years": "_t_ls2"}
    ints = parts.select("*", *[int_of_text(t).alias("_i_" + n) for n, t in int_sources.items()])
    if strict:
        typed_ints = [strict_int_of_text(t, "_i_" + n, n).alias(n) for n, t in int_sources.items()]
        extra = []
    else:
        typed_ints = [F.col("_i_" + n).alias(n) for n in int_sources]
        failed = None
        for n, t in int_sources.items():
            f = F.col(t).isNotNull() & F.col("_i_" + n).isNull()
            failed = f if failed is None else failed | f
        extra = [(~failed).alias("cast_ok")]
    envelopes = []
    for key, (_, lo, hi) in _MEASURES.items():
        envelopes += [F.array_min("_n_" + key).alias(lo), F.array_max("_n_" + key).alias(hi)]
    typed = ints.select(*keep, *typed_ints, *list(_TEXTS), *envelopes, "run_date", "source_file", *extra)
    derived = typed.select(
        "*",
        range_midpoint("life_span_min_years", "life_span_max_years").alias("life_span_avg_years"),
        range_midpoint("weight_min_kg", "weight_max_kg").alias("weight_avg_kg"),
        range_midpoint("height_metric_min", "height_metric_max").alias("height_avg_cm"),
    )
    classified = derived.withColumn("weight_class", band_classify("weight_avg_kg", guard="weight_min_kg"))
    return classified.select(*keep, *STAGED_COLUMNS, *([] if strict else ["cast_ok"]))


def latest_snapshot_records(records: DataFrame) -> DataFrame:
    """Landed records of the table-wide newest snapshot day, before any cleaning."""
    return latest_snapshot(landing_from_files(records), "run_date")


def stage_latest_breeds(records: DataFrame) -> DataFrame:
    """Strictly typed staged rows of the newest snapshot; older snapshots are never cast."""
    return stage_records(latest_snapshot_records(records), strict=True)


def stage_latest_landed(landing: DataFrame) -> DataFrame:
    """``stage_latest_breeds`` over an already landed table (with ``run_date``)."""
    return stage_records(latest_snapshot(landing, "run_date"), strict=True)


def staged_history(records: DataFrame) -> DataFrame:
    """Every landed snapshot cleaned and typed; bad text becomes NULL with ``cast_ok`` false."""
    return stage_records(landing_from_files(records), strict=False)


def as_of_staging(records: DataFrame, as_of: str) -> DataFrame:
    """Staged rows from the newest snapshot on or before ``as_of`` (``YYYY-MM-DD``).

    Past snapshots hold text that is no integer; it becomes NULL, as in the history.
    """
    return stage_records(snapshot_as_of(landing_from_files(records), as_of), strict=False).drop("cast_ok")
