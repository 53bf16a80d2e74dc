"""The cleaned history as a lasting table that only stages days whose records changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.multisets import group_marks
from ..sources.day_table import DayTable
from .staging import STAGING_RULES, stage_records


def history_table(landed: DataFrame, root: str) -> DayTable:
    """The table of cleaned days under ``root``, shaped for ``landed`` records."""
    schema = stage_records(landed, strict=False).schema
    return DayTable(root, T.StructType([T.StructField(f.name, f.dataType) for f in schema]))


def refresh_staged_history(landed: DataFrame, root: str) -> list[str]:
    """Bring the table of cleaned days up to date; returns the days staged.

    A day is staged when it is new or its landed rows differ from those it was
    staged from, compared with all columns and repeats, in any order. Days
    without landed rows are removed. All changes of a run appear at once; a
    stopped run changes nothing, and the next one does its work again. Marks
    are taken before rows are staged, so records that arrive in between are
    noticed by the next run.
    """
    spark = landed.sparkSession
    table = history_table(landed, root)
    # One row per day.
    marks = {r.run_date: f"{STAGING_RULES}:{r.mark}" for r in group_marks(landed, "run_date").collect()}
    stored = table.marks(spark)
    changed = sorted(day for day, mark in marks.items() if stored.get(day) != mark)
    rows = stage_records(landed.where(F.col("run_date").isin(changed)), strict=False) if changed else landed
    # Each task writes the days it has read: long texts are never shuffled.
    table.replace(spark, rows, {day: marks[day] for day in changed}, stored.keys() - marks.keys())
    return changed


def read_staged_history(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Every cleaned day as last refreshed, with the columns of ``staged_history``."""
    return history_table(landed, root).read(spark)
