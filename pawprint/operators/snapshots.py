"""Snapshot selection over a table that holds many dated snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_snapshot(df: DataFrame, by: str = "run_date") -> DataFrame:
    """Rows whose ``by`` equals the table-wide greatest value.

    This is not latest-per-key: an entity absent from the newest snapshot
    disappears. The comparison is an uncorrelated scalar subquery, so on a
    table partitioned by ``by`` it prunes to one partition, and later casts
    only ever see the newest snapshot's rows.
    """
    return df.where(F.col(by) == df.agg(F.max(by)).scalar())


def snapshot_as_of(df: DataFrame, as_of: str, by: str = "run_date") -> DataFrame:
    """Rows of the greatest snapshot ``by`` that is not after ``as_of`` (text order)."""
    eligible = df.where(F.col(by) <= F.lit(as_of))
    return eligible.where(F.col(by) == eligible.agg(F.max(by)).scalar())
