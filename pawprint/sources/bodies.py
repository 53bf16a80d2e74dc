"""A snapshot store that keeps each distinct body once.

Catalogues often stay the same for days, and feeds repeat each other. Bodies
are stored under their SHA-256, next to an index of the feeds and days that use
them; both together give every snapshot back.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import broadcast_if_small
from .store import layer_scan, materialize, publish_layer, read_or_empty

BODY_SCHEMA = T.StructType([T.StructField("content_sha256", T.StringType()), T.StructField("content", T.StringType())])
# The index is published as a whole, under these names.
INDEX = ("current", "index", "snapshots")


def compact_snapshots(stored: DataFrame, root: str) -> DataFrame:
    """Bring the store under ``root`` in line with ``stored`` snapshots and return its bodies.

    Only bodies never seen before are written. The new index is published at
    once after them, and a check of all bodies against it comes first, so a
    stopped or failed run leaves the earlier index in place. A second run
    writes no body. Bodies that no snapshot uses any more are absent from what
    is read; their files can be expired.
    """
    spark = stored.sparkSession
    work = f"{root}/_work/{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    index = materialize(stored.select("feed", "run_date", F.sha2("content", 256).alias("content_sha256")), f"{work}/index")
    known = _bodies(spark, root).select("content_sha256")
    # One snapshot gives each new body; bodies themselves are never shuffled or compared.
    chosen = index.join(known, "content_sha256", "left_anti").groupBy("content_sha256").agg(F.min(F.struct("feed", "run_date")).alias("from"))
    chosen = materialize(chosen.select("content_sha256", "from.feed", "from.run_date"), f"{work}/new_bodies")
    new = stored.join(broadcast_if_small(chosen), ["feed", "run_date"]).select("content_sha256", "content")
    if chosen.limit(1).count():
        new.write.mode("append").parquet(f"{root}/bodies")
    verify(_bodies(spark, root), index)
    publish_layer(spark, {INDEX[2]: index}, root, *INDEX[:2])
    return stored_bodies(spark, root)


def verify(bodies: DataFrame, index: DataFrame) -> None:
    """Raise ValueError unless every indexed snapshot can be restored from an undamaged body."""
    whole = bodies.where(F.sha2("content", 256) == F.col("content_sha256")).select("content_sha256")
    lost = index.join(whole, "content_sha256", "left_anti").count()
    if lost:
        raise ValueError(f"{lost} snapshots can't be restored from the stored bodies")


def _bodies(spark: SparkSession, root: str) -> DataFrame:
    """All bodies ever written; a run stopped before its index may have left one twice."""
    return read_or_empty(spark, f"{root}/bodies", BODY_SCHEMA)


def stored_bodies(spark: SparkSession, root: str) -> DataFrame:
    """(content_sha256, content, n_snapshots, first_run_date, last_run_date) of every body in use."""
    uses = layer_scan(spark, root, *INDEX).groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date")
    )
    return _once(_bodies(spark, root)).join(uses, "content_sha256").select("content_sha256", "content", *uses.columns[1:])


def restored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """(feed, run_date, content) of every indexed snapshot, as it was stored."""
    return layer_scan(spark, root, *INDEX).join(_once(_bodies(spark, root)), "content_sha256").select("feed", "run_date", "content")


def _once(bodies: DataFrame) -> DataFrame:
    return bodies.dropDuplicates(["content_sha256"])
