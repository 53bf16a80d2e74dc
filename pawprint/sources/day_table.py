"""Lasting tables of dated rows, replaced day by day.

A run writes the days it replaces into a version folder of its own and then
appends one commit file that names them. Readers take each day from the newest
commit that mentions it, so a run stopped at any point before its commit
changes nothing, and a reader never sees half a day. Nothing is deleted:
versions that no commit needs any more can be expired by a retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .store import read_or_empty

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("version", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("mark", T.StringType()),
        T.StructField("removed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class DayTable:
    """A table under ``root`` whose text column ``day`` says which day a row belongs to.

    Each stored day carries a ``mark``, free text for its writer, such as a
    fingerprint of the rows it was made from. One writer at a time is assumed.
    The list of days passes through the driver, never their rows.
    """

    root: str
    schema: T.StructType
    day: str = "run_date"

    def commits(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.root}/_commits", COMMIT_SCHEMA)

    def stored_days(self, spark: SparkSession) -> dict[str, tuple[str, str]]:
        """Version and mark of every day the table holds."""
        newest = F.max_by(F.struct("version", "mark", "removed"), F.struct("sequence", "version")).alias("last")
        days = self.commits(spark).groupBy("day").agg(newest).where("NOT last.removed")
        return {r.day: (r.last.version, r.last.mark) for r in days.collect()}

    def marks(self, spark: SparkSession) -> dict[str, str]:
        """The mark of every day the table holds."""
        return {day: mark for day, (_, mark) in self.stored_days(spark).items()}

    def read(self, spark: SparkSession, days: Iterable[str] | None = None) -> DataFrame:
        """The whole table, or the given days of it; only their folders are read."""
        wanted = None if days is None else set(days)
        live = {d: v for d, (v, _) in self.stored_days(spark).items() if wanted is None or d in wanted}
        if not live:
            return spark.createDataFrame([], self.schema)
        fields = [f for f in self.schema.fields if f.name != self.day]
        stored = T.StructType([*fields, T.StructField("version", T.StringType()), T.StructField(self.day, T.StringType())])
        # The file layout stores an empty text as NULL.
        day = F.coalesce(self.day, F.lit(""))
        rows = (
            spark.read.schema(stored)
            .option("basePath", f"{self.root}/data")
            .parquet(*[f"{self.root}/data/version={v}" for v in sorted(set(live.values()))])
            .where(F.concat("version", F.lit("/"), day).isin([f"{v}/{d}" for d, v in live.items()]))
        )
        return rows.withColumn(self.day, day).select(*self.schema.fieldNames())

    def replace(
        self, spark: SparkSession, rows: DataFrame | None, marks: Mapping[str, str], removed: Iterable[str] = ()
    ) -> None:
        """Replace the days of ``marks`` by their ``rows`` and drop the ``removed`` ones, all at once.

        ``rows`` must hold all rows of those days and no others.
        """
        version = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        last = self.commits(spark).agg(F.max("sequence")).first()[0] or 0
        if marks:
            # Days are kept for long and hold long texts, which zstd packs far tighter than the default.
            days = rows.select(*self.schema.fieldNames()).write.partitionBy(self.day)
            days.parquet(f"{self.root}/data/version={version}", compression="zstd")
        entries = [(last + 1, version, day, mark, False) for day, mark in marks.items()]
        entries += [(last + 1, version, day, None, True) for day in removed]
        if entries:
            spark.createDataFrame(entries, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
