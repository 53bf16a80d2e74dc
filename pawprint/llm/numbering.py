"""Running totals over very large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def running_total(df: DataFrame, group: str, order_hash: str, ties: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the rows of the same ``group``
    before each row, in order of the 64-bit hash ``order_hash``, then ``ties``.

    Hashes spread evenly, so their highest bits cut each group into equal
    ranges. Ranges are summed first; within a range a window adds up the rows.
    """
    bucket = F.shiftrightunsigned(order_hash, 64 - BUCKET_BITS)
    rows = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, "_bucket")
        .agg(F.sum(amount).alias("_sum"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    # Hashes compare as unsigned numbers: within a bucket the sign bit is the same.
    inside = (
        Window.partitionBy(group, "_bucket").orderBy(order_hash, *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
        .withColumn(out, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_group", "_at", "_offset", "_inside")
    )
