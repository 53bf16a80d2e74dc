"""Competition ranking (1, 1, 3) without moving every row to one partition.

A plain ``rank().over(Window.orderBy(...))`` sends the whole input through a
single task. Here the rank is computed over the table of distinct values
instead, and joined back:

1. count rows per distinct value (map-side partial aggregation, so a value
   held by a third of all rows costs one partial row per task);
2. when there are many distinct values, cut the value range into buckets
   of similar size with approximate quantiles, so that the running sums
   below run in parallel, one window partition per bucket;
3. ``rank(v) = 1 + rows in earlier buckets + rows with a greater value in
   the same bucket`` (an exclusive running sum of counts);
4. join the ranks back on the value, broadcasting the ranks of hot values
   (there are provably few of them) and shuffle-joining the rest.

The same machinery ranks within groups by adding the group keys to every
step; a very large group is split over the value buckets like the whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import HOT_FLOOR_ROWS, lookup_join, null_safe_join

# Distinct values per running-sum window partition before the value range is
# split into buckets.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 20_000


def _value_buckets(counts: DataFrame, by: str, n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = sorted({float(c) for c in counts.approxQuantile(by, probs, 0.25 / n_buckets) if not math.isnan(c)})
    splits = [-math.inf, *[c for c in cuts if math.isfinite(c)], math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(counts.withColumn("_v", F.col(by).cast("double"))).drop("_v")


def _exclusive_running_sum(col: str, partition: list[str], order: Column) -> Column:
    window = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col).over(window), F.lit(0))


def competition_rank(
    df: DataFrame,
    by: str,
    out: str = "rank",
    descending: bool = True,
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = ROWS_PER_BUCKET,
    hot_floor_rows: int = HOT_FLOOR_ROWS,
) -> DataFrame:
    """Add ``out`` = 1 + number of rows (in the same group) with a strictly
    greater ``by`` (strictly smaller when ``descending`` is false).

    Rows with a NULL ``by`` are dropped, as they have no rank. NULL group
    keys form their own group. ``by`` must be numeric.

    The table of distinct values is checkpointed (to the session's
    checkpoint folder) because it is read several times: for its size, its
    quantiles, the running sums and the hot-value split.
    """
    keys = list(partition_by)
    ranked_rows = df.where(F.col(by).isNotNull())
    counts = ranked_rows.groupBy(*keys, by).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    stats = counts.agg(
        F.count(F.lit(1)).alias("d"), F.sum("_n").alias("t"), F.max("_n").alias("m")
    ).first()
    n_distinct, total, largest = int(stats.d or 0), int(stats.t or 0), int(stats.m or 0)
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(n_distinct / rows_per_bucket)))
    order_value = F.col(by).desc() if descending else F.col(by).asc()

    if n_buckets == 1:
        # Few distinct values: one running sum per group over the counts table.
        ranks = counts.withColumn("_before", _exclusive_running_sum("_n", keys, order_value)).select(
            *keys, by, "_n", (F.lit(1) + F.col("_before")).cast("long").alias(out)
        )
    else:
        bucketed = _value_buckets(counts, by, n_buckets)
        # Value buckets are ascending in the value; a descending rank walks them backwards.
        order_bucket = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
        offsets = (
            bucketed.groupBy(*keys, "_bucket")
            .agg(F.sum("_n").alias("_bucket_n"))
            .withColumn("_offset", _exclusive_running_sum("_bucket_n", keys, order_bucket))
            .drop("_bucket_n")
        )
        local = bucketed.withColumn("_before", _exclusive_running_sum("_n", [*keys, "_bucket"], order_value))
        # offsets has one row per (group, bucket): at most MAX_BUCKETS per group.
        ranks = null_safe_join(local, offsets, [*keys, "_bucket"]).select(
            *keys, by, "_n", (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias(out)
        )
    joined = lookup_join(
        ranked_rows, ranks, [*keys, by], weight="_n", total=total, largest=largest, hot_floor_rows=hot_floor_rows
    )
    return joined.drop("_n")


def top_with_ties(ranked: DataFrame, rank_col: str, k: int = 1) -> DataFrame:
    """Rows whose competition rank is at most ``k``; every tie is kept."""
    return ranked.where(F.col(rank_col) <= F.lit(k))
