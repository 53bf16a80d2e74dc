"""Join-shaped operators: skew-aware lookups, NULL-aware NOT IN, tagged unions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup key is "hot" when it holds more than this share of the probe rows;
# there can be at most 1 / HOT_SHARE such keys, so their lookup rows are
# small enough to broadcast whatever the data size.
HOT_SHARE = 1.0 / 20_000
HOT_FLOOR_ROWS = 100_000


# Largest id table marked for broadcast after counting it (a few tens of MB).
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a bounded count shows at most ``max_rows``
    rows; otherwise unchanged, so the join falls back to a shuffle join.

    Used for id tables (days, winning payload ids) whose size depends on the
    batch, so that the large side of the join is neither shuffled nor, for a
    partitioned table, read beyond the partitions the ids name.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Most partition values turned into a static partition filter.
MAX_PARTITION_VALUES = 100_000


def restrict_to_values(df: DataFrame, col: str, values: DataFrame, max_values: int = MAX_PARTITION_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the distinct ``values[col]``.

    When there are at most ``max_values`` of them (a bounded count), they
    become a literal ``IN`` list, which Spark applies as a partition filter
    at planning time, so unlisted partitions of a partitioned table are
    never listed or read. Beyond the bound it is a semi join.
    """
    distinct = values.select(col).distinct()
    picked = distinct.limit(max_values + 1).collect()
    if len(picked) <= max_values:
        listed = [r[0] for r in picked if r[0] is not None]
        return df.where(F.col(col).isin(listed)) if listed else df.where(F.lit(False))
    return df.join(distinct, col, "left_semi")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right["_lk_" + k])
        cond = c if cond is None else cond & c
    return cond


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match each other; keys appear once."""
    renamed = right.select(*[F.col(k).alias("_lk_" + k) for k in keys], *[c for c in right.columns if c not in keys])
    joined = left.join(renamed, _null_safe_on(left, renamed, keys), how)
    return joined.drop(*["_lk_" + k for k in keys])


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    total: int,
    largest: int | None = None,
    hot_floor_rows: int = HOT_FLOOR_ROWS,
) -> DataFrame:
    """Inner-join ``probe`` to ``lookup`` (unique on ``keys``), NULL keys equal.

    ``lookup[weight]`` is the number of probe rows holding each key,
    ``total`` their sum and ``largest`` their maximum (when known). Keys above the hot threshold are few by
    construction and are broadcast, so their probe rows never shuffle; the
    remaining keys are shuffle-joined, and no join partition holds more than
    the threshold's worth of rows for one key.
    """
    threshold = max(hot_floor_rows, math.ceil(total * HOT_SHARE))
    renamed = lookup.select(*[F.col(k).alias("_lk_" + k) for k in keys], *[c for c in lookup.columns if c not in keys])
    hot = renamed.where(F.col(weight) > threshold)
    cold = renamed.where(F.col(weight) <= threshold)
    value_cols = [c for c in lookup.columns if c not in keys]
    out_cols = [*probe.columns, *[c for c in value_cols if c not in probe.columns]]

    if total <= threshold or (largest is not None and largest <= threshold):
        # No key is hot; a single join, broadcast at runtime by AQE when small.
        return probe.join(renamed, _null_safe_on(probe, renamed, keys), "inner").select(*out_cols)
    hot_rows = probe.join(F.broadcast(hot), _null_safe_on(probe, hot, keys), "inner").select(*out_cols)
    # Probe rows of hot keys are removed by a broadcast anti join before the shuffle.
    hot_keys = hot.select(*["_lk_" + k for k in keys])
    cold_probe = probe.join(F.broadcast(hot_keys), _null_safe_on(probe, hot_keys, keys), "left_anti")
    cold_rows = cold_probe.join(cold, _null_safe_on(cold_probe, cold, keys), "inner").select(*out_cols)
    return hot_rows.unionByName(cold_rows)


def keys_not_in(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str | None = None,
    hot_floor_rows: int = HOT_FLOOR_ROWS,
) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``, SQL style.

    If ``right`` holds any NULL key, nothing is returned; a NULL left key is
    kept only when ``right`` is empty. Duplicated left rows stay.

    The NULL rules come from one-row scalar subqueries, and NULL left keys
    are decided by them alone, never joined. Non-NULL keys are anti-joined
    against the de-duplicated right keys (de-duplicated map-side first).
    Left keys holding more than max(``hot_floor_rows``, 1/20000 of the left
    rows) are few by construction; whether they occur on the right is
    settled on the keys alone, and their rows are kept or dropped by a
    broadcast join, so a key holding a third of all rows never lands in one
    shuffle partition.
    """
    rk = right_key or left_key
    right_keys = right.select(F.col(rk).alias("_rk"))
    n_right = right_keys.agg(F.count(F.lit(1))).scalar()
    n_right_null = right_keys.agg(F.count_if(F.col("_rk").isNull())).scalar()
    distinct_keys = right_keys.where(F.col("_rk").isNotNull()).distinct()
    keyed = left.where(F.col(left_key).isNotNull())
    null_keyed = left.where(F.col(left_key).isNull() & (n_right == F.lit(0)))

    total = keyed.count()
    threshold = max(hot_floor_rows, math.ceil(total * HOT_SHARE))
    if total <= threshold:
        anti = keyed.join(distinct_keys, keyed[left_key] == distinct_keys["_rk"], "left_anti")
    else:
        counts = keyed.groupBy(F.col(left_key).alias("_hk")).agg(F.count(F.lit(1)).alias("_n"))
        hot = counts.where(F.col("_n") > threshold).select("_hk")
        hot_absent = hot.join(distinct_keys, hot["_hk"] == distinct_keys["_rk"], "left_anti")
        hot_kept = keyed.join(F.broadcast(hot_absent), keyed[left_key] == hot_absent["_hk"], "left_semi")
        cold = keyed.join(F.broadcast(hot), keyed[left_key] == hot["_hk"], "left_anti")
        cold_kept = cold.join(distinct_keys, cold[left_key] == distinct_keys["_rk"], "left_anti")
        anti = hot_kept.unionByName(cold_kept)
    kept = anti.where(n_right_null == F.lit(0))
    return kept.unionByName(null_keyed)


def tagged_union(frames_by_tag: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """``UNION ALL`` of the frames, each labelled with its tag in ``tag_col``."""
    out = None
    for tag, frame in frames_by_tag.items():
        labelled = frame.withColumn(tag_col, F.lit(tag))
        out = labelled if out is None else out.unionByName(labelled)
    return out
