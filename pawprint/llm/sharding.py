"""Assignment of records to weighted shards by rendezvous hashing.

Every shard bids for every record with a number drawn from the hash of record
key and shard; the highest bid wins. A new shard therefore takes records only
into itself, and a shard's expected part follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawprint.llm.numbering import running_total


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Shard 0 to ``len(weights) - 1`` of a record key; weights must be positive.

    Null keys count as one key, and equal keys always share a shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shard weights must be positive")
    text = F.coalesce(F.concat(F.lit("k"), (F.col(key) if isinstance(key, str) else key).cast("string")), F.lit("null"))

    def bid(shard: int, weight: float) -> Column:
        # 53 bits of the hash as a fraction strictly between 0 and 1.
        drawn = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / float(2**53)
        return F.struct((F.lit(float(weight)) / -F.log(drawn)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def shard_rows(df: DataFrame, key: str, weights: Sequence[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each row's ``shard`` by ``key`` and its ``slot``, numbered without gaps from 0 per shard.

    Slots follow a hash of the whole row, so a rerun gives the same slots.
    Exact repeats of a row take neighbouring slots. Columns named like
    ``shard`` or ``slot`` are replaced. All column types must be comparable.
    """
    columns = [c for c in df.columns if c not in (shard, slot)]
    placed = df.select(*columns, rendezvous_shard(key, weights).alias(shard))
    repeats = placed.groupBy(*columns, shard).agg(F.count(F.lit(1)).alias("_repeats"))
    numbered = running_total(
        repeats.withColumn("_hash", F.xxhash64(*columns)), shard, "_hash", columns, "_repeats", "_first"
    )
    copies = F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_repeats") - 1))
    return numbered.select(*columns, shard, copies.alias(slot))
