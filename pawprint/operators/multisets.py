"""Comparing tables as multisets: order is ignored, repeated rows count."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, prefix: str = "") -> Iterator[Column]:
    """Every value of a row, nested ones too, and whether each field is NULL."""
    for field in schema.fields:
        name = f"{prefix}`{field.name}`"
        yield F.col(name).isNull()
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, name + ".")
        else:
            yield F.col(name)


def group_marks(df: DataFrame, by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(by, mark): a fingerprint of the rows of each group.

    Equal marks mean equal rows in any order, with the same repeats. A mark
    is the number of rows and the sums of two 64-bit hashes of each row, so
    rows are reduced before anything is shuffled. Hash functions skip NULLs;
    hashing which fields are NULL keeps shifted values apart.
    """
    values = list(_leaves(df.select(*(columns or df.columns)).schema))
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).cast("string")
    return df.groupBy(by).agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), total(1), total(2)).alias("mark"))


def multiset_difference(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that only one side has, each with ``n_removed`` and ``n_added``.

    Rows are paired off: of five equal old rows and three equal new ones two
    count as removed. NULL equals NULL. Both sides are counted per distinct
    row in one aggregation, so no join is needed and repeats never multiply.
    """
    side = lambda df, name: df.select(*columns, F.lit(name == "old").cast("long").alias("_old"), F.lit(name == "new").cast("long").alias("_new"))
    counted = side(old, "old").unionByName(side(new, "new")).groupBy(*columns).agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    surplus = F.col("_new") - F.col("_old")
    return counted.where(surplus != 0).select(
        *columns, F.greatest(-surplus, F.lit(0)).alias("n_removed"), F.greatest(surplus, F.lit(0)).alias("n_added")
    )
