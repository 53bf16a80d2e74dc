"""Exact nearest neighbours by cosine, through a block matrix join.

Vectors are cut into blocks, and every block of queries meets every block of
candidates as one tile. A tile multiplies vectors rounded to eight bits. The
rounding errors bound how far such a product can be from the true cosine, so
pairs that can't be among the nearest are dropped safely. The others are
computed in double precision, and the best of all tiles are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and isn't zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as whole numbers up to 127, the step of each row, and each row's rounding error."""
    step = np.abs(unit).max(axis=1) / 127
    tile = np.rint(unit / step[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - tile * step[:, None], axis=1)
    return tile, step, error


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """(query, neighbour, cosine) of the k nearest in this tile, ties to the smaller id."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    tile, step, error = quantised(vectors / norms[:, None])
    query_tile, query_step, query_error = quantised(queries / query_norms[:, None])
    # Products of 8-bit numbers are exact in float32 up to 1,040 dimensions.
    kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
    right, found = tile.astype(kind).T, []
    for at in range(0, len(queries), 256):
        part = slice(at, at + 256)
        near = (query_tile[part].astype(kind) @ right) * query_step[part, None] * step
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|.
        doubt = query_error[part, None] + (1 + query_error[part, None]) * error + 1e-6
        for row, (low, high) in enumerate(zip(near - doubt, near + doubt), start=at):
            other = ids != query_ids[row]
            low = np.where(other, low, -np.inf)
            floor = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            kept = np.flatnonzero(other & (high >= floor))
            cosine = cosines(queries[row], vectors[kept])
            best = heapq.nsmallest(k, zip((-cosine).tolist(), ids[kept].tolist()))
            found += [(int(query_ids[row]), i, -c) for c, i in best]
    return found


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row; equal rows give equal values in any tile."""
    dot = (vectors * query).sum(axis=1)
    return dot / (np.sqrt((query * query).sum()) * np.sqrt((vectors * vectors).sum(axis=1)))


def nearest_neighbours(
    vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(query_id, rank, key, score) of the ``k`` nearest other rows of every query row.

    Nearness is the cosine in double precision, largest first, ties to the
    smaller key. Rows whose key or vector is null, or whose vector is zero,
    empty or has a null or non-finite component, take no part. Vectors are
    compared with those of the same length only. A query doesn't find rows
    with its own key, and exact repeats of a row count once. Fewer candidates
    than ``k`` are all returned.
    """
    rows = vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dims"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    # Repeats would fall into one tile and take several of its k places.
    rows = rows.groupBy("id", "vector", "dims").agg(F.max("asks").alias("asks"))
    n, asking = rows.agg(F.count("id"), F.count_if("asks")).first()
    n_blocks, query_blocks = -(-n // block_rows) or 1, -(-asking // block_rows) or 1
    block = lambda count, seed: F.pmod(F.xxhash64(F.lit(seed), "id", "vector"), F.lit(count)).cast("int")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("dims", block(n_blocks, 1).alias("block"), spread(query_blocks).alias("query_block"), "id", "vector")
    queries = rows.where("asks").select(
        "dims", spread(n_blocks).alias("block"), block(query_blocks, 2).alias("query_block"), "id", "vector"
    )

    def tile(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(there):
            found = tile_neighbours(
                asked["id"].to_numpy(), np.stack(asked["vector"]), there["id"].to_numpy(), np.stack(there["vector"]), k
            )
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    on = ["dims", "block", "query_block"]
    best = queries.groupBy(*on).cogroup(candidates.groupBy(*on)).applyInPandas(tile, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        best.distinct()
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
