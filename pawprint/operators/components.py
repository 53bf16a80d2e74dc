"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import materialize, new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is its smallest node.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise, until nothing changes and every
    component is a star around its smallest node. Rounds are written to the
    shared folder, so a lost executor repeats one round at most. Edges from a
    node to itself and edges with a null end are ignored.
    """
    run = new_run_dir(edges.sparkSession, "components")
    linked = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    current, seen, step = materialize(linked, f"{run}/0"), None, 0
    while True:
        state = current.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                current.select("v", "v").distinct()
            )
        seen, step = state, step + 1
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        current = materialize(small.union(least).distinct(), f"{run}/{step}")
