"""Groups of near-equal vectors: spherical k-means cells and blocked cosine products.

Vectors with equal labels are compared if they may lie within a given angle.
Each belongs to the cell of its nearest centroid, and also visits the cells
behind whose boundary a partner could lie. Cells are cut into blocks, so a task
multiplies two blocks of bounded size however many vectors a cell holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators.components import connected_components
from pawprint.llm.nearest_neighbours import usable
from pawprint.sources.store import materialize, new_run_dir

LEAST_COSINE = 0.93
BLOCK_ROWS = 4096
SAMPLE_ROWS = 16_384
MAX_CELLS = 1024
# A label of n different vectors is searched in about sqrt(n / CELL_SQUARE) cells.
CELL_SQUARE = 512


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component goes first, so squares neither overflow nor vanish."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def rows_of(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """A list column whose lists all have ``dims`` numbers, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def spherical_centroids(unit: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of ``unit`` rows; a centroid that loses all its rows stays where it is."""
    centroids = unit[np.random.default_rng(7).permutation(len(unit))[:cells]]
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit @ centroids.T).argmax(axis=1), unit)
        some = np.abs(sums).max(axis=1) > 1e-9
        centroids = np.where(some[:, None], unit_rows(np.where(some[:, None], sums, 1.0)), centroids)
    return centroids


class Cells:
    """The cell of every vector, and the later cells that it has to visit.

    If x lies in cell i and a partner y in cell j, the plane halfway between
    the two centroids separates them, so x is no further from that plane than
    the sine of the angle between x and y. Of two cells the vectors of the
    first visit the second, so each pair meets once.
    """

    def __init__(self, centroids: np.ndarray, least_cosine: float) -> None:
        self.centroids = centroids
        gaps = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
        reach = math.sqrt(1 - least_cosine**2) if least_cosine > 0 else 1.0
        self.margins = gaps * reach + 1e-9

    def route(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, cell, whether the cell is the row's own) for every cell a row goes to."""
        near = unit @ self.centroids.T
        own = near.argmax(axis=1)
        visits = near[np.arange(len(unit)), own][:, None] - near <= self.margins[own]
        visits &= np.arange(len(self.centroids)) > own[:, None]
        visits[np.arange(len(unit)), own] = True
        row, cell = np.nonzero(visits)
        return row, cell, cell == own[row]


class Links:
    """Groups of linked rows, merged link by link; a group is named by its first row."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            a, b = np.maximum(a, b), np.minimum(a, b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, a, b)
            while (self.parent != self.parent[self.parent]).any():
                self.parent = self.parent[self.parent]


def compare_blocks(
    left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, least_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``left`` and then ``right``: copies of the rows it links to, and its group.

    Without ``right`` the rows of ``left`` are compared with each other.
    ``copies`` tells how many equal vectors each row stands for.
    """
    n, other = len(left), left if right is None else right
    shift = 0 if right is None else n
    counts, links = np.zeros(len(copies), np.int64), Links(len(copies))
    for at in range(0, n, 512):
        near = left[at : at + 512] @ other.T >= least_cosine
        if right is None:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        a, b = np.nonzero(near)
        a, b = a + at, b + shift
        np.add.at(counts, a, copies[b])
        if right is not None:
            np.add.at(counts, b, copies[a])
        links.add(a, b)
    return counts, links.parent


def group_vectors(
    vectors: DataFrame, key: str, vector: str, label: str, least_cosine: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Two rows are linked if their labels are equal and the cosine of their
    vectors, in double precision, is at least ``least_cosine``. No link is
    missed: cells only decide which blocks meet. ``n_links`` counts a row's
    links, ``component_id`` is the smallest integer key reachable over links,
    the row's own included, and ``kept`` marks the row that stays of each
    group.

    Rows whose label or key is null, or whose vector is null, zero, empty or
    has a null or non-finite component, link with nothing and are kept.
    Vectors of different lengths are never linked. Repeated rows each count as
    a vector; rows with equal keys and different vectors share their links.
    Centroids are learned from at most ``SAMPLE_ROWS`` vectors; that choice
    only changes how fast the search is.
    """
    spark = vectors.sparkSession
    run = new_run_dir(spark, "vector_groups")
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    able = usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()
    # Equal vectors are compared once, however many there are.
    distinct = materialize(
        rows.where(able).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies")), f"{run}/distinct"
    )
    found = materialize(_linked(distinct, least_cosine, block_rows), f"{run}/links")
    groups = connected_components(found.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "id"), "id", "left")
    linked = materialize(linked, f"{run}/linked")

    shared = distinct.where("copies > 1").join(linked, "id", "left").select(
        F.col("label").alias("_label"),
        F.col("vector").alias("_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
        F.coalesce("component", "id").alias("_component"),
    )
    single = linked.select(F.col("id").alias("_id"), "links", "component")
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    out = rows.withColumn("able", F.coalesce(able, F.lit(False)))
    out = out.join(shared, F.col("able") & same, "left").drop("vector", "_vector").join(single, F.col("able") & (F.col("id") == F.col("_id")), "left")
    component = F.coalesce("_component", "component", "id")
    return out.select(
        F.col("id").alias(key),
        F.coalesce("_links", "links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _linked(distinct: DataFrame, least_cosine: float, block_rows: int) -> DataFrame:
    """(id, links, least) for each block pair in which a vector has links: how many
    copies it links to there, and the smallest id of its group there."""
    sizes = distinct.groupBy("label").agg(F.count("id").alias("in_label"))
    largest = sizes.agg(F.max("in_label")).first()[0] or 0
    cells = min(MAX_CELLS, math.ceil(math.sqrt(largest / CELL_SQUARE)))
    sample = distinct.select("vector", F.size("vector").alias("dims")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    common = sample.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    known_dims = common.dims if common and cells > 1 else 0
    search = None
    if known_dims:
        picked = rows_of(sample.where(F.col("dims") == known_dims).select("vector").toArrow()["vector"], known_dims)
        search = Cells(spherical_centroids(unit_rows(picked), cells), least_cosine)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            searched = np.flatnonzero(batch.column("searched").to_numpy(zero_copy_only=False))
            plain = np.setdiff1d(np.arange(batch.num_rows), searched)
            row, cell, own = plain, np.full(len(plain), -1), np.ones(len(plain), bool)
            if len(searched):
                taken = batch.column("vector").take(pa.array(searched))
                visit, to, at_home = search.route(unit_rows(rows_of(taken, known_dims)))
                row, cell, own = np.append(row, searched[visit]), np.append(cell, to), np.append(own, at_home)
            for at in range(0, len(row), 10_000):
                part = slice(at, at + 10_000)
                out = batch.select(["label", "vector", "id", "copies", "dims"]).take(pa.array(row[part]))
                columns = [*out.columns, pa.array(cell[part].astype(np.int32)), pa.array(own[part])]
                yield pa.RecordBatch.from_arrays(columns, names=[*out.schema.names, "cell", "own"])

    # Small labels and unusual lengths are one cell each.
    searched = (F.col("in_label") > CELL_SQUARE) & (F.size("vector") == known_dims)
    kind = distinct.schema["label"].dataType.simpleString()
    routed = (
        distinct.join(sizes, "label")
        .select("label", "vector", "id", "copies", F.size("vector").alias("dims"), searched.alias("searched"))
        .mapInArrow(route, f"label {kind}, vector array<double>, id long, copies long, dims int, cell int, own boolean")
    )
    place = ["label", "dims", "cell"]
    blocks = lambda condition: F.ceil(F.count_if(condition) / block_rows).cast("int")
    cell_sizes = routed.groupBy(*place).agg(blocks(F.col("own")).alias("homes"), blocks(~F.col("own")).alias("guests"))
    # Blocks of own vectors come first. Each meets itself and all later blocks; guests never meet guests.
    hashed = lambda count: F.pmod(F.xxhash64("id"), count).cast("int")
    block = F.when(F.col("own"), hashed(F.col("homes"))).otherwise(F.col("homes") + hashed(F.greatest("guests", F.lit(1))))
    last = F.when(F.col("own"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    tiles = (
        routed.join(cell_sizes, place)
        .where("homes > 0")
        .select(*place, "id", "copies", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select(*place, "id", "copies", "vector", "block", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
    )

    def compare(tile: pa.Table) -> pa.Table:
        first = tile["block"].to_numpy() == tile["p"][0].as_py()
        unit = unit_rows(rows_of(tile["vector"], tile["dims"][0].as_py()))
        order = np.argsort(~first, kind="stable")
        ids, copies, n = tile["id"].to_numpy()[order], tile["copies"].to_numpy()[order], int(first.sum())
        within = tile["p"][0] == tile["q"][0]
        counts, group = compare_blocks(unit[order[:n]], None if within else unit[order[n:]], copies, least_cosine)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        some = counts > 0
        return pa.table({"id": ids[some], "links": counts[some], "least": least[group][some]})

    return tiles.groupBy(*place, "p", "q").applyInArrow(compare, "id long, links long, least long")
