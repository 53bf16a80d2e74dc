"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint summarises its word shingles; documents
whose fingerprints differ in few bits are near copies. Distances from one
vantage point split fingerprints into an inner and an outer branch. By the
triangle inequality, only fingerprints close to the dividing radius can have
a partner across it, and those go into both branches.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // 2`` in one of their halves. The trees therefore divide the
32-bit halves, where the overlap between branches is small, and the full
distance is checked inside each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.operators.components import connected_components
from pawprint.llm.context_tree import symbols
from pawprint.llm.text_arrays import text_blocks
from pawprint.sources.store import materialize, new_run_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SAMPLE = 1 << 16
LEAF_SAMPLE = 64


def shingle_ranges(n_words: int, shingle: int, more: bool, started: bool) -> int:
    """How many shingles begin in this part of a text."""
    full = max(n_words - shingle + 1, 0)
    return full if more or started or full else min(n_words, 1)


def fingerprint_column(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text's word shingles; zero for a text without words.

    Texts of fewer words than a shingle count as one shingle. A bit is set
    when more than half of the shingle hashes have it set.
    """
    ones, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    carried, started = b"", False
    for block in text_blocks(texts):
        coded, bounds, n_words = symbols(block)
        if carried:
            coded = np.concatenate([np.frombuffer(carried, np.uint8), coded])
            bounds = np.array([0, len(coded)])
            n_words = n_words + carried.count(b" ")
            carried = b""
        stops = np.flatnonzero((coded == 0x20) | (coded == 0x0A))
        begins = np.concatenate([[0], stops[:-1] + 1])
        stops, begins = stops[stops > begins], begins[stops > begins]
        last = np.cumsum(n_words)
        if len(block.rows) == 1:
            counts = np.array([shingle_ranges(int(n_words[0]), shingle, not block.closes[0], started)])
        else:
            counts = np.minimum(np.maximum(n_words - shingle + 1, 1), n_words)
        first = np.repeat(last - n_words - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        final = np.minimum(first + shingle, np.repeat(last, counts)) - 1
        raw = coded.tobytes()
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in zip(begins[first].tolist(), stops[final].tolist())),
            dtype=np.uint64,
            count=len(first),
        )
        filled = counts > 0
        if filled.any():
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            begin = (np.cumsum(counts) - counts)[filled]
            ones[block.rows[filled]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
            total[block.rows] += counts
        started = not block.closes[-1] and (started or bool(counts[-1]))
        if not block.closes[-1]:
            keep = min(int(n_words[0]), shingle - 1)
            carried = raw[begins[len(begins) - keep] :] if keep else b""
    set_bits = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(set_bits, axis=1, bitorder="little").view("<u8").reshape(-1)


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = fingerprint_column(batch.column(1), shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=["id", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("id"), text).mapInArrow(compute, f"id {kind}, fingerprint long")


@dataclass(frozen=True)
class VantageTree:
    """Inner branches hold the points up to ``radius`` from the vantage point."""

    vantage: int = 0
    radius: int = 0
    inner: VantageTree | None = None
    outer: VantageTree | None = None
    leaf: int = -1

    def route(self, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the positions of their points. Any two points at most
        ``reach`` apart share a leaf."""
        waiting = [(self, np.arange(len(points)))]
        while waiting:
            node, at = waiting.pop()
            if not len(at):
                continue
            if node.inner is None:
                yield node.leaf, at
                continue
            distance = np.bitwise_count(points[at] ^ np.uint32(node.vantage))
            waiting.append((node.inner, at[distance <= node.radius]))
            waiting.append((node.outer, at[distance > node.radius - reach]))


def build_tree(sample: np.ndarray, reach: int, leaf_size: int = LEAF_SAMPLE) -> VantageTree:
    """Split a sample at the median distance from its own points until leaves are small."""
    random, leaves = np.random.default_rng(0), iter(range(len(sample) + 1))

    def grow(points: np.ndarray) -> VantageTree:
        if len(points) > leaf_size:
            vantage = points[random.integers(len(points))]
            distance = np.bitwise_count(points ^ vantage)
            radius = int(np.median(distance))
            inner, outer = points[distance <= radius], points[distance > radius - reach]
            if len(inner) < len(points) and len(outer) < len(points):
                # Sample points stay on one side; only searched points overlap.
                return VantageTree(int(vantage), radius, grow(inner), grow(points[distance > radius]))
        return VantageTree(leaf=next(leaves))

    return grow(sample)


def _close_groups(marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Component number of each fingerprint; -1 for those without a partner."""
    group = np.full(len(marks), -1, np.int64)
    partnered = np.zeros(len(marks), bool)
    for at in range(0, len(marks), 256):
        near = np.bitwise_count(marks[at : at + 256, None] ^ marks[None, :]) <= max_bits
        partnered[at : at + 256] = near.sum(axis=1) > 1
    left = np.flatnonzero(partnered)
    while len(left):
        name, frontier, left = left[0], left[:1], left[1:]
        group[name] = name
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            for at in range(0, len(frontier), 256):
                part = marks[frontier[at : at + 256], None] ^ marks[None, left]
                near |= (np.bitwise_count(part) <= max_bits).any(axis=0)
            frontier, left = left[near], left[~near]
            group[frontier] = name
    return group


def link_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) between ids of ``marks`` (id, fingerprint, one row per
    fingerprint) that connect all fingerprints at most ``max_bits`` apart.

    Each leaf links its near copies to the smallest id of their group, so a
    group of n gives n - 1 edges. The trees are fitted on a sample of at most
    ``SAMPLE`` fingerprints; every fingerprint is searched.
    """
    spark, reach = marks.sparkSession, max_bits // 2
    rows = marks.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).toArrow()
    sample = np.ascontiguousarray(rows["fingerprint"].to_numpy()).view(np.uint32).reshape(-1, 2)
    trees = spark.sparkContext.broadcast([build_tree(np.unique(sample[:, half]), reach) for half in (0, 1)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.ascontiguousarray(batch.column(1).to_numpy()).view(np.uint32).reshape(-1, 2)
            for half, tree in enumerate(trees.value):
                found = list(tree.route(np.ascontiguousarray(halves[:, half]), reach))
                if found:
                    leaf = np.repeat([2 * n + half for n, _ in found], [len(at) for _, at in found])
                    picked = batch.take(pa.array(np.concatenate([at for _, at in found])))
                    yield pa.RecordBatch.from_arrays([pa.array(leaf), *picked.columns], names=["leaf", "id", "fingerprint"])

    def link(leaf: pa.Table) -> pa.Table:
        ids, values = leaf["id"].to_numpy(), leaf["fingerprint"].to_numpy().view(np.uint64)
        group = _close_groups(values, max_bits)
        member = np.flatnonzero(group >= 0)
        _, place = np.unique(group[member], return_inverse=True)
        least = np.full(len(member), np.iinfo(np.int64).max)
        np.minimum.at(least, place, ids[member])
        return pa.table({"a": ids[member], "b": least[place]})

    routed = marks.select("id", "fingerprint").mapInArrow(route, "leaf long, id long, fingerprint long")
    return routed.groupBy("leaf").applyInArrow(link, "a long, b long").where("a != b")


def near_duplicates(
    docs: DataFrame, key: str, text: str, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(key, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest integer ``key`` reachable over
    links, the document's own included. Texts that are null or have no words
    share fingerprint zero. Rows that repeat a key count as one document with
    several texts. A row with a null key gets its copies' component, or null.
    """
    run = new_run_dir(docs.sparkSession, "simhash")
    marked = materialize(fingerprints(docs, key, text, shingle), f"{run}/fingerprints")
    distinct = materialize(
        marked.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")).where("id IS NOT NULL"), f"{run}/distinct"
    )
    several = marked.groupBy("id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x != y")
    repeated = marked.join(several.select("id"), "id").join(distinct.withColumnRenamed("id", "least"), "fingerprint")
    edges = link_fingerprints(distinct, max_bits).union(repeated.select(F.col("id").cast("long"), "least"))
    groups = connected_components(edges).withColumnRenamed("node", "id")
    placed = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(placed, "fingerprint", "left").select(F.col("id").alias(key), "fingerprint", "component_id")
