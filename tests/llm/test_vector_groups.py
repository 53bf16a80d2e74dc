"""Near-equal vectors and integer clusters against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from pawprint.llm import integer_clusters, vector_groups

ODD = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [], [1.0] * 7]
ROWS = "id long, v array<double>, label string, kept string, cluster string"


def made_up_vectors() -> list[tuple]:
    """Groups around random centres, exact copies, tiny and odd vectors, in two labels and none."""
    random = np.random.default_rng(5)
    centres = random.standard_normal((30, 8))
    vectors = [(centres[i % 30] + 0.12 * random.standard_normal(8)).tolist() for i in range(400)]
    vectors += [vectors[3]] * 20 + [(np.array(vectors[4]) * 1e-170).tolist()] + ODD + [[1.0] * 7]
    return [(i, v, ["a", "b", "a", None][i % 4] if i < 400 else "b", "clash", "clash") for i, v in enumerate(vectors)]


def brute_groups(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v, *_ in rows}
    links = {i: set() for i in units}
    for i, _, label, *_ in rows:
        for j, _, other, *_ in rows:
            x, y = units[i], units[j]
            if i != j and label == other is not None and x is not None and y is not None and len(x) == len(y) and x @ y >= least:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("square, block_rows", [(10**6, 4096), (8, 4096), (8, 16)])
def test_groups_equal_brute_force_in_one_cell_many_cells_and_many_blocks(spark, monkeypatch, square, block_rows):
    monkeypatch.setattr(vector_groups, "CELL_SQUARE", square)
    rows = made_up_vectors()
    found = vector_groups.group_vectors(spark.createDataFrame(rows, ROWS), "id", "v", "label", 0.93, block_rows).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == brute_groups(rows, 0.93)
    assert all(r.kept == (r.id == r.component_id) for r in found) and len(found) == len(rows)


def test_separated_vectors_visit_few_cells():
    centres = np.eye(40)
    vectors = vector_groups.unit_rows(np.repeat(centres, 50, axis=0) + 0.01 * np.random.default_rng(1).standard_normal((2000, 40)))
    row, _, own = vector_groups.Cells(centres, 0.93).route(vectors)
    assert own.sum() == 2000 == len(row)


def test_rows_without_key_and_empty_tables_are_kept(spark):
    rows = spark.createDataFrame([(None, [1.0], "a"), (None, [1.0], "a"), (1, [1.0], "a")], "id long, v array<float>, label string")
    found = vector_groups.group_vectors(rows, "id", "v", "label").collect()
    assert sorted((r.id or 0, r.n_links, r.kept) for r in found) == [(0, 0, True), (0, 0, True), (1, 0, True)]
    assert vector_groups.group_vectors(rows.limit(0), "id", "v", "label").count() == 0


def brute_clusters(rows: list[tuple], k: int, rounds: int) -> dict[int, tuple]:
    kept = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for last in range(rounds + 1):
        near = {i: min((distance(v, c), n) for n, c in enumerate(centroids)) for i, v in kept.items()}
        if last < rounds:
            for n in range(len(centroids)):
                mine = [kept[i] for i in kept if near[i][1] == n]
                if mine:
                    centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    inertia = {n: sum(d for d, m in near.values() if m == n) for n in range(len(centroids))}
    mark = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), mark[n]) for i, (d, n) in near.items()}


@pytest.mark.parametrize("k", [5, 16, 1000])
def test_integer_clusters_equal_brute_force(spark, k):
    rows = made_up_vectors()
    found = integer_clusters.cluster_vectors(spark.createDataFrame(rows, ROWS).repartition(5), "id", "v", 8, k).collect()
    assert {r.id: tuple(r)[1:] for r in found} == brute_clusters(rows, k, 3)


def test_search_agrees_with_all_distances_on_ties_and_large_numbers():
    random = np.random.default_rng(2)
    for size in (2, 2**24):
        points, centroids = random.integers(-size, size, (500, 6)), random.integers(-size, size, (20, 6))
        every = ((points[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = integer_clusters.CentroidSearch(centroids).nearest(points)
        assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_huge_components_and_empty_tables_have_no_rows(spark):
    rows = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "id long, v array<double>")
    assert sorted((r.id or 0, r.distance) for r in integer_clusters.cluster_vectors(rows, "id", "v", 2).collect()) == [(0, 0), (2, 0), (2, 0)]
    assert integer_clusters.cluster_vectors(rows.limit(0), "id", "v", 2).count() == 0
