"""Approximate summaries stay inside their stated error against exact counts."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from pawprint import jobs
from pawprint.functions.text import UNICODE_SPACES
from pawprint.plans import sketches


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_ids_within_five_percent(spark, source):
    landing = jobs.landing_from_files(spark, source)
    exact = Counter()
    seen = set()
    for r in landing.select("run_date", "id").collect():
        key = None if r.id is None else r.id.strip(UNICODE_SPACES)
        if key and (r.run_date, key) not in seen:
            seen.add((r.run_date, key))
            exact[r.run_date] += 1
    for r in sketches.approx_distinct_ids_per_day(landing).collect():
        assert abs(r.approx_ids - exact[r.run_date]) <= 0.05 * exact[r.run_date]


def test_quartiles_are_values_near_the_exact_position(spark, source):
    staged = jobs.stage_latest_breeds(spark, source)
    values = {}
    for r in staged.where("weight_class IS NOT NULL AND weight_avg_kg IS NOT NULL").collect():
        values.setdefault(r.weight_class, []).append(r.weight_avg_kg)
    for r in sketches.approx_weight_quantiles(staged).collect():
        vs = sorted(values[r.weight_class])
        assert r.n == len(vs)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            exact_pos = math.ceil(q * len(vs))
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(p - exact_pos) for p in positions) <= max(1, 0.01 * len(vs))


def test_frequent_traits_within_error(spark, source):
    history = jobs.staged_history(spark, source)
    items = sketches.trait_key_items(history)
    exact = Counter(r.trait_key for r in items.collect())
    n = sum(exact.values())
    got = {r.trait_key: r.approx_count for r in sketches.approx_trait_counts(history).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got and abs(got[key] - count) <= 0.001 * n
        if count < 0.009 * n:
            assert key not in got
