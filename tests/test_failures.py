"""Failure and boundary cases: every check fails on a planted violation, and
strict casts fail the job on bad text in the newest snapshot only."""

from __future__ import annotations

import pytest
from pawprint.operators.joins import keys_not_in
from pawprint.plans import bridge, checks


def test_reconcile_dropped_and_extra(spark):
    source = spark.createDataFrame([(1,), (2,), (3,)], "breed_id int")
    curated = spark.createDataFrame([(1,), (2,), (42,)], "breed_id int")
    got = sorted(tuple(r) for r in checks.check_reconcile(source, curated, "breed_id").collect())
    assert got == [(3, "dropped_from_staging"), (42, "extra_in_staging")]
    with_null = curated.unionByName(spark.createDataFrame([(None,)], "breed_id int"))
    got = sorted(tuple(r) for r in checks.check_reconcile(source, with_null, "breed_id").collect())
    assert got == [(42, "extra_in_staging")]


def test_not_in_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    assert sorted(r.k for r in keys_not_in(left, spark.createDataFrame([(1,)], "k int"), "k").collect()) == [2, 2]
    assert keys_not_in(left, spark.createDataFrame([(1,), (None,)], "k int"), "k").count() == 0
    kept = [r.k for r in keys_not_in(left, spark.createDataFrame([], "k int"), "k").collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [1, 2, 2, None]


def test_not_in_with_a_hot_left_key(spark):
    hot_present = [(1, i) for i in range(300)]
    hot_absent = [(2, i) for i in range(300)]
    cold = [(k, 0) for k in range(3, 60)]
    nulls = [(None, i) for i in range(200)]
    left = spark.createDataFrame(hot_present + hot_absent + cold + nulls, "k int, i int")
    right = spark.createDataFrame([(1,)] + [(k,) for k in range(3, 60, 2)], "k int")
    got = keys_not_in(left, right, "k", hot_floor_rows=100)
    expected = sorted(r for r in hot_absent + cold if r[0] not in {1} | set(range(3, 60, 2)))
    assert sorted(tuple(r) for r in got.collect()) == expected
    empty_right = spark.createDataFrame([], "k int")
    assert keys_not_in(left, empty_right, "k", hot_floor_rows=100).count() == len(left.collect())
