"""Guarded publishing: failing checks leave earlier tables intact; layers are
replaced whole; reading an unpublished table is an error."""

from __future__ import annotations

import pytest
from pawprint.sources.landing import landing_from_files
from pawprint.sources.store import layer_scan, publish_layer


def test_partitioned_layer_keeps_text_types(spark, scratch):
    root = f"{scratch}/warehouse"
    df = spark.createDataFrame([("2026-01-02", 1), ("", 2)], "run_date string, n int")
    publish_layer(spark, {"t": df}, root, "dev", "landing", partition_by={"t": ["run_date"]})
    back = layer_scan(spark, root, "dev", "landing", "t")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(tuple(r) for r in back.collect()) == [("", 2), ("2026-01-02", 1)]


def test_layer_replaced_in_full(spark, scratch):
    root = f"{scratch}/warehouse"
    publish_layer(spark, {"t": spark.range(5)}, root, "dev", "marts")
    publish_layer(spark, {"t": spark.range(2)}, root, "dev", "marts")
    assert layer_scan(spark, root, "dev", "marts", "t").count() == 2
