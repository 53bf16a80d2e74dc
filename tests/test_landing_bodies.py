"""Accepted bodies land in full, with every number as it was written."""

from __future__ import annotations

import pytest

from pawprint.functions.json_gate import json_shape
from pawprint.functions.text import partition_value
from pawprint.sources.landing import explode_payloads


def test_every_element_lands_with_its_number_text(spark):
    digits = "7" * 5000
    body = f'[{{"id": {digits}, "name": 12.50}}, {{"id": 1e3, "weight": {{"metric": 4.0}}, "extra": {"[" * 900}{"]" * 900}}}, 5, null]'
    assert json_shape(body) == (4, "array")
    stored = spark.createDataFrame([("2026-01-01", "main", body)], "run_date string, feed string, content string")
    rows = explode_payloads(stored).collect()
    assert [(r.id, r.name) for r in rows] == [(digits, "12.50"), ("1e3", None), (None, None), (None, None)]
    assert rows[1].weight.metric == "4.0"


def test_an_unreadable_body_fails_the_job(spark):
    # A deliberately cut-off body.
    stored = spark.createDataFrame([("2026-01-01", "main", '[{"id": 1}')], "run_date string, feed string, content string")
    with pytest.raises(Exception, match="JSONDecodeError|delimiter"):
        explode_payloads(stored).collect()


def test_only_the_first_date_folder_counts(spark):
    paths = ["run_date=x/run_date=2026-01-01/breeds.json", "a/run_date=2026-01-02/b", "none"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    assert [r[0] for r in df.select(partition_value("p")).collect()] == ["", "2026-01-02", ""]
