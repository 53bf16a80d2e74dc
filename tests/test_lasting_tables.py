"""Tables that later runs go on with: days replaced as a whole, bodies kept once,
releases compared, refreshes replayed. All payloads and records are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from compare import spark_rows

from pawprint.operators.intervals import disjoint_segments, segment_number
from pawprint.operators.multisets import group_marks, multiset_difference
from pawprint.plans import bridge, marts
from pawprint.sources import payloads as P
from pawprint.sources.bodies import compact_snapshots, restored_snapshots, verify
from pawprint.sources.day_table import DayTable
from pawprint.sources.landing import landing_from_files
from pyspark.sql import functions as F

PAYLOADS = "payload_id bigint, feed string, run_date string, fetched_at timestamp, http_status int, content string"


def test_a_run_stopped_before_its_commit_changes_nothing(spark, scratch, monkeypatch):
    days = lambda *rows: spark.createDataFrame(rows, "n int, run_date string")
    table = DayTable(f"{scratch}/table", days((1, "a")).schema)
    table.replace(spark, days((1, "a"), (2, "a"), (3, "b"), (4, "")), {"a": "x", "b": "y", "": "z"})
    before = spark_rows(table.read(spark))
    with monkeypatch.context() as stopped:
        stopped.setattr(spark, "createDataFrame", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.replace(spark, spark.range(5).selectExpr("int(id) n", "'a' run_date"), {"a": "new"})
    assert spark_rows(table.read(spark)) == before and table.marks(spark) == {"a": "x", "b": "y", "": "z"}
    table.replace(spark, days((9, "a")), {"a": "new"}, removed=["b"])
    assert spark_rows(table.read(spark)) == Counter({(9, "a"): 1, (4, ""): 1})
    assert spark_rows(table.read(spark, ["a", "b"])) == Counter({(9, "a"): 1})


def test_marks_tell_repeats_and_shifted_nulls_apart(spark):
    rows = [("x", "1", None, (None, "m")), ("y", None, "1", (None, "m")), ("z", "1", None, ("m", None))]
    df = spark.createDataFrame([*rows, ("w", *rows[0][1:]), ("v", *rows[0][1:]), ("v", *rows[0][1:])], "d string, a string, b string, s struct<p:string,q:string>")
    marks = {r.d: r.mark for r in group_marks(df, "d", ["a", "b", "s"]).collect()}
    assert marks["x"] == marks["w"] and len(set(marks.values())) == 4


def test_days_are_stored_with_zstd(spark, scratch):
    rows = spark.createDataFrame([(1, "a")], "n int, run_date string")
    DayTable(f"{scratch}/table", rows.schema).replace(spark, rows, {"a": "x"})
    (file,) = Path(scratch).glob("table/data/*/run_date=a/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_traits_are_counted_before_the_shuffle(spark):
    rows = [("a", 1, "calm"), ("a", 2, "calm"), ("a", None, "calm"), ("a", 2, "shy"), ("b", 1, "shy")]
    trend = bridge.trait_trend(spark.createDataFrame(rows, "run_date string, breed_id int, trait_key string"))
    assert spark_rows(trend) == Counter({("a", "calm", 2, 1.0): 1, ("a", "shy", 1, 0.5): 1, ("b", "shy", 1, 1.0): 1})
    plan = trend._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*trait_key[^)]*breed_id", plan)


def test_rows_are_paired_off_with_their_repeats(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "a string, b double")
    old, new = frame(*[("x", None)] * 5, ("y", 1.0)), frame(*[("x", None)] * 3, ("y", 2.0), ("y", 1.0))
    found = {(r.a, r.b): (r.n_removed, r.n_added) for r in multiset_difference(old, new, ["a", "b"]).collect()}
    assert found == {("x", None): (2, 0), ("y", 2.0): (0, 1)}


def test_each_body_is_stored_once_and_all_snapshots_come_back(spark, scratch):
    rows = [("f", "2026-01-01", "[1]"), ("f", "2026-01-02", "[1]"), ("g", "2026-01-01", "[1] "), ("g", "2026-01-03", "[1]")]
    frame = lambda rows: spark.createDataFrame(rows, "feed string, run_date string, content string")
    found = {r.content: tuple(r)[2:] for r in compact_snapshots(frame(rows), scratch).collect()}
    assert found == {"[1]": (3, "2026-01-01", "2026-01-03"), "[1] ": (1, "2026-01-01", "2026-01-01")}
    files = spark.read.parquet(f"{scratch}/bodies").count()
    compact_snapshots(frame(rows), scratch)
    assert files == 2 == spark.read.parquet(f"{scratch}/bodies").count()
    assert spark_rows(restored_snapshots(spark, scratch)) == Counter(rows)
    kept = compact_snapshots(frame(rows[2:3]), scratch)
    assert [r.content for r in kept.collect()] == ["[1] "]
    # A body damaged on purpose.
    damaged = spark.createDataFrame([("00", "[1]")], "content_sha256 string, content string")
    with pytest.raises(ValueError, match="restored"):
        verify(damaged, damaged.select("content_sha256"))


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_worklist_names_missing_days_and_hopeless_ones(spark):
    good = json.dumps([{"id": str(i)} for i in range(500)])
    rows = [
        (1, "f", "2026-02-27", at("2026-02-27T01:00"), 200, good),
        (2, "f", "2026-02-28", at("2026-02-28T01:00"), 503, None),
        (3, "f", "2026-02-28", at("2026-02-28T01:00"), 404, None),
        (4, "F", "2026-03-02", at("2026-03-02T01:00"), 200, "[]"),
        (5, "F", "2026-02-30", at("2026-03-02T01:00"), 200, good),
        (6, "F", "soon", at("2026-03-02T01:00"), 200, good),
    ]
    found = P.refetch_worklist(P.verdicts(spark.createDataFrame(rows, PAYLOADS)))
    assert {tuple(r) for r in found.collect()} == {
        ("f", "2026-02-28", 2, 404, "http_status", True),
        ("f", "2026-03-01", 0, None, None, False),
        ("f", "2026-03-02", 0, None, None, False),
        ("F", "2026-03-02", 1, 200, "too_few", False),
    }


def test_many_overlapping_bands_give_the_class_of_smallest_rank(spark):
    pick = random.Random(4)
    bands = [(pick.choice([None, pick.randint(0, 90)]), pick.choice([None, pick.randint(0, 100)]), rank, f"c{rank}") for rank in range(300, 0, -1)]
    bound = lambda x: None if x is None else float(x)
    bands = [(bound(lo), bound(hi), rank + 10 * (lo is None) + 2000 * (lo is None and hi is None), label) for lo, hi, rank, label in bands]
    values = [i / 2 for i in range(-4, 220)] + [None]
    staged = spark.createDataFrame(list(enumerate(values)), "breed_id int, weight_avg_kg double")
    table = spark.createDataFrame(bands, "min_kg double, max_kg double, weight_rank int, weight_class string")
    found = {r.weight_avg_kg: (r.weight_rank, r.weight_class) for r in marts.weight_class_from_bands(staged, table).collect()}
    for v in values:
        match = [(r, c) for lo, hi, r, c in bands if v is not None and (lo is None or lo <= v) and (hi is None or v < hi)]
        assert found[v][0] == min(match, default=(None, None))[0]
    assert disjoint_segments([]) == ([], [None])
    assert spark.range(1).select(segment_number(F.lit(5.0), [])).first()[0] == 0
