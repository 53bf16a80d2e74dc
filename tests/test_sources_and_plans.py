"""Reading snapshot files from a raw store, and properties of the physical plans."""

from __future__ import annotations

import json
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pawprint import jobs
from pawprint.plans import marts, staging
from pawprint.sources.landing import landing_from_files, scan_snapshot_files


def write_snapshot(root, day, shard, elements, name="breeds.json"):
    folder = os.path.join(root, f"run_date={day}", f"shard={shard:04d}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(json.dumps(elements, indent=2))


def test_scan_reads_arrays_as_text_and_skips_stray_files(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_snapshot(raw, "2026-01-01", 0, [{"id": 1, "name": "A", "weight": {"metric": "3 - 5"}, "undeclared": True}])
    write_snapshot(raw, "2026-01-01", 1, [{"id": "2", "name": "B"}, {"id": "3"}])
    write_snapshot(raw, "2026-01-02", 0, [{"id": "1", "name": "A2"}])
    write_snapshot(raw, "2026-01-03", 0, [{"id": "9"}], name="breeds.json.tmp")
    scanned = scan_snapshot_files(spark, raw)
    landed = landing_from_files(scanned)
    rows = sorted((r.run_date, r.id, r.name) for r in landed.collect())
    assert rows == [("2026-01-01", "1", "A"), ("2026-01-01", "2", "B"), ("2026-01-01", "3", None), ("2026-01-02", "1", "A2")]
    assert all(r.source_file.endswith("/breeds.json") for r in landed.collect())
    assert [r.weight.metric for r in landed.where("id = '1' AND run_date = '2026-01-01'").collect()] == ["3 - 5"]


def test_scan_fails_on_a_truncated_file(spark, scratch):
    raw = os.path.join(scratch, "raw")
    folder = os.path.join(raw, "run_date=2026-01-01", "shard=0000")
    os.makedirs(folder)
    with open(os.path.join(folder, "breeds.json"), "w") as f:
        f.write('[{"id": "1", "name": "A"}, {"id": ')  # made-up truncated file
    with pytest.raises((PySparkException, Py4JJavaError)):
        scan_snapshot_files(spark, raw).collect()


def plan_text(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_scan_prunes_columns(spark, data_dir):
    records = jobs.table(spark, f"{data_dir}/sf0.001", "breed_records")
    scatter = marts.height_lifespan_scatter(staging.stage_latest_breeds(records))
    text = plan_text(scatter)
    assert "description" not in text and "history" not in text


def test_restrict_to_values_prunes_partitions(spark, scratch):
    from pawprint.operators.joins import restrict_to_values

    path = os.path.join(scratch, "store")
    spark.createDataFrame([(d, i) for i, d in enumerate(["2026-01-01", "2026-01-02", "2026-01-03"])], "run_date string, n int").write.partitionBy(
        "run_date"
    ).parquet(path)
    stored = spark.read.schema("n int, run_date string").parquet(path)
    wanted = spark.createDataFrame([("2026-01-02",), ("2026-01-03",)], "run_date string")
    picked = restrict_to_values(stored, "run_date", wanted)
    text = plan_text(picked)
    assert "PartitionFilters: [run_date" in text and "IN (2026-01-02,2026-01-03)" in text
    assert sorted(r.n for r in picked.collect()) == [1, 2]


def test_scan_reads_json_lines(spark, scratch):
    raw = os.path.join(scratch, "raw")
    folder = os.path.join(raw, "run_date=2026-01-01", "shard=0000")
    os.makedirs(folder)
    with open(os.path.join(folder, "breeds.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"id": "1", "name": "A"}\n{"id": 2, "name": "B"}\n')
    rows = scan_snapshot_files(spark, raw, file_name="breeds.jsonl", json_lines=True).collect()
    assert sorted((r.id, r.name) for r in rows) == [("1", "A"), ("2", "B")]


def test_not_in_hot_keys_use_broadcast_joins(spark):
    from pawprint.operators.joins import keys_not_in

    left = spark.createDataFrame([(1, i) for i in range(400)] + [(k, 0) for k in range(2, 50)], "k int, i int")
    right = spark.createDataFrame([(k,) for k in range(2, 50, 3)], "k int")
    text = plan_text(keys_not_in(left, right, "k", hot_floor_rows=100))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
