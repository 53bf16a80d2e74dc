"""Catalogues over several feeds, readmitted snapshots, field drift and quarantined records.
All payloads and records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from compare import spark_rows

from pawprint.functions.json_gate import json_field_types
from pawprint.plans.feeds import one_feed_per_breed, stage_newest_of_feeds
from pawprint.plans.quarantine import publish_with_quarantine
from pawprint.sources import payloads as P
from pawprint.sources.readmission import readmit_short_snapshots

PAYLOADS = "payload_id bigint, feed string, run_date string, fetched_at timestamp, http_status int, content string"


def body(n: int, start: int = 0, **fields) -> str:
    return json.dumps([{"id": str(start + i), "name": f"Breed {start + i}", **fields} for i in range(n)])


def ingest(spark, rows, scratch):
    fetched = dt.datetime(2026, 1, 1)
    payloads = spark.createDataFrame([(i, feed, day, fetched + dt.timedelta(i), 200, text) for i, feed, day, text in rows], PAYLOADS)
    verdicts = P.verdicts(payloads)
    P.store_snapshots(payloads, verdicts, f"{scratch}/store", f"{scratch}/rejects", f"{scratch}/work")
    return payloads, verdicts


def test_field_types_count_objects_and_inner_keys():
    text = '[{"id": 1, "weight": {"metric": "2", "x": null}, "id": "1"}, {"id": true, "weight": []}, 5, [{"id": 1}]]'
    found = {(r["parent"], r["field"], r["json_type"]): (r["n_elements"], r["n_objects"]) for r in json_field_types(text)}
    assert found == {
        (None, "id", "string"): (1, 2), (None, "id", "boolean"): (1, 2), (None, "weight", "object"): (1, 2),
        (None, "weight", "array"): (1, 2), ("weight", "metric", "string"): (1, 2), ("weight", "x", "null"): (1, 2),
    }
    assert json_field_types("[]") == json_field_types("[1, null]") == []


def test_drift_tells_declared_fields(spark, scratch):
    ingest(spark, [(1, "a", "2026-01-01", body(500, weight={"metric": 1, "new": 2}, extra=[]))], scratch)
    found = P.payload_field_drift(P.read_stored(spark, f"{scratch}/store"))
    assert {(r.parent, r.field): r.declared for r in found.collect()} == {
        (None, "id"): True, (None, "name"): True, (None, "weight"): True, (None, "extra"): False,
        ("weight", "metric"): True, ("weight", "new"): False,
    }


def test_every_feed_gives_its_newest_snapshot_and_a_breed_one_feed(spark, scratch):
    rows = [
        (1, "a", "2026-01-01", body(600)),
        (2, "a", "2026-01-02", body(500)),
        (3, "b", "2026-01-02", body(500, 400)),
        (4, "c", "2026-01-03", json.dumps([{"id": "7"}, {"id": "7"}, {"id": None}, {"id": "x"}] + [{"id": "2000"}] * 500)),
        (5, "c", "2026-01-04", body(3)),
    ]
    ingest(spark, rows, scratch)
    kept = one_feed_per_breed(stage_newest_of_feeds(P.read_stored(spark, f"{scratch}/store"))).toPandas()
    assert kept.groupby("feed").size().to_dict() == {"a": 499, "b": 400, "c": 504}
    assert set(kept[kept.breed_id == 7].feed) == {"c"} and set(kept[kept.breed_id == 450].feed) == {"a"}
    assert (~kept.cast_ok).sum() == 1 and kept.breed_id.isna().sum() == 2


def test_short_snapshots_are_readmitted_by_the_day_before_or_the_first_after(spark, scratch):
    rows = [
        (1, "a", "2026-01-02", body(500)),
        (2, "a", "2026-01-04", body(520)),
        (3, "a", "2026-01-01", body(480)),  # before any stored day: the first after counts
        (4, "a", "2026-01-03", body(475)),
        (5, "a", "2026-01-03", body(476)),  # fetched later
        (6, "a", "2026-01-05", body(493)),  # below 95% of 520
        (7, "a", "2026-01-02", body(499)),  # day is stored
        (8, "b", "2026-01-02", body(499)),  # feed without stored days
        (9, "c", "2026-01-01", body(500)),
    ]
    payloads, verdicts = ingest(spark, rows, scratch)
    expected = {("2026-01-01", 3, 480, "2026-01-02", 500), ("2026-01-03", 5, 476, "2026-01-02", 500)}
    before = spark_rows(P.read_stored(spark, f"{scratch}/store"))
    for attempt in range(2):
        found = readmit_short_snapshots(spark, payloads, verdicts, f"{scratch}/store", f"{scratch}/run-{attempt}").collect()
        assert {(r.run_date, r.payload_id, r.n_records, r.compared_run_date, r.compared_n_records) for r in found} == expected
        assert {r.payload_id: r.content for r in found} == {3: body(480), 5: body(476)}
        after = spark_rows(P.read_stored(spark, f"{scratch}/store"))
        assert not before - after and {r[2] for r in after - before} == {3, 5}
