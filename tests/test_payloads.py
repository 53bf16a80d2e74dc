"""Payload judging, the snapshot store, the reject log and landing from bodies.
All payload bodies here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from compare import spark_rows

from pawprint import jobs
from pawprint.functions.json_gate import JSON_SHAPE, _body_by_body, json_shape
from pawprint.sources import landing
from pawprint.sources import payloads as P
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SCHEMA = "payload_id bigint, feed string, run_date string, fetched_at timestamp, http_status int, content string"


def body(n, start=0, **fields):
    return json.dumps([{"id": str(start + i), "name": f"Breed {start + i}", **fields} for i in range(n)])


@pytest.mark.parametrize(
    "text,expected",
    [
        ("[1,2", (None, "malformed")),
        ("[1,2] x", (None, "malformed")),
        ("['a']", (None, "malformed")),
        ("[NaN]", (None, "malformed")),
        ("[1] // note", (None, "malformed")),
        ("", (None, "malformed")),
        (None, (None, "malformed")),
        ('{"a": 1}', (None, "not_array")),
        (' \n[{"a": 1, "a": 2}]\t', (1, "array")),
        ("[]", (0, "array")),
    ],
)
def test_json_shape(text, expected):
    assert json_shape(text) == expected


def test_each_body_is_answered_before_the_next_is_read():
    read = []
    answers = _body_by_body(iter([pa.array(["[1]", None, "["])]), lambda text: read.append(text) or len(read), T.IntegerType())
    assert next(answers).to_pylist() == [1] and read == ["[1]"]
    assert [a.to_pylist() for a in answers] == [[2], [3]] and read == ["[1]", None, "["]


def ts(day, hour=3):
    return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")


def test_gate_reasons_and_boundary(spark):
    rows = [
        (1, "f", "2026-01-01", ts("2026-01-01"), 200, body(500)),
        (2, "f", "2026-01-01", ts("2026-01-01"), 200, body(499)),
        (3, "f", "2026-01-01", ts("2026-01-01"), 503, body(600)),
        (4, "f", "2026-01-01", ts("2026-01-01"), 200, '{"error": "x"}'),
        (5, "f", "2026-01-01", ts("2026-01-01"), 200, None),
        (6, "f", "2026-01-01", ts("2026-01-01"), 200, body(500) + " trailing"),
    ]
    judged = P.payload_gate(P.judge_payloads(spark.createDataFrame(rows, SCHEMA)))
    got = {r.payload_id: (r.n_records, r.accepted, r.reject_reason) for r in judged.collect()}
    assert got == {
        1: (500, True, None),
        2: (499, False, "too_few"),
        3: (600, False, "http_status"),
        4: (None, False, "not_array"),
        5: (None, False, "malformed"),
        6: (None, False, "malformed"),
    }


def store(spark, rows, scratch, tag):
    payloads = spark.createDataFrame(rows, SCHEMA)
    P.store_snapshots(payloads, P.verdicts(payloads), f"{scratch}/store", f"{scratch}/rejects", f"{scratch}/work_{tag}")
    return {(r.feed, r.run_date): r.payload_id for r in P.read_stored(spark, f"{scratch}/store").collect()}


def test_store_later_accepted_fetch_wins_and_refusals_never_replace(spark, scratch):
    first = [
        (1, "f", "2026-01-01", ts("2026-01-01"), 200, body(500)),
        (2, "f", "2026-01-02", ts("2026-01-02"), 200, body(500)),
        (3, "g", "2026-01-01", ts("2026-01-01"), 200, body(501)),
    ]
    assert store(spark, first, scratch, 1) == {("f", "2026-01-01"): 1, ("f", "2026-01-02"): 2, ("g", "2026-01-01"): 3}
    later = [
        (4, "f", "2026-01-01", ts("2026-01-05"), 200, body(502)),
        (5, "f", "2026-01-02", ts("2026-01-06"), 500, body(700)),
        (6, "g", "2026-01-01", ts("2025-12-31"), 200, body(503)),
    ]
    expected = {("f", "2026-01-01"): 4, ("f", "2026-01-02"): 2, ("g", "2026-01-01"): 3}
    assert store(spark, later, scratch, 2) == expected
    # Replaying the same payloads changes nothing.
    assert store(spark, later, scratch, 3) == expected
    rejects = P.read_rejects(spark, f"{scratch}/rejects").collect()
    assert [(r.payload_id, r.reject_reason) for r in rejects] == [(5, "http_status")]


def test_landing_keeps_text_and_json_numbers(spark):
    content = json.dumps([{"id": 17, "name": " Odd ", "weight": {"metric": 12.5}, "extra": 1}, {"name": "No id"}])
    stored = spark.createDataFrame([("f", "2026-01-01", content)], "feed string, run_date string, content string")
    rows = P.land_payload_snapshots(stored).collect()
    assert (rows[0].id, rows[0].name, rows[0].weight.metric) == ("17", " Odd ", "12.5")
    assert rows[1].id is None and rows[0].source_file == "run_date=2026-01-01/f/breeds.json"


def test_incremental_landing_equals_full_rebuild(spark, scratch):
    def run(rows, tag):
        payloads = spark.createDataFrame(rows, SCHEMA)
        P.store_snapshots(payloads, P.verdicts(payloads), f"{scratch}/store", f"{scratch}/rejects", f"{scratch}/w_{tag}")
        return P.land_incrementally(
            spark, f"{scratch}/store", f"{scratch}/landing", f"{scratch}/manifest", f"{scratch}/l_{tag}"
        )

    assert run([(1, "f", "2026-01-01", ts("2026-01-01"), 200, body(500, 0))], "a") == 1
    assert run([(2, "f", "2026-01-02", ts("2026-01-02"), 200, body(500, 1000))], "b") == 1
    # A later accepted fetch replaces day one; its earlier rows must disappear.
    assert run([(3, "f", "2026-01-01", ts("2026-01-09"), 200, body(501, 5000))], "c") == 1
    assert run([], "d") == 0
    landed = P.read_landing(spark, f"{scratch}/landing")
    full = P.land_payload_snapshots(P.read_stored(spark, f"{scratch}/store"))
    assert spark_rows(landed) == spark_rows(full)
    assert landed.count() == 1001


def test_change_flags_and_completeness(spark):
    stored = spark.createDataFrame(
        [("f", "2026-01-01", "[1]", 1), ("f", "2026-01-03", "[1]", 1), ("f", "2026-01-04", "[1, 2]", 2)],
        "feed string, run_date string, content string, n_records int",
    )
    flags = {r.run_date: (r.prev_run_date, r.changed) for r in P.snapshot_change_flags(stored).collect()}
    assert flags == {"2026-01-01": (None, True), "2026-01-03": ("2026-01-01", False), "2026-01-04": ("2026-01-03", True)}
    ratios = {r.run_date: r.ratio for r in P.completeness_vs_previous(stored).collect()}
    assert ratios == {"2026-01-01": None, "2026-01-03": 1.0, "2026-01-04": 2.0}


def test_daily_report_counts_late_and_reasons(spark):
    rows = [
        (1, "f", "2026-01-01", ts("2026-01-01"), 200, body(500)),
        (2, "f", "2026-01-01", ts("2026-01-03"), 200, body(10)),
        (3, "g", "2026-01-01", ts("2026-01-01", 23), 429, None),
    ]
    report = P.ingest_daily_report(P.judge_payloads(spark.createDataFrame(rows, SCHEMA))).first()
    assert (report.n_fetched, report.n_accepted, report.n_too_few, report.n_http_status, report.n_late, report.n_feeds_stored) == (
        3,
        1,
        1,
        1,
        1,
        1,
    )


def _by_batch(few, many, kind):
    """A column function that answers ``few`` for texts that came to Python at most three at a time."""

    @F.arrow_udf(kind)
    def answer(texts: pa.Array) -> pa.Array:
        return pa.array([few if len(texts) <= 3 else many] * len(texts), to_arrow_type(kind))

    return lambda content, *_: answer(content)


@pytest.fixture()
def long_bodies(spark, scratch, monkeypatch):
    """A folder with 96 payloads of 400 kB; those that come to Python in large batches are refused, or land as ``many``."""
    shape = lambda n: {"n_elements": n, "shape": "array"}
    monkeypatch.setattr(P, "json_array_shape", _by_batch(shape(500), shape(0), JSON_SHAPE))
    texts = T.ArrayType(T.StringType())
    monkeypatch.setattr(landing, "json_array_elements", _by_batch(['{"id": "few"}'], ['{"id": "many"}'], texts))
    rows = spark.range(96).selectExpr(
        "id payload_id", "concat('f', id) feed", "'2026-01-01' run_date", "timestamp'2026-01-01 03:00:00' fetched_at",
        "200 http_status", "repeat('x', 400000) content",
    )
    rows.coalesce(1).write.parquet(f"{scratch}/breed_payloads.parquet")
    return scratch


def test_incremental_landing_hands_python_a_few_long_bodies_at_a_time(spark, long_bodies):
    assert [r.id for r in jobs.incremental_landing(spark, long_bodies).collect()] == ["few"] * 96


def test_the_gate_hands_python_a_few_long_bodies_at_a_time(spark, long_bodies):
    assert jobs.payload_gate(spark, long_bodies).where("accepted").count() == 96


def test_the_daily_report_hands_python_a_few_long_bodies_at_a_time(spark, long_bodies):
    assert jobs.ingest_daily_report(spark, long_bodies).first().n_accepted == 96


def test_full_landing_hands_python_a_few_long_bodies_at_a_time(spark, long_bodies):
    assert [r.id for r in jobs.land_payload_snapshots(spark, long_bodies).collect()] == ["few"] * 96
