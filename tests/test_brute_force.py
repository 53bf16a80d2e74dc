"""Jobs without a plain-SQL statement, checked against straightforward Python
over the same tables (pandas / json / numpy on the driver, small scales only)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import spark_rows

from pawprint import jobs
from pawprint.functions.text import UNICODE_SPACES

SCALES = ["sf0.001", "odd"]


def payload_rows(spark, source):
    return jobs.table(spark, source, "breed_payloads").collect()


def python_verdict(r):
    n = None
    shape = "malformed"
    if r.content:
        try:
            v = json.loads(r.content, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            shape = "array" if isinstance(v, list) else "not_array"
            n = len(v) if isinstance(v, list) else None
        except ValueError:
            pass
    if r.http_status != 200:
        reason = "http_status"
    elif shape != "array":
        reason = shape
    elif n < 500:
        reason = "too_few"
    else:
        reason = None
    return n, reason


@pytest.mark.parametrize("scale", SCALES)
def test_payload_gate_matches_python_json(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    expected = {}
    for r in payload_rows(spark, source):
        n, reason = python_verdict(r)
        expected[r.payload_id] = (n, reason is None, reason)
    got = {r.payload_id: (r.n_records, r.accepted, r.reject_reason) for r in jobs.payload_gate(spark, source).collect()}
    assert got == expected


def python_store(rows):
    best = {}
    for r in rows:
        n, reason = python_verdict(r)
        if reason is None:
            key = (r.feed, r.run_date)
            cand = (r.fetched_at, r.payload_id, n, r.content)
            if key not in best or cand[:2] > best[key][:2]:
                best[key] = cand
    return best


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_and_flags_match_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    best = python_store(payload_rows(spark, source))
    got = {(r.feed, r.run_date): (r.fetched_at, r.payload_id, r.n_records, r.content) for r in jobs.ingest_daily_snapshots(spark, source).collect()}
    assert got == best
    flags, ratios, fresh = {}, {}, {}
    by_feed = defaultdict(list)
    for (feed, day), v in sorted(best.items()):
        by_feed[feed].append((day, v))
    for feed, days in by_feed.items():
        prev = None
        for day, (fetched, pid, n, content) in days:
            sha = hashlib.sha256(content.encode("utf-8")).hexdigest()
            flags[(feed, day)] = (prev[0] if prev else None, sha, prev is None or prev[1] != content)
            ratios[(feed, day)] = (n, prev[0] if prev else None, prev[2] if prev else None, n / prev[2] if prev else None)
            prev = (day, content, n)
        first, last = days[0][0], days[-1][0]
        span = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
        fresh[feed] = (first, last, len(days), span - len(days), max(v[0] for _, v in days))
    got = {(r.feed, r.run_date): (r.prev_run_date, r.content_sha256, r.changed) for r in jobs.snapshot_change_flags(spark, source).collect()}
    assert got == flags
    got = {(r.feed, r.run_date): (r.n_records, r.prev_run_date, r.prev_n_records, r.ratio) for r in jobs.completeness_vs_previous(spark, source).collect()}
    assert got == ratios
    got = {r.feed: (r.first_run_date, r.last_run_date, r.n_days_stored, r.n_missing_days, r.last_fetched_at) for r in jobs.feed_freshness(spark, source).collect()}
    assert got == fresh


@pytest.mark.parametrize("scale", SCALES)
def test_daily_report_matches_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    expected = defaultdict(lambda: Counter())
    stored_feeds = defaultdict(set)
    for r in payload_rows(spark, source):
        n, reason = python_verdict(r)
        c = expected[r.run_date]
        c["fetched"] += 1
        c["accepted"] += reason is None
        if reason:
            c[reason] += 1
        c["late"] += r.fetched_at.date().isoformat() > r.run_date
        if reason is None:
            stored_feeds[r.run_date].add(r.feed)
    got = {r.run_date: r for r in jobs.ingest_daily_report(spark, source).collect()}
    assert set(got) == set(expected)
    for day, c in expected.items():
        r = got[day]
        assert (r.n_fetched, r.n_accepted, r.n_http_status, r.n_malformed, r.n_not_array, r.n_too_few, r.n_late, r.n_feeds_stored) == (
            c["fetched"], c["accepted"], c["http_status"], c["malformed"], c["not_array"], c["too_few"], c["late"], len(stored_feeds[day])
        )


def _json_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.mark.parametrize("scale", SCALES)
def test_landing_from_payloads_matches_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    best = python_store(payload_rows(spark, source))
    expected = Counter()
    for (feed, day), (_, _, _, content) in best.items():
        for el in json.loads(content):
            expected[(_json_text(el.get("id")), _json_text(el.get("name")), _json_text(el.get("life_span")), f"run_date={day}/{feed}/breeds.json")] += 1
    got = Counter((r.id, r.name, r.life_span, r.source_file) for r in jobs.land_payload_snapshots(spark, source).collect())
    assert got == expected
    assert spark_rows(jobs.incremental_landing(spark, source)) == spark_rows(jobs.land_payload_snapshots(spark, source))


def _trim(v):
    return None if v is None else (v.strip(UNICODE_SPACES) or None)


@pytest.mark.parametrize("scale", SCALES)
def test_change_log_matches_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    fields = [f for f in jobs.landing_from_files(spark, source).columns if f not in ("source_file", "run_date")]
    states = defaultdict(set)
    for r in jobs.landing_from_files(spark, source).collect():
        key = _trim(r.id)
        if key:
            states[(key, r.run_date)].add(tuple(r[f] for f in fields))
    clean = defaultdict(list)
    for (key, day), rows in sorted(states.items()):
        if len(rows) == 1:
            clean[key].append((day, next(iter(rows))))
    expected = set()
    for key, days in clean.items():
        for (pday, prev), (day, cur) in zip(days, days[1:]):
            expected |= {(key, day, pday, f) for f, a, b in zip(fields, prev, cur) if a != b}
    got = {tuple(r) for r in jobs.breed_change_log(spark, source).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_scd2_and_dimension_match_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    hist = jobs.staged_history(spark, source).collect()
    latest_day = max(r.run_date for r in hist)
    tracked = ["breed_name", "breed_group", "life_span_min_years", "life_span_max_years", "weight_min_kg", "weight_max_kg", "height_metric_min", "height_metric_max", "weight_class"]
    per_day = defaultdict(set)
    for r in hist:
        if r.breed_id is not None:
            per_day[(r.breed_id, r.run_date)].add(tuple(r[c] for c in tracked))
    versions = set()
    by_id = defaultdict(list)
    for (bid, day), ts in sorted(per_day.items()):
        if len(ts) == 1:
            by_id[bid].append((day, next(iter(ts))))
    for bid, days in by_id.items():
        start, cur = days[0]
        end = start
        for day, t in days[1:]:
            if t != cur:
                versions.add((bid, start, end, cur))
                start, cur = day, t
            end = day
        versions.add((bid, start, end, cur))
    expected = {(b, f, t, *v, t == latest_day) for b, f, t, v in versions}
    got = {tuple(r) for r in jobs.breed_scd2_history(spark, source).collect()}
    assert got == expected
    dims = {}
    for r in hist:
        if r.breed_id is None:
            continue
        cur = dims.get(r.breed_id)
        rank = (r.run_date, r.source_file)
        first = min(cur[1], r.run_date) if cur else r.run_date
        if cur is None or rank > cur[0]:
            dims[r.breed_id] = (rank, first, r)
        else:
            dims[r.breed_id] = (cur[0], first, cur[2])
    got = {r.breed_id: r for r in jobs.breed_dimension_merge(spark, source).collect()}
    assert set(got) == set(dims)
    for bid, (rank, first, r) in dims.items():
        g = got[bid]
        assert (g.first_run_date, g.last_run_date, g.is_current) == (first, rank[0], rank[0] == latest_day)


@pytest.mark.parametrize("scale", SCALES)
def test_sex_ranges_match_python(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    number = re.compile(r"[0-9]+\.?[0-9]*")
    expected = Counter()
    for r in jobs.latest_snapshot_records(spark, source).collect():
        bid = None if _trim(r.id) is None else int(round(float(_trim(r.id)) + 0.0))
        for measure, text in (("weight_kg", r.weight.metric if r.weight else None), ("height_cm", r.height.metric if r.height else None)):
            text = _trim(text)
            if text is None:
                continue
            found = []
            for seg in text.split(";"):
                if ":" in seg:
                    label, rest = seg.split(":", 1)
                    label = label.strip(UNICODE_SPACES).lower()
                    if label in ("male", "female"):
                        found.append((label, [float(x) for x in number.findall(rest)]))
            if not found:
                found = [("all", [float(x) for x in number.findall(text)])]
            for sex, nums in found:
                if nums:
                    expected[(bid, measure, sex, min(nums), max(nums))] += 1
    got = Counter(tuple(r) for r in jobs.sex_specific_ranges(spark, source).collect())
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_two_variable_regression_matches_numpy(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    rows = [
        (r.life_span_avg_years, r.height_avg_cm, r.weight_avg_kg)
        for r in jobs.stage_latest_breeds(spark, source).collect()
        if None not in (r.life_span_avg_years, r.height_avg_cm, r.weight_avg_kg)
    ]
    got = jobs.lifespan_size_regression(spark, source).first()
    assert got.n_rows == len(rows)
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ coef) ** 2) / np.sum((y - y.mean()) ** 2)
    assert (got.intercept, got.b_height, got.b_weight, got.r2) == pytest.approx((coef[0], coef[1], coef[2], r2), rel=1e-6)
