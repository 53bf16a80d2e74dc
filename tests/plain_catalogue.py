"""The catalogue's tables worked out row by row in plain Python, to compare the jobs with."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

from pawprint.functions.text import UNICODE_SPACES

CLASSES = {"Toy": 5, "Small": 10, "Medium": 25, "Large": 45, "Giant": math.inf}
PAIRS = ["life_span_{}_years", "weight_imperial_{}", "weight_{}_kg", "height_imperial_{}", "height_metric_{}"]
RENAMED = {
    "breed_name": "name", "breed_image_id": "reference_image_id", "image_url": "image.url", "alt_breed_code": "venom_code",
    "alt_breed_name": "venom_name", **{c: c for c in ("temperament", "origin", "country_code", "description", "breed_group", "history")},
}


def at(row: dict, path: str):
    for part in path.split("."):
        row = None if row is None else row[part]
    return row


def clean(text: str | None) -> str | None:
    return None if text is None else text.strip(UNICODE_SPACES) or None


def whole(text: str | None) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    value = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return value if -(2**31) <= value < 2**31 else None


def life_parts(text: str | None) -> list[str | None]:
    parts = [] if clean(text) is None else [*clean(text).split("-"), ""]
    return [clean(p) or "" for p in parts[:2]] or [None, None]


def scaled_round(x: float | None, places: int) -> float | None:
    return None if x is None else math.copysign(math.floor(abs(x) * 10**places + 0.5) / 10**places, x)


def mean(values: Iterable) -> float | None:
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def middle(low, high) -> float | None:
    return None if low is None or high is None else (low + high) / 2


def grouped(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def ranks(values: list) -> list[int]:
    return [1 + sum(other > v for other in values) for v in values]


def correlation(rows: list[dict]) -> float | None:
    x, y = (np.array([r[c] for r in rows], float) for c in ("height_avg_cm", "life_span_avg_years"))
    if len(rows) < 2 or not x.std() * y.std():
        return None
    return scaled_round(float(((x - x.mean()) * (y - y.mean())).mean() / (x.std() * y.std())), 3)


def inverted(row: dict) -> bool:
    bounds = [(row[p.format("min")], row[p.format("max")]) for p in PAIRS]
    return any(None not in b and b[0] > b[1] for b in bounds)


class PlainCatalogue:
    """Every attribute named like a job holds the rows that job returns, as dicts."""

    def __init__(self, source: str) -> None:
        self.records = pq.read_table(f"{source}/breed_records.parquet").to_pylist()
        self.bands = pq.read_table(f"{source}/weight_bands.parquet").to_pylist()

    @cached_property
    def landing_from_files(self) -> list[dict]:
        day = lambda path: (re.search(r"run_date=([0-9-]*)", path) or [None, ""])[1]
        return [r | {"run_date": day(r["source_file"])} for r in self.records if r["source_file"].endswith("/breeds.json")]

    @cached_property
    def latest_snapshot_records(self) -> list[dict]:
        newest = max((r["run_date"] for r in self.landing_from_files), default=None)
        return [r for r in self.landing_from_files if r["run_date"] == newest]

    def stage(self, record: dict) -> dict:
        texts = {"breed_id": clean(record["id"]), **{f"image_{s}": clean(at(record, f"image.{s}")) for s in ("width", "height")}}
        texts |= dict(zip(("life_span_min_years", "life_span_max_years"), life_parts(record["life_span"])))
        row = {name: whole(text) for name, text in texts.items()}
        row |= {name: clean(at(record, path)) for name, path in RENAMED.items()} | {c: record[c] for c in ("run_date", "source_file")}
        for pattern, path in zip(PAIRS[1:], ("weight.imperial", "weight.metric", "height.imperial", "height.metric")):
            numbers = [float(n) for n in re.findall(r"[0-9]+\.?[0-9]*", clean(at(record, path)) or "")]
            row |= {pattern.format("min"): min(numbers, default=None), pattern.format("max"): max(numbers, default=None)}
        row["life_span_avg_years"] = middle(row["life_span_min_years"], row["life_span_max_years"])
        row["weight_avg_kg"] = middle(row["weight_min_kg"], row["weight_max_kg"])
        row["height_avg_cm"] = middle(row["height_metric_min"], row["height_metric_max"])
        weight = row["weight_avg_kg"]
        row["weight_class"] = None if weight is None else next(c for c, end in CLASSES.items() if weight < end)
        return row | {"cast_ok": all(row[name] is not None for name, text in texts.items() if text is not None)}

    @cached_property
    def staged_history(self) -> list[dict]:
        return [self.stage(r) for r in self.landing_from_files]

    @cached_property
    def stage_latest_breeds(self) -> list[dict]:
        return [{k: v for k, v in self.stage(r).items() if k != "cast_ok"} for r in self.latest_snapshot_records]

    @property
    def as_of_staging(self) -> list[dict]:
        day = max((r["run_date"] for r in self.staged_history if r["run_date"] <= "2026-01-20"), default=None)
        return [{k: v for k, v in r.items() if k != "cast_ok"} for r in self.staged_history if r["run_date"] == day]

    @property
    def cast_failures_quarantine(self) -> list[dict]:
        out = []
        for r in self.landing_from_files:
            texts = {f: [clean(at(r, f))] for f in ("id", "image.width", "image.height")} | {"life_span": life_parts(r["life_span"])}
            bad = [f for f, parts in texts.items() if any(p is not None and whole(p) is None for p in parts)]
            out += [{"source_file": r["source_file"], "run_date": r["run_date"], "id": r["id"], "field": f, "value": at(r, f)} for f in bad]
        return out

    def completeness(self, fields: Iterable[str]) -> list[dict]:
        out = []
        for (day,), rows in grouped(self.landing_from_files, "run_date").items():
            for f in fields:
                null = sum(at(r, f) is None for r in rows)
                blank = sum(clean(at(r, f)) is None for r in rows) - null
                out.append({"run_date": day, "field": f, "n_rows": len(rows), "n_null": null, "n_blank": blank, "share_missing": (null + blank) / len(rows)})
        return out

    # --- bridges

    @staticmethod
    def items(rows: Iterable[dict], column: str) -> Iterable[tuple[dict, str]]:
        return ((r, item.strip(UNICODE_SPACES)) for r in rows if r[column] is not None for item in r[column].split(","))

    def traits(self, rows: Iterable[dict]) -> list[dict]:
        found = {(r["breed_id"], item.lower(), r["run_date"]) for r, item in self.items(rows, "temperament") if 1 <= len(item.lower()) <= 30}
        return [{"breed_id": i, "trait_key": t, "trait": t[0].upper() + t[1:], "run_date": d} for i, t, d in found]

    @cached_property
    def trait_bridge(self) -> list[dict]:
        return self.traits(self.stage_latest_breeds)

    @cached_property
    def trait_bridge_history(self) -> list[dict]:
        return self.traits(self.staged_history)

    @property
    def rejected_trait_tokens(self) -> list[dict]:
        found = {(r["breed_id"], item) for r, item in self.items(self.stage_latest_breeds, "temperament") if not item or len(item.lower()) > 30}
        return [{"breed_id": i, "item": item, "reason": "too_long" if item else "empty"} for i, item in found]

    @staticmethod
    def breeds(rows: Iterable[dict]) -> int:
        return len({r["breed_id"] for r in rows} - {None})

    @property
    def trait_frequency(self) -> list[dict]:
        out = [{"trait_key": k, "trait": t, "n_breeds": self.breeds(rows)} for (k, t), rows in grouped(self.trait_bridge, "trait_key", "trait").items()]
        return [r | {"trait_rank": rank} for r, rank in zip(out, ranks([r["n_breeds"] for r in out]))]

    @property
    def trait_trend(self) -> list[dict]:
        days = {day: self.breeds(rows) for (day,), rows in grouped(self.trait_bridge_history, "run_date").items()}
        found = {k: self.breeds(rows) for k, rows in grouped(self.trait_bridge_history, "run_date", "trait_key").items()}
        return [{"run_date": d, "trait_key": t, "n_breeds": n, "share_of_day": n / days[d] if days[d] else None} for (d, t), n in found.items()]

    @property
    def origin_bridge(self) -> list[dict]:
        first = {}
        for r, place in self.items(self.stage_latest_breeds, "origin"):
            if place:
                key = (r["breed_id"], place.lower(), r["run_date"])
                first[key] = min(place, first.get(key, place))
        return [{"breed_id": i, "place_key": k, "place": place, "run_date": d} for (i, k, d), place in first.items()]

    # --- marts

    @cached_property
    def weight_distribution(self) -> list[dict]:
        classes, out = grouped((r for r in self.stage_latest_breeds if r["weight_class"]), "weight_class"), []
        total = sum(map(len, classes.values()))
        for (name,), rows in classes.items():
            known = lambda c: [r[c] for r in rows if r[c] is not None]
            out.append({
                "weight_class": name, "weight_rank": [*CLASSES].index(name) + 1, "breed_count": len(rows),
                "pct_of_breeds": scaled_round(100.0 * len(rows) / total, 1), "avg_weight_kg": scaled_round(mean(known("weight_avg_kg")), 1),
                "min_weight_kg": scaled_round(min(known("weight_min_kg")), 1), "max_weight_kg": scaled_round(max(known("weight_max_kg")), 1),
                "breeds_with_life_span": len(known("life_span_avg_years")), "avg_life_span_years": scaled_round(mean(known("life_span_avg_years")), 2),
                "min_life_span_years": min(known("life_span_min_years"), default=None), "max_life_span_years": max(known("life_span_max_years"), default=None),
            })
        return out

    @staticmethod
    def points(rows: Iterable[dict]) -> list[dict]:
        return [r for r in rows if r["height_avg_cm"] is not None and r["life_span_avg_years"] is not None]

    @property
    def height_lifespan_scatter(self) -> list[dict]:
        return [{c: r[c] for c in ("breed_id", "breed_name", "height_avg_cm", "life_span_avg_years")} for r in self.points(self.stage_latest_breeds)]

    @property
    def height_lifespan_correlation(self) -> list[dict]:
        return [{"n_breeds": len(self.height_lifespan_scatter), "pearson_r": correlation(self.height_lifespan_scatter)}]

    @property
    def height_lifespan_fit_line(self) -> list[dict]:
        x, y = (np.array([r[c] for r in self.height_lifespan_scatter]) for c in ("height_avg_cm", "life_span_avg_years"))
        slope, start = map(float, np.polyfit(x - x.mean(), y, 1))
        start -= slope * x.mean()
        ends = {f"{axis}_{end.__name__}": value for end in (min, max) for axis, value in (("x", end(x)), ("y_at", start + slope * end(x)))}
        return [{"n_points": len(x), "slope": slope, "intercept": start} | ends]

    @cached_property
    def longest_lived_breeds(self) -> list[dict]:
        columns = ("breed_name", "breed_group", "weight_class", "life_span_avg_years", "life_span_min_years", "life_span_max_years", "weight_avg_kg", "run_date")
        rows = [{c: r[c] for c in columns} for r in self.stage_latest_breeds if r["life_span_avg_years"] is not None]
        return [r | {"life_span_rank": rank} for r, rank in zip(rows, ranks([r["life_span_avg_years"] for r in rows]))]

    @property
    def longest_lived_top(self) -> list[dict]:
        return [{c: r[c] for c in ("breed_name", "breed_group", "life_span_avg_years")} for r in self.longest_lived_breeds if r["life_span_rank"] == 1]

    @property
    def dashboard_headline(self) -> list[dict]:
        days = [r["run_date"] for r in self.longest_lived_breeds]
        return [{"total_breeds": sum(r["breed_count"] for r in self.weight_distribution), "latest_run_date": max(days, default=None)}]

    @property
    def group_weight_profile(self) -> list[dict]:
        out = []
        for (name,), rows in grouped(self.stage_latest_breeds, "breed_group").items():
            weights, lives = ([r[c] for r in rows if r[c] is not None] for c in ("weight_avg_kg", "life_span_avg_years"))
            out.append({
                "breed_group": name, "breed_count": len(rows), "breeds_with_weight": len(weights), "avg_weight_kg": scaled_round(mean(weights), 1),
                "breeds_with_life_span": len(lives), "avg_life_span_years": scaled_round(mean(lives), 2),
            })
        return out

    @property
    def lifespan_rank_within_group(self) -> list[dict]:
        out = []
        for rows in grouped((r for r in self.stage_latest_breeds if r["life_span_avg_years"] is not None), "breed_group").values():
            for r, rank in zip(rows, ranks([r["life_span_avg_years"] for r in rows])):
                out.append({c: r[c] for c in ("breed_id", "breed_name", "breed_group", "life_span_avg_years")} | {"group_rank": rank})
        return out

    @property
    def weight_class_from_bands(self) -> list[dict]:
        out = []
        for r in self.stage_latest_breeds:
            v = r["weight_avg_kg"]
            fits = [b for b in self.bands if v is not None and (b["min_kg"] is None or b["min_kg"] <= v) and (b["max_kg"] is None or v < b["max_kg"])]
            band = min(fits, key=lambda b: b["weight_rank"], default={"weight_class": None, "weight_rank": None})
            out.append({"breed_id": r["breed_id"], "weight_avg_kg": v, "weight_class": band["weight_class"], "weight_rank": band["weight_rank"]})
        return out

    # --- checks

    @property
    def missing_required_fields(self) -> list[dict]:
        return [
            {"breed_id": r["breed_id"], "source_file": r["source_file"], "column_name": c}
            for r in self.stage_latest_breeds for c in ("breed_id", "breed_name", "source_file") if r[c] is None
        ]

    @property
    def duplicate_breed_ids(self) -> list[dict]:
        counts = Counter(r["breed_id"] for r in self.stage_latest_breeds if r["breed_id"] is not None)
        return [{"breed_id": i, "n_rows": n} for i, n in counts.items() if n > 1]

    @property
    def inverted_ranges(self) -> list[dict]:
        return [{"breed_id": r["breed_id"], "breed_name": r["breed_name"]} for r in self.stage_latest_breeds if inverted(r)]

    # These compare tables made from the same rows, so nothing can differ.
    unaccepted_weight_classes = orphan_trait_rows = landing_staging_reconcile = ()

    @property
    def staging_checks(self) -> list[dict]:
        missing = Counter(r["column_name"] for r in self.missing_required_fields)
        counts = {f"not_null:{c}": missing[c] for c in ("breed_id", "breed_name", "source_file")}
        counts |= {f"bridge_not_null:{c}": sum(r[c] is None for r in self.trait_bridge) for c in ("breed_id", "trait_key")}
        counts |= {"unique:breed_id": len(self.duplicate_breed_ids), "ranges_valid": len(self.inverted_ranges)}
        counts |= dict.fromkeys(("accepted_values:weight_class", "bridge_relationship:breed_id", "matches_landing_latest"), 0)
        return [{"check": c, "n_violations": n, "passed": n == 0} for c, n in counts.items()]

    # --- history

    @cached_property
    def ids_by_day(self) -> dict[str, set[str]]:
        days = grouped(self.landing_from_files, "run_date")
        return {day: {clean(r["id"]) for r in days[day,]} - {None} for (day,) in sorted(days)}

    @property
    def snapshot_inventory(self) -> list[dict]:
        out = []
        day = lambda path: (re.search(r"run_date=([0-9-]*)", path) or [None, ""])[1]
        for (name,), rows in grouped((r | {"run_date": day(r["source_file"])} for r in self.records), "run_date").items():
            real = [r for r in rows if r["source_file"].endswith("/breeds.json")]
            out.append({
                "run_date": name, "n_files": len({r["source_file"] for r in real}), "n_records": len(real),
                "n_distinct_ids": len({r["id"] for r in real} - {None}), "n_stray_rows": len(rows) - len(real),
            })
        return out

    @property
    def snapshot_diff(self) -> list[dict]:
        days, out = [*self.ids_by_day], []
        for before, day in zip(days, days[1:]):
            old, new = self.ids_by_day[before], self.ids_by_day[day]
            out += [{"run_date": day, "prev_run_date": before, "id": i, "change": c} for c, ids in (("added", new - old), ("removed", old - new)) for i in ids]
        return out

    @property
    def breed_presence_spans(self) -> list[dict]:
        days, out = [*self.ids_by_day], []
        for i in set().union(*self.ids_by_day.values()):
            seen = [n for n, day in enumerate(days) if i in self.ids_by_day[day]]
            out.append({
                "id": i, "first_run_date": days[seen[0]], "last_run_date": days[seen[-1]], "n_snapshots": len(seen),
                "n_gaps": sum(b - a > 1 for a, b in zip(seen, seen[1:])), "in_latest": seen[-1] == len(days) - 1,
            })
        return out

    @property
    def snapshot_quality_trend(self) -> list[dict]:
        out = []
        for (day,), rows in grouped(self.staged_history, "run_date").items():
            ids = Counter(r["breed_id"] for r in rows)
            out.append({
                "run_date": day, "n_rows": len(rows), "n_duplicate_ids": sum(n > 1 for i, n in ids.items() if i is not None), "n_null_ids": ids[None],
                "n_null_names": sum(r["breed_name"] is None for r in rows), "n_inverted": sum(map(inverted, rows)),
                "n_cast_failures": sum(not r["cast_ok"] for r in rows), "n_unclassified": sum(r["weight_class"] is None for r in rows),
            })
        return out

    def day_shares(self, column: str, rows: Iterable[dict]) -> list[dict]:
        rows = list(rows)
        days = Counter(r["run_date"] for r in rows)
        return [
            {"run_date": d, column: v, "breed_count": n, "pct_of_day": scaled_round(100.0 * n / days[d], 1)}
            for (d, v), n in Counter((r["run_date"], r[column]) for r in rows).items()
        ]

    @property
    def breed_group_trend(self) -> list[dict]:
        return self.day_shares("breed_group", self.staged_history)

    @property
    def weight_class_trend(self) -> list[dict]:
        shares = self.day_shares("weight_class", (r for r in self.staged_history if r["weight_class"]))
        return [r | {"weight_rank": [*CLASSES].index(r["weight_class"]) + 1} for r in shares]

    @property
    def height_lifespan_correlation_history(self) -> list[dict]:
        days = {day: self.points(rows) for (day,), rows in grouped(self.staged_history, "run_date").items()}
        return [{"run_date": day, "n_breeds": len(rows), "pearson_r": correlation(rows)} for day, rows in days.items()]

    @property
    def weight_class_changes(self) -> list[dict]:
        tracked = ("breed_name", "breed_group", "life_span_min_years", "life_span_max_years", "weight_min_kg", "weight_max_kg", "height_metric_min", "height_metric_max", "weight_class")
        clear, out = defaultdict(list), []
        for (i, day), rows in sorted(grouped((r for r in self.staged_history if r["breed_id"] is not None), "breed_id", "run_date").items()):
            if len({tuple(r[c] for c in tracked) for r in rows}) == 1:
                clear[i].append((day, rows[0]["weight_class"]))
        for i, days in clear.items():
            pairs = zip(days, days[1:])
            out += [{"breed_id": i, "run_date": d, "prev_run_date": p, "from_class": a, "to_class": b} for (p, a), (d, b) in pairs if a != b]
        return out

    # --- findings about the source

    @property
    def dropped_field_losses(self) -> list[dict]:
        known = {"country_codes": "country_code", "image.id": "reference_image_id", "species_id": None, "bred_for": None, "perfect_for": None}
        out = []
        for (day,), rows in grouped(self.landing_from_files, "run_date").items():
            for field, other in known.items():
                expected = [clean(at(r, other)) if other else "2" if field == "species_id" else None for r in rows]
                lost = sum(clean(at(r, field)) not in (None, e) for r, e in zip(rows, expected))
                out.append({"run_date": day, "field": field, "n_rows": len(rows), "n_lost": lost, "passed": not lost})
        return out

    @property
    def weight_unit_conflicts(self) -> list[dict]:
        out = []
        for r in self.stage_latest_breeds:
            pounds = middle(r["weight_imperial_min"], r["weight_imperial_max"])
            if pounds is None:
                continue
            kilos = pounds * 0.45359237
            label = next(c for c, end in CLASSES.items() if kilos < end)
            if r["weight_class"] is None or label != r["weight_class"] and abs(r["weight_avg_kg"] - kilos) > 0.726796185:
                row = {c: r[c] for c in ("breed_id", "breed_name", "weight_avg_kg", "weight_class")}
                out.append(row | {"weight_avg_lb": pounds, "weight_avg_kg_from_lb": kilos, "class_from_lb": label})
        return out

    @property
    def same_breed_groups(self) -> list[dict]:
        names = defaultdict(set)
        for r in self.stage_latest_breeds:
            if r["breed_id"] is not None:
                names[r["breed_id"]] |= {n.lower() for n in (r["breed_name"], r["alt_breed_name"]) if n}
        group = {i: i for i in names}
        for _ in names:
            group = {i: min(group[j] for j in names if j == i or names[i] & names[j]) for i in names}
        sizes = Counter(group.values())
        shown = lambda i: min((r["breed_name"] for r in self.stage_latest_breeds if r["breed_id"] == i and r["breed_name"]), default=None)
        return [{"breed_id": i, "breed_name": shown(i), "group_id": g, "group_size": sizes[g]} for i, g in group.items() if sizes[g] > 1]

    @property
    def traits_by_weight_class(self) -> list[dict]:
        traits = {(t["breed_id"], t["trait_key"], t["trait"]) for t in self.trait_bridge}
        carriers = {i for i, _, _ in traits}
        members = {(r["breed_id"], r["weight_class"]) for r in self.stage_latest_breeds if r["weight_class"] and r["breed_id"] in carriers}
        members = {m for m in members if m[0] is not None}
        sizes, out = Counter(c for _, c in members), []
        for key, trait in {t[1:] for t in traits}:
            carried = Counter(c for i, c in members if (i, key, trait) in traits)
            overall = sum(carried.values()) / len(members) if members else 0
            for name, n in sizes.items() if carried else ():
                row = {"trait_key": key, "trait": trait, "weight_class": name, "weight_rank": 1 + list(CLASSES).index(name)}
                share = carried[name] / n
                out.append(row | {"n_class": n, "n_with_trait": carried[name], "share": share, "overall_share": overall, "lift": share / overall})
        return out

    @property
    def publish_with_quarantine(self) -> list[dict]:
        day = max((r["run_date"] for r in self.landing_from_files if r["run_date"] <= "2026-01-20"), default=None)
        rows = [(r, self.stage(r)) for r in self.landing_from_files if r["run_date"] == day]
        faults = {"no_cast": lambda s: not s["cast_ok"], "no_id": lambda s: s["breed_id"] is None, "no_name": lambda s: s["breed_name"] is None}
        faults["inverted"] = inverted
        reasons = [next((name for name, applies in faults.items() if applies(s)), None) for _, s in rows]
        seen = set()
        for n in sorted(range(len(rows)), key=lambda n: rows[n][0]["source_file"]):
            content = tuple(sorted((k, repr(v)) for k, v in rows[n][1].items() if k != "source_file"))
            if reasons[n] is None and content in seen:
                reasons[n] = "repeated"
            seen.add(content)
        holders = Counter(s["breed_id"] for (_, s), reason in zip(rows, reasons) if reason is None)
        reasons = [r or ("conflicting_id" if holders[s["breed_id"]] > 1 else None) for (_, s), r in zip(rows, reasons)]
        return [{c: r[c] for c in ("id", "name", "source_file", "run_date")} | {"reason": why} for (r, _), why in zip(rows, reasons) if why]
