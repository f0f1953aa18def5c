"""Reports and quality reports against brute-force Python over the model's tables."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from docpulse import jobs
from docpulse.plans import quality, reports
from tests.conftest import data_dir
from tests.model import DOC_KEYS, SESSION_KEYS, TIME_KEYS, USER_KEYS, Model, isclose, normalize, parse_file, parse_ts


@pytest.fixture(scope="module")
def case(spark):
    folder = data_dir("odd")
    model = Model(folder)
    src = jobs.Sources(spark, folder)
    events = src.report_events().cache()
    return folder, model, src, events, model.events()


def test_daily_active_users(case):
    folder, model, src, events, facts = case
    as_of = dt.date.fromisoformat(src.as_of)
    days = defaultdict(set)
    for f in facts.values():
        if f["user_id"] and f["event_ts"] and f["event_ts"].date() >= as_of - dt.timedelta(days=29):
            days[f["event_ts"].date()].add(f["user_id"])
    want = sorted((d, len(u)) for d, u in days.items())
    assert [tuple(r) for r in reports.daily_active_users(events, as_of).collect()] == want


def test_rolling_active_users(case):
    folder, model, src, events, facts = case
    by_day = defaultdict(set)
    for f in facts.values():
        if f["user_id"] and f["event_ts"]:
            by_day[f["event_ts"].date()].add(f["user_id"])
    want = []
    for d in sorted(by_day):
        def window(n):
            out = set()
            for k in range(n):
                out |= by_day.get(d - dt.timedelta(days=k), set())
            return len(out)
        want.append((d, window(1), window(7), window(30)))
    assert [tuple(r) for r in reports.rolling_active_users(events).collect()] == want


def test_sessions_and_average(case):
    folder, model, src, events, facts = case
    groups = defaultdict(list)
    for f in facts.values():
        if f["user_id"] and f["session_id"] and f["event_ts_raw"] is not None:
            groups[(f["user_id"], f["session_id"])].append(f["event_ts"])
    want = {}
    for k, ts in groups.items():
        good = [t for t in ts if t]
        dur = int((max(good) - min(good)).total_seconds()) if good else None
        want[k] = (min(good) if good else None, max(good) if good else None, dur, len(ts))
    got = {(r["user_id"], r["session_id"]): (r["session_start"], r["session_end"], r["duration_seconds"], r["events"])
           for r in reports.sessions(events).collect()}
    assert got == want
    per_user = defaultdict(list)
    for (u, _), v in want.items():
        per_user[u].append(v[2])
    avg = {u: (sum(d for d in ds if d is not None) / len([d for d in ds if d is not None])
               if any(d is not None for d in ds) else None, len(ds)) for u, ds in per_user.items()}
    rows = reports.avg_session_duration(reports.sessions(events)).collect()
    got_avg = {r["user_id"]: (r["avg_session_duration_seconds"], r["session_count"]) for r in rows}
    assert set(got_avg) == set(avg)
    for u, (mean, count) in avg.items():
        assert got_avg[u][1] == count and isclose(got_avg[u][0], mean), u
    order = [(-(r[1] if r[1] is not None else float("-inf")), r[0]) for r in rows]
    assert order == sorted(order)


def test_top_and_sharing(case):
    folder, model, src, events, facts = case
    edits = Counter(f["document_id"] for f in facts.values()
                    if f["event_type"] == "document_edit" and f["document_id"])
    want_top = sorted(edits.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [tuple(r) for r in reports.top_edited_documents(events).collect()] == want_top
    shares = defaultdict(list)
    for f in facts.values():
        if f["event_type"] == "document_shared" and f["user_id"] and f["document_id"]:
            shares[f["user_id"]].append(f["document_id"])
    want_sh = sorted(((u, len(set(d)), len(d)) for u, d in shares.items()), key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in reports.shared_documents_per_user(events).collect()] == want_sh
    shared = {f["document_id"] for f in facts.values() if f["event_type"] == "document_shared" and f["document_id"]}
    edited = {f["document_id"] for f in facts.values() if f["event_type"] == "document_edit" and f["document_id"]}
    assert [r[0] for r in reports.shared_never_edited(events).collect()] == sorted(shared - edited)
    per_user = defaultdict(lambda: [0, 0])
    for f in facts.values():
        if f["user_id"]:
            per_user[f["user_id"]][0] += f["event_type"] == "document_shared"
            per_user[f["user_id"]][1] += f["event_type"] == "document_edit"
    want_heavy = sorted(((u, s, e) for u, (s, e) in per_user.items() if s >= 5 and e == 0),
                        key=lambda r: (-r[1], r[0]))
    assert [tuple(r) for r in reports.heavy_sharers_without_edits(events).collect()] == want_heavy


def truthy_alias(ev, keys):
    for k in keys:
        if ev.get(k):
            return k
    return "none"


def test_alias_usage(case):
    folder, model, src, events, facts = case
    want = Counter()
    for r in model.raw.values():
        ev = json.loads(r["raw_json"])
        for field, keys in [("time", TIME_KEYS), ("user", USER_KEYS), ("document", DOC_KEYS),
                            ("session", SESSION_KEYS)]:
            want[(field, truthy_alias(ev, keys))] += 1
    got = {(r[0], r[1]): r[2] for r in quality.alias_usage_stats(src.catchup.raw).collect()}
    assert got == dict(want)


def test_duplicates(case, spark):
    folder, model, src, events, facts = case
    copies = defaultdict(list)
    for r in model.bronze:
        copies[r["event_id"]].append(json.loads(r["raw_json"]))
    for path, run in model.file_run.items():
        body = next(f["body"] for f in model.files if f["file_path"] == path)
        for pos, ev in parse_file(body)[1]:
            n = normalize(ev)
            if n["reject_reason"] is None:
                copies[n["event_id"]].append(ev)
    want = {}
    for eid, cs in copies.items():
        if len(cs) >= 2:
            differ = any(c != cs[0] for c in cs[1:])
            want[eid] = (len(cs), model.raw[eid]["source_file"], differ)
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.duplicate_event_report(spark, folder).collect()}
    assert got == want


def test_late_arrivals(case, spark):
    folder, model, src, events, facts = case
    want = {}
    for cut in model.cutoffs:
        rows = [r for r in model.raw.values() if r["run_index"] and model.cutoffs[r["run_index"] - 1] == cut]
        ts = [parse_ts(r["event_ts"]) for r in rows]
        late = [t for t in ts if t and t < cut - dt.timedelta(hours=48)]
        worst = int((cut - min(late)).total_seconds() // 3600) if late else None
        want[cut] = (len(rows), len(late), sum(t is None for t in ts), worst)
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in jobs.late_arrival_report(spark, folder).collect()}
    assert got == want
