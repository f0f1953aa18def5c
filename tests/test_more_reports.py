"""Reports on session gaps, shares, retention, fields, owners, producers and load times against brute-force Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docpulse import jobs
from docpulse.plans import quality, reports, tables
from docpulse.plans.daily_load import open_store, timed_schedule
from docpulse.plans.schedule import LoadSchedule
from tests.conftest import data_dir
from tests.model import Model, read

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(spark, request):
    folder = data_dir(request.param)
    model = Model(folder)
    return folder, model, model.events()


def seconds(a, b):
    return None if b is None else (b - a) // dt.timedelta(seconds=1)


def gap_parts(facts):
    sessions = defaultdict(list)
    for f in facts:
        if f["user_id"] is not None and f["session_id"] is not None and f["event_ts"]:
            sessions[f["user_id"], f["session_id"]].append(f["event_ts"])
    for key, times in sessions.items():
        parts = []
        for t in sorted(times):
            if not parts or t - parts[-1][-1] >= HALF_HOUR:
                parts.append([])
            parts[-1].append(t)
        for i, p in enumerate(parts, start=1):
            yield *key, i, p[0], p[-1], seconds(p[0], p[-1]), len(p)


def follow_ups(facts):
    active = defaultdict(set)
    for f in facts.values():
        if f["event_ts"]:
            active[f["document_id"], f["user_id"]].add(f["event_ts"])
    for event_id, f in facts.items():
        doc, to, at = f["document_id"], f["shared_with_user_id"], f["event_ts"]
        if f["event_type"] == "document_shared" and doc is not None and to is not None and at:
            first = min((t for t in active[doc, to] if t > at), default=None)
            yield event_id, doc, to, at, first, seconds(at, first)


def test_session_gaps(case, spark):
    folder, _, facts = case
    got = [tuple(r) for r in jobs.session_gap_report(spark, folder).collect()]
    assert sorted(got) == sorted(gap_parts(facts.values()))


def test_share_follow_ups(case, spark):
    folder, _, facts = case
    got = [tuple(r) for r in jobs.share_follow_ups(spark, folder).collect()]
    assert sorted(got) == sorted(follow_ups(facts))


def made_up(spark, rows):
    """Events invented for the test: (user, document, type, recipient, minutes after midnight)."""
    start = dt.datetime(2026, 3, 29)
    facts = {f"e{i}": {"user_id": u, "document_id": d, "event_type": t, "shared_with_user_id": r, "session_id": "s",
                       "event_ts": start + dt.timedelta(minutes=m)} for i, (u, d, t, r, m) in enumerate(rows)}
    schema = ("event_id string, user_id string, document_id string, event_type string, shared_with_user_id string, "
              "session_id string, event_ts timestamp_ntz")
    return facts, spark.createDataFrame([{"event_id": k, **f} for k, f in facts.items()], schema)


def test_gaps_and_follow_ups_at_hour_borders(spark):
    share, view = "document_shared", "document_viewed"
    facts, events = made_up(spark, [
        ("a", "d", share, "b", 10), ("b", "d", view, None, 10), ("b", "d", view, None, 40), ("b", "d", view, None, 69.5),
        ("a", "d", share, "b", 59), ("a", "d", share, "b", 70), ("b", "d", view, None, 600), ("a", "d", share, "c", 5),
        ("a", "d", share, "a", 70), ("a", "x", share, "b", 1), ("b", "d", view, None, 629.99), ("b", "d", view, None, 660)])
    assert sorted(map(tuple, reports.share_follow_ups(events).collect())) == sorted(follow_ups(facts))
    assert sorted(map(tuple, reports.session_gap_report(events).collect())) == sorted(gap_parts(facts.values()))


def test_weekly_retention(case, spark):
    folder, _, facts = case
    weeks = defaultdict(set)
    for f in facts.values():
        if f["user_id"] is not None and f["event_ts"]:
            day = f["event_ts"].date()
            weeks[f["user_id"]].add(day - dt.timedelta(days=day.weekday()))
    cohorts = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    want = sorted((c, n, cohorts[c], users) for (c, n), users in active.items())
    assert [tuple(r) for r in jobs.weekly_user_retention(spark, folder).collect()] == want


def test_payload_field_inventory(case, spark):
    folder, model, _ = case
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

    def walk(fields, above=()):
        for name, value in fields.items():
            yield ".".join((*above, name)), kinds[type(value)]
            if isinstance(value, dict):
                yield from walk(value, (*above, name))

    want = Counter((r["event_type"], *field) for r in model.raw.values() for field in set(walk(json.loads(r["raw_json"]))))
    got = {tuple(r)[:3]: r["events"] for r in jobs.payload_field_inventory(spark, folder).collect()}
    assert got == want


def test_orphan_owners(case, spark):
    folder, model, facts = case
    src = jobs.Sources(spark, folder)
    events = src.enriched().withColumn("batch", F.greatest(F.col("run_index"), F.lit(1)))
    got = {tuple(r) for r in quality.orphan_owner_log(src.documents(), events, src.schedule).collect()}
    users, docs = {}, {}
    for r in model.raw.values():
        load = max(r["run_index"], 1)
        users[r["user_id"]] = min(load, users.get(r["user_id"], load))
        docs[r["document_id"]] = min(load, docs.get(r["document_id"], load))
    want = set()
    for doc, d in model.documents().items():
        known = users.get(d["owner_user_id"])
        if d["owner_user_id"] is not None and (known is None or known > docs[doc]):
            want.add((doc, d["owner_user_id"], model.cutoffs[docs[doc] - 1], known and model.cutoffs[known - 1]))
    assert got == want


def test_producer_retries(case, spark):
    folder, _, _ = case
    origins = {(o["stream_partition"], o["stream_offset"]): o["producer_id"]
               for o in read(folder, "stream_origins") if o["topic"] == "app-events"}
    messages = {(m["stream_partition"], m["stream_offset"]): m for m in read(folder, "event_stream")}
    first, count, retries, delay = {}, Counter(), Counter(), {}
    for place, m in sorted(messages.items(), key=lambda x: (x[1]["publish_ts"], x[0])):
        producer = origins.get(place)
        count[producer] += 1
        sent = producer, m["msg_key"], bytes(m["payload"])
        if sent in first:
            retries[producer] += 1
            delay[producer] = max(delay.get(producer, 0), seconds(first[sent], m["publish_ts"]))
        elif m["payload"]:
            first[sent] = m["publish_ts"]
    got = {tuple(r) for r in jobs.producer_retry_report(spark, folder).collect()}
    assert got == {(p, n, retries[p], delay.get(p)) for p, n in count.items()}


def test_timed_loads_and_their_orphan_owners(spark, scratch):
    folder = data_dir("odd")
    src, model = jobs.Sources(spark, folder), Model(folder)
    two = LoadSchedule(src.schedule.first_cutoff, src.schedule.first_cutoff + dt.timedelta(days=1))
    store = open_store(spark, f"{scratch}/timed", src.bronze, src.checkpoint)
    rows = timed_schedule(store, src.files, two).collect()
    metrics = list(model.file_metrics.values())
    for row in rows:
        of_run = [m for m in metrics if m["run_ts"] == row["run_ts"]]
        assert (row["files_read"], row["events_parsed"]) == (len(of_run), sum(m["events_read"] for m in of_run))
        assert min(row["raw_load_seconds"], row["transform_seconds"], row["checkpoint_seconds"]) > 0
    assert len(rows) == 2

    both = src.enriched().where("run_index <= 2")
    want = quality.orphan_owner_log(tables.build_documents(both), both.withColumn("batch", F.greatest("run_index", F.lit(1))), two)
    got = quality.orphan_owner_log(store.table("documents"), store.read_upto("events", store.last_committed()), two)
    assert got.count() and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
