"""Activity and table reports, run as jobs, against brute-force Python over the model's tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from docpulse import jobs
from tests.conftest import data_dir
from tests.model import Model, isclose, parse_ts, payload

EDIT, SHARE, COMMENT, VIEW = "document_edit", "document_shared", "comment_added", "document_viewed"


@pytest.fixture(scope="module")
def model():
    return Model(data_dir("odd"))


@pytest.fixture(scope="module")
def facts(model):
    return list(model.events().values())


@pytest.fixture
def run(spark):
    return lambda job: [tuple(r) for r in job(spark, data_dir("odd")).collect()]


def grouped(facts, *keys):
    """Facts by the given columns or functions, without those where a key is missing."""
    out = defaultdict(list)
    for f in facts:
        key = tuple(k(f) if callable(k) else f[k] for k in keys)
        if None not in key:
            out[key].append(f)
    return out


def day(f):
    return f["event_ts"] and f["event_ts"].date()


def distinct(rows, column):
    return len({r[column] for r in rows} - {None})


def count(rows, kind):
    return sum(r["event_type"] == kind for r in rows)


def test_daily_event_type_counts(run, facts):
    want = [(*k, len(v), distinct(v, "user_id")) for k, v in grouped(facts, day, "event_type").items()]
    assert run(jobs.daily_event_type_counts) == sorted(want)


def test_weekday_activity(run, facts):
    want = [(*k, len(v), distinct(v, "user_id")) for k, v in grouped(facts, "day_of_week").items()]
    assert sorted(run(jobs.weekday_activity)) == sorted(want)


def test_top_commented_documents(run, facts):
    counts = Counter(f["document_id"] for f in facts if f["event_type"] == COMMENT and f["document_id"] is not None)
    assert run(jobs.top_commented_documents) == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]


def test_share_recipients(run, facts):
    shares = [f for f in facts if f["event_type"] == SHARE]
    want = [(*k, len(v), distinct(v, "shared_with_user_id")) for k, v in grouped(shares, "document_id").items()]
    assert sorted(run(jobs.share_recipients_per_document)) == sorted(want)


def test_user_activity_summary(run, facts):
    want = {}
    for (user,), v in grouped(facts, "user_id").items():
        times = [f["event_ts"] for f in v if f["event_ts"]]
        want[user] = (len(v), distinct(v, "session_id"), distinct(v, "document_id"), count(v, EDIT), count(v, SHARE),
                      count(v, COMMENT), min(times, default=None), max(times, default=None))
    assert {r[0]: r[1:] for r in run(jobs.user_activity_summary)} == want


def test_document_activity_summary(run, facts):
    want = {}
    for (doc,), v in grouped(facts, "document_id").items():
        edits = [f for f in v if f["event_type"] == EDIT]
        deltas = [f["edit_chars_delta"] for f in edits if f["edit_chars_delta"] is not None]
        total = sum(deltas) if deltas and abs(sum(deltas)) < 2**63 else None
        want[doc] = (count(v, VIEW), len(edits), count(v, COMMENT), count(v, SHARE), distinct(edits, "user_id"), total,
                     max((f["event_ts"] for f in v if f["event_ts"]), default=None))
    assert {r[0]: r[1:] for r in run(jobs.document_activity_summary)} == want


def test_new_users_and_documents_per_day(run, model):
    users = Counter(first.date() for first, _ in model.users().values() if first)
    assert run(jobs.new_users_per_day) == sorted(users.items())
    docs = defaultdict(list)
    for d in model.documents().values():
        if d["created_ts"]:
            docs[d["created_ts"].date()].append(d)
    want = [(k, len(v), sum(d["title"] is not None for d in v), sum(d["owner_user_id"] is not None for d in v))
            for k, v in docs.items()]
    assert run(jobs.documents_created_per_day) == sorted(want)


def test_session_lengths_by_weekday(run, facts):
    lengths = defaultdict(list)
    for v in grouped((f for f in facts if f["event_ts"]), "user_id", "session_id").values():
        times = [f["event_ts"] for f in v]
        lengths[min(times).strftime("%A")].append((max(times) - min(times)) // dt.timedelta(seconds=1))
    got = {r[0]: r[1:] for r in run(jobs.session_length_distribution_by_weekday)}
    assert set(got) == set(lengths)
    for name, v in lengths.items():
        n, mean, least, most = got[name]
        assert (n, least, most) == (len(v), min(v), max(v)) and isclose(mean, sum(v) / len(v))


def test_unparseable_times(run, model):
    want = [(i, r["event_type"], r["event_ts"]) for i, r in model.raw.items()
            if r["event_ts"] is not None and parse_ts(r["event_ts"]) is None]
    assert want and sorted(run(jobs.unparseable_time_events)) == sorted(want)


def test_foreign_keys_and_row_counts(run, model):
    users, documents = model.users(), model.documents()
    owners = Counter(d["owner_user_id"] for d in documents.values())
    want = [("document_owner", o, n) for o, n in owners.items() if o is not None and o not in users]
    assert want and sorted(run(jobs.check_foreign_keys)) == sorted(want)
    assert dict(run(jobs.table_row_counts)) == {
        "raw_events": len(model.raw), "users": len(users), "documents": len(documents), "events": len(model.raw)}


def test_title_conflicts(run, model):
    seen = defaultdict(lambda: (set(), set()))
    for r in model.raw.values():
        if r["document_id"] is not None:
            p = payload(r["raw_json"])
            for values, name in zip(seen[r["document_id"]], ("title", "owner_user_id")):
                values.update({p[name]} - {None})
    kept = model.documents()
    want = [(d, len(t), len(o), kept[d]["title"]) for d, (t, o) in seen.items() if len(t) > 1 or len(o) > 1]
    assert sorted(run(jobs.document_title_conflicts)) == sorted(want)


def test_users_from_stored_rows_alone(run, model):
    stored = {r["event_id"]: r for r in model.bronze}
    assert {r[0]: r[1:] for r in run(jobs.backfill_from_bronze)} == model._users(stored)


def test_estimates_are_close(run, facts, model):
    shares = grouped((f for f in facts if f["event_type"] == SHARE and f["document_id"] is not None), "user_id")
    for user, events, estimate in run(jobs.approx_distinct_documents_shared):
        exact = distinct(shares[user,], "document_id")
        assert events == len(shares[user,]) and abs(estimate - exact) <= max(1, 0.1 * exact)
    days = grouped(facts, day, "user_id")
    exact = Counter(d for d, _ in days)
    got = run(jobs.approx_daily_active_users)
    assert got and all(abs(n - exact[d]) <= max(1, 0.1 * exact[d]) for d, n in got)
    edits = Counter(f["document_id"] for f in facts if f["event_type"] == EDIT and f["document_id"] is not None)
    want = {d: n for d, n in edits.items() if n > 0.005 * sum(edits.values())}
    assert dict(run(jobs.approx_top_edited_documents)) == want
