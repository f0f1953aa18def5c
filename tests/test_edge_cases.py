"""Small hand-built inputs for the parsing, alias, time and payload rules.

All file bodies and events below are made up for the tests, including the
deliberately broken ones.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from docpulse.functions.payload import payload_fields
from docpulse.functions.times import parse_event_ts
from docpulse.plans.loading import file_events, parse_files
from docpulse.plans.reports import dau_spikes, heavy_sharers_without_edits, shared_documents_per_user
from tests.model import normalize, parse_file, parse_ts, payload

BODIES = {
    "/l/a.json": b'[{"event_id": "a1", "event_type": "x"}, 5, null, [1], {"event_id": "a2", "event_type": "x"}]',
    "/l/blank.json": b"  \n\t ",
    "/l/empty.json": b"",
    "/l/scalar.json": b"42",
    "/l/trunc.json": b'{"event_id": "t1", "event_type": "x"',
    "/l/lines.json": b'{"event_id": "j1", "event_type": "x"}\n{"event_id": "j2", "event_type": "x"}',
    "/l/junk.json": b'{"event_id": "k1", "event_type": "x"} trailing',
    "/l/twoobj.json": b'{"event_id": "k2", "event_type": "x"},{"event_id": "k3", "event_type": "x"}',
    "/l/closing.json": b'{"event_id": "k4", "event_type": "x"}]',
    "/l/bom.json": '\ufeff{"event_id": "b1", "event_type": "x"}'.encode(),
    "/l/nan.json": b'{"event_id": "n1", "event_type": "x", "v": NaN}',
    "/l/utf.json": b'{"event_id": "u1", "event_type": "x", "note": "ab\xffcd"}',
    "/l/dup.json": b'{"event_id": "d1", "event_type": "x", "user_id": "first", "user_id": "last"}',
    "/l/str.json": b'"just text"',
    "/l/emptyarr.json": b"[]",
    "/l/nested/deep.json": b'{"event_id": 0, "event_type": " Document_EDIT\\t"}',
    "/l/aliases.json": json.dumps([
        {"event_id": "al1", "event_type": "x", "user_id": 0, "userId": "a"},
        {"event_id": "al2", "event_type": "x", "user_id": " ", "userId": "a"},
        {"event_id": "al3", "event_type": "x", "uid": 0},
        {"event_id": "al4", "event_type": "x", "timestamp": "", "ts": "2025-01-01T00:00:00Z"},
        {"event_id": "al5", "event_type": "x", "document_id": [], "documentId": {}, "doc_id": False},
        {"event_id": "al6", "event_type": "x", "session_id": "s\u3000", "time": 1735725912},
        {"event_type": "x"},
        {"event_id": "  ", "event_type": "x"},
        {"event_id": "nt"},
        {},
    ]).encode(),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(p, dt.datetime(2025, 1, 1), bytearray(b)) for p, b in BODIES.items()]
    return spark.createDataFrame(rows, "file_path string, landed_ts timestamp_ntz, body binary")


def test_texts_are_parsed_only_after_they_are_dealt_out(files):
    plan = file_events(parse_files(files, []), [])._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("RepartitionByExpression")
    assert "from_json" in after and "from_json" not in before


def test_classification_matches_python_json(files):
    parsed = parse_files(files, []).select("source_file", "status", "events").collect()
    got = {r["source_file"]: (r["status"], r["events"]) for r in parsed}
    for path, body in BODIES.items():
        status, evs = parse_file(body)
        assert got[path] == (status, len(evs)), path
    assert got["/l/nan.json"][0] == "invalid_json"
    assert got["/l/bom.json"][0] == "invalid_json"
    assert got["/l/blank.json"] == ("empty", 0)
    assert got["/l/a.json"] == ("ok", 2)
    assert got["/l/str.json"] == ("not_object", 0)


def test_normalized_fields_match_python(files):
    events = file_events(parse_files(files, []), []).collect()
    got = {(r["source_file"], r["position"]): r.asDict() for r in events}
    expected = {}
    for path, body in BODIES.items():
        for pos, ev in parse_file(body)[1]:
            expected[(path, pos)] = normalize(ev)
    assert set(got) == set(expected)
    for key, want in expected.items():
        g = got[key]
        assert g["reject_reason"] == want["reject_reason"], key
        for col in ["event_id", "event_type", "user_id", "document_id", "session_id"]:
            assert g[col] == want[col], (key, col, g[col], want[col])
        assert g["event_ts_raw"] == want["event_ts"], key
        assert json.loads(g["raw_json"]) == json.loads(want["raw_json"]), key
    assert got[("/l/a.json", 4)]["event_id"] == "a2"
    assert got[("/l/nested/deep.json", 0)]["event_id"] == "0"
    assert got[("/l/nested/deep.json", 0)]["event_type"] == "document_edit"
    assert got[("/l/dup.json", 0)]["user_id"] == "last"
    assert "\ufffd" in got[("/l/utf.json", 0)]["raw_json"]
    assert got[("/l/aliases.json", 0)]["user_id"] == "a"
    assert got[("/l/aliases.json", 1)]["user_id"] is None
    assert got[("/l/aliases.json", 2)]["user_id"] == "0"
    assert got[("/l/aliases.json", 3)]["event_ts_raw"] == "2025-01-01T00:00:00Z"
    assert got[("/l/aliases.json", 6)]["reject_reason"] == "missing_event_id"
    assert got[("/l/aliases.json", 8)]["reject_reason"] == "missing_event_type"
    assert got[("/l/aliases.json", 9)]["reject_reason"] == "missing_event_id"


TIMES = ["2025-03-01T23:30:00-02:00", "nope", "1735725912", "2025-01-01", " 2025-01-01T10:00:00Z ",
         "2025-01-01 10:00", "2025-01-01T10:00:00.123456789+05:30", "2025-02-30T10:00:00Z", "2025-01-01T24:00:00Z",
         "2025-1-1", "01/12/2026 10:00", "2025-01-01T10:00:00z", "2025-01-01T10:00Z", "", None,
         "2025-06-15T12:00:00.5", "2025-12-31T23:59:59+14:00"]


def test_event_times(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "t string")
    got = [r[0] for r in df.select(parse_event_ts(F.col("t"))).collect()]
    assert got == [parse_ts(t) for t in TIMES]
    assert got[0] == dt.datetime(2025, 3, 2, 1, 30)


PAYLOADS = [
    {"document": {"title": "T", "owner_user_id": "o"}, "title": "ignored"},
    {"document": {"title": None}, "title": "fallback", "ownerUserId": "o2"},
    {"document": "not an object", "title": ""},
    {"comment": {"text": "c"}, "comment_text": "ignored"},
    {"comment_text": 0},
    {"sharedWithUserId": "x@example.invalid"},
    {"edit": {"chars_delta": 0}, "edit_chars_delta": 7},
    {"edit_chars_delta": "-12"},
    {"edit_chars_delta": "1.5"},
    {"edit_chars_delta": 1.0},
    {"edit_chars_delta": " 3"},
    {"edit": {"chars_delta": "words"}, "edit_chars_delta": 4},
    {"edit_chars_delta": 99999999999999999999999},
]


def test_payload_fields(spark):
    df = spark.createDataFrame([(json.dumps(p),) for p in PAYLOADS], "j string")
    fields = payload_fields(F.try_parse_json(F.col("j")))
    got = [r.asDict() for r in df.select(*[c.alias(n) for n, c in fields.items()]).collect()]
    want = [payload(json.dumps(p)) for p in PAYLOADS]
    assert got == want


def facts(spark, rows):
    return spark.createDataFrame(rows, "event_id string, event_type string, event_ts timestamp_ntz, "
                                       "user_id string, document_id string")


def test_spikes_exact_tie_and_flag(spark):
    base = dt.datetime(2025, 1, 1, 12)
    rows = []
    # nine days with one user and one day with eleven: mean 2, sigma 3, threshold 8 -> one spike
    for d in range(9):
        rows.append((f"a{d}", "x", base + dt.timedelta(days=d), "u0", None))
    rows += [(f"b{i}", "x", base + dt.timedelta(days=9), f"u{i}", None) for i in range(11)]
    got = dau_spikes(facts(spark, rows), as_of="2025-01-10").collect()
    assert [(r["event_date"], r["dau"]) for r in got] == [(dt.date(2025, 1, 10), 11)]
    assert got[0]["mean_dau"] == pytest.approx(2.0) and got[0]["spike_threshold"] == pytest.approx(8.0)
    # four days at one and one at six: mean 2, sigma 2, threshold 6 -> an exact tie, no spike
    rows = [(f"c{d}", "x", base + dt.timedelta(days=d), "u0", None) for d in range(4)]
    rows += [(f"e{i}", "x", base + dt.timedelta(days=4), f"u{i}", None) for i in range(6)]
    assert dau_spikes(facts(spark, rows), as_of="2025-01-05").collect() == []


def test_heavy_sharers(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(f"s{i}", "document_shared", t, "four", f"d{i}") for i in range(4)]
    rows += [(f"n{i}", "document_shared", t, "nulldocs", None) for i in range(5)]
    rows += [(f"e{i}", "document_shared", t, "editor", f"d{i}") for i in range(5)]
    rows += [("ed", "document_edit", t, "editor", "d0")]
    df = facts(spark, rows)
    assert [tuple(r) for r in heavy_sharers_without_edits(df).collect()] == [("nulldocs", 5, 0)]
    assert "nulldocs" not in [r["user_id"] for r in shared_documents_per_user(df).collect()]


def test_hour_start_ignores_session_zone(spark):
    from docpulse.functions.times import hour_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 12, 1, 10, 45, 12),), (dt.datetime(1969, 12, 31, 23, 59),)],
                                   "ts timestamp_ntz")
        got = [r[0] for r in df.select(hour_start(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2026, 12, 1, 10), dt.datetime(1969, 12, 31, 23)]
