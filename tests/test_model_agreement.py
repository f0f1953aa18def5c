"""The one-pass catch-up and table builders agree with a sequential pure-Python model."""

import json

import pytest

from docpulse import jobs
from tests.conftest import data_dir
from tests.model import Model, isclose, normalize, parse_file


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    folder = data_dir(request.param)
    return folder, Model(folder), jobs.Sources(spark, folder)


def test_raw_table(case):
    folder, model, src = case
    rows = {r["event_id"]: r.asDict() for r in src.catchup.raw_table().collect()}
    assert set(rows) == set(model.raw)
    for eid, want in model.raw.items():
        got = rows[eid]
        for col in ["event_type", "event_ts", "user_id", "document_id", "session_id", "source_file"]:
            assert got[col] == want[col], (eid, col, got[col], want[col])
        assert json.loads(got["raw_json"]) == json.loads(want["raw_json"]), eid


def test_users(case):
    folder, model, src = case
    got = {r["user_id"]: (r["first_seen_ts"], r["last_seen_ts"]) for r in src.users().collect()}
    assert got == model.users()


def test_documents(case):
    folder, model, src = case
    got = {r["document_id"]: r.asDict() for r in src.documents().collect()}
    want = model.documents()
    assert set(got) == set(want)
    for d, w in want.items():
        for col in ["title", "owner_user_id", "created_ts", "last_seen_ts"]:
            assert got[d][col] == w[col], (d, col, got[d][col], w[col])


def test_events(case):
    folder, model, src = case
    got = {r["event_id"]: r.asDict() for r in src.events().collect()}
    want = model.events()
    assert set(got) == set(want)
    for eid, w in want.items():
        for col, v in w.items():
            assert got[eid][col] == v, (eid, col, got[eid][col], v)
    pks = [r["event_pk"] for r in got.values()]
    assert len(set(pks)) == len(pks) and min(pks) >= 1


def test_event_pk_order(case):
    folder, model, src = case
    got = {r["event_id"]: r["event_pk"] for r in src.events().collect()}
    order = sorted(model.raw.values(), key=lambda r: (r["run_index"], r["source_file"].split("/"),
                                                       r.get("position", -1) if r["run_index"] else -1,
                                                       r["event_id"]))
    pks = [got[r["event_id"]] for r in order]
    assert pks == sorted(pks)


def test_file_metrics(case):
    folder, model, src = case
    got = {r["source_file"]: r.asDict() for r in jobs.ingest_file_metrics(src.spark, folder).collect()}
    assert set(got) == set(model.file_metrics)
    for path, w in model.file_metrics.items():
        for col in ["run_ts", "events_read", "accepted", "inserted", "skipped_missing_id", "skipped_missing_type"]:
            assert got[path][col] == w[col], (path, col)


def test_classify_and_normalize(case, spark):
    folder, model, src = case
    files = {f["file_path"]: f for f in model.files if f["file_path"].endswith(".json")}
    got = {r["source_file"]: (r["status"], r["events"]) for r in jobs.classify_event_files(spark, folder).collect()}
    assert set(got) == set(files)
    for path, f in files.items():
        status, evs = parse_file(f["body"])
        assert got[path] == (status, len(evs)), path
    norm = {(r["source_file"], r["position"]): r.asDict() for r in jobs.normalize_event_fields(spark, folder).collect()}
    want = {}
    for path, f in files.items():
        for pos, ev in parse_file(f["body"])[1]:
            n = normalize(ev)
            if n["reject_reason"] is None:
                want[(path, pos)] = n
    assert set(norm) == set(want)
    for k, w in want.items():
        for col in ["event_id", "event_type", "user_id", "document_id", "session_id"]:
            assert norm[k][col] == w[col], (k, col, norm[k][col], w[col])
        assert norm[k]["event_ts_raw"] == w["event_ts"], k


def test_late_event_merge(case, spark):
    folder, model, src = case
    got = sorted(tuple(r) for r in jobs.late_event_merge(spark, folder).collect())
    assert got == sorted(model.late_merges)


def test_record_ingested_files(case, spark):
    folder, model, src = case
    got = {r["file_path"]: r["from_run"] for r in jobs.record_ingested_files(spark, folder).collect()}
    assert set(got) == model.recorded
    for path, run in model.file_run.items():
        assert got[path] == run


def test_numbers_are_close_helper():
    assert isclose(1.0, 1.0 + 1e-12)
