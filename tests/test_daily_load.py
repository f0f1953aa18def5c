"""Stateful daily loads: they agree with the one-pass catch-up, survive a stop
after any table write, can be run as separate stages, and ignore replays."""

from datetime import timedelta

import pytest

from docpulse import jobs
from docpulse.plans import daily_load as dl
from docpulse.plans import tables
from docpulse.plans.loading import RAW_COLUMNS, CatchUp
from docpulse.plans.schedule import LoadSchedule
from tests.conftest import data_dir


class Stop(RuntimeError):
    pass


@pytest.fixture(scope="module")
def src(spark):
    s = jobs.Sources(spark, data_dir("odd"))
    short = LoadSchedule(s.schedule.first_cutoff, s.schedule.first_cutoff + timedelta(days=2))
    expected = CatchUp(s.files, s.checkpoint, s.bronze, short)
    want = {
        "raw_events": rows(expected.raw.select(*RAW_COLUMNS)),
        "users": rows(tables.build_users(expected.raw)),
        "documents": rows(tables.build_documents(expected.raw)),
        "events": rows(tables.build_events(expected.raw)),
    }
    return s, short, want


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def store_rows(store, name):
    df = store.table(name)
    cols = {"raw_events": RAW_COLUMNS, "events": tables.EVENTS_COLUMNS,
            "users": ["user_id", "first_seen_ts", "last_seen_ts"],
            "documents": ["document_id", "title", "owner_user_id", "created_ts", "last_seen_ts"]}[name]
    return rows(df.select(*cols))


def new_store(spark, scratch, s, name):
    return dl.open_store(spark, f"{scratch}/{name}", s.bronze, s.checkpoint)


def test_runs_equal_catch_up(spark, scratch, src):
    s, short, want = src
    store = new_store(spark, scratch, s, "clean")
    dl.run_schedule(store, s.files, short)
    for name, expected in want.items():
        assert store_rows(store, name) == expected, name


@pytest.mark.parametrize("stop_after", ["raw_events", "users", "documents", "events", "ingested_files"])
def test_stop_after_any_write_then_retry(spark, scratch, src, stop_after):
    s, short, want = src
    store = new_store(spark, scratch, s, f"stop-{stop_after}")

    def stop(table):
        if table == stop_after:
            raise Stop(table)

    for i, cut in enumerate(short.cutoffs(), start=1):
        if i == 2:
            with pytest.raises(Stop):
                dl.daily_load(store, s.files, cut, on_write=stop)
            if store.last_committed() >= i:
                continue
        dl.daily_load(store, s.files, cut)
    for name, expected in want.items():
        assert store_rows(store, name) == expected, (stop_after, name)


def test_stages_rerun_alone(spark, scratch, src):
    s, short, want = src
    store = new_store(spark, scratch, s, "staged")
    for i, cut in enumerate(short.cutoffs(), start=1):
        paths = dl.raw_load(store, s.files, cut, i)
        dl.raw_load(store, s.files, cut, i)
        dl.transform(store, i)
        dl.transform(store, i)
        dl.record(store, paths, cut, i)
    for name, expected in want.items():
        assert store_rows(store, name) == expected, name


def test_replay_after_lost_checkpoint_changes_nothing(spark, scratch, src):
    s, short, want = src
    store = new_store(spark, scratch, s, "replay")
    dl.run_schedule(store, s.files, short)
    before = {n: store_rows(store, n) for n in want}
    offered_before = s.files.where(s.files.landed_ts < short.last_cutoff)
    dl.daily_load(store, offered_before, short.last_cutoff + timedelta(days=1),
                  recorded=s.checkpoint.select("file_path"))
    for name in want:
        assert store_rows(store, name) == before[name], name
