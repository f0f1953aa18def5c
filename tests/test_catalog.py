"""Stored tables and reports used from SQL by their names, and what loads leave behind in the store."""

import os
from datetime import timedelta

import pytest

from docpulse import jobs
from docpulse.plans import reports
from docpulse.plans.daily_load import load_folder, open_store, run_schedule
from docpulse.plans.quality import load_log
from docpulse.plans.schedule import LoadSchedule
from docpulse.sources.store import TableStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store(spark, scratch):
    s = jobs.Sources(spark, data_dir("odd"))
    made = open_store(spark, f"{scratch}/catalog", s.bronze, s.checkpoint)
    run_schedule(made, s.files, LoadSchedule(s.schedule.first_cutoff, s.schedule.first_cutoff + timedelta(days=1)))
    return made


def rows(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


def test_calls_over_a_folder_continue(spark, scratch):
    folder, root = os.path.join(scratch, "growing"), os.path.join(scratch, "growing-tables")

    def land(path, body, stamp):  # made-up event files for the test
        os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
        with open(f"{folder}/{path}", "w") as fh:
            fh.write(body)
        os.utime(f"{folder}/{path}", (stamp.timestamp(), stamp.timestamp()))

    from datetime import datetime, timezone

    day = datetime(2026, 12, 1, 6, tzinfo=timezone.utc)
    land("a/_b/.one.json", '[{"event_id": 1, "event_type": "x", "user_id": "u"}, 3]', day - timedelta(hours=1))
    land("a/two.txt", "no event file", day - timedelta(hours=1))
    load_folder(spark, folder, root, day.replace(tzinfo=None), known_as="/srv/in")
    load_folder(spark, folder, root, day.replace(tzinfo=None), known_as="/srv/in")
    land("three.json", '{"event_id": 2, "event_type": "x", "user_id": "v"}', day)
    land("four.json", '{"event_id": 1, "event_type": "y"}', day)
    load_folder(spark, folder, root, datetime(2026, 12, 2, 6), known_as="/srv/in")
    store = TableStore(spark, root)
    assert [tuple(r)[1:] for r in load_log(store).orderBy("run_ts", "raw_events").collect()] == [
        (1, 1, 1, 1, 0, 1), (1, 0, 1, 1, 0, 1), (3, 2, 2, 2, 0, 2)]
    assert rows(store.table("raw_events").select("event_id", "event_type", "source_file")) == [
        ("1", "x", "/srv/in/a/_b/.one.json"), ("2", "x", "/srv/in/three.json")]
    assert store.table("ingested_files").count() == 3
