"""Files that are valid but large, deep or oddly named; their content is made up for these tests."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from docpulse.functions.payload import integer_or_null
from docpulse.functions.times import whole_seconds_between
from docpulse.operators.normalize import normalize_events
from docpulse.plans import daily_load as dl
from docpulse.sources.landing import explode_events, parse_payloads


def statuses(spark, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "source_file int, text string").repartition(2)
    return {r.source_file: (r.status, r.events) for r in parse_payloads(frame).drop("text", "items").collect()}


def test_large_and_deep_files_are_read(spark):
    event = '{"event_id": "e", "event_type": "t", "note": "' + "x" * 1000 + '"}'
    one = spark.createDataFrame([("big.json", event)], "source_file string, event string").repartition(1)
    frame = one.select("source_file", F.concat(F.lit("["), F.repeat(F.concat("event", F.lit(",")), 135_000), "event", F.lit("]")).alias("text"))
    assert parse_payloads(frame).select("status", "events").first() == ("ok", 135_001)
    long = '{"event_id": "e", "event_type": "t", "note": "' + "y" * 21_000_000 + '"}'
    deep = '{"a": ' + "[" * 1200 + "]" * 1200 + "}"
    assert statuses(spark, [long, deep]) == {0: ("ok", 1), 1: ("ok", 1)}


def test_events_beyond_the_limits_stop_the_load(spark, tmp_path):
    small, deep = '{"event_id": "1", "event_type": "t"}', '{"a": ' + "[" * 1600 + "]" * 1600 + "}"
    large = F.concat(F.lit('{"note": "'), F.repeat(F.substring("source_file", 1, 1), 129 << 20), F.lit('"}'))
    one = spark.createDataFrame([("f.json", small)], "source_file string, event string").repartition(1)
    for bad in (large, F.lit(deep)):
        for text in (F.concat(F.lit("["), "event", F.lit(","), bad, F.lit("]")), bad):
            events = explode_events(parse_payloads(one.select("source_file", text.alias("text"))), ["source_file"])
            with pytest.raises(Exception, match="cannot be read.*f.json"):
                events.select("position").collect()
    assert statuses(spark, [f"[{small}, {deep}", f"{deep}, {deep}", f'{deep}, "b": {deep}']) == {
        i: ("invalid_json", 0) for i in range(3)}

    folder, root = tmp_path / "landing", str(tmp_path / "tables")
    folder.mkdir()
    (folder / "deep.json").write_text(f"[{small}, {deep}]")
    with pytest.raises(Exception, match="cannot be read"):
        dl.load_folder(spark, str(folder), root, datetime(2100, 1, 1))
    (folder / "deep.json").write_text(f"[{small}]")  # the path was not recorded, so the mended file is read
    dl.load_folder(spark, str(folder), root, datetime(2100, 1, 1))
    assert dl.TableStore(spark, root).table("raw_events").count() == 1


def test_only_one_strict_value_is_accepted(spark):
    good = ["[]", " [ ] ", '[{"a": 1}, 2]', '{"a": "]"}', '{"a": {"b": [1]}}']
    bad = ["[1] [2]", "[1],[2]", "[1,]", "[,1]", '{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', '{"a": 1', "['a']", "[NaN]", "[", "]", "[]]"]
    got = statuses(spark, [*good, *bad])
    assert [got[i][0] for i in range(len(good))] == ["ok"] * len(good)
    assert [got[i][0] for i in range(len(good), len(got))] == ["invalid_json"] * len(bad)


def test_numbers_as_text_and_integers(spark):
    frame = spark.createDataFrame([("f", '{"event_id": 1e10, "event_type": "t", "user_id": 12.5}')], "source_file string, text string")
    row = normalize_events(explode_events(parse_payloads(frame), ["source_file"]), ["source_file"]).first()
    assert (row.event_id, row.user_id) == ("10000000000", "12.5")
    values = spark.createDataFrame([('"12"',), ('"12\\n"',), ("12",)], "j string").select(integer_or_null(F.parse_json("j")))
    assert [r[0] for r in values.collect()] == [12, None, 12]


def test_durations_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # clocks change within this span
    try:
        ends = [F.lit(x).cast("timestamp_ntz") for x in ("2026-10-25 00:30:00.9", "2026-10-25 03:30:00.8")]
        assert spark.range(1).select(whole_seconds_between(*ends)).first()[0] == 10_799
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def put(folder, name, landed, **event):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        json.dump({"event_type": "document_edit", "timestamp": "2026-12-01T00:00:00Z", **event}, f)
    stamp = datetime.fromisoformat(landed + "+00:00").timestamp()
    os.utime(path, (stamp, stamp))


def test_folder_loads_go_on_from_stored_state(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "tables")
    put(folder, "/".join("abcdefghijklmno") + "/one.json", "2026-12-01T10:00:00", event_id="1", user_id="u1", document_id="d1")
    put(folder, "_hidden.json", "2026-12-01T11:00:00", event_id="2", user_id="u2", document_id="d1")
    put(folder, "note.txt", "2026-12-01T11:00:00", event_id="9")
    put(folder, ".late.json", "2026-12-02T10:00:00", event_id="3", user_id="u1", document_id="d2", owner_user_id="u9")

    def load(day, **how):
        batch = dl.load_folder(spark, folder, root, datetime(2026, 12, day, 6), **how).batch
        store = dl.TableStore(spark, root)
        return batch, sorted(r.event_id for r in store.table("raw_events").collect()), store.table("ingested_files").count()

    first, ids, paths = load(2)
    assert (ids, paths) == (["1", "2"], 2)
    with pytest.raises(dl.OrphanedReferences):
        load(3, orphans="fail")
    store = dl.TableStore(spark, root)
    assert store.last_committed() == first and store.table("events").count() == 2
    second, ids, paths = load(3)
    assert (ids, paths) == (["1", "2", "3"], 3)
    counts = store.read_batches("file_counts", [second]).select("events_read", "accepted", "inserted").collect()
    assert [tuple(r) for r in counts] == [(1, 1, 1)]
    assert [r.missing_id for r in store.read_batches("orphans", [second]).collect()] == ["u9"]
    assert load(4)[1:] == (["1", "2", "3"], 3)
