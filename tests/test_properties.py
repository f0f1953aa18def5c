"""Property tests: Spark's file classification and time parsing agree with
Python on generated inputs. All inputs are generated for the tests."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docpulse.functions.times import parse_event_ts
from docpulse.plans.loading import parse_files
from tests.model import parse_file, parse_ts

TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=8)
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), TEXT,
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=4),
                                                       st.dictionaries(TEXT, inner, max_size=4)), max_leaves=12)


@st.composite
def bodies(draw):
    value = draw(st.one_of(VALUES, st.lists(st.dictionaries(TEXT, VALUES, max_size=4), max_size=4)))
    text = json.dumps(value, ensure_ascii=draw(st.booleans()))
    mutation = draw(st.sampled_from(["none", "truncate", "junk", "bom", "lines", "nan", "space", "dupkey"]))
    if mutation == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif mutation == "junk":
        text += draw(st.sampled_from([" x", "}", "]", ",1", "\n{}", " "]))
    elif mutation == "bom":
        text = "\ufeff" + text
    elif mutation == "lines":
        text = text + "\n" + text
    elif mutation == "nan":
        text = text.replace("0", "NaN", 1)
    elif mutation == "space":
        text = draw(st.sampled_from([" ", "\u3000", "\x1c", "\t\n", "\xa0"])) + text + "\u2028"
    elif mutation == "dupkey" and text.startswith("{") and len(text) > 2:
        text = '{"k": 1, "k": 2, ' + text[1:] if text != "{}" else '{"k": 1, "k": 2}'
    return text.encode("utf-8")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(bodies(), min_size=40, max_size=40))
def test_classification_agrees_with_python(spark, samples):
    rows = [(f"/p/{i}.json", dt.datetime(2025, 1, 1), bytearray(b)) for i, b in enumerate(samples)]
    df = spark.createDataFrame(rows, "file_path string, landed_ts timestamp_ntz, body binary")
    got = {r["source_file"]: (r["status"], r["events"]) for r in parse_files(df, []).select(
        "source_file", "status", "events").collect()}
    for i, body in enumerate(samples):
        status, events = parse_file(body)
        assert got[f"/p/{i}.json"] == (status, len(events)), body


@st.composite
def times(draw):
    date = draw(st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31))).isoformat()
    if draw(st.booleans()):
        date = date.replace("-", draw(st.sampled_from(["-", "/", ""])), 1)
    parts = [date]
    if draw(st.booleans()):
        parts.append(draw(st.sampled_from(["T", " ", "t", "  "])))
        parts.append(f"{draw(st.integers(0, 25)):02d}:{draw(st.integers(0, 61)):02d}")
        if draw(st.booleans()):
            parts.append(f":{draw(st.integers(0, 61)):02d}")
            if draw(st.booleans()):
                parts.append("." + "".join(draw(st.lists(st.sampled_from("0123456789"), min_size=1, max_size=9))))
    zone = draw(st.sampled_from(["", "", "Z", "z", "+05:30", "-02:00", "+14:00", "-19:00", "+0530", "UTC"]))
    pad = draw(st.sampled_from(["", " ", "\t", "\u3000"]))
    return pad + "".join(parts) + zone + pad


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                HealthCheck.too_slow])
@given(st.lists(st.one_of(times(), TEXT), min_size=60, max_size=60))
def test_time_parsing_agrees_with_python(spark, samples):
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [r[0] for r in df.select(parse_event_ts(F.col("t"))).collect()]
    assert got == [parse_ts(s) for s in samples]
