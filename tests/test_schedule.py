"""The daily load schedule: which run reads a file, and the run list."""

import datetime as dt

from pyspark.sql import functions as F

from docpulse.plans.schedule import LoadSchedule


def test_run_of_a_file(spark):
    s = LoadSchedule.daily("2026-12-02", "2026-12-05")
    assert s.runs == 4
    landed = [dt.datetime(2026, 11, 20, 1), dt.datetime(2026, 12, 2, 5, 59, 59), dt.datetime(2026, 12, 2, 6),
              dt.datetime(2026, 12, 3, 7, 30), dt.datetime(2026, 12, 5, 5)]
    df = spark.createDataFrame([(t,) for t in landed], "landed_ts timestamp_ntz")
    got = [tuple(r) for r in df.select(s.run_index(F.col("landed_ts")).alias("i")).select(
        "i", s.cutoff_of(F.col("i"))).collect()]
    assert got == [(1, dt.datetime(2026, 12, 2, 6)), (1, dt.datetime(2026, 12, 2, 6)),
                   (2, dt.datetime(2026, 12, 3, 6)), (3, dt.datetime(2026, 12, 4, 6)),
                   (4, dt.datetime(2026, 12, 5, 6))]


def test_schedule_from_tables(spark):
    files = spark.createDataFrame([(dt.datetime(2026, 12, 3, 10),), (dt.datetime(2026, 12, 1, 2),)],
                                  "landed_ts timestamp_ntz")
    recorded = spark.createDataFrame([(dt.datetime(2026, 12, 1, 6, 10),)], "recorded_ts timestamp_ntz")
    s = LoadSchedule.covering(recorded, files)
    assert (s.first_cutoff, s.last_cutoff) == (dt.datetime(2026, 12, 2, 6), dt.datetime(2026, 12, 4, 6))
    nothing_recorded = LoadSchedule.covering(recorded.where("false"), files)
    assert nothing_recorded.first_cutoff == dt.datetime(2026, 12, 1, 6)
