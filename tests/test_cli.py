"""The command line lists the runnable jobs."""

from docpulse.__main__ import available_jobs


def test_jobs_are_listed():
    names = available_jobs()
    for name in ["daily_active_users", "ingest_all_runs", "topic_ingest", "share_influence_rank"]:
        assert name in names
    assert "read_table" not in names
