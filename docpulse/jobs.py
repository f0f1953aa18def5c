"""Runnable jobs: each takes a session and the folder holding the source tables.

The folder holds Parquet tables ``event_files`` (the landing folder's
inventory with file bytes), ``ingested_files`` (checkpoint of earlier loads),
``bronze_history`` (raw table written by earlier loads) and ``event_stream``
(messages read from the app-events topic).  The load schedule is daily at
06:00 UTC from the first cut-off after the checkpoint's last record through
the first cut-off after the last landed file; reports are as of the last
cut-off's date.  Jobs that maintain tables write them under the session's
checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.plans import quality, reports, tables
from docpulse.plans.loading import CatchUp, new_files
from docpulse.plans.schedule import LoadSchedule
from docpulse.session import prepare
from docpulse.sources import landing
from docpulse.sources.store import file_signature, materialized


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """The source tables of one folder and the catch-up over them."""

    def __init__(self, spark: SparkSession, source_dir: str, schedule: LoadSchedule | None = None):
        prepare(spark)
        self.spark = spark
        self.files = read_table(spark, source_dir, "event_files")
        self.checkpoint = read_table(spark, source_dir, "ingested_files")
        self.bronze = read_table(spark, source_dir, "bronze_history")
        self.source_dir = source_dir
        self.schedule = schedule or LoadSchedule.covering(self.checkpoint, self.files)
        self.catchup = CatchUp(self.files, self.checkpoint, self.bronze, self.schedule)

    @property
    def as_of(self) -> str:
        return self.schedule.last_cutoff.date().isoformat()

    def enriched(self) -> DataFrame:
        """The raw table after all runs with parsed times and payload fields.

        It is written once per snapshot of the source tables under the
        checkpoint folder and read back, so the tables and reports built from
        it scan stored Parquet (with column pruning and filter push-down)
        instead of re-parsing every file.  The folder name is a fingerprint of
        the source files (paths, sizes, modification times) and the schedule,
        so changed inputs get a new one.
        """
        key = self._fingerprint()
        return materialized(self.spark, f"enriched-raw-{key}", lambda: tables.enrich(self.catchup.raw))

    def events(self) -> DataFrame:
        """The flattened events table after all runs."""
        return tables.build_events(self.enriched())

    def report_events(self) -> DataFrame:
        """The events table's columns without surrogate keys, for reports."""
        return self.enriched()

    def _fingerprint(self) -> str:
        parts = [file_signature(self.spark, [f"{self.source_dir.rstrip('/')}/{name}.parquet"
                                             for name in ("event_files", "ingested_files", "bronze_history")])]
        parts.append(f"{self.schedule.first_cutoff.isoformat()}/{self.schedule.last_cutoff.isoformat()}")
        return hashlib.sha256("|".join(parts).encode()).hexdigest()[:24]

    def added(self) -> DataFrame:
        """The raw rows that the runs added, from the stored table."""
        return self.enriched().where(F.col("run_index") > 0).withColumn("event_ts", F.col("event_ts_raw"))

    def users(self) -> DataFrame:
        """The users table after all runs."""
        return tables.build_users(self.enriched())

    def documents(self) -> DataFrame:
        """The documents table after all runs, metadata frozen at first sight."""
        return tables.build_documents(self.enriched())


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


# ---------------------------------------------------------------- files


def scan_event_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event file in the landing folder with its decoded text."""
    prepare(spark)
    return landing.scan_event_files(read_table(spark, source_dir, "event_files"))


def classify_event_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event file as usable ('ok') or set aside as empty, invalid_json or not_object."""
    prepare(spark)
    return landing.classify_event_files(read_table(spark, source_dir, "event_files"))


def explode_json_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per event object of every usable event file, with its position."""
    prepare(spark)
    return landing.explode_json_payloads(read_table(spark, source_dir, "event_files"))


def _all_file_events(spark: SparkSession, source_dir: str) -> DataFrame:
    from docpulse.plans.loading import file_events, parse_files

    files = read_table(spark, source_dir, "event_files").where(landing.is_event_file(F.col("file_path")))
    return file_events(parse_files(files, []), [])


def normalize_event_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted event objects of every event file, with typed, trimmed fields."""
    prepare(spark)
    return _all_file_events(spark, source_dir).where(F.col("reject_reason").isNull()).select(
        "source_file", "position", "event_id", "event_type", "event_ts_raw", "user_id", "document_id", "session_id")


def reject_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event objects of every event file rejected for a missing id or type."""
    prepare(spark)
    return quality.reject_missing_required(_all_file_events(spark, source_dir))


def discover_new_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event files the last scheduled run must consider: landed before it and not yet recorded."""
    s = _sources(spark, source_dir)
    return new_files(s.files, s.checkpoint, before=s.schedule.last_cutoff).select("file_path")


def dedup_first_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """First copy per new event id over all offered files, by path then position."""
    from docpulse.plans.loading import first_copies

    s = _sources(spark, source_dir)
    events = s.catchup.accepted.select("event_id", "source_file", "position")
    return first_copies(events, s.bronze.select("event_id"), ["path_parts", "position"]).select(
        "event_id", "source_file", "position")


def ingest_file_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-file counters of the catch-up runs."""
    s = _sources(spark, source_dir)
    c = s.catchup
    offered = c.offered.select(F.col("file_path").alias("source_file"), "run_ts")
    return quality.ingest_file_metrics(offered, c.events, s.added())


def record_ingested_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The checkpoint after the catch-up runs, with the run that read each file."""
    s = _sources(spark, source_dir)
    return quality.recorded_files(s.checkpoint, s.catchup.offered)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: rows added, late rows, rows without a usable time, worst lateness."""
    s = _sources(spark, source_dir)
    return quality.late_arrival_report(s.added(), s.schedule)


def late_event_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs whose late events moved a known user's first-seen time earlier."""
    s = _sources(spark, source_dir)
    return quality.late_event_merge(s.enriched(), s.schedule)


def duplicate_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event ids delivered more than once, which copy was kept, and whether copies differ."""
    s = _sources(spark, source_dir)
    return quality.duplicate_event_report(s.bronze, s.catchup.accepted, s.enriched())


# ---------------------------------------------------------------- tables


def raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw audit table after catching up all runs in one pass."""
    from docpulse.plans.loading import RAW_COLUMNS

    rows = _sources(spark, source_dir).enriched().withColumn("event_ts", F.col("event_ts_raw"))
    return rows.select(*RAW_COLUMNS)


def parse_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw event's time text read as a UTC instant, its date and weekday."""
    return tables.parse_event_time(_sources(spark, source_dir).enriched())


def extract_payload_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title, owner, comment, share recipient and edit size of each raw event."""
    return tables.extract_payload_fields(_sources(spark, source_dir).enriched())


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension after all runs."""
    return _sources(spark, source_dir).users()


def build_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents dimension after all runs, with metadata frozen at first sight."""
    return _sources(spark, source_dir).documents()


def build_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened events table after all runs."""
    return _sources(spark, source_dir).events()


def assign_event_pk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact row's stable surrogate key."""
    return _sources(spark, source_dir).events().select("event_id", "event_pk")


def backfill_from_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users dimension rebuilt from the stored raw table alone."""
    prepare(spark)
    return tables.build_users(read_table(spark, source_dir, "bronze_history"))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Owners who are not users, and event users or documents missing from their tables."""
    s = _sources(spark, source_dir)
    return quality.check_foreign_keys(s.users(), s.documents(), s.report_events())


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of raw_events, users, documents and events after all runs."""
    s = _sources(spark, source_dir)
    raw = s.enriched()
    return quality.table_row_counts({"raw_events": raw, "users": s.users(), "documents": s.documents(),
                                     "events": s.events()})


def alias_usage_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which alias supplied time, user, document and session fields, and how often."""
    return quality.alias_usage_stats(_sources(spark, source_dir).enriched())


def document_title_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose events disagree on title or owner, with the kept title."""
    s = _sources(spark, source_dir)
    return quality.document_title_conflicts(s.enriched(), s.documents())


# ---------------------------------------------------------------- reports


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users per day over the trailing 30 days, no upper bound."""
    s = _sources(spark, source_dir)
    return reports.daily_active_users(s.report_events(), s.as_of)


def dau_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose DAU exceeds mean + 2 population standard deviations."""
    s = _sources(spark, source_dir)
    return reports.dau_spikes(s.report_events(), s.as_of)


def sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per app session with start, end, duration and events."""
    return reports.sessions(_sources(spark, source_dir).report_events())


def avg_session_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: mean session length and session count, longest first."""
    return reports.avg_session_duration(reports.sessions(_sources(spark, source_dir).report_events()))


def top_edited_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents with the most edit events."""
    return reports.top_edited_documents(_sources(spark, source_dir).report_events())


def top_commented_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents with the most comments."""
    return reports.top_commented_documents(_sources(spark, source_dir).report_events())


def shared_documents_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sharing user: distinct documents shared and share events."""
    return reports.shared_documents_per_user(_sources(spark, source_dir).report_events())


def shared_never_edited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents shared at least once and never edited."""
    return reports.shared_never_edited(_sources(spark, source_dir).report_events())


def heavy_sharers_without_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with at least five shares and no edits."""
    return reports.heavy_sharers_without_edits(_sources(spark, source_dir).report_events())


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per active day: distinct users that day, in the last 7 and in the last 30 days."""
    return reports.rolling_active_users(_sources(spark, source_dir).report_events())


def new_users_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users by the date they were first seen."""
    return reports.new_users_per_day(_sources(spark, source_dir).users())


def documents_created_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents by creation date, with known titles and owners."""
    return reports.documents_created_per_day(_sources(spark, source_dir).documents())


def daily_event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users per day and event type."""
    return reports.daily_event_type_counts(_sources(spark, source_dir).report_events())


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user activity counts with first and last seen."""
    return reports.user_activity_summary(_sources(spark, source_dir).report_events())


def document_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document activity counts, editors and net characters changed."""
    return reports.document_activity_summary(_sources(spark, source_dir).report_events())


def weekday_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct users by weekday."""
    return reports.weekday_activity(_sources(spark, source_dir).report_events())


def share_recipients_per_document(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shared document: share events and distinct recipients."""
    return reports.share_recipients_per_document(_sources(spark, source_dir).report_events())


def unparseable_time_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose time text cannot be read as a timestamp."""
    return reports.unparseable_time_events(_sources(spark, source_dir).report_events())


def session_length_distribution_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session count and length statistics by the weekday sessions started."""
    return reports.session_length_distribution_by_weekday(
        reports.sessions(_sources(spark, source_dir).report_events()))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active users estimated with HyperLogLog++."""
    s = _sources(spark, source_dir)
    return reports.approx_daily_active_users(s.report_events(), s.as_of)


def approx_distinct_documents_shared(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sharing user: share events and an estimated distinct-document count."""
    return reports.approx_distinct_documents_shared(_sources(spark, source_dir).report_events())


def approx_session_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length."""
    return reports.approx_session_duration_quantiles(reports.sessions(_sources(spark, source_dir).report_events()))


def approx_top_edited_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents holding more than 0.5% of all edits."""
    return reports.approx_top_edited_documents(_sources(spark, source_dir).report_events())


def sample_events_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """About one percent of each event type's fact rows, reproducible by seed."""
    return reports.sample_events_by_type(_sources(spark, source_dir).report_events())


def session_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """App sessions split at 30 minutes without an event."""
    return reports.session_gap_report(_sources(spark, source_dir).report_events())


def share_follow_ups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per share, when its recipient was next active on the document."""
    return reports.share_follow_ups(_sources(spark, source_dir).report_events())


def weekly_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week."""
    return reports.weekly_user_retention(_sources(spark, source_dir).report_events())


def payload_field_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every JSON field of the raw events by event type and value type, to find fields worth a column."""
    from docpulse.plans.inventory import payload_field_inventory as inventory

    return inventory(_sources(spark, source_dir).enriched())


# ---------------------------------------------------------------- maintained tables


def _store(s: Sources, name: str):
    from docpulse.plans.daily_load import open_store
    from docpulse.session import new_work_dir

    return open_store(s.spark, new_work_dir(s.spark, name), s.bronze, s.checkpoint)


def daily_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first scheduled load: the rows it adds to the raw table (tables written per stage)."""
    from docpulse.plans.daily_load import daily_load
    from docpulse.plans.loading import RAW_COLUMNS

    s = _sources(spark, source_dir)
    store = _store(s, "daily-load")
    result = daily_load(store, s.files, s.schedule.first_cutoff)
    return store.read_batches("raw_events", [result.batch]).select(*RAW_COLUMNS)


def ingest_all_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled load in order, each writing all tables; the final raw table."""
    from docpulse.plans.loading import RAW_COLUMNS

    return completed_loads(_sources(spark, source_dir)).table("raw_events").select(*RAW_COLUMNS)


def staged_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled load as three separately run stages; the final events table.

    Each run's transform stage is run twice to show that a stage can be
    repeated on its own without changing the result.
    """
    from docpulse.plans import daily_load as dl

    s = _sources(spark, source_dir)
    store = _store(s, "staged")
    for i, cut in enumerate(s.schedule.cutoffs(), start=1):
        paths = dl.raw_load(store, s.files, cut, i)
        dl.transform(store, i)
        dl.transform(store, i)
        dl.record(store, paths, cut, i)
    return store.table("events").select(*tables.EVENTS_COLUMNS)


def load_duration_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled load in order: what it read and how long each stage took."""
    from docpulse.plans.daily_load import timed_schedule

    s = _sources(spark, source_dir)
    return timed_schedule(_store(s, "timed"), s.files, s.schedule)


def orphan_owner_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scheduled load with its key check; documents whose owner was unknown, and when the owner turned up."""
    s = _sources(spark, source_dir)
    store = completed_loads(s)
    return quality.orphan_owner_log(store.table("documents"), store.read_upto("events", store.last_committed()), s.schedule)


def completed_loads(s: Sources):
    """A store after every scheduled load, performed once for the same source tables and then shared."""
    from docpulse.plans.daily_load import open_store, run_schedule
    from docpulse.session import checkpoint_root

    store = open_store(s.spark, f"{checkpoint_root(s.spark).rstrip('/')}/docpulse/loads-{s._fingerprint()}", s.bronze, s.checkpoint)
    run_schedule(store, s.files, s.schedule)
    return store


def report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven activity reports, run by name over the tables that the loads stored, as one list."""
    from docpulse.plans.catalog import refresh_reports

    s = _sources(spark, source_dir)
    return refresh_reports(completed_loads(s), s.schedule.last_cutoff.date())


class StopAfterWrite(RuntimeError):
    """Raised to stop a load right after a given table write."""


def restart_after_failure(spark: SparkSession, source_dir: str, fail_run: int | None = None,
                          fail_after: str = "documents") -> DataFrame:
    """Every scheduled load, where one run stops after a table write and is then
    performed again; the final raw table equals an uninterrupted catch-up."""
    from docpulse.plans.daily_load import daily_load
    from docpulse.plans.loading import RAW_COLUMNS

    s = _sources(spark, source_dir)
    store = _store(s, "restart")
    target = fail_run or (s.schedule.runs + 1) // 2

    def stop(table: str) -> None:
        if table == fail_after:
            raise StopAfterWrite(table)

    for i, cut in enumerate(s.schedule.cutoffs(), start=1):
        if i == target:
            try:
                daily_load(store, s.files, cut, on_write=stop)
            except StopAfterWrite:
                pass
        # (re)start the run; after a stop past its checkpoint write this run adds nothing
        daily_load(store, s.files, cut)
    return store.table("raw_events").select(*RAW_COLUMNS)


def replay_same_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """After all loads, one more run whose checkpoint is lost; no table changes."""
    from datetime import timedelta

    from docpulse.plans.daily_load import daily_load, run_schedule

    s = _sources(spark, source_dir)
    store = _store(s, "replay")
    run_schedule(store, s.files, s.schedule)
    names = ["raw_events", "users", "documents", "events"]
    before = {n: store.table(n).count() for n in names}
    replay_cut = s.schedule.last_cutoff + timedelta(days=1)
    daily_load(store, s.files, replay_cut, recorded=s.checkpoint.select("file_path"))
    after = {n: store.table(n).count() for n in names}
    rows = [(n, before[n], after[n]) for n in names]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


# ---------------------------------------------------------------- topic


def _run_topic(spark: SparkSession, source_dir: str, reports_=None, keep_fact: bool = False):
    """Stream the archived topic table, one Parquet file or a folder of them, to the end."""
    from docpulse.session import new_work_dir
    from docpulse.streaming.topic_stream import run_topic_stream

    prepare(spark)
    # a stream takes a single file only by a pattern, and that finds a folder as well
    return run_topic_stream(spark, f"{source_dir.rstrip('/')}/event_stream.parque[t]", new_work_dir(spark, "topic"), reports_,
                            keep_fact=keep_fact)


def topic_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic read as a stream into the raw topic table: one row per event id."""
    return _run_topic(spark, source_dir).raw()


def quarantine_bad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct topic messages that yield no usable event, with the reason."""
    from docpulse.plans.topic_tables import quarantine

    prepare(spark)
    return quarantine(read_table(spark, source_dir, "event_stream"))


def producer_retry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per producer of topic messages: messages, retries and the longest delay until a retry."""
    from docpulse.plans.topic_tables import producer_retry_report as report

    prepare(spark)
    return report(read_table(spark, source_dir, "event_stream"), read_table(spark, source_dir, "stream_origins"))


def topic_events_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The topic's flattened fact table, stored with each micro-batch."""
    return _run_topic(spark, source_dir, keep_fact=True).fact()


def _stream_report(spark: SparkSession, source_dir: str, report) -> DataFrame:
    return _run_topic(spark, source_dir, [report]).report(report.name)


def stream_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active users per day, maintained from the topic stream."""
    from docpulse.streaming import topic_reports

    return _stream_report(spark, source_dir, topic_reports.daily_active_users()).orderBy("event_date")


def stream_dau_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spike days over the trailing 30 days of the topic-maintained daily active users."""
    from docpulse.streaming import topic_reports

    as_of = _sources(spark, source_dir).as_of
    dau = _stream_report(spark, source_dir, topic_reports.daily_active_users())
    return reports.spikes_of(dau.where(F.col("event_date") >= F.date_sub(F.lit(as_of).cast("date"), 29)))


def stream_user_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with first and last seen times, maintained from the topic stream."""
    from docpulse.streaming import topic_reports

    return _stream_report(spark, source_dir, topic_reports.user_first_last_seen())


def stream_session_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """App sessions maintained from the topic stream."""
    from docpulse.streaming import topic_reports

    return _stream_report(spark, source_dir, topic_reports.session_durations())


def stream_hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and users per hour of event time and event type, from the topic stream."""
    from docpulse.streaming import topic_reports

    return _stream_report(spark, source_dir, topic_reports.hourly_event_counts()).orderBy(
        "window_start", "event_type")


def stream_top_edited_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most edited documents, from topic-maintained edit counts."""
    from docpulse.streaming import topic_reports

    counts = _stream_report(spark, source_dir, topic_reports.document_edit_counts())
    return counts.orderBy(F.desc("edit_events"), "document_id").limit(10)


def stream_heavy_sharers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users with at least five shares and no edits, from topic-maintained counts."""
    from docpulse.streaming import topic_reports

    counts = _stream_report(spark, source_dir, topic_reports.user_share_edit_counts())
    return counts.where((F.col("share_events") >= 5) & (F.col("edit_events") == 0)).orderBy(
        F.desc("share_events"), "user_id")


def stream_document_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents dimension maintained from the topic, metadata frozen at first sight."""
    from docpulse.streaming import topic_reports

    return _stream_report(spark, source_dir, topic_reports.documents())


def combined_sources_dau(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily active users over landed files and the topic, each event id counted once (files win)."""
    from docpulse.plans.topic_tables import raw_topic, topic_fact

    s = _sources(spark, source_dir)
    files_side = s.report_events().select("event_id", "user_id", "event_ts")
    topic_side = topic_fact(raw_topic(read_table(spark, source_dir, "event_stream"))).select(
        "event_id", "user_id", "event_ts")
    both = files_side.unionByName(topic_side.join(files_side.select("event_id"), "event_id", "left_anti"))
    return reports.daily_active_users(both, s.as_of)


# ---------------------------------------------------------------- graphs


def share_graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of ids connected by shares in either direction."""
    from docpulse.plans import graphs

    return graphs.share_graph_components(_sources(spark, source_dir).report_events())


def coedit_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of users linked by editing the same documents."""
    from docpulse.plans import graphs

    return graphs.coedit_components(_sources(spark, source_dir).report_events())


def share_reach_from_user(spark: SparkSession, source_dir: str, source_user: str = "u_sys_importer") -> DataFrame:
    """Ids reachable from a user along share edges, with hop distances (default: the import account)."""
    from docpulse.plans import graphs

    return graphs.share_reach_from_user(_sources(spark, source_dir).report_events(), source_user)


def share_influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of users and recipients in the share graph."""
    from docpulse.plans import graphs

    return graphs.share_influence_rank(_sources(spark, source_dir).report_events())


# ---------------------------------------------------------------- behaviour


def user_activity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users grouped into behaviour clusters by their activity mix."""
    from docpulse.plans import behaviour

    return behaviour.user_activity_clusters(_sources(spark, source_dir).report_events())


def dau_forecast_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose active users depart from a weekly-seasonal forecast."""
    from docpulse.plans import behaviour

    return behaviour.dau_forecast_anomalies(_sources(spark, source_dir).report_events())
