"""Builders for the users, documents and events tables from raw-table rows.

Inputs are raw-table rows (see :data:`docpulse.plans.loading.RAW_COLUMNS`),
optionally with ``run_index`` (0 for rows stored before the first run) and
``position`` (array index inside the source file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpulse.functions.json_values import parse_stored_json
from docpulse.functions.payload import payload_fields
from docpulse.functions.times import parse_event_ts, weekday_name
from docpulse.operators.numbering import prefix_sums
from docpulse.sources.landing import path_components

EVENTS_COLUMNS = ["event_pk", "event_id", "event_type", "event_ts", "event_ts_raw", "user_id", "document_id",
                  "session_id", "day_of_week", "comment_text", "shared_with_user_id", "edit_chars_delta",
                  "raw_json"]


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add event_ts_raw (the stored text), event_ts, event_date and day_of_week."""
    ts = parse_event_ts(F.col("event_ts"))
    return (
        raw.withColumn("event_ts_raw", F.col("event_ts"))
        .withColumn("event_ts", ts)
        .withColumn("event_date", F.to_date(F.col("event_ts")))
        .withColumn("day_of_week", weekday_name(F.col("event_ts")))
    )


def with_payload(raw: DataFrame) -> DataFrame:
    """Add title, owner_user_id, comment_text, shared_with_user_id, edit_chars_delta."""
    fields = payload_fields(parse_stored_json(F.col("raw_json")))
    return raw.select("*", *[c.alias(n) for n, c in fields.items()])


def enrich(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed time, weekday and payload fields added (see :func:`is_enriched`)."""
    return with_payload(with_event_time(raw))


def is_enriched(frame: DataFrame) -> bool:
    """Whether a frame already carries parsed times and payload fields."""
    return "event_ts_raw" in frame.columns and "title" in frame.columns


def timed(frame: DataFrame) -> DataFrame:
    """Rows with a parsed ``ts`` column, from enriched or raw rows."""
    if "event_ts_raw" in frame.columns:
        return frame.withColumn("ts", F.col("event_ts"))
    return frame.withColumn("ts", parse_event_ts(F.col("event_ts")))


def parse_event_time(raw: DataFrame) -> DataFrame:
    """(event_id, event_ts_raw, event_ts, event_date, day_of_week) per raw row."""
    rows = raw if "event_ts_raw" in raw.columns else with_event_time(raw)
    return rows.select("event_id", "event_ts_raw", "event_ts", "event_date", "day_of_week")


def extract_payload_fields(raw: DataFrame) -> DataFrame:
    """(event_id, title, owner_user_id, comment_text, shared_with_user_id, edit_chars_delta) per raw row."""
    rows = raw if "title" in raw.columns else with_payload(raw)
    return rows.select("event_id", "title", "owner_user_id", "comment_text", "shared_with_user_id",
                                    "edit_chars_delta")


def build_users(raw: DataFrame) -> DataFrame:
    """One row per acting user: earliest and latest parseable event time.

    Owners and share recipients who never act are not users.  min/max merge
    in any order, so the result does not depend on how loads were split.
    """
    rows = timed(raw.where(F.col("user_id").isNotNull())).select("user_id", "ts")
    return rows.groupBy("user_id").agg(F.min("ts").alias("first_seen_ts"), F.max("ts").alias("last_seen_ts"))


def _earliest(value: str) -> Column:
    """The earliest non-null ``value``, by event time (nulls last) then event id."""
    order = F.when(F.col(value).isNotNull(), F.struct(F.col("ts").isNull(), F.col("ts"), F.col("event_id")))
    return F.min_by(F.col(value), order)


def build_documents(raw: DataFrame) -> DataFrame:
    """One row per document: created_ts, title and owner frozen at first sight.

    A document is first seen by the earliest run holding any of its rows (rows
    stored before the first run count as that run).  Its created_ts, title and
    owner come only from the rows present then; last_seen_ts covers all rows.
    Two aggregations, both with map-side combining, so a document holding a
    large share of events does not land whole in one task.
    """
    run = F.greatest(F.coalesce(F.col("run_index"), F.lit(1)), F.lit(1)) if "run_index" in raw.columns else F.lit(1)
    docs = raw.where(F.col("document_id").isNotNull())
    with_fields = docs if is_enriched(docs) else with_payload(docs)
    rows = timed(with_fields).select("document_id", "event_id", run.alias("run"), "ts", "title", "owner_user_id")
    per_run = rows.groupBy("document_id", "run").agg(
        F.min("ts").alias("created_ts"),
        F.max("ts").alias("last_ts"),
        _earliest("title").alias("title"),
        _earliest("owner_user_id").alias("owner_user_id"),
    )
    first = F.struct("created_ts", "title", "owner_user_id")
    docs = per_run.groupBy("document_id").agg(F.min_by(first, F.col("run")).alias("f"),
                                              F.max("last_ts").alias("last_seen_ts"))
    return docs.select("document_id", "f.title", "f.owner_user_id", "f.created_ts", "last_seen_ts")


def assign_event_pk(raw: DataFrame, start: int = 0) -> DataFrame:
    """Add event_pk: start + rank in (run, path components, array position, event id) order.

    Rows are counted per source file, the per-file counts are turned into
    starting offsets in (run, path) order -- a prefix sum over one row per
    file -- and each row adds its rank inside its file.  A file's events are
    parsed in one task anyway, so ranking inside a file adds no skew, and no
    event-sized table is sorted globally.  Stored rows without a run or
    position (run 0) rank by event id inside their file.
    """
    run = F.col("run_index") if "run_index" in raw.columns else F.lit(0)
    pos = F.col("position") if "position" in raw.columns else F.lit(None).cast("bigint")
    keyed = raw.withColumn("_run", run).withColumn("_pos", pos)
    per_file = keyed.groupBy("_run", "source_file").agg(F.count("*").alias("_n"))
    starts = prefix_sums(per_file, [F.col("_run"), path_components(F.col("source_file"))], "_n", "_start")
    in_file = Window.partitionBy("_run", "source_file").orderBy(F.col("_pos").asc_nulls_first(), "event_id")
    ranked = keyed.withColumn("_rank", F.row_number().over(in_file))
    joined = ranked.join(starts.select("_run", "source_file", "_start"), ["_run", "source_file"])
    return joined.withColumn("event_pk", F.lit(int(start)) + F.col("_start") + F.col("_rank")).drop(
        "_run", "_pos", "_rank", "_start")


def build_events(raw: DataFrame, start_pk: int = 0, with_pk: bool = True) -> DataFrame:
    """The flattened fact table: parsed time, weekday, payload fields, event_pk."""
    rows = raw if is_enriched(raw) else enrich(raw)
    if with_pk:
        rows = assign_event_pk(rows, start=start_pk)
    else:
        rows = rows.withColumn("event_pk", F.lit(None).cast("bigint"))
    return rows.select(*EVENTS_COLUMNS)
