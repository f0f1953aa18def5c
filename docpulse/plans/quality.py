"""Load bookkeeping and data-quality reports: per-file counters, the recorded
checkpoint, lateness per run, duplicate deliveries, alias drift, metadata
conflicts and foreign-key orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.functions.json_values import parse_stored_json
from docpulse.functions.times import micros_between
from docpulse.operators.normalize import FIELD_ALIASES, REASON_MISSING_ID, REASON_MISSING_TYPE, alias_supplier
from docpulse.plans.schedule import LoadSchedule
from docpulse.plans.tables import parse_event_ts, timed, with_payload
from docpulse.sources.store import TableStore


def ingest_file_metrics(offered: DataFrame, events: DataFrame, added: DataFrame) -> DataFrame:
    """Per file read: events read, accepted, inserted, and skipped for missing id or type.

    ``offered`` has a row per file (``source_file``, ``run_ts``).  ``accepted`` counts events that passed validation, duplicates included;
    ``inserted`` counts rows the file really added.  Files with no events
    show zeros.
    """
    per_file = events.groupBy("source_file").agg(
        F.count("*").alias("events_read"),
        F.count_if(F.col("reject_reason") == REASON_MISSING_ID).alias("skipped_missing_id"),
        F.count_if(F.col("reject_reason") == REASON_MISSING_TYPE).alias("skipped_missing_type"),
    )
    inserted = added.groupBy("source_file").agg(F.count("*").alias("inserted"))
    out = offered.select("source_file", "run_ts").join(
        per_file, "source_file", "left").join(inserted, "source_file", "left").fillna(
        0, ["events_read", "skipped_missing_id", "skipped_missing_type", "inserted"])
    return out.select(
        "source_file", "run_ts", "events_read",
        (F.col("events_read") - F.col("skipped_missing_id") - F.col("skipped_missing_type")).alias("accepted"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("skipped_missing_id").cast("bigint").alias("skipped_missing_id"),
        F.col("skipped_missing_type").cast("bigint").alias("skipped_missing_type"),
    )


def recorded_files(checkpoint: DataFrame, offered: DataFrame) -> DataFrame:
    """The checkpoint after the runs: earlier paths (from_run null) and each read path with its run."""
    earlier = checkpoint.select("file_path").distinct().withColumn("from_run", F.lit(None).cast("timestamp_ntz"))
    read = offered.select("file_path", F.col("run_ts").alias("from_run"))
    return earlier.unionByName(read)


def late_arrival_report(added: DataFrame, schedule: LoadSchedule, late_after_hours: int = 48) -> DataFrame:
    """Per run: rows added, rows older than the cut-off minus ``late_after_hours``,
    rows without a usable time, and the worst lateness in whole hours."""
    rows = added.select("run_index", "run_ts", parse_event_ts(F.col("event_ts")).alias("ts"))
    late = F.col("ts") < F.timestamp_add("HOUR", F.lit(-late_after_hours), F.col("run_ts"))
    per_run = rows.groupBy("run_index").agg(
        F.count("*").alias("inserted"),
        F.count_if(late).alias("late_events"),
        F.count_if(F.col("ts").isNull()).alias("unparsed"),
        F.min(F.when(late, F.col("ts"))).alias("_earliest_late"),
    )
    runs = schedule.runs_frame(added.sparkSession)
    out = runs.join(per_run, "run_index", "left").fillna(0, ["inserted", "late_events", "unparsed"])
    return out.select(
        "run_ts",
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("late_events").cast("bigint").alias("late_events"),
        F.col("unparsed").cast("bigint").alias("unparsed"),
        F.floor(micros_between(F.col("_earliest_late"), F.col("run_ts")) / F.lit(3_600_000_000)).alias("max_lateness_hours"),
    ).orderBy("run_ts")


def late_event_merge(raw: DataFrame, schedule: LoadSchedule) -> DataFrame:
    """Each run in which late events moved a known user's first-seen time earlier.

    Rows are first reduced to one per (user, run) -- a run count per user, so
    even a user with a third of all events has a handful of rows -- and then
    compared with the running minimum of earlier runs.
    """
    from pyspark.sql import Window

    per_run = timed(raw.where(F.col("user_id").isNotNull())).groupBy("user_id", "run_index").agg(
        F.min("ts").alias("run_min"))
    before = Window.partitionBy("user_id").orderBy("run_index").rowsBetween(Window.unboundedPreceding, -1)
    compared = per_run.withColumn("old_first_seen_ts", F.min("run_min").over(before))
    moved = compared.where((F.col("run_index") > 0) & F.col("old_first_seen_ts").isNotNull()
                           & (F.col("run_min") < F.col("old_first_seen_ts")))
    return moved.select(
        schedule.cutoff_of(F.col("run_index")).alias("run_ts"), "user_id", "old_first_seen_ts",
        F.col("run_min").alias("new_first_seen_ts"),
    ).orderBy("run_ts", "user_id")


def canonical_json(text_or_variant) -> F.Column:
    """A canonical text of a JSON object, equal for equal parsed values."""
    return F.to_json(text_or_variant)


def duplicate_event_report(bronze: DataFrame, accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """Event ids delivered more than once: occurrences, kept copy's file, and
    whether the copies differ as parsed JSON."""
    stored = bronze.select("event_id", canonical_json(parse_stored_json(F.col("raw_json"))).alias("body"))
    fresh = accepted.select("event_id", canonical_json(parse_stored_json(F.col("raw_json"))).alias("body"))
    occ = stored.unionByName(fresh).groupBy("event_id").agg(
        F.count("*").alias("occurrences"),
        (F.count_distinct(F.sha2("body", 256)) > 1).alias("differing_copies"),
    ).where(F.col("occurrences") >= 2)
    kept = raw.select("event_id", F.col("source_file").alias("kept_source"))
    return occ.join(kept, "event_id", "left").select("event_id", "occurrences", "kept_source", "differing_copies")


def alias_usage_stats(raw: DataFrame) -> DataFrame:
    """How often each alias supplied its field, 'none' when no alias was truthy."""
    event = parse_stored_json(F.col("raw_json"))
    pairs = F.array(*[F.struct(F.lit(field).alias("field"), alias_supplier(event, aliases).alias("alias"))
                      for field, aliases in FIELD_ALIASES.items()])
    return raw.select(F.explode(pairs).alias("p")).groupBy("p.field", "p.alias").agg(
        F.count("*").alias("rows")).orderBy("field", "alias")


def document_title_conflicts(raw: DataFrame, documents: DataFrame) -> DataFrame:
    """Documents whose events disagree on title or owner, with the title the table kept."""
    docs = raw.where(F.col("document_id").isNotNull())
    rows = docs if "title" in docs.columns else with_payload(docs)
    agg = rows.groupBy("document_id").agg(
        F.count_distinct("title").alias("distinct_titles"),
        F.count_distinct("owner_user_id").alias("distinct_owners"),
    ).where((F.col("distinct_titles") >= 2) | (F.col("distinct_owners") >= 2))
    kept = documents.select("document_id", F.col("title").alias("kept_title"))
    return agg.join(kept, "document_id", "left")


def check_foreign_keys(users: DataFrame, documents: DataFrame, events: DataFrame) -> DataFrame:
    """References that break foreign keys, one row per (kind, missing id) with its count."""
    user_keys = users.select(F.col("user_id").alias("missing_id"))
    doc_keys = documents.select(F.col("document_id").alias("missing_id"))

    def orphans(refs: DataFrame, col: str, keys: DataFrame, kind: str) -> DataFrame:
        # count references per id first, so a hot id reaches the join as one row
        counted = refs.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("missing_id")).agg(
            F.count("*").alias("references"))
        return counted.join(keys, "missing_id", "left_anti").select(
            F.lit(kind).alias("kind"), "missing_id", "references")

    return (orphans(documents, "owner_user_id", user_keys, "document_owner")
            .unionByName(orphans(events, "user_id", user_keys, "event_user"))
            .unionByName(orphans(events, "document_id", doc_keys, "event_document")))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    parts = [df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_missing_required(events: DataFrame) -> DataFrame:
    """Event objects set aside for a missing id or type, with the reason."""
    return events.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "position", F.col("reject_reason").alias("reason"))


def orphan_owner_log(documents: DataFrame, events: DataFrame, schedule: LoadSchedule) -> DataFrame:
    """Documents whose owner was not a known user when a load added them, and the load that made the owner known.

    ``events`` has the number of the load that stored each row as ``batch``.
    """
    added = events.where(F.col("document_id").isNotNull()).groupBy("document_id").agg(F.min("batch").alias("reported"))
    known = events.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("owner_user_id")).agg(
        F.min("batch").alias("resolved"))
    owned = documents.where(F.col("owner_user_id").isNotNull()).select("document_id", "owner_user_id")
    late = owned.join(added, "document_id").join(known, "owner_user_id", "left").where(
        F.col("resolved").isNull() | (F.col("resolved") > F.col("reported")))
    return late.select("document_id", "owner_user_id", schedule.cutoff_of(F.col("reported")).alias("reported_run"),
                       schedule.cutoff_of(F.col("resolved")).alias("resolved_run"))


def load_log(store: TableStore) -> DataFrame:
    """Per load, in their order: files found and new in the landing folder, and the rows of each table after it."""
    log = store.read_upto("loads", store.last_committed()).where("batch > 0")
    row = F.struct("batch", *[c for c in log.columns if c != "batch"])
    return log.agg(F.array_sort(F.collect_list(row)).alias("loads")).select(F.inline("loads")).drop("batch")
