"""One scheduled load and its stages, over a :class:`~docpulse.sources.store.TableStore`.

A run with cut-off ``run_ts`` is three stages, each restartable on its own:

1. raw load: read event files landed before the cut-off and not yet recorded,
   validate and deduplicate their events against stored ids (earlier batches
   only, so a retry never sees its own rows), write the run's raw batch;
2. transform: refresh users and documents and add the new fact rows, using
   the raw table alone (it also runs when no file is new);
3. checkpoint: record the paths read -- the last write, which commits the run.

Stored tables grow by merging each run's small aggregates into the previous
snapshot instead of rescanning history: users by min/max, documents by
freezing new keys and refreshing last_seen_ts, facts by appending.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from time import perf_counter
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.operators.dedup import insert_if_absent
from docpulse.plans import tables
from docpulse.plans.loading import RAW_COLUMNS, as_raw_rows, file_events, first_by_id, new_files, parse_files
from docpulse.plans.quality import check_foreign_keys, ingest_file_metrics
from docpulse.plans.schedule import LoadSchedule
from docpulse.session import prepare
from docpulse.sources.landing import is_event_file, list_landing_folder, read_bodies
from docpulse.sources.store import APPEND_TABLES, TableStore
from docpulse.sources.stored_ids import StoredIds

#: The tables that reports and users read.
TABLES = ("raw_events", "users", "documents", "events")
OnWrite = Callable[[str], None]


@dataclass
class RunResult:
    """The table batch a run wrote and its cut-off."""

    batch: int
    run_ts: datetime


def _notify(on_write: OnWrite | None, table: str) -> None:
    if on_write is not None:
        on_write(table)


def seed(store: TableStore, bronze: DataFrame, checkpoint: DataFrame) -> None:
    """Store the state of earlier loads as batch 0, unless already stored.

    The users table before the first run is built from the stored raw rows;
    documents and facts are first built by run 1, which sees those rows too.
    """
    if store.last_committed() >= 0:
        return
    _together(
        lambda: store.write(bronze.select(*RAW_COLUMNS).withColumn("position", F.lit(None).cast("bigint")),
                            "raw_events", 0),
        lambda: store.write(tables.build_users(bronze), "users", 0),
    )
    log_load(store, 0, None, None)
    # the checkpoint batch is written last: it marks batch 0 as complete
    store.write(checkpoint.select("file_path", "recorded_ts"), "ingested_files", 0)


def log_load(store: TableStore, batch: int, run_ts: datetime | None, files_found: int | None) -> None:
    """Store what a load found and how many rows each table has after it.

    The numbers come from the load's own writes and the last entry, so no table is read.
    """
    files = store.rows_in("file_counts", batch) if run_ts else None
    before = store.read_batches("loads", [b for b in store.batches("loads") if b < batch][-1:])
    last = before.first().asDict() if before is not None else {}
    counts = [store.rows_in(t, batch) if batch in store.batches(t) else 0 for t in TABLES]
    counts = [n + last.get(t, 0) * (t in APPEND_TABLES) for t, n in zip(TABLES, counts)]
    numbers = {"files_found": files_found, "files_new": files, **dict(zip(TABLES, counts))}
    row = store.spark.range(1).select(F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
                                      *[F.lit(n).cast("bigint").alias(name) for name, n in numbers.items()])
    store.write(row.coalesce(1), "loads", batch)


def raw_load(store: TableStore, files: DataFrame, run_ts: datetime, batch: int,
             on_write: OnWrite | None = None, recorded: DataFrame | None = None,
             only_landed_before_cutoff: bool = True, folder: str | None = None,
             known_as: str | None = None) -> DataFrame:
    """Stage 1: write the run's new raw rows and per-file counts; returns the paths it read.

    ``files`` without a ``body`` column name files of ``folder``, and only the new
    ones are opened.
    ``recorded`` replaces the stored checkpoint (for a replay after a lost one).
    A file stream hands over exactly the files available at the trigger, so
    it turns off ``only_landed_before_cutoff``.
    """
    earlier = batch - 1
    if recorded is None:
        recorded = store.read_upto("ingested_files", earlier)
    before = run_ts if only_landed_before_cutoff else None
    offered = new_files(files, recorded, before=before).withColumn("run_index", F.lit(batch))
    paths = offered.select("file_path")
    if "body" not in offered.columns:
        offered = read_bodies(offered, folder, known_as)
    events = file_events(parse_files(offered, ["run_index"]), ["run_index"]).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = events.where(F.col("reject_reason").isNull()).drop("reject_reason")
    first = first_by_id(accepted, ["run_index", "path_parts", "position"])
    added = as_raw_rows(StoredIds(store).missing_from(first, earlier))
    try:
        store.write(added.select(*RAW_COLUMNS, "position"), "raw_events", batch)
        new_rows = store.read_batches("raw_events", [batch])
        counts = ingest_file_metrics(
            paths.select(F.col("file_path").alias("source_file"), F.lit(run_ts).cast("timestamp_ntz").alias("run_ts")),
            events, new_rows)
        store.write(counts, "file_counts", batch)
    finally:
        events.unpersist()
    _notify(on_write, "raw_events")
    return paths


def transform(store: TableStore, batch: int, on_write: OnWrite | None = None) -> None:
    """Stage 2: refresh users and documents and append fact rows from raw rows alone.

    The three table writes are independent Spark jobs and are submitted
    together; a failure of any of them fails the stage (a retry rewrites all
    three).  With ``on_write`` they run one after another, so that it can stop the
    run after any of them.
    """
    u_batch, users_prev = store.snapshot("users", batch - 1)
    d_batch, docs_prev = store.snapshot("documents", batch - 1)
    e_last = max([b for b in store.batches("events") if b < batch], default=-1)
    pending = [b for b in store.batches("raw_events") if min(u_batch, d_batch, e_last) < b <= batch]
    # all three tables need the rows' times, and two their payload: each row is parsed once
    fresh = tables.enrich(store.read_batches("raw_events", pending).withColumnRenamed("batch", "run_index")).persist(
        StorageLevel.MEMORY_AND_DISK)

    def users() -> None:
        # previous snapshot merged with the new raw rows' per-user min/max
        merged = tables.build_users(fresh.where(F.col("run_index") > u_batch))
        if users_prev is not None:
            merged = users_prev.unionByName(merged).groupBy("user_id").agg(
                F.min("first_seen_ts").alias("first_seen_ts"), F.max("last_seen_ts").alias("last_seen_ts"))
        store.write(merged, "users", batch)
        _notify(on_write, "users")

    def documents() -> None:
        # freeze documents seen for the first time, refresh last_seen_ts of known ones
        fresh_docs = tables.build_documents(fresh.where(F.col("run_index") > d_batch).withColumn("run_index", F.lit(1)))
        if docs_prev is None:
            docs = fresh_docs
        else:
            seen = fresh_docs.select("document_id", F.col("last_seen_ts").alias("_new_last"))
            kept = docs_prev.join(seen, "document_id", "left").select(
                "document_id", "title", "owner_user_id", "created_ts",
                F.greatest("last_seen_ts", "_new_last").alias("last_seen_ts"))
            docs = kept.unionByName(fresh_docs.join(docs_prev.select("document_id"), "document_id", "left_anti"))
        store.write(docs, "documents", batch)
        _notify(on_write, "documents")

    def events() -> None:
        # fact rows for raw batches not yet flattened, numbered after the stored ones
        start = store.max_of("events", "event_pk", batch - 1)
        store.write(tables.build_events(fresh.where(F.col("run_index") > e_last), start_pk=start), "events", batch)
        _notify(on_write, "events")

    try:
        if on_write is None:
            _together(users, documents, events)
        else:
            for step in (users, documents, events):
                step()
    finally:
        fresh.unpersist()


def _together(*steps: Callable[[], None]) -> None:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


class OrphanedReferences(RuntimeError):
    """A load would store references to users or documents that do not exist."""


def check_keys(store: TableStore, batch: int, orphans: str) -> None:
    """Check the run's new fact rows and all documents against users and documents."""
    users, documents = (store.snapshot(name, batch)[1] for name in ("users", "documents"))
    found = check_foreign_keys(users, documents, store.read_batches("events", [batch]))
    store.write(found, "orphans", batch)
    if orphans == "fail" and (first := store.read_batches("orphans", [batch]).first()):
        raise OrphanedReferences(f"{first['kind']} {first['missing_id']}")


def record(store: TableStore, paths: DataFrame, run_ts: datetime, batch: int,
           on_write: OnWrite | None = None, files_found: int | None = None) -> None:
    """Stage 3: log the run, then record the paths it read, each once in all runs; this last write commits it."""
    log_load(store, batch, run_ts, files_found)
    paths = insert_if_absent(paths, store.read_upto("ingested_files", batch - 1), "file_path")
    store.write(paths.select("file_path", F.lit(run_ts).cast("timestamp_ntz").alias("recorded_ts")),
                "ingested_files", batch)
    _notify(on_write, "ingested_files")


def daily_load(store: TableStore, files: DataFrame, run_ts: datetime, on_write: OnWrite | None = None,
               batch: int | None = None, recorded: DataFrame | None = None,
               only_landed_before_cutoff: bool = True, folder: str | None = None,
               orphans: str = "report", known_as: str | None = None) -> RunResult:
    """One complete run: raw load, transform, foreign-key check, checkpoint.

    References to missing users or documents are stored as the run's ``orphans``;
    with ``orphans="fail"`` they raise ``OrphanedReferences`` before the run is
    committed, which leaves all tables as they were.

    The batch id is the next after the last committed run, so a run that
    stopped before committing is simply performed again.
    """
    b = store.last_committed() + 1 if batch is None else batch
    paths = raw_load(store, files, run_ts, b, on_write, recorded=recorded,
                     only_landed_before_cutoff=only_landed_before_cutoff, folder=folder, known_as=known_as)
    transform(store, b, on_write)
    landed = F.col("landed_ts") < F.lit(run_ts).cast("timestamp_ntz") if only_landed_before_cutoff else F.lit(True)
    found = []
    _together(lambda: check_keys(store, b, orphans),
              lambda: found.append(files.where(is_event_file(F.col("file_path")) & landed).count()))
    record(store, paths, run_ts, b, on_write, *found)
    return RunResult(b, run_ts)


def run_schedule(store: TableStore, files: DataFrame, schedule: LoadSchedule,
                 on_write: OnWrite | None = None) -> list[RunResult]:
    """Perform every run of the schedule not yet committed, in cut-off order."""
    results = []
    last = store.last_committed()
    for i, cut in enumerate(schedule.cutoffs(), start=1):
        if i <= last:
            continue
        results.append(daily_load(store, files, cut, on_write, batch=i))
    return results


def timed_schedule(store: TableStore, files: DataFrame, schedule: LoadSchedule) -> DataFrame:
    """Perform every run of the schedule stage by stage; per run, the files and events it read and each stage's seconds."""
    times = []
    for batch, cut in enumerate(schedule.cutoffs(), start=1):
        marks = [perf_counter()]
        paths = raw_load(store, files, cut, batch)
        marks.append(perf_counter())
        transform(store, batch)
        marks.append(perf_counter())
        record(store, paths, cut, batch)
        marks.append(perf_counter())
        times.append((batch, cut, *(b - a for a, b in zip(marks, marks[1:]))))
    runs = store.spark.createDataFrame(
        times, "batch int, run_ts timestamp_ntz, raw_load_seconds double, transform_seconds double, checkpoint_seconds double")
    read = store.read_batches("file_counts", [t[0] for t in times]).groupBy("batch").agg(
        F.count("*").alias("files_read"), F.sum("events_read").alias("events_parsed"))
    return runs.join(read, "batch", "left").fillna(0, ["files_read", "events_parsed"]).select(
        "run_ts", "files_read", "events_parsed", "raw_load_seconds", "transform_seconds", "checkpoint_seconds")


def load_folder(spark: SparkSession, folder: str, store_root: str, run_ts: datetime,
                orphans: str = "report", known_as: str | None = None) -> RunResult:
    """Load what is new in a landing folder into the tables at ``store_root``, as of ``run_ts``.

    All state is in the store, so a call goes on where the last one ended: files that
    it recorded are not opened again.  A new store starts empty.  ``known_as`` is the folder's
    path as recorded, where it differs from ``folder``, for example after a move.
    """
    prepare(spark)
    store = open_store(spark, store_root)
    return daily_load(store, list_landing_folder(spark, folder, known_as), run_ts, folder=folder, orphans=orphans,
                      known_as=known_as)


def open_store(spark: SparkSession, root: str, bronze: DataFrame | None = None,
               checkpoint: DataFrame | None = None) -> TableStore:
    """A table store at ``root``, seeded with the earlier loads' state, if any, when it is new."""
    store = TableStore(spark, root)
    if bronze is None:
        bronze = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    if checkpoint is None:
        checkpoint = spark.createDataFrame([], "file_path string, recorded_ts timestamp_ntz")
    seed(store, bronze, checkpoint)
    return store
