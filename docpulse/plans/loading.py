"""Reading landed files into validated, deduplicated raw-table rows.

The same building blocks serve one daily run (:mod:`docpulse.plans.daily_load`)
and a catch-up of many runs in a single pass (:class:`CatchUp`).  A catch-up
is exact: a file is read by the first run whose cut-off follows its landing,
and the first copy of an event id wins in (run, path, array position) order,
so ranking every candidate by that key once gives the table that running the
loads one after another would leave.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.operators.dedup import insert_if_absent, keep_first
from docpulse.operators.normalize import normalize_events
from docpulse.plans.schedule import LoadSchedule
from docpulse.sources.landing import (
    decode_text,
    explode_events,
    is_event_file,
    parse_payloads,
    path_components,
    spread,
)

RAW_COLUMNS = ["event_id", "event_type", "event_ts", "user_id", "document_id", "session_id", "source_file",
               "raw_json"]


def new_files(files: DataFrame, checkpoint_paths: DataFrame, before=None) -> DataFrame:
    """Event files not yet recorded in the checkpoint (identity is the path only).

    With ``before`` (a timestamp), only files landed before it are offered.
    """
    offered = files.where(is_event_file(F.col("file_path")))
    if before is not None:
        offered = offered.where(F.col("landed_ts") < F.lit(before).cast("timestamp_ntz"))
    # compare paths alone, so that no file's bytes take part in the comparison
    new = insert_if_absent(offered.select("file_path"), checkpoint_paths.select("file_path").distinct(), "file_path")
    return offered.join(new, "file_path", "left_semi")


def parse_files(files: DataFrame, keep: list[str]) -> DataFrame:
    """Decode and classify files: keeps ``keep`` columns plus status, value, events."""
    texts = spread(files, "file_path").select(
        *keep, F.col("file_path").alias("source_file"), decode_text(F.col("body")).alias("text"))
    return parse_payloads(texts).drop("text")


def file_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Normalized events (accepted or not) of parsed files, with ``reject_reason``."""
    exploded = explode_events(parsed, ["source_file", *keep])
    return normalize_events(exploded, ["source_file", *keep, "position"])


def first_copies(accepted: DataFrame, stored_ids: DataFrame, order_cols: list[str]) -> DataFrame:
    """Accepted events whose id is not stored yet, first copy per id in ``order_cols`` order."""
    return first_by_id(insert_if_absent(accepted, stored_ids, "event_id"), order_cols)


def first_by_id(events: DataFrame, order_cols: list[str]) -> DataFrame:
    """The first copy of every event id in ``order_cols`` order, where ``path_parts`` stands for the file's path."""
    with_parts = events.withColumn("path_parts", path_components(F.col("source_file")))
    payload = [c for c in with_parts.columns if c not in ["event_id", *order_cols]]
    return keep_first(with_parts, "event_id", order_cols, payload).drop("path_parts")


def as_raw_rows(events: DataFrame) -> DataFrame:
    """Rename normalized event columns to the raw table's columns."""
    return events.withColumn("event_ts", F.col("event_ts_raw"))


@dataclass
class CatchUp:
    """All daily runs of ``schedule`` over the landed files, computed in one pass.

    ``files``: file_path, landed_ts, body.  ``checkpoint``: file_path (paths
    already processed).  ``bronze``: the raw table written by earlier loads.
    """

    files: DataFrame
    checkpoint: DataFrame
    bronze: DataFrame
    schedule: LoadSchedule

    @cached_property
    def offered(self) -> DataFrame:
        """Files read by the runs, each with the run that reads it."""
        s = self.schedule
        offered = new_files(self.files, self.checkpoint, before=s.last_cutoff)
        return offered.withColumn("run_index", s.run_index(F.col("landed_ts"))).withColumn(
            "run_ts", s.cutoff_of(F.col("run_index")))

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_files(self.offered, ["run_index", "run_ts"])

    @cached_property
    def events(self) -> DataFrame:
        """Every event object of the offered files, normalized, with reject_reason."""
        return file_events(self.parsed, ["run_index", "run_ts"])

    @cached_property
    def accepted(self) -> DataFrame:
        return self.events.where(F.col("reject_reason").isNull()).drop("reject_reason")

    @cached_property
    def added(self) -> DataFrame:
        """Rows the runs add to the raw table, with run_index, run_ts and position."""
        winners = first_copies(self.accepted, self.bronze.select("event_id"),
                               ["run_index", "path_parts", "position"])
        return as_raw_rows(winners)

    @cached_property
    def raw(self) -> DataFrame:
        """The final raw table plus ordering columns: run_index is 0 for stored rows."""
        stored = self.bronze.select(
            *RAW_COLUMNS,
            F.lit(0).alias("run_index"),
            F.lit(None).cast("timestamp_ntz").alias("run_ts"),
            F.lit(None).cast("bigint").alias("position"),
        )
        return stored.unionByName(self.added.select(*RAW_COLUMNS, "run_index", "run_ts", "position"))

    def raw_table(self) -> DataFrame:
        return self.raw.select(*RAW_COLUMNS)
