"""Landed event files: listing, decoding, classification and explosion into events.

A landing folder is represented as a DataFrame with one row per file:
``file_path`` (string), ``landed_ts`` (timestamp), ``body`` (binary).  It can
come from a stored inventory table or straight from a folder through Spark's
``binaryFile`` source (:func:`read_landing_folder`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.functions.json_values import is_json, is_object, parse_json_items
from docpulse.functions.strings import strip_space
from docpulse.functions.times import utc_wall_time
from docpulse.session import prepare

EVENT_FILE_SUFFIX = ".json"

#: Bytes that one VARIANT can hold.
LARGEST_OBJECT = 128 << 20

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_INVALID = "invalid_json"
STATUS_NOT_OBJECT = "not_object"


def _renamed(path: str, old: str, new: str | None) -> str:
    """``path`` with the folder ``old`` at its beginning called ``new``."""
    return path if new is None else f"{new.rstrip('/')}/{path[len(old.rstrip('/')):].lstrip('/')}"


def list_landing_folder(spark: SparkSession, folder: str, known_as: str | None = None, tasks: int = 256) -> DataFrame:
    """``file_path`` and ``landed_ts`` of every file under ``folder``, at any depth and with any name.

    Spark's own listing hides names that start with '_' or '.', so this one goes
    through Arrow's file systems.  The session lists the upper levels, down to where there are
    ``tasks`` folders, and Spark's tasks list what is below them.  ``landed_ts`` is the
    modification time in UTC.  ``known_as`` replaces ``folder`` at the beginning of the paths.
    """
    from pyarrow import fs

    source, root = fs.FileSystem.from_uri(folder)
    files, folders = [], [root]
    while folders and len(folders) < tasks:
        inside = [f for parent in folders for f in source.get_file_info(fs.FileSelector(parent))]
        files += [(f.path, f.mtime_ns // 1000) for f in inside if f.type == fs.FileType.File]
        folders = [f.path for f in inside if f.type == fs.FileType.Directory]

    def below(batches):
        import pyarrow as pa
        from pyarrow import fs

        source, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, micros in zip(*(batch.column(c).to_pylist() for c in ("file_path", "micros"))):
                found = [(path, micros)] if micros is not None else [
                    (f.path, f.mtime_ns // 1000) for f in source.get_file_info(fs.FileSelector(path, recursive=True))
                    if f.type == fs.FileType.File]
                yield pa.RecordBatch.from_arrays([pa.array([_renamed(f, root, known_as) for f, _ in found], pa.string()),
                                                  pa.array([m for _, m in found], pa.int64())], ["file_path", "micros"])

    kinds = "file_path string, micros bigint"
    start = spark.createDataFrame(files + [(f, None) for f in folders], kinds)
    listed = spread(start, "file_path").mapInArrow(below, kinds)
    return listed.select("file_path", utc_wall_time(F.timestamp_micros("micros")).alias("landed_ts"))


def read_bodies(files: DataFrame, folder: str, known_as: str | None = None) -> DataFrame:
    """``files`` of a landing folder with their bytes as ``body``, read where Spark runs the tasks."""

    def read(batches):
        import pyarrow as pa
        from pyarrow import fs

        source, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1)
                path = row.column("file_path")[0].as_py()
                with source.open_input_file(path if known_as is None else _renamed(path, known_as, root)) as f:
                    yield row.append_column("body", pa.array([f.read()], pa.binary()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields)
    return spread(files, "file_path").mapInArrow(read, f"{kinds}, body binary")


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with ``file_path``, ``landed_ts`` and ``body``."""
    return read_bodies(list_landing_folder(spark, folder), folder)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` before parsing, which costs far more than moving them.

    Landed files often lie in few, unequal storage blocks; without this, as few
    tasks would parse them all.
    """
    return df.repartition(*keys)


def is_event_file(path: Column) -> Column:
    """Event files are the paths ending in '.json' (case-sensitive)."""
    return path.endswith(EVENT_FILE_SUFFIX)


def decode_text(body: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


def scan_event_files(files: DataFrame) -> DataFrame:
    """One row per event file with its decoded text: (source_file, text)."""
    return spread(files.where(is_event_file(F.col("file_path"))), "file_path").select(
        F.col("file_path").alias("source_file"), decode_text(F.col("body")).alias("text")
    )


def parse_payloads(texts: DataFrame, text_col: str = "text", deep_stops: bool = True) -> DataFrame:
    """Parse each text as one JSON value and classify it.

    Adds ``status`` ('ok', 'empty', 'invalid_json', 'not_object'), ``items``
    (the elements of an array, or the one object, when usable, else null) and
    ``events`` (the number of event objects among them).  A text that parsed as
    one value is an object or an array exactly when it starts with '{' or '['.

    Valid JSON with a value too large or too deep for a VARIANT raises an error, as
    its other events would be lost with it.  Without ``deep_stops``, texts that are
    only too deep count as 'invalid_json' instead.
    """
    prepare(texts.sparkSession)
    stripped = texts.withColumn("_stripped", strip_space(F.col(text_col)))
    where = F.to_json(F.struct(*[c for c in texts.columns if c != text_col]))
    stop = F.raise_error(F.concat(F.lit("an event of over 128 MiB or 1,500 levels cannot be read: "), where))

    def items_of(text: Column) -> Column:
        refused = is_json(text) if deep_stops else (F.octet_length(text) > LARGEST_OBJECT) & is_json(text)
        return F.coalesce(parse_json_items(text), F.when(refused, stop))

    # the check is part of the items, so that no reader of events leaves it out; as the
    # variable of a function, the text is stripped once and not at each of its uses
    parsed = stripped.withColumn("_items", F.transform(F.array("_stripped"), items_of)[0]).withColumn(
        "_first", F.substring(F.col("_stripped"), 1, 1))
    status = (
        F.when(F.col("_stripped") == "", F.lit(STATUS_EMPTY))
        .when(F.col("_items").isNull(), F.lit(STATUS_INVALID))
        .when(F.col("_first").isin("{", "["), F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_NOT_OBJECT))
    )
    usable = parsed.select(*texts.columns, status.alias("status"),
                           F.when(F.col("_first").isin("{", "["), F.col("_items")).alias("items"))
    events = F.coalesce(F.size(F.filter("items", lambda e: is_object(e))), F.lit(0)).cast("bigint")
    return usable.withColumn("events", F.when(F.col("items").isNull(), F.lit(0)).otherwise(events).cast("bigint"))


def classify_event_files(files: DataFrame) -> DataFrame:
    """Per event file: status and the number of event objects it holds."""
    return parse_payloads(scan_event_files(files)).select("source_file", "status", "events")


def explode_events(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per event object of usable payloads, with its array position.

    An object is one event at position 0; an array gives one row per object
    element, at its 0-based index (other elements are skipped but keep their
    place).  ``keep`` columns are carried along; the event is ``event``.
    """
    # the plain posexplode would first filter by the number of items, which parses every text twice
    return (
        parsed.select(*keep, F.posexplode_outer("items").alias("position", "event"))
        .where(is_object(F.col("event")))
        .withColumn("position", F.col("position").cast("bigint"))
    )


def explode_json_payloads(files: DataFrame) -> DataFrame:
    """(source_file, position, event_json) for every event object of every usable file."""
    parsed = parse_payloads(scan_event_files(files))
    return explode_events(parsed, ["source_file"]).select(
        "source_file", "position", F.to_json(F.col("event")).alias("event_json")
    )


def path_components(path: Column) -> Column:
    """A path split on '/', which orders paths component by component."""
    return F.split(path, "/")
