"""Durable tables kept as one Parquet folder per load batch.

Layout: ``<root>/<table>/batch=<N>/``.  Batch 0 holds the state left by
earlier loads (the stored raw table and checkpoint).  Run N writes its own
batch of every table and may rewrite it on retry; a run is committed once its
``ingested_files`` batch is complete, which is always the last write.  Readers
see only committed batches, so a crash mid-run leaves the visible tables as
they were, and a retry overwrites its own partial output.

Append-only tables (raw_events, events, ingested_files) are the union of
their batches; dimension tables (users, documents) are full snapshots, read
from the latest committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

APPEND_TABLES = ("raw_events", "events", "ingested_files")
SNAPSHOT_TABLES = ("users", "documents")
COMMIT_TABLE = "ingested_files"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._rows: dict[tuple[str, int], int] = {}
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str, batch: int | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if batch is None else f"{base}/batch={batch}"

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def batches(self, table: str) -> list[int]:
        """Batch ids of ``table`` whose write completed (a _SUCCESS marker exists)."""
        fs, p = self._fs(self.path(table) + "/batch=*/_SUCCESS")
        done = fs.globStatus(p) or []
        return sorted(int(status.getPath().getParent().getName()[len("batch="):]) for status in done)

    def names(self, folder: str) -> list[str]:
        """The names in a folder of the store."""
        fs, p = self._fs(self.path(folder))
        return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []

    def mark(self, name: str) -> None:
        """Leave an empty file, which says that something is done."""
        fs, p = self._fs(self.path(name))
        fs.create(p, True).close()

    def last_committed(self) -> int:
        """The last committed run's batch id, or -1 when nothing is stored."""
        b = self.batches(COMMIT_TABLE)
        return b[-1] if b else -1

    def write(self, df: DataFrame, table: str, batch: int) -> None:
        """Write (or rewrite) one batch of a table; its rows are counted on the way."""
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(table, batch))
        self._rows[table, batch] = seen.get["rows"]
        self._schemas[table] = df.schema

    def _reader(self, table: str) -> DataFrameReader:
        """A reader that knows the columns of a table written before, and so need not look them up in its files."""
        return self.spark.read.schema(self._schemas[table]) if table in self._schemas else self.spark.read

    def rows_in(self, table: str, batch: int) -> int:
        """The number of rows in a batch: as counted while it was written, else from its files."""
        if (table, batch) not in self._rows:
            self._rows[table, batch] = self._reader(table).parquet(self.path(table, batch)).count()
        return self._rows[table, batch]

    def read_batches(self, table: str, batches: list[int]) -> DataFrame | None:
        """Union of the given batches (partition column ``batch`` added)."""
        if not batches:
            return None
        paths = [self.path(table, b) for b in batches]
        return self._reader(table).option("basePath", self.path(table)).parquet(*paths)

    def read_upto(self, table: str, last: int) -> DataFrame | None:
        """Append-only table: every completed batch up to ``last``."""
        return self.read_batches(table, [b for b in self.batches(table) if b <= last])

    def snapshot(self, table: str, last: int) -> tuple[int, DataFrame | None]:
        """Dimension table: the newest completed snapshot at or before ``last``."""
        done = [b for b in self.batches(table) if b <= last]
        if not done:
            return -1, None
        b = done[-1]
        return b, self._reader(table).parquet(self.path(table, b))

    def table(self, table: str) -> DataFrame | None:
        """The committed content of a table, without the batch column."""
        last = self.last_committed()
        if table in SNAPSHOT_TABLES:
            df = self.snapshot(table, last)[1]
            return df
        df = self.read_upto(table, last)
        return None if df is None else df.drop("batch")

    def max_of(self, table: str, column: str, last: int) -> int:
        """Largest value of an increasing column, read from the newest non-empty batch only."""
        for b in reversed([b for b in self.batches(table) if b <= last]):
            v = self._reader(table).parquet(self.path(table, b)).agg(F.max(column)).first()[0]
            if v is not None:
                return int(v)
        return 0


def file_signature(spark: SparkSession, paths: list[str]) -> str:
    """A summary of the files under ``paths``: count, total size, newest change, and a hash per file.

    One Spark listing of all paths (parallel for large folders) reads only
    file metadata, and the summary is aggregated on the executors, so the
    driver receives one row however many files there are.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
               .select("path", "length", "modificationTime"))
    row = listing.agg(
        F.count("*").alias("n"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("newest"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % F.lit(1 << 40)).alias("h"),
    ).first()
    return f"{row['n']}:{row['bytes']}:{row['newest']}:{row['h']}"


def materialized(spark: SparkSession, name: str, build) -> DataFrame:
    """A table written once under the checkpoint folder and read back.

    ``build`` is called only when no complete copy named ``name`` exists.
    """
    from docpulse.session import checkpoint_root

    path = f"{checkpoint_root(spark).rstrip('/')}/docpulse/{name}"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
