"""The daily load schedule: which run reads a file, and the list of run cut-offs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.functions.times import micros_between


@dataclass(frozen=True)
class LoadSchedule:
    """Loads at fixed intervals; a run at cut-off ``c`` reads files landed before ``c``.

    ``first_cutoff`` is the first run still to perform; files landed earlier but
    not yet recorded are read by that first run.
    """

    first_cutoff: datetime
    last_cutoff: datetime
    interval: timedelta = timedelta(days=1)

    @staticmethod
    def daily(first_day: str, last_day: str, hour: int = 6) -> "LoadSchedule":
        first = datetime.fromisoformat(first_day).replace(hour=hour, minute=0, second=0, microsecond=0)
        last = datetime.fromisoformat(last_day).replace(hour=hour, minute=0, second=0, microsecond=0)
        return LoadSchedule(first, last)

    @staticmethod
    def covering(checkpoint: DataFrame, files: DataFrame, hour: int = 6) -> "LoadSchedule":
        """Daily runs from the first cut-off after the checkpoint's last record
        through the first cut-off after the last landed file (two scalars).

        Without a checkpoint the first run is the first cut-off after the
        earliest landed file; without files there is a single run.
        """
        last_record = checkpoint.agg(F.max("recorded_ts")).first()[0]
        span = files.agg(F.min("landed_ts"), F.max("landed_ts")).first()
        first_landed, last_landed = span[0], span[1]

        def next_cutoff(ts: datetime) -> datetime:
            c = ts.replace(hour=hour, minute=0, second=0, microsecond=0)
            return c if c > ts else c + timedelta(days=1)

        start = last_record or first_landed
        if start is None:
            raise ValueError("no checkpoint records and no landed files: nothing to schedule")
        first = next_cutoff(start)
        last = max(first, next_cutoff(last_landed)) if last_landed is not None else first
        return LoadSchedule(first, last)

    @property
    def runs(self) -> int:
        return int((self.last_cutoff - self.first_cutoff) / self.interval) + 1

    def cutoffs(self) -> list[datetime]:
        return [self.first_cutoff + i * self.interval for i in range(self.runs)]

    def _micros(self) -> int:
        return int(self.interval / timedelta(microseconds=1))

    def run_index(self, landed: Column) -> Column:
        """1-based index of the run that first sees a file landed at ``landed``."""
        first = F.lit(self.first_cutoff).cast("timestamp_ntz")
        diff = micros_between(first, landed)
        return F.when(landed < first, F.lit(1)).otherwise(F.floor(diff / F.lit(self._micros())) + 2).cast("int")

    def cutoff_of(self, index: Column) -> Column:
        """Cut-off timestamp of a 1-based run index."""
        first = F.lit(self.first_cutoff).cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", (index - 1).cast("bigint") * F.lit(self._micros()), first)

    def runs_frame(self, spark: SparkSession) -> DataFrame:
        """One row per run: (run_index, run_ts)."""
        idx = spark.range(1, self.runs + 1).select(F.col("id").cast("int").alias("run_index"))
        return idx.withColumn("run_ts", self.cutoff_of(F.col("run_index")))
