"""Reversible removal of lines that several documents share.

A ``LineIndex`` keeps, in the shared checkpoint folder,

* ``lines``: every long enough line as (key digest, document, position);
* ``counts``: the exact reference count of each key, with the first and last
  document that hold it and the load that brought it in;
* ``filters``: per shard of keys and load, a cuckoo filter of the keys it brought in.

Adding documents asks the filters which of their keys may be known.  Only those
are looked up in the counts; the others are new for certain.  Removing documents
recounts the keys they held and takes keys that nobody holds any more out of the
filters, so the index is as if the documents had never been there.

An index is a value: ``add`` and ``remove`` return a new one and leave the old usable.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm.common import ascii_lower, stored
from docpulse.llm.cuckoo import CuckooFilter
from docpulse.operators.graph import join_spread

BLANKS = " \t\n\x0b\f\r"
LINES = "digest binary, doc_id long, at int"
COUNTS = "digest binary, held long, first_doc long, last_doc long, load int"
FILTERS = "shard int, load int, marks binary"


def line_keys(docs: DataFrame, shortest: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``digest``, ``doc_id`` and position ``at`` of every line whose key has ``shortest`` code points or more.

    A line's key is the line without ASCII white space at its ends and with A-Z in
    lower case; its digest is the first half of the key's SHA-256.
    """
    split = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.posexplode(F.split(ascii_lower(F.col(text_column)), "\n", -1)).alias("at", "line"))
    keys = split.select("doc_id", "at", F.btrim("line", F.lit(BLANKS)).alias("key"))
    return keys.where(F.length("key") >= shortest).select(
        F.substring(F.unhex(F.sha2("key", 256)), 1, 16).alias("digest"), "doc_id", "at")


def _counted(lines: DataFrame) -> DataFrame:
    return lines.groupBy("digest").agg(F.count("*").alias("held"), F.min("doc_id").alias("first_doc"),
                                       F.max("doc_id").alias("last_doc"))


def _halves(digests: pa.ChunkedArray) -> np.ndarray:
    """16-byte digests as pairs of unsigned 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)


@dataclass(frozen=True)
class LineIndex:
    """See the module's description.  ``shards`` is fixed for the index's life:
    a shard's keys of one load fit in a task's memory, at ten million or fewer."""

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    loads: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = 1024) -> LineIndex:
        return cls(*(spark.createDataFrame([], s) for s in (LINES, COUNTS, FILTERS)), shards)

    def _sharded(self, keys: DataFrame) -> DataFrame:
        return keys.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int"))

    def add(self, docs: DataFrame, shortest: int = 10, id_column: str = "doc_id",
            text_column: str = "text") -> LineIndex:
        """The index with the lines of ``docs`` as well.  Rows without an id are left out."""
        load = self.loads
        lines = stored(line_keys(docs, shortest, id_column, text_column), "index-lines")
        found = stored(self._probed(_counted(lines)), "index-probed")
        old = self.counts.withColumnsRenamed({"held": "h", "first_doc": "f", "last_doc": "l"})
        known = found.where("maybe").drop("maybe").join(old, "digest", "left").select(
            "digest", (F.col("held") + F.coalesce("h", F.lit(0))).alias("held"),
            F.least("first_doc", "f").alias("first_doc"), F.greatest("last_doc", "l").alias("last_doc"),
            F.coalesce("load", F.lit(load)).alias("load"))
        new = found.where("not maybe").drop("maybe").withColumn("load", F.lit(load))
        untouched = self.counts.join(found.where("maybe").select("digest"), "digest", "left_anti")
        counts = stored(untouched.unionByName(known).unionByName(new), "index-counts")

        def build(table: pa.Table) -> pa.Table:
            marks = CuckooFilter.of(_halves(table["digest"])).to_bytes()
            return pa.table({"shard": table["shard"][:1].cast("int32"), "load": pa.array([load], pa.int32()), "marks": [marks]})

        brought = self._sharded(counts.where(F.col("load") == load).select("digest"))
        filters = stored(self.filters.unionByName(brought.groupBy("shard").applyInArrow(build, FILTERS)), "index-filters")
        return replace(self, lines=self.lines.unionByName(lines), counts=counts, filters=filters, loads=load + 1)

    def _probed(self, keys: DataFrame) -> DataFrame:
        """``keys`` with ``maybe``: whether a filter of the key's shard holds it."""

        def probe(left: pa.Table, right: pa.Table) -> pa.Table:
            maybe = np.zeros(len(left), bool)
            if len(left):
                halves = _halves(left["digest"])
                for marks in right["marks"].to_pylist():
                    maybe |= CuckooFilter.from_bytes(marks).has(halves)
            return left.drop_columns("shard").append_column("maybe", pa.array(maybe))

        return self._sharded(keys).groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(
            probe, "digest binary, held long, first_doc long, last_doc long, maybe boolean")

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids are in the first column of ``ids``."""
        ids = ids.select(F.col(ids.columns[0]).cast("long").alias("doc_id")).distinct()
        touched = stored(self.lines.join(ids, "doc_id", "left_semi").select("digest").distinct(), "index-touched")
        lines = stored(self.lines.join(ids, "doc_id", "left_anti"), "index-lines")
        rest = _counted(lines.join(touched, "digest", "left_semi"))
        before = self.counts.join(touched, "digest", "left_semi").select("digest", "load")
        recounted = stored(before.join(rest, "digest", "left"), "index-recounted")
        counts = stored(self.counts.join(touched, "digest", "left_anti").unionByName(
            recounted.where("held is not null")), "index-counts")

        def shrink(left: pa.Table, right: pa.Table) -> pa.Table:
            marks = []
            for load, data in zip(left["load"].to_pylist(), left["marks"].to_pylist()):
                kept = CuckooFilter.from_bytes(data)
                gone = right.filter(pc.equal(right["load"], load))
                if len(gone):
                    kept.remove(_halves(gone["digest"]))
                marks.append(kept.to_bytes())
            return left.set_column(left.column_names.index("marks"), "marks", pa.array(marks, pa.binary()))

        gone = self._sharded(recounted.where("held is null").select("digest", "load"))
        filters = stored(self.filters.groupBy("shard").cogroup(gone.groupBy("shard")).applyInArrow(shrink, FILTERS),
                         "index-filters")
        return replace(self, lines=lines, counts=counts, filters=filters)

    def dropped(self) -> DataFrame:
        """``doc_id`` and ``dropped``: the positions of its lines that an earlier document holds, too."""
        shared = self.counts.where("first_doc < last_doc").select("digest", "first_doc")
        return join_spread(self.lines, shared, "digest").where("doc_id > first_doc").groupBy("doc_id").agg(
            F.collect_set("at").alias("dropped"))

    def clean(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """``docs`` with its text column rid of repeated lines, and ``n_lines`` and ``n_dropped`` added or replaced.

        A line that several documents of the index hold stays in the one with the
        smallest id, as often as it occurs there.  A null text counts as one empty
        line and becomes the empty text; documents without an id or outside the
        index keep all their lines.
        """
        own = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.struct(*docs.columns).alias("row"))
        marked = own.join(self.dropped(), "doc_id", "left")
        text = F.coalesce(F.col("row")[text_column], F.lit(""))
        lines = F.split(text, "\n", -1)
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
        kept = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
        new = {text_column: F.when(F.col("dropped").isNull(), text).otherwise(kept), "n_lines": F.size(lines).cast("long"),
               "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
        old = {c: F.col("row")[c] for c in docs.columns}
        return marked.select(*(x.alias(c) for c, x in (old | new).items()))


def remove_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier of its documents holds, by a fresh index; see ``LineIndex.clean``."""
    return LineIndex.empty(docs.sparkSession).add(docs, shortest).clean(docs)
