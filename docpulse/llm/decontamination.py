"""Benchmark passages inside training documents, found by winnowing.

A document is contaminated by a window of consecutive words of a benchmark item
that occurs in it.  To find such windows without comparing all word sequences,
both sides are winnowed: of the hashes of k consecutive words, the smallest in
every stretch of w neighbours is kept.  Two texts that share k + w - 1 words in a
row share the stretch and hence its kept hash, so no shared window is missed.
Kept hashes of both sides are joined, and each match is extended word by word to
the left and right to see whether it lies in a whole shared window.

Before the join, documents drop hashes that no item has by a look into a bitmap of
fixed size, so little more than true matches is shuffled.  Items shorter than a
window are one window of their own length and are winnowed for that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, stored, texts_of

WINDOW = 13
#: 2 ** MAP_BITS bits of bitmap: 4 MB, whatever the number of items.
MAP_BITS = 25
MARK = "size int, hash long, at int, lead int, around string"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True  # after lower-casing
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _STEP))


class Words:
    """The words of some texts one after another: runs of ASCII digits, letters
    in lower case, and any characters beyond ASCII."""

    def __init__(self, texts: list[str]):
        raw = [t.encode() for t in texts]
        data = _LOWER[np.frombuffer(b"\n".join(raw), np.uint8)]
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.data, self.begins, self.ends = data.tobytes(), edges[::2], edges[1::2]
        text_starts = np.cumsum([0, *(len(x) + 1 for x in raw)])
        #: The number of the first word of each text, and of all words.
        self.bounds = np.searchsorted(self.begins, text_starts)
        lengths = self.ends - self.begins
        if len(lengths):
            starts = np.cumsum(lengths) - lengths
            within = np.arange(lengths.sum()) - np.repeat(starts, lengths)
            self.hashes = _mixed(np.add.reduceat(_BYTE[data[inside]] * _powers(lengths.max())[within], starts))
        else:
            self.hashes = np.empty(0, np.uint64)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def kept(self, size: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Places and hashes of the kept sequences of k words, and k, such that any
        ``size`` words in a row within a text have one among them."""
        k = (size + 1) // 2
        stretch = size - k + 1
        n = len(self.hashes) - size + 1  # possible windows
        if n < 1:
            return np.empty(0, np.int64), np.empty(0, np.uint64), k
        m = len(self.hashes) - k + 1
        powers = _powers(k)
        hashes = _mixed(sum(self.hashes[i:i + m] * powers[i] for i in range(k)))
        least = hashes[:n].copy()
        for i in range(1, stretch):
            np.minimum(least, hashes[i:i + n], out=least)
        whole = self.text_of[:n] == self.text_of[size - 1:]
        keep = np.zeros(m, bool)
        for i in range(stretch):
            keep[i:i + n] |= whole & (hashes[i:i + n] == least)
        at = np.flatnonzero(keep)
        return at, hashes[at], k

    def around(self, at: int, k: int, size: int, text: int) -> tuple[int, str]:
        """The words within reach of a window that holds the k words at ``at``, and how many precede them."""
        first = max(self.bounds[text], at - (size - k))
        last = min(self.bounds[text + 1], at + size)
        return int(at - first), " ".join(
            self.data[a:b].decode() for a, b in zip(self.begins[first:last], self.ends[first:last]))


def _marks(words: Words, size: int, wanted: np.ndarray | None = None) -> Iterator[tuple[int, dict]]:
    """(text, mark) of each kept hash, of those in the bitmap ``wanted`` if it is given."""
    at, hashes, k = words.kept(size)
    if wanted is not None:
        slot = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
        hit = (wanted[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        at, hashes = at[hit], hashes[hit]
    for place, text, value in zip(at.tolist(), words.text_of[at].tolist(), hashes.view(np.int64).tolist()):
        lead, around = words.around(place, k, size, text)
        yield text, {"size": size, "hash": value, "at": int(place - words.bounds[text]), "lead": lead, "around": around}


def benchmark_marks(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The kept hashes of every item with their surroundings, one row each, and the item's id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 1 << 18):
            keys, found = batch.column("item_id").to_pylist(), []
            for key, text in zip(keys, texts_of(batch)):
                words = Words([text])
                if size := min(WINDOW, len(words.hashes)):
                    found += [{"item_id": key} | mark for _, mark in _marks(words, size)]
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema({"item_id": pa.int64(), "size": pa.int32(), "hash": pa.int64(), "at": pa.int32(),
                        "lead": pa.int32(), "around": pa.string()})
    return items.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"item_id long, {MARK}")


def _bitmap(marks: DataFrame) -> np.ndarray:
    """Which leading bits the hashes of ``marks`` have; combined by Spark into at most 2 ** (MAP_BITS - 6) rows."""
    slots = marks.select(F.shiftrightunsigned("hash", 64 - MAP_BITS).alias("slot"))
    rows = slots.select(F.shiftright("slot", 6).alias("row"),
                        F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
    table = rows.groupBy("row").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << MAP_BITS - 6, "<i8")
    bits[table["row"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint8)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches that lie in a whole shared window, as stretches of document words."""
    for batch in batches:
        out = []
        for row, item, size, at, lead, around, other_lead, other in zip(*(c.to_pylist() for c in batch.columns)):
            a, b, k = around.split(" "), other.split(" "), (size + 1) // 2
            if a[lead:lead + k] != b[other_lead:other_lead + k]:
                continue
            left, right = 0, k
            while left < min(lead, other_lead) and a[lead - left - 1] == b[other_lead - left - 1]:
                left += 1
            while right < min(len(a) - lead, len(b) - other_lead) and a[lead + right] == b[other_lead + right]:
                right += 1
            if left + right >= size:
                out.append((row, item, at - left, at + right))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            ["row", "item_id", "begin", "end"])


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id_column: str = "item_id", item_text_column: str = "text",
                  one_in: int = 20) -> DataFrame:
    """How much of every document of ``docs`` consists of windows of benchmark ``items``.

    One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    window's occurrence), ``stretches`` (begin and end of the words hit),
    ``items`` (ids of items with an occurring window, sorted as text) and
    ``contaminated`` (any word hit, and at least one in ``one_in`` of all words).

    Null and empty texts have no words and are never hit.  Rows that repeat an id
    are judged one by one, as are rows without one.  An item without words has no
    window; one without an id is found but not listed.
    """
    spark = docs.sparkSession
    marks = stored(benchmark_marks(items, item_id_column, item_text_column), "benchmark-marks")
    sizes = sorted(r[0] for r in marks.select("size").distinct().collect())  # WINDOW values at most
    wanted = spark.sparkContext.broadcast(_bitmap(marks))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 33
        for batch in in_pieces(batches, "text"):
            words = Words(texts_of(batch))
            found: list[list] = [[] for _ in range(batch.num_rows)]
            for size in sizes:
                for text, mark in _marks(words, size, wanted.value):
                    found[text].append(mark)
            yield pa.RecordBatch.from_arrays([
                pa.array(range(row, row + batch.num_rows), pa.int64()), batch.column("id"),
                pa.array(np.diff(words.bounds), pa.int64()), pa.array(found, kind)], ["row", "doc_id", "n_words", "marks"])
            row += batch.num_rows

    kind = pa.list_(pa.struct({"size": pa.int32(), "hash": pa.int64(), "at": pa.int32(), "lead": pa.int32(),
                               "around": pa.string()}))
    scanned = stored(
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
            scan, f"row long, doc_id long, n_words long, marks array<struct<{MARK.replace(' ', ':').replace(',:', ',')}>>"),
        "scanned-documents")
    own = marks.select("size", "hash", "item_id", F.col("lead").alias("other_lead"), F.col("around").alias("other"))
    matches = scanned.select("row", F.inline("marks")).join(own, ["size", "hash"]).select(
        "row", "item_id", "size", "at", "lead", "around", "other_lead", "other")
    hits = matches.mapInArrow(_extended, "row long, item_id long, begin int, end int").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("stretches"),
        F.array_sort(F.transform(F.collect_set("item_id"), lambda x: x.cast("string"))).alias("items"))
    hit_words = F.array_distinct(F.flatten(F.transform("stretches", lambda x: F.sequence(x["begin"], x["end"] - 1))))
    counted = hits.withColumn("n_hit", F.size(hit_words).cast("long"))
    return scanned.select("row", "doc_id", "n_words").join(counted, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "stretches",
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
