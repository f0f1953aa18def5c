"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has eight bytes.  Two fingerprints that differ in at most d bits
differ in at most d bytes, so they share at least 8 - d bytes in place.  The
index therefore lists fingerprints under every choice of 8 - d byte positions
with the bytes found there: members of one list share that guaranteed number of
positional bytes, and pairs that share fewer never meet.  Lists for single bytes
would hold a 256th of the corpus each, and tallying their pairs would cost its
square; a list here holds at most 256**d different fingerprints at any input size.

Within a list, members are looked up at every distance of 1 to d bits (not
pair by pair), and each gets one link to the first member of its local group.
Equal fingerprints are collapsed beforehand, so large groups of copies cost one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, stored, texts_of
from docpulse.operators.graph import connected_components, join_spread

SEED = 42


def fingerprint(text: str, words: int = 3) -> int:
    """64-bit SimHash of the text's shingles of ``words`` words, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space.  A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(x) + 1 for x in parts]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(begins, ends[min(words, len(parts)) - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            bits = np.array([fingerprint(t, words) for t in texts_of(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, bits long")


def links(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """(src, dst) between different ``bits`` that join all fingerprints at most ``most_bits`` bits apart.

    Not every close pair is listed, but close fingerprints are always connected.
    """
    if not 0 < most_bits < 4:
        raise ValueError("most_bits must be 1, 2 or 3")
    free = list(combinations(range(8), most_bits))  # the byte positions that may differ
    entries = F.array(*(F.struct(F.lit(k).cast("tinyint").alias("positions"),
                                 F.col("bits").bitwiseAND(F.lit(_signed(_others(free[k])))).alias("shared"))
                        for k in range(len(free))))
    index = prints.select("bits", F.inline(entries))
    lists = index.repartition("positions", "shared").sortWithinPartitions("positions", "shared")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([x, batch.column(n).to_numpy().astype(np.int64)])
                    for x, n in zip(held, ("positions", "shared", "bits"))]
            if not len(rows[0]):
                continue
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])  # may go on in the next batch
            held = [x[last] for x in rows]
            yield _close(*(x[~last] for x in rows), free)
        yield _close(*held, free)

    return lists.mapInArrow(run, "src long, dst long").distinct()


def _others(positions: tuple[int, ...]) -> int:
    return (1 << 64) - 1 - sum(255 << 8 * p for p in positions)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _close(positions: np.ndarray, shared: np.ndarray, bits: np.ndarray, free: list[tuple]) -> pa.RecordBatch:
    """Links within lists that lie one after another; a list is a run of equal ``positions`` and ``shared``."""
    starts = np.ones(len(bits), bool)
    starts[1:] = (positions[1:] != positions[:-1]) | (shared[1:] != shared[:-1])
    number = np.cumsum(starts) - 1
    some = np.bincount(number, minlength=1)[number] > 1 if len(number) else starts
    positions, bits, number = positions[some], bits[some], number[some]
    width = len(free[0])
    shifts = 8 * np.array(free)[positions].reshape(-1, width)
    own = ((bits[:, None] >> shifts) & 255) << (8 * np.arange(width))
    code = (number << 8 * width) + own.sum(1)
    order = np.argsort(code)
    code, bits = code[order], bits[order]
    a, b = [], []
    for size in range(1, width + 1):
        for flipped in combinations(range(8 * width), size):
            other = code ^ sum(1 << x for x in flipped)
            at = np.minimum(np.searchsorted(code, other), max(len(code) - 1, 0))
            hit = np.flatnonzero((code[at] == other) & (other > code)) if len(code) else at
            a.append(hit)
            b.append(at[hit])
    a, b = np.concatenate(a), np.concatenate(b)
    first = np.arange(len(code))
    while (first[a] != first[b]).any():  # groups within the lists: the first member stands for all
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
    moved = first != np.arange(len(code))
    return pa.RecordBatch.from_arrays([pa.array(bits[first[moved]]), pa.array(bits[moved])], ["src", "dst"])


def near_duplicates(docs: DataFrame, words: int = 3, most_bits: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest id that links lead to, the
    document's own included.  Null and empty texts have fingerprint 0 and are
    linked like others.  Rows that repeat an id all appear; a null id has its
    group's component, and is never its name.  An empty table gives no rows.
    """
    prints = stored(with_fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("label")), "distinct-fingerprints")
    groups = connected_components(links(distinct, most_bits), distinct.withColumnRenamed("bits", "node"))
    names = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", F.coalesce("component", "label").alias("component_id"))
    return join_spread(prints, names, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
