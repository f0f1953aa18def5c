"""Packing documents into fixed-length training sequences with little padding.

Documents keep their order.  A task lays the tokens of its documents end to end
and chooses where to cut by dynamic programming: the cheapest way to end a
sequence at a cut point is the cheapest earlier cut within reach plus the
padding between them and the price of cutting there.  Cuts between documents
are free, cuts after a sentence cost a little, cuts inside a sentence more.
Padding falls linearly with the earlier cut's position, so the best earlier cut
is the minimum of a sliding window, which a monotone queue gives in constant
time.  Sequences of a power-of-two length need no padding and are weighed too; a
price for each sequence keeps short ones rare.

Every task packs its own documents, a few million tokens at a time, and hands the
last, unfinished sequence on to its next tokens: nothing is shuffled, and memory
does not depend on the input's size.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, texts_of
from docpulse.llm.tokenizing import encoder, share

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def choose_cuts(points: np.ndarray, prices: np.ndarray, longest: int, each: float = 0.0) -> list[int]:
    """Indices into ``points`` at which sequences begin or end, the first and last included.

    ``points`` rise from 0 in steps of at most ``longest``; ending a sequence at
    point i costs ``each`` and ``prices[i]``, and its padding up to ``longest``
    unless its length is a power of two.
    """
    exact: dict[int, list[int]] = {}
    size = 1
    while size <= longest:
        at = np.searchsorted(points, points - size)
        hits = np.flatnonzero((points >= size) & (points[np.minimum(at, len(points) - 1)] == points - size))
        for i, j in zip(hits.tolist(), at[hits].tolist()):
            exact.setdefault(i, []).append(j)
        size *= 2
    place, price = points.tolist(), prices.tolist()
    cost, back = [0.0] * len(place), [0] * len(place)
    queue = deque([(0.0, 0, 0)])  # (cost + place, index, place) of earlier cuts, cheapest first
    for i in range(1, len(place)):
        here = place[i]
        while queue[0][2] < here - longest:
            queue.popleft()
        lead, j, _ = queue[0]
        best = lead + longest - here
        for k in exact.get(i, ()):
            if cost[k] < best:
                best, j = cost[k], k
        cost[i], back[i] = best + price[i] + each, j
        key = cost[i] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i, here))
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


class Packer:
    """Packs a stream of encoded documents; ``add`` and ``finish`` give the pieces that are settled."""

    def __init__(self, longest: int, sentence_ends: np.ndarray, sentence_price: float, inner_price: float,
                 each: float, first_sequence: int):
        self.longest, self.ends, self.prices, self.each = longest, sentence_ends, (sentence_price, inner_price), each
        self.sequence = first_sequence
        self.rest: list[tuple] = []  # (doc_id, tokens of the document, start in it, ids) of an unfinished sequence

    def add(self, documents: list[tuple], last: bool = False) -> dict | None:
        held = self.rest + documents
        if not held:
            return None
        ids = np.concatenate([x[3] for x in held])
        bounds = np.cumsum([0, *(len(x[3]) for x in held)])
        points, prices = self._cut_points(ids, bounds)
        cuts = points[choose_cuts(points, prices, self.longest, self.each)]
        self.rest = []
        if not last:  # the last sequence may still grow
            cuts = cuts[:-1]
            for (key, total, start, own), a, b in zip(held, bounds, bounds[1:]):
                if b > cuts[-1]:
                    skip = max(0, int(cuts[-1] - a))
                    self.rest.append((key, total, start + skip, own[skip:].copy()))
        if len(cuts) < 2:
            return None
        edges = np.union1d(bounds[bounds <= cuts[-1]], cuts)
        begins, lengths = edges[:-1], np.diff(edges)
        document = np.searchsorted(bounds, begins, side="right") - 1
        row = np.searchsorted(cuts, begins, side="right") - 1
        data = ids.tobytes()
        pieces = [data[4 * a:4 * b] for a, b in zip(edges.tolist(), edges[1:].tolist())]
        out = {
            "doc_id": pa.array([held[d][0] for d in document.tolist()], pa.int64()),
            "start": pa.array([held[d][2] for d in document.tolist()], pa.int64()).to_numpy() + begins - bounds[document],
            "length": lengths, "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
            "doc_tokens": pa.array([held[d][1] for d in document.tolist()], pa.int64()),
            "sequence_id": self.sequence + row, "offset": begins - cuts[row], "ids": pa.array(pieces, pa.binary()),
        }
        self.sequence += len(cuts) - 1
        return out

    def _cut_points(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where a sequence may end, and the price of each.  Where no
        sentence ends for a while, the places between are open at a higher price."""
        step = max(1, self.longest // 32)
        price = np.full(len(ids) + 1, np.inf)
        price[::step] = self.prices[1]
        price[1:][np.isin(ids, self.ends)] = self.prices[0]
        price[bounds] = 0.0
        soft = np.flatnonzero(price <= self.prices[0])
        far = np.searchsorted(soft, np.arange(0, len(ids) + 1, step))  # inner places count only in long gaps
        inner = np.arange(0, len(ids) + 1, step)
        gap = soft[np.minimum(far, len(soft) - 1)] - soft[np.maximum(far - 1, 0)]
        points = np.union1d(soft, inner[gap > 2 * step])
        return points, price[points]


def pack(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 2048, sentence_price: float = 2.0,
         inner_price: float = 16.0, sequence_price: float = 24.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut and lay out every document of ``docs`` in sequences of at most ``longest`` tokens.

    One row per piece of a document: ``doc_id``, ``start`` (the document's tokens
    before the piece), ``length``, ``ids_crc32``, ``doc_tokens`` (with its end
    id), ``sequence_id``, ``offset`` in the sequence, and ``ids`` (32-bit ids as
    binary).  Null and empty texts are the end id alone; rows with a null or
    repeated id are packed like any other.  An empty table gives no rows.  The prices are in
    tokens of padding that avoiding such a cut, or one more sequence, is worth.
    """
    definition = share(docs.sparkSession.sparkContext, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = None
        for batch in in_pieces(batches, "text"):
            if packer is None:
                codes = encoder(definition.value)
                packer = Packer(longest, np.array(codes.ids_ending_in(".!?。！？")), sentence_price, inner_price,
                                sequence_price, TaskContext.get().partitionId() << 33)
            end = np.array([end_id], "<u4").tobytes()
            encoded = [np.frombuffer(ids + end, "<u4") for ids in codes.encode(texts_of(batch))]
            keys = batch.column("id").to_pylist()
            if pieces := packer.add([(k, len(x), 0, x) for k, x in zip(keys, encoded)]):
                yield pa.RecordBatch.from_pydict(pieces)
        if packer is not None and (pieces := packer.add([], last=True)):
            yield pa.RecordBatch.from_pydict(pieces)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, SCHEMA)
