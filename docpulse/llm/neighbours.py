"""Exact nearest neighbours by inner product: a join over Voronoi cells.

Queries and data are grouped by the nearest of a few pivots.  Small summaries of
the groups (how far members lie from the pivot, how long they are) bound the
inner products between a group of queries and a group of data from both sides.
A data group is sent to a query group only if its upper bound reaches what
each query is sure to find elsewhere.  The rest is solved block against block,
and each query keeps its best results of all blocks.

Blocks hold at most ``BLOCK`` vectors of one group and are made where the rows are
read, so a group with most of the rows is many blocks, not one large task.
Products are exact: vectors are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.llm.common import stored

BLOCK = 4096
BLOCKS = "cell int, ids binary, vectors binary, radius double, longest double, near double"


def whole_vectors(rows: DataFrame, scale: int = 256, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``vector``: each component x becomes floor(scale * x).

    Vectors that are null or empty, or hold a null, infinite or undefined component,
    are left out, and so are rows without an id.
    """
    x = F.col(vector_column).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return rows.where(F.col(id_column).isNotNull() & (F.size(x) > 0) & ~bad).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def choose_pivots(vectors: DataFrame, pivots: int = 16, sample: int = 4000, rounds: int = 8) -> np.ndarray:
    """Centres of ``pivots`` groups, by k-means over ``sample`` vectors chosen by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"].to_pylist()
    data = np.unique(np.array(rows, float).reshape(len(rows), -1), axis=0)
    centres = data[np.linspace(0, len(data) - 1, min(pivots, len(data))).astype(int)] if len(data) else data
    for _ in range(rounds if len(data) else 0):
        cell = _distances(data, centres).argmin(1)
        centres = np.array([data[cell == i].mean(0) if (cell == i).any() else c for i, c in enumerate(centres)])
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def _blocks(vectors: DataFrame, centres: np.ndarray, near: int) -> DataFrame:
    """The vectors in blocks of one cell each, with the summaries of ``BLOCKS``: the largest distance
    from the pivot, the largest length, and the distance within which ``near`` members lie."""

    def pack(cell: int, parts: list) -> tuple:
        ids, data = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(ids, kind="stable")
        away = np.sort(np.sqrt(((data - centres[cell]) ** 2).sum(1)))
        return (cell, ids[order].tobytes(), data[order].astype("<i8").tobytes(), float(away[-1]),
                float(np.sqrt((data * data).sum(1).max())), float(away[near - 1]) if len(away) >= near else float("inf"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                ids = part.column("id").to_numpy()
                data = part.column("vector").flatten().to_numpy().astype(float).reshape(len(ids), -1)
                cells = _distances(data, centres).argmin(1)
                for cell in np.unique(cells).tolist():
                    own = cells == cell
                    held = waiting.setdefault(cell, [])
                    if sum(len(x[0]) for x in held) + own.sum() > BLOCK:
                        yield table([pack(cell, held)])
                        held.clear()
                    held.append((ids[own], data[own]))
        yield table([pack(cell, held) for cell, held in waiting.items() if held])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"cell": pa.int32(), "ids": pa.binary(), "vectors": pa.binary(), "radius": pa.float64(),
                 "longest": pa.float64(), "near": pa.float64()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], list(kinds))

    return vectors.mapInArrow(run, BLOCKS)


def _needed(queries: DataFrame, data: DataFrame, centres: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of cells (of queries, of data) in which a query may find one of its nearest vectors."""
    summary = [F.max("radius"), F.max("longest"), F.min("near")]
    ours, theirs = (df.groupBy("cell").agg(*summary).collect() for df in (queries, data))  # a row per pivot
    pairs = []
    for cell, spread, longest, _ in ours:
        def bounds(other: int, reach: float) -> tuple[float, float]:
            middle = float(centres[cell] @ centres[other])
            slack = spread * float(np.linalg.norm(centres[other])) + longest * reach
            return middle - slack, middle + slack
        # a cell without enough close members promises nothing, also to zero vectors, whose bound would be 0 * inf
        sure = max((bounds(c, near)[0] for c, _, _, near in theirs if near < np.inf), default=-np.inf)
        pairs += [(cell, c) for c, radius, _, _ in theirs if bounds(c, radius)[1] >= sure - 1e-6 * abs(sure)]
    return pairs


def _best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of each query block's queries in the data block beside it."""
    for batch in batches:
        for ids, vectors, other_ids, others in zip(*(c.to_pylist() for c in batch.columns)):
            mine, theirs = np.frombuffer(ids, "<i8"), np.frombuffer(other_ids, "<i8")
            a, b = np.frombuffer(vectors, "<i8").reshape(len(mine), -1), np.frombuffer(others, "<i8").reshape(len(theirs), -1)
            small = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53  # then floating point is exact
            for start in range(0, len(mine), 512):
                part, own = a[start:start + 512], mine[start:start + 512]
                score = (part.astype(float) @ b.T.astype(float)).astype(np.int64) if small else part @ b.T
                allowed = own[:, None] != theirs
                score[~allowed] = np.iinfo(np.int64).min
                least = np.partition(score, max(0, len(theirs) - k), axis=1)[:, max(0, len(theirs) - k)]
                row, column = np.nonzero((score >= least[:, None]) & allowed)
                value = score[row, column]
                order = np.lexsort((theirs[column], -value, row))
                row, column, value = row[order], column[order], value[order]
                first = np.searchsorted(row, row)
                top = np.arange(len(row)) - first < k
                yield pa.RecordBatch.from_arrays([pa.array(own[row[top]]), pa.array(theirs[column[top]]), pa.array(value[top])],
                                                 ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, data: DataFrame, k: int = 5, pivots: int = 16) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for every row of ``queries``.

    Both have ``id`` and ``vector`` (whole numbers), as ``whole_vectors`` gives them.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.  Ties go to the
    smaller id; a query never finds its own id; fewer rows come back if there are
    fewer.  Rows that repeat an id each count.  Only vectors of the most common
    length in ``data`` take part.
    """
    spark = data.sparkSession
    lengths = data.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    queries, data = (x.where(F.size("vector") == lengths["n"]) for x in (queries, data))
    centres = choose_pivots(data, pivots)
    blocks = stored(_blocks(data, centres, k + 1), "vector-blocks")
    cells = queries.repartitionByRange("id")  # few queries are spread thinly over the partitions they were read from
    asking = stored(_blocks(cells, centres, 1), "query-blocks")
    pairs = spark.createDataFrame(_needed(asking, blocks, centres), "cell int, other int")  # pivots squared at most
    met = asking.select("cell", "ids", "vectors").join(F.broadcast(pairs), "cell").join(
        blocks.select(F.col("cell").alias("other"), F.col("ids").alias("other_ids"), F.col("vectors").alias("others")), "other")
    found = met.select("ids", "vectors", "other_ids", "others").mapInArrow(
        lambda batches: _best(batches, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
