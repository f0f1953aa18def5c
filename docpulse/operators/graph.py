"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the edges with the current per-node state followed by
an aggregation per node; the driver only sees one scalar per round to decide
when to stop.  The state is stored every round so plans stay short
and a lost executor recomputes at most one round.  Aggregations combine
map-side, so a node with a very large degree is reduced per partition before
the shuffle, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpulse.sources.store import materialized

#: Labels of at most this many nodes are sent whole to the executors.
FEW_NODES = 100_000


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table of its own and read back, so that the next round is planned by its real size.

    A checkpoint keeps the planner's estimate instead.  Joins multiply estimates, so the number of
    digits would grow exponentially with the rounds and fill the driver's memory.
    """
    return materialized(df.sparkSession, f"graph-{uuid.uuid4().hex}", lambda: df)


def join_spread(many: DataFrame, one: DataFrame, key: str, how: str = "inner", copies: int = 8) -> DataFrame:
    """Join on ``key``, which is unique in ``one`` but may be hot in ``many``.

    Rows of ``many`` with the same key are dealt over ``copies`` partitions, each
    with its own copy of the matching row, so one key never fills one task.
    """
    others = [c for c in many.columns if c != key]
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*others), F.lit(copies)))
    repeated = one.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def _with_labels(many: DataFrame, labels: DataFrame, key: str, few: bool, how: str = "inner") -> DataFrame:
    """``many`` joined with ``labels``, which has one row per ``key``.

    A ``few`` labels go to where the rows are, so that none of those moves.  More are met in a spread
    join: its copies are left out of the planner's estimate, which might broadcast too much.
    """
    if few:
        return many.join(F.broadcast(labels), key, how)
    return join_spread(many, labels.hint("merge"), key, how)


def connected_components(edges: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """(node, component): the smallest seed label reachable from each node, ignoring direction.

    ``edges`` has ``src`` and ``dst``.  ``seeds`` (node, label) gives labels to
    nodes; by default every node is labelled by itself, so a component is named
    by its smallest node.  A component without a seed gets null.

    Works by contraction: in each round every node finds the neighbour (or itself)
    that comes first in a pseudo-random order and merges into what that one found;
    edges between merged nodes go on to the next round.  The random order keeps the
    number of rounds logarithmic, also on long chains, and as all rounds share it, a
    hub with any number of neighbours takes two.  The loop ends only when no edge is left.
    """
    def rank(name: str) -> Column:
        return F.struct(F.xxhash64(name).alias("rank"), F.col(name).alias("node"))

    live = _stored(_undirected(edges))
    merged = []
    while left := live.count():
        few = left <= FEW_NODES  # every node has an edge of its own
        first = live.groupBy("src").agg(F.min(rank("dst")).alias("first"))
        step = _stored(first.select(F.col("src").alias("node"), F.least(F.col("first"), rank("src"))["node"].alias("into")))
        after = step.select(F.col("node").alias("into"), F.col("into").alias("last"))
        step = _stored(_with_labels(step, after, "into", few).select("node", F.col("last").alias("into")))
        merged.append((step, few))
        half = _with_labels(live, step.select(F.col("node").alias("src"), F.col("into").alias("a")), "src", few)
        both = _with_labels(half.select("a", "dst"), step.select(F.col("node").alias("dst"), F.col("into").alias("b")), "dst", few)
        live = _stored(both.where("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    if not merged:
        return edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)
    groups, few = merged.pop()
    while merged:  # a node's group is the group of the node it merged into
        step, more = merged.pop()
        later = groups.select(F.col("node").alias("into"), F.col("into").alias("last"))
        groups = _with_labels(step, later, "into", few, "left").select("node", F.coalesce("last", "into").alias("into"))
        if not (few and merged):
            groups = _stored(groups)
        few = more
    labelled = (groups.withColumn("label", F.col("node")) if seeds is None
                else groups.join(seeds.select("node", "label"), "node", "left"))
    names = labelled.groupBy("into").agg(F.min("label").alias("component"))
    return _with_labels(groups, names, "into", few).select("node", "component")


def reachable(edges: DataFrame, source: str, most_hops: int | None = None) -> DataFrame:
    """(node, hops): nodes reachable from ``source`` along directed edges, by breadth-first search.

    ``most_hops`` limits the search to that distance; by default it goes on until no node is new.
    """
    spark = edges.sparkSession
    e = _stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    frontier = spark.createDataFrame([(source, 0)], "node string, hops bigint")
    visited, hop = frontier, 0
    while most_hops is None or hop < most_hops:
        hop += 1
        step = frontier.join(e.withColumnRenamed("src", "node"), "node").select(F.col("dst").alias("node")).distinct()
        new = _stored(step.join(visited.select("node"), "node", "left_anti").withColumn("hops", F.lit(hop).cast("bigint")))
        if new.isEmpty():
            break
        visited = visited.unionByName(new)  # each hop is stored once, as its own part
        frontier = new
    return visited


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 500) -> DataFrame:
    """(node, rank): PageRank over directed edges, dangling nodes spreading their rank evenly.

    Power iteration until the L1 change is below ``tol``.  The dangling mass
    and the change are the only values collected per round.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out_deg = e.groupBy("src").agg(F.count("*").alias("deg"))
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = _stored(nodes.join(out_deg.withColumnRenamed("src", "node"), "node", "left"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    weighted = _stored(e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    rank = _stored(nodes.select("node", "deg", F.lit(1.0 / n).alias("rank")))
    dangling = rank.where(F.col("deg").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = weighted.join(rank.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _stored(rank.join(contrib.withColumnRenamed("dst", "node"), "node", "left").select(
            "node", "deg", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old")))
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                        F.sum(F.when(F.col("deg").isNull(), F.col("rank"))).alias("dangling")).first()
        rank = new.drop("_old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return rank.select("node", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']:g} after {max_rounds} rounds")
