"""Gap-free numbering and prefix sums in a global order without a single-task sort.

The rows are range-partitioned and sorted by the order (one distributed
sort), each row takes its place inside its partition, and the partition
totals -- one small row per partition -- become starting offsets.  The
offsets table is bounded by the partition count, so joining it back is a
broadcast of known size.  The sorted intermediate is checkpointed so that its
partitioning is fixed before the offsets are computed from it; callers apply
this to small tables (one row per file), not to event-sized ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def prefix_sums(df: DataFrame, order_cols: list, weight: str, name: str = "offset") -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in ``order_cols`` order.

    The order must be total (no ties) for the result to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_idx"),
    ).drop("_mid").checkpoint(eager=True)
    in_part = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_n"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    return local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_part", "_idx", "_off", "_local")


def number_rows(df: DataFrame, order_cols: list, start: int = 0, name: str = "row_number") -> DataFrame:
    """Add ``name`` = start + 1-based rank of the row in ``order_cols`` order (a total order)."""
    out = prefix_sums(df.withColumn("_one", F.lit(1)), order_cols, "_one", name)
    return out.withColumn(name, F.col(name) + F.lit(int(start) + 1)).drop("_one")
