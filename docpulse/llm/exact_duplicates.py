"""Groups of equal texts, found by giving blocks of text integer names.

A text is cut into blocks of a fixed number of bytes.  All different blocks are sorted,
and each gets an integer name, so equal blocks have equal names and different blocks
have different ones.  Then neighbours are paired: each different pair of names gets a name
in the same way, which stands for two blocks, then four, and so on, until one name is
left for each document.  Texts are equal exactly if they have the same number of blocks
and the same last name.

Names come from comparing the blocks themselves.  To spare a second move of all text,
documents look their blocks' names up by a 128-bit hash, after a check that no two different
blocks share one; if some do, all blocks are hashed anew with another seed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpulse.llm.common import ascii_lower, stored
from docpulse.operators.graph import join_spread


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(size: int):
    """The blocks of a binary value, in order; an empty value is one empty block."""
    def cut(data: Column) -> Column:
        last = F.greatest(F.length(data) - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last, F.lit(size)), lambda at: F.substring(data, at + 1, F.lit(size)))
    return cut


def block_hash(block: Column, seed: int) -> Column:
    """Two 64-bit hashes of a block, the second with the first as its seed."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(seed), block, F.lit(1)).alias("b"))


def _named(keys: DataFrame, *columns: str) -> DataFrame:
    """Each different row of ``keys`` with an integer ``name``; only ``columns`` are kept.

    Equal rows meet in one partition, where they are sorted: a name is made of the
    partition's number and the row's place, so a task that runs again gives the same names.
    """
    return stored(keys.distinct().sortWithinPartitions(*keys.columns).select(
        *columns, F.monotonically_increasing_id().alias("name")), "names")


def groups_of_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = 4096,
                          hashed: Callable[[Column, int], Column] = block_hash) -> DataFrame:
    """Every row's ``doc_id`` with the row of an equal text that stays.

    Texts are equal if they are identical once A-Z are lower-cased; a null text is empty.
    Of equal texts the row with the largest id stays; a row without an id stays only where
    none has one, and of rows that repeat the largest id one stays.  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text); an
    empty table gives no rows.  Other columns play no part.
    """
    data = ascii_lower(F.coalesce(F.col(text_column), F.lit(""))).cast("binary")
    texts = docs.select(F.col(id_column).alias("doc_id"), data.alias("text"))
    cut = _blocks(block_bytes)
    for seed in count():
        rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.inline(
            F.transform(F.array("text"), lambda x: F.struct(
                F.sha2(x, 256).alias("text_sha256"), F.transform(cut(x), lambda b: hashed(b, seed)).alias("hashes"))))),
            "hashed-texts")
        blocks = texts.select(F.explode(_once(F.col("text"), cut)).alias("block"))
        names = _named(blocks.select(hashed(F.col("block"), seed).alias("key"), "block"), "key")
        if names.count() == names.select("key").distinct().count():
            break
    keys = rows.select("row", F.posexplode("hashes").alias("at", "key"))
    last = []
    while True:
        named = stored(join_spread(keys, names, "key").select("row", "at", "name"), "named-parts")
        longer = named.where("at = 1").select("row")
        last.append(named.join(longer, "row", "left_anti").select("row", "name"))
        if longer.isEmpty():
            break
        half = [F.min(F.when(F.col("at") % 2 == i, F.col("name"))) for i in (0, 1)]
        pairs = named.join(longer, "row", "left_semi").groupBy("row", F.expr("at div 2").alias("at")).agg(
            F.struct(half[0].alias("left"), F.coalesce(half[1], F.lit(-1)).alias("right")).alias("key"))
        keys = stored(pairs, "pairs")
        names = _named(keys.select("key"), "key")
    sizes = rows.select("row", "doc_id", "text_sha256", F.size("hashes").alias("blocks"))
    whole = stored(sizes.join(reduce(DataFrame.unionByName, last), "row").select(
        "row", "doc_id", "text_sha256", F.struct("blocks", "name").alias("identity")), "identities")
    groups = whole.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size"))
    return join_spread(whole, groups, "identity").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256")
