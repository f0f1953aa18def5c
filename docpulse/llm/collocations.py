"""Phrases of two and three words that occur together more often than chance, per language.

A phrase can only be frequent if all its parts are.  So frequent words lead to candidates for
pairs, and these to candidates for triples.  Each step looks at all texts and adds up hashes
of the phrases; a phrase stays a candidate if its hash is seen often enough.  The sets of such
hashes are bit tables of a fixed size, which tell too much at times, but never too little.

The remaining candidates are counted exactly.  They form double-array tries of at most
``trie_size`` phrases each, which are sent to the tasks a few at a time.  Phrases with the same
first word share a trie, so each position of a text is followed through one trie only.  A task
follows all these positions at once, word by word, and counts the phrases that they end in; the
counts of all tasks are added up.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, stored

UNKNOWN = "und"
#: Marks the end of a piece; no word can be a line end.
BREAK = b"\n"
#: Makes A-Z lower case, tabs spaces, and what ends a piece a line end.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
MIX = np.uint64(0x9E3779B97F4A7C15)
LONGEST = 3
#: Bytes of text that are taken apart at a time.
STRETCH = 4 << 20


def _split(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different words of a text in the form of ``PLAIN``, and for each of its words the place among these."""
    letters = np.frombuffer(text, np.uint8)
    space, end = letters == ord(" "), letters == ord(BREAK)
    begins = end.copy()  # a line end is a word of its own
    begins[0] = True
    begins[1:] |= (space | end)[:-1]
    kept = letters[~space]
    starts = np.append(np.flatnonzero(begins[~space]), len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(kept)]).dictionary_encode()
    return words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Language, different words and their places for some MB of text at a time, with breaks between pieces."""
    for batch in in_pieces(batches, "text", STRETCH):
        groups: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            groups.setdefault(lang, []).append(text)
        for lang, texts in groups.items():
            data, start = b"\n".join([*texts, b""]).translate(PLAIN), 0
            while start < len(data):  # a long text is cut where a piece ends
                stop = data.find(BREAK, start + STRETCH) + 1 or len(data)
                yield lang, *_split(data[start:stop])
                start = stop


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * MIX + b
    return (x ^ (x >> np.uint64(32))) * MIX | np.uint64(1)


class BitTable:
    """A set of hashes in 2**bits bits; by chance, others may seem to be in it too."""

    def __init__(self, hashes: DataFrame, bits: int):
        """``hashes``: a DataFrame whose column ``hash`` holds them; the driver gets the bits alone."""
        place = F.shiftrightunsigned("hash", 64 - bits).alias("place")
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        rows = hashes.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.shift, self.values = np.uint64(64 - bits), np.zeros(1 << bits - 6, np.uint64)
        self.values[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.values[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(lang: str, words: list[bytes], places: np.ndarray, tables: list[BitTable]) -> list[np.ndarray]:
    """For every length from 1, the hashes of the phrases at all positions; 0 where a part is not in its table.

    Phrases one word longer than those of the last table are not looked up themselves.
    """
    from xxhash import xxh3_64_intdigest

    def looked_up(hashes: np.ndarray, length: int) -> np.ndarray:
        return np.where(tables[length - 1].has(hashes), hashes, np.uint64(0)) if length <= len(tables) else hashes

    single = np.fromiter((0 if w == BREAK else xxh3_64_intdigest(w) | 1 for w in words), np.uint64, len(words))
    first = looked_up(_mixed(single, np.uint64(xxh3_64_intdigest(lang.encode()))), 1)
    found, single = [np.where(single > 0, first, np.uint64(0))[places]], single[places]
    for length in range(2, min(len(tables) + 1, LONGEST) + 1):
        good = found[-1] > 0
        at = np.flatnonzero(good[:-1] & good[1:])  # all but the last word, and all but the first
        found.append(np.zeros(max(len(good) - 1, 0), np.uint64))
        found[-1][at] = looked_up(_mixed(found[-2][at], single[at + length - 1]), length)
    return found


def _frequent(texts: DataFrame, tables: list, least: int) -> DataFrame:
    """``hash`` and ``count`` of the phrases one word longer than those of the last table, added up over all texts.

    Single words also have their ``lang``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        sizes = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                found, times = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([None if tables else lang] * len(found), pa.string()),
                                                  pa.array(found.view(np.int64)), pa.array(times)], ["lang", "hash", "count"])
            held.clear()

        for lang, words, places in _words(batches):
            last = _phrases(lang, words, places, [t.value for t in tables])[-1]
            held.setdefault(lang, []).append(last[last > 0])
            sizes += len(places)
            if sizes > 4_000_000:
                yield from summed()
                sizes = 0
        yield from summed()

    return texts.mapInArrow(run, "lang string, hash long, count long").groupBy(*([] if tables else ["lang"]), "hash").agg(
        F.sum("count").alias("count"))


def _candidates(texts: DataFrame, tables: list) -> DataFrame:
    """Every different phrase (``lang``, ``phrase``) whose hash and whose parts' hashes are in the tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told, shift = np.zeros(1 << 22, np.uint64), np.uint64(42)  # the last phrase told of those that share a slot
        for lang, words, places in _words(batches):
            rows = []
            for n, hashes in enumerate(_phrases(lang, words, places, [t.value for t in tables]), 1):
                at = np.flatnonzero((hashes > 0) & (told[hashes >> shift] != hashes))
                new, first = np.unique(hashes[at], return_index=True)
                told[new >> shift] = new
                parts = [[words[i] for i in places[at[first] + k].tolist()] for k in range(n)]
                rows += map(b" ".join, zip(*parts))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows), pa.string()), pa.array(rows, pa.binary()).cast(pa.string())],
                                             ["lang", "phrase"])

    return texts.mapInArrow(run, "lang string, phrase string").distinct()


class Trie:
    """A double-array trie: from state s, symbol c leads to t = base[s] + c if check[t] is s.

    A word is two symbols, the digits of its number, which keeps the arrays dense.
    """

    def __init__(self, langs: list[str], phrases: list[str]):
        split = [p.encode().split(b" ") for p in phrases]
        self.words = {w: i for i, w in enumerate(dict.fromkeys(w for p in split for w in p), 1)}
        self.langs = {x: i for i, x in enumerate(dict.fromkeys(langs))}
        self.width = max(int(np.sqrt(len(self.words))) + 1, len(self.langs))
        numbers = np.full((len(phrases), LONGEST), -1)
        for i, p in enumerate(split):
            numbers[i, :len(p)] = [self.words[w] for w in p]
        digits = np.stack([numbers // self.width, numbers % self.width], 2).reshape(-1, 2 * LONGEST)
        digits[np.repeat(numbers < 0, 2, 1)] = -1
        digits = np.column_stack([[self.langs[x] for x in langs], digits]).astype(np.int64)
        # nodes, level by level: each is its parent's number and a symbol
        node, parents, symbols, nodes = np.zeros(len(phrases), np.int64), [[-1]], [[0]], 1
        for column in digits.T:
            on = column >= 0
            keys, place = np.unique(node[on] * self.width + column[on], return_inverse=True)
            parents.append(keys // self.width)
            symbols.append(keys % self.width)
            node[on] = nodes + place
            nodes += len(keys)
        levels = np.cumsum([0, *map(len, parents)])
        parent, symbol = np.concatenate(parents), np.concatenate(symbols)
        own = self._places(parent, symbol, nodes)
        state = np.zeros(nodes, np.int64)
        for a, b in zip(levels[1:], levels[2:]):
            state[a:b] = own[parent[a:b]] + symbol[a:b]
        size = int(max(own.max(), state.max())) + self.width + 1
        self.base, self.check, self.ends = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[state] = own
        self.check[state[1:]] = state[parent[1:]]
        self.ends[state[node]] = np.arange(len(phrases))
        self.begins = np.zeros(len(self.words) + 1, bool)  # by a word's number, whether phrases begin with it
        self.begins[numbers[:, 0]] = True

    def _places(self, parent: np.ndarray, symbol: np.ndarray, nodes: int) -> np.ndarray:
        """For each node the base that leads its children to states of their own."""
        base, children = np.zeros(nodes, np.int64), np.bincount(parent[1:], minlength=nodes)
        first = 1 + np.cumsum(children) - children  # the children of a node lie together, as nodes are sorted by parent
        taken = bytearray(b"\1") + bytearray(2 * nodes + 2 * self.width)
        low, tries = self.width, 0
        for n in np.argsort(-children, kind="stable")[:int((children > 1).sum())].tolist():
            own = symbol[first[n]:first[n] + children[n]].tolist()
            at = taken.find(0, low)
            while at < 0 or at + own[-1] - own[0] >= len(taken) or any(taken[at - own[0] + c] for c in own):
                if at < 0 or at + self.width >= len(taken):
                    taken += bytes(len(taken))
                tries += 1
                if tries > 64:  # the beginning is too full for nodes with several children
                    low, tries = at + 1, 0
                at = taken.find(0, at + 1)
            base[n] = at - own[0]
            for c in own:
                taken[at - own[0] + c] = 1
        lone = np.flatnonzero(children == 1)  # these fill what is left
        free = np.flatnonzero(np.frombuffer(taken + bytes(len(lone)), np.uint8)[self.width:] == 0)[:len(lone)] + self.width
        base[lone] = free - symbol[first[lone]]
        return base

    def count(self, lang: str, words: list[bytes], places: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in the text ``words[places]``; all positions advance together."""
        numbers = np.fromiter(chain(map(self.words.get, words, repeat(0)), [0]), np.int32, len(words) + 1)
        digits = np.divmod(numbers, np.int32(self.width))
        at = np.flatnonzero(self.begins[numbers][places]) if lang in self.langs else np.empty(0, np.int64)
        places = np.append(places, np.full(LONGEST, len(words), places.dtype))  # no word of the trie follows the last one
        state = np.full(len(at), self.base[0] + self.langs.get(lang, 0), np.int32)
        counts = np.zeros(self.ends.max() + 1, np.int64)
        for n in range(LONGEST):
            for digit in digits:
                to = self.base[state] + digit[places[at + n]]
                on = self.check[to] == state
                at, state = at[on], to[on]
            ends = self.ends[state]
            counts += np.bincount(ends[ends >= 0], minlength=len(counts))
        return counts


def _counted(texts: DataFrame, candidates: DataFrame, trie_size: int, at_once: int = 4) -> DataFrame:
    """``candidates`` (id, lang, phrase) with ``count``, their exact number of occurrences."""
    context = texts.sparkSession.sparkContext

    def build(shard: pa.Table) -> pa.Table:
        trie = Trie(shard["lang"].to_pylist(), shard["phrase"].to_pylist())
        return pa.table({"shard": shard["shard"][:1], "trie": [pickle.dumps((trie, shard["id"].to_numpy()), 5)]})

    shards = -(-candidates.count() // trie_size)
    start = F.xxhash64("lang", F.substring_index("phrase", " ", 1))
    numbered = candidates.withColumn("shard", F.pmod(start, F.lit(shards)))  # about trie_size phrases each
    tries = stored(numbered.groupBy("shard").applyInArrow(build, "shard long, trie binary"), "tries") if shards else None
    found = [candidates.select("id", F.lit(0).cast("long").alias("count")).limit(0)]
    for first in range(0, shards, at_once):
        sent = [context.broadcast(pickle.loads(row.trie)) for i in range(first, min(shards, first + at_once))
                for row in tries.where(F.col("shard") == i).toLocalIterator()]

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own = [x.value for x in sent]
            counts = [np.zeros(len(ids), np.int64) for _, ids in own]
            for lang, words, places in _words(batches):
                for (trie, _), sums in zip(own, counts):
                    sums += trie.count(lang, words, places)
            for (_, ids), sums in zip(own, counts):
                some = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(sums[some])], ["id", "count"])

        found.append(stored(texts.mapInArrow(run, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")),
                            "phrase-counts"))
        for x in sent:
            x.unpersist()
    return candidates.join(reduce(DataFrame.unionByName, found), "id")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, most_within: int = 50, text_column: str = "text",
                 language_column: str = "lang", trie_size: int = 500_000, bits: int = 27) -> DataFrame:
    """Each language's ``most`` phrases whose parts keep the closest company.

    Words are what spaces and tabs separate, with A-Z in lower case; a phrase has two or
    three, with none of ``. , ; : ! ?`` or a line end between them, and occurs ``least`` times or
    more.  If its count is a, and those of the two parts that a cut leaves are l and r, its
    score is a million times a*a / (l*r), rounded down, at the cut where this is lowest.  A pair
    is left out if ``most_within`` percent of its occurrences or more are in one frequent triple.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``.  A null language is ``und``; null texts have no words; rows that repeat count as
    often as they are there; an empty table gives no rows.  Counts up to 10**16 are exact.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    context, tables = docs.sparkSession.sparkContext, []
    for length in range(1, LONGEST + 1):
        sums = stored(_frequent(texts, tables, least).where((F.col("count") >= least) | F.lit(length == 1)), "phrase-hashes")
        if length == 1:
            sizes = sums.groupBy("lang").agg(F.sum("count").alias("n"))
        tables.append(context.broadcast(BitTable(sums.where(F.col("count") >= least), bits)))
    candidates = stored(_candidates(texts, tables).withColumn("id", F.monotonically_increasing_id()), "phrases")
    counts = stored(_counted(texts, candidates, trie_size).where(F.col("count") >= least).select(
        "lang", F.split("phrase", " ").alias("words"), "count"), "counted-phrases")

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("words").alias(name), F.col("count").alias(count))

    phrases = counts.where(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    exact = F.expr("cast(1000000 * cast(a as decimal(16, 0)) * a div (cast(l as decimal(19, 0)) * r) as long)")
    scored = parts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).groupBy("lang", "words", "a").agg(
        F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where(F.size("words") == LONGEST).select(
        "lang", "count", F.explode(F.array(*(F.slice("words", i, LONGEST - 1) for i in (1, 2)))).alias("words")).groupBy(
        "lang", "words").agg(F.max("count").alias("within"))
    kept = scored.join(longer, ["lang", "words"], "left").where(F.expr(f"within is null or 100 * within < {most_within} * a"))
    rows = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return rows.withColumn("rank", place).where(F.col("rank") <= most).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
