"""Toxicity scores by the labelled examples nearest to a text.

Texts are compared by the cosine of their TF-IDF vectors.  Terms are all words of
the examples, and those word beginnings (so that inflected forms meet) whose share
among toxic examples clearly differs from that among the others.

The examples form an inverted index: per term, the examples that hold it, in
blocks with the largest weight each.  Frequent terms, which most blocks hold, are
kept as whole rows and scored at once.  A block's bound for a query is its best
score so far plus its other terms' largest weights.  The blocks with the highest
bounds are read first, and then only those that can still beat the neighbours
found: the result is exact.  The neighbours then vote, near ones more, and the
votes are drawn towards the share of toxic examples, which keeps scores near true
frequencies.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, release_memory, stored, texts_of

_WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
BLOCK = 256
FIRST_BLOCKS = 2  # read at once before the bounds of the others are compared
FREQUENT = 16  # a term held by more than one in so many examples is kept as a whole row
SLICE = 1 << 14  # term counts are added up in arrays of this length
TOGETHER = 64  # texts whose frequent terms are scored in one step
MOST_KEPT = 5000  # results a task keeps for copies still to come


def terms_of(text: str) -> Counter:
    """How often each term occurs: words, and the beginnings of longer words followed by '-'."""
    found: Counter = Counter()
    for word, times in Counter(_WORD.findall(text.lower())).items():
        found[word] += times
        for n in BEGINNINGS:
            if len(word) > n:
                found[word[:n] + "-"] += times
    return found


class Vocabulary(dict):
    """Numbers of the known terms; as a dictionary, the numbers that each word met so far stands for."""

    def __init__(self, terms: list[str], most_words: int = 300_000) -> None:
        super().__init__()
        self.number = {t: i for i, t in enumerate(terms)}
        self.beginnings = {t[:-1]: i for i, t in enumerate(terms) if t.endswith("-")}
        self.most_words = most_words

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.most_words:
            self.clear()
        found = (self.number[word],) if word in self.number else ()
        for n in BEGINNINGS:
            if len(word) > n and word[:n] in self.beginnings:
                found += (self.beginnings[word[:n]],)
        self[word] = found
        return found

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The known terms of a text, ascending, and how often each occurs."""
        own = list(chain.from_iterable(map(self.__getitem__, _WORD.findall(text.lower()))))
        return np.unique(np.array(own, np.int64), return_counts=True)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places in the given stretches, one stretch after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass(frozen=True)
class ExampleIndex:
    """Unit vectors of examples as postings by term, in blocks of ``BLOCK`` examples.

    Examples with equal vectors are one entry, which counts its copies and the toxic ones among them.
    """

    ids: np.ndarray  # the smallest id of each entry
    copies: np.ndarray
    toxic: np.ndarray
    row: np.ndarray  # [term]: its place in ``rows``, or -1
    rows: np.ndarray  # [frequent term, entry]: weights
    cells: np.ndarray  # where each other term's cells begin; a cell is a term's postings in one block
    block: np.ndarray  # [cell]
    largest: np.ndarray  # [cell]
    pointers: np.ndarray  # [cell]: where its postings begin; the next entry is where they end
    members: np.ndarray
    weights: np.ndarray
    rate: float  # share of toxic examples
    bare_rate: float  # the same among examples without any term

    @classmethod
    def of(cls, ids: list[int], toxic: list[int], vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> ExampleIndex:
        bare = [y for y, (t, _) in zip(toxic, vectors) if not len(t)]
        rate = (sum(toxic) + 0.5) / (len(toxic) + 1)
        entries: dict[tuple[bytes, bytes], list[int]] = {}
        for i in sorted(range(len(ids)), key=ids.__getitem__):
            if len(vectors[i][0]):
                entries.setdefault((vectors[i][0].tobytes(), vectors[i][1].tobytes()), []).append(i)
        # entries with the same leading term lie together, so that few blocks have a high bound for a query
        groups = sorted(entries.values(), key=lambda g: (int(vectors[g[0]][0][vectors[g[0]][1].argmax()]), ids[g[0]]))
        sizes = np.array([len(vectors[g[0]][0]) for g in groups], np.int64)
        member = np.repeat(np.arange(len(groups), dtype=np.int32), sizes)
        term = np.concatenate([np.empty(0, np.int64), *(vectors[g[0]][0] for g in groups)])
        weight = np.concatenate([np.empty(0), *(vectors[g[0]][1] for g in groups)])
        blocks = len(groups) // BLOCK + 1
        frequent = np.flatnonzero(np.bincount(term, minlength=n_terms) * FREQUENT > len(groups))
        row = np.full(n_terms, -1)
        row[frequent] = np.arange(len(frequent))
        rows = np.zeros((len(frequent), blocks * BLOCK))
        whole = row[term] >= 0
        rows[row[term[whole]], member[whole]] = weight[whole]
        term, member, weight = term[~whole], member[~whole], weight[~whole]
        by = np.argsort(term, kind="stable")  # members stay ascending within a term
        term, member, weight = term[by], member[by], weight[by]
        begins = np.flatnonzero(np.diff(term * blocks + member // BLOCK, prepend=-1))
        return cls(np.array([ids[g[0]] for g in groups], np.int64), np.array([len(g) for g in groups], np.int64),
                   np.array([sum(toxic[i] for i in g) for g in groups], np.int64), row, rows,
                   np.searchsorted(term[begins], np.arange(n_terms + 1)), member[begins] // BLOCK,
                   np.maximum.reduceat(weight, begins) if len(begins) else weight, np.append(begins, len(term)),
                   member, weight, rate, (sum(bare) + 2 * rate) / (len(bare) + 2))

    def frequent_scores(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent terms add to the cosine of each vector with each entry."""
        queries = np.zeros((len(vectors), len(self.rows) + 1))  # the last column takes all other terms
        for query, (terms, weights) in zip(queries, vectors):
            query[self.row[terms]] = weights
        return queries[:, :-1] @ self.rows

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int,
                scores: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` entries nearest to a unit vector, ties to smaller ids; those
        that share no term are not listed.  ``scores``, the vector's frequent scores, is changed."""
        if scores is None:
            scores = self.frequent_scores([(terms, weights)])[0]
        row = self.row[terms]
        terms, weights = terms[row < 0], weights[row < 0]
        lengths = self.cells[terms + 1] - self.cells[terms]
        cells, factors = _ranges(self.cells[terms], lengths), np.repeat(weights, lengths)
        blocks = self.block[cells]
        by_block = scores.reshape(-1, BLOCK)
        bounds = by_block.max(axis=1) + np.bincount(blocks, factors * self.largest[cells], len(by_block))
        order = np.argsort(-bounds, kind="stable")
        places, cosines, least = np.empty(0, np.int64), np.empty(0), 0.0
        for chosen in order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]:
            chosen = chosen[(bounds[chosen] > 0) & (bounds[chosen] >= least - 1e-9)]
            wanted = np.zeros(len(bounds), bool)
            wanted[chosen] = True
            own = np.flatnonzero(wanted[blocks])
            starts = self.pointers[cells[own]]
            sizes = self.pointers[cells[own] + 1] - starts
            at = _ranges(starts, sizes)
            scores += np.bincount(self.members[at], np.repeat(factors[own], sizes) * self.weights[at], len(scores))
            near = by_block[chosen].ravel()
            lowest = np.partition(near, -k)[-k] - 1e-9 if len(near) > k else 0.0  # ties stay until the ids decide
            hit = np.flatnonzero((near > 0) & (near >= lowest))
            places = np.append(places, chosen[hit // BLOCK] * BLOCK + hit % BLOCK)
            cosines = np.append(cosines, near[hit])
            best = np.lexsort((self.ids[places], -np.round(cosines, 9)))[:k]
            places, cosines = places[best], cosines[best]
            least = cosines[-1] if len(places) == k else 0.0
        return places, cosines

    def vote(self, places: np.ndarray, cosines: np.ndarray, prior: float = 0.5) -> float:
        """Share of toxic neighbours, each weighing the more the nearer it is; ``prior`` is the weight of the overall share."""
        if not len(places):
            return self.bare_rate
        weight = 1 / (0.1 + 1 - np.minimum(cosines, 1.0))
        return float((weight @ (self.toxic[places] / self.copies[places]) + prior * self.rate) / (weight.sum() + prior))


@dataclass
class Examples:
    """What the workers get: the examples' term counts, compressed, from which each process builds the index once."""

    ids: list[int]
    toxic: list[int]
    vectors: bytes
    lengths: list[int]  # of each vector, in bytes
    importance: np.ndarray  # of each term

    @classmethod
    def of(cls, ids: list[int], toxic: list[int], vectors: list[bytes], importance: np.ndarray) -> Examples:
        return cls(ids, toxic, zlib.compress(b"".join(vectors)), [len(v) for v in vectors], importance)

    @cached_property
    def index(self) -> ExampleIndex:
        joined, ends = memoryview(zlib.decompress(self.vectors)), np.cumsum(self.lengths)
        return ExampleIndex.of(self.ids, self.toxic, [self.unit(joined[end - n:end]) for n, end in zip(self.lengths, ends)],
                               len(self.importance))

    def unit(self, vector: bytes | memoryview) -> tuple[np.ndarray, np.ndarray]:
        """The TF-IDF vector of a text, of length one, from its terms and how often each occurs."""
        terms, times = np.frombuffer(vector, "<i4").astype(np.int64).reshape(2, -1)
        weights = (1 + np.log(times)) * self.importance[terms]
        return terms, weights / max(np.sqrt(weights @ weights), 1e-12)


def learn_terms(examples: DataFrame, least_chi2: float = 20.0) -> list[str]:
    """The terms of ``examples`` (``text``, ``toxic``), sorted: all words, and the beginnings that tell toxic
    texts from others, with a chi-squared from ``least_chi2`` on and at least twice the share on one side."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sides = Counter(), Counter()
            for text, toxic in zip(texts_of(batch), batch.column("toxic").to_pylist()):
                sides[toxic].update(terms_of(text).keys())
            found = list(sides[0].keys() | sides[1].keys())
            yield pa.RecordBatch.from_pydict({"term": found, "clean": [sides[0][t] for t in found],
                                              "toxic": [sides[1][t] for t in found]})

    sizes = {r[0]: r[1] for r in examples.groupBy("toxic").count().collect()}
    n, y = (max(sizes.get(k, 0), 0.5) for k in (0, 1))
    a, b = F.col("toxic"), F.col("clean")
    chi2 = (n + y) * (a * n - b * y) ** 2 / (F.lit(float(n)) * y * (a + b) * (n + y - a - b + 1))
    high, low = (a + 0.5) / y, (b + 0.5) / n
    telling = (chi2 >= least_chi2) & ((high >= 2 * low) | (low >= 2 * high))
    terms = examples.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").cast("double").alias("clean"), F.sum("toxic").cast("double").alias("toxic"))
    return sorted(terms.where(~F.col("term").endswith("-") | telling).select("term").toArrow().column(0).to_pylist())


def _count_terms(rows: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``id`` and ``vector`` (known terms, then how often each occurs, as 32-bit integers) of every text.

    Each task adds rows with the number of its texts that hold each term: ``part``
    is the place of a stretch of ``SLICE`` terms, and ``holding`` has their counts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(vocabulary.value)
        holding = np.zeros(-(-len(known.number) // SLICE) * SLICE)
        for batch in in_pieces(batches, "text"):
            vectors = []
            for text in texts_of(batch):
                terms, times = known.counts(text)
                holding[terms] += 1
                vectors.append(np.concatenate([terms, times]).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(vectors, pa.binary()), pa.nulls(len(vectors), pa.int32()),
                                              pa.nulls(len(vectors), pa.list_(pa.float64()))], names)
        for part, counts in enumerate(holding.reshape(-1, SLICE)):
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([part], pa.int32()),
                                                  pa.array([counts], pa.list_(pa.float64()))], names)

    names = ["id", "vector", "part", "holding"]
    return rows.mapInArrow(count, "id long, vector binary, part int, holding array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, neighbours: int = 15, most_examples: int = 10_000,
                   id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` of every document.

    ``labels`` has ids of ``docs`` and 0 or 1.  Of those, ``most_examples`` serve
    as examples, chosen by a hash of their ids; terms are weighed by their
    frequency in all documents.  ``evidence`` lists the nearest examples: the
    smallest ``doc_id`` with that text's terms, how many ``copies`` there are, how
    many of them are ``toxic``, and the ``cosine``.

    A score depends on the text alone, so equal texts get equal scores.  Null and
    empty texts, and texts without any known term, get the share of toxic ones
    among such examples.  Rows that repeat an id are scored one by one; null
    labels teach nothing, and without labels every score is 0.5.
    """
    context = docs.sparkSession.sparkContext
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(
        F.col(id_column).cast("long").alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("toxic"))
    chosen = stored(known.orderBy(F.xxhash64("id"), "id").limit(most_examples), "toxicity-labels")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    terms = learn_terms(stored(rows.join(F.broadcast(chosen), "id"), "toxicity-examples"))  # most_examples rows at most
    counted = stored(_count_terms(rows, context.broadcast(terms)), "toxicity-terms")
    vectors = counted.where("part is null").select("id", "vector")
    holding = np.zeros(-(-len(terms) // SLICE) * SLICE)
    sums = counted.where("part is not null").groupBy("part").agg(Summarizer.sum(array_to_vector("holding")).alias("sum"))
    for part, counts in sums.select("part", vector_to_array("sum")).collect():
        holding[part * SLICE:(part + 1) * SLICE] = counts
    idf = np.log((vectors.count() + 1) / (holding[:len(terms)] + 1)) + 1

    sample = vectors.join(F.broadcast(chosen), "id").toArrow().sort_by([("id", "ascending"), ("vector", "ascending")])
    ids = sample.column("id").to_numpy()
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1)) if len(ids) else ids  # one text for each id
    sample = sample.take(pa.array(first, pa.int64()))
    taught = context.broadcast(Examples.of(*(sample.column(c).to_pylist() for c in ("id", "toxic", "vector")), idf))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = taught.value
        kept: dict[bytes, tuple[float, list[dict]]] = {}  # copies of a text are searched for once

        def search(vectors: list[bytes]) -> None:
            if not examples.ids:
                kept.update((v, (0.5, [])) for v in vectors)
                return
            index, units = examples.index, [examples.unit(v) for v in vectors]
            for vector, unit, scores in zip(vectors, units, index.frequent_scores(units)):
                places, cosines = index.nearest(*unit, neighbours, scores)
                columns = (x[places].tolist() for x in (index.ids, index.copies, index.toxic))
                kept[vector] = index.vote(places, cosines), [dict(zip(fields, x)) for x in zip(*columns, cosines.tolist())]

        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                rows = batch.slice(start, TOGETHER)
                vectors = rows.column("vector").to_pylist()
                if len(kept) >= MOST_KEPT:
                    kept.clear()
                search(list(dict.fromkeys(v for v in vectors if v not in kept)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array([kept[v][0] for v in vectors], pa.float64()),
                                                  pa.array([kept[v][1] for v in vectors], kind)], ["doc_id", "score", "evidence"])
        release_memory()

    fields = ["doc_id", "copies", "toxic", "cosine"]
    kind = pa.list_(pa.struct(dict(zip(fields, [pa.int64()] * 3 + [pa.float64()]))))
    return vectors.mapInArrow(
        score, "doc_id long, score double, evidence array<struct<doc_id:long,copies:long,toxic:long,cosine:double>>")
