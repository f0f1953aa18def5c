"""The language of texts, word by word, so that mixed texts get labelled spans.

Every word has a script; only languages that use the script are candidates.  For
these, a word's score is the log-probability of its letters, taken three at a
time, and of the word as a whole, as learned from labelled texts.  The Viterbi
algorithm then finds the labelling of all words with the best total score, where
each change of language between neighbouring words costs a penalty: single
foreign-looking words keep their surroundings' language, foreign passages do not.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces

UNKNOWN = "und"
#: Characters that are labelled at a time; what is derived from them takes about 60 times as much memory.
STRETCH = 512 << 10
#: Hash buckets for three-letter sequences, and as many again for whole words.
BUCKETS = 1 << 15
#: First and last code points of the scripts told apart; other letters count as one more script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "telugu": [(0xC00, 0xC7F)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "ethiopic": [(0x1200, 0x139F)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: the script's number (0: no letter), and the lower-case letter."""
    kind = [unicodedata.category(chr(c))[0] for c in range(0x32400)]
    script = np.zeros(0x110000, np.int8)
    script[:len(kind)] = np.where(np.isin(kind, ["L"]), len(SCRIPTS) + 1, 0)
    marks = np.isin(kind, ["M"])  # vowel signs and accents belong to the word around them
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for a, b in ranges:
            part = slice(a, b + 1)
            script[part] = np.where((script[part] > 0) | marks[part], number, 0)
    lower = np.arange(0x110000, dtype=np.int64)
    for c in np.flatnonzero(script):
        if len(x := chr(c).lower()) == 1:
            lower[c] = ord(x)
    return script, lower


class Words:
    """The words (runs of letters) of some texts, their scripts and the buckets of their parts."""

    def __init__(self, texts: list[str]):
        script, lower = _characters()
        points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        letter = script[points] > 0
        edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
        self.begins, self.lengths = edges[::2], edges[1::2] - edges[::2]
        self.text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        #: The number of the first word of each text, and of all words.
        self.bounds = np.searchsorted(self.begins, self.text_starts)
        chars = np.zeros(len(points) + 2, np.uint64)
        chars[1:-1][letter] = lower[points[letter]]
        one, two, three = (chars[i:len(points) + i][letter] for i in range(3))
        mix = np.uint64(0x9E3779B97F4A7C15)
        near = ((one * mix + two) * mix + three) * mix
        self.triples = (near >> np.uint64(64 - 15)).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        if len(self.starts):
            whole = np.add.reduceat(near ^ (near >> np.uint64(29)), self.starts) * mix
            self.wholes = (whole >> np.uint64(64 - 15)).astype(np.int64) + BUCKETS
            self.scripts = np.maximum.reduceat(script[points[letter]], self.starts).astype(np.int64)
        else:
            self.wholes = self.scripts = np.empty(0, np.int64)


@dataclass(frozen=True)
class Found:
    """Where the words of some texts begin and how long they are; ``bounds`` has the number of each text's first word."""

    begins: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """What is learned: ``scores`` (log-probability per bucket and language) and
    ``uses`` (per script, whether a language writes in it)."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    def _scores(self, words: Words) -> np.ndarray:
        score = np.add.reduceat(self.scores[words.triples], words.starts) + self.scores[words.wholes]
        return np.where(self.uses[words.scripts], score, -1e4)

    def label(self, texts: list[str], penalty: float) -> tuple[Found, np.ndarray]:
        """The words of ``texts`` and the number of each word's language."""
        if len(texts) == 1 and len(texts[0]) > STRETCH:
            return self._label_long(texts[0], penalty)
        words = Words(texts)
        found = Found(words.begins, words.lengths, words.bounds, words.text_starts)
        n, width = len(words.begins), len(self.languages)
        if not n:
            return found, np.empty(0, np.int64)
        score = self._scores(words)
        counts = np.diff(words.bounds)
        order = np.argsort(-counts, kind="stable")
        first, lengths = words.bounds[:-1][order], counts[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), side="left")  # texts with more than t words
        stay, best = np.ones((n, width), bool), np.zeros(n, np.int64)
        total = score[first[:active[0]]].astype(np.float64)
        ending = np.zeros(len(texts), np.int64)
        for t in range(1, lengths[0]):  # all texts advance by one word at a time
            m = active[t]
            if m < len(total):
                ending[m:len(total)] = total[m:].argmax(1)
                total = total[:m]
            at = first[:m] + t
            top = total.argmax(1)
            change = total[np.arange(m), top][:, None] - penalty
            stay[at], best[at] = total >= change, top
            total = np.maximum(total, change) + score[at]
        ending[:len(total)] = total.argmax(1)
        labels = np.zeros(n, np.int64)
        now = ending[:active[0]]
        for t in range(lengths[0] - 1, -1, -1):  # and goes back the same way
            m = active[t]
            at = first[:m] + t
            labels[at] = now[:m]
            now[:m] = np.where(stay[at, now[:m]], now[:m], best[at])
        return found, labels

    def _label_long(self, text: str, penalty: float) -> tuple[Found, np.ndarray]:
        """The same for one long text, in stretches that end between words: each starts from the last one's totals."""
        letter, start = _characters()[0] > 0, 0
        parts, total = [], np.zeros(len(self.languages))
        while start < len(text):
            stop = min(start + STRETCH, len(text))
            while stop < len(text) and letter[ord(text[stop])]:
                stop += 1
            words = Words([text[start:stop]])
            if n := len(words.begins):
                stay, best = np.ones((n, len(total)), bool), np.zeros(n, np.int16)
                for t, score in enumerate(self._scores(words)):
                    top = total.argmax()
                    change = total[top] - penalty
                    stay[t], best[t] = total >= change, top
                    total = np.maximum(total, change) + score
                parts.append((words.begins + start, words.lengths, stay, best))
            start = stop
        if not parts:
            return Found(*(np.zeros(0, np.int64),) * 2, np.array([0, 0]), np.array([0, len(text) + 1])), np.empty(0, np.int64)
        begins, lengths, stay, best = (np.concatenate(x) for x in zip(*parts))
        labels, now = np.zeros(len(begins), np.int64), int(total.argmax())
        for t in range(len(begins) - 1, -1, -1):
            labels[t] = now
            now = now if stay[t, now] else int(best[t])
        return Found(begins, lengths, np.array([0, len(begins)]), np.array([0, len(text) + 1])), labels


def learn(docs: DataFrame, per_language: int = 400, id_column: str = "doc_id", text_column: str = "text",
          language_column: str = "lang") -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language of ``docs``.

    The texts are chosen by a hash of their ids, so the choice does not depend on how
    the rows lie.  Rows without an id, text or language teach nothing.
    """
    usable = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(language_column).alias("lang")).where("lang is not null")
    for group in ([F.pmod("id", F.lit(64)), "lang"], ["lang"]):  # the first step spreads a frequent language
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id"))
        usable = usable.withColumn("place", place).where(F.col("place") <= per_language).select("id", "lang")
    chosen = usable.distinct()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id")  # at most per_language rows a language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text", 4 * STRETCH):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words = Words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text").to_pylist())
                scripts = 2 * BUCKETS + np.repeat(words.scripts, words.lengths)
                found, times = np.unique(np.concatenate([words.triples, words.wholes, scripts]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(found), "bucket": found, "times": times})

    table = texts.mapInArrow(count, "lang string, bucket long, times long").groupBy("lang", "bucket").agg(
        F.sum("times").alias("times")).toArrow()  # buckets x languages at most
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    times = np.zeros((2 * BUCKETS + len(SCRIPTS) + 2, max(1, len(languages))))
    column = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    times[table["bucket"].to_numpy(), column] = table["times"].to_numpy()
    parts, wholes, scripts = np.split(times, [BUCKETS, 2 * BUCKETS])
    scores = np.concatenate([np.log((x + 0.5) / (x.sum(0) + 0.5 * BUCKETS)) for x in (parts, wholes)])
    uses = scripts >= 0.01 * scripts.sum(0)
    uses[~uses.any(1)] = True  # a script that no language uses says nothing
    return LanguageModel(languages, scores.astype(np.float32), uses)


def language_of(model: LanguageModel, text: Column, penalty: float = 25.0, spans: bool = True) -> Column:
    """A struct for each text: ``lang`` (one of the model's languages), ``score`` and ``spans``.

    ``lang`` labels most letters, ``score`` is its share of them.  ``spans`` lists
    the labelled stretches in order (``begin`` and ``end`` in characters, ``lang``)
    unless switched off.  A text that is null, has no letter, or meets a model
    that learned nothing is ``und`` with score 0 and no spans.
    """
    from pyspark.sql.functions import arrow_udf

    kind = "lang string, score double, spans array<struct<begin:int,end:int,lang:string>>"
    names = np.array([*model.languages, UNKNOWN], object)

    @arrow_udf(kind)
    def label(texts: pa.Array) -> pa.Array:
        out = []
        order = np.argsort(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), kind="stable")
        texts = texts.take(pa.array(order))  # texts of like length advance together
        for batch in in_pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", STRETCH):
            rows = [t or "" for t in batch.column("text").to_pylist()]
            if not model.languages:
                out += [{"lang": UNKNOWN, "score": 0.0, "spans": []} for _ in rows]
                continue
            words, labels = model.label(rows, penalty)
            width = len(model.languages)
            text_of = np.repeat(np.arange(len(rows)), np.diff(words.bounds))
            letters = np.bincount(text_of * width + labels, words.lengths, len(rows) * width).reshape(-1, width)
            all_letters = letters.sum(1)
            top = np.where(all_letters > 0, letters.argmax(1), width)
            share = letters.max(1) / np.maximum(all_letters, 1)
            stretches: list[list] = [[] for _ in rows]
            if spans and len(labels):
                new = np.ones(len(labels), bool)
                new[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
                a = np.flatnonzero(new)
                b = np.append(a[1:], len(labels)) - 1
                shift = words.text_starts[text_of[a]]
                for row, begin, end, lang in zip(text_of[a].tolist(), (words.begins[a] - shift).tolist(),
                                                 (words.begins[b] + words.lengths[b] - shift).tolist(), names[labels[a]]):
                    stretches[row].append({"begin": begin, "end": end, "lang": lang})
            out += [{"lang": x, "score": y, "spans": z} for x, y, z in zip(names[top], share.tolist(), stretches)]
        out = [out[i] for i in np.argsort(order).tolist()]
        return pa.array(out, pa.struct({"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(
            pa.struct({"begin": pa.int32(), "end": pa.int32(), "lang": pa.string()}))}))

    return label(F.when(text.rlike(r"\p{L}"), text))  # vowel signs and accents alone are no letters
