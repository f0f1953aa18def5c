"""Collocations against a plain count of all phrases. The texts are made up for these tests."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from docpulse.llm.collocations import Trie, _words, collocations

A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(rows, least, most):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in (1, 2, 3):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    want = []
    for lang, own in counts.items():
        found = []
        for p, a in own.items():
            if len(p) < 2 or a < least:
                continue
            if len(p) == 2 and any(len(q) == 3 and p in (q[:2], q[1:]) and b >= least and 100 * b >= 50 * a for q, b in own.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        want += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(want)


def some_texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcéüñ", k=rng.randint(1, 3))) for _ in range(40)] + ["İ", "漢字", "a\x1fb", "<x>"]
    rows = [("xx", None), ("xx", ""), (None, "One two. one TWO\tone  two"), ("yy", "?!"), ("zz", "ha " * 3000), ("xx", "ha. " * 500)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", " \n", ", ", ".", "  "]) for _ in range(rng.randint(0, 60)))
        rows += [(rng.choice(["xx", "yy", None]), text.capitalize())] * rng.choice([1, 1, 1, 4])
    return rows


def test_the_closest_phrases_are_found(spark):
    rows = some_texts()
    docs = spark.createDataFrame([(*r, i, 7) for i, r in enumerate(rows)], "lang string, text string, id long, count long").repartition(5)
    want = plain(rows, 4, 60)
    assert len(want) > 120
    for size in (1_000_000, 300):  # all phrases in one trie, or in many, sent in turns
        got = collocations(docs, least=4, most=60, trie_size=size, bits=16)
        assert sorted(map(tuple, got.collect())) == want
    assert collocations(docs.limit(0)).collect() == []


def test_a_trie_counts_overlapping_phrases():
    words = b"a b a b a . b c d c d".split()
    phrases = ["a b", "a b a", "b", "c d", "d c d", "x y"]
    trie = Trie(["xx"] * len(phrases), phrases)
    assert trie.count("xx", words, np.arange(len(words))).tolist() == [2, 2, 3, 2, 1, 0]
    assert trie.count("xx", [b"a", b"b"], np.array([0, 1, 0, 1])).tolist() == [2, 1, 2, 0, 0, 0]
    assert not trie.count("other", words, np.arange(len(words))).any()


def test_each_word_of_a_text_is_looked_up_once():
    texts = pa.RecordBatch.from_pydict({"lang": ["xx", "xx", "yy"], "text": [" One two.\tone  TWO", "", "ü"]})
    found = {lang: (words, places.tolist()) for lang, words, places in _words(iter([texts]))}
    assert found == {"xx": ([b"one", b"two", b"\n"], [0, 1, 2, 0, 1, 2, 2]), "yy": (["ü".encode(), b"\n"], [0, 1])}
