"""Groups of equal texts against a plain dictionary. The texts are made up for these tests."""

import hashlib
import random
import string

from pyspark.sql import functions as F

from docpulse.llm.exact_duplicates import groups_of_equal_texts

A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def some_rows():
    rng = random.Random(4)
    parts = ["ab", "AB", "é", "É", "\n", "x" * 7, "漢"]
    texts = [None, "", "", " ", "a", "A", "a" * 16, "a" * 17, "A" * 32, "b" * 5000, "B" * 5000]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [t.swapcase() if t and rng.random() < 0.5 else t for t in texts[:90]] + ["copy of all"] * 60
    rows = [(i * 13 % 997, t, i, "clash") for i, t in enumerate(texts)]
    return rows + [(None, "copy of all", 1, ""), (None, "alone, no id", 1, ""), (None, "alone, no id", 2, ""), (5000, "twice", 1, ""), (5000, "twice", 1, "")]


def check(docs, rows, **how):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(A_TO_Z), []).append(i)
    want = []
    for text, ids in groups.items():
        best = max(ids, key=lambda i: (i is not None, i))
        stays = [i == best for i in ids]
        stays = [s and not any(stays[:k]) for k, s in enumerate(stays)]
        want += [(i, best, len(ids), s, hashlib.sha256(text.encode()).hexdigest()) for i, s in zip(ids, stays)]
    got = [tuple(r) for r in groups_of_equal_texts(docs, **how).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_equal_texts_share_one_that_stays(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, name string").repartition(4)
    check(docs, rows, block_bytes=8)
    check(docs, rows)
    assert groups_of_equal_texts(docs.limit(0)).collect() == []


def test_blocks_that_share_a_hash_stay_apart(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, name string")
    seeds = []

    def weak(block, seed):
        seeds.append(seed)
        return F.struct((F.xxhash64(block) % (7 if seed < 2 else 1 << 60)).alias("a"))

    check(docs, rows, block_bytes=8, hashed=weak)
    assert max(seeds) == 2
