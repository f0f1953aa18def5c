"""Corpus operators against slow, plain versions of the same rules, on small rows with odd cases.

The texts are made up for these tests.
"""

import os
import random
import re
import string
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from docpulse.llm import decontamination, language, licenses, lines, packing, simhash, token_files, toxicity
from docpulse.llm.cuckoo import CuckooFilter
from docpulse.llm.tokenizing import Encoder, definition_of, tokenizer_path

A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, row long, _of string"


def some_docs(n=120, seed=3):
    """Texts from a small vocabulary, with copies, shared lines, odd spaces, nulls and empty texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéüñ", k=rng.randint(1, 8))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=15)) for _ in range(5)]
    texts = [None, "", " \n\t ", "A", "ONE two", "\n\n", "x" * 5000, "İ ß Σας. <|endoftext|>"]
    while len(texts) < n:
        rows = [" ".join(rng.choices(words, k=rng.randint(0, 40))).capitalize() + "." for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.5:
            rows.insert(rng.randint(0, len(rows)), rng.choice(["", " ", "\t"]) + rng.choice(shared).upper() + "\r")
        texts.append("\n".join(rows))
        if rng.random() < 0.3:
            texts.append(texts[-1] if rng.random() < 0.5 else texts[-1] + " end")
    return [(i * 7 % 1009, t, "xx", i, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(some_docs(), SCHEMA).repartition(5)


def test_repeated_lines_go_and_can_come_back(spark, docs):
    rows = [(r[0], r[1]) for r in some_docs()]

    def key(line):
        return line.translate(A_TO_Z).strip(" \t\n\x0b\f\r")

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    want = {}
    for i, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if min(holders.get(key(x), {i})) == i]
        want[i] = ("\n".join(kept), len(own), len(own) - len(kept))
    empty = lines.LineIndex.empty(spark, shards=8)
    first = empty.add(docs.where("doc_id % 2 = 0"))
    both = first.add(docs.where("doc_id % 2 = 1"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in both.clean(docs).collect()}
    assert got == want
    assert sum(x[2] for x in want.values()) > 10
    back = both.remove(docs.where("doc_id % 2 = 1").select("doc_id"))
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, first.counts.collect()))
    again = {r.doc_id: r.text for r in back.clean(docs.where("doc_id % 2 = 0")).collect()}
    assert again == {r.doc_id: r.text for r in first.clean(docs.where("doc_id % 2 = 0")).collect()}


def test_lines_of_rows_without_id_stay(spark):
    rows = [(None, "the same long line"), (None, "the same long line"), (1, "the same long line"), (1, "the same long line")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.text for r in got.collect()] == ["the same long line"] * 4


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (20_000, 2), dtype=np.uint64)
    held, others = keys[:10_000], keys[10_000:]
    made = CuckooFilter.of(held)
    assert made.has(held).all() and made.has(others).mean() < 0.001
    made.remove(held[:5_000])
    assert made.has(held[5_000:]).all() and made.has(held[:5_000]).mean() < 0.01


def test_benchmark_windows_are_all_found(spark, docs):
    rng = random.Random(5)
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = [(r[0], r[1]) for r in some_docs()]
    long = [t for _, t in texts if t and len(word.findall(t.translate(A_TO_Z))) > 40]
    items = [(1, None), (2, ""), (3, "A"), (4, "one, TWO")]
    for i in range(5, 15):
        parts = word.findall(rng.choice(long).translate(A_TO_Z))
        start = rng.randint(0, len(parts) - 25)
        items.append((i, "-".join(["new", "start", *parts[start:start + rng.randint(5, 25)], "other", "end"][2 * (i % 2):])))
    windows = {}
    for i, text in items:
        parts = word.findall((text or "").translate(A_TO_Z))
        size = min(13, len(parts))
        for a in range(len(parts) - size + 1 if size else 0):
            windows.setdefault(tuple(parts[a:a + size]), set()).add(str(i))
    want = []
    for i, text in texts:
        parts, hit, found = word.findall((text or "").translate(A_TO_Z)), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(parts) - size + 1):
                if own := windows.get(tuple(parts[a:a + size])):
                    hit.update(range(a, a + size))
                    found |= own
        want.append((i, len(parts), len(hit), sorted(found), 0 < len(hit) and 20 * len(hit) >= len(parts)))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()) == sorted(want)
    assert sum(x[4] for x in want) > 3


def test_simhash_groups(docs):
    import xxhash

    prints = {}
    for i, text, *_ in some_docs():
        parts = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[a:a + 3]), 42) for a in range(max(1, len(parts) - 2))] if parts else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_close_fingerprints_are_connected(spark):
    rng = random.Random(9)
    values = set()
    for centre in [rng.getrandbits(64) for _ in range(20)] + [0, (1 << 64) - 1]:
        for _ in range(30):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    edges = [tuple(r) for r in simhash.links(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()]
    assert all((signed[a] ^ signed[b]).bit_count() <= 4 for a, b in edges)
    root = {v: v for v in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in signed for b in signed if (signed[a] ^ signed[b]).bit_count() <= 2)


def plain_ids(texts, end):
    encoder = Encoder(definition_of(tokenizer_path()))
    return [ids + np.array([end], "<u4").tobytes() for ids in encoder._plain([t or "" for t in texts])]


def test_encoder_equals_whole_text_encoding():
    texts = [r[1] or "" for r in some_docs()]
    texts += ["Hello, WORLD.. it's <|EndOfText|>. a.b,c é. x\x85z don't. I'LL, 3.14 ...", "日本語。テスト, a, 가나. É. Å. K, ſ. ﬁ."]
    texts += ["HAKKARİ. HAKKARİ, क़. क़,", "".join(f"a{chr(c)}. {chr(c)}," for c in range(0xC0, 0x3000) if chr(c).isalpha())]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(definition_of(tokenizer_path(name)), most_kept=100)
        assert encoder.encode(texts) == encoder._plain(texts)
        assert encoder.encode(texts[::-1]) == encoder._plain(texts[::-1])


def test_token_files_round_trip(spark, docs):
    rows = sorted(((r[0], r[1]) for r in some_docs()), key=lambda r: r[0])
    manifest = token_files.write_token_files(docs, tokenizer_path(), end_id=2)
    got = token_files.read_token_files(manifest).orderBy("start").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in got] == list(zip([i for i, _ in rows], plain_ids([t for _, t in rows], 2)))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), tokenizer_path(), 2)).count() == 0


def test_packing_keeps_every_id(spark, docs):
    rows = {r[0]: ids for r, ids in zip(some_docs(), plain_ids([r[1] for r in some_docs()], 1))}
    pieces = packing.pack(docs.coalesce(1), tokenizer_path(), end_id=1, longest=256).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own.ids) == rows[i] and (own.doc_tokens * 4 == len(rows[i])).all()
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
        assert own.ids_crc32.tolist() == [zlib.crc32(x) for x in own.ids]
    assert set(pieces.doc_id) == set(rows)
    sizes = []
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
        sizes.append(own.length.sum())
    assert max(sizes) <= 256
    assert sum(0 if n & (n - 1) == 0 else 256 - n for n in sizes) < 0.05 * sum(sizes)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(30):
        points = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))]))
        prices = rng.integers(0, 5, len(points)).astype(float)

        def cost(cuts):
            sizes = np.diff(points[cuts])
            return sum(prices[cuts[1:]]) + sum(2 + (0 if n & (n - 1) == 0 else 16 - n) for n in sizes.tolist())

        inner = range(1, len(points) - 1)
        every = ([0, *(i for i in inner if mask >> i & 1), len(points) - 1] for mask in range(0, 1 << len(points) - 1, 2))
        best = min(cost(c) for c in every if np.diff(points[c]).max() <= 16)
        assert cost(packing.choose_cuts(points, prices, 16, 2.0)) == best


def test_license_copies(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect() if len(r.text) > 300}
    copy = texts["MIT"].upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2021 Some Person").replace("\n", " \r\n\r\n")
    rows = [(1, copy), (2, texts["ISC"].replace("ISC License", "ISC Licence!")), (3, None), (4, ""), (5, texts["MIT"] + " more"),
            (6, "text\n* released under the M.I.T Licence\nmore"), (7, copy), (7, copy)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert sorted((r.doc_id, r.license_id, r.notices) for r in got if r.doc_id != 6) == [
        (1, "MIT", []), (2, "ISC", []), (3, None, []), (4, None, []), (5, None, []), (7, "MIT", []), (7, "MIT", [])]
    assert len({r.digest for r in got if r.license_id == "MIT"}) == 1


def test_whole_licenses_and_file_headers(spark):
    known = licenses.known_licenses(spark)
    whole: dict = {}
    for r in known.collect():
        whole[r.license_id] = max(whole.get(r.license_id, ""), r.text, key=len)
    names = ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0"]
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General " \
          "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your " \
          "option) any later version.\n\ncode"
    headers = {'/*\n * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file': "Apache-2.0",
               gnu.format(""): "GPL-3.0", gnu.format("Affero "): "AGPL-3.0"}
    texts = [whole[n].upper() for n in names] + [whole["Apache-2.0"].split("APPENDIX")[0], *headers]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known).collect()
    found = {r.doc_id: r for r in got}
    assert [found[i].license_id for i in range(len(names) + 1)] == [*names, "Apache-2.0"]
    assert all(len(whole[n]) > 5000 for n in names)
    assert [found[i].notices for i in range(len(names) + 1, len(texts))] == [[x] for x in headers.values()]


def test_language_of_held_out_and_mixed_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.learn(docs.where("doc_id % 4 != 0"))
    held = docs.where("doc_id % 4 = 0 and lang is not null").withColumn("found", language.language_of(model, F.col("text")))
    right, total = held.agg(F.count_if(F.col("found.lang") == F.col("lang")), F.count("*")).first()
    assert right >= 0.97 * total
    one, two = (held.where(f"lang = '{x}' and length(text) > 500").first() for x in ("en", "de"))
    rows = [(one.text[:400] + " " + two.text[:400],), (None,), ("",), ("12 + 3!",), ("слово",)]
    mixed, *odd = [r.x for r in spark.createDataFrame(rows, "text string").select(
        language.language_of(model, F.col("text")).alias("x")).collect()]
    assert mixed.spans[0].lang == "en" and mixed.spans[-1].lang == "de" and 0.3 < mixed.score < 0.8
    assert [x.lang for x in odd[:3]] == ["und"] * 3 and odd[3].lang in model.languages
    assert language.learn(docs.limit(0)).languages == []


def test_a_long_text_is_labelled_as_in_one_go():
    rng = np.random.default_rng(3)
    model = language.LanguageModel(["a", "b", "c"], rng.normal(-9, 2, (2 * language.BUCKETS, 3)).astype(np.float32),
                                   np.ones((len(language.SCRIPTS) + 2, 3), bool))
    text = " ".join("".join(random.Random(i % 5000).choices("abcdeé", k=5)) for i in range(150_000))
    found, labels = model.label([text], 4.0)
    score = model._scores(language.Words([text])).astype(np.float64)
    total, back = score[0], []
    for row in score[1:]:
        change = total.max() - 4.0
        back.append(np.where(total >= change, np.arange(3), total.argmax()))
        total = np.maximum(total, change) + row
    want = [int(total.argmax())]
    for step in reversed(back):
        want.append(int(step[want[-1]]))
    assert labels.tolist() == want[::-1] and len(set(want)) == 3
    assert found.begins.tolist() == list(range(0, 6 * 150_000, 6))


def test_whole_licenses_are_known_whatever_their_line_breaks(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.orderBy(F.length("text")).collect() if len(r.text) > 500}

    def wrapped(text, width):
        return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text))

    rows = [(name, wrapped(text, width)) for name, text in texts.items() for width in (60, 100)]
    clause = "(c) You must retain, in the Source form of any Derivative Works"
    assert clause in texts["Apache-2.0"]
    rows.append((None, texts["Apache-2.0"].replace(clause, "(c) You may drop, in the Source form of any Derivative Works")))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(docs, known).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]


def test_toxicity_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    scores = toxicity.score_toxicity(docs, labels.where("doc_id % 4 != 0"))
    judged = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").select("toxic", (F.col("score") >= 0.3).alias("hit")).toPandas()
    assert judged[judged.toxic == 1].hit.mean() > 0.85
    assert judged[judged.toxic == 0].hit.mean() < 0.02


def test_toxicity_scores_follow_from_all_words(spark):
    """Scores equal a plain cosine search over every word; copies agree; every known word gives evidence."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcde", k=3)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(150)]
    texts += texts[:40] + [None, "", "7 !", "unheard of", texts[0].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    toxic = {i: int("a" in (texts[i] or "x")[:2]) for i in range(0, len(texts), 2)}
    found = {r.doc_id: r for r in toxicity.score_toxicity(
        docs, spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int"), neighbours=5).collect()}
    known = sorted({w for i in toxic for w in (texts[i] or "").lower().split() if w.isalpha()})
    counts = np.array([[(t or "").lower().split().count(w) for w in known] for t in texts], float)
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * (np.log((len(texts) + 1) / ((counts > 0).sum(0) + 1)) + 1)
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    distinct = {weights[i].round(12).tobytes(): i for i in sorted(toxic, reverse=True) if weights[i].any()}
    for i, row in found.items():
        want = sorted((c for c in weights[list(distinct.values())] @ weights[i] if c > 1e-12), reverse=True)[:5]
        np.testing.assert_allclose([e.cosine for e in row.evidence], want, atol=1e-9)
        assert bool(row.evidence) == bool(weights[i].any())
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].score == found[i + 150].score for i in range(40)) and found[0].score == found[194].score


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(40, rng.integers(2, 8), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    index = toxicity.ExampleIndex.of(list(range(500)), [0, 1] * 250, vectors, 40)
    dense = np.zeros((500, 40))
    for i, (terms, weights) in enumerate(vectors):
        dense[i, terms] = weights
    for terms, weights in vectors[:50]:
        places, cosines = index.nearest(terms, weights, 10)
        np.testing.assert_allclose(cosines, np.sort(dense[:, terms] @ weights)[::-1][:10], atol=1e-9)


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert lines.remove_repeated_lines(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer_path(), 1).count() == 0
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels).collect()} == {0.5}
    assert licenses.scan_licenses(none, licenses.known_licenses(spark)).count() == 0
