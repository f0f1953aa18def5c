"""The page archive and the neighbour search against plain versions; pages and vectors are made up."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from docpulse.llm import neighbours, warc
from docpulse.session import new_work_dir


def test_archive_round_trip(spark):
    big = "<p>é\r\n\r\nWARC/1.1</p>" * 20
    rows = [(5, "http://a/1", big), (3, "http://a/2 b\r\nX: y", big), (9, None, big), (4, "u", "tiny"), (2, "u", "tiny"),
            (7, "u", None), (8, "u", ""), (1, "u", big + "!")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, digest string")
    folder = new_work_dir(spark, "archive")
    warc.store(warc.records_of(pages, "2026-01-01T00:00:00Z"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    back = warc.restore(spark, folder)
    head = F.col("head")
    got = back.select(warc.page_of(warc.field(head, "WARC-Record-ID")).alias("id"), "payload", "digest",
                      warc.field(head, "WARC-Type").alias("type"),
                      warc.page_of(warc.field(head, "WARC-Refers-To")).alias("to")).collect()
    html = {i: (h or "").encode() for i, _, h in rows}
    assert {r.id: bytes(r.payload) for r in got} == html
    assert all(r.digest == hashlib.sha256(html[r.id]).hexdigest() for r in got)
    assert {r.id: r.to for r in got if r.type == "revisit"} == {5: 3, 9: 3}
    warc.store(warc.records_of(pages.where("page_id = 5"), "2026-01-02T00:00:00Z"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 4
    files = new_work_dir(spark, "warc-files")
    warc.write_files(back, files)
    want = sorted((bytes(r.head), b"" if b"WARC-Type: revisit" in bytes(r.head) else bytes(r.payload)) for r in back.collect())
    assert sorted((bytes(r.head), bytes(r.payload)) for r in warc.read_files(spark, files).collect()) == want


def test_nearest_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 1) for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 700)]  # many copies of one vector
    odd = [(1000, None), (1050, []), (1100, [None] * 8), (1150, [math.nan] * 8), (1200, [math.inf] * 8), (1250, [1.0, 2.0]), (None, [1.0] * 8)]
    vectors = neighbours.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(6))
    got = sorted(map(tuple, neighbours.nearest(vectors.where("id % 50 = 0"), vectors, k=7, pivots=5).collect()))
    ids = np.array([r[0] for r in rows])
    data = np.array([[math.floor(256 * x) for x in r[1]] for r in rows])
    want = []
    for i, query in zip(ids, data):
        if i % 50 == 0:
            score = data @ query
            best = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:7]
            want += [(i, rank, ids[j], score[j]) for rank, j in enumerate(best, 1)]
    assert got == sorted(want)
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    assert neighbours.nearest(vectors.where("id = 0"), vectors.where("id < 3")).count() == 2


def test_zero_vectors_find_neighbours_in_sparse_cells(spark):
    rows = [(i, [(i % 5) * 100, i]) for i in range(10)]
    data, zero = (spark.createDataFrame(x, "id long, vector array<long>") for x in (rows, [(50, [0, 0])]))
    got = neighbours.nearest(zero, data, k=7, pivots=5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(50, i + 1, i, 0) for i in range(7)]
