"""Runnable jobs: each applies one operator to the tables of a source folder.

Every job is a function of ``(spark, source_dir)`` and returns a DataFrame.  The
folder holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding).  Tokenizer files come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm import (collocations, decontamination, exact_duplicates, language, licenses, lines, neighbours, packing, simhash,
                          token_files, toxicity, warc)
from docpulse.llm.tokenizing import tokenizer_path
from docpulse.session import new_work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(column: str, parts: int, part: int) -> Column:
    """Whether an id belongs to the part of the rows that models do not learn from."""
    return F.crc32(F.col(column).cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, from the labelled documents most like it.

    A quarter of the documents teach nothing, so their labels can judge the scores.
    """
    labels = _table(spark, source_dir, "labels").where(~held_out("doc_id", 4, 2))
    scores = toxicity.score_toxicity(_table(spark, source_dir, "documents"), labels)
    return scores.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as WARC records with each payload stored once, and list the records read back."""
    folder = new_work_dir(spark, "page-archive")
    warc.store(warc.records_of(_table(spark, source_dir, "pages"), "2026-01-01T00:00:00Z"), folder)
    head = F.col("head")
    return warc.restore(spark, folder).select(
        warc.page_of(warc.field(head, "WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(warc.field(head, "WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        warc.field(head, "WARC-Type").alias("record_type"),
        warc.page_of(warc.field(head, "WARC-Refers-To")).alias("refers_to"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    model = language.learn(docs.where(~held_out("doc_id", 5, 0)))
    found = docs.select("doc_id", language.language_of(model, F.col("text"), spans=False).alias("found"))
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are a known licence text, and which contain licence notices."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"), licenses.known_licenses(spark))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them an earlier document holds, and a digest of the rest."""
    return lines.remove_repeated_lines(_table(spark, source_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of how many items."""
    found = decontamination.contamination(*(_table(spark, source_dir, n) for n in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors most similar to every fiftieth vector."""
    vectors = neighbours.whole_vectors(_table(spark, source_dir, "embeddings"))
    return neighbours.nearest(vectors.where("id % 50 = 0"), vectors)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), tokenizer_path(), end_id=1).drop("ids")


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files, and list the documents read back from them."""
    manifest = token_files.write_token_files(_table(spark, source_dir, "documents"), tokenizer_path(), end_id=2)
    return token_files.checked(token_files.read_token_files(manifest))


def frequent_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words keep the closest company."""
    return collocations.collocations(_table(spark, source_dir, "documents"))


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one of its text, A-Z in either case, that stays."""
    return exact_duplicates.groups_of_equal_texts(_table(spark, source_dir, "documents"))
