"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)`` and
returns a DataFrame; ``run`` writes every step's result as Parquet in the shared
checkpoint folder and gives it to the next.  All steps but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpulse.llm import decontamination, language, lines, packing, simhash
from docpulse.llm.common import stored
from docpulse.llm.tokenizing import tokenizer_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any letter, and set ``lang`` of the others to the language found.

    Without a document that names its language, none can be found, and ``lang`` stays as it is.
    """
    model = language.learn(docs)
    kept = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return kept
    return kept.withColumn("lang", language.language_of(model, F.col("text"), spans=False)["lang"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds, and count the characters anew."""
    return lines.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    others = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = decontamination.contamination(docs, items).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2,048."""
    return packing.pack(docs, tokenizer_path(), end_id=1).drop("ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a source folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
