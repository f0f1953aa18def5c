"""Token ids of a corpus in flat binary files that a training job can map into memory.

One pair of files per partition, partitions in ascending document order:

* ``NAME.ids``: the token ids of its documents one after another, as
  little-endian unsigned integers of 16 or 32 bits (``id_bytes``);
* ``NAME.documents``: little-endian signed 64-bit integers, two per document:
  its id and where its tokens begin in the ``.ids`` file.

The manifest, a small table with one row per partition, names the files and
holds ``base``: how many tokens all earlier partitions have, from a prefix sum
over the partitions' counts.  A document's place in the whole corpus is its
partition's base plus its own beginning.  The manifest lists only files of
tasks that ended well, so files of failed or repeated attempts are never read.

Files go through Arrow's file systems (local or shared folders, HDFS, object
stores); local ones are read by memory mapping.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpulse.llm.common import in_pieces, stored, texts_of
from docpulse.llm.tokenizing import encoder, share
from docpulse.session import new_work_dir

#: Stands for a null document id in the files.
NO_ID = -(1 << 63)


def _open_folder(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text of ``docs``, add ``end_id``, write the files and return their manifest.

    Manifest: ``part`` int, ``path`` string (without extension), ``documents``
    and ``tokens`` long, ``id_bytes`` int, ``base`` long.  A null or empty text
    has the end id alone; null document ids come first; rows that repeat an id
    are all kept, side by side.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_work_dir(spark, "token-files")
    definition = share(spark.sparkContext, tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        codes, place = None, TaskContext.get().partitionId()
        for batch in in_pieces(batches, "text"):
            if codes is None:
                codes = encoder(definition.value)
                kind = np.dtype("<u2" if codes.vocabulary_size <= 1 << 16 and end_id < 1 << 16 else "<u4")
                files, root = _open_folder(folder)
                files.create_dir(root, recursive=True)
                name = f"{place:06d}-{uuid.uuid4().hex[:12]}"
                ids_file = files.open_output_stream(f"{root}/{name}.ids")
                documents_file = files.open_output_stream(f"{root}/{name}.documents")
                documents = tokens = 0
            end = np.array([end_id], "<u4").tobytes()
            encoded = [ids + end for ids in codes.encode(texts_of(batch))]
            lengths = np.array([len(x) // 4 for x in encoded], "<i8")
            keys = batch.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            starts = tokens + np.cumsum(lengths) - lengths
            ids_file.write(np.frombuffer(b"".join(encoded), "<u4").astype(kind).tobytes())
            documents_file.write(np.stack([keys, starts], axis=1).astype("<i8").tobytes())
            documents, tokens = documents + len(encoded), tokens + int(lengths.sum())
        if codes is not None:
            ids_file.close()
            documents_file.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([place], pa.int32()), "path": [f"{folder}/{name}"], "documents": [documents],
                "tokens": [tokens], "id_bytes": pa.array([kind.itemsize], pa.int32())})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    parts = stored(ordered.mapInArrow(write, "part int, path string, documents long, tokens long, id_bytes int"),
                   "token-manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document from the files of ``manifest``: ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` and ``ids`` (32-bit ids as binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _documents_of(part)

    # one task per file: a manifest row stands for a partition's worth of tokens
    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _mapped(path: str, kind: str) -> np.ndarray:
    """The file as an array: mapped if it is a local file, else read through its file system."""
    from pyarrow import fs

    files, name = _open_folder(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with files.open_input_file(name) as f:
        return np.frombuffer(f.read_buffer(), kind)


def _documents_of(part: dict, at_once: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    table = _mapped(f"{part['path']}.documents", "<i8").reshape(-1, 2)
    ids = _mapped(f"{part['path']}.ids", f"<u{part['id_bytes']}")
    starts = np.append(table[:, 1], part["tokens"])
    first = 0
    while first < len(table):  # some documents at a time, about at_once tokens
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + at_once, side="right")) - 1)
        last = min(last, len(table))
        keys = table[first:last, 0]
        yield pa.RecordBatch.from_arrays([
            pa.array(keys, mask=keys == NO_ID), pa.array(part["base"] + starts[first:last]),
            pa.array(np.diff(starts[first:last + 1])),
            pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[first:last], starts[first + 1:last + 1])],
                     pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
        first = last


def checked(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the ids' CRC-32, to compare archives without moving the ids."""
    return documents.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

