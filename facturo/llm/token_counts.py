"""Token counts from flat token files that have no index.

A token file is nothing but unsigned 16-bit ids, each document followed by the
end-of-document id. Files are scanned in blocks, many at once; a block reports
where documents end in it. A prefix scan over the blocks of a file then tells
each block how many documents ended before it and where the open one began.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturo.llm.files import file_system
from facturo.llm.tables import read_corpus, saved, shared_folder
from facturo.llm.tokens import END_OF_TEXT, SLICE_BYTES, Encoder, read_vocabulary
from facturo.llm.words import text_slices

BLOCK_TOKENS = 4 << 20


def write_token_files(docs: DataFrame, vocabulary: bytes, folder: str) -> DataFrame:
    """Write the ids of every text to flat files below ``folder``, one file for each task.

    Returns ``file``, ``document`` (its number in the file, from 0) and
    ``doc_id``. Null and empty texts have no ids but end like any other. A file
    that a failed task left behind is not in the returned table.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = Encoder(vocabulary), 0
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.bin"
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                for part in text_slices(batch, "text", SLICE_BYTES):
                    ids, bounds = encoder.encode(part.column("text"))
                    out.write(np.insert(ids, bounds[1:], END_OF_TEXT).astype("<u2").tobytes())
                    numbers = pa.array(np.arange(written, written + len(part)), pa.int64())
                    written += len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{folder}/{name}"] * len(part)), numbers, part.column("doc_id")],
                        names=["file", "document", "doc_id"],
                    )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return saved(rows.mapInArrow(run, f"file string, document bigint, doc_id {kind}"), "documents")


def scan_token_files(files: DataFrame, end_id: int = END_OF_TEXT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Find the documents in token files by searching for ``end_id``.

    ``files`` has a column ``file``. Returns ``file``, ``document`` (from 0),
    ``start`` and ``n_tokens``, the end not counted. Ids after a file's last end
    are one more document; an empty file has none.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("file").to_pylist()
            tokens = [system.get_file_info(path).size // 2 for system, path in map(file_system, names)]
            yield pa.RecordBatch.from_pydict({"file": names, "tokens": pa.array(tokens, pa.int64())})

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["file"])
                first = row["block"] * block_tokens
                with system.open_input_file(path) as source:
                    source.seek(2 * first)
                    ids = np.frombuffer(source.read(2 * block_tokens), dtype="<u2")
                found = first + np.flatnonzero(ids == end_id)
                if first + len(ids) == row["tokens"] and ids[-1] != end_id:
                    found = np.append(found, row["tokens"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]]), pa.array([row["block"]]), pa.array([found], pa.list_(pa.int64()))],
                    names=["file", "block", "ends"],
                )

    sized = files.select("file").distinct().mapInArrow(sizes, "file string, tokens bigint").where("tokens > 0")
    last_block = F.floor((F.col("tokens") - 1) / block_tokens).cast("long")
    blocks = sized.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = blocks.repartition("file", "block").mapInArrow(ends, "file string, block bigint, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("open_since"),
    )
    each = stitched.select("*", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return each.select(
        "file",
        (F.col("documents_before") + F.col("i")).alias("document"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
    )


def token_counts_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document of ``folder``, counted in the token files written from it."""
    docs = read_corpus(spark, folder, "documents")
    written = write_token_files(docs, read_vocabulary(), shared_folder(spark, "tokens"))
    # File names compress so well that the planner takes either side for small enough to broadcast.
    counted = scan_token_files(written).hint("merge")
    return written.join(counted, ["file", "document"]).select("doc_id", "n_tokens", "document", "start")
