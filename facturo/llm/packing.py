"""Best-fit packing of tokenised documents into sequences of fixed length.

Packing goes in synchronous rounds over sorted sizes. A round takes the largest
pieces left, all at once, sweeps the sorted gaps for the successor of their size
(the smallest gap that holds them), settles by rank which piece gets which gap,
and puts the smaller gaps back. Pieces of one size are interchangeable, so a
round handles them as ranges of ranks: the plan depends on the sequence length,
not on the number of documents, and every piece finds its place from its size
and rank alone.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturo.llm.tables import read_corpus, saved
from facturo.llm.tokens import SLICE_BYTES, Encoder, read_vocabulary
from facturo.llm.words import text_slices

CAPACITY = 1024
END_OF_DOCUMENT = 2
PIECES_PER_CELL = 50_000
LEAST_CELLS = 16


def token_pieces(
    docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Tokenise every document and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). An end-of-text
    marker inside a text is one id. Every document ends with ``end_id``, so a null
    or empty text gives one piece of one id. Of a cut document only the first
    piece may be shorter than ``capacity``. Repeated rows give repeated pieces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, markers=True)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                lengths = np.diff(bounds) + 1
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ahead = lengths - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, ahead[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, ahead[doc], capacity)
                offsets = np.append(np.cumsum(length) - length, len(ids)) * 4
                raw = pa.Array.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        raw.cast(pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def plan_best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Pack ``counts[size]`` pieces of every size; return who goes where as ranges of ranks.

    Each row is (size, first rank, first sequence, offset): pieces of that size
    from the first rank on, up to the next row's, go one by one into consecutive
    sequences at that offset.
    """
    gaps: list[int] = []
    waiting: dict[int, list[tuple[int, int]]] = {}
    placed, sequences = [], 0

    def put_back(gap: int, first: int, count: int) -> None:
        if gap and count:
            if not waiting.get(gap):
                insort(gaps, gap)
            waiting.setdefault(gap, []).append((first, count))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            successor = bisect_left(gaps, size)
            if successor == len(gaps):
                opened = -(-left // (capacity // size))
                put_back(capacity, sequences, opened)
                sequences += opened
                continue
            gap = gaps[successor]
            first, count = waiting[gap].pop()
            if not waiting[gap]:
                del gaps[successor]
            taken = min(count, left)
            placed.append((size, rank, first, capacity - gap))
            put_back(gap, first + taken, count - taken)
            put_back(gap - size, first, taken)
            rank, left = rank + taken, left - taken
    return np.array(placed, dtype=np.int64).reshape(-1, 4)


def ranked_by_size(pieces: DataFrame) -> DataFrame:
    """Add ``rank``: a number from 0 without gaps among the pieces of equal ``length``.

    Pieces are counted in cells, a bounded share of one size each, and a cell
    starts where the cells before it end; no task holds all pieces of a size.
    """
    cells = max(LEAST_CELLS, pieces.count() // PIECES_PER_CELL)
    dealt = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(cells)))
    sizes = dealt.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    in_cell = F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "row")) - 1
    return (
        dealt.withColumn("in_cell", in_cell)
        .join(begins, ["length", "cell"])
        .withColumn("rank", F.col("begin") + F.col("in_cell"))
        .drop("cell", "in_cell", "begin")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and
    ``row``, any number that tells equal pieces apart, and must be a written
    table. Sequences are filled from offset 0 without gaps. An empty table gives
    an empty result.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_best_fit(counts, capacity)
    # At most capacity * capacity rows, whatever the size of the corpus.
    shared = pieces.sparkSession.sparkContext.broadcast(plan[np.lexsort([plan[:, 1], plan[:, 0]])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first_rank, sequence, offset = shared.value.T
        keys = (size << 48) + first_rank
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[at] + rank - first_rank[at]), pa.array(offset[at])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    ranked = ranked_by_size(pieces)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema.fields)
    return ranked.mapInArrow(run, f"{kinds}, sequence_id bigint, offset bigint").drop("rank")


def assemble(placed: DataFrame) -> DataFrame:
    """Join the ids of placed pieces into training sequences: ``sequence_id``, ``ids``.

    ``placed`` comes from :func:`pack` over pieces that still have their ``ids``.
    A sequence holds a bounded number of ids, so a group is always small.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return joined.select("sequence_id", F.unhex(F.array_join(F.col("parts.ids"), "")).alias("ids"))


def pack_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Tokenise ``docs`` and place their pieces: the columns of :func:`token_pieces`, ``sequence_id`` and ``offset``.

    The ids are written once and stay out of the packing; they meet their places at the end.
    """
    numbered = token_pieces(docs, vocabulary).withColumn("row", F.monotonically_increasing_id())
    pieces = saved(numbered, "pieces")
    placed = pack(pieces.drop("ids"))
    return placed.join(pieces.select("row", "ids"), "row").select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


def packing_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document of ``folder`` into sequences of at most 1024 tokens."""
    packed = pack_documents(read_corpus(spark, folder, "documents"), read_vocabulary())
    digest = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", digest, "sequence_id", "offset")
