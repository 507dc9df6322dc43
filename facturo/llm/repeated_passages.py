"""Removal of passages that repeat across documents, by fixed-block anchors.

Every document's text is cut into blocks of seven words, the anchors. All
seven-word windows of all documents are looked up among them. A passage of
thirteen words always covers one whole block of the document it was taken from,
wherever it stands in the other, so no repeat is missed. Where a lookup hits, the
thirteen-word windows around it are compared, and hits grow to whole repeats.

Texts never move. A slice of texts sends its hashes, packed and without repeats,
to shards by hash value; the shards' answers lie in the shared folder under the
slice's number, where the next pass finds them. The number follows from the rows'
places in the table, so it holds however a pass splits the scan. A pass that cuts a
slice in two reads the answers to the whole for both parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.files import file_system
from facturo.llm.tables import read_corpus, shared_folder
from facturo.llm.words import UNCHANGED, Words, as_texts, split_words, text_slices, window_hashes

BLOCK = 7
WINDOW = 2 * BLOCK - 1
SLICE_BYTES = 1 << 22
CHARS_PER_SHARD = 1 << 24
_VALUE_BITS = 30
_NO_ID = np.iinfo(np.int64).max

Parts = Iterator[tuple[int, dict[str, bytes]]]
Answers = list[tuple[int, np.ndarray, np.ndarray]]


class Slice:
    """A run of texts with their words, the id of each word's document and the slice's number."""

    def __init__(self, part: pa.RecordBatch):
        self.part = part
        self.words: Words = split_words(as_texts(part.column("text")), UNCHANGED)
        self.ids = part.column("doc_id").cast(pa.int64()).fill_null(_NO_ID).to_numpy()
        self.doc = self.ids[self.words.text_of_word()]
        self.left = self.words.left_in_text()
        self.key = f"n{part.column('slice')[0]}"

    def hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places where ``size`` words follow in the same text, and the hashes of those words."""
        found = window_hashes(self.words.hashes, size)
        at = np.flatnonzero(self.left[: len(found)] >= size)
        return at, found[at]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    for batch in batches:
        edges = np.flatnonzero(np.diff(batch.column("slice").to_numpy())) + 1
        for first, last in pairwise([0, *edges.tolist(), len(batch)]):
            yield from map(Slice, text_slices(batch.slice(first, last - first), "text", 2 * SLICE_BYTES))


def _codes(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shard and a short value of each hash in one number."""
    shard = (hashes % np.uint64(shards)).astype(np.int64)
    return (shard << _VALUE_BITS) | (hashes >> np.uint64(64 - _VALUE_BITS)).astype(np.int64)


def _send_windows(piece: Slice, shards: int) -> Parts:
    """Pack a slice's distinct windows by shard, marked if they are a block and if they occur twice here."""
    at, hashes = piece.hashes(BLOCK)
    codes, counts = np.unique(_codes(hashes, shards), return_counts=True)
    in_text = at - piece.words.bounds[piece.words.text_of_word()[at]]
    blocks = np.isin(codes, _codes(hashes[in_text % BLOCK == 0], shards), assume_unique=False)
    packed = ((codes & ((1 << _VALUE_BITS) - 1)) << 2 | blocks << 1 | (counts > 1)).astype(np.uint32)
    edges = np.searchsorted(codes, np.arange(shards + 1, dtype=np.int64) << _VALUE_BITS)
    for shard in range(shards):
        if shard == 0 or edges[shard] < edges[shard + 1]:
            yield shard, {"keys": packed[edges[shard] : edges[shard + 1]].tobytes(), "least": b"", "most": b""}


def _find_anchored(keys: list[np.ndarray], *_: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of each slice's windows, return those that are somewhere a block and occur twice anywhere."""
    everything = np.sort(np.concatenate(keys))
    values, first = np.unique(everything >> 2, return_index=True)
    flags = np.bitwise_or.reduceat(everything & 3, first) if len(first) else first
    several = np.diff(np.append(first, len(everything))) > 1
    anchored = values[(flags & 2 > 0) & (several | (flags & 1 > 0))].astype(np.uint32)
    return [(np.intersect1d(own >> 2, anchored).astype(np.uint32), np.zeros(0, np.int64)) for own in keys]


def _send_passages(piece: Slice, anchored: Answers, shards: int) -> Parts:
    """Pack the long windows around anchored ones with the smallest and largest document that has them."""
    known = np.sort(np.concatenate([(shard << _VALUE_BITS) | keys.astype(np.int64) for shard, keys, _ in anchored]))
    at, hashes = piece.hashes(BLOCK)
    hits = np.zeros(len(piece.doc) + BLOCK + 1, dtype=np.int64)
    hits[at + 1] = np.isin(_codes(hashes, shards), known)
    hits = np.cumsum(hits)
    at, hashes = piece.hashes(WINDOW)
    near = hits[at + BLOCK] > hits[at]
    at, hashes = at[near], hashes[near]
    order = np.lexsort([hashes, hashes % np.uint64(shards)])
    hashes, docs = hashes[order], piece.doc[at[order]]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    keys = hashes[first]
    least = np.minimum.reduceat(docs, first) if len(first) else docs
    most = np.maximum.reduceat(docs, first) if len(first) else docs
    edges = np.searchsorted(keys % np.uint64(shards), np.arange(shards + 1, dtype=np.uint64))
    for shard in range(shards):
        own = slice(edges[shard], edges[shard + 1])
        if shard == 0 or own.start < own.stop:
            yield shard, {"keys": keys[own].tobytes(), "least": least[own].tobytes(), "most": most[own].tobytes()}


def _find_first(keys: list[np.ndarray], least: list, most: list) -> list[tuple[np.ndarray, np.ndarray]]:
    """Of each slice's passages, return those of several documents and the smallest document of each."""
    values, which = np.unique(np.concatenate(keys), return_inverse=True)
    low, high = np.full(len(values), _NO_ID), np.full(len(values), np.iinfo(np.int64).min)
    np.minimum.at(low, which, np.concatenate(least))
    np.maximum.at(high, which, np.concatenate(most))
    shared = low < high
    places = [np.searchsorted(values, own) for own in keys]
    return [(own[shared[at]], low[at][shared[at]]) for own, at in zip(keys, places, strict=True)]


def _ask(docs: DataFrame, send: Callable[[Slice], Parts], answer: Callable, kind: type, purpose: str) -> str:
    """Send every slice's hashes to their shards and write the answers under the slices' numbers."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _slices(batches):
            for shard, packed in send(piece):
                yield pa.RecordBatch.from_pydict(
                    {"slice": [piece.key], "shard": pa.array([shard], pa.int32())} | {k: [v] for k, v in packed.items()}
                )

    def answered(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(value.as_py(), kind) for value in table["keys"]]
        ids = [[np.frombuffer(value.as_py(), np.int64) for value in table[name]] for name in ("least", "most")]
        found = answer(keys, *ids)
        return pa.table(
            {
                "slice": table["slice"],
                "shard": table["shard"],
                "keys": [k.tobytes() for k, _ in found],
                "ids": [i.tobytes() for _, i in found],
            }
        )

    packed = docs.mapInArrow(sent, "slice string, shard int, keys binary, least binary, most binary")
    folder = shared_folder(docs.sparkSession, purpose)
    answers = packed.groupBy("shard").applyInArrow(answered, "slice string, shard int, keys binary, ids binary")
    answers = answers.where((F.length("keys") > 0) | (F.col("shard") == 0)).repartition("slice")
    answers.write.partitionBy("slice").option("compression", "zstd").parquet(folder)
    return folder


def _answers(folder: str, piece: Slice, kind: type) -> Answers:
    """Read what the shards answered to a slice; every slice has an answer, so a missing one is an error."""
    system, path = file_system(f"{folder}/slice={piece.key}")
    table = pq.read_table(path, filesystem=system, columns=["shard", "keys", "ids"], partitioning=None)
    return [
        (row["shard"], np.frombuffer(row["keys"], kind), np.frombuffer(row["ids"], np.int64)) for row in table.to_pylist()
    ]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every passage of 13 words or more that a document with a smaller id has too.

    ``docs`` must be a written table, which is read three times, with integer
    ``doc_id``. Words are cut at white space and compared unchanged. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by
    single spaces. Null and empty texts have no words. A null id counts as the
    largest; documents with equal ids keep what only they share.
    """
    rows, chars = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length(F.col("text").cast("string"))), F.lit(0))).first()
    shards = 1 + chars // CHARS_PER_SHARD
    slice_rows = 1 + SLICE_BYTES * rows // max(chars, SLICE_BYTES)
    number = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / slice_rows))
    texts = docs.select("doc_id", F.col("text").cast("string"), number.alias("slice"))
    anchored = _ask(texts, lambda piece: _send_windows(piece, shards), _find_anchored, np.uint32, "anchors")

    def send(piece: Slice) -> Parts:
        return _send_passages(piece, _answers(anchored, piece, np.uint32), shards)

    repeated = _ask(texts, send, _find_first, np.uint64, "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _slices(batches):
            _, keys, first = zip(*_answers(repeated, piece, np.uint64), strict=True)
            keys, first = np.concatenate(keys), np.concatenate(first)
            order = np.argsort(keys)
            keys, first = np.append(keys[order], np.uint64(0)), np.append(first[order], _NO_ID)
            at, hashes = piece.hashes(WINDOW)
            place = np.searchsorted(keys[:-1], hashes)
            gone = at[(keys[place] == hashes) & (first[place] < piece.doc[at])]
            change = np.zeros(len(piece.doc) + 1, dtype=np.int64)
            np.add.at(change, gone, 1)
            np.add.at(change, gone + WINDOW, -1)
            kept = np.cumsum(change[:-1]) == 0
            bounds = piece.words.bounds
            removed = np.diff(np.concatenate([[0], np.cumsum(~kept)])[bounds])
            left = []
            for i, text in enumerate(piece.part.column("text")):
                words = (text.as_py() or "").encode("utf-8").split()
                if removed[i]:
                    words = compress(words, kept[bounds[i] : bounds[i + 1]].tolist())
                left.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.part.column("doc_id"),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(left, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")


def repeats_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without passages that earlier documents have."""
    left = remove_repeats(read_corpus(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
