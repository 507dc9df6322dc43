"""Vectorised word splitting and hashing over Arrow string columns.

Texts stay in Arrow's UTF-8 buffers: words are found and hashed with array
operations on the bytes, without building a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def _byte_table(kept: Callable[[int], int]) -> np.ndarray:
    return np.array([kept(b) for b in range(256)], dtype=np.uint8)


def _letter_or_digit(b: int) -> int:
    if 0x41 <= b <= 0x5A:
        return b + 32
    return b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0


# Bytes of a word by byte value; 0 separates words.
UNCHANGED = _byte_table(lambda b: 0 if b == 0x20 or 0x09 <= b <= 0x0D else b)
FOLDED = _byte_table(_letter_or_digit)


class Texts(NamedTuple):
    """The UTF-8 bytes of a slice of texts and where each begins; text ``i`` ends where ``i + 1`` begins."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of several texts in order: a 64-bit hash and byte range each, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def left_in_text(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        counts = np.diff(self.bounds)
        return np.repeat(self.bounds[1:], counts) - np.arange(len(self.hashes))

    def text_of_word(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def as_texts(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    view = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return Texts(view, bounds - bounds[0])


def find_runs(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes marked ``inside``, and each text's first run; no run spans two texts."""
    size = len(inside)
    follows = np.zeros(size, dtype=bool)
    follows[1:] = inside[:-1]
    follows[texts.bounds[:-1][texts.bounds[:-1] < size]] = False
    starts = np.flatnonzero(inside & ~follows)
    last = np.ones(size, dtype=bool)
    last[:-1] = ~inside[1:]
    last[texts.bounds[1:][texts.bounds[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(starts, texts.bounds)


def split_words(texts: Texts, table: np.ndarray) -> Words:
    """Find the words of every text and hash them; ``table`` maps bytes to word bytes, 0 separates."""
    size = len(texts.data)
    if not size:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts.bounds), np.int64))
    symbols = table[texts.data]
    starts, ends, bounds = find_runs(texts, symbols != 0)
    return Words(range_hashes(symbols, starts, ends), starts, ends, bounds)


def range_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges: bytes eight at a time, then the words' pieces mixed in order."""
    lengths = ends - starts
    padded = np.zeros(len(symbols) + 8, dtype=np.uint8)
    padded[: len(symbols)] = symbols
    eights = np.ndarray((len(symbols) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _BASE
    rest = np.arange(len(starts))
    at = starts.copy()
    while len(rest):
        left = np.minimum(ends[rest] - at[rest], 8)
        piece = eights[at[rest]] & _low_bytes[left]
        hashes[rest] = mixed(hashes[rest] ^ piece)
        at[rest] += left
        rest = rest[at[rest] < ends[rest]]
    return hashes


_low_bytes = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (a bijection)."""
    values = (values ^ (values >> _SHIFT)) * _BASE
    values = (values ^ (values >> np.uint64(29))) * _WINDOW_BASE
    return values ^ (values >> _SHIFT)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive values; the last ``size - 1`` values start none."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for j in range(size):
        total = total * _WINDOW_BASE + hashes[j : j + count]
    return mixed(total)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text; a longer text comes alone."""
    bounds = as_texts(batch.column(column)).bounds
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(bounds, bounds[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(batch))
        yield batch.slice(first, last - first)
        first = last


def map_texts(
    docs: DataFrame,
    keep: list[str],
    added: StructType,
    work: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Compute columns from whole texts, a bounded slice of rows at a time.

    ``work`` gets a slice of the ``text`` column and returns one array per field
    of ``added``. Returns ``row`` (a struct of the ``keep`` columns, so that no
    name can clash) and the added columns, one row per input row.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").cast("string"))
    schema = StructType([source.schema["row"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), *work(part.column("text"))], names=schema.fieldNames()
                )

    return source.mapInArrow(run, schema)
