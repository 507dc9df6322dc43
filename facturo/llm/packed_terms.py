"""Counting terms by sorting them as packed numbers.

Terms are dealt by length. Up to eight bytes make one unsigned 64-bit number, up
to sixteen make two; these are radix-sorted, 16 bits at a time, and equal
neighbours are counted. Longer terms are sorted as bytes, each length class on
its own, so that one long term does not widen the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PACKED_BYTES = 8
MOST_NUMBERS = 2
_high_bytes = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)


class TermRuns(NamedTuple):
    """Distinct terms, and for each term and owner how often it occurs there."""

    terms: pa.StringArray
    term: np.ndarray
    owner: np.ndarray
    count: np.ndarray


def radix_order(numbers: list[np.ndarray]) -> np.ndarray:
    """Order rows by several unsigned 64-bit columns, the first one deciding; equal rows keep their order."""
    order = np.arange(len(numbers[0]))
    for column in reversed(numbers):
        for shift in range(0, 64, 16):
            digits = (column[order] >> np.uint64(shift)).astype(np.uint16)
            order = order[np.argsort(digits, kind="stable")]
    return order


def _packed(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: int) -> list[np.ndarray]:
    padded = np.concatenate([symbols, np.zeros(numbers * PACKED_BYTES, np.uint8)])
    eights = np.ndarray((len(padded) - 7,), dtype=">u8", buffer=padded.data, strides=(1,))
    columns = []
    for number in range(numbers):
        left = np.clip(lengths - PACKED_BYTES * number, 0, PACKED_BYTES)
        columns.append(eights[starts + PACKED_BYTES * number].astype(np.uint64) & _high_bytes[left])
    return columns


def _texts(rows: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
    """Arrow strings from rows of padded bytes."""
    data = rows[np.arange(rows.shape[1]) < lengths[:, None]]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))


def _runs(order: np.ndarray, new_term: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, ...]:
    """First row of each term, and term number, owner and length of each run."""
    owners = owners[order]
    new_run = new_term.copy()
    new_run[1:] |= owners[1:] != owners[:-1]
    at = np.flatnonzero(new_run)
    return np.flatnonzero(new_term), np.cumsum(new_term)[at] - 1, owners[at], np.diff(np.append(at, len(order)))


def count_terms(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray) -> Iterator[TermRuns]:
    """Count the terms at ``starts`` to ``ends``; ``owners`` are numbers that never fall, one for each term.

    A term is in one of the results only.
    """
    lengths = ends - starts
    numbers = -(-lengths // PACKED_BYTES)
    for wanted in range(1, MOST_NUMBERS + 1):
        chosen = np.flatnonzero(numbers == wanted)
        if len(chosen):
            columns = _packed(symbols, starts[chosen], lengths[chosen], wanted)
            order = radix_order(columns)
            columns = [column[order] for column in columns]
            new_term = np.ones(len(order), dtype=bool)
            new_term[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
            first, *runs = _runs(order, new_term, owners[chosen])
            rows = np.stack([column[first] for column in columns], axis=1).astype(">u8").view(np.uint8)
            yield TermRuns(_texts(rows, lengths[chosen][order[first]]), *runs)
    classes = np.where(numbers > MOST_NUMBERS, np.ceil(np.log2(np.maximum(lengths, 1))), 0).astype(np.int64)
    for power in np.unique(classes[classes > 0]):
        chosen, width = np.flatnonzero(classes == power), 1 << int(power)
        padded = np.concatenate([symbols, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts[chosen]]
        rows *= np.arange(width) < lengths[chosen][:, None]
        order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
        rows = rows[order]
        new_term = np.ones(len(order), dtype=bool)
        new_term[1:] = np.any(rows[1:] != rows[:-1], axis=1)
        first, *runs = _runs(order, new_term, owners[chosen])
        yield TermRuns(_texts(rows[first], lengths[chosen][order[first]]), *runs)
