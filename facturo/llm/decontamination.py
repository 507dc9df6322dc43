"""Benchmark decontamination with suffix arrays over the training text.

Each slice of training documents gets a suffix array by words. Every suffix of
every benchmark item is looked up in it by binary search, which yields all
places where the two agree; neighbouring places join into the longest verbatim
matches. The benchmark travels to the tasks in parts of bounded size, so neither
side has to fit into one machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from facturo.llm.tables import read_corpus
from facturo.llm.words import FOLDED, Words, as_texts, map_texts, split_words, window_hashes

WINDOW = 13
LEAST_HIT_PERCENT = 5
PART_WORDS = 4_000_000

FINDINGS = StructType(
    [
        StructField("n_words", LongType()),
        StructField("n_hit", LongType()),
        StructField("items", ArrayType(StringType())),
        StructField(
            "spans", ArrayType(StructType([StructField("start", LongType()), StructField("length", LongType())]))
        ),
        StructField("contaminated", BooleanType()),
    ]
)


class ItemSuffixes(NamedTuple):
    """Distinct benchmark windows of one length, in word order, and the items that hold each.

    ``words`` has a row per window; the items of window ``i`` are
    ``items[bounds[i]:bounds[i + 1]]``.
    """

    words: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray
    items: np.ndarray


def item_suffixes(column: pa.Array, item_ids: list[str], window: int) -> list[ItemSuffixes]:
    """Group the items' suffixes by compared length: ``window`` words, or a shorter item's whole text."""
    words = split_words(as_texts(column), FOLDED)
    lengths = np.minimum(np.diff(words.bounds), window)
    names = np.array(item_ids, dtype=object)
    item_of_word, left = words.text_of_word(), words.left_in_text()
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        starts = np.flatnonzero((lengths[item_of_word] == length) & (left >= length))
        rows = words.hashes[starts[:, None] + np.arange(length)]
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), item_of_word[starts]], axis=1), axis=0)
        bounds = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))
        keys = np.array([window_hashes(row, int(length))[0] for row in rows], dtype=np.uint64)
        groups.append(ItemSuffixes(rows, np.sort(keys), bounds, names[pairs[:, 1]]))
    return groups


def suffix_array(words: Words, depth: int, starts: np.ndarray) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` words."""
    return starts[np.lexsort([words.hashes[starts + d] for d in reversed(range(depth))])]


def search(words: Words, suffixes: np.ndarray, tests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search every row of ``tests``; return the range of the suffix array that begins with it."""
    low = np.zeros(len(tests), dtype=np.int64)
    high = np.full(len(tests), len(suffixes), dtype=np.int64)
    for d in range(tests.shape[1]):
        at_depth = words.hashes[suffixes + d]
        low, high = (
            _boundary(at_depth, tests[:, d], low, high, after=False),
            _boundary(at_depth, tests[:, d], low, high, after=True),
        )
    return low, high


def _boundary(values: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, after: bool) -> np.ndarray:
    """First place in each range ``[low, high)`` whose value is not below (or, ``after``, above) the wanted one."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        found = values[middle]
        right = found <= wanted[open_] if after else found < wanted[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    return low


def _matches(words: Words, tests: ItemSuffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (places in the text, the test suffix found at each) for one length."""
    depth = tests.words.shape[1]
    left = words.left_in_text()
    keys = window_hashes(words.hashes, depth)
    near = np.searchsorted(tests.keys, keys)
    near[near == len(tests.keys)] = 0
    # Only suffixes that begin like some test suffix can match one, so only they are sorted.
    starts = np.flatnonzero((tests.keys[near] == keys) & (left[: len(keys)] >= depth))
    if len(starts):
        suffixes = suffix_array(words, depth, starts)
        low, high = search(words, suffixes, tests.words)
        found = high - low
        order = np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found) + np.arange(found.sum())
        yield suffixes[order], np.repeat(np.arange(len(found)), found)


def _spans(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"start": int(a), "length": int(b - a)} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """Find benchmark text in every document.

    Words are runs of letters and digits with A-Z lower-cased. A benchmark item
    occurs where ``window`` of its consecutive words do, or all of them if it has
    fewer. Returns ``row`` (the ``keep`` columns), ``n_words``, ``n_hit`` (words
    inside an occurrence), ``items`` (sorted ids of the items found), ``spans``
    (longest matched runs, in words) and ``contaminated`` (hits in 5 % of the
    words or more).

    Null and empty texts have no words and are never contaminated; so is every
    document when the benchmark is empty. Items with equal ids count once, a null
    id reads as the empty string.
    """
    context = docs.sparkSession.sparkContext
    parts = [
        context.broadcast([tuple(group) for group in item_suffixes(texts, ids, window)])
        for ids, texts in _benchmark_parts(benchmark)
    ]

    def work(column: pa.Array) -> list[pa.Array]:
        words = split_words(as_texts(column), FOLDED)
        n_words = np.diff(words.bounds)
        text_of_word = words.text_of_word()
        change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in range(len(column))]
        for part in parts:
            for tests in map(ItemSuffixes._make, part.value):
                for places, which in _matches(words, tests):
                    np.add.at(change, places, 1)
                    np.add.at(change, places + tests.words.shape[1], -1)
                    pairs = np.unique(np.stack([text_of_word[places], which], axis=1), axis=0)
                    for text, suffix in pairs:
                        items[text].update(tests.items[tests.bounds[suffix] : tests.bounds[suffix + 1]])
        covered = np.cumsum(change[:-1]) > 0
        n_hit = np.bincount(text_of_word[covered], minlength=len(column))
        spans = [
            _spans(covered[words.bounds[i] : words.bounds[i + 1]]) if n_hit[i] else [] for i in range(len(column))
        ]
        return [
            pa.array(n_words, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array([sorted(found) for found in items], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
            pa.array((n_hit > 0) & (100 * n_hit >= LEAST_HIT_PERCENT * n_words), pa.bool_()),
        ]

    return map_texts(docs, keep, FINDINGS, work)


def _benchmark_parts(benchmark: DataFrame) -> Iterator[tuple[list[str], pa.Array]]:
    """Read the benchmark in parts of about ``PART_WORDS`` words."""
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    ids, texts, size = [], [], 0
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += text.count(" ") + 1
        if size >= PART_WORDS:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.string())


def contamination_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of ``folder`` by its benchmark, with a digest of the items found."""
    found = find_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"), ["doc_id"]
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
