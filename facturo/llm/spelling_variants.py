"""Spelling variant grouping with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Words are cut into grams: a pair of letters that many words have is
one gram, any other letter is a gram of its own, so that every gram tells about
equally much. Each word is cut twice, from its start and from its end, because one
edit leaves the grams before it and the grams after it as they were.

For every place where a word may be edited, its unaffected grams are known. A near
word has all of them, so instead of merging the lists of these grams one by one,
words meet under all unaffected grams together, and the pair is then verified.

The joins ask for a sort-merge join: the saved words are small as files, but an index
of their grams is hundreds of times larger, too large to broadcast.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.packed_terms import count_terms
from facturo.llm.tables import read_corpus, saved
from facturo.llm.words import as_texts, find_runs, text_slices

LEAST_LETTERS = 6
LEAST_COUNT = 5
FORM_RATIO = 5
SLIP_EVERY = 199
SLICE_BYTES = 8 << 20
FREQUENT_SHARE = 1 / 100

# First byte of the two that make a letter from U+00C0 to U+00FF.
_ACCENTED = 0xC3
_lower = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)
_letters = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b == _ACCENTED for b in range(256)])


def text_checksums(prefixes: list[bytes], owners: np.ndarray, terms: list[bytes], term: np.ndarray) -> np.ndarray:
    """CRC-32 of ``prefixes[owner] + terms[term]`` for each pair of numbers.

    The checksum of two joined texts is that of the second, combined with that of
    the first carried over as many zero bytes; both parts are computed once.
    """
    sizes = np.array([len(t) for t in terms], dtype=np.int64)
    width = int(sizes.max(initial=0)) + 1
    places, at = np.unique(owners * width + sizes[term], return_inverse=True)
    carried = np.empty(len(places), dtype=np.uint32)
    started = [zlib.crc32(p) for p in prefixes]
    for i, place in enumerate(places.tolist()):
        owner, size = divmod(place, width)
        zeros = bytes(size)
        carried[i] = zlib.crc32(zeros, started[owner]) ^ zlib.crc32(zeros)
    return carried[at] ^ np.array([zlib.crc32(t) for t in terms], dtype=np.uint32)[term]


def _counted(part: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Words of a slice of documents with their counts, slips of the pen included."""
    texts = as_texts(part.column("text"))
    inside = _letters[texts.data]
    inside[1:] |= texts.data[:-1] == _ACCENTED
    starts, ends, bounds = find_runs(texts, inside)
    owners = np.repeat(np.arange(len(part)), np.diff(bounds))
    prefixes = [f"{doc_id}:".encode() for doc_id in part.column("doc_id").to_pylist()]
    long_enough = ends - starts >= LEAST_LETTERS
    for terms, term, owner, count in count_terms(
        _lower[texts.data], starts[long_enough], ends[long_enough], owners[long_enough]
    ):
        letters = pc.utf8_length(terms).to_numpy()
        checksums = text_checksums(prefixes, owner, terms.cast(pa.binary()).to_pylist(), term)
        slipped = checksums % SLIP_EVERY == 0
        right = np.bincount(term, weights=np.where(slipped, 0, count), minlength=len(terms)).astype(np.int64)
        kept = np.flatnonzero((right > 0) & (letters >= LEAST_LETTERS))
        yield terms.take(pa.array(kept)), pa.array(right[kept])
        words, counts = [], []
        for i in np.flatnonzero(slipped).tolist():
            word = terms[term[i]].as_py()
            place = int(checksums[i]) % len(word)
            words.append(word[:place] + word[place + 1 :])
            counts.append(int(count[i]))
        yield pa.array(words, pa.string()), pa.array(counts, pa.int64())


def frequent_words(docs: DataFrame) -> DataFrame:
    """Words of the texts with enough letters and occurrences: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                for words, counts in _counted(part):
                    yield pa.RecordBatch.from_arrays([words, counts], names=["word", "n"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.col("text").cast("string"))
    counted = rows.mapInArrow(run, "word string, n bigint").where(F.length("word") >= LEAST_LETTERS)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def frequent_pairs(words: DataFrame, share: float = FREQUENT_SHARE) -> set[str]:
    """Pairs of letters that at least ``share`` of all words have; at most the square of the alphabet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in batch.column("word").to_pylist():
                found.update({word[i : i + 2] for i in range(len(word) - 1)})
            yield pa.RecordBatch.from_pydict({"pair": list(found), "n": pa.array(found.values(), pa.int64())})

    pairs = words.select("word").mapInArrow(run, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return {row.pair for row in pairs.where(F.col("n") >= share * words.count()).select("pair").collect()}


def gram_keys(word: str, frequent: set[str]) -> tuple[list[int], list[int]]:
    """Cut ``word`` into grams from its start; a gram's bounds depend on two letters.

    Returns for no gram, the first, the first two and so on how many letters they
    depend on, and a key of their text.
    """
    seen, keys, at = [0], [0], 0
    while at + 2 <= len(word):
        gram = word[at : at + 2] if word[at : at + 2] in frequent else word[at]
        seen.append(at + 2)
        keys.append(zlib.crc32(gram.encode(), keys[-1]))
        at += len(gram)
    return seen, keys


def unaffected_grams(word: str, frequent: set[str], reversed_frequent: set[str]) -> set[tuple[int, int]]:
    """For every possible edit, the length of the shorter word and a key of all grams that the edit leaves alone.

    Two near words have a key in common: the one of the edit between them.
    """
    size = len(word)
    seen_before, before = gram_keys(word, frequent)
    seen_after, after = gram_keys(word[::-1], reversed_frequent)
    found = set()
    for place in range(size + 1):
        start = before[bisect_right(seen_before, place) - 1] << 31
        found.add((size, start ^ after[bisect_right(seen_after, size - place) - 1]))
        if place < size:
            without = start ^ after[bisect_right(seen_after, size - place - 1) - 1]
            found |= {(size, without), (size - 1, without)}
    return found


def near_words(words: DataFrame) -> DataFrame:
    """Every two near words, once in each order: ``word``, ``n``, ``near``, ``near_n``."""
    frequent = frequent_pairs(words)
    reversed_frequent = {pair[::-1] for pair in frequent}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [unaffected_grams(word, frequent, reversed_frequent) for word in batch.column("word").to_pylist()]
            at = pa.array(np.repeat(np.arange(len(keys)), [len(found) for found in keys]))
            length, grams = np.array([key for found in keys for key in found], dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(at), batch.column("n").take(at), pa.array(length), pa.array(grams)],
                names=["word", "n", "length", "grams"],
            )

    index = words.mapInArrow(run, "word string, n bigint, length bigint, grams bigint")
    other = index.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "length", "grams")
    met = index.join(other.hint("merge"), ["length", "grams"]).where(F.col("word") < F.col("near"))
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    names = ("word", "n", "near", "near_n")
    turned = [F.col(c).alias(name) for c, name in zip(("near", "near_n", "word", "n"), names, strict=True)]
    both = F.array(F.struct(*names), F.struct(*turned))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` to its ``form``, that word's form and so on: ``word``, ``root``.

    Every form is more frequent than its word, so there are no circles. Each pass
    doubles the distance that has been followed.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(further.hint("merge"), "root", "left")
        moved = saved(followed.select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of the texts with the more frequent word that each is a variant of.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF, of which only
    A to Z are lower-cased, with at least six letters and five occurrences. Where the
    CRC-32 of ``<doc_id>:<word>`` is a multiple of 199, the document's occurrences
    lose one letter, as if misspelt, so that every corpus has variants to find.

    Returns ``word``, ``form`` (its most frequent near word if that is at least five
    times as frequent, the first in code-point order among equals; else null),
    ``root`` (the last of the forms that follow each other, or the word itself),
    ``n``, ``n_near`` and ``form_n``. Null and empty texts have no words, a null
    doc_id counts as '', a repeated row counts again, other columns play no part, and
    no documents give no rows.
    """
    words = saved(frequent_words(docs), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    formed = saved(
        words.join(near.hint("merge"), "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Group the spelling variants in the documents of ``folder``."""
    return spelling_variants(read_corpus(spark, folder, "documents"))
