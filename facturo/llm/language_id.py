"""Language identification with error-correcting output codes.

Every learned language gets a binary codeword. One binary classifier per bit,
built on byte n-gram counts, predicts that bit for a text; the text gets the
language whose codeword costs the least under the classifiers' weighted losses.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from facturo.llm.tables import read_corpus
from facturo.llm.words import FOLDED, Texts, as_texts, map_texts, text_slices

BUCKETS = 1 << 15
UNDETERMINED = "und"
AMBIGUOUS_BELOW = 0.6
SHARPNESS = 8.0
CERTAINTY = 2.0

PREDICTION = StructType(
    [
        StructField("lang_pred", StringType()),
        StructField("score", DoubleType()),
        StructField("ambiguous", BooleanType()),
    ]
)


class Codebook(NamedTuple):
    """Languages, their codewords of -1 and 1, each bit's n-gram weights and each bit's reliability."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def trigram_buckets(texts: Texts) -> np.ndarray:
    """Bucket of the byte trigram that ends at each byte: letters folded to lower case, the rest to a space."""
    folded = FOLDED[texts.data].astype(np.uint32)
    folded[(folded >= 0x30) & (folded <= 0x39)] = 0
    # In UTF-8, capital Latin letters with accents follow 0xC3 and lie 32 below the small ones.
    accented = np.zeros(len(folded), dtype=bool)
    accented[1:] = (folded[:-1] == 0xC3) & (folded[1:] >= 0x80) & (folded[1:] <= 0x9E)
    folded[accented] += 32
    grams = folded.copy()
    grams[1:] |= folded[:-1] << 8
    grams[2:] |= folded[:-2] << 16
    grams[1:][folded[:-1] == 0] = 0  # says nothing but where a word ends or begins
    return ((grams * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """Count the trigrams of each language over all labelled texts: ``lang``, ``bucket``, ``n``.

    Each task adds up its own texts first, so what is shuffled depends on the
    number of tasks and languages, not on how many texts one language has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = as_texts(part.column("text"))
                buckets = trigram_buckets(texts)
                codes = part.column("lang").dictionary_encode()
                text_codes = codes.indices.to_numpy()
                code_of_byte = np.repeat(text_codes, np.diff(texts.bounds)).astype(np.int64)
                counts = np.bincount(code_of_byte * BUCKETS + buckets, minlength=len(codes.dictionary) * BUCKETS)
                for lang, row in zip(codes.dictionary.to_pylist(), counts.reshape(-1, BUCKETS), strict=True):
                    totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(row[seen], pa.int64())],
                names=["lang", "bucket", "n"],
            )

    counted = labelled.select("lang", "text").mapInArrow(run, "lang string, bucket bigint, n bigint")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def codewords(n_languages: int, seed: int = 7) -> np.ndarray:
    """Draw codewords that differ in many bits; every bit separates some languages."""
    if n_languages == 1:
        return np.ones((1, 1))
    bits = 6 + 3 * int(np.ceil(np.log2(n_languages)))
    random = np.random.default_rng(seed)
    best, best_distance = None, -1
    for _ in range(200):
        drawn = random.choice([-1.0, 1.0], size=(n_languages, bits))
        drawn[0, np.abs(drawn.sum(axis=0)) == n_languages] *= -1
        agreement = drawn @ drawn.T - 2 * bits * np.eye(n_languages)
        distance = (bits - agreement.max()) / 2
        if distance > best_distance:
            best, best_distance = drawn, distance
    return best


def learn(labelled: DataFrame) -> Codebook | None:
    """Build the bit classifiers from every labelled text; None when there is none.

    The counts that reach the Spark driver have at most ``BUCKETS`` rows for each language.
    """
    counts = count_trigrams(labelled).toPandas()
    if counts.empty:
        return None
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.1)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((BUCKETS, codes.shape[1]), dtype=np.float32)
    reliability = np.ones(codes.shape[1])
    if len(languages) > 1:
        for bit, column in enumerate(codes.T):
            ones, zeros = shares[column > 0].mean(axis=0), shares[column < 0].mean(axis=0)
            weights[1:, bit] = (np.log(ones) - np.log(zeros))[1:]
            # How far apart the classifier holds the two sides, for the language it separates least.
            reliability[bit] = max(0.05, np.min(column * (shares @ weights[:, bit])))
        reliability /= reliability.sum()
    return Codebook(languages, codes, weights, reliability)


def decode(margins: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest codeword of each row of margins and its share of belief."""
    agreement = margins[:, None, :] * book.codewords[None, :, :] * SHARPNESS
    losses = (np.logaddexp(0, -agreement) * book.reliability).sum(axis=2)
    belief = np.exp((losses.min(axis=1, keepdims=True) - losses) * CERTAINTY)
    belief /= belief.sum(axis=1, keepdims=True)
    best = losses.argmin(axis=1)
    return best, belief[np.arange(len(best)), best]


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """Predict the language of every text of ``docs`` from the texts and ``lang`` of ``labelled``.

    Returns ``row`` (the ``keep`` columns), ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous`` (a score below 0.6). A null text, a text without a letter and
    any text when nothing is labelled are ``und`` with score 0. Equal losses go to
    the language that sorts first.
    """
    book = learn(labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    shared = docs.sparkSession.sparkContext.broadcast(None if book is None else tuple(book))

    def work(column: pa.Array) -> list[pa.Array]:
        lettered = _has_letter(column)
        if shared.value is None:
            lettered[:] = False
        names = np.full(len(column), UNDETERMINED, dtype=object)
        scores = np.zeros(len(column))
        if lettered.any():
            model = Codebook._make(shared.value)
            texts = as_texts(column)
            picked = np.flatnonzero(lettered)
            best, score = decode(_margins(texts, model)[picked], model)
            names[picked] = np.array(model.languages, dtype=object)[best]
            scores[picked] = score
        return [
            pa.array(names, pa.string()),
            pa.array(scores, pa.float64()),
            pa.array(lettered & (scores < AMBIGUOUS_BELOW), pa.bool_()),
        ]

    return map_texts(docs, keep, PREDICTION, work)


def _margins(texts: Texts, book: Codebook) -> np.ndarray:
    """Mean weight of each text's trigrams for every bit."""
    buckets = trigram_buckets(texts)
    totals = np.zeros((len(texts.bounds), book.weights.shape[1]))
    lengths = np.diff(texts.bounds)
    filled = np.flatnonzero(lengths)
    for bit in range(book.weights.shape[1]):
        weight = np.ascontiguousarray(book.weights[:, bit])[buckets]
        totals[filled, bit] = np.add.reduceat(weight, texts.bounds[filled], dtype=np.float64)
    return totals[:-1] / np.maximum(lengths, 1)[:, None]


def _has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    texts = as_texts(column)
    plain = np.concatenate([[0], np.cumsum(((texts.data | 32) >= 0x61) & ((texts.data | 32) <= 0x7A))])
    found = np.diff(plain[texts.bounds]) > 0
    for i in np.flatnonzero(~found):
        text = column[int(i)].as_py()
        found[i] = text is not None and any(letter.isalpha() for letter in text)
    return found


def languages_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of ``folder``.

    A third of the documents, drawn by their id's checksum, is held out of
    learning, so accuracy on it is honest.
    """
    docs = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out), ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "ambiguous").withColumn("held_out", held_out)
