"""Quality classifier: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over character n-grams.
Counts, continuation counts and back-off weights are tables joined by n-gram, so
no task holds the model. Texts are never shuffled either: they are written once in
numbered slices of neighbouring rows, and only ids and n-grams go through joins.
A slice learns which of its documents are trusted, asks for its distinct n-grams,
and reads back their probabilities to add them up for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.files import file_system
from facturo.llm.tables import read_corpus, saved, shared_folder
from facturo.llm.words import as_texts, text_slices

ORDER = 4
CHARACTERS = 4093
BITS = 12
SLICE_ROWS_BITS = 11
SLICE_BYTES = 1 << 22
KEPT_QUANTILE = 0.995
_NO_LANGUAGE = ""


def gram_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character, as one number, and where each text begins.

    Characters before a text's first read as 0. Characters beyond the first 4092 share numbers.
    """
    texts = as_texts(column)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    bounds = begins[texts.bounds]
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype="<u4")
    characters = 1 + points.astype(np.int64) % (CHARACTERS - 1)
    codes = characters.copy()
    for back in range(1, ORDER):
        codes[back:] |= characters[:-back] << (BITS * back)
    for place in range(ORDER - 1):
        near_start = bounds[:-1][np.diff(bounds) > place] + place
        codes[near_start] &= (1 << (BITS * (place + 1))) - 1
    return codes, bounds


def in_slices(docs: DataFrame) -> DataFrame:
    """Write ``doc_id``, ``text`` and ``lang`` once, with the number of the slice each row belongs to.

    The number is stored with the row, so it stays the same however later scans are split.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(_NO_LANGUAGE)).alias("lang")
    number = F.shiftright(F.monotonically_increasing_id(), SLICE_ROWS_BITS).alias("slice")
    return saved(docs.select("doc_id", F.col("text").cast("string"), lang, number), "sliced-texts")


def slice_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Cut batches where the slice changes, and again where the text gets long."""
    for batch in batches:
        numbers = batch.column("slice").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(batch)]
        for first, last in pairwise(edges):
            for part in text_slices(batch.slice(first, last - first), "text", SLICE_BYTES):
                yield int(numbers[first]), part


def write_by_slice(rows: DataFrame, purpose: str) -> str:
    """Write ``rows`` to a new shared folder with one folder per slice; return its path."""
    folder = shared_folder(rows.sparkSession, purpose)
    rows.repartition("slice").write.partitionBy("slice").option("compression", "zstd").parquet(folder)
    return folder


def read_slice(folder: str, number: int) -> pa.Table | None:
    """What :func:`write_by_slice` wrote for one slice; None when it has no rows."""
    system, path = file_system(f"{folder}/slice={number}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return pq.read_table(path, filesystem=system, partitioning=None)


def count_grams(sliced: DataFrame, trusted: DataFrame) -> DataFrame:
    """Count every n-gram of the texts whose ``doc_id`` is in ``trusted``: ``gram``, ``n``."""
    chosen = write_by_slice(sliced.select("slice", "doc_id").join(trusted, "doc_id", "left_semi"), "trusted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in slice_parts(batches):
            ids = read_slice(chosen, number)
            if ids is None:
                continue
            ids = ids["doc_id"].combine_chunks().cast(part.column("doc_id").type)
            texts = part.column("text").filter(pc.is_in(part.column("doc_id"), value_set=ids))
            grams, counts = np.unique(gram_codes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], names=["gram", "n"])

    return sliced.mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    seen = {row["n"]: row["count"] for row in counts.where("n <= 4").groupBy("n").count().collect()}
    ones, twos, threes, fours = (max(1, seen.get(n, 0)) for n in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    raw = (1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos, 3 - 4 * share * fours / threes)
    return [min(max(value, 0.1), n - 0.1) for n, value in enumerate(raw, start=1)]


def _suffix(gram: str | Column, length: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << (BITS * length)) - 1))


def gram_probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Probability of the last character of every ``wanted`` gram: ``gram``, ``p``.

    Below the highest order, a gram counts the different characters seen before it.
    """
    orders = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        longer = orders[length + 1].groupBy(_suffix("gram", length).alias("gram"))
        orders[length] = saved(longer.agg(F.count(F.lit(1)).alias("n")), f"order-{length}")
    lower = None
    for length in range(1, ORDER + 1):
        known = orders[length]
        one, two, more = discounts(known)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.shiftright("gram", BITS).alias("context")
        totals = known.groupBy(context).agg(F.sum("n").alias("total"), F.sum(discount).alias("left"))
        asked = wanted.select(_suffix("gram", length).alias("gram")).distinct()
        found = (
            asked.join(known.select("gram", (F.col("n") - discount).alias("own")), "gram", "left")
            .withColumn("context", context)
            .join(totals, "context", "left")
        )
        if lower is None:
            found = found.withColumn("below", F.lit(1.0 / CHARACTERS))
        else:
            found = found.withColumn("suffix", _suffix("gram", length - 1)).join(
                lower.toDF("suffix", "below"), "suffix"
            )
        mixture = (F.coalesce("own", F.lit(0.0)) + F.col("left") * F.col("below")) / F.col("total")
        lower = found.select("gram", F.coalesce(mixture, "below").alias("p"))
    return lower


def perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity of every text of ``docs`` under a model of those whose ``doc_id`` is in ``trusted``.

    Returns ``doc_id``, ``lang`` (null reads as the empty string) and
    ``perplexity``, null for null and empty texts.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    sliced = in_slices(docs)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in slice_parts(batches):
            grams = np.unique(gram_codes(part.column("text"))[0])
            numbers = np.full(len(grams), number)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(grams)], names=["slice", "gram"])

    counts = saved(count_grams(sliced, trusted), "counts")
    asked = saved(sliced.mapInArrow(ask, "slice bigint, gram bigint"), "asked")
    answers = gram_probabilities(counts, saved(asked.select("gram").distinct(), "grams"))
    # The answers grow with the corpus, so they are merged rather than broadcast.
    told = write_by_slice(
        asked.join(answers.hint("merge"), "gram").select("slice", "gram", F.log("p").cast("float").alias("log_p")), "answers"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in slice_parts(batches):
            codes, bounds = gram_codes(part.column("text"))
            lengths = np.diff(bounds)
            totals = np.full(len(part), np.nan)
            filled = np.flatnonzero(lengths)
            if len(filled):
                table = read_slice(told, number).sort_by("gram")
                logs = table["log_p"].to_numpy()[np.searchsorted(table["gram"].to_numpy(), codes)]
                totals[filled] = np.add.reduceat(logs, bounds[filled], dtype=np.float64) / lengths[filled]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("lang"), pa.array(np.exp(-totals), from_pandas=True)],
                names=["doc_id", "lang", "perplexity"],
            )

    return sliced.mapInArrow(score, f"doc_id {kind}, lang string, perplexity double")


def classify_quality(docs: DataFrame, labels: DataFrame, quantile: float = KEPT_QUANTILE) -> DataFrame:
    """Keep the documents whose text looks like trusted text of their language.

    Trusted are the documents with ``quality`` 1 in ``labels``. A language's
    threshold is the ``quantile`` of its trusted documents' perplexities; a
    language without trusted documents has none and is kept. Returns ``doc_id``,
    ``lang``, ``perplexity``, ``threshold`` and ``kept``; null and empty texts are
    not kept.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    scored = saved(perplexities(docs, good), "perplexities")
    thresholds = (
        scored.join(good, "doc_id", "left_semi")
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
    )
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scored.join(thresholds, "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold", kept.alias("kept")
    )


def quality_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict for every document of ``folder``."""
    return classify_quality(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels"))
