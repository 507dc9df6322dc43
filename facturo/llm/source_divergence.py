"""Source divergence audit: how far each source's vocabulary is from the others' in its language.

Every source of a language gives each term a share of its words, smoothed by one
occurrence. Two sources are as far apart as the squared differences of these
shares, relative to the other's share and summed over the vocabulary. The terms
that a source uses more than its language does explain where it stands out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from facturo.llm.packed_terms import count_terms
from facturo.llm.tables import read_corpus, saved
from facturo.llm.words import as_texts, find_runs, text_slices

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
SLICE_BYTES = 8 << 20
BLOCK_TERMS = 20_000

# Letters of a term by byte value, A to Z lower-cased; 0 separates terms.
LETTERS = np.array(
    [b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0 for b in range(256)], dtype=np.uint8
)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term: ``lang``, ``source``, ``term``, ``n``, ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                texts = as_texts(part.column("text"))
                symbols = LETTERS[texts.data]
                starts, ends, bounds = find_runs(texts, symbols != 0)
                owners = np.repeat(np.arange(len(part)), np.diff(bounds))
                group = part.column("group").dictionary_encode()
                groups = group.indices.to_numpy()
                for terms, term, owner, count in count_terms(symbols, starts, ends, owners):
                    pairs, at = np.unique(term * len(group.dictionary) + groups[owner], return_inverse=True)
                    n = np.bincount(at, weights=count).astype(np.int64)
                    chosen = group.dictionary.take(pa.array(pairs % len(group.dictionary)))
                    yield pa.RecordBatch.from_arrays(
                        [
                            chosen,
                            terms.take(pa.array(pairs // len(group.dictionary))),
                            pa.array(n),
                            pa.array(np.bincount(at), pa.int64()),
                        ],
                        names=["group", "term", "n", "docs"],
                    )

    groups = docs.select("lang", "source").distinct().select("lang", "source", _group().alias("group"))
    rows = docs.select(_group().alias("group"), "text").mapInArrow(run, "group bigint, term string, n bigint, docs bigint")
    counted = rows.groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return counted.join(groups, "group").select("lang", "source", "term", "n", "docs")


def _group() -> Column:
    return F.xxhash64("lang", "source")


def smoothed_share(count: str, total: str, terms: str) -> Column:
    """Billionths of a group's ``total`` that a term with ``count`` has, one occurrence added to every term."""
    return F.expr(f"1 + cast({SCALE} as decimal(10)) * cast({count} + 1 as decimal(19)) div ({total} + {terms})")


def pair_values(measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language: ``lang``, ``source``, ``item``, ``value``.

    The vocabulary is dealt into blocks; each adds up its terms for all pairs of sources.
    """

    def run(key: tuple, terms: pa.Table, group: pa.Table) -> pa.Table:
        names, absent = group["source"].combine_chunks(), group["absent"].to_numpy()
        found = terms["term"].combine_chunks().dictionary_encode()
        shares = np.tile(absent, (len(found.dictionary), 1))
        places = pa.compute.index_in(terms["source"].combine_chunks(), names).to_numpy()
        shares[found.indices.to_numpy(), places] = terms["p"].to_numpy()
        values = [((shares[:, [i]] - shares) ** 2 // shares).sum(axis=0) for i in range(len(names))]
        one, other = np.divmod(np.arange(len(names) ** 2), len(names))
        return pa.table(
            {
                "lang": pa.repeat(key[0], len(one)).cast(pa.string()),
                "source": names.take(pa.array(one)),
                "item": names.take(pa.array(other)),
                "value": pa.array(np.concatenate(values) if values else [], pa.int64()),
            }
        )

    blocks = F.ceil(F.col("terms") / BLOCK_TERMS).cast("long")
    dealt = measured.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    known = sources.where("terms > 0").select(
        "lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block")
    )
    summed = dealt.groupBy("lang", "block").cogroup(known.groupBy("lang", "block"))
    parts = summed.applyInArrow(run, "lang string, source string, item string, value bigint")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of every language by their terms.

    Terms are runs of letters, every character beyond ASCII being one, with A to Z
    lower-cased. A language keeps the terms that at least three of its documents
    have. A share is ``p = 1 + floor(10^9 * (count + 1) / (N + V))``: ``N`` are the
    group's occurrences of kept terms and ``V`` the number of kept terms. The
    divergence of ``p`` from ``q`` is ``floor((p - q)^2 / q)``, all in whole numbers.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1,
    by falling value, then by item). Part ``pair`` has every other source of the
    language with the divergence summed over all kept terms, 0 if there are none.
    Part ``term`` has the ``top_terms`` terms of the source that diverge most
    upwards from the language. Null texts have no terms, and a null language or
    source is ''. Every row counts as a document, also a repeated one; other
    columns play no part. No documents give no rows.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = saved(
        term_counts(texts)
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
        .drop("docs"),
        "kept-terms",
    )
    each = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("by_source"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = saved(
        texts.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.when(F.col("terms") > 0, smoothed_share("0", "total", "terms"))),
        "sources",
    )
    measured = each.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        "terms",
        smoothed_share("n", "total", "terms").alias("p"),
        smoothed_share("lang_n", "lang_total", "terms").alias("q"),
    )

    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    valued = pairs.where(F.col("source") != F.col("item")).join(
        pair_values(measured, sources), ["lang", "source", "item"], "left"
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    other = valued.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    above = measured.where(F.col("p") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")
    )
    ranked = above.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    return other.withColumn("rank", F.row_number().over(by_value)).unionByName(ranked)


def source_divergence_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the documents of ``folder``."""
    return source_divergence(read_corpus(spark, folder, "documents"))
