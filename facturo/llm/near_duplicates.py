"""N-gram Jaccard join: a MinHash LSH forest proposes pairs, exact comparison decides.

Every distinct text gets one short MinHash signature per tree. Read from the
left, a tree's signatures form a prefix trie; texts below one node share a
prefix. Prefixes start at full length and are shortened until a pair at the
threshold is found with the wanted recall.

A group of near copies never turns into all its pairs. Texts are first compared
with one leader of their node; what that joins is one component. Only texts of a
node that are still in different components are then compared with each other,
so every similar pair that shares a node ends up in one class.

Links are counted when the classes are known: similar texts are in one class, so
each class is compared block against block, and a task adds up the links of each
text instead of returning pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.tables import read_corpus, saved
from facturo.llm.words import UNCHANGED, as_texts, mixed, split_words, text_slices, window_hashes
from facturo.operators.graph import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TREES = 24
LEVELS = 7
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 1 << 21


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Shorten the prefix until a pair at ``similarity`` meets in some tree with probability ``recall``."""
    length = LEVELS
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word runs and where each text's begin; a shorter text is one run."""
    words = split_words(as_texts(column), UNCHANGED)
    counts = np.diff(words.bounds)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    hashes = window_hashes(padded, SHINGLE_WORDS)
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        first, last = words.bounds[text], words.bounds[text + 1]
        hashes[first] = window_hashes(words.hashes[first:last], int(last - first))[0]
    starts_run = words.left_in_text() >= SHINGLE_WORDS
    starts_run[words.bounds[:-1][counts > 0]] = True
    return hashes[starts_run], np.concatenate([[0], np.cumsum(runs)])


def signatures(column: pa.Array) -> np.ndarray:
    """One 64-bit number per text and tree: a byte for each level, the first level highest."""
    hashes, bounds = shingles(column)
    filled = np.flatnonzero(np.diff(bounds))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    result = np.zeros((len(column), TREES), dtype=np.uint64)
    keys = mixed(np.arange(1, TREES * LEVELS + 1, dtype=np.uint64))
    factors, shifts = keys.astype(np.uint32) | np.uint32(1), (keys >> np.uint64(32)).astype(np.uint32)
    if len(filled):
        for i in range(TREES * LEVELS):
            value = low * factors[i]
            value ^= value >> np.uint32(15)
            value *= shifts[i] | np.uint32(1)
            least = mixed(np.minimum.reduceat(value, bounds[filled]).astype(np.uint64)) & np.uint64(0xFF)
            result[filled, i // LEVELS] |= least << np.uint64(8 * (LEVELS - 1 - i % LEVELS))
    return result


def _signed(docs: DataFrame) -> DataFrame:
    """Signatures of every text that has words: ``doc_id``, ``text_key``, ``trees``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = signatures(part.column("text")).view(np.int64)
                offsets = pa.array(np.arange(len(part) + 1) * TREES, pa.int32())
                trees = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), trees], names=["doc_id", "text_key", "trees"]
                )

    return _keyed(docs).mapInArrow(run, f"doc_id {kind}, text_key bigint, trees array<bigint>")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.where(text.rlike(r"[^\x20\x09-\x0D]")).select("doc_id", text.alias("text"), text_key(text))


def text_key(text) -> F.Column:
    """Key under which equal texts are one."""
    return F.xxhash64(text).alias("text_key")


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sorted distinct shingles of the ``wanted`` texts: ``text_key``, ``shingles``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes, bounds = shingles(part.column("text"))
                hashes = hashes.view(np.int64)
                sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), pa.array(sets, pa.list_(pa.int64()))], names=["text_key", "shingles"]
                )

    # Copies meet before the join, a partial step first, so a text with many copies is one row for each task.
    distinct = _keyed(docs).groupBy("text_key").agg(F.first("text").alias("text"))
    return distinct.join(wanted, "text_key", "left_semi").mapInArrow(run, "text_key bigint, shingles array<bigint>")


def _with_common(sets: DataFrame) -> DataFrame:
    """Count each text's shingles (``size``) and those that some other text has too (``common``)."""
    owners = sets.select("text_key", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = owners.agg(F.min("text_key").alias("text_key"), F.count(F.lit(1)).alias("n")).where("n = 1")
    sizes = sets.select("text_key", F.size("shingles").alias("size"))
    return sizes.join(alone.groupBy("text_key").agg(F.count(F.lit(1)).alias("own")), "text_key", "left").select(
        "text_key", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")
    )


def _can_reach(similarity: float, most: F.Column) -> F.Column:
    """Whether texts ``a`` and ``b`` could be similar when they share ``most`` shingles at the very most."""
    return most >= similarity * (F.col("size_a") + F.col("size_b") - most)


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Count the shingles that texts ``a`` and ``b`` share and compute their Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, similarity = [], []
            for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                left, right = a.values.to_numpy(), b.values.to_numpy()
                shared.append(len(np.intersect1d(left, right, assume_unique=True)))
                similarity.append(shared[-1] / (len(left) + len(right) - shared[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(similarity, pa.float64())],
                names=["a", "b", "shared", "similarity"],
            )

    both = pairs.select("a", "b").join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.mapInArrow(run, "a bigint, b bigint, shared bigint, similarity double")


def similar_texts(docs: DataFrame, signed: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Join the distinct texts of ``docs``: components (``node``, ``component``) and shingle sets."""
    shift = 8 * (LEVELS - prefix_length(similarity))
    texts = signed.groupBy("text_key").agg(F.first("trees").alias("trees"))
    nodes = texts.select("text_key", F.posexplode("trees").alias("tree", "value")).select(
        "text_key", F.xxhash64("tree", F.shiftrightunsigned("value", shift)).alias("node")
    )
    met = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    met = saved(nodes.join(met, "node"), "nodes")
    sets = saved(_shingle_sets(docs, met.select("text_key").distinct()), "shingles")

    # A text with too many shingles of its own is similar to none. Of the others, the
    # one with the fewest leads its node: near copies resemble their origin most.
    linkable = _with_common(sets).where(F.col("common") >= similarity * F.col("size"))
    members = saved(met.join(linkable, "text_key"), "members")
    rank = F.struct((F.col("common") / F.col("size")).alias("share"), "text_key", "size", "common")
    leaders = members.groupBy("node").agg(F.max(rank).alias("leader"))
    led = members.toDF("a", "node", "size_a", "common_a").join(
        leaders.select(
            "node",
            F.col("leader.text_key").alias("b"),
            F.col("leader.size").alias("size_b"),
            F.col("leader.common").alias("common_b"),
        ),
        "node",
    )
    possible = (F.col("a") != F.col("b")) & _can_reach(similarity, F.least("common_a", "common_b"))
    compared = saved(_compared(led.where(possible).select("a", "b").distinct(), sets), "compared")
    links = compared.where(F.col("similarity") >= similarity)
    parts = components(links)

    labelled = members.join(parts.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "node", "text_key", F.coalesce("component", "text_key").alias("component")
    )
    split = labelled.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = labelled.join(split.where("low < high").select("node"), "node", "left_semi")
    more = saved(joining_links(saved(apart, "apart"), sets, similarity), "links")
    return parts if more.isEmpty() else components(links.select("a", "b").unionByName(more)), sets


def joining_links(apart: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Find links between the components that meet in a node: ``a``, ``b``.

    A node's texts are compared block against block inside a task, which returns
    only links that join two components not yet joined by another: fewer than it
    has texts, however many of them are similar.
    """

    def run(group: pa.Table) -> pa.Table:
        keys, parts, blocks = (group[c].to_numpy() for c in ("text_key", "component", "block"))
        found = [part.values.to_numpy() for part in group["shingles"]]
        left, right = (np.flatnonzero(blocks == number) for number in (blocks.min(), blocks.max()))
        similar = similar_sets([found[i] for i in left], [found[i] for i in right], similarity)
        row, column = np.nonzero(similar & (parts[left][:, None] != parts[right]))
        _, first = np.unique(np.stack([parts[left][row], parts[right][column]]), axis=1, return_index=True)
        joined: dict[int, int] = {}
        links = []
        for i, j in zip(left[row[first]], right[column[first]], strict=True):
            one, other = _root(joined, parts[i]), _root(joined, parts[j])
            if one != other:
                joined[one] = other
                links.append((keys[i], keys[j]))
        return pa.table(dict(zip("ab", np.array(links, dtype=np.int64).reshape(-1, 2).T, strict=True)))

    met = _block_pairs(apart.join(sets, "text_key"), "node")
    return met.groupBy("node", "low", "high").applyInArrow(run, "a bigint, b bigint").distinct()


def _root(joined: dict[int, int], part: int) -> int:
    while part in joined:
        part = joined[part]
    return part


def _block_pairs(members: DataFrame, group: str) -> DataFrame:
    """Deal the texts of every ``group`` into blocks, and each block to all pairs of blocks that it is in.

    Groups of ``group``, ``low`` and ``high`` have a bounded size. Larger groups get
    larger blocks, so that a set is sent to fewer pairs than it has texts to be
    compared with.
    """
    n, total = F.count(F.lit(1)), F.sum(F.size("shingles"))
    wanted = F.greatest(F.least(n / BLOCK_TEXTS, F.sqrt(n) / 3), total / BLOCK_SHINGLES)
    dealt = members.groupBy(group).agg(F.ceil(wanted).alias("blocks"))
    placed = members.join(dealt, group).withColumn("block", F.pmod(F.xxhash64("text_key"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return placed.withColumn("other", other).select(
        *members.columns, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block"
    )


def similar_sets(block: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """Tell for every set of ``block`` (rows) and ``other`` (columns) whether they are similar."""
    owners = np.repeat(np.arange(len(other)), [len(found) for found in other])
    values = np.concatenate(other)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    sizes = np.bincount(owners, minlength=len(other))
    result = np.zeros((len(block), len(other)), dtype=bool)
    for row, wanted in enumerate(block):
        first = np.searchsorted(values, wanted, side="left")
        found = np.searchsorted(values, wanted, side="right") - first
        at = np.repeat(first - np.cumsum(found) + found, found) + np.arange(found.sum())
        shared = np.bincount(owners[at], minlength=len(other))
        result[row] = shared / (len(wanted) + sizes - shared) >= similarity
    return result


def count_links(parts: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Count the similar texts of every text in its component: ``text_key``, ``degree``.

    A component is dealt into blocks, and every two blocks meet in one task.
    """

    def run(group: pa.Table) -> pa.Table:
        keys, blocks = group["text_key"].to_numpy(), group["block"].to_numpy()
        found = [part.values.to_numpy() for part in group["shingles"]]
        left, right = (np.flatnonzero(blocks == number) for number in (blocks.min(), blocks.max()))
        similar = similar_sets([found[i] for i in left], [found[i] for i in right], similarity)
        degree = np.zeros(len(keys), dtype=np.int64)
        degree[left] = similar.sum(axis=1)
        if group["low"][0].as_py() == group["high"][0].as_py():
            degree -= 1  # every text is similar to itself
        elif blocks.min() == blocks.max():
            degree[:] = 0  # the other block is empty
        else:
            degree[right] = similar.sum(axis=0)
        return pa.table({"text_key": keys, "degree": degree})

    joined = parts.withColumnRenamed("node", "text_key").join(sets, "text_key")
    met = _block_pairs(joined, "component")
    counted = met.groupBy("component", "low", "high").applyInArrow(run, "text_key bigint, degree bigint")
    return counted.groupBy("text_key").agg(F.sum("degree").alias("degree"))


def jaccard_join(docs: DataFrame, similarity: float = SIMILARITY, with_links: bool = True) -> DataFrame:
    """Put every document into its class of copies and near copies.

    Two texts are linked when their sets of five-word runs have a Jaccard
    similarity of ``similarity`` or more (words are cut at white space and
    compared unchanged; a text of fewer words is one run). Links join texts to any depth.

    Returns per input row ``doc_id``, ``text_key``, ``class_key`` (the smallest
    text key of its class), ``class_id`` (the smallest doc_id of its class) and
    ``n_links``: the other copies of its text plus all different texts of its
    class that are linked to its text; null if not ``with_links``, which saves
    comparing whole classes. Null, empty and blank texts are linked to nothing:
    their keys are null and ``class_id`` is their own doc_id.
    """
    signed = saved(_signed(docs), "signatures")
    parts, sets = similar_texts(docs, signed, similarity)
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    classed = (
        texts.join(parts.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("class_key", F.coalesce("component", "text_key"))
    )
    n_links = F.lit(None).cast("long")
    if with_links:
        classed = classed.join(saved(count_links(parts, sets, similarity), "degrees"), "text_key", "left")
        n_links = F.col("copies") - 1 + F.coalesce("degree", F.lit(0))
    firsts = classed.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    known = saved(
        classed.join(firsts, "class_key").select("text_key", "class_key", "class_id", n_links.alias("n_links")),
        "classes",
    )
    text = F.col("text").cast("string")
    worded = F.when(text.rlike(r"[^\x20\x09-\x0D]"), text_key(text))
    return (
        docs.select("doc_id", worded.alias("text_key"))
        .join(known, "text_key", "left")
        .select(
            "doc_id",
            "text_key",
            "class_key",
            F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) if with_links else F.col("n_links")).alias("n_links"),
        )
    )


def one_of_each_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one row of every class of copies and near copies, with all its columns.

    It is a row of the class's smallest doc_id (ids first, then null). Null, empty
    and blank texts belong to no class and all stay.
    """
    classes = jaccard_join(docs.select("doc_id", "text"), similarity, with_links=False).where(F.col("class_key").isNotNull())
    chosen = classes.groupBy("class_key").agg(F.min_by("text_key", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("key"))
    text = F.col("row.text").cast("string")
    rows = docs.select(F.struct("*").alias("row"))
    worded = text.rlike(r"[^\x20\x09-\x0D]")
    # Copies of a chosen text meet after a partial step, one row for each task.
    texts = rows.where(worded).groupBy(text_key(text).alias("key")).agg(
        F.min_by("row", F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))).alias("row")
    )
    first = texts.join(chosen.select("key"), "key", "left_semi")
    return first.select("row.*").unionByName(rows.where(~F.coalesce(worded, F.lit(False))).select("row.*"))


def near_duplicates_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The class and number of links of every document of ``folder``."""
    return jaccard_join(read_corpus(spark, folder, "documents")).select("doc_id", "class_id", "n_links")
