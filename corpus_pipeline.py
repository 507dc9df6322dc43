"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of ``documents``. Between stages the rows are written to the
shared folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.llm.decontamination import find_contamination
from facturo.llm.near_duplicates import one_of_each_class
from facturo.llm.packing import pack_documents
from facturo.llm.quality_rules import good_quality
from facturo.llm.secrets import presumed_findings, scan_secrets
from facturo.llm.tables import read_corpus, saved
from facturo.llm.tokens import read_vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_quality(docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of copies and near copies."""
    return one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that benchmark text takes up to 5 % or more."""
    found = find_contamination(docs, read_corpus(spark, folder, "benchmark"), docs.columns)
    return found.where(~F.col("contaminated")).select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; no document is dropped."""
    scanned = scan_secrets(docs, presumed_findings(docs)).select("row.*", F.col("redacted").alias("_redacted"))
    changed = {"text": F.col("_redacted"), "n_chars": F.length("_redacted").cast("long")}
    return scanned.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place their pieces, with their ids, in training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_contaminated),
    ("secret removal", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
