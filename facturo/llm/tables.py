"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from facturo.sources.tables import ensure_checkpoint_dir, table_path


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one corpus table (``documents``, ``pages``, ``benchmark``, ...) of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder, unique to this call, below the session's checkpoint folder.

    Every executor and the Spark driver see that folder, so what a task writes
    there outlives the executor that wrote it.
    """
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Lineage ends here: a lost executor costs a reread of its files, not the work
    that produced them.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
