"""Saved CRM listing responses (JSON bodies with a ``data`` array of organisations).

Each file is one saved response. Reading them yields the same shape as the
``crm_pages`` collection — one row per page with its records — so the CRM jobs
run unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "data array<map<string,string>>"


def read_crm_responses(spark: SparkSession, path: str) -> DataFrame:
    """Pages from saved JSON responses: page id, fetch time and records.

    A response body is one JSON document that may span lines, so each file is
    one task. The page id is a stable hash of the file path and the fetch time
    the file's modification time; record values are kept as text (numbers and
    nested objects as their JSON text).
    """
    raw = spark.read.schema(RESPONSE_SCHEMA).option("multiLine", True).json(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.coalesce(F.col("data"), F.array().cast("array<map<string,string>>")).alias("data"),
    )
