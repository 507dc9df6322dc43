"""Releases: the published reports become visible together, and two releases can be compared."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.plans.reports import DESTINATIONS, publish_reports
from facturo.sources.delimited import read_text
from facturo.sources.tables import free_version, publish_version, published_versions

# Table inside a release that lists its destinations.
CONTENTS = "contents"

# Hexadecimal digits of SHA-256 that stand for a row: at 128 bits no two different rows are expected to share them.
DIGEST_HEX = 32


def publish_release(spark: SparkSession, reports: dict[str, DataFrame | None], root: str) -> DataFrame:
    """Publish all ``reports`` as one release below ``root`` and return what it holds.

    Readers follow a pointer that moves once every report is written, so they see the
    whole new release or the whole old one. A run that stops leaves the old release
    live; the next run writes over its remains. The latest two releases stay, and an
    older one is written over by the next. As whole copies of the reports stay, their
    text files are compressed (``.csv.gz``).
    """
    version = free_version(spark, root)
    contents = publish_reports(spark, reports, f"{root}/{version}", compression="gzip")
    contents.coalesce(1).write.mode("overwrite").parquet(f"{root}/{version}/{CONTENTS}")
    publish_version(spark, root, version)
    return spark.read.parquet(f"{root}/{version}/{CONTENTS}")


def release_contents(spark: SparkSession, release: str) -> list[str]:
    """Destinations of the release in the folder ``release``."""
    return [row.destination for row in spark.read.parquet(f"{release}/{CONTENTS}").select("destination").collect()]


def _published_rows(spark: SparkSession, release: str, side: str) -> list[DataFrame]:
    rows = []
    for destination in release_contents(spark, release):
        published = read_text(spark, f"{release}/{destination}", sep=",")
        values = F.to_json(F.array(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in published.columns]))
        digest = F.unhex(F.substring(F.sha2(values, 256), 1, DIGEST_HEX))
        counts = [F.lit(int(side == name)).cast("bigint").alias(name) for name in ("before", "after")]
        rows.append(published.select(F.lit(destination).alias("destination"), digest.alias("row"), *counts))
    return rows


def release_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the live release below ``root`` added and removed for every destination.

    Rows are equal when all their published values are; null and empty text are the
    same. Repeated rows count as often as they occur. Without an earlier release all
    rows are added. One aggregate counts each row on both sides, so no row is looked
    up in the other release. Rows meet by a digest of all their values, so that a wide
    report costs no more to compare than a narrow one.
    """
    after, *earlier = published_versions(spark, root)
    sides = _published_rows(spark, after, "after")
    for before in earlier:
        sides += _published_rows(spark, before, "before")
    counted = reduce(DataFrame.unionByName, sides).groupBy("destination", "row").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )
    more = F.col("after") - F.col("before")
    changes = counted.groupBy("destination").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
    )
    listed = {name for release in (after, *earlier) for name in release_contents(spark, release)}
    names = spark.createDataFrame([(name,) for name in DESTINATIONS if name in listed], "destination string")
    return names.join(changes, "destination", "left").na.fill(0)
