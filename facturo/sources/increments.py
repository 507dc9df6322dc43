"""Tables that grow by increments and survive a stop at any point.

An increment is a numbered folder holding the full current value of every group
it touches. Stored increments are never changed, except that an unfinished or
replayed one is written again. A reader takes only finished increments and, for
each group, the newest one that holds it, so a run stopped while it writes leaves
the table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facturo.sources.tables import finished_folders

_FOLDER = "increment-"


def increment_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished increments of the table at ``path``, oldest first."""
    return sorted(int(name[len(_FOLDER) :]) for name in finished_folders(spark, path, _FOLDER))


def write_increment(rows: DataFrame, path: str, number: int) -> None:
    """Write ``rows`` as increment ``number``; writing the same number again replaces it."""
    rows.write.mode("overwrite").parquet(f"{path}/{_FOLDER}{number}")


def read_increments(spark: SparkSession, path: str, schema: StructType, group: tuple[str, ...]) -> DataFrame:
    """The table at ``path``: for each ``group`` (nulls equal), its rows in the newest increment that has it."""
    numbers = increment_numbers(spark, path)
    if not numbers:
        return spark.createDataFrame([], schema)
    files = spark.read.schema(schema).parquet(*[f"{path}/{_FOLDER}{n}" for n in numbers])
    number = F.regexp_extract(F.col("_metadata.file_path"), rf"/{_FOLDER}(\d+)/[^/]*$", 1).cast("bigint")
    rows = files.select("*", number.alias("_number"))
    newest = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.max("_number").alias("_newest"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    return rows.join(newest, same & (F.col("_number") == F.col("_newest"))).select(*schema.fieldNames())
