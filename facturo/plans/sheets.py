"""The ledger in reading order, cut into numbered sheets that a spreadsheet can open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.plans.consumption import CONSUMPTION_LEDGER_SQL
from facturo.sources.delimited import write_delimited
from facturo.sources.schemas import LEDGER_COLUMNS, LEDGER_KEY
from facturo.sources.tables import free_version, publish_version, reliable_copy

SHEET_ROWS = 50_000

# Reference SQL (DuckDB) for the ledger in reading order.
PAGED_LEDGER_SQL = f"""
SELECT CAST((position - 1) // {SHEET_ROWS} + 1 AS INTEGER) AS sheet, *
FROM (
  SELECT row_number() OVER (ORDER BY {", ".join(f'"{c}" ASC NULLS LAST' for c in LEDGER_KEY)}) AS position, *
  FROM ({CONSUMPTION_LEDGER_SQL}) l
) AS numbered
"""


def numbered_rows(df: DataFrame, key: tuple[str, ...], sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """``df`` ordered by ``key`` (binary text order, nulls last) with ``sheet`` and ``position``, both from 1.

    Rows are sorted by ranges, each in a task of its own, and numbered there; only
    the ranges' row counts are added up in one place.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in key])
    # The id holds the number of the range in its upper bits and the row's place in the lower 33.
    placed = reliable_copy(ordered.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    before = F.sum("rows").over(Window.orderBy("_range")) - F.col("rows")
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("rows")).select("_range", before.alias("_start"))
    position = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    sheet = F.floor((F.col("position") - 1) / sheet_rows).cast("int") + 1
    numbered = placed.join(starts, "_range").withColumn("position", position)
    return numbered.select(sheet.alias("sheet"), "position", *df.columns)


def publish_sheets(ledger: DataFrame, path: str, sheet_rows: int = SHEET_ROWS) -> DataFrame:
    """Write the ledger as one delimited text file for each sheet and return its numbered rows.

    The sheets lie in folders ``sheet=1``, ``sheet=2`` and so on of a new version below
    ``path``, which replaces the one before in one step: no sheet of an older, longer
    ledger is left among them.
    """
    spark = ledger.sparkSession
    numbered = numbered_rows(ledger.select(*LEDGER_COLUMNS), LEDGER_KEY, sheet_rows)
    version = free_version(spark, path)
    sheets = numbered.repartition("sheet").sortWithinPartitions("sheet", "position").drop("position")
    write_delimited(sheets, f"{path}/{version}", partition_by=("sheet",))
    publish_version(spark, path, version)
    return numbered
