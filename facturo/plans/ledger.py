"""Written ledger tables: full atomic replacement, incremental merge and the close of a fiscal year.

A merge writes only the fiscal years (``range``) it touches, as a new increment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.operators.dedupe import keep_last
from facturo.operators.upsert import upsert
from facturo.sources.increments import increment_numbers, read_increments, write_increment
from facturo.sources.schemas import LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from facturo.sources.tables import (
    free_version,
    inputs_digest,
    is_unchanged,
    live_version_path,
    publish_version,
    read_replaced_table,
    replace_table,
    table_order,
)

FISCAL_YEAR = "range"


def write_ledger(ledger: DataFrame, path: str, inputs: str = "") -> DataFrame:
    """Publish ``ledger`` as the new version of the table at ``path`` and return it.

    With ``inputs``, a digest of what the ledger is made from, nothing is written when
    the live version was made from the same.

    The new version becomes visible in one step once fully written, so a reader
    never sees a mix of the old and new ledger, a run stopped midway leaves the
    old one live, and running again on the same inputs publishes identical rows.
    """
    replace_table(ledger.select(*LEDGER_COLUMNS), path, inputs=inputs)
    return read_ledger(ledger.sparkSession, path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The live version of a ledger published with :func:`write_ledger`."""
    return read_replaced_table(spark, path, LEDGER)


def merge_into_ledger(spark: SparkSession, path: str, history: DataFrame, current: DataFrame) -> DataFrame:
    """Merge the current period into the ledger table at ``path`` and return the table.

    The first run seeds the table from ``history`` (which must carry its table
    position), collapsing repeated keys to their last line. Each run then upserts
    the current rows over the stored rows of their fiscal years and writes those
    years as a new increment; other years are neither read nor written. A run
    stopped at any point leaves the table as it was, and running again on the same
    input gives the same rows.
    """
    if not increment_numbers(spark, path):
        write_increment(keep_last(history, list(LEDGER_KEY), table_order()).select(*LEDGER_COLUMNS), path, 0)
    stored = read_increments(spark, path, LEDGER, (FISCAL_YEAR,))
    cur = current.select(*LEDGER_COLUMNS)
    touched = cur.select(F.col(FISCAL_YEAR).alias("_touched")).distinct()
    affected = stored.join(touched, F.col(FISCAL_YEAR).eqNullSafe(F.col("_touched")), "left_semi")
    merged = upsert(affected, cur, LEDGER_KEY, columns=LEDGER_COLUMNS)
    write_increment(merged, path, increment_numbers(spark, path)[-1] + 1)
    return read_increments(spark, path, LEDGER, (FISCAL_YEAR,))


def close_fiscal_year(ledger: DataFrame, opened: DataFrame, path: str) -> DataFrame:
    """Freeze ``ledger`` as the new history and start the next year's ledger on top of it.

    ``opened`` has the rows of the new fiscal year, which replace history rows with
    their key. The frozen history and the new ledger are two tables of one version
    below ``path`` and become visible together, so a reader never combines a new
    history with an old ledger, and a run stopped at any point closes nothing.
    Closing again on the same inputs writes nothing. Returns the new ledger.
    """
    spark = ledger.sparkSession
    inputs = inputs_digest(ledger, opened)
    if not is_unchanged(spark, path, inputs):
        version = free_version(spark, path)
        ledger.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{path}/{version}/history")
        history = spark.read.schema(LEDGER).parquet(f"{path}/{version}/history")
        merged = upsert(history, opened.select(*LEDGER_COLUMNS), LEDGER_KEY, columns=LEDGER_COLUMNS)
        merged.write.mode("overwrite").parquet(f"{path}/{version}/ledger")
        publish_version(spark, path, version, inputs)
    return spark.read.schema(LEDGER).parquet(f"{live_version_path(spark, path)}/ledger")
