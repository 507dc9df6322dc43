"""Streaming jobs over the bill documents as they arrive.

Bills arrive in export order (roughly by last change), so a late bill can land
months after its calendar month. Every job here:

* de-duplicates documents by id across all batches with Spark's streaming
  de-duplication state (no watermark: a copy may arrive any time later, and no
  lateness bound may drop a bill), so each document counts once;
* keeps running totals in Spark's aggregation state and emits, per batch, the
  full current value of every group the batch touched (update mode); the
  consumption jobs keep totals per (billing id, month) and join the touched
  totals to the entities inside the batch, so raw bills of a hot entity are
  never funnelled through one join task;
* writes those rows as one increment per batch; readers take each group from the
  newest batch that touched it, so no stored row is ever rewritten.

Progress and state live in the checkpoint folder. A restart resumes from the
last committed batch; a replayed batch recomputes the same rows from the same
state and replaces its own increment, so nothing is counted twice or lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from facturo.functions.calendar import CURRENT_PERIOD_START, FISCAL_RANGES, fiscal_range, month_start
from facturo.functions.names import NAME_REPLACEMENTS, clean_company_name
from facturo.operators.aggregate import count_rows, money_sum
from facturo.operators.dedupe import keep_last
from facturo.operators.upsert import upsert
from facturo.plans.bills import LATE_SECONDS, validation_reason
from facturo.plans.consumption import (
    BILLED_TYPES,
    MONTHLY_COLUMNS,
    MONTHLY_KEY,
    conformed_consumption,
    entity_companies,
)
from facturo.sources.increments import increment_numbers, read_increments, write_increment
from facturo.sources.schemas import BILLS, LEDGER, LEDGER_COLUMNS, LEDGER_KEY
from facturo.sources.tables import ORDER_COLUMNS, reliable_copy, table_exists, table_order


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def bill_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bill documents read as a stream of Parquet files with the declared schema.

    The ids seen so far outgrow memory, so the session's streaming state is set to live in RocksDB.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    reader = spark.readStream.schema(BILLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, on_batch, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- Monthly consumption ------------------------------------------------------


def billing_month_updates(
    bills: DataFrame, since: dt.datetime = CURRENT_PERIOD_START, types=BILLED_TYPES
) -> DataFrame:
    """Streaming totals per (billing id, month); each batch emits the groups it touched.

    State holds one row per billing id and month (plus the ids seen), so a hot
    billing entity is pre-aggregated on the map side like any other.
    """
    docs = (
        bills.where(F.col("type").isin(list(types)) & (F.col("createdAt") >= F.lit(since)))
        .select("_id", "billingId", "createdAt", F.col("price.amount").alias("amount"))
        .dropDuplicates(["_id"])
        .where(F.col("billingId").isNotNull())
    )
    return docs.groupBy("billingId", month_start(F.col("createdAt")).alias("year_month")).agg(
        money_sum(F.col("amount")).alias("amount"), count_rows().alias("bills")
    )


def monthly_rows(updates: DataFrame, billings: DataFrame, societies: DataFrame, replacements=NAME_REPLACEMENTS) -> DataFrame:
    """Monthly consumption rows for the (billing id, month) totals in ``updates``.

    A monthly row depends only on its own billing id and month, so joining the
    touched totals to the entities and summing per monthly key gives the full,
    current value of every touched row — including the fan-out of a billing id
    shared by two entities.
    """
    entities = entity_companies(billings, societies).select(
        "billingId",
        "companyId",
        "raison",
        clean_company_name(F.col("companyName"), replacements).alias("societyName"),
    ).where(F.col("societyName").isNotNull() & F.col("raison").isNotNull())
    joined = updates.join(entities, "billingId", "inner")
    grouped = joined.groupBy(*MONTHLY_KEY).agg(
        money_sum(F.col("amount")).alias("totalAmount"), F.sum("bills").cast("bigint").alias("count")
    )
    return finish_monthly(grouped)


def finish_monthly(rows: DataFrame, ranges=FISCAL_RANGES) -> DataFrame:
    """Monthly consumption columns in order: month and year from year_month, and the fiscal year."""
    return rows.select(
        "societyName",
        "companyId",
        "raison",
        "year_month",
        F.month("year_month").alias("month"),
        F.year("year_month").alias("year"),
        "billingId",
        "totalAmount",
        "count",
        fiscal_range(F.col("year_month"), ranges).alias("range"),
    )


def streaming_monthly_consumption(
    bills: DataFrame, billings: DataFrame, societies: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Keep the monthly consumption table current from the bill stream; return the table."""
    spark = billings.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_increment(monthly_rows(batch, billings, societies), table, batch_id)

    run_until_caught_up(billing_month_updates(bills), on_batch, checkpoint)
    return _read_monthly(spark, table)


def _read_monthly(spark: SparkSession, table: str) -> DataFrame:
    return read_increments(spark, table, StructType([LEDGER[c] for c in MONTHLY_COLUMNS]), tuple(MONTHLY_KEY))


# --- Ledger upsert --------------------------------------------------------------


def streaming_ledger_upsert(
    bills: DataFrame,
    billings: DataFrame,
    societies: DataFrame,
    history: DataFrame,
    monthly_table: str,
    ledger_table: str,
    checkpoint: str,
) -> DataFrame:
    """Maintain the ledger from the bill stream, upserting each touched month over history.

    Each batch first writes its monthly rows, then rebuilds the months it touched from the full monthly
    rows and the history of those months: a regrouped row can change its
    company (and so its ledger key) when a new company's bill arrives, and the
    history row it had displaced must come back. Regrouping never crosses a
    month, so rebuilding whole months is exact, and a batch writes only the
    months it touched. ``history`` must carry its table position.
    """
    spark = billings.sparkSession
    if not increment_numbers(spark, ledger_table):
        write_increment(keep_last(history, list(LEDGER_KEY), table_order()).select(*LEDGER_COLUMNS), ledger_table, 0)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = reliable_copy(monthly_rows(batch, billings, societies))
        write_increment(rows, monthly_table, batch_id)
        # At most one entry per calendar month: a small, bounded list.
        months = [r.year_month for r in rows.select("year_month").distinct().collect()]
        if not months:
            return
        in_months = F.col("year_month").isin(months)
        monthly = _read_monthly(spark, monthly_table).where(in_months)
        rebuilt = upsert(
            history.where(in_months),
            conformed_consumption(monthly).select(*LEDGER_COLUMNS),
            LEDGER_KEY,
            history_order=list(ORDER_COLUMNS),
            columns=LEDGER_COLUMNS,
        )
        # Increment 0 is the history.
        write_increment(rebuilt, ledger_table, batch_id + 1)

    run_until_caught_up(billing_month_updates(bills), on_batch, checkpoint)
    return read_increments(spark, ledger_table, LEDGER, ("year_month",))


# --- Validation -------------------------------------------------------------------


def streaming_bill_quarantine(bills: DataFrame, valid_table: str, quarantine_table: str, checkpoint: str) -> DataFrame:
    """Route each distinct streamed bill once, to the valid table or to quarantine with its reason.

    Each batch's output goes to its own ``batch=<id>`` folder, overwritten if
    the batch is replayed, so replays never duplicate rows.
    """
    spark = bills.sparkSession
    checked = bills.dropDuplicates(["_id"]).select(
        "_id",
        "billingId",
        "type",
        "createdAt",
        "updatedAt",
        F.col("price.amount").alias("amount"),
        validation_reason().alias("reason"),
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{valid_table}/batch={batch_id}"
        )
        batch.where(F.col("reason").isNotNull()).select("_id", "reason").write.mode("overwrite").parquet(
            f"{quarantine_table}/batch={batch_id}"
        )
        batch.unpersist()

    run_until_caught_up(checked, on_batch, checkpoint, output_mode="append")
    cols = ["_id", "billingId", "type", "createdAt", "updatedAt", "amount"]
    schema = checked.drop("reason").schema
    if not table_exists(spark, valid_table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(valid_table).select(*cols)


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    """Quarantined bill ids and reasons written by :func:`streaming_bill_quarantine`."""
    return spark.read.parquet(quarantine_table).select("_id", "reason")


# --- Daily totals and late arrivals -------------------------------------------------


def streaming_daily_billing(bills: DataFrame, table: str, checkpoint: str, types=BILLED_TYPES) -> DataFrame:
    """Daily bill count and amount per type, maintained from the stream."""
    spark = bills.sparkSession
    updates = (
        bills.where(F.col("type").isin(list(types)) & F.col("createdAt").isNotNull())
        .select("_id", "type", "createdAt", F.col("price.amount").alias("amount"))
        .dropDuplicates(["_id"])
        .groupBy(F.to_date("createdAt").alias("day"), "type")
        .agg(count_rows().alias("bills"), money_sum(F.col("amount")).alias("amount"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_increment(batch, table, batch_id)

    run_until_caught_up(updates, on_batch, checkpoint)
    return read_increments(spark, table, updates.schema, ("day", "type"))


def streaming_late_arrivals(bills: DataFrame, table: str, checkpoint: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Bills arriving more than ``late_seconds`` after creation, per arrival day (first arrival counts)."""
    spark = bills.sparkSession
    delay = F.unix_micros("updatedAt") - F.unix_micros("createdAt")
    updates = (
        bills.where(F.col("createdAt").isNotNull())
        .select("_id", "createdAt", "updatedAt", F.col("price.amount").alias("amount"))
        .dropDuplicates(["_id"])
        .where(delay > F.lit(late_seconds * 1_000_000))
        .groupBy(F.to_date("updatedAt").alias("arrival_day"))
        .agg(
            count_rows().alias("late_bills"),
            F.min("createdAt").alias("oldest_created_at"),
            money_sum(F.col("amount")).alias("amount"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_increment(batch, table, batch_id)

    run_until_caught_up(updates, on_batch, checkpoint)
    return read_increments(spark, table, updates.schema, ("arrival_day",))


# Reference SQL (DuckDB) for the final state of the daily and late-arrival streams, as test oracles.
STREAMING_DAILY_BILLING_SQL = """
WITH d AS (SELECT DISTINCT _id, type, createdAt, price.amount AS amount FROM bills
           WHERE type IN ('receipt', 'credit', 'unitary') AND createdAt IS NOT NULL)
SELECT CAST(timezone('UTC', createdAt) AS DATE) AS day, type, COUNT(*) AS bills,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount
FROM d GROUP BY 1, 2
"""

STREAMING_LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT _id, createdAt, updatedAt, price.amount AS amount FROM bills WHERE createdAt IS NOT NULL)
SELECT CAST(timezone('UTC', updatedAt) AS DATE) AS arrival_day, COUNT(*) AS late_bills,
       MIN(createdAt) AS oldest_created_at, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount
FROM d WHERE epoch_us(updatedAt) - epoch_us(createdAt) > CAST(2592000000000 AS BIGINT)
GROUP BY 1
"""
