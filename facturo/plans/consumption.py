"""Monthly consumption per billing entity and the consumption ledger.

Consumption is the billed amount and the number of billed documents. Bills of
the billed types are summed per billing entity, company and calendar month,
labelled with their October-to-September fiscal year, regrouped per entity and
month, and upserted over the frozen history ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.calendar import (
    BACKFILL_START,
    CURRENT_PERIOD_START,
    FISCAL_RANGES,
    fiscal_month_label,
    fiscal_range,
    month_start,
    open_fiscal_range,
)
from facturo.functions.ids import object_id, strict_object_id
from facturo.functions.names import NAME_REPLACEMENTS, clean_company_name
from facturo.operators.aggregate import count_rows, money_sum
from facturo.operators.dedupe import distinct_documents
from facturo.operators.upsert import upsert
from facturo.sources.schemas import LEDGER_COLUMNS, LEDGER_KEY
from facturo.sources.tables import ORDER_COLUMNS

# Bill types that make up consumption; compared exactly (case and spaces matter).
BILLED_TYPES = ("receipt", "credit", "unitary")

MONTHLY_COLUMNS = (
    "societyName",
    "companyId",
    "raison",
    "year_month",
    "month",
    "year",
    "billingId",
    "totalAmount",
    "count",
    "range",
)
MONTHLY_KEY = ("societyName", "companyId", "raison", "year_month", "billingId")
CONFORMED_KEY = ("raison", "year_month", "month", "year", "billingId", "range")

# Reference SQL (DuckDB) stating what monthly consumption returns, as a test oracle.
MONTHLY_CONSUMPTION_SQL = """
WITH docs AS (
  SELECT DISTINCT _id, billingId, createdAt, price.amount AS amount
  FROM bills
  WHERE type IN ('receipt', 'credit', 'unitary')
    AND createdAt >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
), ent AS (
  SELECT id AS billingId, raison, lower(companyId) AS companyId
  FROM billings
  WHERE regexp_full_match(companyId, '[0-9a-fA-F]{24}')
), j AS (
  SELECT replace(s.name, '+Simple', 'Plus Simple') AS societyName, e.companyId, e.raison,
         CAST(date_trunc('month', timezone('UTC', d.createdAt)) AS DATE) AS year_month,
         d.billingId, d.amount
  FROM docs d JOIN ent e ON d.billingId = e.billingId JOIN societies s ON s._id = e.companyId
), g AS (
  SELECT societyName, companyId, raison, year_month, billingId,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS totalAmount,
         CAST(COUNT(*) AS BIGINT) AS "count"
  FROM j
  WHERE societyName IS NOT NULL AND raison IS NOT NULL
  GROUP BY societyName, companyId, raison, year_month, billingId
)
SELECT societyName, companyId, raison, year_month,
       CAST(month(year_month) AS INTEGER) AS month, CAST(year(year_month) AS INTEGER) AS year,
       billingId, totalAmount, "count",
       CASE WHEN year_month BETWEEN DATE '2021-10-01' AND DATE '2022-09-30' THEN '2021-2022'
            WHEN year_month BETWEEN DATE '2022-10-01' AND DATE '2023-09-30' THEN '2022-2023'
            WHEN year_month BETWEEN DATE '2023-10-01' AND DATE '2024-09-30' THEN '2023-2024'
            WHEN year_month BETWEEN DATE '2024-10-01' AND DATE '2025-09-30' THEN '2024-2025'
       END AS "range"
FROM g
"""

# Reference SQL (DuckDB) for the open-ended fiscal calendar variant.
OPEN_FISCAL_CONSUMPTION_SQL = f"""
SELECT societyName, companyId, raison, year_month, month, year, billingId, totalAmount, "count",
       CAST(year - CASE WHEN month >= 10 THEN 0 ELSE 1 END AS VARCHAR) || '-' ||
       CAST(year + CASE WHEN month >= 10 THEN 1 ELSE 0 END AS VARCHAR) AS "range"
FROM ({MONTHLY_CONSUMPTION_SQL}) m
"""

# Reference SQL (DuckDB) for the conformed regrouping.
CONFORMED_CONSUMPTION_SQL = f"""
SELECT raison, year_month, month, year, billingId, "range",
       min({{'n': societyName, 'c': companyId}}).n AS societyName,
       min({{'n': societyName, 'c': companyId}}).c AS companyId,
       CAST(SUM(totalAmount) AS DECIMAL(18,2)) AS totalAmount,
       CAST(SUM("count") AS BIGINT) AS "count",
       CASE month WHEN 10 THEN '01-octobre' WHEN 11 THEN '02-novembre' WHEN 12 THEN '03-décembre'
         WHEN 1 THEN '04-janvier' WHEN 2 THEN '05-février' WHEN 3 THEN '06-mars'
         WHEN 4 THEN '07-avril' WHEN 5 THEN '08-mai' WHEN 6 THEN '09-juin'
         WHEN 7 THEN '10-juillet' WHEN 8 THEN '11-août' WHEN 9 THEN '12-septembre' END AS month_labels
FROM ({MONTHLY_CONSUMPTION_SQL}) m
WHERE "range" IS NOT NULL
GROUP BY raison, year_month, month, year, billingId, "range"
"""

# Reference SQL (DuckDB) for the upserted ledger; history rows carry their file position.
CONSUMPTION_LEDGER_SQL = f"""
WITH cur AS ({CONFORMED_CONSUMPTION_SQL}),
hist AS (
  SELECT *, row_number() OVER () AS pos FROM consumption_history
), unioned AS (
  SELECT raison, year_month, month, year, billingId, "range", societyName, companyId,
         totalAmount, "count", month_labels, 0 AS src, pos FROM hist
  UNION ALL
  SELECT raison, year_month, month, year, billingId, "range", societyName, companyId,
         totalAmount, "count", month_labels, 1 AS src, 0 AS pos FROM cur
)
SELECT raison, year_month, month, year, billingId, "range", societyName, companyId,
       totalAmount, "count", month_labels
FROM unioned
QUALIFY row_number() OVER (
  PARTITION BY raison, year_month, month, year, billingId, "range", societyName, companyId
  ORDER BY src DESC, pos DESC) = 1
"""


def billed_documents(
    bills: DataFrame,
    since: dt.datetime | None = CURRENT_PERIOD_START,
    types=BILLED_TYPES,
    columns=("_id", "billingId", "type", "createdAt", "amount"),
) -> DataFrame:
    """Bills of the billed types created at or after ``since``, each document once.

    The type and date predicates reach the Parquet scan; only the named columns
    are read. ``since=None`` keeps every date but still requires a creation time.
    """
    cond = F.col("type").isin(list(types))
    if since is not None:
        cond = cond & (F.col("createdAt") >= F.lit(since))
    else:
        cond = cond & F.col("createdAt").isNotNull()
    picked = bills.where(cond).select(
        *[F.col("price.amount").alias("amount") if c == "amount" else F.col(c) for c in columns]
    )
    return distinct_documents(picked)


def entity_companies(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Billing entities that reach a company: id, raison, lower-cased company id, company name.

    The company id is read as 24 hex digits in either case; null, malformed and
    dangling ids drop the entity without failing the job.
    """
    entities = billings.select(
        F.col("id").alias("billingId"),
        "raison",
        object_id(F.col("companyId")).alias("companyId"),
    ).where(F.col("companyId").isNotNull() & F.col("billingId").isNotNull())
    companies = societies.select(F.col("_id").alias("companyId"), F.col("name").alias("companyName"))
    return entities.join(companies, "companyId", "inner")


def monthly_consumption(
    bills: DataFrame,
    billings: DataFrame,
    societies: DataFrame,
    since: dt.datetime | None = CURRENT_PERIOD_START,
    types=BILLED_TYPES,
    ranges=FISCAL_RANGES,
    open_calendar: bool = False,
    replacements=NAME_REPLACEMENTS,
    strict: bool = False,
) -> DataFrame:
    """Billed amount and bill count per entity, company and calendar month.

    Bills are first reduced to one row per (billing id, month) — a partial
    aggregate on the map side, so a hot entity costs no more than any other —
    and only then joined to entities and companies, whose join fan-out (an id
    shared by two entities) multiplies partial sums instead of bills. The result
    is the same as joining every bill: a bill reaching two entities counts for
    both. Groups with a null company name or legal name are dropped.

    ``ranges`` labels the fiscal year (null outside them); ``open_calendar``
    labels every month with its October fiscal year instead. With ``strict``,
    a malformed company id on an entity that an eligible bill reaches fails the
    job (ids that no bill reaches are never checked); by default such entities
    are dropped, and :func:`facturo.plans.bills.company_id_validation` lists them.
    """
    docs = billed_documents(bills, since=since, types=types, columns=("_id", "billingId", "createdAt", "amount"))
    per_id_month = (
        docs.where(F.col("billingId").isNotNull())
        .groupBy("billingId", month_start(F.col("createdAt")).alias("year_month"))
        .agg(money_sum(F.col("amount")).alias("amount"), count_rows().alias("bills"))
    )
    if strict:
        check_company_ids(billings, per_id_month.select("billingId").distinct())
    reached = per_id_month.join(entity_companies(billings, societies), "billingId", "inner")
    named = reached.select(
        clean_company_name(F.col("companyName"), replacements).alias("societyName"),
        "companyId",
        "raison",
        "year_month",
        "billingId",
        "amount",
        "bills",
    ).where(F.col("societyName").isNotNull() & F.col("raison").isNotNull())
    grouped = named.groupBy(*MONTHLY_KEY).agg(
        money_sum(F.col("amount")).alias("totalAmount"), F.sum("bills").cast("bigint").alias("count")
    )
    label = open_fiscal_range(F.col("year_month")) if open_calendar else fiscal_range(F.col("year_month"), ranges)
    return grouped.select(
        "societyName",
        "companyId",
        "raison",
        "year_month",
        F.month("year_month").alias("month"),
        F.year("year_month").alias("year"),
        "billingId",
        "totalAmount",
        "count",
        label.alias("range"),
    )


def check_company_ids(billings: DataFrame, billing_ids: DataFrame) -> None:
    """Fail when an entity reached by one of ``billing_ids`` has a malformed company id.

    Only reached entities are checked, so malformed ids that no bill uses never
    stop a run. This runs one small job (a count over the reached entities).
    """
    reached = billings.select(F.col("id").alias("billingId"), "companyId").join(billing_ids, "billingId", "left_semi")
    reached.select(F.count(strict_object_id(F.col("companyId")))).collect()


def conformed_consumption(monthly: DataFrame) -> DataFrame:
    """Regroup monthly rows per (raison, month, billing id, fiscal year).

    Months without a fiscal year are dropped. The company of a group is the pair
    (societyName, companyId) that sorts first as binary text, taken together.
    """
    grouped = (
        monthly.where(F.col("range").isNotNull())
        .groupBy(*CONFORMED_KEY)
        .agg(
            F.min(F.struct("societyName", "companyId")).alias("company"),
            money_sum(F.col("totalAmount")).alias("totalAmount"),
            F.sum("count").cast("bigint").alias("count"),
        )
    )
    return grouped.select(
        *CONFORMED_KEY,
        F.col("company.societyName").alias("societyName"),
        F.col("company.companyId").alias("companyId"),
        "totalAmount",
        "count",
        fiscal_month_label(F.col("month")).alias("month_labels"),
    )


def consumption_ledger(history: DataFrame, current: DataFrame, together=()) -> DataFrame:
    """Upsert the current period over the frozen history ledger.

    ``history`` must carry its table position (``read_table(..., with_order=True)``):
    among history rows with one key the last line wins, and any current row
    beats them all. Every column comes unchanged from the winning row.
    ``together`` names key columns whose equal rows are stored side by side.
    """
    order = list(ORDER_COLUMNS)
    return upsert(
        history,
        current.select(*LEDGER_COLUMNS),
        LEDGER_KEY,
        history_order=order,
        columns=LEDGER_COLUMNS,
        together=together,
    )


def consumption_backfill(bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Conformed consumption rebuilt from every bill since the history start."""
    return conformed_consumption(monthly_consumption(bills, billings, societies, since=BACKFILL_START))

# Reference SQL (DuckDB) for the backfill: the conformed regrouping from the history start.
CONSUMPTION_BACKFILL_SQL = CONFORMED_CONSUMPTION_SQL.replace("2024-10-01 00:00:00+00", "2021-10-01 00:00:00+00")

# Reference SQL (DuckDB) for the ledger after a delimited-text round trip: empty texts read back as null.
LEDGER_CSV_ROUNDTRIP_SQL = f"""
SELECT nullif(raison, '') AS raison, year_month, month, year, nullif(billingId, '') AS billingId,
       nullif("range", '') AS "range", nullif(societyName, '') AS societyName, nullif(companyId, '') AS companyId,
       totalAmount, "count", nullif(month_labels, '') AS month_labels
FROM ({CONSUMPTION_LEDGER_SQL}) l
"""

# Reference SQL (DuckDB) for the ledger after the close of 2024-2025: the next year's rows over the frozen ledger.
_NEXT_YEAR_SQL = (
    CONFORMED_CONSUMPTION_SQL.replace("2024-10-01 00:00:00+00", "2025-10-01 00:00:00+00")
    .replace("DATE '2024-10-01' AND DATE '2025-09-30' THEN '2024-2025'", "DATE '2025-10-01' AND DATE '2026-09-30' THEN '2025-2026'")
)
FISCAL_YEAR_CLOSE_SQL = f"""
WITH opened AS ({_NEXT_YEAR_SQL}), frozen AS ({CONSUMPTION_LEDGER_SQL})
SELECT * EXCLUDE (src) FROM (
  SELECT {", ".join(f'"{c}"' for c in LEDGER_COLUMNS)}, 1 AS src FROM opened
  UNION ALL SELECT {", ".join(f'"{c}"' for c in LEDGER_COLUMNS)}, 0 AS src FROM frozen
) AS sides
QUALIFY row_number() OVER (PARTITION BY {", ".join(f'"{c}"' for c in LEDGER_KEY)} ORDER BY src DESC) = 1
"""
