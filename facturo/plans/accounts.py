"""What account managers and finance follow up: cohorts, unbilled travel, payments and account sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facturo.functions.calendar import month_start
from facturo.operators.aggregate import count_rows, money_sum
from facturo.plans.bills import COMPANY_ACTIVITY_SPAN_SQL, company_activity_span, company_pairs
from facturo.plans.companies import (
    BILLING_ENTITIES_SQL,
    COMPANY_BASE_SQL,
    PAYMENT_CARD,
    PAYMENT_MANDATE,
    PAYMENT_TRANSFER,
    billing_entities,
    company_base,
    payment_method,
)
from facturo.plans.consumption import CONSUMPTION_LEDGER_SQL, billed_documents
from facturo.plans.crm import CRM_PORTFOLIO_SQL
from facturo.plans.ledger_analytics import fiscal_year_totals

# Payment methods, the one that counts first when entities differ.
PAYMENT_ORDER = (PAYMENT_CARD, PAYMENT_MANDATE, PAYMENT_TRANSFER)

SHEET_RANGES = ("2023-2024", "2024-2025")


def company_months(bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Each company's billed months: ``companyId``, ``year_month``, ``first_bill_at``, ``amount``.

    Bills are reduced to one row for each billing id and month before they meet
    companies, and a bill that reaches two entities of a company counts once for it.
    """
    per_id_month = (
        billed_documents(bills, since=None, columns=("_id", "billingId", "createdAt", "amount"))
        .where(F.col("billingId").isNotNull())
        .groupBy("billingId", month_start(F.col("createdAt")).alias("year_month"))
        .agg(F.min("createdAt").alias("first_bill_at"), money_sum(F.col("amount")).alias("amount"))
    )
    reached = per_id_month.join(company_pairs(billings, societies), "billingId")
    return reached.groupBy("companyId", "year_month").agg(
        F.min("first_bill_at").alias("first_bill_at"), money_sum(F.col("amount")).alias("amount")
    )


def company_cohort_retention(bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Of the companies first billed in a month, those billed again in each later month, and for how much.

    Each company's first month is set beside all its months, so bills are read once.
    """
    first = F.min("year_month").over(Window.partitionBy("companyId"))
    months = company_months(bills, billings, societies).withColumn("cohort_month", first)
    years_apart = F.year("year_month") - F.year("cohort_month")
    months_since = (12 * years_apart + F.month("year_month") - F.month("cohort_month")).cast("int")
    active = months.groupBy("cohort_month", months_since.alias("months_since")).agg(
        count_rows().alias("active"), money_sum(F.col("amount")).alias("amount")
    )
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("companies", whole).select(
        "cohort_month", "months_since", "companies", "active", (F.col("active") / F.col("companies")).alias("retention"), "amount"
    )


def unbilled_booking_months(items: DataFrame, bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Company months with booked items but no bill, with the company's next bill after the month.

    Items and bills are both reduced to company months, which then stand in one order:
    the next bill is the earliest of all later months.
    """
    booked = (
        items.where(F.col("createdAt").isNotNull() & F.col("society._id").isNotNull())
        .groupBy(F.col("society._id").alias("id"), month_start(F.col("createdAt")).alias("year_month"))
        .agg(count_rows().alias("items"))
    )
    companies = societies.where("id is not null and _id is not null").select("id", F.col("_id").alias("companyId")).distinct()
    booked = booked.join(companies, "id").select("companyId", "year_month", "items", F.lit(None).cast("timestamp").alias("at"))
    billed = company_months(bills, billings, societies).select(
        "companyId", "year_month", F.lit(None).cast("bigint").alias("items"), F.col("first_bill_at").alias("at")
    )
    months = booked.unionByName(billed).groupBy("companyId", "year_month").agg(F.sum("items").alias("items"), F.min("at").alias("at"))
    later = Window.partitionBy("companyId").orderBy("year_month").rowsBetween(1, Window.unboundedFollowing)
    return (
        months.withColumn("next_bill_at", F.min("at").over(later))
        .where(F.col("items").isNotNull() & F.col("at").isNull())
        .select("companyId", "year_month", "items", "next_bill_at")
    )


def entity_payments(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """How each billing id of a company pays: ``billingId``, ``companyId``, ``payment``, one row each.

    The payment is that of the entity embedded in the company; if several entities
    share the billing id, the first in :data:`PAYMENT_ORDER` counts.
    """
    embedded = societies.select(
        F.col("_id").alias("companyId"), F.col("settings.amex.cardHolderName").alias("amex"), F.explode("billings").alias("entity")
    ).select("companyId", F.col("entity._id").alias("_id"), payment_method(F.col("amex"), F.col("entity.mandatId")).alias("payment"))
    order = F.array(*[F.lit(name) for name in PAYMENT_ORDER])
    return (
        billings.select("_id", F.col("id").alias("billingId"), F.lower("companyId").alias("companyId"))
        .join(embedded, ["companyId", "_id"])
        .groupBy("billingId", "companyId")
        .agg(F.element_at(order, F.min(F.array_position(order, F.col("payment"))).cast("int")).alias("payment"))
    )


def consumption_by_payment_method(ledger: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Ledger amounts, bills and entities of each fiscal year by how the entity pays today.

    Ledger rows without a known payment form a group of their own, so a year's amounts
    add up to its ledger total.
    """
    per_entity = ledger.where(F.col("range").isNotNull()).groupBy("range", "billingId", F.lower("companyId").alias("companyId")).agg(
        money_sum(F.col("totalAmount")).alias("totalAmount"), F.sum("count").alias("count")
    )
    paid = per_entity.join(entity_payments(billings, societies), ["billingId", "companyId"], "left")
    return paid.groupBy("range", "payment").agg(
        money_sum(F.col("totalAmount")).alias("totalAmount"),
        F.sum("count").cast("bigint").alias("count"),
        F.countDistinct("billingId").alias("entities"),
    )


def company_account_sheet(
    societies: DataFrame, billings: DataFrame, bills: DataFrame, portfolio: DataFrame, ledger: DataFrame
) -> DataFrame:
    """One line for each active company: subscription, CRM owners, entities, payments, consumption and last bill.

    Every source is reduced to one row for each company before it is joined, so none
    repeats a company or counts an amount twice.
    """

    def distinct_values(column: str):
        return F.array_sort(F.collect_set(column))

    crm = portfolio.groupBy("societyId").agg(
        distinct_values("account").alias("accounts"), distinct_values("company_status").alias("crm_statuses")
    )
    payments = billing_entities(societies).groupBy("societyId").agg(distinct_values("payment").alias("payments"))
    entities = billings.groupBy(F.lower("companyId").alias("societyId")).agg(count_rows().alias("entities"))
    amounts = [f"amount_{label.replace('-', '_')}" for label in SHEET_RANGES]
    totals = fiscal_year_totals(ledger).groupBy(F.col("companyId").alias("societyId")).agg(
        *[
            money_sum(F.when(F.col("range") == label, F.col("totalAmount"))).alias(name)
            for label, name in zip(SHEET_RANGES, amounts, strict=True)
        ]
    )
    last = company_activity_span(bills, billings, societies).select(F.col("companyId").alias("societyId"), "last_bill_at")
    sheet = company_base(societies, ordered=False).select("societyId", "societyName", "pack_name", "sub_price")
    for source in (crm, entities, payments, totals, last):
        sheet = sheet.join(source, "societyId", "left")
    nothing = F.array().cast("array<string>")
    return sheet.select(
        "societyId",
        "societyName",
        "pack_name",
        "sub_price",
        F.coalesce("accounts", nothing).alias("accounts"),
        F.coalesce("crm_statuses", nothing).alias("crm_statuses"),
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
        F.coalesce("payments", nothing).alias("payments"),
        *[F.coalesce(name, F.lit(0)).cast("decimal(18,2)").alias(name) for name in amounts],
        "last_bill_at",
    )


# Reference SQL (DuckDB) for the follow-up jobs, as test oracles.
_COMPANY_BILLS = """
SELECT DISTINCT p.companyId, d._id, d.createdAt, d.amount,
       CAST(date_trunc('month', timezone('UTC', d.createdAt)) AS DATE) AS m
FROM (SELECT DISTINCT _id, billingId, createdAt, price.amount AS amount FROM bills
      WHERE type IN ('receipt', 'credit', 'unitary') AND createdAt IS NOT NULL) d
JOIN (SELECT b.id AS billingId, s._id AS companyId FROM billings b JOIN societies s ON s._id = lower(b.companyId)
      WHERE regexp_full_match(b.companyId, '[0-9a-fA-F]{24}')) p USING (billingId)
"""

COMPANY_COHORT_RETENTION_SQL = f"""
WITH b AS ({_COMPANY_BILLS}),
c AS (SELECT companyId, min(m) AS cohort_month FROM b GROUP BY 1),
n AS (SELECT cohort_month, COUNT(*) AS companies FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, companies,
       COUNT(DISTINCT companyId) AS active, COUNT(DISTINCT companyId) / companies AS retention,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount
FROM b JOIN c USING (companyId) JOIN n USING (cohort_month) GROUP BY 1, 2, 3
"""

UNBILLED_BOOKING_MONTHS_SQL = f"""
WITH b AS ({_COMPANY_BILLS}),
i AS (SELECT s._id AS companyId, CAST(date_trunc('month', timezone('UTC', i.createdAt)) AS DATE) AS year_month, COUNT(*) AS items
      FROM society_items i JOIN (SELECT DISTINCT _id, id FROM societies) s ON i.society._id = s.id
      WHERE i.createdAt IS NOT NULL GROUP BY 1, 2)
SELECT companyId, year_month, items,
       (SELECT min(createdAt) FROM b WHERE b.companyId = i.companyId AND b.m > i.year_month) AS next_bill_at
FROM i WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.companyId = i.companyId AND b.m = i.year_month)
"""

CONSUMPTION_BY_PAYMENT_METHOD_SQL = f"""
WITH e AS (
  SELECT b.id AS billingId, s._id AS companyId,
         min(CASE WHEN s.card IS NOT NULL THEN 1 WHEN s.e.mandatId IS NOT NULL THEN 2 ELSE 3 END) AS rank
  FROM billings b JOIN (SELECT _id, settings.amex.cardHolderName AS card, unnest(billings) AS e FROM societies) s
    ON s._id = lower(b.companyId) AND s.e._id = b._id
  GROUP BY 1, 2)
SELECT l."range", ['carte logée', 'mandat', 'virement'][e.rank] AS payment,
       CAST(COALESCE(SUM(l.totalAmount), 0) AS DECIMAL(18,2)) AS totalAmount,
       CAST(SUM(l."count") AS BIGINT) AS "count", COUNT(DISTINCT l.billingId) AS entities
FROM ({CONSUMPTION_LEDGER_SQL}) l LEFT JOIN e ON e.billingId = l.billingId AND e.companyId = lower(l.companyId)
WHERE l."range" IS NOT NULL GROUP BY 1, 2
"""

COMPANY_ACCOUNT_SHEET_SQL = f"""
WITH base AS ({COMPANY_BASE_SQL}), led AS ({CONSUMPTION_LEDGER_SQL}), crm AS ({CRM_PORTFOLIO_SQL}),
ent AS ({BILLING_ENTITIES_SQL}), span AS ({COMPANY_ACTIVITY_SPAN_SQL})
SELECT societyId, societyName, pack_name, sub_price,
       COALESCE((SELECT list_sort(list(DISTINCT account)) FROM crm c WHERE c.societyId = b.societyId AND account IS NOT NULL), []) AS accounts,
       COALESCE((SELECT list_sort(list(DISTINCT company_status)) FROM crm c
                 WHERE c.societyId = b.societyId AND company_status IS NOT NULL), []) AS crm_statuses,
       (SELECT COUNT(*) FROM billings e WHERE lower(e.companyId) = b.societyId) AS entities,
       COALESCE((SELECT list_sort(list(DISTINCT payment)) FROM ent e WHERE e.societyId = b.societyId), []) AS payments,
       CAST(COALESCE((SELECT SUM(totalAmount) FROM led l WHERE lower(l.companyId) = b.societyId AND l."range" = '2023-2024'), 0)
            AS DECIMAL(18,2)) AS amount_2023_2024,
       CAST(COALESCE((SELECT SUM(totalAmount) FROM led l WHERE lower(l.companyId) = b.societyId AND l."range" = '2024-2025'), 0)
            AS DECIMAL(18,2)) AS amount_2024_2025,
       (SELECT last_bill_at FROM span s WHERE s.companyId = b.societyId) AS last_bill_at
FROM base b
"""
