"""Summaries of company settings: payment methods, packs, corporate codes, vendors, items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.aggregate import count_rows, money_sum


def payment_method_summary(entities: DataFrame) -> DataFrame:
    """Embedded billing entities per company and payment method."""
    return entities.groupBy("societyId", "payment").agg(
        count_rows().alias("entities"), F.count("mandatId").alias("with_mandate")
    )


def subscription_pack_summary(base: DataFrame) -> DataFrame:
    """Active companies, subscription revenue and sign-on adoption per subscription pack."""
    return base.groupBy("pack_name").agg(
        count_rows().alias("companies"),
        money_sum(F.col("sub_price")).alias("sub_price_total"),
        F.count(F.when(F.col("ssoConnect"), 1)).alias("sso_companies"),
        F.count(F.when(F.col("fullVoucher"), 1)).alias("full_voucher_companies"),
    )


def corporate_code_inventory(societies: DataFrame) -> DataFrame:
    """One row per company and airline with its negotiated corporate code."""
    return societies.select(
        F.col("_id").alias("societyId"), "status", F.explode("corporateCodes").alias("airline", "code")
    ).select("societyId", "airline", "code", "status")


def flight_vendor_usage(societies: DataFrame) -> DataFrame:
    """Per airline vendor: active companies with fare settings, elements, fare codes, values."""
    elements = (
        societies.where(F.col("status") == 0)
        .select("_id", F.explode("settings.flight.sabre").alias("e"))
        .where(F.col("e.vendor").isNotNull())
    )
    return elements.groupBy(F.col("e.vendor").alias("vendor")).agg(
        F.countDistinct("_id").alias("companies"),
        count_rows().alias("elements"),
        F.count(F.when(F.col("e.type") == "FareCode", 1)).alias("fare_codes"),
        F.count("e.value").alias("with_value"),
    )


def company_items(societies: DataFrame, items: DataFrame) -> DataFrame:
    """Every company with the sorted list of its booked item ids, empty when none.

    Items are matched on the company's ``id`` field. The per-company list is
    built with a partial (map-side) collect, then sorted once per company.
    """
    per_company = (
        items.where(F.col("society._id").isNotNull())
        .groupBy(F.col("society._id").alias("id"))
        .agg(F.collect_list("item_id").alias("items"))
    )
    joined = societies.select(F.col("_id").alias("society_id"), "id").join(per_company, "id", "left")
    listed = F.coalesce(F.array_sort(F.col("items")), F.array().cast("array<bigint>"))
    return joined.select("society_id", listed.alias("items"), F.size(listed).cast("bigint").alias("item_count"))


# Reference SQL (DuckDB) for the summaries, as test oracles.
CORPORATE_CODE_INVENTORY_SQL = """
SELECT _id AS societyId, e.key AS airline, e.value AS code, status
FROM societies CROSS JOIN UNNEST(map_entries(corporateCodes)) AS t(e)
"""

FLIGHT_VENDOR_USAGE_SQL = """
SELECT e.vendor AS vendor, COUNT(DISTINCT s._id) AS companies, COUNT(*) AS elements,
       COUNT(*) FILTER (WHERE e.type = 'FareCode') AS fare_codes, COUNT(e.value) AS with_value
FROM societies s CROSS JOIN UNNEST(s.settings.flight.sabre) AS t(e)
WHERE s.status = 0 AND e.vendor IS NOT NULL
GROUP BY e.vendor
"""

COMPANY_ITEMS_SQL = """
SELECT s._id AS society_id,
       COALESCE(list_sort(i.items), []) AS items,
       CAST(COALESCE(len(i.items), 0) AS BIGINT) AS item_count
FROM societies s
LEFT JOIN (SELECT society._id AS id, list(item_id) AS items FROM society_items
           WHERE society._id IS NOT NULL GROUP BY 1) i ON i.id = s.id
"""


def _summaries_sql():
    from facturo.plans.companies import BILLING_ENTITIES_SQL, COMPANY_BASE_SQL

    payment = f"""
SELECT societyId, payment, COUNT(*) AS entities, COUNT(mandatId) AS with_mandate
FROM ({BILLING_ENTITIES_SQL}) e GROUP BY 1, 2
"""
    packs = f"""
SELECT pack_name, COUNT(*) AS companies, CAST(COALESCE(SUM(sub_price), 0) AS DECIMAL(18,2)) AS sub_price_total,
       COUNT(*) FILTER (WHERE ssoConnect) AS sso_companies, COUNT(*) FILTER (WHERE fullVoucher) AS full_voucher_companies
FROM ({COMPANY_BASE_SQL}) b GROUP BY 1
"""
    return payment, packs


PAYMENT_METHOD_SUMMARY_SQL, SUBSCRIPTION_PACK_SUMMARY_SQL = _summaries_sql()
