"""Consistency checks between the collections, the CRM and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.ids import is_object_id, object_id
from facturo.functions.names import comparable_name
from facturo.operators.aggregate import count_rows


def entities_without_company(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Billing entities whose company id is null, malformed or unknown."""
    companies = societies.select(F.col("_id").alias("_company"))
    checked = billings.select(
        "_id",
        "companyId",
        object_id(F.col("companyId")).alias("_company"),
    ).join(companies.withColumn("_known", F.lit(True)), "_company", "left")
    problem = (
        F.when(F.col("companyId").isNull(), F.lit("null"))
        .when(~is_object_id(F.col("companyId")), F.lit("malformed"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
    )
    return checked.select("_id", "companyId", problem.alias("problem")).where(F.col("problem").isNotNull())


def embedded_entities(societies: DataFrame) -> DataFrame:
    """Entities embedded in companies, one row per array element, with the holder's id."""
    return societies.select(F.col("_id").alias("holder"), F.explode("billings").alias("e")).select(
        "holder",
        F.col("e._id").alias("_id"),
        F.col("e.raison").alias("raison"),
    )


def entity_reconciliation(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Billing entities compared between the collection and the companies' embedded copies."""
    embedded = (
        embedded_entities(societies)
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(
            count_rows().alias("embedded_count"),
            F.min(F.struct("holder", "raison")).alias("_first"),
        )
        .select(
            "_id",
            "embedded_count",
            F.col("_first.holder").alias("embedded_company"),
            F.col("_first.raison").alias("embedded_raison"),
        )
    )
    collection = billings.select(
        "_id",
        F.coalesce(object_id(F.col("companyId")), F.col("companyId")).alias("collection_company"),
        F.col("raison").alias("collection_raison"),
        F.lit(True).alias("in_collection"),
    )
    both = collection.join(embedded, "_id", "full_outer")
    return both.select(
        "_id",
        F.coalesce(F.col("in_collection"), F.lit(False)).alias("in_collection"),
        F.coalesce(F.col("embedded_count"), F.lit(0)).cast("bigint").alias("embedded_count"),
        "embedded_company",
        "collection_company",
        (F.col("collection_company") == F.col("embedded_company")).alias("company_match"),
        (F.col("collection_raison") == F.col("embedded_raison")).alias("raison_match"),
    )


def crm_duplicate_companies(portfolio: DataFrame) -> DataFrame:
    """Companies carried by two or more CRM organisations."""
    grouped = (
        portfolio.where(F.col("societyId").isNotNull())
        .groupBy("societyId")
        .agg(count_rows().alias("organisations"), F.array_sort(F.collect_set("societyName")).alias("names"))
    )
    return grouped.where(F.col("organisations") >= 2)


def crm_base_coverage(base: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Active companies without a CRM record and CRM company ids without an active company."""
    base_ids = base.select("societyId", F.lit(True).alias("in_base")).distinct()
    crm_ids = portfolio.where(F.col("societyId").isNotNull()).groupBy("societyId").agg(count_rows().alias("crm_rows"))
    both = base_ids.join(crm_ids, "societyId", "full_outer")
    rows = F.coalesce(F.col("crm_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "societyId",
        F.coalesce(F.col("in_base"), F.lit(False)).alias("in_base"),
        (rows > 0).alias("in_crm"),
        rows.alias("crm_rows"),
    )


def company_name_conflicts(report: DataFrame) -> DataFrame:
    """Account-report rows whose ledger, base and CRM names disagree (trimmed, upper-cased)."""
    a = comparable_name(F.col("societyName"))
    b = comparable_name(F.col("societyName_y"))
    c = comparable_name(F.col("crm_societyName"))
    differs = F.coalesce(a != b, F.lit(False)) | F.coalesce(a != c, F.lit(False)) | F.coalesce(b != c, F.lit(False))
    return (
        report.where(differs)
        .groupBy(
            "societyId",
            F.col("societyName").alias("ledger_name"),
            F.col("societyName_y").alias("base_name"),
            F.col("crm_societyName").alias("crm_name"),
        )
        .agg(count_rows().alias("rows"))
    )


# Reference SQL (DuckDB) for the checks, as test oracles.
ENTITIES_WITHOUT_COMPANY_SQL = """
SELECT _id, companyId,
       CASE WHEN companyId IS NULL THEN 'null'
            WHEN NOT regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN 'malformed'
            ELSE 'unknown' END AS problem
FROM billings
WHERE companyId IS NULL OR NOT regexp_full_match(companyId, '[0-9a-fA-F]{24}')
   OR lower(companyId) NOT IN (SELECT _id FROM societies)
"""


def _coverage_sql() -> str:
    from facturo.plans.crm import CRM_PORTFOLIO_SQL

    return f"""
WITH crm AS (SELECT societyId, COUNT(*) AS crm_rows FROM ({CRM_PORTFOLIO_SQL}) p
             WHERE societyId IS NOT NULL GROUP BY 1),
base AS (SELECT DISTINCT _id AS societyId FROM societies WHERE status = 0)
SELECT COALESCE(b.societyId, c.societyId) AS societyId, b.societyId IS NOT NULL AS in_base,
       COALESCE(c.crm_rows, 0) > 0 AS in_crm, CAST(COALESCE(c.crm_rows, 0) AS BIGINT) AS crm_rows
FROM base b FULL OUTER JOIN crm c ON b.societyId = c.societyId
"""


def _name_conflicts_sql() -> str:
    from facturo.plans.reports import ACCOUNT_REPORT_SQL

    # DuckDB upper-cases 'ß' to 'ẞ' where Unicode full case mapping gives 'SS'.
    norm = "replace(upper(trim({}, ' \t\n\r' || chr(11) || chr(12) || chr(160))), 'ẞ', 'SS')"
    a, b, c = norm.format("societyName"), norm.format("societyName_y"), norm.format("crm_societyName")
    return f"""
SELECT societyId, societyName AS ledger_name, societyName_y AS base_name, crm_societyName AS crm_name, COUNT(*) AS rows
FROM ({ACCOUNT_REPORT_SQL}) r
WHERE COALESCE({a} <> {b}, false) OR COALESCE({a} <> {c}, false) OR COALESCE({b} <> {c}, false)
GROUP BY 1, 2, 3, 4
"""


CRM_BASE_COVERAGE_SQL = _coverage_sql()
COMPANY_NAME_CONFLICTS_SQL = _name_conflicts_sql()

ENTITY_RECONCILIATION_SQL = """
WITH e AS (SELECT s._id AS holder, x._id AS eid, x.raison FROM societies s CROSS JOIN UNNEST(s.billings) AS t(x)
           WHERE x._id IS NOT NULL),
agg AS (SELECT eid, COUNT(*) AS embedded_count, MIN(holder) AS embedded_company FROM e GROUP BY 1),
er AS (SELECT a.eid, a.embedded_count, a.embedded_company,
              CASE WHEN bool_or(e.raison IS NULL) THEN NULL ELSE MIN(e.raison) END AS embedded_raison
       FROM agg a JOIN e ON e.eid = a.eid AND e.holder = a.embedded_company GROUP BY 1, 2, 3),
c AS (SELECT _id, CASE WHEN regexp_full_match(companyId, '[0-9a-fA-F]{24}') THEN lower(companyId) ELSE companyId END
                  AS collection_company, raison AS collection_raison FROM billings)
SELECT COALESCE(c._id, er.eid) AS _id, c._id IS NOT NULL AS in_collection,
       CAST(COALESCE(er.embedded_count, 0) AS BIGINT) AS embedded_count, er.embedded_company, c.collection_company,
       c.collection_company = er.embedded_company AS company_match, c.collection_raison = er.embedded_raison AS raison_match
FROM c FULL OUTER JOIN er ON c._id = er.eid
"""
