"""Saved CRM listing pages: raw records and the decoded company portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.labels import decode
from facturo.functions.names import blank_to_null
from facturo.operators.dedupe import keep_last

# CRM custom fields and the report column each one feeds.
CRM_FIELDS = {
    "societyName": "name",
    "societyId": "cf_society",
    "company_status": "cf_status",
    "company_golive": "cf_golive",
    "signature": "cf_signature",
    "fin_contrat": "cf_contract_end",
    "awarde": "cf_award",
    "account": "cf_account",
    "churn": "cf_churn",
}

# CRM status codes and their labels; other codes pass through unchanged.
STATUS_LABELS = {
    "746": "ACTIF",
    "755": "ACTIF",
    "763": "ACTIF",
    "747": "INACTIF",
    "748": "INACTIF",
    "751": "INACTIF",
    "749": "TEST",
    "750": "TEST",
}

def crm_records(pages: DataFrame) -> DataFrame:
    """One row per organisation record of every page, copies included, with its position."""
    exploded = pages.select("page_id", "fetched_at", F.posexplode("data").alias("position", "record"))
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        F.try_element_at(F.col("record"), F.lit("id")).alias("org_id"),
        "record",
    )


def latest_records(records: DataFrame) -> DataFrame:
    """One record per organisation id: the one from the latest fetch.

    Records without an id are each kept (they are keyed by their own page and
    position). Ties between fetches break on the later page, then the later
    position, so the choice is deterministic. One aggregate keyed on the id.
    """
    no_id = F.col("org_id").isNull()
    keyed = records.withColumns(
        {"_key_page": F.when(no_id, F.col("page_id")), "_key_position": F.when(no_id, F.col("position"))}
    )
    kept = keep_last(
        keyed, ["org_id", "_key_page", "_key_position"], [F.col("fetched_at"), F.col("page_id"), F.col("position")]
    )
    return kept.select(*records.columns)


def crm_portfolio(pages: DataFrame, fields=CRM_FIELDS, status_labels=STATUS_LABELS) -> DataFrame:
    """Decoded CRM portfolio: one row per organisation with named custom fields.

    Absent keys, null values and empty strings read as null; the status code is
    decoded, the go-live value cut to its first ten characters and the account
    owner taken from the JSON object's ``name``.
    """
    rec = latest_records(crm_records(pages))

    def field(column: str):
        return blank_to_null(F.try_element_at(F.col("record"), F.lit(fields[column])))

    return rec.select(
        field("societyName").alias("societyName"),
        field("societyId").alias("societyId"),
        decode(field("company_status"), status_labels).alias("company_status"),
        F.substring(field("company_golive"), 1, 10).alias("company_golive"),
        field("signature").alias("signature"),
        field("fin_contrat").alias("fin_contrat"),
        field("awarde").alias("awarde"),
        blank_to_null(F.get_json_object(field("account"), "$.name")).alias("account"),
        field("churn").alias("churn"),
    )


# Reference SQL (DuckDB) for the decoded portfolio, as a test oracle.
CRM_PORTFOLIO_SQL = """
WITH r AS (
  SELECT page_id, fetched_at, generate_subscripts(data, 1) AS pos, unnest(data) AS rec FROM crm_pages
), k AS (
  SELECT *, rec['id'] AS org_id FROM r
), latest AS (
  SELECT * FROM k WHERE org_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY org_id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos DESC) = 1
  UNION ALL
  SELECT * FROM k WHERE org_id IS NULL
), f AS (
  SELECT nullif(rec['name'], '') AS societyName, nullif(rec['cf_society'], '') AS societyId,
         nullif(rec['cf_status'], '') AS s, nullif(rec['cf_golive'], '') AS g,
         nullif(rec['cf_signature'], '') AS signature, nullif(rec['cf_contract_end'], '') AS fin_contrat,
         nullif(rec['cf_award'], '') AS awarde, nullif(rec['cf_account'], '') AS a,
         nullif(rec['cf_churn'], '') AS churn
  FROM latest
)
SELECT societyName, societyId,
       CASE WHEN s IN ('746', '755', '763') THEN 'ACTIF' WHEN s IN ('747', '748', '751') THEN 'INACTIF'
            WHEN s IN ('749', '750') THEN 'TEST' ELSE s END AS company_status,
       substr(g, 1, 10) AS company_golive, signature, fin_contrat, awarde,
       nullif(CASE WHEN json_valid(a) THEN json_extract_string(a, '$.name') END, '') AS account, churn
FROM f
"""


# Reference SQL (DuckDB) for the raw records and the CRM checks, as test oracles.
CRM_RECORDS_SQL = """
SELECT page_id, CAST(generate_subscripts(data, 1) - 1 AS INTEGER) AS position, fetched_at,
       unnest(data)['id'] AS org_id, unnest(data) AS record
FROM crm_pages
"""

CRM_DUPLICATE_COMPANIES_SQL = f"""
SELECT societyId, COUNT(*) AS organisations,
       COALESCE(list_sort(list_distinct(list(societyName) FILTER (WHERE societyName IS NOT NULL))), []) AS names
FROM ({CRM_PORTFOLIO_SQL}) p
WHERE societyId IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""
