"""Company dimension, negotiated tariffs, billing entities and payment methods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facturo.functions.arrays import first_match, first_present, join_present, map_to_text
from facturo.functions.ids import object_id
from facturo.functions.labels import blank_if_null, voucher_label
from facturo.functions.names import NAME_REPLACEMENTS, clean_company_name
from facturo.operators.joins import left_join_small_preserved

ACTIVE_STATUS = 0

# Company names excluded from the tariff report (case-insensitive, unanchored).
TARIFF_EXCLUDED_NAME = r"(?i)newrest"

# Payment method labels, in order of precedence.
PAYMENT_CARD = "carte logée"
PAYMENT_MANDATE = "mandat"
PAYMENT_TRANSFER = "virement"

# Display of the full-voucher flag in the tariff report.
FULL_VOUCHER_TRUE = "Plein Credit"
FULL_VOUCHER_FALSE = "False"
MISSING_MARK = "-"


def active_companies(societies: DataFrame) -> DataFrame:
    """Companies with status 0 (a null status is not active)."""
    return societies.where(F.col("status") == ACTIVE_STATUS)


def company_base(societies: DataFrame, replacements=NAME_REPLACEMENTS, ordered: bool = True) -> DataFrame:
    """Active companies with their first subscription pack and settings.

    pack_name and pack_price are each the first present value among the
    subscriptions, so they may come from different subscriptions. Published
    newest first (nulls last), then by id; pass ``ordered=False`` when the
    result feeds a join and the sort would be wasted.
    """
    base = active_companies(societies).select(
        F.col("_id").alias("societyId"),
        "id",
        clean_company_name(F.col("name"), replacements).alias("societyName"),
        "status",
        "sub_price",
        "fceCode",
        "createdAt",
        "salesName",
        "fullVoucher",
        first_present(F.col("settings.subscriptions.name")).alias("pack_name"),
        first_present(F.col("settings.subscriptions.price.amount")).alias("pack_price"),
        F.col("settings.flight.bluebizz").alias("bluebizz"),
        F.col("settings.config.ssoConnect").alias("ssoConnect"),
    )
    if ordered:
        base = base.orderBy(F.col("createdAt").desc_nulls_last(), F.col("societyId"))
    return base


def payment_method(card_holder: Column, mandate_id: Column) -> Column:
    """Lodged card when a card holder is set (empty counts), else mandate, else transfer."""
    return (
        F.when(card_holder.isNotNull(), F.lit(PAYMENT_CARD))
        .when(mandate_id.isNotNull(), F.lit(PAYMENT_MANDATE))
        .otherwise(F.lit(PAYMENT_TRANSFER))
    )


def billing_entities(societies: DataFrame, replacements=NAME_REPLACEMENTS) -> DataFrame:
    """One row per entity embedded in a company, with its payment method.

    Every company counts whatever its status; null or empty entity arrays give no
    row. The company's lodged card outranks an entity's mandate; the mandate's
    status plays no part.
    """
    exploded = societies.select(
        "_id",
        "name",
        F.col("settings.amex.cardHolderName").alias("amex"),
        F.explode("billings").alias("entity"),
    )
    return exploded.select(
        F.col("_id").alias("societyId"),
        clean_company_name(F.col("name"), replacements).alias("societyName"),
        F.col("entity.raison").alias("raison"),
        F.col("entity.address.label").alias("address"),
        F.col("entity.service").alias("service"),
        F.col("entity.mandatId").alias("mandatId"),
        F.col("entity.status").alias("mandat_status"),
        "amex",
        payment_method(F.col("amex"), F.col("entity.mandatId")).alias("payment"),
    )


def inactive_entities(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Entities with status exactly 'unactive' that reach a company, with its stored name."""
    entities = billings.where(F.col("status") == "unactive").select(
        "_id",
        "raison",
        F.col("address.label").alias("address"),
        "status",
        object_id(F.col("companyId")).alias("companyKey"),
    )
    companies = societies.select(F.col("_id").alias("companyKey"), "name")
    return entities.join(companies, "companyKey", "inner").select("_id", "name", "raison", "address", "status")


def tariff_companies(societies: DataFrame, replacements=NAME_REPLACEMENTS) -> DataFrame:
    """Fare settings of active companies not named like the excluded pattern, as text.

    Companies without a name stay. Texts that are missing become ''.
    """
    sabre = F.col("settings.flight.sabre")
    picked = active_companies(societies).where(
        ~F.coalesce(F.col("name").rlike(TARIFF_EXCLUDED_NAME), F.lit(False))
    )
    return picked.select(
        F.col("_id").alias("societyId"),
        blank_if_null(F.upper(clean_company_name(F.col("name"), replacements))).alias("societyName"),
        blank_if_null(F.col("settings.hotel.SAB")).alias("hotel"),
        blank_if_null(join_present(sabre["vendor"])).alias("flights"),
        blank_if_null(map_to_text(F.col("corporateCodes"))).alias("corporateCodes"),
        voucher_label(F.col("fullVoucher"), FULL_VOUCHER_TRUE, FULL_VOUCHER_FALSE, MISSING_MARK).alias("full"),
        blank_if_null(first_match(sabre, lambda x: x["type"] == "FareCode", lambda x: x["value"])).alias(
            "fareCodeValue"
        ),
    )


def negotiated_tariffs(societies: DataFrame, ledger: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Tariff companies left-joined to their ledger rows and CRM records.

    Ledger rows match on company id and upper-cased company name together; CRM
    records match on company id. Neither join checks uniqueness, so a company
    gets one row per ledger match and CRM match. A missing CRM status shows '-'.
    The ledger join is written so that a company with a very large share of the
    ledger does not end up in a single task; it reads ``ledger`` twice, so pass
    a written or checkpointed ledger rather than a long lazy plan.
    """
    companies = tariff_companies(societies)
    ledger_side = ledger.select(
        F.col("companyId").alias("societyId"),
        F.upper(F.col("societyName")).alias("societyName"),
        "raison",
        "year_month",
        "month",
        "year",
        "billingId",
        "range",
        "totalAmount",
        "count",
        "month_labels",
    )
    crm_side = portfolio.select(
        "societyId",
        F.upper(F.col("societyName")).alias("societyName_y"),
        "company_status",
        "company_golive",
        "signature",
        "fin_contrat",
        "awarde",
        "account",
        "churn",
    )
    with_ledger = left_join_small_preserved(companies, ledger_side, ["societyId", "societyName"])
    joined = with_ledger.join(crm_side, "societyId", "left")
    return joined.select(
        "societyId",
        "societyName",
        "hotel",
        "flights",
        "corporateCodes",
        "full",
        "fareCodeValue",
        "raison",
        "year_month",
        "month",
        "year",
        "billingId",
        "range",
        "totalAmount",
        "count",
        "month_labels",
        "societyName_y",
        F.coalesce(F.col("company_status"), F.lit(MISSING_MARK)).alias("company_status"),
        "company_golive",
        "signature",
        "fin_contrat",
        "awarde",
        "account",
        "churn",
    )


# Reference SQL (DuckDB) stating what the company jobs return, as test oracles.
COMPANY_BASE_SQL = """
SELECT _id AS societyId, id, replace(name, '+Simple', 'Plus Simple') AS societyName, status,
       sub_price, fceCode, createdAt, salesName, fullVoucher,
       list_filter(list_transform(settings.subscriptions, lambda x: x.name), lambda x: x IS NOT NULL)[1] AS pack_name,
       list_filter(list_transform(settings.subscriptions, lambda x: x.price.amount), lambda x: x IS NOT NULL)[1] AS pack_price,
       settings.flight.bluebizz AS bluebizz, settings.config.ssoConnect AS ssoConnect
FROM societies
WHERE status = 0
"""

BILLING_ENTITIES_SQL = """
SELECT s._id AS societyId, replace(s.name, '+Simple', 'Plus Simple') AS societyName,
       e.raison, e.address.label AS address, e.service, e.mandatId, e.status AS mandat_status,
       s.settings.amex.cardHolderName AS amex,
       CASE WHEN s.settings.amex.cardHolderName IS NOT NULL THEN 'carte logée'
            WHEN e.mandatId IS NOT NULL THEN 'mandat' ELSE 'virement' END AS payment
FROM societies s CROSS JOIN UNNEST(s.billings) AS t(e)
"""

INACTIVE_ENTITIES_SQL = """
SELECT b._id, s.name, b.raison, b.address.label AS address, b.status
FROM billings b JOIN societies s ON s._id = lower(b.companyId)
WHERE b.status = 'unactive' AND regexp_full_match(b.companyId, '[0-9a-fA-F]{24}')
"""


def _tariffs_sql() -> str:
    from facturo.plans.consumption import CONSUMPTION_LEDGER_SQL
    from facturo.plans.crm import CRM_PORTFOLIO_SQL

    # DuckDB upper-cases 'ß' to 'ẞ' where Unicode full case mapping gives 'SS'.
    up = "replace(upper({}), 'ẞ', 'SS')"
    return f"""
WITH led AS ({CONSUMPTION_LEDGER_SQL}),
crm AS ({CRM_PORTFOLIO_SQL}),
co AS (
  SELECT _id AS societyId,
         COALESCE({up.format("replace(name, '+Simple', 'Plus Simple')")}, '') AS societyName,
         COALESCE(settings.hotel.SAB, '') AS hotel,
         COALESCE(array_to_string(list_filter(list_transform(settings.flight.sabre, lambda x: x.vendor),
                                              lambda v: v IS NOT NULL), ', '), '') AS flights,
         COALESCE(array_to_string(list_transform(map_entries(corporateCodes),
                                                 lambda e: e.key || ': ' || COALESCE(e.value, 'None')), ', '), '') AS corporateCodes,
         CASE WHEN fullVoucher THEN 'Plein Credit' WHEN NOT fullVoucher THEN 'False' ELSE '-' END AS "full",
         COALESCE(list_transform(list_filter(settings.flight.sabre, lambda x: x.type = 'FareCode'),
                                 lambda x: x.value)[1], '') AS fareCodeValue
  FROM societies
  WHERE status = 0 AND NOT COALESCE(regexp_matches(name, 'newrest', 'i'), false)
)
SELECT co.societyId, co.societyName, co.hotel, co.flights, co.corporateCodes, co."full", co.fareCodeValue,
       l.raison, l.year_month, l.month, l.year, l.billingId, l."range", l.totalAmount, l."count", l.month_labels,
       c.societyName_y, COALESCE(c.company_status, '-') AS company_status, c.company_golive, c.signature,
       c.fin_contrat, c.awarde, c.account, c.churn
FROM co
LEFT JOIN (SELECT companyId AS societyId, {up.format("societyName")} AS societyName, raison, year_month, month, year,
                  billingId, "range", totalAmount, "count", month_labels FROM led) l
  ON l.societyId = co.societyId AND l.societyName = co.societyName
LEFT JOIN (SELECT societyId, {up.format("societyName")} AS societyName_y, company_status, company_golive, signature,
                  fin_contrat, awarde, account, churn FROM crm) c
  ON c.societyId = co.societyId
"""


NEGOTIATED_TARIFFS_SQL = _tariffs_sql()
