"""Account follow-up: consumption drops and contracts ending soon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.names import NAME_REPLACEMENTS, clean_company_name, comparable_name
from facturo.operators.aggregate import money_sum
from facturo.plans.ledger_analytics import company_ledger, fiscal_year_over_year
from facturo.sources.schemas import MONEY

# Fiscal years shown side by side in the warning sheet, and their column names.
WARNING_YEARS = {"2022-2023": "fy_2022_2023", "2023-2024": "fy_2023_2024", "2024-2025": "fy_2024_2025"}

# Date formats found in the CRM contract-end field.
CONTRACT_END_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def consumption_drop_warning(
    ledger: DataFrame, societies: DataFrame, warning_sheet: DataFrame | None = None, replacements=NAME_REPLACEMENTS
) -> DataFrame:
    """Companies whose consumption fell from one fiscal year to the next.

    A company without consumption in a fiscal year that the ledger covers fell to 0.
    One row per company with at least one drop: its yearly totals side by side
    (the warning sheet's layout), the latest fiscal year that fell, the fall in
    amount and percent, and — when the hand-kept sheet is given — the sheet's
    value for the last fiscal year under the same upper-cased name, to
    reconcile the two.
    """
    covered = company_ledger(ledger).select("range").distinct()
    change = F.coalesce("amount", F.lit(0)) - F.col("prev_amount")
    drops = (
        fiscal_year_over_year(ledger)
        .join(covered, "range", "left_semi")
        .withColumn("change", change.cast(MONEY))
        .where(F.col("change") < 0)
        .withColumn("change_pct", F.try_divide(100.0 * F.col("change").cast("double"), F.col("prev_amount").cast("double")))
    )
    latest = drops.groupBy("companyId").agg(
        F.max_by(F.struct("range", "prev_amount", "amount", "change", "change_pct"), F.col("range")).alias("d")
    )
    totals = company_ledger(ledger).where(F.col("range").isin(list(WARNING_YEARS)))
    wide = (
        totals.groupBy("companyId")
        .pivot("range", list(WARNING_YEARS))
        .agg(money_sum(F.col("totalAmount")))
    )
    for label, column in WARNING_YEARS.items():
        wide = wide.withColumnRenamed(label, column)
    names = societies.select(
        F.col("_id").alias("companyId"), F.upper(clean_company_name(F.col("name"), replacements)).alias("societyName")
    )
    out = latest.join(wide, "companyId", "left").join(names, "companyId", "left").select(
        "companyId",
        "societyName",
        *WARNING_YEARS.values(),
        F.col("d.range").alias("dropped_in"),
        F.col("d.change").alias("drop_amount"),
        F.col("d.change_pct").alias("drop_pct"),
    )
    if warning_sheet is not None:
        sheet = (
            warning_sheet.where(F.col("societyName").isNotNull())
            .groupBy(comparable_name(F.col("societyName")).alias("_name"))
            .agg(F.max("fy_2024_2025").alias("sheet_fy_2024_2025"))
        )
        out = out.join(sheet, comparable_name(out["societyName"]) == sheet["_name"], "left").drop("_name")
    else:
        out = out.withColumn("sheet_fy_2024_2025", F.lit(None).cast("double"))
    return out


def contract_end_date(text) -> F.Column:
    """CRM contract-end text read as a date in any of the known formats, else null."""
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in CONTRACT_END_FORMATS])


def contract_end_exposure(
    portfolio: DataFrame, ledger: DataFrame, monthly: DataFrame, bills: DataFrame, horizon_days: int = 366
) -> DataFrame:
    """Companies whose CRM contract ends within ``horizon_days`` of the latest bill, with their consumption.

    The reference date is the latest bill creation date in the export, so the
    report is reproducible on a snapshot. Recent consumption is the total of the
    twelve calendar months up to that date's in ``monthly``, the monthly consumption
    with an open calendar; the fiscal year's total comes from the ledger. One row
    per company and contract end, however many CRM records carry it.
    """
    as_of = bills.select(F.max(F.to_date("createdAt"))).scalar()
    contracts = (
        portfolio.where(F.col("societyId").isNotNull())
        .select("societyId", F.col("societyName").alias("crm_name"), "account", "company_status",
                contract_end_date(F.col("fin_contrat")).alias("contract_end"))
        .where(F.col("contract_end").isNotNull())
        .where(F.col("contract_end").between(as_of, F.date_add(as_of, horizon_days)))
        .groupBy("societyId", "contract_end")
        .agg(F.min(F.struct("crm_name", "account", "company_status")).alias("crm"))
        .select("societyId", "contract_end", "crm.*")
    )
    company = F.lower("companyId").alias("societyId")
    first_month = F.add_months(F.trunc(as_of, "month"), -11)
    recent = (
        monthly.where(F.col("year_month") >= first_month)
        .groupBy(company)
        .agg(money_sum(F.col("totalAmount")).alias("last_12_months"))
    )
    fiscal = (
        ledger.where(F.col("range") == "2024-2025")
        .groupBy(company)
        .agg(money_sum(F.col("totalAmount")).alias("fy_2024_2025"))
    )
    return contracts.join(recent, "societyId", "left").join(fiscal, "societyId", "left").select(
        "societyId",
        "crm_name",
        "account",
        "company_status",
        "contract_end",
        F.datediff(F.col("contract_end"), as_of).alias("days_left"),
        F.coalesce(F.col("last_12_months"), F.lit(0).cast("decimal(18,2)")).alias("last_12_months"),
        F.coalesce(F.col("fy_2024_2025"), F.lit(0).cast("decimal(18,2)")).alias("fy_2024_2025"),
    )
