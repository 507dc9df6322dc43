"""Runnable jobs: each takes a Spark session and the folder of exported tables.

These are the entry points a scheduler calls. Each loads what it needs with
:func:`facturo.sources.tables.read_table`, builds the plan from
:mod:`facturo.plans` and returns the result DataFrame (lazily, unless the job
writes a table, in which case it returns what was written).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.functions.calendar import BACKFILL_START, NEXT_PERIOD_RANGES, NEXT_PERIOD_START
from facturo.operators.dedupe import keep_last
from facturo.plans import (
    accounts,
    clusters,
    companies,
    company_summaries,
    consumption,
    crm,
    followup,
    ledger,
    ledger_analytics,
    models,
    nightly,
    pseudonyms,
    quality,
    releases,
    reports,
    sheets,
    year_end,
)
from facturo.plans import bills as bills_plans
from facturo.sources.delimited import read_delimited, write_delimited
from facturo.sources.schemas import LEDGER, LEDGER_KEY
from facturo.sources.tables import (
    inputs_digest,
    job_dir,
    live_version_path,
    read_table,
    reliable_copy,
    replace_table,
    stream_path,
    table_exists,
    table_order,
    table_path,
)
from facturo.streaming import bills_stream


def _session(spark: SparkSession) -> SparkSession:
    # Month buckets and the period cutoff are UTC instants.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(_session(spark), folder, n) for n in names]


# --- Consumption -----------------------------------------------------------


def monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Billed amount and count per entity, company and month since the period start."""
    return consumption.monthly_consumption(*_tables(spark, folder, "bills", "billings", "societies"))


def open_fiscal_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumption labelled with an open-ended October fiscal calendar."""
    return consumption.monthly_consumption(
        *_tables(spark, folder, "bills", "billings", "societies"), open_calendar=True
    )


def conformed_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumption regrouped per entity, month and fiscal year."""
    return consumption.conformed_consumption(monthly_consumption(spark, folder))


def current_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The upserted ledger as a lazy plan (nothing written)."""
    history = read_table(_session(spark), folder, "consumption_history", with_order=True)
    return consumption.consumption_ledger(history, conformed_consumption(spark, folder))


def ledger_path(spark: SparkSession, folder: str) -> str:
    """Where the ledger built from the exports in ``folder`` is published."""
    return f"{job_dir(spark, 'consumption_ledger', folder)}/ledger"


def consumption_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current period over the history and publish the ledger table."""
    return ledger.write_ledger(current_ledger(spark, folder), ledger_path(spark, folder))


def consumption_ledger_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and republish the ledger; safe to run again after any interruption.

    If the live ledger was made from the same inputs, nothing is written.
    """
    rebuilt = current_ledger(spark, folder)
    return ledger.write_ledger(rebuilt, ledger_path(spark, folder), inputs_digest(rebuilt))


def fiscal_year_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close the reporting period: freeze its ledger as history and report the next fiscal year on top of it."""
    opened = consumption.monthly_consumption(
        *_tables(spark, folder, "bills", "billings", "societies"), since=NEXT_PERIOD_START, ranges=NEXT_PERIOD_RANGES
    )
    path = f"{job_dir(spark, 'fiscal_year_close', folder)}/closed"
    return ledger.close_fiscal_year(current_ledger(spark, folder), consumption.conformed_consumption(opened), path)


def ledger_incremental_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current period into the fiscal-year-partitioned ledger table in place."""
    history = read_table(_session(spark), folder, "consumption_history", with_order=True)
    path = f"{job_dir(spark, 'ledger_incremental_upsert', folder)}/ledger"
    return ledger.merge_into_ledger(spark, path, history, conformed_consumption(spark, folder))


def consumption_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed consumption rebuilt from every bill since the history start, written."""
    rebuilt = consumption.consumption_backfill(*_tables(spark, folder, "bills", "billings", "societies"))
    path = f"{job_dir(spark, 'consumption_backfill', folder)}/history"
    return ledger.write_ledger(rebuilt, path)


# --- Companies and CRM -----------------------------------------------------


def company_base(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies with subscription pack and settings, newest first."""
    return companies.company_base(*_tables(spark, folder, "societies"))


def crm_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded CRM portfolio, one row per organisation."""
    return crm.crm_portfolio(*_tables(spark, folder, "crm_pages"))


def crm_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CRM records with page and position."""
    return crm.crm_records(*_tables(spark, folder, "crm_pages"))


def negotiated_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Fare settings of active companies with their ledger rows and CRM record.

    The ledger is read twice by the tariff join, so it is checkpointed once.
    """
    (societies,) = _tables(spark, folder, "societies")
    ledger_df = reliable_copy(current_ledger(spark, folder))
    return companies.negotiated_tariffs(societies, ledger_df, crm_portfolio(spark, folder))


def billing_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded billing entities with their payment method."""
    return companies.billing_entities(*_tables(spark, folder, "societies"))


def inactive_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities marked unactive with their company's name."""
    return companies.inactive_entities(*_tables(spark, folder, "billings", "societies"))


# --- Reports -----------------------------------------------------------------


def account_report_plan(
    spark: SparkSession, folder: str, ledger_df: DataFrame | None = None, portfolio: DataFrame | None = None
) -> DataFrame:
    """The account report as a lazy plan over ``ledger_df`` and ``portfolio`` (default: built from the exports)."""
    (societies,) = _tables(spark, folder, "societies")
    led = current_ledger(spark, folder) if ledger_df is None else ledger_df
    return reports.account_report(
        led,
        companies.company_base(societies, ordered=False),
        crm_portfolio(spark, folder) if portfolio is None else portfolio,
    )


def account_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows enriched with company base and CRM attributes, written as a table."""
    path = f"{job_dir(spark, 'account_report', folder)}/report"
    report = account_report_plan(spark, folder)
    return spark.read.schema(report.schema).parquet(replace_table(report, path))


def publishable_report(spark: SparkSession, folder: str) -> DataFrame:
    """The account report as a flat publishable table."""
    return reports.publishable_report(account_report_plan(spark, folder))


def warning_report_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The hand-kept warning sheet with missing tokens as null and numbers parsed."""
    return reports.warning_report_clean(*_tables(spark, folder, "warning_report"))


def report_set(
    spark: SparkSession, folder: str, ledger_df: DataFrame | None = None, portfolio: DataFrame | None = None
) -> dict:
    """The five publishable reports keyed by destination; warning is None when its input is missing."""
    (societies, billings) = _tables(spark, folder, "societies", "billings")
    led = current_ledger(spark, folder) if ledger_df is None else ledger_df
    crm_side = crm_portfolio(spark, folder) if portfolio is None else portfolio
    warning = None
    if table_exists(spark, table_path(folder, "warning_report")):
        warning = warning_report_clean(spark, folder)
    return {
        "conso_updated": account_report_plan(spark, folder, led, crm_side),
        "tarif_nego": companies.negotiated_tariffs(societies, led, crm_side),
        "warning": warning,
        "entities": companies.billing_entities(societies),
        "entities_unactive": companies.inactive_entities(billings, societies),
    }


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five reports, each fully overwritten, and return the cells written.

    The ledger feeds two reports, so it is computed once and checkpointed (a
    reliable copy in the checkpoint folder) instead of being rebuilt per report.
    """
    shared = reliable_copy(current_ledger(spark, folder))
    root = f"{job_dir(spark, 'publish_reports', folder)}/published"
    return reports.publish_reports(spark, report_set(spark, folder, shared), root)


def report_release_changes(
    spark: SparkSession, folder: str, first_until: dt.datetime = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Publish a release as of ``first_until``, then one with all bills, and tell what changed.

    Each ledger feeds two reports and is written once as a table, with the months of an
    entity side by side as they repeat its names and ids. The CRM portfolio feeds both
    releases and is decoded once.
    """
    bills, billings, societies = _tables(spark, folder, "bills", "billings", "societies")
    history = read_table(spark, folder, "consumption_history", with_order=True)
    base = job_dir(spark, "report_release_changes", folder)
    root = f"{base}/releases"
    portfolio = reliable_copy(crm_portfolio(spark, folder))
    for known in (bills.where(F.col("updatedAt") < F.lit(first_until)), bills):
        current = consumption.conformed_consumption(consumption.monthly_consumption(known, billings, societies))
        upserted = consumption.consumption_ledger(history, current, together=("billingId",))
        shared = ledger.write_ledger(upserted, f"{base}/ledger")
        releases.publish_release(spark, report_set(spark, folder, shared, portfolio), root)
    return releases.release_changes(spark, root)


# --- Accounts ------------------------------------------------------------------


def company_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Companies first billed in a month that are still billed in each later month."""
    return accounts.company_cohort_retention(*_tables(spark, folder, "bills", "billings", "societies"))


def unbilled_booking_months(spark: SparkSession, folder: str) -> DataFrame:
    """Company months with booked items but no bill."""
    return accounts.unbilled_booking_months(*_tables(spark, folder, "society_items", "bills", "billings", "societies"))


def consumption_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    """Each fiscal year's consumption by payment method."""
    return accounts.consumption_by_payment_method(
        current_ledger(spark, folder), *_tables(spark, folder, "billings", "societies")
    )


def company_account_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One line for each active company for its account manager."""
    return accounts.company_account_sheet(
        *_tables(spark, folder, "societies", "billings", "bills"), crm_portfolio(spark, folder), current_ledger(spark, folder)
    )


def billed_to_reported(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each fiscal year's billing the consumption report shows, and why the rest is missing."""
    return year_end.billed_to_reported(*_tables(spark, folder, "bills", "billings", "societies"))


def late_billing_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """What late bills are expected to add to the months of the closed fiscal year."""
    return year_end.late_billing_accrual(*_tables(spark, folder, "bills"))


def paged_ledger_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ledger in reading order as numbered text sheets."""
    return sheets.publish_sheets(current_ledger(spark, folder), f"{job_dir(spark, 'paged_ledger', folder)}/sheets")


def pseudonymised_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Write the company and CRM tables without personal data and list the substitutes.

    The key comes from ``spark.facturo.pseudonym.secret``, which gives the same
    substitutes in every run; where it is unset, a new random key serves this run only.
    """
    societies, crm_pages = _tables(spark, folder, "societies", "crm_pages")
    secret = spark.conf.get("spark.facturo.pseudonym.secret", None) or secrets.token_hex(32)
    path = f"{job_dir(spark, 'pseudonymised_copy', folder)}/copy"
    return pseudonyms.write_copies(societies, crm_pages, secret.encode(), path)


# --- Bills -------------------------------------------------------------------


def monthly_bill_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bill counts and amounts per calendar month and stored type."""
    return bills_plans.monthly_bill_type_mix(*_tables(spark, folder, "bills"))


def late_bill_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Bills changed more than 30 days after creation, per entity and creation month."""
    return bills_plans.late_bill_corrections(*_tables(spark, folder, "bills"))


def new_entities_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Billing entities billed for the first time, and at all, per month."""
    return bills_plans.new_entities_by_month(*_tables(spark, folder, "bills", "billings"))


def company_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last bill, active months and entities per company."""
    return bills_plans.company_activity_span(*_tables(spark, folder, "bills", "billings", "societies"))


def credit_share_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Share of credit notes among each company's documents in the period."""
    return bills_plans.credit_share_by_company(*_tables(spark, folder, "bills", "billings", "societies"))


def orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Billing ids used by bills that match no entity."""
    return bills_plans.orphan_bills(*_tables(spark, folder, "bills", "billings"))


def inactive_entities_recent_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Unactive entities still billed in the period."""
    return bills_plans.inactive_entities_recent_bills(*_tables(spark, folder, "bills", "billings"))


def dormant_active_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies with no billed document in the period."""
    return bills_plans.dormant_active_companies(*_tables(spark, folder, "bills", "billings", "societies"))


def golive_to_first_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Days between CRM go-live and first billed document per company."""
    bills, billings, societies = _tables(spark, folder, "bills", "billings", "societies")
    return bills_plans.golive_to_first_bill(crm_portfolio(spark, folder), bills, billings, societies)


def company_id_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Entities reached by eligible bills whose company id is malformed."""
    return bills_plans.company_id_validation(*_tables(spark, folder, "bills", "billings"))


def bills_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct bills; invalid ones are written to the quarantine table with a reason."""
    checked = bills_plans.checked_bills(*_tables(spark, folder, "bills"))
    root = job_dir(spark, "bills_validated", folder)
    replace_table(checked, f"{root}/bills_checked")
    stored = spark.read.parquet(live_version_path(spark, f"{root}/bills_checked"))
    replace_table(bills_plans.quarantined_bills(stored), f"{root}/bills_quarantine")
    return bills_plans.valid_bills(stored)


def approx_distinct_entities_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct billing entities per month."""
    return bills_plans.approx_distinct_entities_by_month(*_tables(spark, folder, "bills"))


def approx_bill_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate bill amount percentiles per fiscal year."""
    return bills_plans.approx_bill_amount_quantiles(*_tables(spark, folder, "bills"))


def approx_top_billing_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Billing entities carrying at least one percent of the period's bills."""
    return bills_plans.approx_top_billing_entities(*_tables(spark, folder, "bills"))


def sampled_bill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of the period's bills."""
    return bills_plans.sampled_bill_audit(*_tables(spark, folder, "bills"))


# --- Ledger analyses -----------------------------------------------------------


def fiscal_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption per company and fiscal year over the ledger."""
    return ledger_analytics.fiscal_year_totals(current_ledger(spark, folder))


def fiscal_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each company's consumption from one fiscal year to the next."""
    return ledger_analytics.fiscal_year_over_year(current_ledger(spark, folder))


def fiscal_ytd_running(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumption with its fiscal year-to-date running total."""
    return ledger_analytics.fiscal_ytd_running(current_ledger(spark, folder))


def top_companies_by_fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest companies by consumption in each fiscal year."""
    return ledger_analytics.top_companies_by_fiscal_year(current_ledger(spark, folder))


def consumption_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger totals per company-month, company-year, fiscal year and overall."""
    return ledger_analytics.consumption_rollup(current_ledger(spark, folder))


def spend_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Entity months far above the entity's usual monthly consumption."""
    return ledger_analytics.spend_anomaly_flags(current_ledger(spark, folder))


def ledger_rename_double_count(spark: SparkSession, folder: str) -> DataFrame:
    """Entity months counted more than once in the ledger."""
    return ledger_analytics.ledger_rename_double_count(current_ledger(spark, folder))


def history_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the frozen history and the values the upsert keeps."""
    history = read_table(_session(spark), folder, "consumption_history", with_order=True)
    return ledger_analytics.history_key_collisions(history)


def history_backfill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Entity months where the frozen history and the bills disagree."""
    history = read_table(_session(spark), folder, "consumption_history", with_order=True)
    last = keep_last(history, list(LEDGER_KEY), table_order())
    rebuilt = consumption.consumption_backfill(*_tables(spark, folder, "bills", "billings", "societies"))
    return ledger_analytics.history_backfill_reconciliation(last, rebuilt)


def account_owner_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Companies, active companies and fiscal-year consumption per CRM account owner."""
    return ledger_analytics.account_owner_portfolio(crm_portfolio(spark, folder), current_ledger(spark, folder))


# --- Quality -------------------------------------------------------------------


def entities_without_company(spark: SparkSession, folder: str) -> DataFrame:
    """Billing entities whose company id is missing, malformed or unknown."""
    return quality.entities_without_company(*_tables(spark, folder, "billings", "societies"))


def entity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Billing entities compared between the collection and the embedded copies."""
    return quality.entity_reconciliation(*_tables(spark, folder, "billings", "societies"))


def crm_duplicate_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Companies carried by several CRM organisations."""
    return quality.crm_duplicate_companies(crm_portfolio(spark, folder))


def crm_base_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies without CRM record and CRM ids without active company."""
    (societies,) = _tables(spark, folder, "societies")
    return quality.crm_base_coverage(companies.company_base(societies, ordered=False), crm_portfolio(spark, folder))


def company_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose names differ between ledger, base and CRM."""
    return quality.company_name_conflicts(account_report_plan(spark, folder))


def company_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of companies linked by shared billing ids or entity legal names."""
    return clusters.company_duplicate_clusters(*_tables(spark, folder, "billings", "societies"))


# --- Company summaries ---------------------------------------------------------


def payment_method_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Embedded entities per company and payment method."""
    return company_summaries.payment_method_summary(billing_entities(spark, folder))


def subscription_pack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies, revenue and sign-on adoption per subscription pack."""
    (societies,) = _tables(spark, folder, "societies")
    return company_summaries.subscription_pack_summary(companies.company_base(societies, ordered=False))


def corporate_code_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Negotiated corporate codes per company and airline."""
    return company_summaries.corporate_code_inventory(*_tables(spark, folder, "societies"))


def flight_vendor_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Fare settings per airline vendor among active companies."""
    return company_summaries.flight_vendor_usage(*_tables(spark, folder, "societies"))


def company_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every company with the sorted list of its booked items."""
    return company_summaries.company_items(*_tables(spark, folder, "societies", "society_items"))


# --- Follow-up and models ------------------------------------------------------


def consumption_drop_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose consumption fell from one fiscal year to the next."""
    (societies,) = _tables(spark, folder, "societies")
    sheet = None
    if table_exists(spark, table_path(folder, "warning_report")):
        sheet = warning_report_clean(spark, folder)
    return followup.consumption_drop_warning(reliable_copy(current_ledger(spark, folder)), societies, sheet)


def contract_end_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Consumption of companies whose CRM contract ends soon."""
    bills, billings, societies = _tables(spark, folder, "bills", "billings", "societies")
    monthly = consumption.monthly_consumption(
        bills, billings, societies, since=BACKFILL_START, open_calendar=True
    )
    return followup.contract_end_exposure(crm_portfolio(spark, folder), current_ledger(spark, folder), monthly, bills)


def _features(spark: SparkSession, folder: str) -> DataFrame:
    billings, societies = _tables(spark, folder, "billings", "societies")
    ledger_df = reliable_copy(current_ledger(spark, folder))
    return reliable_copy(models.company_features(ledger_df, billings, societies))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability per CRM-linked company from a logistic regression."""
    (societies,) = _tables(spark, folder, "societies")
    portfolio = crm_portfolio(spark, folder).join(
        societies.select(F.col("_id").alias("societyId")), "societyId", "left_semi"
    )
    return models.churn_risk_scores(portfolio, _features(spark, folder))


def monthly_consumption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month consumption forecast per company from its ledger trend."""
    return models.monthly_consumption_forecast(reliable_copy(current_ledger(spark, folder)))


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Active companies clustered into segments."""
    (societies,) = _tables(spark, folder, "societies")
    return models.company_segments(_features(spark, folder), societies)


def crm_company_name_match(spark: SparkSession, folder: str) -> DataFrame:
    """Companies proposed for CRM organisations without a company id."""
    (societies,) = _tables(spark, folder, "societies")
    return models.crm_company_name_match(crm.latest_records(crm_records(spark, folder)), societies)


# --- Streaming ----------------------------------------------------------------


# Files per micro-batch when catching up on a backlog, so a batch's size (and
# its state update) stays bounded however many export files have accumulated.
STREAM_FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, folder: str):
    return bills_stream.bill_stream(
        _session(spark), stream_path(folder, "bills"), max_files_per_trigger=STREAM_FILES_PER_BATCH
    )


def streaming_monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumption kept current from the bill stream."""
    base = job_dir(spark, "streaming_monthly_consumption", folder)
    billings, societies = _tables(spark, folder, "billings", "societies")
    return bills_stream.streaming_monthly_consumption(
        _stream(spark, folder), billings, societies, f"{base}/table", f"{base}/_checkpoint"
    )


def streaming_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The consumption ledger maintained from the bill stream."""
    base = job_dir(spark, "streaming_ledger_upsert", folder)
    billings, societies = _tables(spark, folder, "billings", "societies")
    history = read_table(spark, folder, "consumption_history", with_order=True)
    return bills_stream.streaming_ledger_upsert(
        _stream(spark, folder), billings, societies, history, f"{base}/monthly", f"{base}/ledger", f"{base}/_checkpoint"
    )


def streaming_bill_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Valid streamed bills, once each; invalid ones go to the quarantine table."""
    base = job_dir(spark, "streaming_bill_quarantine", folder)
    return bills_stream.streaming_bill_quarantine(
        _stream(spark, folder), f"{base}/valid", f"{base}/quarantine", f"{base}/_checkpoint"
    )


def streaming_daily_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Daily billed totals per type from the bill stream."""
    base = job_dir(spark, "streaming_daily_billing", folder)
    return bills_stream.streaming_daily_billing(_stream(spark, folder), f"{base}/table", f"{base}/_checkpoint")


def streaming_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late bills per arrival day from the bill stream."""
    base = job_dir(spark, "streaming_late_arrivals", folder)
    return bills_stream.streaming_late_arrivals(_stream(spark, folder), f"{base}/table", f"{base}/_checkpoint")


def nightly_account_run(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled end-to-end run with a status row per step."""
    return nightly.nightly_account_run(_session(spark), folder, job_dir(spark, "nightly_account_run", folder))


def ledger_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the ledger as ';'-delimited UTF-8 text with a header and read it back by name."""
    path = f"{job_dir(spark, 'ledger_csv_roundtrip', folder)}/ledger_csv"
    write_delimited(current_ledger(spark, folder), path)
    return read_delimited(spark, path, LEDGER)


def fiscal_year_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's consumption per fiscal year, side by side."""
    (societies,) = _tables(spark, folder, "societies")
    return ledger_analytics.fiscal_year_pivot(current_ledger(spark, folder), societies)
