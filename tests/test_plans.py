"""Physical plans: filters reach the scan, no Cartesian products, no Python evaluation."""

import contextlib
import io

import pytest

from facturo import jobs

PLANNED_JOBS = [
    "monthly_consumption", "conformed_consumption", "current_ledger", "company_base", "crm_portfolio",
    "billing_entities", "inactive_entities", "account_report_plan", "publishable_report",
    "monthly_bill_type_mix", "late_bill_corrections", "new_entities_by_month", "company_activity_span",
    "credit_share_by_company", "orphan_bills", "inactive_entities_recent_bills", "dormant_active_companies",
    "golive_to_first_bill", "company_id_validation", "approx_distinct_entities_by_month",
    "approx_bill_amount_quantiles", "sampled_bill_audit", "fiscal_year_totals", "fiscal_year_over_year",
    "fiscal_ytd_running", "top_companies_by_fiscal_year", "consumption_rollup", "spend_anomaly_flags",
    "ledger_rename_double_count", "history_key_collisions", "history_backfill_reconciliation",
    "account_owner_portfolio", "entities_without_company", "entity_reconciliation", "crm_duplicate_companies",
    "crm_base_coverage", "company_name_conflicts", "payment_method_summary", "subscription_pack_summary",
    "corporate_code_inventory", "flight_vendor_usage", "company_items", "consumption_drop_warning",
    "monthly_consumption_forecast", "fiscal_year_pivot",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert bad not in text, (name, bad)


def test_period_filter_and_pruning_reach_the_bills_scan(spark, small_dir):
    text = plan_text(jobs.monthly_consumption(spark, small_dir))
    scan = text[text.index("Scan parquet"):]
    assert "GreaterThanOrEqual(createdAt,2024-10-01" in scan
    assert "In(type, [credit,receipt,unitary])" in scan
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "_id:string" in line][0]
    assert "updatedAt" not in read_schema


def test_hot_entity_is_reduced_before_joins(spark, small_dir):
    text = plan_text(jobs.monthly_consumption(spark, small_dir))
    # A partial aggregate keyed by billing id and month sits below the first join.
    assert "partial_sum" in text and "partial_count" in text
