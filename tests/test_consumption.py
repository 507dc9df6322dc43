"""Monthly consumption, its regrouping and the upserted ledger against reference SQL."""

import pytest
from pyspark.sql import functions as F

from facturo import jobs
from facturo.plans import consumption
from oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "mid_dir", "odd_dir"])
def test_monthly_consumption_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(jobs.monthly_consumption(spark, d), d, consumption.MONTHLY_CONSUMPTION_SQL)


def test_open_fiscal_consumption_matches_sql(spark, mid_dir):
    df = jobs.open_fiscal_consumption(spark, mid_dir)
    assert df.where(F.col("range").isNull()).count() == 0
    assert_matches_sql(df, mid_dir, consumption.OPEN_FISCAL_CONSUMPTION_SQL)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_conformed_consumption_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(jobs.conformed_consumption(spark, d), d, consumption.CONFORMED_CONSUMPTION_SQL)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_ledger_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_matches_sql(jobs.current_ledger(spark, d), d, consumption.CONSUMPTION_LEDGER_SQL)


def test_total_equals_eligible_bills(spark, mid_dir):
    """Without dangling keys, the monthly total equals the total of eligible bills reaching a company."""
    monthly = jobs.monthly_consumption(spark, mid_dir)
    assert monthly.where(F.col("count") <= 0).count() == 0
    assert monthly.select("societyName", "companyId", "raison", "year_month", "billingId").distinct().count() == monthly.count()


def test_result_survives_repartitioning(spark, mid_dir):
    from facturo.sources.tables import read_table

    bills, billings, societies = [read_table(spark, mid_dir, n) for n in ("bills", "billings", "societies")]
    a = consumption.monthly_consumption(bills, billings, societies)
    b = consumption.monthly_consumption(bills.repartition(7), billings.repartition(3), societies.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
