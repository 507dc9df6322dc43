"""What finance asks at the close of a fiscal year: what the report leaves out, and what is still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.calendar import BACKFILL_START, NEXT_PERIOD_START, month_start, open_fiscal_range
from facturo.functions.names import clean_company_name
from facturo.operators.aggregate import count_rows, money_sum
from facturo.operators.dedupe import distinct_documents
from facturo.plans.consumption import BILLED_TYPES, billed_documents, entity_companies
from facturo.sources.schemas import MONEY

# Last month of the fiscal year being closed, and the delays observed since the history start.
CLOSED_MONTH = dt.date(2025, 9, 1)
LAST_DELAY = 46

# Reference SQL (DuckDB) for the way of every bill into the report.
BILLED_TO_REPORTED_SQL = """
WITH docs AS (
  SELECT DISTINCT _id, billingId, type, CAST(timezone('UTC', createdAt) AS DATE) AS day, COALESCE(price.amount, 0) AS amount
  FROM bills
), reached AS (
  SELECT b.id, COUNT(s._id) AS companies,
         COUNT(*) FILTER (WHERE s.name IS NOT NULL AND b.raison IS NOT NULL) AS named
  FROM billings b
  LEFT JOIN societies s ON regexp_full_match(b.companyId, '[0-9a-fA-F]{24}') AND s._id = lower(b.companyId)
  WHERE b.id IS NOT NULL GROUP BY b.id
), judged AS (
  SELECT CAST(year(day) - CASE WHEN month(day) < 10 THEN 1 ELSE 0 END AS INTEGER) AS y, amount, named,
         CASE WHEN day IS NULL THEN 'no_date'
              WHEN day < DATE '2021-10-01' OR day > DATE '2025-09-30' THEN 'outside_years'
              WHEN type IS NULL OR type NOT IN ('receipt', 'credit', 'unitary') THEN 'other_type'
              WHEN id IS NULL THEN 'no_entity' WHEN companies = 0 THEN 'no_company'
              WHEN named = 0 THEN 'no_name' ELSE 'reported' END AS outcome
  FROM docs LEFT JOIN reached ON billingId = id
)
SELECT y || '-' || (y + 1) AS "range", outcome, CAST(COUNT(*) AS BIGINT) AS bills,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS amount,
       CAST(SUM(CASE WHEN outcome = 'reported' THEN amount * named ELSE 0 END) AS DECIMAL(18,2)) AS reported_amount
FROM judged GROUP BY ALL
"""

# Reference SQL (DuckDB) for the accrual of late bills.
LATE_BILLING_ACCRUAL_SQL = """
WITH docs AS (
  SELECT DISTINCT _id, timezone('UTC', createdAt) AS c, timezone('UTC', updatedAt) AS u, COALESCE(price.amount, 0) AS amount
  FROM bills
  WHERE type IN ('receipt', 'credit', 'unitary')
    AND createdAt >= TIMESTAMPTZ '2021-10-01 00:00:00+00' AND createdAt < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), delays AS (
  SELECT (2025 - year(c)) * 12 + 9 - month(c) AS age, amount,
         greatest(0, (year(u) - year(c)) * 12 + month(u) - month(c)) AS delay
  FROM docs
), factors AS (
  SELECT a, COALESCE(CAST(SUM(amount) FILTER (WHERE delay <= a + 1) AS DOUBLE)
                     / nullif(CAST(SUM(amount) FILTER (WHERE delay <= a) AS DOUBLE), 0), 1) AS f
  FROM range(0, 47) AS r(a) LEFT JOIN delays ON age >= a + 1 GROUP BY a
), months AS (
  SELECT m, COALESCE(SUM(amount) FILTER (WHERE delay <= m), 0) AS booked, COALESCE(SUM(amount), 0) AS final
  FROM range(0, 12) AS r(m) LEFT JOIN delays ON age = m GROUP BY m
)
SELECT CAST(DATE '2025-09-01' - to_months(CAST(m AS INTEGER)) AS DATE) AS year_month,
       CAST(booked AS DECIMAL(18,2)) AS booked,
       CAST(booked AS DOUBLE) * (SELECT product(f) FROM factors WHERE a >= m) AS expected,
       CAST(final AS DECIMAL(18,2)) AS final
FROM months
"""


def billed_to_reported(bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Where every bill ends: in the consumption report, or at the first condition that it fails.

    One row for each fiscal year and outcome. ``reported_amount`` counts a bill once for
    each billing entity that the report shows it under, so that it adds up to the
    report's total. Bills are summed for each billing id before they meet entities;
    those that fail on their own date or type meet none.
    """
    day = F.to_date("createdAt")
    own_fault = (
        F.when(day.isNull(), "no_date")
        .when(~day.between(BACKFILL_START.date(), NEXT_PERIOD_START.date() - dt.timedelta(days=1)), "outside_years")
        .when(~F.coalesce(F.col("type").isin(*BILLED_TYPES), F.lit(False)), "other_type")
        .when(F.col("billingId").isNull(), "no_entity")
    )
    per_id = (
        distinct_documents(bills.select("_id", "billingId", "type", "createdAt", F.col("price.amount").alias("amount")))
        .select(open_fiscal_range(day).alias("range"), own_fault.alias("fault"), "billingId", "amount")
        .groupBy("range", "fault", F.when(F.col("fault").isNull(), F.col("billingId")).alias("billingId"))
        .agg(count_rows().alias("bills"), money_sum(F.col("amount")).alias("amount"))
    )
    is_named = clean_company_name(F.col("companyName")).isNotNull() & F.col("raison").isNotNull()
    companies = entity_companies(billings, societies).groupBy("billingId").agg(F.count_if(is_named).alias("named"))
    known = billings.select(F.col("id").alias("billingId")).where("billingId IS NOT NULL").distinct()
    reached = known.join(companies, "billingId", "left").withColumn("known", F.lit(True))
    outcome = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("known").isNull(), "no_entity")
        .when(F.col("named").isNull(), "no_company")
        .when(F.col("named") == 0, "no_name")
        .otherwise("reported")
    )
    shown = F.when(F.col("outcome") == "reported", F.col("amount") * F.col("named"))
    return (
        per_id.join(reached, "billingId", "left")
        .withColumn("outcome", outcome)
        .groupBy("range", "outcome")
        .agg(
            F.sum("bills").alias("bills"),
            money_sum(F.col("amount")).alias("amount"),
            money_sum(shown).alias("reported_amount"),
        )
    )


def late_billing_accrual(bills: DataFrame) -> DataFrame:
    """What late bills will still add to each month of the closed fiscal year, estimated from earlier months.

    A month's bills arrive over the months after it. For each delay, the growth that
    older months showed from it to the next one is known at the close; a month's
    expected total is what is booked so far times the growth still ahead of it.
    ``final`` is what the month came to in the end, as far as the export tells.
    """
    spark = bills.sparkSession
    docs = billed_documents(bills, since=BACKFILL_START, columns=("_id", "createdAt", "updatedAt", "amount"))
    created = month_start(F.col("createdAt"))
    delay = F.months_between(month_start(F.col("updatedAt")), created).cast("int")
    # At most one row for each month and delay from here on.
    by_delay = (
        docs.where(F.col("createdAt") < F.lit(NEXT_PERIOD_START))
        .groupBy(
            F.months_between(F.lit(CLOSED_MONTH), created).cast("int").alias("age"),
            F.greatest(F.lit(0), delay).alias("delay"),
        )
        .agg(money_sum(F.col("amount")).alias("amount"))
    )
    # An amount counts in every later step that its month had reached before the close.
    first_step = F.greatest(F.col("delay") - 1, F.lit(0))
    steps = F.when(first_step < F.col("age"), F.sequence(first_step, F.col("age") - 1))
    after = F.sum("amount").cast("double")
    before = F.sum(F.when(F.col("delay") <= F.col("step"), F.col("amount"))).cast("double")
    growth = (
        by_delay.select("delay", "amount", F.explode(steps).alias("step"))
        .groupBy("step")
        .agg(F.when(before != 0, after / before).alias("growth"))
    )
    months = spark.range(12).select(F.col("id").cast("int").alias("age"))
    ahead = (
        months.select("age", F.explode(F.sequence("age", F.lit(LAST_DELAY))).alias("step"))
        .join(growth, "step", "left")
        .groupBy("age")
        .agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("ahead"))
    )
    totals = by_delay.groupBy("age").agg(
        money_sum(F.when(F.col("delay") <= F.col("age"), F.col("amount"))).alias("booked"),
        money_sum(F.col("amount")).alias("final"),
    )
    nothing = F.lit(0).cast(MONEY)
    return ahead.join(totals, "age", "left").select(
        F.add_months(F.lit(CLOSED_MONTH), -F.col("age")).alias("year_month"),
        F.coalesce("booked", nothing).alias("booked"),
        (F.coalesce("booked", nothing).cast("double") * F.col("ahead")).alias("expected"),
        F.coalesce("final", nothing).alias("final"),
    )
