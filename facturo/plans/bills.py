"""Analyses of the bills export: type mix, late corrections, activity, orphans, validation.

Bills are the largest input, so every job here first reduces bills to one row
per billing id (and month or type where needed) with a map-side partial
aggregate, and only then joins the much smaller entity and company tables.
A hot billing entity therefore never concentrates raw bills in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.calendar import CURRENT_PERIOD_START, month_start
from facturo.functions.ids import is_object_id, object_id
from facturo.functions.names import NAME_REPLACEMENTS, clean_company_name
from facturo.operators.aggregate import count_rows, money_sum
from facturo.operators.dedupe import distinct_documents
from facturo.plans.consumption import BILLED_TYPES, billed_documents, entity_companies

# Bill types a valid bill may carry.
VALID_TYPES = ("receipt", "credit", "unitary", "quote")

# A bill is late when changed more than this many seconds after creation.
LATE_SECONDS = 30 * 86_400
_MICROS_PER_DAY = 86_400 * 1_000_000


def _delay_micros() -> F.Column:
    return F.unix_micros("updatedAt") - F.unix_micros("createdAt")


def monthly_bill_type_mix(bills: DataFrame) -> DataFrame:
    """Bill count, amount and missing amounts per calendar month and stored type."""
    docs = distinct_documents(
        bills.where(F.col("createdAt").isNotNull()).select(
            "_id", "type", "createdAt", F.col("price.amount").alias("amount")
        )
    )
    return docs.groupBy(month_start(F.col("createdAt")).alias("year_month"), "type").agg(
        count_rows().alias("bills"),
        money_sum(F.col("amount")).alias("amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("null_amounts"),
    )


def late_bill_corrections(bills: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Bills changed long after creation, per billing id and creation month."""
    docs = billed_documents(
        bills, since=None, columns=("_id", "billingId", "createdAt", "updatedAt", "amount")
    ).where(F.col("billingId").isNotNull() & (_delay_micros() > F.lit(late_seconds * 1_000_000)))
    return docs.groupBy("billingId", month_start(F.col("createdAt")).alias("year_month")).agg(
        count_rows().alias("late_bills"),
        money_sum(F.col("amount")).alias("late_amount"),
        F.max(F.floor(_delay_micros() / F.lit(_MICROS_PER_DAY))).cast("int").alias("max_delay_days"),
    )


def new_entities_by_month(bills: DataFrame, billings: DataFrame) -> DataFrame:
    """Billing ids billed for the first time, and billed at all, per calendar month."""
    known = billings.select(F.col("id").alias("billingId")).where(F.col("billingId").isNotNull())
    entity_months = (
        billed_documents(bills, since=None, columns=("_id", "billingId", "createdAt"))
        .select("billingId", month_start(F.col("createdAt")).alias("year_month"))
        .distinct()
        .join(known.distinct(), "billingId", "left_semi")
    )
    active = entity_months.groupBy("year_month").agg(count_rows().alias("active_entities"))
    first = entity_months.groupBy("billingId").agg(F.min("year_month").alias("year_month"))
    new = first.groupBy("year_month").agg(count_rows().alias("new_entities"))
    return active.join(new, "year_month", "left").select(
        "year_month", "active_entities", F.coalesce(F.col("new_entities"), F.lit(0)).cast("bigint").alias("new_entities")
    )


def company_pairs(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Distinct (billing id, company) pairs: a bill reaching two entities of one company counts once."""
    return entity_companies(billings, societies).select("billingId", "companyId").distinct()


def company_activity_span(bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """First and last bill, bills, active months and billing ids per company, over all dates."""
    per_id_month = (
        billed_documents(bills, since=None, columns=("_id", "billingId", "createdAt"))
        .groupBy("billingId", month_start(F.col("createdAt")).alias("year_month"))
        .agg(count_rows().alias("bills"), F.min("createdAt").alias("first"), F.max("createdAt").alias("last"))
    )
    joined = per_id_month.join(company_pairs(billings, societies), "billingId", "inner")
    return joined.groupBy("companyId").agg(
        F.min("first").alias("first_bill_at"),
        F.max("last").alias("last_bill_at"),
        F.sum("bills").cast("bigint").alias("bills"),
        F.countDistinct("year_month").alias("active_months"),
        F.countDistinct("billingId").alias("entities"),
    )


def credit_share_by_company(
    bills: DataFrame, billings: DataFrame, societies: DataFrame, since: dt.datetime = CURRENT_PERIOD_START
) -> DataFrame:
    """Counts and amounts of debit and credit documents per company since ``since``."""
    per_id_type = (
        billed_documents(bills, since=since, columns=("_id", "billingId", "type", "amount"))
        .groupBy("billingId", "type")
        .agg(count_rows().alias("n"), money_sum(F.col("amount")).alias("amount"))
    )
    joined = per_id_type.join(company_pairs(billings, societies), "billingId", "inner")
    is_credit = F.col("type") == "credit"
    out = joined.groupBy("companyId").agg(
        F.coalesce(F.sum(F.when(~is_credit, F.col("n"))), F.lit(0)).cast("bigint").alias("debit_count"),
        money_sum(F.when(~is_credit, F.col("amount"))).alias("debit_amount"),
        F.coalesce(F.sum(F.when(is_credit, F.col("n"))), F.lit(0)).cast("bigint").alias("credit_count"),
        money_sum(F.when(is_credit, F.col("amount"))).alias("credit_amount"),
    )
    return out.withColumn(
        "credit_ratio", F.col("credit_count").cast("double") / (F.col("credit_count") + F.col("debit_count"))
    )


def orphan_bills(bills: DataFrame, billings: DataFrame) -> DataFrame:
    """Billing ids used by bills but matching no billing entity, with what they carry."""
    per_id = (
        distinct_documents(
            bills.where(F.col("billingId").isNotNull()).select(
                "_id", "billingId", "createdAt", F.col("price.amount").alias("amount")
            )
        )
        .groupBy("billingId")
        .agg(
            count_rows().alias("bills"),
            money_sum(F.col("amount")).alias("amount"),
            F.min("createdAt").alias("first_at"),
            F.max("createdAt").alias("last_at"),
        )
    )
    known = billings.select(F.col("id").alias("billingId")).where(F.col("billingId").isNotNull())
    return per_id.join(known, "billingId", "left_anti")


def inactive_entities_recent_bills(
    bills: DataFrame, billings: DataFrame, since: dt.datetime = CURRENT_PERIOD_START
) -> DataFrame:
    """Entities marked unactive that still receive bills since ``since``."""
    per_id = (
        billed_documents(bills, since=since, columns=("_id", "billingId", "createdAt", "amount"))
        .groupBy("billingId")
        .agg(count_rows().alias("bills"), money_sum(F.col("amount")).alias("amount"), F.max("createdAt").alias("last_bill_at"))
    )
    inactive = billings.where(F.col("status") == "unactive").select(
        "_id", "raison", "companyId", F.col("id").alias("billingId")
    )
    return inactive.join(per_id, "billingId", "inner").select(
        "_id", "raison", "companyId", "bills", "amount", "last_bill_at"
    )


def dormant_active_companies(
    bills: DataFrame,
    billings: DataFrame,
    societies: DataFrame,
    since: dt.datetime = CURRENT_PERIOD_START,
    replacements=NAME_REPLACEMENTS,
) -> DataFrame:
    """Active companies that no billed document reached since ``since``."""
    billed_ids = billed_documents(bills, since=since, columns=("_id", "billingId")).select("billingId").distinct()
    pointing = billings.select(F.col("id").alias("billingId"), object_id(F.col("companyId")).alias("societyId")).where(
        F.col("societyId").isNotNull()
    )
    reached = pointing.join(billed_ids, "billingId", "left_semi").select("societyId").distinct()
    entities = pointing.groupBy("societyId").agg(count_rows().alias("entities"))
    active = societies.where(F.col("status") == 0).select(
        F.col("_id").alias("societyId"),
        clean_company_name(F.col("name"), replacements).alias("societyName"),
        "createdAt",
    )
    return (
        active.join(reached, "societyId", "left_anti")
        .join(entities, "societyId", "left")
        .select("societyId", "societyName", "createdAt", F.coalesce(F.col("entities"), F.lit(0)).cast("bigint").alias("entities"))
    )


def golive_to_first_bill(portfolio: DataFrame, bills: DataFrame, billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Days between a company's CRM go-live date and its first billed document."""
    golive = (
        portfolio.where(F.col("societyId").isNotNull() & F.col("company_golive").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
        .select("societyId", F.try_to_date(F.col("company_golive"), "yyyy-MM-dd").alias("golive_date"))
        .where(F.col("golive_date").isNotNull())
        .distinct()
    )
    first_per_id = (
        billed_documents(bills, since=None, columns=("_id", "billingId", "createdAt"))
        .groupBy("billingId")
        .agg(F.min("createdAt").alias("first"))
    )
    first_bill = (
        first_per_id.join(company_pairs(billings, societies), "billingId", "inner")
        .groupBy(F.col("companyId").alias("societyId"))
        .agg(F.min("first").alias("first_bill_at"))
    )
    joined = golive.join(first_bill, "societyId", "left")
    return joined.select(
        "societyId",
        "golive_date",
        "first_bill_at",
        F.datediff(F.to_date("first_bill_at"), F.col("golive_date")).cast("int").alias("days"),
    )


def company_id_validation(bills: DataFrame, billings: DataFrame, since: dt.datetime = CURRENT_PERIOD_START) -> DataFrame:
    """Entities reached by eligible bills whose company id is malformed (the strict run's blockers)."""
    per_id = (
        billed_documents(bills, since=since, columns=("_id", "billingId"))
        .groupBy("billingId")
        .agg(count_rows().alias("bills"))
    )
    malformed = billings.where(F.col("companyId").isNotNull() & ~is_object_id(F.col("companyId"))).select(
        "_id", "companyId", F.col("id").alias("billingId")
    )
    return malformed.join(per_id, "billingId", "inner").groupBy("_id", "companyId").agg(
        F.sum("bills").cast("bigint").alias("bills")
    )


def validation_reason(types=VALID_TYPES) -> F.Column:
    """First failing rule of a bill, null when it is valid."""
    return (
        F.when(~F.coalesce(is_object_id(F.col("_id")), F.lit(False)), F.lit("bad_id"))
        .when(F.col("billingId").isNull(), F.lit("null_billing"))
        .when(~F.coalesce(F.col("type").isin(list(types)), F.lit(False)), F.lit("bad_type"))
        .when(F.col("createdAt").isNull(), F.lit("null_created"))
        .when(F.col("price").isNull() | F.col("price.amount").isNull(), F.lit("null_amount"))
    )


def checked_bills(bills: DataFrame) -> DataFrame:
    """Each distinct bill once, with its validation reason (null when valid)."""
    return distinct_documents(bills.select("_id", "billingId", "type", "createdAt", "updatedAt", "price")).select(
        "_id",
        "billingId",
        "type",
        "createdAt",
        "updatedAt",
        F.col("price.amount").alias("amount"),
        validation_reason().alias("reason"),
    )


def valid_bills(checked: DataFrame) -> DataFrame:
    """Checked bills that passed every rule, without the reason column."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def quarantined_bills(checked: DataFrame) -> DataFrame:
    """Checked bills that failed a rule: id and first failing rule."""
    return checked.where(F.col("reason").isNotNull()).select("_id", "reason")


def approx_distinct_entities_by_month(bills: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct billing ids per calendar month with mergeable HLL sketches.

    Spark's DataSketches HLL aggregate keeps small months in exact coupon-list
    mode and switches to ``2**lg_config_k`` registers (about 0.8 % relative
    error at 14) as a month grows, so the cost per month is bounded whatever
    the history. Repeated copies do not change a distinct count, so no
    de-duplication pass is needed.
    """
    picked = bills.where(
        F.col("type").isin(list(BILLED_TYPES)) & F.col("createdAt").isNotNull() & F.col("billingId").isNotNull()
    )
    return picked.groupBy(month_start(F.col("createdAt")).alias("year_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("billingId", lg_config_k)).alias("entities")
    )


def approx_bill_amount_quantiles(bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill amounts per open fiscal year."""
    from facturo.functions.calendar import open_fiscal_range

    docs = billed_documents(bills, since=None, columns=("_id", "createdAt", "amount")).where(
        F.col("amount").isNotNull()
    )
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = docs.groupBy(open_fiscal_range(F.to_date("createdAt")).alias("range")).agg(
        count_rows().alias("bills"), q.alias("_q")
    )
    return out.select("range", "bills", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_top_billing_entities(bills: DataFrame, share: float = 0.01, since: dt.datetime = CURRENT_PERIOD_START) -> DataFrame:
    """Billing ids carrying at least ``share`` of the period's bills.

    One rollup aggregate yields every id's count and the grand total together;
    the total is then read back as a scalar.
    """
    docs = billed_documents(bills, since=since, columns=("_id", "billingId"))
    rolled = docs.rollup("billingId").agg(count_rows().alias("bills"), F.grouping_id().alias("_gid"))
    total = rolled.where(F.col("_gid") == 1).select("bills").scalar()
    per_id = rolled.where((F.col("_gid") == 0) & F.col("billingId").isNotNull())
    return per_id.where(F.col("bills") >= F.lit(share) * total).select(
        "billingId", "bills", (F.col("bills").cast("double") / total).alias("share")
    )


def sampled_bill_audit(bills: DataFrame, fraction: float = 0.01, seed: int = 42, since: dt.datetime = CURRENT_PERIOD_START) -> DataFrame:
    """Bernoulli sample of the period's bills, each included with probability ``fraction``.

    The draw is a seeded hash of the bill id, so it is the same for a bill
    whatever the partitioning, repeatable for a seed, and identical in
    probability across types (hence stratified by type).
    """
    docs = billed_documents(bills, since=since, columns=("_id", "billingId", "type", "createdAt", "amount"))
    draw = F.xxhash64(F.col("_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))
    return docs.where(draw < F.lit(fraction)).select("_id", "billingId", "type", "createdAt", "amount")


# Reference SQL (DuckDB) stating what the bill jobs return, as test oracles.
_TYPES = "('receipt', 'credit', 'unitary')"
_CUTOFF = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"
_MONTH = "CAST(date_trunc('month', timezone('UTC', {c})) AS DATE)"
_PAIRS = """SELECT DISTINCT b.id AS billingId, s._id AS companyId FROM billings b
  JOIN societies s ON s._id = lower(b.companyId) WHERE regexp_full_match(b.companyId, '[0-9a-fA-F]{24}')"""

MONTHLY_BILL_TYPE_MIX_SQL = f"""
WITH d AS (SELECT DISTINCT _id, type, createdAt, price.amount AS amount FROM bills WHERE createdAt IS NOT NULL)
SELECT {_MONTH.format(c='createdAt')} AS year_month, type, COUNT(*) AS bills,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM d GROUP BY 1, 2
"""

LATE_BILL_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT _id, billingId, createdAt, updatedAt, price.amount AS amount FROM bills
           WHERE type IN {_TYPES} AND createdAt IS NOT NULL AND billingId IS NOT NULL),
l AS (SELECT *, epoch_us(updatedAt) - epoch_us(createdAt) AS delay FROM d
      WHERE epoch_us(updatedAt) - epoch_us(createdAt) > CAST(2592000000000 AS BIGINT))
SELECT billingId, {_MONTH.format(c='createdAt')} AS year_month, COUNT(*) AS late_bills,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS late_amount,
       CAST(MAX(floor(delay / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM l GROUP BY 1, 2
"""

NEW_ENTITIES_BY_MONTH_SQL = f"""
WITH em AS (SELECT DISTINCT billingId, {_MONTH.format(c='createdAt')} AS year_month FROM bills
            WHERE type IN {_TYPES} AND createdAt IS NOT NULL
              AND billingId IN (SELECT id FROM billings WHERE id IS NOT NULL)),
f AS (SELECT billingId, MIN(year_month) AS year_month FROM em GROUP BY 1)
SELECT a.year_month, a.active_entities, COALESCE(n.new_entities, 0) AS new_entities
FROM (SELECT year_month, COUNT(*) AS active_entities FROM em GROUP BY 1) a
LEFT JOIN (SELECT year_month, COUNT(*) AS new_entities FROM f GROUP BY 1) n USING (year_month)
"""

COMPANY_ACTIVITY_SPAN_SQL = f"""
WITH d AS (SELECT DISTINCT _id, billingId, createdAt FROM bills WHERE type IN {_TYPES} AND createdAt IS NOT NULL),
p AS ({_PAIRS})
SELECT p.companyId, MIN(d.createdAt) AS first_bill_at, MAX(d.createdAt) AS last_bill_at,
       COUNT(DISTINCT d._id) AS bills, COUNT(DISTINCT {_MONTH.format(c='d.createdAt')}) AS active_months,
       COUNT(DISTINCT d.billingId) AS entities
FROM d JOIN p USING (billingId) GROUP BY 1
"""

CREDIT_SHARE_BY_COMPANY_SQL = f"""
WITH d AS (SELECT DISTINCT _id, billingId, type, price.amount AS amount FROM bills
           WHERE type IN {_TYPES} AND createdAt >= {_CUTOFF}),
p AS ({_PAIRS}),
j AS (SELECT DISTINCT p.companyId, d._id, d.type, d.amount FROM d JOIN p USING (billingId))
SELECT companyId,
       COUNT(*) FILTER (WHERE type <> 'credit') AS debit_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type <> 'credit'), 0) AS DECIMAL(18,2)) AS debit_amount,
       COUNT(*) FILTER (WHERE type = 'credit') AS credit_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0) AS DECIMAL(18,2)) AS credit_amount,
       CAST(COUNT(*) FILTER (WHERE type = 'credit') AS DOUBLE) / COUNT(*) AS credit_ratio
FROM j GROUP BY 1
"""

ORPHAN_BILLS_SQL = """
WITH d AS (SELECT DISTINCT _id, billingId, createdAt, price.amount AS amount FROM bills WHERE billingId IS NOT NULL)
SELECT billingId, COUNT(*) AS bills, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount,
       MIN(createdAt) AS first_at, MAX(createdAt) AS last_at
FROM d WHERE billingId NOT IN (SELECT id FROM billings WHERE id IS NOT NULL) GROUP BY 1
"""

INACTIVE_ENTITIES_RECENT_BILLS_SQL = f"""
WITH d AS (SELECT DISTINCT _id, billingId, createdAt, price.amount AS amount FROM bills
           WHERE type IN {_TYPES} AND createdAt >= {_CUTOFF}),
g AS (SELECT billingId, COUNT(*) AS bills, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,2)) AS amount,
             MAX(createdAt) AS last_bill_at FROM d GROUP BY 1)
SELECT b._id, b.raison, b.companyId, g.bills, g.amount, g.last_bill_at
FROM billings b JOIN g ON g.billingId = b.id WHERE b.status = 'unactive'
"""

DORMANT_ACTIVE_COMPANIES_SQL = f"""
WITH d AS (SELECT DISTINCT billingId FROM bills WHERE type IN {_TYPES} AND createdAt >= {_CUTOFF}),
pt AS (SELECT id AS billingId, lower(companyId) AS societyId FROM billings
       WHERE regexp_full_match(companyId, '[0-9a-fA-F]{{24}}')),
reached AS (SELECT DISTINCT societyId FROM pt WHERE billingId IN (SELECT billingId FROM d WHERE billingId IS NOT NULL)),
ent AS (SELECT societyId, COUNT(*) AS entities FROM pt GROUP BY 1)
SELECT s._id AS societyId, replace(s.name, '+Simple', 'Plus Simple') AS societyName, s.createdAt,
       COALESCE(e.entities, 0) AS entities
FROM societies s LEFT JOIN ent e ON e.societyId = s._id
WHERE s.status = 0 AND s._id NOT IN (SELECT societyId FROM reached)
"""

COMPANY_ID_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT _id, billingId FROM bills WHERE type IN {_TYPES} AND createdAt >= {_CUTOFF})
SELECT b._id, b.companyId, COUNT(DISTINCT d._id) AS bills
FROM billings b JOIN d ON d.billingId = b.id
WHERE b.companyId IS NOT NULL AND NOT regexp_full_match(b.companyId, '[0-9a-fA-F]{{24}}')
GROUP BY 1, 2
"""

BILLS_VALIDATED_SQL = """
WITH d AS (SELECT DISTINCT _id, billingId, type, createdAt, updatedAt, price.amount AS amount FROM bills)
SELECT _id, billingId, type, createdAt, updatedAt, amount FROM d
WHERE regexp_full_match(_id, '[0-9a-fA-F]{24}') AND billingId IS NOT NULL
  AND type IN ('receipt', 'credit', 'unitary', 'quote') AND createdAt IS NOT NULL AND amount IS NOT NULL
"""


def _golive_sql() -> str:
    from facturo.plans.crm import CRM_PORTFOLIO_SQL

    return f"""
WITH crm AS ({CRM_PORTFOLIO_SQL}),
g AS (SELECT DISTINCT societyId, TRY_CAST(company_golive AS DATE) AS golive_date FROM crm
      WHERE societyId IS NOT NULL AND regexp_full_match(company_golive, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND TRY_CAST(company_golive AS DATE) IS NOT NULL),
d AS (SELECT DISTINCT _id, billingId, createdAt FROM bills WHERE type IN {_TYPES} AND createdAt IS NOT NULL),
p AS ({_PAIRS}),
f AS (SELECT p.companyId AS societyId, MIN(d.createdAt) AS first_bill_at FROM d JOIN p USING (billingId) GROUP BY 1)
SELECT g.societyId, g.golive_date, f.first_bill_at,
       CAST(date_diff('day', g.golive_date, CAST(timezone('UTC', f.first_bill_at) AS DATE)) AS INTEGER) AS days
FROM g LEFT JOIN f USING (societyId)
"""


# Reference SQL (DuckDB) for the go-live delay, as a test oracle.
GOLIVE_TO_FIRST_BILL_SQL = _golive_sql()
