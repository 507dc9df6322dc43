"""Approximate, sampled, clustered and learned outputs checked against exact or brute-force versions."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from facturo import jobs
from facturo.plans import bills as bills_plans
from facturo.plans.consumption import billed_documents
from facturo.sources.tables import read_table


def test_distinct_entities_within_tolerance(spark, mid_dir):
    approx = {r.year_month: r.entities for r in jobs.approx_distinct_entities_by_month(spark, mid_dir).collect()}
    bills = read_table(spark, mid_dir, "bills")
    exact = {
        r.year_month: r.n
        for r in bills.where(F.col("type").isin("receipt", "credit", "unitary") & F.col("createdAt").isNotNull() & F.col("billingId").isNotNull())
        .groupBy(F.trunc(F.to_date("createdAt"), "month").alias("year_month"))
        .agg(F.countDistinct("billingId").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    bad = {m: (approx[m], exact[m]) for m in exact if abs(approx[m] - exact[m]) > 0.05 * exact[m]}
    assert not bad, bad


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    docs = billed_documents(read_table(spark, mid_dir, "bills"), since=None, columns=("_id", "createdAt", "amount"))
    amounts = defaultdict(list)
    for r in docs.where(F.col("amount").isNotNull()).select("createdAt", "amount").collect():
        d = r.createdAt
        start = d.year if d.month >= 10 else d.year - 1
        amounts[f"{start}-{start + 1}"].append(float(r.amount))
    for r in jobs.approx_bill_amount_quantiles(spark, mid_dir).collect():
        values = sorted(amounts[r.range])
        n = len(values)
        assert r.bills == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_entities_exact_shares(spark, mid_dir):
    docs = billed_documents(read_table(spark, mid_dir, "bills"), columns=("_id", "billingId"))
    total = docs.count()
    counts = {r.billingId: r["count"] for r in docs.groupBy("billingId").count().collect()}
    got = {r.billingId: r.bills for r in jobs.approx_top_billing_entities(spark, mid_dir).collect()}
    for k, c in counts.items():
        if k is not None and c >= 0.01 * total:
            assert got.get(k) == c
    assert all(counts[k] >= 0.009 * total for k in got)


def test_sample_is_repeatable_and_sized(spark, mid_dir):
    a = jobs.sampled_bill_audit(spark, mid_dir)
    b = jobs.sampled_bill_audit(spark, mid_dir).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    population = billed_documents(read_table(spark, mid_dir, "bills"), columns=("_id", "type")).groupBy("type").count()
    sizes = {r.type: r["count"] for r in a.groupBy("type").count().collect()}
    for r in population.collect():
        n = r["count"]
        assert abs(sizes.get(r.type, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_clusters_equal_brute_force_components(spark, mid_dir):
    from facturo.functions.ids import object_id
    from facturo.plans.quality import embedded_entities

    billings, societies = read_table(spark, mid_dir, "billings"), read_table(spark, mid_dir, "societies")
    ids = {r._id for r in societies.select("_id").collect()}
    tokens = defaultdict(set)
    for r in billings.select(object_id(F.col("companyId")).alias("c"), "id", "raison").collect():
        if r.c in ids:
            if r.id is not None:
                tokens[("id", r.id)].add(r.c)
            if r.raison is not None:
                tokens[("r", r.raison.strip().upper())].add(r.c)
    for r in embedded_entities(societies).collect():
        if r.raison is not None:
            tokens[("r", r.raison.strip().upper())].add(r.holder)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in tokens.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    expected = {m: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}
    got = {r.companyId: (r.cluster_id, r.cluster_size) for r in jobs.company_duplicate_clusters(spark, mid_dir).collect()}
    assert got == expected


def test_churn_scores_are_probabilities_and_deterministic(spark, mid_dir):
    a = jobs.churn_risk_scores(spark, mid_dir)
    rows = a.collect()
    assert rows and all(0.0 <= r.churn_score <= 1.0 and r.churn_label in (0, 1) for r in rows)
    assert len({r.societyId for r in rows}) == len(rows)
    b = {r.societyId: r.churn_score for r in jobs.churn_risk_scores(spark, mid_dir).collect()}
    assert all(abs(b[r.societyId] - r.churn_score) < 1e-6 for r in rows)


def test_validation_reasons_on_made_up_rows(spark):
    # Made-up bills, one per rule, plus a valid one and its identical copy.
    ok = "a" * 24
    rows = [
        (ok, "b1", "receipt", "2024-01-01 00:00:00", 10),
        (ok, "b1", "receipt", "2024-01-01 00:00:00", 10),
        ("xyz", "b1", "receipt", "2024-01-01 00:00:00", 10),
        ("b" * 24, None, "receipt", "2024-01-01 00:00:00", 10),
        ("c" * 24, "b1", "Receipt", "2024-01-01 00:00:00", 10),
        ("d" * 24, "b1", "credit", None, 10),
        ("e" * 24, "b1", "quote", "2024-01-01 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "_id string, billingId string, type string, c string, a int").select(
        "_id", "billingId", "type", F.to_timestamp("c").alias("createdAt"), F.to_timestamp("c").alias("updatedAt"),
        F.struct(F.col("a").cast("decimal(18,2)").alias("amount")).alias("price"),
    )
    checked = bills_plans.checked_bills(df)
    reasons = {r._id: r.reason for r in checked.collect()}
    assert reasons == {ok: None, "xyz": "bad_id", "b" * 24: "null_billing", "c" * 24: "bad_type",
                       "d" * 24: "null_created", "e" * 24: "null_amount"}


def test_segments_cover_every_active_company(spark, mid_dir):
    seg = jobs.company_segments(spark, mid_dir)
    active = read_table(spark, mid_dir, "societies").where("status = 0").count()
    assert seg.count() == active
    assert seg.select("segment").distinct().count() <= 4


def _made_up_ledger(spark, rows):
    """Made-up ledger rows from (company, first of month, fiscal year, amount)."""
    return spark.createDataFrame(rows, "companyId string, ym string, range string, amt int").select(
        "companyId", F.to_date("ym").alias("year_month"), "range", F.col("amt").cast("decimal(18,2)").alias("totalAmount")
    )


def test_drop_warning_includes_vanished_companies(spark):
    from facturo.plans.followup import consumption_drop_warning

    ledger = _made_up_ledger(spark, [
        ("grew", "2023-11-01", "2023-2024", 10), ("grew", "2024-11-01", "2024-2025", 20),
        ("fell", "2023-11-01", "2023-2024", 40), ("fell", "2024-11-01", "2024-2025", 30),
        ("left", "2023-11-01", "2023-2024", 50),
        ("new", "2024-11-01", "2024-2025", 5),
    ])
    societies = spark.createDataFrame([("fell", "Fell"), ("left", "Left")], "_id string, name string")
    rows = {r.companyId: r for r in consumption_drop_warning(ledger, societies).collect()}
    assert {c: (r.dropped_in, float(r.drop_amount), r.drop_pct) for c, r in rows.items()} == {
        "fell": ("2024-2025", -10.0, -25.0), "left": ("2024-2025", -50.0, -100.0)
    }


def test_contract_exposure_sums_twelve_months_once(spark):
    from facturo.plans.followup import contract_end_exposure

    months = [(f"{2024 + m // 12}-{m % 12 + 1:02d}-01") for m in range(24)]
    monthly = _made_up_ledger(spark, [("c1", m, None, 1) for m in months])
    ledger = _made_up_ledger(spark, [("c1", "2024-11-01", "2024-2025", 9)])
    records = [("c1", name, "owner", "active", "2026-03-01") for name in ("A", "A (ex)")]
    portfolio = spark.createDataFrame(
        records, "societyId string, societyName string, account string, company_status string, fin_contrat string"
    )
    bills = spark.sql("SELECT timestamp'2025-12-31 10:00:00' AS createdAt")
    (row,) = contract_end_exposure(portfolio, ledger, monthly, bills).collect()
    assert (float(row.last_12_months), float(row.fy_2024_2025), row.days_left) == (12.0, 9.0, 60)


def test_contract_end_window(spark, odd_dir):
    out = jobs.contract_end_exposure(spark, odd_dir).collect()
    assert out
    assert all(0 <= r.days_left <= 366 for r in out)
