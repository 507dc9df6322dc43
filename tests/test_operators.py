"""Operators on small made-up rows, including nulls, repeats and a hot key."""

from pyspark.sql import functions as F

from facturo.functions.calendar import fiscal_month_label, fiscal_range, open_fiscal_range
from facturo.functions.ids import object_id
from facturo.operators.dedupe import keep_last
from facturo.operators.joins import left_join_small_preserved
from facturo.operators.upsert import upsert


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_left_join_small_preserved_equals_left_join(spark):
    small = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 4), ("c", 5)], "k string, s int")
    hot = [("a", i) for i in range(200)]
    big = spark.createDataFrame(hot + [("c", 7), (None, 8), ("z", 9)], "k string, v int")
    assert _same(left_join_small_preserved(small, big, ["k"]), small.join(big, ["k"], "left"))


def test_keep_last_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, 2, "y"), ("k", 5, "a"), ("k", 3, "b"), ("k", 5, "a")], "key string, pos int, v string"
    )
    kept = {(r.key, r.v) for r in keep_last(df, ["key"], [F.col("pos")]).collect()}
    assert kept == {(None, "y"), ("k", "a")}


def test_upsert_current_wins_and_history_collapses(spark):
    history = spark.createDataFrame([("k1", 1, 0), ("k1", 2, 1), ("k2", 3, 2), (None, 4, 3)], "k string, v int, pos int")
    current = spark.createDataFrame([("k2", 30), (None, 40), ("k3", 50)], "k string, v int")
    out = {(r.k, r.v) for r in upsert(history, current, ["k"], history_order=["pos"], columns=["k", "v"]).collect()}
    assert out == {("k1", 2), ("k2", 30), (None, 40), ("k3", 50)}


def test_object_id_and_fiscal_labels(spark):
    # Made-up ids: upper case, too short, padded, null.
    df = spark.createDataFrame(
        [("AB" * 12, "2024-09-30"), ("ab" * 11, "2024-10-01"), (" " + "a" * 23, "2025-10-01"), (None, "2021-09-01")],
        "c string, d string",
    ).select(
        object_id(F.col("c")).alias("oid"),
        fiscal_range(F.to_date("d")).alias("r"),
        open_fiscal_range(F.to_date("d")).alias("o"),
        fiscal_month_label(F.month(F.to_date("d"))).alias("m"),
    )
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("ab" * 12, "2023-2024", "2023-2024", "12-septembre"),
        (None, "2024-2025", "2024-2025", "01-octobre"),
        (None, None, "2025-2026", "01-octobre"),
        (None, None, "2020-2021", "12-septembre"),
    ]


def test_strict_mode_fails_on_reached_malformed_ids(spark, mid_dir):
    import pytest

    from facturo.plans.bills import company_id_validation
    from facturo.plans.consumption import monthly_consumption
    from facturo.sources.tables import read_table

    bills, billings, societies = [read_table(spark, mid_dir, n) for n in ("bills", "billings", "societies")]
    blockers = company_id_validation(bills, billings).count()
    if blockers:
        with pytest.raises(Exception):
            monthly_consumption(bills, billings, societies, strict=True).count()
    clean = billings.where(F.col("companyId").isNull() | F.col("companyId").rlike(r"^[0-9a-fA-F]{24}\z"))
    assert monthly_consumption(bills, clean, societies, strict=True).count() > 0


def test_null_tokens_and_saved_responses(spark, scratch_dir):
    import json
    import os

    from facturo.plans.crm import crm_portfolio
    from facturo.sources.crm_json import read_crm_responses
    from facturo.sources.delimited import MISSING_TOKENS, read_delimited

    # Made-up sheet cells with missing-value tokens.
    with open(os.path.join(scratch_dir, "sheet.csv"), "w", encoding="utf-8") as f:
        f.write("name,amount\nA,12.5\nB,nan\nC,None\nD,\n")
    sheet = read_delimited(spark, os.path.join(scratch_dir, "sheet.csv"), spark.createDataFrame([], "name string, amount double").schema, sep=",", null_tokens=MISSING_TOKENS)
    assert {r.name: r.amount for r in sheet.collect()} == {"A": 12.5, "B": None, "C": None, "D": None}
    # Two made-up saved responses repeating one organisation.
    os.makedirs(os.path.join(scratch_dir, "responses"))
    for i, orgs in enumerate([[{"id": "1", "name": "Org", "cf_status": "746"}], [{"id": "1", "name": "Org", "cf_status": "746"}, {"id": "2", "name": "Other"}]]):
        with open(os.path.join(scratch_dir, "responses", f"page{i}.json"), "w", encoding="utf-8") as f:
            json.dump({"success": True, "data": orgs}, f, indent=2)
    pages = read_crm_responses(spark, os.path.join(scratch_dir, "responses"))
    portfolio = crm_portfolio(pages)
    assert sorted((r.societyName, r.company_status) for r in portfolio.collect()) == [("Org", "ACTIF"), ("Other", None)]


def test_json_lines_export_reads_like_parquet(spark, small_dir, scratch_dir):
    from facturo.plans.companies import company_base
    from facturo.sources.tables import read_table

    societies = read_table(spark, small_dir, "societies")
    societies.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch_dir}/societies.json")
    from_json = read_table(spark, scratch_dir, "societies", fmt="json")
    a, b = company_base(societies, ordered=False), company_base(from_json, ordered=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_command_line_runs_a_job(spark, small_dir, scratch_dir, capsys):
    from facturo.__main__ import available_jobs, main

    assert {"monthly_consumption", "nightly_account_run", "streaming_daily_billing"} <= set(available_jobs())
    assert main(["company_base", small_dir, "--output", f"{scratch_dir}/base"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/base").count() == jobs_count(spark, small_dir)
    assert "written to" in capsys.readouterr().out


def jobs_count(spark, folder):
    from facturo import jobs

    return jobs.company_base(spark, folder).count()


def test_long_chains_form_one_component(spark):
    from facturo.operators.graph import components, connected_components

    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (502, 501), (9, 9)], "a long, b long")
    found = {r["component"]: r["count"] for r in components(chain).groupBy("component").count().collect()}
    assert found == {0: 301, 500: 3}
    shared = [(i, f"even {i // 2}") for i in range(300)] + [(i, f"odd {(i + 1) // 2}") for i in range(300)]
    rows = connected_components(spark.createDataFrame(shared, "node long, token string")).collect()
    assert len(rows) == 300 and {r["component"] for r in rows} == {0}
