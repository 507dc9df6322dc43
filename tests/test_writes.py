"""Written tables: atomic ledger replacement, reruns, in-place merge, report publication."""

import os

from pyspark.sql import functions as F

from facturo import jobs
from facturo.plans import consumption, ledger, reports
from facturo.sources.schemas import LEDGER_COLUMNS
from facturo.sources.tables import live_version_path, read_table, replace_table
from oracle import assert_matches_sql


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ledger_write_is_replaced_and_rerun_is_noop(spark, mid_dir, scratch_dir):
    expected = jobs.current_ledger(spark, mid_dir)
    path = f"{scratch_dir}/ledger"
    first = ledger.write_ledger(expected, path)
    assert _same_rows(first.select(*LEDGER_COLUMNS), expected)
    second = ledger.write_ledger(expected, path)
    assert _same_rows(second, first)
    assert second.count() == expected.count()


def test_interrupted_write_leaves_previous_ledger_live(spark, mid_dir, scratch_dir):
    path = f"{scratch_dir}/ledger"
    good = ledger.write_ledger(jobs.current_ledger(spark, mid_dir), path)
    live_before = live_version_path(spark, path)
    # A run stopped mid-write leaves a version folder without its success marker.
    partial = jobs.current_ledger(spark, mid_dir).limit(5)
    partial.write.parquet(f"{path}/v=stopped")
    os.remove(f"{path}/v=stopped/_SUCCESS")
    assert live_version_path(spark, path) == live_before
    assert _same_rows(ledger.read_ledger(spark, path), good)


def test_consumption_ledger_job_matches_sql(spark, mid_dir):
    assert_matches_sql(jobs.consumption_ledger(spark, mid_dir), mid_dir, consumption.CONSUMPTION_LEDGER_SQL)


def test_incremental_merge_writes_only_touched_years(spark, mid_dir, scratch_dir):
    history = read_table(spark, mid_dir, "consumption_history", with_order=True)
    current = jobs.conformed_consumption(spark, mid_dir)
    path = f"{scratch_dir}/incremental"
    expected = jobs.current_ledger(spark, mid_dir).cache()
    assert _same_rows(ledger.merge_into_ledger(spark, path, history, current), expected)
    years = {r.range for r in current.select("range").distinct().collect()}
    written = spark.read.parquet(f"{path}/increment-1")
    assert {r.range for r in written.select("range").distinct().collect()} == years
    # A run stopped while it writes leaves an increment without its success marker.
    os.remove(f"{path}/increment-1/_SUCCESS")
    assert ledger.read_increments(spark, path, written.schema, ("range",)).count() == spark.read.parquet(f"{path}/increment-0").count()
    assert _same_rows(ledger.merge_into_ledger(spark, path, history, current), expected)
    assert _same_rows(ledger.merge_into_ledger(spark, path, history, current), expected)


def test_replace_table_then_read_back(spark, scratch_dir):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    replace_table(df, f"{scratch_dir}/t")
    replace_table(df.where("id < 3"), f"{scratch_dir}/t")
    assert spark.read.parquet(live_version_path(spark, f"{scratch_dir}/t")).count() == 3


def test_publish_overwrites_and_counts_cells(spark, mid_dir, scratch_dir):
    root = f"{scratch_dir}/published"
    report_set = jobs.report_set(spark, mid_dir)
    metrics = {r.destination: r for r in reports.publish_reports(spark, report_set, root).collect()}
    assert set(metrics) == set(reports.DESTINATIONS)
    for name, m in metrics.items():
        back = spark.read.options(header=True, multiLine=True, escape="\"").csv(f"{root}/{name}")
        assert back.count() == m.rows
        assert len(back.columns) == m.columns
        assert m.cells == (m.rows + 1) * m.columns
        assert not any(c.endswith(("_x", "_y")) for c in back.columns)
    # A shorter report fully replaces the longer one.
    shorter = dict(report_set, entities=report_set["entities"].limit(3), warning=None)
    again = {r.destination: r for r in reports.publish_reports(spark, shorter, root).collect()}
    assert "warning" not in again
    assert spark.read.options(header=True, multiLine=True, escape="\"").csv(f"{root}/entities").count() == 3


def test_publishable_report_renders_text(spark, mid_dir):
    flat = jobs.publishable_report(spark, mid_dir)
    types = dict(flat.dtypes)
    assert types["totalAmount"] == "double" and types["sub_price"] == "double"
    assert all(t == "string" for c, t in types.items() if c not in ("totalAmount", "sub_price"))
    assert "societyName_y" not in flat.columns
    assert flat.where(F.col("raison").isNull()).count() == 0
    assert flat.where(~F.col("fullVoucher").isin("True", "False", "")).count() == 0
    assert flat.count() == jobs.account_report_plan(spark, mid_dir).count()


def test_account_report_fan_out_and_names(spark, mid_dir):
    report = jobs.account_report(spark, mid_dir)
    assert len(set(report.columns)) == len(report.columns)
    assert report.count() >= jobs.current_ledger(spark, mid_dir).count()


def test_nightly_run_reports_every_step(spark, mid_dir):
    status = {r.step: r for r in jobs.nightly_account_run(spark, mid_dir).collect()}
    assert len(status) == 10
    assert all(r.status == "ok" and r.rows is not None for r in status.values())
    assert status["monthly_consumption"].rows == jobs.monthly_consumption(spark, mid_dir).count()


def test_nightly_run_skips_dependents_of_a_failed_step(spark, mid_dir, scratch_dir):
    from facturo.plans import nightly

    # A folder without bills makes the first step fail; independent steps still run.
    broken = f"{scratch_dir}/inputs"
    os.makedirs(broken)
    for name in os.listdir(mid_dir):
        if name != "bills.parquet":
            os.symlink(os.path.join(mid_dir, name), os.path.join(broken, name))
    status = {r.step: r.status for r in nightly.nightly_account_run(spark, broken, f"{scratch_dir}/out").collect()}
    assert status["monthly_consumption"] == "failed"
    assert status["consumption_ledger"] == "skipped" and status["publish_reports"] == "skipped"
    assert status["company_base"] == "ok" and status["billing_entities"] == "ok"


def test_delimited_round_trip_keeps_odd_text(spark, scratch_dir):
    from facturo.sources.delimited import read_delimited, write_delimited
    from facturo.sources.schemas import LEDGER

    # Made-up ledger rows with separators, quotes, line breaks, edge spaces and accents.
    rows = [
        (" Sté; \"A\" ", "2024-10-01", 10, 2024, "id-1", "2024-2025", "Ça\nva", "a" * 24, "12.30", 3, "01-octobre"),
        (None, "2021-07-01", 7, 2021, "id-2", None, "Straße ", "B" * 24, None, 0, "10-juillet"),
    ]
    df = spark.createDataFrame(rows, "r string, ym string, m int, y int, b string, g string, n string, c string, t string, k long, l string")
    ledger_df = df.select(
        F.col("r").alias("raison"), F.to_date("ym").alias("year_month"), F.col("m").alias("month"), F.col("y").alias("year"),
        F.col("b").alias("billingId"), F.col("g").alias("range"), F.col("n").alias("societyName"), F.col("c").alias("companyId"),
        F.col("t").cast("decimal(18,2)").alias("totalAmount"), F.col("k").alias("count"), F.col("l").alias("month_labels"),
    )
    write_delimited(ledger_df.repartition(2), f"{scratch_dir}/csv")
    back = read_delimited(spark, f"{scratch_dir}/csv", LEDGER)
    assert back.schema == LEDGER or [f.dataType for f in back.schema] == [f.dataType for f in LEDGER]
    assert _same_rows(back, ledger_df)


def test_ledger_csv_roundtrip_job(spark, mid_dir):
    back = jobs.ledger_csv_roundtrip(spark, mid_dir)
    expected = jobs.current_ledger(spark, mid_dir)
    blanked = expected.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in expected.dtypes])
    assert _same_rows(back, blanked)


def test_publishable_rendering_matches_python_rendering(spark, odd_dir):
    import datetime as dt
    import decimal

    report = jobs.account_report_plan(spark, odd_dir)
    flat = reports.publishable_report(report)

    def render(v, name):
        if name in ("totalAmount", "sub_price"):
            return None if v is None else float(v)
        if v is None:
            return ""
        if isinstance(v, bool):
            return "True" if v else "False"
        if isinstance(v, decimal.Decimal):
            return f"{v:.2f}"
        if isinstance(v, dt.datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}".rstrip("0") if v.microsecond else "")
        if isinstance(v, dt.date):
            return v.isoformat()
        return str(v)

    keep = [c for c in report.columns if not c.endswith(("_x", "_y"))]
    expected = sorted((tuple(render(r[c], c) for c in keep) for r in report.collect()), key=repr)
    actual = sorted((tuple(r) for r in flat.collect()), key=repr)
    assert flat.columns == keep
    assert actual == expected


def test_batch_validation_writes_quarantine(spark, odd_dir):
    from facturo.sources.tables import job_dir

    valid = jobs.bills_validated(spark, odd_dir)
    quarantine = spark.read.parquet(live_version_path(spark, f"{job_dir(spark, 'bills_validated', odd_dir)}/bills_quarantine"))
    assert quarantine.columns == ["_id", "reason"]
    assert quarantine.count() == quarantine.select("_id").distinct().count()
    assert quarantine.join(valid, "_id").count() == 0
    distinct_ids = read_table(spark, odd_dir, "bills").select("_id").distinct().count()
    assert valid.count() + quarantine.count() == distinct_ids
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"bad_id", "null_billing", "bad_type", "null_created", "null_amount"}
