"""The scheduled end-to-end run, from raw collections to published reports.

Steps run in dependency order over one snapshot of the inputs. A failing step
is reported with its message; the steps that depend on it are skipped, and
independent steps still run. A success or failure notice is written either way.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from facturo.plans import companies, consumption, crm, ledger, reports
from facturo.sources.tables import read_table, table_exists, table_path

log = logging.getLogger(__name__)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

# Each step and the steps whose results it uses.
STEPS = (
    ("monthly_consumption", ()),
    ("conformed_consumption", ("monthly_consumption",)),
    ("consumption_ledger", ("conformed_consumption",)),
    ("company_base", ()),
    ("crm_portfolio", ()),
    ("negotiated_tariffs", ("consumption_ledger", "crm_portfolio")),
    ("billing_entities", ()),
    ("inactive_entities", ()),
    ("account_report", ("consumption_ledger", "company_base", "crm_portfolio")),
    ("publish_reports", ("account_report", "negotiated_tariffs", "billing_entities", "inactive_entities")),
)


def nightly_account_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run the ten reporting steps over the exports in ``folder``, writing under ``out``.

    Returns one row per step: status ``ok``, ``failed`` (with a message) or
    ``skipped`` (a step it depends on failed), and the row count of its result.
    """
    scans: dict[str, DataFrame] = {}

    def table(name: str) -> DataFrame:
        # Scanned on first use, inside the step that needs it, so a missing
        # input fails that step (and its dependents) rather than the whole run.
        # Each table's file listing is taken once, so every step sees the same
        # snapshot even if new files land in the folder during the run.
        if name not in scans:
            scans[name] = read_table(spark, folder, name, with_order=name == "consumption_history")
        return scans[name]

    warning_exists = table_exists(spark, table_path(folder, "warning_report"))
    results: dict[str, DataFrame] = {}
    cached: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(df)
        return df

    builders = {
        "monthly_consumption": lambda: keep(
            consumption.monthly_consumption(table("bills"), table("billings"), table("societies"))
        ),
        "conformed_consumption": lambda: keep(consumption.conformed_consumption(results["monthly_consumption"])),
        "consumption_ledger": lambda: ledger.write_ledger(
            consumption.consumption_ledger(table("consumption_history"), results["conformed_consumption"]), f"{out}/consumption_ledger"
        ),
        "company_base": lambda: keep(companies.company_base(table("societies"), ordered=False)),
        "crm_portfolio": lambda: keep(crm.crm_portfolio(table("crm_pages"))),
        "negotiated_tariffs": lambda: companies.negotiated_tariffs(
            table("societies"), results["consumption_ledger"], results["crm_portfolio"]
        ),
        "billing_entities": lambda: companies.billing_entities(table("societies")),
        "inactive_entities": lambda: companies.inactive_entities(table("billings"), table("societies")),
        "account_report": lambda: _write_report(
            reports.account_report(results["consumption_ledger"], results["company_base"], results["crm_portfolio"]),
            f"{out}/account_report",
        ),
        "publish_reports": lambda: reports.publish_reports(
            spark,
            {
                "conso_updated": results["account_report"],
                "tarif_nego": results["negotiated_tariffs"],
                "warning": reports.warning_report_clean(table("warning_report"))
                if warning_exists
                else None,
                "entities": results["billing_entities"],
                "entities_unactive": results["inactive_entities"],
            },
            f"{out}/published",
        ),
    }

    status: list[tuple] = []
    failed: set[str] = set()
    for step, deps in STEPS:
        if any(d in failed for d in deps):
            failed.add(step)
            status.append((step, "skipped", None, None))
            continue
        try:
            df = builders[step]()
            rows = df.count()
            results[step] = df
            status.append((step, "ok", rows, None))
        except Exception as exc:  # a failing step must not stop independent ones
            failed.add(step)
            status.append((step, "failed", None, f"{type(exc).__name__}: {exc}"))
            log.exception("step %s failed", step)

    _write_notice(spark, status, f"{out}/notices")
    for df in cached:
        df.unpersist()
    return spark.createDataFrame(status, STATUS_SCHEMA)


def _write_report(report: DataFrame, path: str) -> DataFrame:
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def _write_notice(spark: SparkSession, status: list[tuple], path: str) -> None:
    ok = all(s[1] == "ok" for s in status)
    notice = {
        "status": "success" if ok else "failure",
        "at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "steps": [{"step": s[0], "status": s[1], "rows": s[2], "message": s[3]} for s in status],
    }
    text = json.dumps(notice, ensure_ascii=False)
    (log.info if ok else log.error)("nightly account run: %s", notice["status"])
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{stamp}")
