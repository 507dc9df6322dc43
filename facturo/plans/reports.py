"""The account report and its publication as flat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facturo.functions.display import publishable

# Tokens a hand-kept sheet uses for a missing value.
MISSING_TOKENS = ("None", "nan", "NA", "")

WARNING_YEAR_COLUMNS = ("fy_2022_2023", "fy_2023_2024", "fy_2024_2025")

# A decimal number with optional minus sign and surrounding spaces.
DECIMAL_TEXT = r"^\s*-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"

ACCOUNT_REPORT_COLUMNS = (
    "raison",
    "year_month",
    "month",
    "year",
    "billingId",
    "range",
    "societyName",
    "societyId",
    "totalAmount",
    "count",
    "month_labels",
    "id",
    "societyName_y",
    "status",
    "sub_price",
    "fceCode",
    "createdAt",
    "salesName",
    "fullVoucher",
    "pack_name",
    "pack_price",
    "bluebizz",
    "ssoConnect",
    "crm_societyName",
    "company_status",
    "company_golive",
    "signature",
    "fin_contrat",
    "awarde",
    "account",
    "churn",
)

# Report destinations in publication order.
DESTINATIONS = ("conso_updated", "tarif_nego", "warning", "entities", "entities_unactive")

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("destination", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("columns", T.IntegerType(), False),
        T.StructField("cells", T.LongType(), False),
    ]
)


def account_report(ledger: DataFrame, base: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Every ledger row enriched with its company's base attributes and CRM record.

    Plain-equality left joins on the company id (null ids match nothing). The
    ledger keeps its names; the base name becomes ``societyName_y`` and the CRM
    name ``crm_societyName``. A ledger row with k CRM records gives k rows.
    """
    facts = ledger.withColumnRenamed("companyId", "societyId")
    base_side = base.withColumnRenamed("societyName", "societyName_y")
    crm_side = portfolio.withColumnRenamed("societyName", "crm_societyName")
    joined = facts.join(base_side, "societyId", "left").join(crm_side, "societyId", "left")
    return joined.select(*ACCOUNT_REPORT_COLUMNS)


def publishable_report(report: DataFrame) -> DataFrame:
    """The account report as a flat table: amounts numeric, the rest text, nulls blank."""
    return publishable(report)


def warning_report_clean(warning: DataFrame, year_columns=WARNING_YEAR_COLUMNS) -> DataFrame:
    """Hand-kept warning sheet with missing tokens as null and yearly totals as numbers."""
    cols = []
    for name in warning.columns:
        c = F.col(name)
        if name in year_columns:
            parsed = F.when(
                ~c.isin(list(MISSING_TOKENS)) & c.rlike(DECIMAL_TEXT),
                F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"),
            )
            cols.append(parsed.alias(name))
        else:
            cols.append(c)
    return warning.select(*cols)


def write_destination(df: DataFrame, path: str, fmt: str = "csv", compression: str | None = None) -> dict:
    """Overwrite one destination with a header and ``df`` in publishable form.

    The row count is observed while writing, so the data is read once. ``compression``
    names a codec such as ``gzip``; by default the format's own applies, none for CSV.
    """
    flat = publishable(df)
    obs = Observation()
    observed = flat.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False, encoding="UTF-8")
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    rows = int(obs.get["rows"])
    columns = len(flat.columns)
    return {"rows": rows, "columns": columns, "cells": (rows + 1) * columns}


def publish_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame | None],
    root: str,
    fmt: str = "csv",
    compression: str | None = None,
) -> DataFrame:
    """Publish each (destination, report) pair, fully overwriting the destination.

    A destination whose report is ``None`` (a missing input) is skipped without
    failing the others. Returns the rows, columns and cells written per destination.
    """
    out = []
    for name in DESTINATIONS:
        df = reports.get(name)
        if df is None:
            continue
        m = write_destination(df, f"{root.rstrip('/')}/{name}", fmt, compression)
        out.append((name, m["rows"], m["columns"], m["cells"]))
    return spark.createDataFrame(out, METRICS_SCHEMA)


# Reference SQL (DuckDB) for the cleaned warning sheet, as a test oracle.
WARNING_REPORT_CLEAN_SQL = """
SELECT societyName,
""" + ",\n".join(
    f"""       CASE WHEN {c} IS NULL OR {c} IN ('None', 'nan', 'NA', '') THEN NULL
            WHEN regexp_full_match({c}, '\\s*-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*')
            THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {c}"""
    for c in WARNING_YEAR_COLUMNS
) + "\nFROM warning_report\n"


def _account_report_sql() -> str:
    from facturo.plans.companies import COMPANY_BASE_SQL
    from facturo.plans.consumption import CONSUMPTION_LEDGER_SQL
    from facturo.plans.crm import CRM_PORTFOLIO_SQL

    return f"""
WITH led AS ({CONSUMPTION_LEDGER_SQL}), base AS ({COMPANY_BASE_SQL}), crm AS ({CRM_PORTFOLIO_SQL})
SELECT l.raison, l.year_month, l.month, l.year, l.billingId, l."range", l.societyName, l.companyId AS societyId,
       l.totalAmount, l."count", l.month_labels,
       b.id, b.societyName AS societyName_y, b.status, b.sub_price, b.fceCode, b.createdAt, b.salesName,
       b.fullVoucher, b.pack_name, b.pack_price, b.bluebizz, b.ssoConnect,
       c.societyName AS crm_societyName, c.company_status, c.company_golive, c.signature, c.fin_contrat,
       c.awarde, c.account, c.churn
FROM led l
LEFT JOIN base b ON b.societyId = l.companyId
LEFT JOIN crm c ON c.societyId = l.companyId
"""


# Reference SQL (DuckDB) for the account report, as a test oracle.
ACCOUNT_REPORT_SQL = _account_report_sql()
