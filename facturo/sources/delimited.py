"""Delimited text exchange files (the ledger's ';' export), written and read back losslessly.

Fields are quoted when they hold the separator, a quote or a line break, inner
quotes are doubled, and edge spaces are kept. Reading binds columns by header
name, not position, then casts each to its declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
}


def write_delimited(df: DataFrame, path: str, sep: str = ";", partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with ``df`` as delimited UTF-8 text with a header row."""
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(sep=sep, dateFormat="yyyy-MM-dd", **_TEXT_OPTIONS).csv(path)


# Cell values that hand-kept sheets and exported text use for a missing value.
MISSING_TOKENS = ("None", "nan", "NaN", "NA", "N/A", "null", "NULL", "")


def read_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited text with a header row; every column is text.

    Records may span lines (quoted line breaks), so each file is read by one
    task; writers produce one file per task, which keeps reads parallel.
    """
    return spark.read.options(sep=sep, multiLine=True, inferSchema=False, **_TEXT_OPTIONS).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, sep: str = ";", null_tokens=()
) -> DataFrame:
    """Read delimited text by header name and cast each column to ``schema``.

    Cells exactly equal to one of ``null_tokens`` read as null before casting
    (pass :data:`MISSING_TOKENS` for files written by spreadsheet tools).
    """
    raw = read_text(spark, path, sep)
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`") if field.name in present else F.lit(None).cast("string")
        if null_tokens:
            c = F.when(~c.isin(list(null_tokens)), c)
        cols.append(c.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
