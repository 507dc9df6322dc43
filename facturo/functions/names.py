"""Company and entity names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal (not regex) replacements applied to company names in the reports.
NAME_REPLACEMENTS = (("+Simple", "Plus Simple"),)


def clean_company_name(c: Column, replacements=NAME_REPLACEMENTS) -> Column:
    """Apply each literal replace-all in turn; null stays null."""
    for old, new in replacements:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def comparable_name(c: Column) -> Column:
    """Name as compared across sources: edge white space (any Unicode space) removed, Unicode upper case."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.nullif(c, F.lit(""))
