"""Code-to-label lookups and display labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(code: Column, labels: dict[str, str]) -> Column:
    """Label of a code from ``labels``; codes without a label pass through unchanged."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, code), code)


def voucher_label(flag: Column, true_label: str, false_label: str, missing: str) -> Column:
    """Display of a nullable boolean: one label each for true, false and missing."""
    return F.when(flag, F.lit(true_label)).when(~flag, F.lit(false_label)).otherwise(F.lit(missing))


def blank_if_null(c: Column) -> Column:
    """Missing text shown as the empty string."""
    return F.coalesce(c, F.lit(""))
