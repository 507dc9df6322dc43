"""Calendar months and the October-to-September fiscal year."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal years labelled by the reports: (first day, last day, label), inclusive.
FISCAL_RANGES = (
    (dt.date(2021, 10, 1), dt.date(2022, 9, 30), "2021-2022"),
    (dt.date(2022, 10, 1), dt.date(2023, 9, 30), "2022-2023"),
    (dt.date(2023, 10, 1), dt.date(2024, 9, 30), "2023-2024"),
    (dt.date(2024, 10, 1), dt.date(2025, 9, 30), "2024-2025"),
)

# Sortable French labels of the fiscal months, October first.
FISCAL_MONTH_LABELS = {
    10: "01-octobre",
    11: "02-novembre",
    12: "03-décembre",
    1: "04-janvier",
    2: "05-février",
    3: "06-mars",
    4: "07-avril",
    5: "08-mai",
    6: "09-juin",
    7: "10-juillet",
    8: "11-août",
    9: "12-septembre",
}

# First month of the fiscal year.
FISCAL_START_MONTH = 10

# Start of the current reporting period.
CURRENT_PERIOD_START = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
# The period that follows it, and the fiscal year it reports.
NEXT_PERIOD_START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
NEXT_PERIOD_RANGES = ((dt.date(2025, 10, 1), dt.date(2026, 9, 30), "2025-2026"),)
# Start of the history that a backfill regenerates.
BACKFILL_START = dt.datetime(2021, 10, 1, tzinfo=dt.timezone.utc)


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp (session time zone UTC)."""
    return F.trunc(F.to_date(ts), "month")


def fiscal_range(day: Column, ranges=FISCAL_RANGES) -> Column:
    """Label of the first inclusive range holding the date, else null."""
    expr = None
    for start, end, label in ranges:
        cond = day.between(F.lit(start), F.lit(end))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def open_fiscal_range(day: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Open-ended label 'Y-(Y+1)', Y being the year in which the fiscal year starts."""
    first_year = F.year(F.add_months(day, -(start_month - 1)))
    return F.when(
        day.isNotNull(), F.concat(first_year.cast("string"), F.lit("-"), (first_year + 1).cast("string"))
    )


def fiscal_month_label(month: Column, labels=FISCAL_MONTH_LABELS) -> Column:
    """Sortable fiscal-month label of a calendar month number (October is 01), null if unknown."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, month)
