"""Array and map helpers for nested company settings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_present(values: Column) -> Column:
    """First non-null element, null when there is none (skips missing fields)."""
    return F.get(F.array_compact(values), 0)


def first_match(items: Column, predicate, value) -> Column:
    """``value`` of the first element satisfying ``predicate``, null if none.

    Unlike :func:`first_present`, a first match with a null value gives null.
    """
    return F.get(F.transform(F.filter(items, predicate), value), 0)


def join_present(values: Column, sep: str = ", ") -> Column:
    """Non-null elements joined by ``sep``; null when the array is null."""
    return F.array_join(F.array_compact(values), sep)


def map_to_text(m: Column, sep: str = ", ", kv_sep: str = ": ", null_value: str = "None") -> Column:
    """Render a map as 'k1: v1, k2: v2' in stored order."""
    return F.array_join(
        F.transform(
            F.map_entries(m),
            lambda e: F.concat(e["key"], F.lit(kv_sep), F.coalesce(e["value"], F.lit(null_value))),
        ),
        sep,
    )
