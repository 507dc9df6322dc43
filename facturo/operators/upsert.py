"""Upsert of a current period over a frozen history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.operators.dedupe import keep_last

_SOURCE = "_upsert_source"


def upsert(history: DataFrame, current: DataFrame, keys, history_order=(), columns=None, together=()) -> DataFrame:
    """Current rows replace whole history rows with the same key.

    Among history rows sharing a key, the one last by ``history_order`` wins.
    Keys compare as stored, nulls equal to nulls. Columns absent from one side
    read as null (union by name). Rows equal in the key columns ``together`` end up side
    by side, which makes the result smaller wherever it is stored or shuffled; name
    columns of which no value holds a large share of the rows.
    """
    columns = list(columns or current.columns)
    order_cols = list(history_order)
    hist = history.select(*columns, *order_cols, F.lit(0).alias(_SOURCE))
    cur = current.select(*columns, *[F.lit(None).alias(c) for c in order_cols], F.lit(1).alias(_SOURCE))
    merged = hist.unionByName(cur, allowMissingColumns=True)
    if together:
        merged = merged.repartition(*together)
    ranked = keep_last(merged, list(keys), [F.col(_SOURCE), *[F.col(c) for c in order_cols]])
    return ranked.select(*columns)
