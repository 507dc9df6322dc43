"""Row precedence without relying on physical row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANK = "_keep_rank"


def distinct_documents(df: DataFrame) -> DataFrame:
    """One row per document, for exports whose repeated documents are identical copies.

    The projection must include the document id. Because copies agree on every
    field, de-duplicating whole projected rows is the same as keeping one row per
    id, and plans as a hash aggregate with map-side partial de-duplication
    instead of the sort that ``dropDuplicates([id])`` needs to pick a row.
    Copies of one document are few, so no key can be hot.
    """
    return df.distinct()


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def keep_last(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order``; null keys compare equal.

    Written as one aggregate per key — ``max(struct(order..., row...))`` — a
    hash-partitioned aggregation with a map-side partial step, so a key held by
    many rows is reduced in every task before the shuffle and no task ever
    sorts a whole key group. Nulls in ``order`` sort first (lowest). Rows tied
    on ``order`` resolve on their remaining values, so the result is
    deterministic; when a column cannot be ordered (a map), ``max_by`` on the
    order alone is used, and ``order`` should then be unique per key.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_struct = [o.alias(f"_order{i}") for i, o in enumerate(order)]
    row = [F.col(f"`{c}`").alias(c) for c in payload]
    if all(_orderable(df.schema[c].dataType) for c in payload):
        winner = F.max(F.struct(*order_struct, *row))
    else:
        winner = F.max_by(F.struct(*row), F.struct(*order_struct))
    kept = df.groupBy(*keys).agg(winner.alias(_RANK))
    return kept.select(*keys, *[F.col(_RANK)[c].alias(c) for c in payload]).select(*df.columns)
