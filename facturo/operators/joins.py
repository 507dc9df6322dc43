"""Join shapes that stay balanced when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_small_preserved(small: DataFrame, big: DataFrame, on: list[str]) -> DataFrame:
    """``small LEFT JOIN big`` for a small preserved side and a possibly skewed big side.

    Spark can neither broadcast the preserved side of an outer join nor split a
    skewed partition of its other side, so a key holding a large share of
    ``big`` would land in one task. The same rows come from an inner join —
    where the small side may be broadcast and skewed partitions split — plus
    the small-side rows whose key has no match (an anti join against the big
    side's distinct keys), padded with nulls.
    """
    matched = small.join(big, on, "inner")
    unmatched = small.join(big.select(*on).distinct(), on, "left_anti")
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in big.schema.fields if f.name not in on]
    return matched.unionByName(unmatched.select("*", *padding))
