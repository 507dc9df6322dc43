"""Rendering of typed columns as publishable text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that stay numeric in published reports: amounts, subscription price and
# the yearly totals of the warning sheet.
NUMERIC_REPORT_COLUMNS = (
    "totalAmount",
    "sub_price",
    "2022-2023",
    "2023-2024",
    "2024-2025",
    "fy_2022_2023",
    "fy_2023_2024",
    "fy_2024_2025",
)

# Suffixes left by colliding join columns; published reports drop them.
JOIN_LEFTOVER_SUFFIXES = ("_x", "_y")


def to_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a value: booleans 'True'/'False', dates ISO, decimals plain."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.ArrayType):
        return F.array_join(F.transform(c, lambda x: to_text(x, dtype.elementType)), ", ")
    if isinstance(dtype, T.MapType):
        return F.array_join(
            F.transform(
                F.map_entries(c),
                lambda e: F.concat(
                    to_text(e["key"], dtype.keyType), F.lit(": "), to_text(e["value"], dtype.valueType)
                ),
            ),
            ", ",
        )
    if isinstance(dtype, T.StructType):
        return F.to_json(c)
    return c.cast("string")


def to_number(c: Column, dtype: T.DataType) -> Column:
    """Double value of a numeric or numeric-text column; unparseable text gives null."""
    if isinstance(dtype, T.StringType):
        d = F.trim(c).try_cast("double")
        return F.when(~F.isnan(d), d)
    if isinstance(dtype, (T.NumericType,)):
        return c.cast("double")
    return F.lit(None).cast("double")


def publishable(df: DataFrame, numeric=NUMERIC_REPORT_COLUMNS, blank_nulls: bool = True) -> DataFrame:
    """Flat publishable table: join leftovers dropped, numbers double, the rest text.

    Columns named in ``numeric`` become doubles (nulls stay null); every other
    column becomes text, with nulls as the empty string when ``blank_nulls``.
    """
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name.endswith(JOIN_LEFTOVER_SUFFIXES):
            continue
        c = F.col(f"`{name}`")
        if name in numeric:
            cols.append(to_number(c, field.dataType).alias(name))
        else:
            text = to_text(c, field.dataType)
            cols.append((F.coalesce(text, F.lit("")) if blank_nulls else text).alias(name))
    return df.select(*cols)
