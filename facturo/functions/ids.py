"""Document identifiers.

Companies are keyed by 24-hex-digit object ids. Billing entities carry their
company's id as free text, so it is normalised before any join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly 24 hex digits, either case; ``\z`` so a trailing newline does not pass.
OBJECT_ID_PATTERN = r"^[0-9a-fA-F]{24}\z"


def is_object_id(c: Column) -> Column:
    """True when the text is exactly 24 hex digits in either case; null stays null."""
    return c.rlike(OBJECT_ID_PATTERN)


def object_id(c: Column) -> Column:
    """Lower-cased id when well formed, else null (a lenient id conversion)."""
    return F.when(is_object_id(c), F.lower(c))


def strict_object_id(c: Column) -> Column:
    """Like :func:`object_id`, but a non-null malformed id raises an error.

    Use it only on rows that are already known to matter, never inside a join
    key, or it fires on ids that nothing references.
    """
    return F.when(c.isNull(), F.lit(None).cast("string")).when(is_object_id(c), F.lower(c)).otherwise(
        F.raise_error(F.concat(F.lit("malformed object id: "), c))
    )
