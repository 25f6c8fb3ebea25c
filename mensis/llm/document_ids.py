"""Numbers that tell documents apart, also those without an id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_HASHED = 1 << 62


def hashed_number(column: str) -> Column:
    """A number from ``FIRST_HASHED`` up, by the hash of a column."""
    return F.xxhash64(column).bitwiseAND(F.lit(FIRST_HASHED - 1)).bitwiseOR(F.lit(FIRST_HASHED))


def document_number() -> Column:
    """``doc_id``, or for a row without one a number by the hash of its ``text``: equal texts are one document."""
    return F.coalesce(F.col("doc_id").cast("bigint"), hashed_number("text"))
