"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowest_hashes(rows: DataFrame, limit: int, *then: Column | str) -> DataFrame:
    """The ``limit`` rows whose ``doc_id`` has the lowest hashes, ties by the columns in ``then``.

    Hashes are spread evenly, so a bound worked out from the number of rows
    leaves about twice the limit to sort, however many partitions there are.
    """
    hashed, count = F.xxhash64("doc_id"), rows.count()
    if count > 2 * limit:
        rows = rows.where(hashed <= -(1 << 63) + (1 << 64) * 2 * limit // count)
    return rows.orderBy(hashed, "doc_id", *then).limit(limit)


def hashed_sample(docs: DataFrame, limit: int) -> DataFrame:
    """The rows of the ``limit`` documents whose ids have the lowest hashes.

    Only ids are sorted; the chosen ones, bounded by ``limit``, are broadcast.
    """
    ids = lowest_hashes(docs.select("doc_id").distinct(), limit)
    return docs.join(F.broadcast(ids), "doc_id", "left_semi")
