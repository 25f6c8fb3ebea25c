"""Records published as JSON documents, and texts as files, for readers outside Spark jobs.

A run writes its records to a folder of its own and is listed as published
only afterwards. Readers take the last run listed, so they see the earlier
records until the new ones are complete, also if a run is stopped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "number long, folder string"


def _last_run(spark: SparkSession, path: str) -> tuple[int, str | None]:
    try:
        runs = spark.read.schema(RUNS_SCHEMA).json(os.path.join(path, "published"))
        return runs.agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"] or (0, None)
    except AnalysisException:
        return 0, None


def _publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder, then list it as the last run."""
    folder = f"run-{uuid.uuid4().hex[:12]}"
    write(os.path.join(path, folder))
    number, _ = _last_run(spark, path)
    spark.createDataFrame([(number + 1, folder)], RUNS_SCHEMA).coalesce(1).write.mode("append").json(
        os.path.join(path, "published")
    )


def publish_documents(records: DataFrame, path: str) -> None:
    """Write one JSON document per row, which together replace all documents published before."""
    _publish(records.sparkSession, path, records.write.option("ignoreNullFields", "false").json)


def published_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The documents of the last complete run, none if there was no run."""
    _, folder = _last_run(spark, path)
    return spark.read.schema(schema).json(os.path.join(path, folder)) if folder else spark.createDataFrame([], schema)


def publish_texts(texts: DataFrame, path: str, key: str) -> None:
    """Write the ``text`` of each row to a file of its own under ``<key>=<value>``; they replace all texts published before.

    Rows must differ in ``key``.
    """
    _publish(texts.sparkSession, path, texts.select(key, "text").repartition(key).write.partitionBy(key).text)


def published_texts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The texts of the last complete run with their ``key``, a number; none if there was no run."""
    _, folder = _last_run(spark, path)
    schema = f"text string, {key} bigint"
    if folder is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(os.path.join(path, folder), wholetext=True)
