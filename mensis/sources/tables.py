"""Access to the landed raw tables and to a shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


# Columns of the tables that a panel can do without.
SOURCE_SCHEMAS = {
    "price_quotes": "quote_id bigint, area_id bigint, market string, commodity string, obs_date string, "
    "price_text string, source string, received_at timestamp, note string",
    "fx_rates": "currency_code string, rate_date string, rate_text string, rate_type string, published_at timestamp",
    "rain_gauges": "station_id bigint, area_id bigint, reading_date date, rainfall_mm double, quality string",
    "cpi_releases": "area_id bigint, period string, food_cpi_yoy string, headline_cpi_yoy string, released_on date",
    "sheet_rows": "sheet string, line_no int, cells array<string>",
    "holiday_months": "calendar string, year int, month int",
}


def source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed source without its damaged files, or no rows where the table is missing; both are logged.

    Damage may show only while rows are read. What a file holds beyond that
    point is left out, and the executors log its name.
    """
    reader, path = spark.read.option("ignoreCorruptFiles", "true"), os.path.join(tables_dir, f"{name}.parquet")
    for schema in (None, SOURCE_SCHEMAS[name]):
        try:
            return (reader.schema(schema) if schema else reader).parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            logging.getLogger(__name__).warning("source %s cannot be opened: %s", name, str(error).splitlines()[0])
    return spark.createDataFrame([], SOURCE_SCHEMAS[name])


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables that jobs write and read back.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a fresh folder of its own, which is also registered as
    the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="mensis-work-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work root that no earlier run has used."""
    return os.path.join(work_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame reused by several later steps.

    A reliable checkpoint in the shared folder survives lost executors,
    unlike a cache or a local checkpoint.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
