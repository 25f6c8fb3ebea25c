"""Ingest of a folder of delivered quote files, some of which may be damaged.

A file counts as loaded only if it yields every row that its footer states.
Both numbers come from jobs that skip damage, so a file that cannot be
opened, or whose rows cannot be read to the end, is reported and stops
nothing.
"""

from __future__ import annotations

import io
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.sources.quotes import clean_quotes, monthly_price_table
from mensis.sources.tables import SOURCE_SCHEMAS, cut_lineage


# Footers of files without rows are smaller than this.
EMPTY_FILE_BYTES = 1 << 20


def _holds_no_rows(contents: pd.Series) -> pd.Series:
    """Whether each file is a sound Parquet file without rows."""

    def check(content: bytes) -> bool:
        try:
            return pq.read_metadata(io.BytesIO(content)).num_rows == 0
        except (pa.ArrowException, OSError):
            return False

    return contents.map(check).astype(bool)


def delivered_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of the Parquet files below ``folder`` that can be read, with their ``file``."""
    reader = spark.read.schema(schema).option("ignoreCorruptFiles", "true").option("recursiveFileLookup", "true")
    return reader.parquet(folder).select("*", F.col("_metadata.file_path").alias("file"))


def file_status(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """``file``, ``status`` ('loaded' or 'damaged') and ``n_rows`` of every file below ``folder``.

    A damaged file has no ``n_rows``, even if some of its rows can be read.
    """
    contents = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load(folder).withColumn("file", F.col("_metadata.file_path"))
    )
    rows = delivered_rows(spark, folder, schema)
    # Without any column Spark takes the number of rows from the footers.
    stated = rows.groupBy("file").agg(F.count("*").alias("stated"))
    columns = [c for c in rows.columns if c != "file"]
    # The hash makes Spark decode every column.
    found = rows.groupBy("file").agg(F.count("*").alias("found"), F.bit_xor(F.xxhash64(*columns)).alias("hash"))
    read = contents.select("file", "length").join(stated, "file", "left").join(found, "file", "left")
    without_rows = read.where(F.col("stated").isNull() & (F.col("length") < EMPTY_FILE_BYTES))
    empty = (
        contents.join(without_rows.select("file"), "file", "left_semi")
        .where(F.pandas_udf(_holds_no_rows, "boolean")("content")).select("file", F.lit(0).cast("bigint").alias("none"))
    )
    whole = (F.col("found") == F.col("stated")) & F.col("hash").isNotNull()
    n_rows = F.coalesce(F.when(whole, F.col("stated")), "none")
    status = read.join(empty, "file", "left").select(
        "file", F.when(n_rows.isNotNull(), "loaded").otherwise("damaged").alias("status"), n_rows.alias("n_rows")
    )
    # Spark lists files of no bytes but never reads them. Both spell paths with different slashes.
    listed = spark.createDataFrame([(file,) for file in contents.inputFiles()], "file string")
    plain = F.regexp_replace("file", "/+", "/")
    blank = listed.withColumn("plain", plain).join(status.select(plain.alias("plain")), "plain", "left_anti")
    return status.union(blank.select("file", F.lit("damaged"), F.lit(None).cast("bigint")))


def ingest_deliveries(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Clean the quotes of all sound files below ``folder`` and report every file.

    Writes ``quotes`` and, from that table, ``monthly_prices`` under
    ``out_dir``. Returns ``file_status`` with ``n_quotes``, the rows that each
    file gave to the quotes table. A quote delivered in several files counts for one of them.
    """
    schema = SOURCE_SCHEMAS["price_quotes"]
    status = cut_lineage(file_status(spark, folder, schema))
    sound = delivered_rows(spark, folder, schema).join(status.where("status = 'loaded'"), "file", "left_semi")
    path = os.path.join(out_dir, "quotes")
    clean_quotes(sound, also=("file",)).write.parquet(path)
    quotes = spark.read.parquet(path)
    monthly_price_table(quotes).write.parquet(os.path.join(out_dir, "monthly_prices"))
    counts = quotes.groupBy("file").agg(F.count("*").alias("n_quotes"))
    return status.join(counts, "file", "left").withColumn(
        "n_quotes", F.when(F.col("status") == "loaded", F.coalesce("n_quotes", F.lit(0)))
    )
