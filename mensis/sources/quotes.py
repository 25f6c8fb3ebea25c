"""Market price quotes: cleaning, quarantine and monthly prices.

Raw quotes arrive as text. A re-delivered quote repeats its whole row, so
de-duplication is on ``quote_id`` (copies are identical, so any copy will do).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, plain_decimal, read_date, strip
from mensis.sources.tables import new_work_dir, table

# Accepted spellings of a quote's observation day.
OBS_DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss"]

RAW_QUOTE_COLUMNS = [
    "quote_id", "area_id", "market", "commodity", "obs_date", "price_text", "source", "received_at",
]
CLEAN_QUOTE_COLUMNS = [
    "quote_id", "area_id", "market", "commodity", "obs_date", "price", "source", "received_at",
]


def distinct_quotes(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per quote. Copies are whole-row repeats, so the id decides."""
    return raw.select(*RAW_QUOTE_COLUMNS, *also).dropDuplicates(["quote_id"])


def with_readings(raw: DataFrame) -> DataFrame:
    """Add the parsed observation day and price next to the raw text."""
    return raw.withColumns(
        {
            "_obs_day": read_date("obs_date", OBS_DATE_FORMATS),
            "_price": plain_decimal("price_text"),
        }
    )


def clean_quotes(raw: DataFrame, days: tuple[str, str] | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed, de-duplicated quotes with a readable observation day.

    The commodity label is trimmed and lower-cased; an unreadable price
    becomes null but the quote is kept. No value is clipped. Quotes outside
    the inclusive range of ``days`` are left out; copies repeat the whole row,
    so that happens before they are dropped. Columns named in ``also`` stay.
    """
    day = read_date("obs_date", OBS_DATE_FORMATS)
    wanted = day.isNotNull() if days is None else day.between(*(F.to_date(F.lit(d)) for d in days))
    return typed_quotes(distinct_quotes(raw.where(wanted), also), also)


def typed_quotes(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The columns of cleaned quotes, for every row given."""
    return with_readings(raw).select(
        "quote_id",
        "area_id",
        "market",
        F.lower(strip("commodity")).alias("commodity"),
        F.col("_obs_day").alias("obs_date"),
        F.col("_price").alias("price"),
        "source",
        "received_at",
        *also,
    )


def rejected_quotes(raw: DataFrame) -> DataFrame:
    """Quotes that cleaning sets aside or cannot price, with the reason."""
    q = with_readings(distinct_quotes(raw))
    reason = F.when(F.col("_obs_day").isNull(), "bad_date").when(F.col("_price").isNull(), "bad_price")
    return (
        q.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("quote_id", "area_id", "commodity", "obs_date", "price_text", "reason")
    )


def monthly_price_table(quotes: DataFrame) -> DataFrame:
    """Mean price per area, commodity and calendar month of observation."""
    return (
        quotes.groupBy("area_id", "commodity", month_start("obs_date").alias("month"))
        .agg(
            F.avg("price").alias("price"),
            F.count(F.lit(1)).alias("n_quotes"),
            F.count("price").alias("n_priced"),
        )
    )


def load_clean_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_quotes(table(spark, tables_dir, "price_quotes"))


def ingest_price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the quote table, write it and its quarantine, and report counts.

    Writes ``quotes`` (the cleaned table), ``quarantine`` (raw rows whose
    observation day cannot be read) and ``report`` (rows read, kept,
    quarantined and repeated) under a fresh work folder; returns the cleaned
    table as read back from storage.
    """
    raw = table(spark, tables_dir, "price_quotes")
    out = new_work_dir(spark, "quotes")
    readings = with_readings(raw.dropDuplicates(["quote_id"]))
    clean = readings.where(F.col("_obs_day").isNotNull()).select(
        "quote_id", "area_id", "market",
        F.lower(strip("commodity")).alias("commodity"),
        F.col("_obs_day").alias("obs_date"), F.col("_price").alias("price"),
        "source", "received_at",
    )
    clean.write.mode("overwrite").parquet(os.path.join(out, "quotes"))
    readings.where(F.col("_obs_day").isNull()).select(raw.columns).write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "quarantine"))
    stored = spark.read.parquet(os.path.join(out, "quotes"))
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    report = (
        raw.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct("quote_id").alias("distinct"))
        .crossJoin(stored.agg(F.count(F.lit(1)).alias("rows_kept")))
        .crossJoin(quarantined.agg(F.count(F.lit(1)).alias("rows_quarantined")))
        .select(
            "rows_read", "rows_kept", "rows_quarantined",
            (F.col("rows_read") - F.col("distinct")).alias("rows_repeated"),
        )
    )
    report.write.mode("overwrite").json(os.path.join(out, "report"))
    return stored


def quote_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quotes with an unreadable day ('bad_date') or price ('bad_price')."""
    return rejected_quotes(table(spark, tables_dir, "price_quotes"))


def monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean price per area and commodity, late arrivals included."""
    return monthly_price_table(load_clean_quotes(spark, tables_dir))


def clip_days(quotes: DataFrame, start: str, end: str) -> DataFrame:
    """Keep quotes observed within [start, end]; applied on days, before averaging."""
    return quotes.where(F.col("obs_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def quotes_in_window(
    spark: SparkSession, tables_dir: str, start: str = "2010-01-01", end: str = "2024-12-01"
) -> DataFrame:
    """Monthly mean prices from quotes clipped to an inclusive day window."""
    kept = clean_quotes(table(spark, tables_dir, "price_quotes"), (start, end))
    return monthly_price_table(kept).select("area_id", "commodity", "month", "price", "n_quotes")


def late_quote_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation month: quotes, quotes received after the month ended, longest delay.

    Delays are measured against UTC midnight, from epoch seconds, so the
    session time zone plays no part.
    """
    q = load_clean_quotes(spark, tables_dir)
    received = F.unix_micros("received_at") / 1e6
    next_month = F.unix_date(F.add_months(month_start("obs_date"), 1)) * 86400
    delay_days = (received - F.unix_date("obs_date") * 86400) / 86400.0
    return q.groupBy(month_start("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count(F.when(received >= next_month, 1)).alias("n_after_month"),
        F.max(delay_days).alias("max_delay_days"),
    )
