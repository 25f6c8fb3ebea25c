"""Streaming ingest of the quote and rate feeds.

Both jobs read a landed folder as a file stream and hand each micro-batch to
``foreachBatch``, which writes its cleaned rows to a folder named by the
batch id in overwrite mode. A replay after a restart rewrites the same files
instead of adding to them, and the streaming checkpoint records which
batches are done. Published tables are derived from the stored rows, where
re-deliveries are dropped; monthly prices are derived anew only for months
with new quotes. Neither the number of files nor their order
changes a result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, pct_change
from mensis.operators.panel import KEY
from mensis.sources.monthly import FX_DATE_FORMATS
from mensis.functions.columns import plain_decimal, read_date, settled, strip
from mensis.sources.quotes import RAW_QUOTE_COLUMNS, typed_quotes
from mensis.sources.tables import new_work_dir

FX_JUMP = 10.0


def feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """A landed parquet table read as a file stream with the table's schema.

    A folder of part files streams as it is; a single landed file streams
    from its folder, restricted to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def is_late(received: str = "received_at", observed: str = "obs_date"):
    """Received at or after UTC midnight on the first day of the second month after the observation month."""
    closes = F.unix_date(F.add_months(month_start(observed), 2)).cast("long") * 86_400_000_000
    return F.unix_micros(received) >= closes


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now and stop; a rerun resumes from ``checkpoint``."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


STREAMED_QUOTES = (
    "quote_id bigint, area_id bigint, market string, commodity string, obs_date date, price double, "
    "source string, received_at timestamp, month date"
)
PUBLISHED_MONTHS = "area_id bigint, commodity string, price double, n_quotes bigint, n_priced bigint, month date"


def publish_months(quotes: DataFrame, state_dir: str) -> None:
    """Write the monthly means and the late quotes of whole months, replacing those months only."""
    quotes = quotes.dropDuplicates(["quote_id"])
    late = quotes.where(is_late())
    on_time = quotes.where(~is_late()).groupBy(KEY, "commodity", "month").agg(
        F.avg("price").alias("price"), F.count(F.lit(1)).alias("n_quotes"), F.count("price").alias("n_priced")
    )
    for name, rows in (("late", late), ("monthly", on_time)):
        rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "month"
        ).parquet(os.path.join(state_dir, name))


def monthly_price_stream(spark: SparkSession, source: str, state_dir: str) -> DataFrame:
    """Keep monthly mean prices from on-time quotes; late quotes go to a side table.

    Quotes are stored by batch and observation month. A batch publishes only
    the months that it has quotes for, from all quotes stored for them, so a
    small delivery costs a few months whatever the length of the history.
    Copies repeat the whole row and so share a month, where they are dropped.
    A replayed batch overwrites its own quotes and publishes its months again.

    Returns the published monthly table (one row per area, commodity and
    month), written under ``state_dir/monthly``.
    """
    rows_dir = os.path.join(state_dir, "rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, own = batch.sparkSession, os.path.join(rows_dir, f"batch={batch_id}")
        typed = typed_quotes(batch).where("obs_date is not null").withColumn("month", month_start("obs_date"))
        typed.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(own)
        # One value per calendar month, used to read no other month's files.
        changed = [r["month"] for r in session.read.schema(STREAMED_QUOTES).parquet(own).select("month").distinct().collect()]
        stored = session.read.schema(STREAMED_QUOTES).parquet(rows_dir).drop("batch")
        publish_months(stored.where(F.col("month").isin(changed)), state_dir)

    quotes = feed_stream(spark, source).select(*RAW_QUOTE_COLUMNS)
    run_available(quotes.writeStream.foreachBatch(handle), os.path.join(state_dir, "checkpoint"))
    return spark.read.schema(PUBLISHED_MONTHS).parquet(os.path.join(state_dir, "monthly")).select(
        KEY, "commodity", "month", "price", "n_quotes", "n_priced"
    )


def stream_monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean prices kept current from the quote feed, late quotes set aside."""
    return monthly_price_stream(spark, os.path.join(tables_dir, "price_quotes.parquet"), new_work_dir(spark, "price-stream"))


def fx_jump_stream(spark: SparkSession, source: str, areas: DataFrame, state_dir: str) -> DataFrame:
    """Alerts where an area's official rate rose more than 10% over three calendar months."""
    rows_dir = os.path.join(state_dir, "rows")
    columns = ["currency_code", "rate_date", "rate_text", "rate_type", "published_at"]
    rates = feed_stream(spark, source).select(*columns)
    area_currency = areas.select(KEY, "currency_code")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(rows_dir, f"batch={batch_id}"))

    run_available(rates.writeStream.foreachBatch(handle), os.path.join(state_dir, "checkpoint"))
    schema = "currency_code string, rate_date string, rate_text string, rate_type string, published_at timestamp"
    stored = spark.read.schema(schema).parquet(rows_dir).select(*columns).distinct()
    official = stored.select(
        "currency_code",
        month_start(read_date("rate_date", FX_DATE_FORMATS)).alias("month"),
        plain_decimal("rate_text").alias("rate"),
        F.lower(strip("rate_type")).alias("rate_type"),
    ).where(F.col("month").isNotNull() & (F.col("rate_type") == "official") & F.col("rate").isNotNull())
    per_currency = official.groupBy("currency_code", "month").agg(F.avg("rate").alias("fx_official"))
    monthly = per_currency.join(area_currency, "currency_code").select(KEY, "month", "fx_official")
    earlier = monthly.select(KEY, F.add_months("month", 3).alias("month"), F.col("fx_official").alias("_earlier"))
    change = pct_change(F.col("fx_official"), F.col("_earlier"))
    alerts = monthly.join(earlier, [KEY, "month"]).select(KEY, "month", "fx_official", change.alias("change"))
    out = os.path.join(state_dir, "alerts")
    alerts.where(settled("change") > FX_JUMP).write.mode("overwrite").parquet(out)
    return spark.read.schema("area_id bigint, month date, fx_official double, change double").parquet(out)


def stream_fx_jump_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX jump alerts (official rate up more than 10% in three calendar months) from the rate feed."""
    areas = spark.read.parquet(os.path.join(tables_dir, "areas.parquet"))
    return fx_jump_stream(spark, os.path.join(tables_dir, "fx_rates.parquet"), areas, new_work_dir(spark, "fx-stream"))
