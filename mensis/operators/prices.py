"""Local market price analytics over the cleaned quotes and their monthly means."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, pct_change, settled
from mensis.operators.panel import KEY
from mensis.sources.quotes import load_clean_quotes, monthly_price_table
from mensis.sources.tables import cut_lineage, new_work_dir

SERIES = [KEY, "commodity"]
# Rank error of the approximate percentiles: 1/accuracy of the group size.
QUANTILE_ACCURACY = 1_000
# Base-2 logarithm of the sketch size: about 0.8% standard error.
DISTINCT_LOG_SIZE = 14
# How many times too high or too low a price must be to look like a slipped decimal point.
TYPO_FACTOR = 10


def approx_price_quantiles_of(quotes: DataFrame) -> DataFrame:
    """Median and 90th percentile per area, commodity and month from a mergeable sketch."""
    priced = quotes.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = priced.groupBy(*SERIES, month_start("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_priced"), q.alias("_q")
    )
    return agg.select(*SERIES, "month", "n_priced", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of prices per area, commodity and month."""
    return approx_price_quantiles_of(load_clean_quotes(spark, tables_dir))


def approx_markets_reporting_of(quotes: DataFrame) -> DataFrame:
    """Exact quote count and a sketch of distinct markets per area and month, exact for small numbers."""
    return quotes.groupBy(KEY, month_start("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("market", DISTINCT_LOG_SIZE)).alias("markets"),
    )


def approx_markets_reporting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct markets reporting prices per area and month."""
    return approx_markets_reporting_of(load_clean_quotes(spark, tables_dir))


def month_index():
    return F.year("month") * 12 + F.month("month")


def local_price_inflation_of(monthly: DataFrame) -> DataFrame:
    """Year-on-year percent change against the same series 12 calendar months earlier.

    A range frame on a month index finds the row exactly 12 months back, so a
    missing month gives null rather than a longer comparison.
    """
    w = Window.partitionBy(*SERIES).orderBy(month_index()).rangeBetween(-12, -12)
    earlier = F.max("price").over(w)
    return monthly.select(*SERIES, "month", "price", pct_change(F.col("price"), earlier).alias("yoy"))


def local_price_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year change of each local commodity's monthly mean price."""
    return local_price_inflation_of(monthly_price_table(load_clean_quotes(spark, tables_dir)))


def quote_gap_months_of(monthly: DataFrame) -> DataFrame:
    """Months without a priced quote between a series' first and last priced month.

    Each priced month is paired with the next one; only the months strictly
    between them are generated, so work grows with the gaps, not the span.
    """
    priced = monthly.where(F.col("price").isNotNull()).select(*SERIES, "month")
    w = Window.partitionBy(*SERIES).orderBy("month")
    nxt = priced.withColumn("_next", F.lead("month").over(w))
    gaps = nxt.where(F.col("_next") > F.add_months("month", 1))
    fill = F.sequence(F.add_months("month", 1), F.add_months("_next", -1), F.expr("interval 1 month"))
    return gaps.select(*SERIES, F.explode(fill).alias("month"))


def quote_gap_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with no priced quote inside each area and commodity's observed span."""
    return quote_gap_months_of(monthly_price_table(load_clean_quotes(spark, tables_dir)))


# A local staple is shocked when its monthly mean rises more than this
# percentage over three calendar months, the cutoff used for petrol.
LOCAL_SHOCK = 15.0


def local_price_shocks_of(monthly: DataFrame, months: int = 3, threshold: float = LOCAL_SHOCK) -> DataFrame:
    """Percent change of each series against the same series ``months`` calendar months earlier, flagged."""
    w = Window.partitionBy(*SERIES).orderBy(month_index()).rangeBetween(-months, -months)
    change = pct_change(F.col("price"), F.max("price").over(w))
    out = monthly.select(*SERIES, "month", "price", change.alias("change_3m"))
    return out.withColumn("shock", F.coalesce(settled("change_3m") > threshold, F.lit(False)))


def local_price_shocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month price shocks of every local commodity per area, flagged above 15%."""
    return local_price_shocks_of(monthly_price_table(load_clean_quotes(spark, tables_dir)))


def with_typical_price(quotes: DataFrame, factor: float = TYPO_FACTOR) -> DataFrame:
    """Priced quotes with the year's median price of their series, and ``suspect`` where ``factor`` times off.

    The median merges counts per distinct price, so a series with very many
    quotes costs no more than its price list. Both sides of the join need the
    same columns of the quotes, so copies are looked for only once.
    """
    priced = quotes.where(F.col("price").isNotNull()).select("quote_id", *SERIES, "obs_date", "price", F.year("obs_date").alias("year"))
    typical = priced.groupBy(*SERIES, "year").agg(F.median("price").alias("typical_price"))
    ratio = F.try_divide("price", "typical_price")
    off = (F.round(ratio, 9) >= factor) | (F.round(ratio * factor, 9) <= 1)
    return priced.join(typical, [*SERIES, "year"]).withColumn("suspect", (F.col("typical_price") > 0) & off)


def price_typo_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes wrong by a factor of ten or more, with their monthly mean price with and without such quotes.

    Also writes ``screened_prices``, the monthly prices of every series without them.
    """
    judged = cut_lineage(with_typical_price(load_clean_quotes(spark, tables_dir)))
    by_month = [*SERIES, "month"]
    judged = judged.withColumn("month", month_start("obs_date"))
    monthly = judged.groupBy(*by_month).agg(
        F.avg("price").alias("month_price"), F.avg(F.when(~F.col("suspect"), F.col("price"))).alias("screened_price")
    )
    path = os.path.join(new_work_dir(spark, "price-screen"), "screened_prices")
    monthly.write.parquet(path)
    suspects = judged.where("suspect").join(spark.read.parquet(path), by_month)
    return suspects.select("quote_id", *SERIES, "obs_date", "price", "typical_price", "month_price", "screened_price")
