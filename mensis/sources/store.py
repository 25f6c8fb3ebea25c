"""Persisting the panel and quotes: CSV round trip, month upserts and restartable ingest.

Every job writes under the shared work folder (``spark.checkpoint.dir``) so
that any executor can read what another wrote, and so that a rerun after a
lost executor or a stopped driver finds the same files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from mensis.operators.panel import KEY, MEASURES, PANEL_COLUMNS, build_aligned_panel, load_panel_inputs
from mensis.sources.quotes import CLEAN_QUOTE_COLUMNS, RAW_QUOTE_COLUMNS, clean_quotes
from mensis.sources.tables import new_work_dir, table

PANEL_SCHEMA = StructType(
    [StructField("month", DateType()), StructField(KEY, LongType())]
    + [StructField(m, DoubleType()) for m in MEASURES]
)


# ---------------------------------------------------------------- CSV round trip


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Headed CSV, month first, nulls as empty fields; doubles keep full precision."""
    ordered = panel.select("month", KEY, *MEASURES)
    ordered.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel CSV back with a declared schema (no inference pass over the data)."""
    df = spark.read.schema(PANEL_SCHEMA).option("header", True).option("nullValue", "").option("mode", "FAILFAST").csv(path)
    return df.select(*PANEL_COLUMNS)


def panel_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned panel written as headed CSV and read back typed."""
    path = os.path.join(new_work_dir(spark, "panel-csv"), "panel")
    panel = build_aligned_panel(**load_panel_inputs(spark, tables_dir))
    write_panel_csv(panel, path)
    return read_panel_csv(spark, path)


# ---------------------------------------------------------------- month upserts


def utc_micros(day: str) -> int:
    """Epoch microseconds of UTC midnight starting ``day`` (yyyy-MM-dd)."""
    d = dt.datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp()) * 1_000_000


def inputs_known_before(inputs: dict[str, DataFrame], cutoff: str) -> dict[str, DataFrame]:
    """The panel inputs as they stood before ``cutoff``: later receipts, publications and releases removed."""
    limit = F.lit(utc_micros(cutoff))
    out = dict(inputs)
    out["quotes"] = inputs["quotes"].where(F.unix_micros("received_at") < limit)
    out["fx_rates"] = inputs["fx_rates"].where(F.unix_micros("published_at") < limit)
    out["cpi_releases"] = inputs["cpi_releases"].where(F.col("released_on") < F.to_date(F.lit(cutoff)))
    return out


def write_panel_store(panel: DataFrame, path: str) -> None:
    """Full write of a panel store, one partition per month."""
    panel.select(*PANEL_COLUMNS).write.mode("overwrite").partitionBy("month").parquet(path)


def upsert_months(panel: DataFrame, path: str, from_month: str, to_month: str) -> None:
    """Replace the store's partitions for months in [from_month, to_month] with ``panel``'s rows.

    Dynamic partition overwrite replaces only the partitions written, so rows
    outside the range are untouched and a rerun writes the same files again.
    """
    window = F.col("month").between(F.to_date(F.lit(from_month)), F.to_date(F.lit(to_month)))
    refreshed = panel.where(window).select(*PANEL_COLUMNS)
    refreshed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_panel_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def upsert_panel_months(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2024-06-01",
    from_month: str = "2024-01-01",
    to_month: str = "2024-12-01",
) -> DataFrame:
    """Store the panel as known before ``cutoff``, then refresh a month range from all data."""
    path = os.path.join(new_work_dir(spark, "panel-store"), "panel")
    inputs = load_panel_inputs(spark, tables_dir)
    write_panel_store(build_aligned_panel(**inputs_known_before(inputs, cutoff)), path)
    upsert_months(build_aligned_panel(**inputs), path, from_month, to_month)
    return read_panel_store(spark, path)


# ---------------------------------------------------------------- restartable ingest

QUOTE_TABLE_SCHEMA = (
    "quote_id bigint, area_id bigint, market string, commodity string, obs_date date, "
    "price double, source string, received_at timestamp"
)


def month_start_micros(month_index: int) -> int:
    """Epoch microseconds of UTC midnight on the first day of month ``year * 12 + month - 1``."""
    year, month0 = divmod(month_index, 12)
    return utc_micros(f"{year:04d}-{month0 + 1:02d}-01")


def receipt_batches(raw: DataFrame, batch_months: int) -> list[tuple[int, int, int]]:
    """(batch number, first micro, end micro) of consecutive receipt periods covering the table.

    Only the earliest and latest receipt times are read; batch bounds are
    UTC month starts, so a batch filter is a plain range on ``received_at``
    that Parquet row-group statistics can skip on.
    """
    bounds = raw.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    first = bounds["lo"].astimezone(dt.timezone.utc)
    last = bounds["hi"].astimezone(dt.timezone.utc)
    lo_month = first.year * 12 + first.month - 1
    hi_month = last.year * 12 + last.month - 1
    out = []
    for b in range(lo_month // batch_months, hi_month // batch_months + 1):
        out.append((b, month_start_micros(b * batch_months), month_start_micros((b + 1) * batch_months)))
    return out


def received_between(lo_micros: int, hi_micros: int):
    """received_at in [lo, hi), both given as epoch microseconds."""
    lo = F.timestamp_micros(F.lit(lo_micros))
    hi = F.timestamp_micros(F.lit(hi_micros))
    return (F.col("received_at") >= lo) & (F.col("received_at") < hi)


def committed_batches(spark: SparkSession, progress_dir: str) -> list[int]:
    try:
        return sorted(r["batch"] for r in spark.read.schema("batch long").json(progress_dir).collect())
    except AnalysisException:
        return []


def read_committed(spark: SparkSession, target_dir: str, batches: list[int]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], QUOTE_TABLE_SCHEMA)
    paths = [os.path.join(target_dir, f"batch={b}") for b in batches]
    return spark.read.schema(QUOTE_TABLE_SCHEMA).parquet(*paths)


def incremental_quote_ingest(
    spark: SparkSession,
    raw: DataFrame,
    state_dir: str,
    batch_months: int = 36,
    max_batches: int | None = None,
) -> DataFrame:
    """Append cleaned quotes to a target table batch by batch, in receipt order.

    Progress is one small record per committed batch. A batch is written to
    its own folder (overwritten if a stopped run left it half done) and only
    counts once its progress record exists, so readers never see a partial
    batch. Quotes already in committed batches are skipped. ``max_batches``
    stops after that many new batches, as a stopped run would.
    """
    target_dir = os.path.join(state_dir, "target")
    progress_dir = os.path.join(state_dir, "progress")
    source = raw.select(*RAW_QUOTE_COLUMNS)
    done = set(committed_batches(spark, progress_dir))
    processed = 0
    for b, lo, hi in receipt_batches(source, batch_months):
        if b in done:
            continue
        if max_batches is not None and processed >= max_batches:
            break
        batch = clean_quotes(source.where(received_between(lo, hi)))
        seen = read_committed(spark, target_dir, sorted(done)).select("quote_id")
        fresh = batch.join(seen, "quote_id", "left_anti").select(*CLEAN_QUOTE_COLUMNS)
        fresh.write.mode("overwrite").parquet(os.path.join(target_dir, f"batch={b}"))
        spark.createDataFrame([(b,)], "batch long").coalesce(1).write.mode("overwrite").json(
            os.path.join(progress_dir, f"batch={b}")
        )
        done.add(b)
        processed += 1
    return read_committed(spark, target_dir, sorted(done))


def restart_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restartable, batch-by-batch quote ingest; the final table equals a one-shot clean."""
    state = new_work_dir(spark, "quote-ingest")
    return incremental_quote_ingest(spark, table(spark, tables_dir, "price_quotes"), state)
