"""Round trips, reruns and restarts of the jobs that write tables."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mensis.functions.columns import read_date
from mensis.operators.panel import build_aligned_panel, load_panel_inputs
from mensis.sources.quotes import OBS_DATE_FORMATS, clean_quotes
from mensis.sources.store import (
    incremental_quote_ingest,
    inputs_known_before,
    read_panel_csv,
    read_panel_store,
    upsert_months,
    write_panel_csv,
    write_panel_store,
)
from mensis.sources.tables import table
from mensis.operators.monitor import scenario_definitions
from mensis.operators.prices import approx_markets_reporting_of
from mensis.sources.status import source_status
from mensis.streaming.feeds import monthly_price_stream
from mensis.sources.quotes import monthly_price_table
from mensis.streaming.feeds import is_late
from tests.compare import _rows
from tests.conftest import data_dir


def fresh_dir():
    return tempfile.mkdtemp(prefix="mensis-test-")


def as_set(df):
    pdf = df.toPandas()
    return sorted(_rows(pdf, list(pdf.columns)), key=str)


def test_incremental_ingest_survives_stops(spark):
    raw = table(spark, data_dir("sf0.001"), "price_quotes")
    state = fresh_dir()
    first = incremental_quote_ingest(spark, raw, state, batch_months=24, max_batches=1)
    assert first.count() > 0
    incremental_quote_ingest(spark, raw, state, batch_months=24, max_batches=3)
    final = incremental_quote_ingest(spark, raw, state, batch_months=24)
    again = incremental_quote_ingest(spark, raw, state, batch_months=24)
    want = as_set(clean_quotes(raw))
    assert as_set(final) == want and as_set(again) == want


def test_redelivered_quote_in_later_batch_is_not_appended(spark):
    # made-up quotes: quote 1 is delivered again three years later
    rows = [
        (1, 10, "M", "maize", "2020-01-05", "10.0", "s", dt.datetime(2020, 1, 6)),
        (2, 10, "M", "rice", "2020-01-05", "12.0", "s", dt.datetime(2020, 1, 6)),
        (1, 10, "M", "maize", "2020-01-05", "10.0", "s", dt.datetime(2023, 5, 1)),
    ]
    raw = spark.createDataFrame(
        rows, "quote_id long, area_id long, market string, commodity string, obs_date string, price_text string, source string, received_at timestamp"
    )
    out = incremental_quote_ingest(spark, raw, fresh_dir(), batch_months=12)
    assert sorted(r.quote_id for r in out.collect()) == [1, 2]


def test_panel_csv_roundtrip_exact(spark):
    panel = build_aligned_panel(**load_panel_inputs(spark, data_dir("odd")))
    path = os.path.join(fresh_dir(), "panel")
    write_panel_csv(panel, path)
    back = read_panel_csv(spark, path)
    assert back.schema == panel.select(*back.columns).schema or back.dtypes == panel.select(*back.columns).dtypes
    assert as_set(back) == as_set(panel)


def test_upsert_replaces_only_the_range_and_reruns_cleanly(spark):
    inputs = load_panel_inputs(spark, data_dir("sf0.001"))
    path = os.path.join(fresh_dir(), "store")
    old = build_aligned_panel(**inputs_known_before(inputs, "2024-06-01"))
    new = build_aligned_panel(**inputs)
    write_panel_store(old, path)
    upsert_months(new, path, "2024-01-01", "2024-12-01")
    once = as_set(read_panel_store(spark, path))
    upsert_months(new, path, "2024-01-01", "2024-12-01")
    assert as_set(read_panel_store(spark, path)) == once
    in_range = F.col("month") >= F.lit("2024-01-01").cast("date")
    stored = read_panel_store(spark, path)
    assert as_set(stored.where(in_range)) == as_set(new.where(in_range))
    assert as_set(stored.where(~in_range)) == as_set(old.where(~in_range))


def keyed(df, keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d.pop(k) for k in keys)] = d
    return out


def test_price_stream_restart_and_batches(spark):
    raw = table(spark, data_dir("sf0.001"), "price_quotes")
    feed = os.path.join(fresh_dir(), "feed")
    early = F.col("received_at") < F.lit("2015-01-01").cast("timestamp")
    raw.where(early).write.mode("append").parquet(feed)
    state = fresh_dir()
    monthly_price_stream(spark, feed, state)
    raw.where(~early).write.mode("append").parquet(feed)
    monthly_price_stream(spark, feed, state)
    final = monthly_price_stream(spark, feed, state)
    want = monthly_price_table(clean_quotes(raw).where(~is_late()))
    keys = ["area_id", "commodity", "month"]
    got, exp = keyed(final, keys), keyed(want, keys)
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k]["n_quotes"] == v["n_quotes"] and got[k]["n_priced"] == v["n_priced"]
        assert (got[k]["price"] is None) == (v["price"] is None)
        if v["price"] is not None:
            assert got[k]["price"] == pytest.approx(v["price"], rel=1e-12)


def test_price_stream_does_not_depend_on_files_or_their_order(spark):
    raw = table(spark, data_dir("sf0.001"), "price_quotes")
    results = []
    for parts in (raw.coalesce(1), raw.repartition(4), raw.repartitionByRange(4, F.col("received_at").desc())):
        feed, state = os.path.join(fresh_dir(), "feed"), fresh_dir()
        parts.write.parquet(feed)
        published = monthly_price_stream(spark, feed, state).drop("price")
        results.append((as_set(published), spark.read.parquet(os.path.join(state, "late")).count()))
    assert results[0] == results[1] == results[2]
    assert results[0][1] == clean_quotes(raw).where(is_late()).count()


def test_a_small_delivery_rewrites_only_its_months(spark):
    raw = table(spark, data_dir("sf0.001"), "price_quotes")
    feed, state = os.path.join(fresh_dir(), "feed"), fresh_dir()
    # The delivery: some quotes of one month, and copies of quotes that the first delivery held.
    picked = F.col("quote_id") % 3 == 0
    is_may = F.date_trunc("month", read_date("obs_date", OBS_DATE_FORMATS)) == F.lit("2019-05-01").cast("timestamp")
    part = F.coalesce(is_may, F.lit(False))
    raw.where(~(part & picked)).write.parquet(feed)
    monthly_price_stream(spark, feed, state)

    def files():
        found = glob.glob(os.path.join(state, "monthly", "month=*", "*.parquet"))
        return {os.path.basename(os.path.dirname(f)): os.path.basename(f) for f in found}

    before = files()
    raw.where(part).write.mode("append").parquet(feed)
    final = monthly_price_stream(spark, feed, state)
    after = files()
    assert len(before) > 100 and {m for m in after if after[m] != before.get(m)} == {"month=2019-05-01"}
    want = monthly_price_table(clean_quotes(raw).where(~is_late()))
    assert as_set(final.drop("price")) == as_set(want.select(final.columns).drop("price"))


def test_damaged_source_is_reported_and_the_others_count(spark):
    folder = fresh_dir()
    for name in os.listdir(data_dir("sf0.001")):
        if name != "cpi_releases.parquet":
            os.symlink(os.path.join(data_dir("sf0.001"), name), os.path.join(folder, name))
    os.remove(os.path.join(folder, "rain_gauges.parquet"))
    with open(os.path.join(folder, "rain_gauges.parquet"), "wb") as file:
        file.write(b"PAR1 made-up damage PAR1")
    loaded = {row["source"]: row["loaded"] for row in source_status(spark, folder).collect()}
    assert [name for name, ok in loaded.items() if not ok] == ["food_cpi", "rainfall"]


def test_few_markets_are_counted_exactly(spark):
    # made-up quotes: area k has k markets
    rows = [(k, f"market {m} of {k}", "2020-01-05") for k in range(1, 10) for m in range(k)]
    quotes = spark.createDataFrame(rows, "area_id long, market string, day string").withColumn("obs_date", F.to_date("day"))
    assert all(row["markets"] == row["area_id"] for row in approx_markets_reporting_of(quotes).collect())


def test_scenarios_shock_only_what_they_name(spark):
    table_rows = [("baseline", None, None), ("dear", "fx_official", 1.5), ("dear", "diesel_price", 2.0)]
    scenarios = spark.createDataFrame(table_rows, "scenario string, measure string, multiplier double")
    found = {row["scenario"]: row["shocks"] for row in scenario_definitions(scenarios).collect()}
    assert found == {"baseline": {}, "dear": {"fx_official": 1.5, "diesel_price": 2.0}}
