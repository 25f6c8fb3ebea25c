import datetime as dt

from pyspark.sql import functions as F

from mensis.functions.columns import risk_class
from mensis.operators.features import feature_panel
from mensis.operators.models import latest_forecast_of
from mensis.operators.monitor import regime_summary
from mensis.operators.stats import rank_indicators
from mensis.operators.validation import complete_rows
from mensis.plans.briefs import brief_records, brief_text
from mensis.sources.documents import publish_texts, published_texts
from mensis.sources.tables import cut_lineage, table
from tests.conftest import data_dir

BOARD = "model string, horizon int, mae double, rmse double, rank int"


def test_every_area_gets_a_brief_that_agrees_with_its_parts(spark):
    folder = data_dir("sf0.01")
    fp = cut_lineage(feature_panel(spark, folder))
    areas, cpi, episodes = (table(spark, folder, name) for name in ("areas", "cpi_releases", "episodes"))
    silent = areas.agg(F.max("area_id")).first()[0]
    board = spark.createDataFrame([("ridge", 6, 3.0, 4.0, 1), ("forest", 3, 2.0, 2.5, 2), ("ridge", 3, 1.0, 1.5, 1)], BOARD)
    frame = cut_lineage(brief_records(fp, areas, cpi.where(F.col("area_id") != silent), episodes, board, rounds=3))
    briefs = {row["area_id"]: row for row in frame.collect()}
    assert len(briefs) == areas.count() == frame.count()
    assert briefs[silent]["latest_value"] is None and briefs[silent]["risk_class"] is None
    forecasts = {(r["area_id"], r["horizon"]): r for r in latest_forecast_of(fp, complete_rows(fp)).collect()}
    leads = {(r["area_id"], r["rank"]): (r["indicator"], r["best_lag"]) for r in rank_indicators(spark, folder).collect()}
    starts = {r["episode_id"]: r["start_month"] for r in episodes.collect()}
    past = {}
    for r in sorted(regime_summary(spark, folder).collect(), key=lambda r: (starts[r["episode_id"]], r["episode_id"])):
        entry = (r["label"], starts[r["episode_id"]], r["duration_months"], r["peak_value"], r["lead_months"])
        past.setdefault(r["area_id"], []).append(entry)
    for area, brief in briefs.items():
        for h in (3, 6):
            forecast = forecasts.get((area, h))
            assert brief[f"risk_class_{h}m"] == (forecast and forecast["risk_class"])
            assert (brief[f"forecast_{h}m"] is None) == (forecast is None)
            assert forecast is None or abs(brief[f"forecast_{h}m"] - forecast["forecast"]) < 1e-9
        assert [(e["indicator"], e["best_lag"]) for e in brief["leads"]] == [leads[area, k] for k in range(1, 9) if (area, k) in leads]
        assert [tuple(e) for e in brief["episodes"]] == past.get(area, [])
        assert [(e["model"], e["horizon"]) for e in brief["models"]] == [("ridge", 3), ("forest", 3), ("ridge", 6)]
    assert frame.where(~risk_class("latest_value").eqNullSafe(F.col("risk_class"))).count() == 0
    told = frame.where("probability_3m is not null").select(brief_text().alias("text")).first()["text"]
    assert "| forest | 3 | 2.000 | 2.500 |" in told and told.count("\n## ") == 4


def test_document_of_an_area_without_figures(spark):
    schema = (
        "area_id long, area_name string, latest_month date, latest_value double, risk_class string, forecast_3m double, "
        "forecast_6m double, risk_class_3m string, risk_class_6m string, probability_3m double, probability_6m double, "
        "leads array<struct<indicator:string,best_lag:int,r:double>>, episodes array<struct<label:string,start_month:date,"
        "duration_months:int,peak_value:double,lead_months:int>>, models array<struct<model:string,horizon:int,mae:double,rmse:double>>"
    )
    episode = ("flood | wind\n2020", dt.date(2020, 1, 1), 3, None, None)
    row = (1, None, *[None] * 9, [], [episode], [])
    text = spark.createDataFrame([row], schema).select(brief_text().alias("text")).first()["text"]
    assert text.startswith("# Food inflation brief: n/a\n\nNo food inflation figure") and text.count("None on record.") == 2
    assert r"| flood \| wind 2020 | 2020-01 | 3 | n/a | n/a |" in text and "| 6 months | n/a | n/a | n/a |" in text


def test_rerun_replaces_all_texts(spark, tmp_path):
    path = str(tmp_path / "texts")
    assert published_texts(spark, path, "area_id").count() == 0
    for rows in ([(1, "old"), (2, "gone")], [(1, "# new\n\ntwo lines"), (3, "x")]):
        publish_texts(spark.createDataFrame(rows, "area_id long, text string"), path, "area_id")
    found = {r["area_id"]: r["text"].strip() for r in published_texts(spark, path, "area_id").collect()}
    assert found == {1: "# new\n\ntwo lines", 3: "x"}
