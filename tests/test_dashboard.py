import pytest

from mensis.operators.features import feature_panel
from mensis.plans.dashboard import RECORD_SCHEMA, dashboard_records, main_drivers
from mensis.sources.documents import publish_documents, published_documents
from mensis.sources.tables import cut_lineage, table
from tests.conftest import data_dir


def test_records_agree_with_their_parts(spark, tmp_path):
    folder = data_dir("sf0.01")
    fp = cut_lineage(feature_panel(spark, folder).where("area_id % 4 = 0"))
    cpi = table(spark, folder, "cpi_releases").where("area_id % 4 = 0 or area_id % 4 = 1")
    records = dashboard_records(fp, cpi, table(spark, folder, "scenarios"), rounds=3)
    publish_documents(records, str(tmp_path))
    rows = published_documents(spark, str(tmp_path), RECORD_SCHEMA).collect()
    assert len(rows) == cpi.where("food_cpi_yoy rlike '[0-9]'").select("area_id").distinct().count()
    told = [r for r in rows if r["forecast_3m"] is not None]
    assert told and len(told) < len(rows)
    for row in told:
        assert row["scenarios"]["baseline"] == pytest.approx(row["forecast_3m"], abs=1e-12)
        assert len(row["top_drivers"]) == 8 and row["history"][-1]["value"] == row["latest_value"]
    assert all(r["scenarios"] is None and r["top_drivers"] is None and r["history"] for r in rows if r not in told)


def test_equal_drivers_go_by_name(spark):
    rows = [(1, f"f{i}", 1.0 if i > 3 else 0.5) for i in range(12)]
    top = main_drivers(spark.createDataFrame(rows, "area_id long, feature string, importance double"), 9).collect()
    assert {r["feature"] for r in top} == {f"f{i}" for i in range(4, 12)} | {"f0"}


def test_readers_keep_the_last_complete_run(spark, tmp_path):
    path, schema = str(tmp_path / "records"), "id long, note string"
    assert published_documents(spark, path, schema).count() == 0
    for note in ("first", None):
        publish_documents(spark.createDataFrame([(1, note), (2, "x")], schema), path)
    # A run that stops before it is listed leaves documents that no reader sees.
    spark.createDataFrame([(7, "stopped")], schema).write.json(path + "/run-stopped")
    assert sorted(map(tuple, published_documents(spark, path, schema).collect())) == [(1, None), (2, "x")]
