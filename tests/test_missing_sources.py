"""The panel and the status of its sources when one table is missing and another is damaged."""

import os
import shutil

from mensis.operators.features import feature_panel
from mensis.sources.status import source_status
from tests.conftest import data_dir


def test_panel_goes_on_without_missing_and_damaged_sources(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(data_dir("sf0.001")):
        source = os.path.join(data_dir("sf0.001"), name)
        if name == "rain_gauges.parquet":
            (tables / name).write_bytes(b"not a parquet file")
        elif name != "fx_rates.parquet":
            (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, tables / name)
    status = {r["source"]: r["loaded"] for r in source_status(spark, str(tables)).collect()}
    assert [name for name, loaded in status.items() if not loaded] == ["fx", "rainfall"]
    whole, partial = (feature_panel(spark, folder).toPandas() for folder in (data_dir("sf0.001"), str(tables)))
    assert len(whole) == len(partial)
    assert partial[["fx_official", "rainfall_mm"]].isna().all(axis=None)
    assert partial.pms_price.count() == whole.pms_price.count() > 0
