import datetime as dt
import os

from mensis.sources.deliveries import ingest_deliveries
from mensis.sources.tables import SOURCE_SCHEMAS


def quote(number, price="10", day="2020-01-05"):
    received = dt.datetime(2020, 2, 1)
    return number, 1, "m", " Maize", day, price, "s", received, None


def test_damaged_files_are_reported_and_left_out(spark, tmp_path):
    """Files damaged on purpose: one cut short, one that opens but cannot be decoded, one without any content."""
    folder = tmp_path / "in"
    folder.mkdir()
    contents = {
        "a": [quote(1), quote(1), quote(2, "x"), quote(3, day="never")], "b": [quote(4)], "cut": [quote(5)] * 900, "bad": [quote(6)], "none": [],
    }
    for name, rows in contents.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS["price_quotes"]).coalesce(1).write.parquet(str(tmp_path / name))
        part = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        data = (tmp_path / name / part).read_bytes()
        damaged = {"cut": data[:len(data) // 2], "bad": data[:4] + b"\0" * 60 + data[64:]}.get(name, data)
        (folder / f"{name}.parquet").write_bytes(damaged)
    (folder / "blank.parquet").write_bytes(b"")
    report = ingest_deliveries(spark, str(folder), str(tmp_path / "out"))
    found = {os.path.basename(r["file"]).split(".")[0]: (r["status"], r["n_rows"], r["n_quotes"]) for r in report.collect()}
    assert found == {
        "a": ("loaded", 4, 2), "b": ("loaded", 1, 1), "cut": ("damaged", None, None), "bad": ("damaged", None, None),
        "none": ("loaded", 0, 0), "blank": ("damaged", None, None),
    }
    quotes = spark.read.parquet(str(tmp_path / "out" / "quotes"))
    assert sorted(r["quote_id"] for r in quotes.collect()) == [1, 2, 4]
    assert spark.read.parquet(str(tmp_path / "out" / "monthly_prices")).first()["price"] == 10.0
