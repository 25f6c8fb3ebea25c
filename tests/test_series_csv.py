"""Headed CSV series: header matching, parsing, clipping and monthly resampling."""

import datetime as dt
import os
import tempfile

import pytest

from mensis.sources.series_csv import SeriesSpec, read_series_csv, resolve_columns


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="mensis-test-")
    path = os.path.join(folder, "series.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_resolve_columns_rules():
    header = ["Date", "Official rate", "Parallel RATE", "rate note", "Source"]
    rules = {"official": ("official",), "any_rate": ("rate",), "first": 0, "beyond": 9, "none": ("xyz",),
             "later_pattern": ("missing", "source")}
    got = resolve_columns(header, rules)
    assert got == {"official": 1, "any_rate": 1, "first": 0, "later_pattern": 4}


def test_read_series_csv_months(spark):
    # made-up rate file: mixed date spellings, blanks, '..', a thousands
    # separator, an unreadable date, a month with no rows and rows outside the window
    text = "\n".join(
        [
            "Obs Date,Official Rate (LCU/USD),Parallel rate,Comment",
            "2019-12-31,90,100,before window",
            "2020-01-03,100,110,",
            "15/01/2020,102,..,",
            "2020-01-20,,112,blank official",
            "TBC,999,999,bad date",
            "2020-02-30,999,999,impossible day",
            "2020-03-02,\"1,050\",120,thousands separator",
            "2020-03-09,104.5,n/a,",
            "2020-04-01,106,130,last day kept",
            "2020-04-02,500,500,after window",
        ]
    )
    spec = SeriesSpec(
        date=("date",),
        values={"fx_official": ("official",), "fx_parallel": ("parallel",), "absent": ("nothing",)},
        date_formats=("yyyy-MM-dd", "dd/MM/yyyy"),
        start="2020-01-01",
        end="2020-04-01",
    )
    df = read_series_csv(spark, write_csv(text), spec)
    assert df.columns == ["month", "fx_official", "fx_parallel"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        (dt.date(2020, 1, 1), pytest.approx(101.0), pytest.approx(111.0)),
        (dt.date(2020, 2, 1), None, None),
        (dt.date(2020, 3, 1), pytest.approx(104.5), pytest.approx(120.0)),
        (dt.date(2020, 4, 1), pytest.approx(106.0), pytest.approx(130.0)),
    ]


def test_read_series_csv_per_key_spans(spark):
    # made-up two-area file: each area's spine runs over its own months only
    text = "\n".join(
        [
            "month,area,value",
            "2021-01-01,A,1",
            "2021-03-01,A,3",
            "2021-02-01,B,5",
        ]
    )
    spec = SeriesSpec(date=0, values={"value": 2}, keys={"area": ("area",)})
    got = sorted(tuple(r) for r in read_series_csv(spark, write_csv(text), spec).collect())
    assert got == [
        ("A", dt.date(2021, 1, 1), 1.0),
        ("A", dt.date(2021, 2, 1), None),
        ("A", dt.date(2021, 3, 1), 3.0),
        ("B", dt.date(2021, 2, 1), 5.0),
    ]


def test_read_series_csv_needs_a_date(spark):
    path = write_csv("a,b\n1,2\n")
    with pytest.raises(ValueError):
        read_series_csv(spark, path, SeriesSpec(date=("date",), values={"b": ("b",)}))


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,official,parallel\n2020-01-05,1,10\n")
    (tmp_path / "b 2.csv").write_text("parallel,date,official\n20,2020-02-05,2\n")
    spec = SeriesSpec(date=("date",), values={"official": ("official",), "parallel": ("parallel",)})
    rows = read_series_csv(spark, str(tmp_path), spec).orderBy("month").collect()
    assert [(r["official"], r["parallel"]) for r in rows] == [(1.0, 10.0), (2.0, 20.0)]
