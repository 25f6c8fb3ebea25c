"""Row-set comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, np.ndarray):
        return tuple(_normal(v) for v in value.tolist())
    if isinstance(value, np.generic):
        return _normal(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _normal(v)) for k, v in value.items()))
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Equal multisets of rows; doubles match within ``rel``. Returns the row count."""
    columns = spark_df.columns
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(want.columns) == columns, (list(want.columns), columns)
    g = sorted(_rows(got, columns), key=_key)
    w = sorted(_rows(want, columns), key=_key)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from SQL"
    bad = [(a, b) for a, b in zip(g, w) if not all(_close(x, y, rel) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(g)
