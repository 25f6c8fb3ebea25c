"""Headed CSV exports of monthly series.

Statistics offices and data portals publish a series as a headed CSV file: a
date column and value columns whose header text changes between releases
("Official Rate", "OFFICIAL_RATE (NGN/USD)"). ``read_series_csv`` reads such
files with every column as text, picks the columns by position or by
case-insensitive header substring, parses the dates, turns non-numeric text
into null, clips to an inclusive date range and averages to calendar months.
Months with no observation inside a series' observed span become rows of
nulls, so the result sits on a dense monthly spine like the other sources.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, plain_decimal, read_date, strip

# A column rule: a 0-based position, or header substrings tried in order.
Rule = int | tuple[str, ...]


@dataclass(frozen=True)
class SeriesSpec:
    """Where a file keeps its date, values and (optionally) series keys."""

    date: Rule
    values: dict[str, Rule]
    keys: dict[str, Rule] = field(default_factory=dict)
    date_formats: tuple[str, ...] = ("yyyy-MM-dd",)
    start: str | None = None
    end: str | None = None


def resolve_columns(header: list[str], rules: dict[str, Rule]) -> dict[str, int]:
    """Position of the file column behind each output name.

    A position rule picks that column if the file has it. A tuple of
    substrings is tried pattern by pattern; for the first pattern found
    anywhere in the header (ignoring case) the leftmost matching column wins.
    Outputs with no match are left out.
    """
    lowered = [(h or "").lower() for h in header]
    found: dict[str, int] = {}
    for out, rule in rules.items():
        if isinstance(rule, int):
            if 0 <= rule < len(header):
                found[out] = rule
            continue
        for pattern in rule:
            hits = [i for i, h in enumerate(lowered) if pattern.lower() in h]
            if hits:
                found[out] = hits[0]
                break
    return found


def dense_months(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Every month from each series' first to last observed month, with its values or nulls.

    The spine is built per series from its own bounds, so it grows with the
    number of series and their spans, never with a cross product.
    """
    bounds = monthly.groupBy(*keys).agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    spine = bounds.select(
        *keys, F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month")
    )
    return spine.join(monthly, [*keys, "month"], "left")


def series_rows(raw: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Keys, ``_day`` and values of files that share one header; rows without a readable date are dropped."""
    header = raw.columns
    positions = resolve_columns(header, {"_date": spec.date})
    if "_date" not in positions:
        raise ValueError(f"no date column in {header}")
    key_pos = resolve_columns(header, spec.keys)
    missing = sorted(set(spec.keys) - set(key_pos))
    if missing:
        raise ValueError(f"key columns not found: {missing}")
    cells = raw.toDF(*[f"_c{i}" for i in range(len(header))])
    day = read_date(F.col(f"_c{positions['_date']}"), list(spec.date_formats))
    return cells.select(
        *[strip(F.col(f"_c{i}")).alias(k) for k, i in key_pos.items()],
        day.alias("_day"),
        *[plain_decimal(F.col(f"_c{i}")).alias(v) for v, i in resolve_columns(header, spec.values).items()],
    ).where(F.col("_day").isNotNull())


def read_series_csv(spark: SparkSession, path: str, spec: SeriesSpec) -> DataFrame:
    """Monthly means of a headed CSV series (one file or a folder of files).

    Columns are found by each file's own header, and files with equal headers
    are read together. Returns the key columns, ``month`` and one double
    column per value rule that matches in any file. Values that are not plain
    decimals are null and do not count towards a month's mean.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(map(unquote, reader.csv(path).inputFiles())):
        by_header.setdefault(tuple(reader.csv(file).columns), []).append(file)
    parts = [series_rows(reader.csv(files), spec) for header, files in by_header.items() if header]
    if not parts:
        raise ValueError(f"no headed file in {path}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    if spec.start:
        rows = rows.where(F.col("_day") >= F.to_date(F.lit(spec.start)))
    if spec.end:
        rows = rows.where(F.col("_day") <= F.to_date(F.lit(spec.end)))
    keys, values = list(spec.keys), [v for v in spec.values if v in rows.columns]
    monthly = rows.groupBy(*keys, month_start("_day").alias("month")).agg(*[F.avg(v).alias(v) for v in values])
    return dense_months(monthly, keys).select(*keys, "month", *values)
