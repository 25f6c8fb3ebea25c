"""World price sheets exported line by line.

Each sheet has preamble lines, one header line and dated data lines; unit,
source and note lines drop out because their first cell is not a date.
Output columns are found in the header by case-insensitive substring, the
leftmost matching cell winning, so renamed or reordered sheets still load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import month_start, plain_decimal, read_date
from mensis.sources.tables import table

SHEET_DATE_FORMATS = ["yyyy-MM-dd", "yyyy-MM"]


@dataclass(frozen=True)
class SheetSpec:
    sheet: str
    header_line: int
    # output column -> header substrings, tried in order (first one found wins)
    columns: dict[str, tuple[str, ...]]


# Layouts of the two world sheets: header position and header patterns.
WORLD_FOOD_SHEET = SheetSpec(
    "world_food_index",
    2,
    {"world_food_index": ("food",), "cereals": ("cereal",), "oils": ("oil",)},
)
COMMODITY_SHEET = SheetSpec(
    "commodity_prices",
    4,
    {
        "wheat_price_usd": ("Wheat, US HRW", "Wheat, US SRW"),
        "rice_price_usd": ("Rice, Thai 5%",),
        "maize_price_usd": ("Maize",),
        "palm_oil_price_usd": ("Palm oil",),
        "urea_price_usd": ("Urea, E. Europe, bulk",),
        "npk_price_usd": ("DAP",),
    },
)
WORLD_COLUMNS = list(WORLD_FOOD_SHEET.columns) + list(COMMODITY_SHEET.columns)


def header_positions(header: list[str], patterns: dict[str, tuple[str, ...]]) -> dict[str, int]:
    """Position of each output's header cell; outputs without a match are left out."""
    found = {}
    lowered = [(h or "").lower() for h in header]
    for out, options in patterns.items():
        for pattern in options:
            hits = [i for i, h in enumerate(lowered) if pattern.lower() in h]
            if hits:
                found[out] = hits[0]
                break
    return found


def sheet_lines(sheet_rows: DataFrame, sheet: str) -> DataFrame:
    """Distinct lines of one sheet (copies share sheet and line number)."""
    return (
        sheet_rows.where(F.col("sheet") == sheet)
        .select("line_no", "cells")
        .dropDuplicates(["line_no"])
    )


def data_lines(sheet_rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Lines after the header whose first cell reads as a date, with their month."""
    lines = sheet_lines(sheet_rows, spec.sheet).where(F.col("line_no") > spec.header_line)
    month = month_start(read_date(F.try_element_at("cells", F.lit(1)), SHEET_DATE_FORMATS))
    return lines.withColumn("month", month).where(F.col("month").isNotNull())


def sheet_monthly(sheet_rows: DataFrame, spec: SheetSpec) -> DataFrame:
    """Monthly means of one sheet's matched columns; unmatched columns are null."""
    header_row = (
        sheet_lines(sheet_rows, spec.sheet).where(F.col("line_no") == spec.header_line).select("cells").take(1)
    )
    header = list(header_row[0]["cells"]) if header_row else []
    positions = header_positions(header, spec.columns)
    values = {
        out: (plain_decimal(F.try_element_at("cells", F.lit(positions[out] + 1))) if out in positions else F.lit(None).cast("double"))
        for out in spec.columns
    }
    lines = data_lines(sheet_rows, spec).select("month", *[v.alias(k) for k, v in values.items()])
    return lines.groupBy("month").agg(*[F.avg(k).alias(k) for k in spec.columns])


def world_monthly(sheet_rows: DataFrame) -> DataFrame:
    """Both sheets on one row per month present in either."""
    food = sheet_monthly(sheet_rows, WORLD_FOOD_SHEET)
    prices = sheet_monthly(sheet_rows, COMMODITY_SHEET)
    return food.join(prices, "month", "full").select("month", *WORLD_COLUMNS)


def ingest_world_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly world food indices and commodity prices from the two sheets."""
    return world_monthly(table(spark, tables_dir, "sheet_rows"))
