"""The reporting job: one policy brief per area, as a record and as a Markdown document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mensis.functions.columns import risk_class
from mensis.operators.features import feature_panel
from mensis.operators.models import CLASSIFIER, compare_models_of, latest_forecast_of
from mensis.operators.monitor import regime_summary_of
from mensis.operators.outlook import latest_risk_probability_of
from mensis.operators.panel import KEY
from mensis.operators.stats import best_lead_of, cross_correlation_of, rank_indicators_of
from mensis.operators.validation import complete_rows
from mensis.sources.documents import publish_texts
from mensis.sources.monthly import food_cpi_monthly
from mensis.sources.tables import cut_lineage, new_work_dir, source_table, table

LEADS = "array<struct<indicator:string,best_lag:int,r:double>>"
EPISODES = "array<struct<label:string,start_month:date,duration_months:int,peak_value:double,lead_months:int>>"
MODELS = "array<struct<model:string,horizon:int,mae:double,rmse:double>>"
OUTLOOK = ["forecast", "risk_class", "probability"]
UNKNOWN = "n/a"


def listed(rows: DataFrame, order: list[str], fields: list[str], output: str, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """One array per key of the rows' ``fields``, sorted by ``order``."""
    entries = F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("_order"), F.struct(*fields).alias("_entry"))))
    return rows.groupBy(*keys).agg(entries["_entry"].alias(output))


def outlook_of(fp: DataFrame, rounds: int) -> DataFrame:
    """Forecast, risk class and surge chance per area, in one column for each horizon."""
    forecasts = cut_lineage(latest_forecast_of(fp, complete_rows(fp)))
    chances = latest_risk_probability_of(fp, rounds, forecasts=forecasts).select(KEY, "horizon", "probability")
    both = forecasts.join(chances, [KEY, "horizon"])
    return both.groupBy(KEY).agg(
        *[F.max(F.when(F.col("horizon") == h, F.col(c))).alias(f"{c}_{h}m") for c in OUTLOOK for h in (3, 6)]
    )


def brief_records(
    fp: DataFrame, areas: DataFrame, cpi_releases: DataFrame, episodes: DataFrame, board: DataFrame,
    rounds: int = CLASSIFIER["maxIter"],
) -> DataFrame:
    """Leading indicators, past episodes, model accuracy, current inflation and outlook of every area.

    ``board`` is the leaderboard of all models, a few rows that every brief
    repeats. Values that an area lacks are null, and its lists are then empty.
    ``fp`` is read several times and should be materialised.
    """
    observed = food_cpi_monthly(cpi_releases).where(F.col("food_cpi_yoy").isNotNull())
    latest = observed.groupBy(KEY).agg(
        F.max("month").alias("latest_month"), F.max_by("food_cpi_yoy", "month").alias("latest_value")
    )
    indicators = rank_indicators_of(best_lead_of(cross_correlation_of(fp, areas)))
    leads = listed(indicators, ["rank"], ["indicator", "best_lag", "r"], "leads")
    past = regime_summary_of(fp, episodes, areas).join(episodes.select("episode_id", "start_month"), "episode_id")
    past = listed(
        past, ["start_month", "episode_id"], ["label", "start_month", "duration_months", "peak_value", "lead_months"], "episodes"
    )
    scores = board.orderBy("horizon", "rank").select("model", "horizon", "mae", "rmse").collect()
    models = F.array(*[F.struct(*[F.lit(value).alias(name) for name, value in row.asDict().items()]) for row in scores])
    out = areas.select(KEY, "area_name")
    for part in (latest, outlook_of(fp, rounds), leads, past):
        out = out.join(part, KEY, "left")
    return out.select(
        KEY, "area_name", "latest_month", "latest_value", risk_class("latest_value").alias("risk_class"),
        *[f"{c}_{h}m" for c in OUTLOOK for h in (3, 6)],
        F.coalesce(F.col("leads").cast(LEADS), F.array().cast(LEADS)).alias("leads"),
        F.coalesce(F.col("episodes").cast(EPISODES), F.array().cast(EPISODES)).alias("episodes"),
        models.cast(MODELS).alias("models"),
    ).select(
        KEY, "area_name", "latest_month", "latest_value", "risk_class", "forecast_3m", "forecast_6m",
        "risk_class_3m", "risk_class_6m", "probability_3m", "probability_6m", "leads", "episodes", "models",
    )


# ---------------------------------------------------------------- documents


def shown(value: Column, form: str = "%s") -> Column:
    """A value as text for one table cell."""
    plain = F.regexp_replace(F.format_string(form, value), r"\s+", " ")
    return F.when(value.isNotNull(), F.regexp_replace(plain, r"([\\|])", r"\\$1")).otherwise(UNKNOWN)


def table_row(*cells: Column) -> Column:
    return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))


def markdown_table(title: str, heads: list[str], rows: Column) -> Column:
    """A titled Markdown table from an array of finished rows, or a line that says there are none."""
    top = "\n".join([f"| {' | '.join(heads)} |", "|" + " --- |" * len(heads)])
    body = F.when(F.size(rows) > 0, F.concat_ws("\n", F.lit(top), rows)).otherwise("None on record.")
    return F.concat(F.lit(f"## {title}\n\n"), body)


def brief_text() -> Column:
    """The Markdown document of a brief record."""
    month = F.date_format("latest_month", "yyyy-MM")
    now = F.when(
        F.col("latest_value").isNotNull(),
        F.concat(F.lit("Food inflation was "), shown(F.col("latest_value"), "%.1f%%"), F.lit(" in "), month,
                 F.lit(" (risk: "), F.col("risk_class"), F.lit(").")),
    ).otherwise("No food inflation figure has been released.")
    outlook = F.array(*[
        table_row(F.lit(f"{h} months"), shown(F.col(f"forecast_{h}m"), "%.1f%%"), shown(F.col(f"risk_class_{h}m")),
                  shown(F.col(f"probability_{h}m") * 100, "%.0f%%"))
        for h in (3, 6)
    ])
    leads = F.transform("leads", lambda e: table_row(shown(e["indicator"]), shown(-e["best_lag"], "%d"), shown(e["r"], "%.2f")))
    episodes = F.transform("episodes", lambda e: table_row(
        shown(e["label"]), F.date_format(e["start_month"], "yyyy-MM"), shown(e["duration_months"], "%d"),
        shown(e["peak_value"], "%.1f%%"), shown(e["lead_months"], "%d")))
    models = F.transform("models", lambda e: table_row(
        shown(e["model"]), shown(e["horizon"], "%d"), shown(e["mae"], "%.3f"), shown(e["rmse"], "%.3f")))
    return F.concat_ws(
        "\n\n",
        F.concat(F.lit("# Food inflation brief: "), shown(F.col("area_name"))),
        now,
        markdown_table("Outlook", ["Ahead", "Forecast", "Risk", "Chance above 25%"], outlook),
        markdown_table("Leading indicators", ["Indicator", "Months ahead", "Correlation"], leads),
        markdown_table("Stress episodes", ["Episode", "Start", "Months", "Peak", "Months of warning"], episodes),
        markdown_table("Model accuracy", ["Model", "Months ahead", "Mean absolute error", "Root mean square error"], models),
    )


def policy_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one Markdown brief per area and return the records behind them."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    board = compare_models_of(cut_lineage(complete_rows(fp)))
    areas, episodes = (table(spark, tables_dir, name) for name in ("areas", "episodes"))
    records = cut_lineage(brief_records(fp, areas, source_table(spark, tables_dir, "cpi_releases"), episodes, board))
    publish_texts(records.select(KEY, brief_text().alias("text")), new_work_dir(spark, "briefs"), KEY)
    return records
