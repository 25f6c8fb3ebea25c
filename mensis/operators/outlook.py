"""Chance of very high food inflation, learned from all areas together, and how well alerts warn of it.

A classifier over all areas also serves areas that never saw a surge. The
pooled rows grow with the number of areas, so the whole cluster fits it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import probability_band, settled
from mensis.operators.features import HORIZONS, feature_panel, pct_change_columns, seasonal_anomaly
from mensis.operators.models import (
    CLASSIFIER,
    HIGH_RISK,
    MIN_POSITIVES,
    assemble,
    fit_boosting,
    latest_forecast_of,
    pooled_folds,
    with_target_month,
)
from mensis.operators.monitor import alert_rules
from mensis.operators.panel import KEY, aligned_monthly_panel
from mensis.operators.trees import TreeLearner
from mensis.operators.validation import complete_rows
from mensis.sources.tables import cut_lineage

# Probability above which grain reserves should be released.
RELEASE_PROBABILITY = 0.40
# Surges before this month have no full warning period inside the panel.
FIRST_WARNED_MONTH = "2010-07-01"
WARNING_MONTHS = range(3, 7)


def surge_probability(
    train: DataFrame, scored: DataFrame, rounds: int = CLASSIFIER["maxIter"], by: str | None = None
) -> DataFrame:
    """``scored`` with ``probability``, from a classifier of ``train`` rows by their ``label``.

    Each value of ``by`` has a classifier of its own; all are fitted together.
    """
    learner = TreeLearner(
        rounds, CLASSIFIER["maxDepth"], CLASSIFIER["stepSize"], seed=CLASSIFIER["seed"], surge=True, label="label", model=by
    )
    return fit_boosting(learner, train).transform(scored).withColumnRenamed("prediction", "probability")


def labelled(rows: DataFrame) -> DataFrame:
    """Complete rows with ``features`` and ``label``: 1 where the target exceeds 25%."""
    return assemble(rows).withColumn("label", (settled("y") > HIGH_RISK).cast("double"))


def enough_surges(rows: DataFrame, key: str) -> list[int]:
    """Values of ``key``, a fold or a horizon, with enough rows of label 1 to learn from."""
    counts = rows.groupBy(key).agg(F.sum("label").alias("surges")).where(F.col("surges") >= MIN_POSITIVES)
    return sorted(row[key] for row in counts.collect())


def reserve_release_alerts_of(rows: DataFrame, rounds: int = CLASSIFIER["maxIter"]) -> DataFrame:
    """Test months of the pooled 3-month folds whose surge probability exceeds 40%."""
    folds = cut_lineage(
        labelled(pooled_folds(rows.where(F.col("horizon") == 3))).select(
            KEY, "month", "horizon", "fold", "role", "features", "label",
            F.coalesce(settled("food_cpi_yoy") > HIGH_RISK, F.lit(False)).alias("confirmed"),
        )
    )
    train, test = (folds.where(F.col("role") == role) for role in ("train", "test"))

    learned = F.col("fold").isin(enough_surges(train, "fold"))
    scored = surge_probability(train.where(learned), test.where(learned), rounds, "fold")
    return with_target_month(scored.where(F.col("probability") > RELEASE_PROBABILITY)).select(
        KEY, "month", "target_month", "probability", "confirmed", (F.col("label") == 1).alias("came_true")
    )


def reserve_release_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose 3-month surge probability calls for releasing grain reserves, beside what followed."""
    return reserve_release_alerts_of(complete_rows(feature_panel(spark, tables_dir), (3,)))


def latest_risk_probability_of(
    fp: DataFrame, rounds: int = CLASSIFIER["maxIter"], horizons: tuple[int, ...] = HORIZONS, forecasts: DataFrame | None = None
) -> DataFrame:
    """Each latest forecast with the chance that inflation exceeds 25% at its horizon.

    The chance is null for a horizon with too few surges to learn from.
    ``forecasts`` are those of the panel where they are at hand.
    """
    rows = complete_rows(fp, horizons)
    if forecasts is None:
        forecasts = cut_lineage(latest_forecast_of(fp, rows))
    origins = assemble(fp.join(forecasts.select(KEY, "horizon", F.col("origin").alias("month")), [KEY, "month"]))
    origins = cut_lineage(origins.select(KEY, "horizon", "features"))
    train = cut_lineage(labelled(rows).select("horizon", "features", "label"))

    learned = F.col("horizon").isin(enough_surges(train, "horizon"))
    scored = surge_probability(train.where(learned), origins.where(learned), rounds, "horizon").drop("features")
    return forecasts.join(scored, [KEY, "horizon"], "left").select(
        KEY, "horizon", "origin", "target_month", "forecast", "probability", probability_band("probability").alias("band")
    )


def latest_risk_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that food inflation exceeds 25% in 3 and 6 months, beside each area's latest forecast."""
    return latest_risk_probability_of(cut_lineage(feature_panel(spark, tables_dir)))


def alert_scorecard_of(fp: DataFrame) -> DataFrame:
    """Precision and recall of every alert rule as a warning of surges 3 to 6 months ahead.

    All shifts share one window per area, and one aggregate over the panel
    counts all rules.
    """
    series = Window.partitionBy(KEY).orderBy("month")
    value = settled("food_cpi_yoy")

    def any_of(flags: list[Column]) -> Column:
        return F.greatest(*(F.coalesce(f, F.lit(False)) for f in flags))

    started = (value > HIGH_RISK) & (F.lag(value).over(series) <= HIGH_RISK)
    rules = {rule: F.coalesce(condition, F.lit(False)) for rule, _, condition in alert_rules()}
    marked = fp.withColumns({"_surge": F.coalesce(started, F.lit(False)), **rules})
    known = F.lit(True)
    for k in range(2, WARNING_MONTHS.stop):
        known = known & F.lead("food_cpi_yoy", k).over(series).isNotNull()
    marked = marked.withColumns({
        "_known": known,
        "_hit": any_of([F.lead("_surge", k).over(series) for k in WARNING_MONTHS]),
        "_counted": F.col("_surge") & (F.col("month") >= F.to_date(F.lit(FIRST_WARNED_MONTH))),
        **{f"_warned_{rule}": any_of([F.lag(rule, k).over(series) for k in WARNING_MONTHS]) for rule in rules},
    })
    hit = F.col("_known") & F.col("_hit")
    counts = marked.agg(
        F.count_if("_known").alias("known"), F.count_if(hit).alias("hits"), F.count_if("_counted").alias("n_surges"),
        F.array(*(
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(F.col(rule) & F.col("_known")).alias("n_alerts"),
                F.count_if(F.col(rule) & hit).alias("n_hits"),
                F.count_if(F.col("_counted") & F.col(f"_warned_{rule}")).alias("n_warned"),
            )
            for rule in rules
        )).alias("rules"),
    )
    return counts.select("known", "hits", "n_surges", F.inline("rules")).select(
        "rule", "n_alerts", "n_hits", F.try_divide("n_hits", "n_alerts").alias("precision"),
        F.try_divide("hits", "known").alias("base_rate"),
        "n_surges", "n_warned", F.try_divide("n_warned", "n_surges").alias("recall"),
    )


def alert_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each alert rule warns of an inflation surge: hits, false alarms and missed surges."""
    panel = aligned_monthly_panel(spark, tables_dir)
    return alert_scorecard_of(
        panel.withColumns(pct_change_columns()).withColumn("rainfall_anomaly", seasonal_anomaly("rainfall_mm"))
    )
