"""Model inputs and evaluation protocol: complete cases, splits, folds, scaling, metrics.

Positions count an area's complete rows in month order, not calendar
months, because a series with gaps keeps only its usable rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import settled
from mensis.operators.features import HORIZONS, MODEL_FEATURES, feature_panel
from mensis.operators.panel import KEY, aligned_monthly_panel
from mensis.operators.features import lead_target_columns

TRAIN_FRACTION = 0.7
N_SPLITS = 5
TEST_SIZE = 12
LAG_ORDER = 6
LARGE_ERROR = 3.0


def complete_condition(h: int, features: list[str] = MODEL_FEATURES) -> Column:
    cond = F.col(f"target_{h}m").isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def usable_rows(fp: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Rows with every model feature and the horizon's target ``y``, one copy per ``horizon``."""
    parts = [
        fp.where(complete_condition(h)).withColumns({"horizon": F.lit(h).cast("int"), "y": F.col(f"target_{h}m")})
        for h in horizons
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows


def complete_rows(fp: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Usable rows with their place in the series.

    Adds ``position`` (0-based in month order within area and horizon) and
    ``n`` (the area's complete rows).
    """
    ordered = Window.partitionBy(KEY, "horizon").orderBy("month")
    whole = Window.partitionBy(KEY, "horizon")
    return usable_rows(fp, horizons).withColumns(
        {"position": (F.row_number().over(ordered) - 1).cast("int"), "n": F.count(F.lit(1)).over(whole)}
    )


def complete_cases_of(fp: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per area and horizon: complete rows and their first and last month."""
    per_h = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon")
    tagged = fp.select("*", per_h)
    complete = F.lit(False)
    for h in horizons:
        complete = F.when(F.col("horizon") == h, complete_condition(h)).otherwise(complete)
    tagged = tagged.withColumn("_ok", complete)
    return tagged.groupBy(KEY, F.col("horizon").cast("int").alias("horizon")).agg(
        F.count(F.when(F.col("_ok"), 1)).alias("n_complete"),
        F.min(F.when(F.col("_ok"), F.col("month"))).alias("first_month"),
        F.max(F.when(F.col("_ok"), F.col("month"))).alias("last_month"),
    )


def complete_cases_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows usable for modelling per area and horizon (all 27 features and the target)."""
    return complete_cases_of(feature_panel(spark, tables_dir))


def with_holdout_role(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """'train' for the first floor(n * fraction) rows, in double arithmetic; 'test' after."""
    cut = F.floor(F.col("n").cast("double") * F.lit(fraction).cast("double"))
    return rows.withColumn("role", F.when(F.col("position") < cut, "train").otherwise("test"))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chronological 70/30 split of each area's complete rows, per horizon."""
    rows = with_holdout_role(complete_rows(feature_panel(spark, tables_dir)))
    return rows.select(KEY, "horizon", "month", "position", "role")


def fold_rows(rows: DataFrame, n_splits: int = N_SPLITS, test_size: int = TEST_SIZE) -> DataFrame:
    """Expanding-window folds: fold f tests ``test_size`` rows from n - (n_splits - f) * test_size.

    Series with n <= n_splits * test_size get no folds. Each row appears once
    per fold it trains or tests in, with ``fold`` and ``role``.
    """
    eligible = rows.where(F.col("n") > n_splits * test_size)
    folds = eligible.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("n") - (F.lit(n_splits) - F.col("fold")) * test_size
    return (
        folds.where(F.col("position") < start + test_size)
        .withColumn("role", F.when(F.col("position") < start, "train").otherwise("test"))
        .withColumn("fold", F.col("fold").cast("int"))
    )


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding-window folds of 12 test rows over each area's complete rows."""
    folds = fold_rows(complete_rows(feature_panel(spark, tables_dir)))
    return folds.select(KEY, "horizon", "fold", "month", "role")


def lag_matrix_of(split: DataFrame, p: int = LAG_ORDER) -> DataFrame:
    """Each value with its ``p`` predecessors (newest first) inside its own role.

    The first ``p`` rows of each role get no row, so test rows never see
    training values.
    """
    w = Window.partitionBy(KEY, "horizon", "role").orderBy("month")
    lags = F.array(*[F.lag("y", k).over(w) for k in range(1, p + 1)])
    return (
        split.withColumns({"lags": lags, "_j": F.row_number().over(w) - 1})
        .where(F.col("_j") >= p)
        .drop("_j")
    )


def lag_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-lag matrix of the 3-month target inside the train and test parts of the holdout split."""
    rows = with_holdout_role(complete_rows(feature_panel(spark, tables_dir), (3,)))
    return lag_matrix_of(rows).select(KEY, "role", "month", "y", "lags")


def long_features(frame: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    return frame.select(*keep, F.explode(cells).alias("c")).select(*keep, "c.feature", "c.x")


def standardize_long(folds: DataFrame, group: list[str], features: list[str] = MODEL_FEATURES) -> DataFrame:
    """z-scores with the group's training mean and population deviation (0 becomes 1)."""
    long = long_features(folds, features, [*group, "month", "role"])
    w = Window.partitionBy(*group, "feature")
    train_x = F.when(F.col("role") == "train", F.col("x"))
    sd = F.stddev_pop(train_x).over(w)
    return long.withColumn(
        "z", (F.col("x") - F.avg(train_x).over(w)) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    )


def standardize_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored model features in every walk-forward fold (horizon 3), training rows only."""
    folds = fold_rows(complete_rows(feature_panel(spark, tables_dir), (3,)))
    z = standardize_long(folds, [KEY, "fold"])
    return z.select(KEY, "fold", "month", "role", "feature", "z")


def forecast_metrics(preds: DataFrame, group: list[str]) -> DataFrame:
    """n, MAE, RMSE and MAPE (percent; an actual of 0 divides by 1) per group."""
    e = F.col("prediction") - F.col("actual")
    d = F.when(F.col("actual") == 0, F.lit(1.0)).otherwise(F.abs("actual"))
    return preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / d) * 100).alias("mape"),
    )


def persistence_forecasts(panel: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Stand-in forecasts: the origin month's value predicts the value h months later."""
    with_targets = panel.select(KEY, "month", "food_cpi_yoy").withColumns(lead_target_columns())
    parts = [
        with_targets.select(
            KEY, F.lit(h).cast("int").alias("horizon"), "month",
            F.col(f"target_{h}m").alias("actual"), F.col("food_cpi_yoy").alias("prediction"),
        ).where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())
        for h in horizons
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def naive_forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics of a persistence forecast per area and horizon."""
    preds = persistence_forecasts(aligned_monthly_panel(spark, tables_dir))
    return forecast_metrics(preds, [KEY, "horizon"])


def flag_large_errors(preds: DataFrame, tolerance: float = LARGE_ERROR) -> DataFrame:
    residual = F.col("prediction") - F.col("actual")
    return preds.withColumns({"residual": residual, "large": settled(F.abs(residual)) > tolerance})


def naive_forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual of each 3-month persistence forecast, flagging errors above three points."""
    preds = persistence_forecasts(aligned_monthly_panel(spark, tables_dir), (3,))
    return flag_large_errors(preds).select(KEY, "month", "actual", "prediction", "residual", "large")
