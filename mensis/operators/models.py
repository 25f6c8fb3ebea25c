"""Forecasters and their backtests.

Linear models fit per area (per series) with grouped pandas and score with
Spark expressions. Tree models fit pooled over all areas; their folds are cut
on calendar months so a month has one role for every area.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.functions.columns import probability_band, risk_class, settled
from mensis.operators.boosting import fit_predict_proba
from mensis.operators.features import HORIZONS, MODEL_FEATURES, feature_panel
from mensis.operators.panel import KEY
from mensis.operators.ridge import MIN_TRAIN_ROWS, backtest_ridge_arrays, features_array, fit_ridge, score_ridge
from mensis.operators.trees import TreeLearner, TreeModels
from mensis.operators.validation import (
    N_SPLITS,
    TEST_SIZE,
    complete_rows,
    fold_rows,
    forecast_metrics,
    lag_matrix_of,
    with_holdout_role,
)
from mensis.sources.tables import cut_lineage, new_work_dir

RIDGE_ALPHA = 10.0
AR_ALPHA = 1.0
AR_ORDER = 6
# Tree settings: forest 200 trees, depth 6, 3 rows per leaf; boosting 200
# rounds, depth 4, rate 0.05, 3 rows per leaf; classifier 200 rounds, depth 3.
# Later boosted trees fit twice the residual, so a step of 0.025 shrinks it by 0.05.
FOREST = {"trees": 200, "depth": 6, "min_rows": 3, "seed": 42}
BOOSTING = {"trees": 200, "depth": 4, "step": 0.025, "min_rows": 3, "seed": 42}
CLASSIFIER = {"maxIter": 200, "maxDepth": 3, "stepSize": 0.05, "seed": 42}
BOOSTING_TASK_ROWS = 50_000
IMPORTANCE_TREES = 300
HIGH_RISK = 25.0
MIN_POSITIVES = 3
MODEL_ORDER = ["ar", "ridge", "forest", "boosting"]


def model_rows(spark: SparkSession, tables_dir: str, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Complete rows per area and horizon, materialised once for repeated fits."""
    return cut_lineage(complete_rows(feature_panel(spark, tables_dir), horizons))


def with_target_month(preds: DataFrame) -> DataFrame:
    return preds.withColumn("target_month", F.add_months("month", F.col("horizon")))


# ---------------------------------------------------------------- ridge


def ridge_in_sample(rows: DataFrame, group: list[str]) -> DataFrame:
    coefs = fit_ridge(rows, group, MODEL_FEATURES, "y", RIDGE_ALPHA)
    return score_ridge(rows, coefs, group, MODEL_FEATURES)


def ridge_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-sample fit of a per-area ridge (alpha 10) on all complete 3-month rows."""
    rows = complete_rows(feature_panel(spark, tables_dir), (3,))
    scored = ridge_in_sample(rows, [KEY])
    return scored.select(KEY, "month", F.col("y").alias("actual"), "prediction")


def ridge_backtest_of(rows: DataFrame) -> DataFrame:
    series = rows.select(KEY, "horizon", "month", "position", "n", "y", features_array(MODEL_FEATURES).alias("x"))
    scored = backtest_ridge_arrays(series, [KEY, "horizon"], RIDGE_ALPHA, N_SPLITS, TEST_SIZE)
    return with_target_month(scored).select(
        KEY, "horizon", "fold", "month", "target_month", F.col("y").alias("actual"), "prediction"
    )


def ridge_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward backtest of per-area ridge at 3 and 6 months, refitting in every fold."""
    return ridge_backtest_of(complete_rows(feature_panel(spark, tables_dir)))


def ar_forecast_of(rows: DataFrame, order: int = AR_ORDER) -> DataFrame:
    """One-step AR benchmark: ridge (alpha 1) on the previous ``order`` values, 70/30 holdout."""
    split = with_holdout_role(rows)
    lags = lag_matrix_of(split, order)
    lag_cols = [f"lag_{k}" for k in range(1, order + 1)]
    lagged = lags.withColumns({c: F.col("lags")[i] for i, c in enumerate(lag_cols)})
    group = [KEY, "horizon"]
    coefs = fit_ridge(lagged.where(F.col("role") == "train"), group, lag_cols, "y", AR_ALPHA, MIN_TRAIN_ROWS)
    test = lagged.where(F.col("role") == "test")
    scored = score_ridge(test, coefs, group, lag_cols)
    return scored.select(KEY, "horizon", "month", F.col("y").alias("actual"), "prediction")


def ar_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step autoregressive benchmark on the 70/30 holdout, at 3 and 6 months."""
    return ar_forecast_of(complete_rows(feature_panel(spark, tables_dir)))


# ---------------------------------------------------------------- pooled trees


def pooled_folds(rows: DataFrame, n_splits: int = N_SPLITS, test_size: int = TEST_SIZE) -> DataFrame:
    """Walk-forward folds cut on the sorted distinct months of each horizon's complete rows.

    The month table is one row per calendar month, so it is small whatever
    the number of areas; it is joined back to every area's rows.
    """
    months = rows.select("horizon", "month").distinct()
    w = Window.partitionBy("horizon").orderBy("month")
    months = months.withColumns(
        {"position": (F.row_number().over(w) - 1).cast("int"), "n": F.count(F.lit(1)).over(Window.partitionBy("horizon"))}
    )
    month_folds = fold_rows(months, n_splits, test_size).select("horizon", "month", "fold", "role")
    return rows.drop("position", "n").join(F.broadcast(month_folds), ["horizon", "month"])


def standardize_pooled(folds: DataFrame, group: list[str], features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Replace features by z-scores from the group's training rows (population deviation, 0 -> 1)."""
    train = folds.where(F.col("role") == "train")
    stats = train.groupBy(*group).agg(
        *[F.avg(f).alias(f"_mu_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(f).alias(f"_sd_{i}") for i, f in enumerate(features)],
    )
    # Statistics per (horizon, fold) are a handful of rows and are broadcast;
    # per-area statistics grow with the areas, so Spark's size-checked join
    # selection (and AQE at run time) decides how to join those.
    joined = folds.join(stats if KEY in group else F.broadcast(stats), group)
    z = {
        f: (F.col(f) - F.col(f"_mu_{i}")) / F.when(F.col(f"_sd_{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{i}"))
        for i, f in enumerate(features)
    }
    return joined.withColumns(z).drop(*[c for c in joined.columns if c.startswith(("_mu_", "_sd_"))])


def assemble(df: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def fit_boosting(estimator, train: DataFrame):
    """Fit boosted trees with one task for each ``BOOSTING_TASK_ROWS`` training rows.

    Every level of every tree is a job of its own. On few rows its time goes
    into starting tasks, so more of them make the fit slower.
    """
    return estimator.fit(train.repartition(train.count() // BOOSTING_TASK_ROWS + 1))


def fit_trees(estimator: TreeLearner, train: DataFrame) -> TreeModels:
    return estimator.fit(train) if estimator.step is None else fit_boosting(estimator, train)


# Independent fits submitted at once, each with Spark jobs of its own.
MAX_CONCURRENT_FITS = 2
# Folds whose trees grow in the same Spark jobs.
FOLDS_TOGETHER = 10


def run_parallel(tasks: list, workers: int = MAX_CONCURRENT_FITS) -> list:
    """Run independent fits a few at a time; each is its own set of Spark jobs."""
    if not tasks:
        return []
    workers = max(1, min(len(tasks), workers))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def tree_backtest_of(rows: DataFrame, make_estimator: Callable[[], TreeLearner], together: int = FOLDS_TOGETHER) -> DataFrame:
    """Predictions for every test row of the pooled folds; ``together`` folds are fitted at a time."""
    folds = cut_lineage(standardize_pooled(pooled_folds(rows), ["horizon", "fold"]))
    data = assemble(folds.withColumn("fit", F.col("horizon") * N_SPLITS + F.col("fold"))).select(
        KEY, "horizon", "fold", "month", "role", "y", "features", "fit"
    )
    train, test = (data.where(F.col("role") == role) for role in ("train", "test"))
    fits = sorted(row["fit"] for row in data.select("fit").distinct().collect())
    out = test.limit(0).withColumn("prediction", F.lit(None).cast("double"))
    for i in range(0, len(fits), together):
        chosen = F.col("fit").isin(fits[i:i + together])
        models = fit_trees(replace(make_estimator(), model="fit"), train.where(chosen))
        out = out.unionByName(models.transform(test.where(chosen)))
    return with_target_month(out).select(
        KEY, "horizon", "fold", "month", "target_month", F.col("y").alias("actual"), "prediction"
    )


def forest_estimator(trees: int = FOREST["trees"]) -> TreeLearner:
    return TreeLearner(**dict(FOREST, trees=trees))


def boosting_estimator(rounds: int = BOOSTING["trees"]) -> TreeLearner:
    return TreeLearner(**dict(BOOSTING, trees=rounds))


def forest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward backtest of a random forest pooled over all areas, 3 and 6 months."""
    return tree_backtest_of(model_rows(spark, tables_dir), forest_estimator)


def boosted_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward backtest of gradient-boosted trees pooled over all areas, 3 and 6 months."""
    return tree_backtest_of(model_rows(spark, tables_dir), boosting_estimator)


# ---------------------------------------------------------------- comparison


def leaderboard(predictions: dict[str, DataFrame], protocols: dict[str, str]) -> DataFrame:
    """Pooled metrics per model and horizon, rounded, ranked by rounded MAE then model order."""
    parts = []
    for name, preds in predictions.items():
        m = forecast_metrics(preds.select("horizon", "actual", "prediction"), ["horizon"])
        parts.append(m.withColumns({"model": F.lit(name), "protocol": F.lit(protocols[name])}))
    board = parts[0]
    for p in parts[1:]:
        board = board.unionByName(p)
    board = board.withColumns(
        {"mae": F.round("mae", 3), "rmse": F.round("rmse", 3), "mape": F.round("mape", 2)}
    )
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    w = Window.partitionBy("horizon").orderBy(F.col("mae").asc(), order.asc())
    return board.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "model", F.col("horizon").cast("int"), "protocol", "n", "mae", "rmse", "mape", "rank"
    )


def write_leaderboard(board: DataFrame, path: str) -> None:
    """One headed CSV file, sorted by horizon then MAE."""
    board.coalesce(1).sortWithinPartitions("horizon", "mae", "rank").write.mode("overwrite").option(
        "header", True
    ).csv(path)


def pooled_tree_backtests(rows: DataFrame) -> dict[str, DataFrame]:
    """Forest and boosting backtests fitted side by side.

    Forests have few long jobs and boosting has many short ones, so running
    both together keeps the cores busy while boosting waits.
    """
    forest, boosting = run_parallel(
        [
            lambda: tree_backtest_of(rows, forest_estimator),
            lambda: tree_backtest_of(rows, boosting_estimator),
        ]
    )
    return {"forest": forest, "boosting": boosting}


def compare_models_of(rows: DataFrame) -> DataFrame:
    preds = {"ar": ar_forecast_of(rows), "ridge": ridge_backtest_of(rows), **pooled_tree_backtests(rows)}
    protocols = {"ar": "holdout", "ridge": "walk_forward", "forest": "walk_forward", "boosting": "walk_forward"}
    return leaderboard(preds, protocols)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of four forecasters at two horizons, also written as one headed CSV."""
    board = cut_lineage(compare_models_of(model_rows(spark, tables_dir)))
    write_leaderboard(board, os.path.join(new_work_dir(spark, "leaderboard"), "leaderboard.csv"))
    return board


def best_model_of(board: DataFrame) -> DataFrame:
    return board.where(F.col("rank") == 1).select("horizon", "model", "mae")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest rounded-MAE model at each horizon."""
    return best_model_of(compare_models(spark, tables_dir))


# ---------------------------------------------------------------- importance


def impurity_importance_of(rows: DataFrame, trees: int = IMPORTANCE_TREES) -> DataFrame:
    """Impurity importances of forest and boosting refitted on all complete 3-month rows."""
    data = assemble(rows.where(F.col("horizon") == 3)).select("y", "features")
    spark = rows.sparkSession

    def fit(name, est):
        def run():
            values = fit_trees(est, data).importances(len(MODEL_FEATURES)).tolist()
            return [(name, f, float(v)) for f, v in zip(MODEL_FEATURES, values)]

        return run

    results = run_parallel([fit("forest", forest_estimator(trees)), fit("boosting", boosting_estimator(trees))])
    flat = [r for part in results for r in part]
    return spark.createDataFrame(flat, "model string, feature string, importance double")


def impurity_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of forest and boosting models refitted with 300 trees."""
    return impurity_importance_of(model_rows(spark, tables_dir, (3,)))


def top_features_of(importances: DataFrame, k: int = 14) -> DataFrame:
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature").asc())
    top = F.max("importance").over(Window.partitionBy("model"))
    ranked = importances.withColumns(
        {"rank": F.row_number().over(w).cast("int"), "relative": F.try_divide(F.col("importance") * 100, F.when(top != 0, top))}
    )
    return ranked.where(F.col("rank") <= k).select("model", "rank", "feature", "importance", "relative")


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen most important features per model, with percent of the largest."""
    return top_features_of(impurity_importance(spark, tables_dir))


# ---------------------------------------------------------------- latest forecast


def fit_latest(rows: DataFrame, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Ridge coefficients per series and horizon from all complete rows."""
    return fit_ridge(rows, [*keys, "horizon"], MODEL_FEATURES, "y", RIDGE_ALPHA)


def origin_rows(fp: DataFrame, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """The newest month of each series that has every model feature, once per ``horizon``."""
    feature_ok = F.lit(True)
    for f in MODEL_FEATURES:
        feature_ok = feature_ok & F.col(f).isNotNull()
    origins = fp.where(feature_ok)
    latest = origins.groupBy(*keys).agg(F.max("month").alias("month"))
    return origins.join(latest, [*keys, "month"]).withColumn(
        "horizon", F.explode(F.array(*[F.lit(h) for h in HORIZONS]))
    )


def latest_forecast_of(
    fp: DataFrame, rows: DataFrame, coefs: DataFrame | None = None, keys: tuple[str, ...] = (KEY,)
) -> DataFrame:
    """Per series and horizon: ridge on all complete rows, scored at the newest feature-complete month.

    ``coefs`` are those of ``fit_latest`` where they are at hand.
    """
    coefs = fit_latest(rows, keys) if coefs is None else coefs
    scored = score_ridge(origin_rows(fp, keys), coefs, [*keys, "horizon"], MODEL_FEATURES)
    return scored.select(
        *keys, F.col("horizon").cast("int"), F.col("month").alias("origin"),
        F.add_months("month", F.col("horizon")).alias("target_month"),
        F.col("prediction").alias("forecast"), risk_class("prediction").alias("risk_class"),
    )


def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast 3 and 6 months ahead from each area's newest feature-complete month."""
    fp = cut_lineage(feature_panel(spark, tables_dir))
    return latest_forecast_of(fp, complete_rows(fp))


# ---------------------------------------------------------------- risk probability


def risk_probability_of(rows: DataFrame, threshold: float = HIGH_RISK, min_positives: int = MIN_POSITIVES) -> DataFrame:
    """Walk-forward chance that inflation 3 months ahead exceeds ``threshold``, per area and fold.

    Folds with fewer than ``min_positives`` positive training rows are
    skipped. Each qualifying (area, fold) fits its own boosted classifier in
    a grouped pandas task, so the work spreads over areas and folds.
    """
    folds = fold_rows(rows.where(F.col("horizon") == 3)).withColumn(
        "label", (settled("y") > threshold).cast("int")
    )
    folds = standardize_pooled(folds, [KEY, "fold"])
    positives = (
        folds.where(F.col("role") == "train")
        .groupBy(KEY, "fold")
        .agg(F.sum("label").alias("_pos"))
        .where(F.col("_pos") >= min_positives)
    )
    eligible = folds.join(positives.select(KEY, "fold"), [KEY, "fold"])
    columns = [KEY, "fold", "month", "role", "label", *MODEL_FEATURES]
    settings = dict(rounds=CLASSIFIER["maxIter"], depth=CLASSIFIER["maxDepth"], rate=CLASSIFIER["stepSize"])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["role"] == "train"]
        test = pdf[pdf["role"] == "test"]
        proba = fit_predict_proba(
            train[MODEL_FEATURES].to_numpy(float), train["label"].to_numpy(float),
            test[MODEL_FEATURES].to_numpy(float), **settings,
        )
        return pd.DataFrame(
            {KEY: test[KEY].to_numpy(), "fold": test["fold"].to_numpy(), "month": test["month"].to_numpy(),
             "probability": proba, "actual": test["label"].to_numpy()}
        )

    schema = "area_id bigint, fold int, month date, probability double, actual int"
    scored = eligible.select(*columns).groupBy(KEY, "fold").applyInPandas(score, schema)
    return scored.withColumn("band", probability_band("probability"))


def risk_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward probability that 3-month-ahead inflation exceeds 25%, with a risk band."""
    return risk_probability_of(model_rows(spark, tables_dir, (3,)))
