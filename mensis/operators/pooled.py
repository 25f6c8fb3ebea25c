"""One ridge model over all areas, and the error to expect where it has seen nothing.

Each area is reduced to the sums that a linear model needs. Sums of areas add
up, so the model of all areas costs one small table, and the model of all
other areas is a subtraction instead of another pass over their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mensis.operators.features import MODEL_FEATURES, feature_panel
from mensis.operators.models import RIDGE_ALPHA, origin_rows
from mensis.operators.panel import KEY
from mensis.operators.ridge import FLAT, coefficient_schema, features_array, score_ridge
from mensis.operators.validation import usable_rows
from mensis.sources.tables import cut_lineage


def solve_sums(sums: np.ndarray, edges: np.ndarray, centre: np.ndarray, alpha: float):
    """(mean, scale, weights, intercept) of a ridge on standardised features, from added-up sums.

    ``sums`` is the flattened outer product of (1, x - centre, y - centre) over
    all rows; ``edges`` holds each feature's minimum, then each negated maximum.
    """
    p = len(centre) - 1
    outer = sums.reshape(p + 2, p + 2)
    n, total = outer[0, 0], outer[0, 1:]
    spread = outer[1:, 1:] - np.outer(total, total) / n
    variance = spread.diagonal()[:p] / n
    flat = (-edges[p:] - edges[:p] < FLAT) | (variance <= 0)
    sd = np.sqrt(np.where(flat, 1.0, variance))
    scale = np.where(flat, 0.0, 1 / sd)
    gram = spread[:p, :p] * np.outer(scale, scale) + alpha * np.eye(p)
    mean = centre + total / n
    return mean[:p], sd, np.linalg.solve(gram, spread[:p, p] * scale), mean[p]


def solved(frame: DataFrame, keys: list[str], alpha: float) -> DataFrame:
    """Coefficients for each row of ``sums``, ``edges`` and ``centre``, as ``fit_ridge`` returns them."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [solve_sums(*map(np.asarray, row), alpha) for row in zip(batch["sums"], batch["edges"], batch["centre"])]
            out = batch[keys].copy()
            out["n_train"] = [int(s[0]) for s in batch["sums"]]
            out["intercept"] = [fit[3] for fit in fits]
            for i, name in enumerate(("mu", "sd", "w")):
                out[name] = [fit[i].tolist() for fit in fits]
            yield out

    types = {f.name: f.dataType.simpleString() for f in frame.schema.fields}
    return frame.select(*keys, "sums", "edges", "centre").mapInPandas(solve, coefficient_schema(keys, types))


def area_sums(rows: DataFrame, group: list[str], features: list[str]) -> DataFrame:
    """One row per group and area with ``sums``, ``edges`` and the group's ``centre``.

    Values are taken relative to the group's means, which keeps products of
    large values with little spread exact. A group is a horizon or a fold, so
    the table of means is bounded by the calendar and is broadcast.
    """
    values = [*features, "y"]
    centres = rows.groupBy(*group).agg(F.array(*[F.avg(F.col(v).cast("double")) for v in values]).alias("centre"))
    shifted = rows.join(F.broadcast(centres), group).select(
        *group, KEY, F.zip_with(features_array(values), "centre", lambda v, c: v - c).alias("v")
    )

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(pdf["v"].to_numpy())
        x, with_one = v[:, :-1], np.column_stack([np.ones(len(v)), v])
        row = pdf[[*group, KEY]].iloc[:1].copy()
        row["sums"] = [(with_one.T @ with_one).ravel().tolist()]
        row["edges"] = [np.concatenate([x.min(axis=0), -x.max(axis=0)]).tolist()]
        return row

    types = {f.name: f.dataType.simpleString() for f in shifted.schema.fields}
    schema = ", ".join([*(f"{k} {types[k]}" for k in (*group, KEY)), "sums array<double>", "edges array<double>"])
    return shifted.groupBy(*group, KEY).applyInPandas(add_up, schema).join(F.broadcast(centres), group)


def added_up(sums: DataFrame, group: list[str]) -> DataFrame:
    """Per group: ``all_sums``, and for every edge the least value, the area that has it, and the least elsewhere."""
    total = (
        sums.select(*group, F.posexplode("sums").alias("at", "value"))
        .groupBy(*group, "at").agg(F.sum("value").alias("value"))
        .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("all_sums"))
    )
    two_least = Window.partitionBy(*group, "at").orderBy("value", KEY)
    edges = (
        sums.select(*group, KEY, F.posexplode("edges").alias("at", "value"))
        .withColumn("place", F.row_number().over(two_least)).where("place <= 2")
        .groupBy(*group, "at").agg(
            F.min("value").alias("least"), F.min_by(KEY, "place").alias("owner"),
            F.max(F.when(F.col("place") == 2, F.col("value"))).alias("elsewhere"),
        )
        .groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("at", "least", "owner", "elsewhere"))).alias("all_edges"))
    )
    return total.join(edges, group)


def fit_shared(sums: DataFrame, totals: DataFrame, group: list[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """The ridge of all areas, one row per group."""
    centres = sums.groupBy(*group).agg(F.first("centre").alias("centre"))
    whole = totals.join(centres, group).select(
        *group, "centre", F.col("all_sums").alias("sums"), F.col("all_edges")["least"].alias("edges")
    )
    return solved(whole, group, alpha)


def fit_pooled_ridge(
    train: DataFrame, group: list[str], features: list[str] = MODEL_FEATURES, alpha: float = RIDGE_ALPHA
) -> DataFrame:
    """One ridge per group over the rows of all areas; ``train`` has the features and the label ``y``."""
    sums = cut_lineage(area_sums(train, group, features))
    return fit_shared(sums, added_up(sums, group), group, alpha)


def fit_without_each_area(sums: DataFrame, totals: DataFrame, group: list[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """For every area of ``area_sums``, the ridge of all other areas; none where there is no other."""
    others = sums.join(F.broadcast(totals), group).select(
        *group, KEY, "centre",
        F.zip_with("all_sums", "sums", lambda whole, own: whole - own).alias("sums"),
        F.transform("all_edges", lambda e: F.when(e["owner"] == F.col(KEY), e["elsewhere"]).otherwise(e["least"])).alias("edges"),
    )
    return solved(others.where(F.col("sums")[0] > 0.5), [*group, KEY], alpha)


def pooled_area_forecast_of(fp: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Forecasts of the shared model at each area's newest feature-complete month.

    ``own_rows`` counts the area's training rows, which may be 0.
    ``unseen_mae`` is the mean absolute error over them of a model that saw
    only other areas; it is null without own rows or without other areas.
    """
    group = ["horizon"]
    rows = usable_rows(fp).select(KEY, "horizon", "month", "y", *features)
    sums = cut_lineage(area_sums(rows, group, features))
    totals = cut_lineage(added_up(sums, group))
    shared = fit_shared(sums, totals, group)
    unseen = score_ridge(rows, fit_without_each_area(sums, totals, group), [*group, KEY], features)
    errors = unseen.groupBy(KEY, *group).agg(F.avg(F.abs(F.col("prediction") - F.col("y"))).alias("unseen_mae"))
    own = sums.select(KEY, *group, F.col("sums")[0].cast("bigint").alias("own_rows"))
    return (
        score_ridge(origin_rows(fp), shared, group, features)
        .join(own, [KEY, *group], "left").join(errors, [KEY, *group], "left")
        .select(
            KEY, F.col("horizon").cast("int"), F.col("month").alias("origin"),
            F.add_months("month", F.col("horizon")).alias("target_month"), F.col("prediction").alias("forecast"),
            F.coalesce("own_rows", F.lit(0)).alias("own_rows"), "unseen_mae",
        )
    )


def pooled_area_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every area from what all areas together have shown, also those with little history."""
    return pooled_area_forecast_of(cut_lineage(feature_panel(spark, tables_dir)))
