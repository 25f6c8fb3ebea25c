"""The pooled tree learner against plain searches for the best cuts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mensis.operators.models import assemble
from mensis.operators.trees import TreeLearner


@pytest.fixture(scope="module")
def data(spark):
    """Two sets of rows with few distinct values, so every cut between values is open."""
    random = np.random.default_rng(5)
    x = random.integers(0, 9, (600, 3)).astype(float)
    y = np.where(x[:, 1] > 4, 3.0, -1.0) + x[:, 0] * 0.2 + random.normal(size=600) * 0.1
    rows = [(i, i % 2, *map(float, x[i]), float(y[i] * (1 + i % 2))) for i in range(600)]
    frame = spark.createDataFrame(rows, "i int, m int, a double, b double, c double, y double").repartition(3)
    return assemble(frame, ["a", "b", "c"]).cache()


def plain_boosting(x, y, trees, depth, step, min_rows):
    """Squared-loss boosting, each node cut by trying every value."""

    def fitted(rows, target, level):
        best = (1e-9, None)
        for f in range(x.shape[1]) if level < depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(left), len(right)) >= min_rows:
                    gain = sum(target[p].sum() ** 2 / len(p) for p in (left, right)) - target[rows].sum() ** 2 / len(rows)
                    best = max(best, (gain, (left, right)), key=lambda found: found[0])
        if best[1] is None:
            out[rows] = target[rows].mean()
        else:
            for part in best[1]:
                fitted(part, target, level + 1)

    score = np.zeros(len(y))
    for number in range(trees):
        out = np.zeros(len(y))
        fitted(np.arange(len(y)), 2 * (y - score) if number else y, 0)
        score += out * (step if number else 1.0)
    return score


def test_models_fitted_together_equal_plain_boosting(data):
    learner = TreeLearner(trees=4, depth=3, step=0.1, min_rows=3, model="m")
    found = learner.fit(data).transform(data).orderBy("i").toPandas()
    for _, part in found.groupby("m"):
        want = plain_boosting(part[["a", "b", "c"]].to_numpy(), part.y.to_numpy(), 4, 3, 0.1, 3)
        assert np.allclose(part.prediction, want)


def test_models_of_many_rows_equal_those_grown_in_one_task(data, monkeypatch):
    for surge in (False, True):
        rows = data.withColumn("y", (F.col("y") > 2).cast("double")) if surge else data
        learner = TreeLearner(trees=4, depth=3, step=0.1, min_rows=3, model="m", surge=surge)
        alone = learner.fit(rows).trees
        with monkeypatch.context() as patched:
            patched.setattr("mensis.operators.trees.ROWS_ALONE", 0)
            shared = learner.fit(rows).trees
        assert alone.keys() == shared.keys() == {0, 1}
        for m in alone:
            assert np.array_equal(alone[m].feature, shared[m].feature)
            assert np.allclose(alone[m].value, shared[m].value)


def test_models_of_few_rows_need_no_job_for_each_tree(spark, data):
    tracker, counts = spark.sparkContext.statusTracker(), []
    for trees in (1, 5):
        spark.sparkContext.setJobGroup(f"few-rows-{trees}", "")
        TreeLearner(trees=trees, depth=2, step=0.1, model="m").fit(data)
        counts.append(len(tracker.getJobIdsForGroup(f"few-rows-{trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert counts[0] == counts[1] > 0


def test_models_fitted_together_share_their_jobs(spark, data, monkeypatch):
    """The number of jobs depends on the trees, not on how many models grow them."""
    monkeypatch.setattr("mensis.operators.trees.ROWS_ALONE", 0)
    tracker, counts = spark.sparkContext.statusTracker(), []
    for models in (1, 2):
        spark.sparkContext.setJobGroup(f"trees-{models}", "")
        TreeLearner(trees=3, depth=2, step=0.1, model="m").fit(data.where(F.col("m") < models))
        counts.append(len(tracker.getJobIdsForGroup(f"trees-{models}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert counts[0] == counts[1] > 0


def test_replayed_scores_equal_running_ones(data, monkeypatch):
    monkeypatch.setattr("mensis.operators.trees.ROWS_ALONE", 0)
    learner = TreeLearner(trees=5, depth=2, step=0.1)
    whole = learner.fit(data).trees[0]
    monkeypatch.setattr("mensis.operators.trees.REPLAYED_ROUNDS", 2)
    assert np.allclose(learner.fit(data).trees[0].value, whole.value)


def test_forest_learns_the_rule_and_ignores_constant_features(data):
    flat = assemble(data.drop("features").withColumn("c", F.lit(1.0)), ["a", "b", "c"]).where("m = 0")
    model = TreeLearner(trees=20, depth=4, min_rows=3).fit(flat)
    found, shares = model.transform(flat).toPandas(), model.importances(3)
    assert np.sqrt(((found.prediction - found.y) ** 2).mean()) < 0.3
    assert shares.sum() == pytest.approx(1) and shares[1] > 0.8 and shares[2] == 0
