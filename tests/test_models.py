"""Feature recipes, the classifier, metrics and the model store."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from plain_model import newton

from tidemark.operators import metrics, training
from tidemark.operators.features import PREPARATION, TRAINING, conform, feature_pipeline, fit_recipe
from tidemark.plans import model_jobs
from tidemark.session import checkpoint_root

SCHEMA = "passenger_id long, pclass int, sex string, age double, sibsp int, parch int, fare double, embarked string"
# The small feature case: fit on rows 1-6, apply to all eight.
ROWS = [
    (1, 3, "a", 20.0, 1, 0, 10.0, "S"),
    (2, 1, "b", 40.0, 1, 0, 70.0, "C"),
    (3, 3, "b", None, 0, 0, 10.0, "S"),
    (4, 1, "b", 30.0, 0, 2, 50.0, None),
    (5, 3, "a", float("nan"), 0, 0, None, "S"),
    (6, 2, "a", 50.0, 0, 0, 20.0, "Q"),
    (7, 4, "z", None, 0, 0, None, "X"),
    (8, 2, "a", 28.0, 2, 1, 45.0, None),
]
PREPARED = {
    1: [20, 1, 0, 10, 0, 0, 0, 0],
    2: [40, 1, 0, 70, 0, 1, 1, 1],
    3: [35, 0, 0, 10, 1, 1, 0, 0],
    4: [30, 0, 2, 50, 0, 1, 0, 1],
    5: [35, 0, 0, 32, 1, 0, 0, 0],
    6: [50, 0, 0, 20, 1, 0, 2, 2],
    7: [35, 0, 0, 32, 1, 2, 3, 3],
    8: [28, 2, 1, 45, 0, 0, 0, 2],
}


def _vectors(model, df):
    out = model.transform(df).select("passenger_id", vector_to_array("features").alias("f")).collect()
    return {r.passenger_id: [round(x, 9) for x in r.f] for r in out}


def test_preparation_recipe_golden_vectors(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = feature_pipeline(PREPARATION).fit(df.where("passenger_id <= 6"))
    assert _vectors(model, df) == {k: [float(x) for x in v] for k, v in PREPARED.items()}


def test_training_recipe_has_no_mode_fill(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = feature_pipeline(TRAINING).fit(df.where("passenger_id <= 6"))
    got = _vectors(model, df)
    assert got[4][5] == 3.0 and got[8][5] == 3.0


def test_recipe_survives_save_and_reload(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    model = feature_pipeline(PREPARATION).fit(df.where("passenger_id <= 6"))
    path = f"{checkpoint_root(spark)}/test-recipe-{uuid.uuid4().hex}"
    model.write().save(path)
    assert _vectors(PipelineModel.load(path), df) == _vectors(model, df)


def test_test_rows_never_change_fitted_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    a = feature_pipeline(PREPARATION).fit(df.where("passenger_id <= 6"))
    b = feature_pipeline(PREPARATION).fit(df.where("passenger_id <= 6"))
    extra = spark.createDataFrame([(9, 1, "q", 99.0, 0, 0, 999.0, "Z")], SCHEMA)
    assert _vectors(a, df.unionByName(extra))[1] == _vectors(b, df)[1]


def test_mode_fill_raises_without_values(spark):
    df = spark.createDataFrame([(1, 3, "a", 1.0, 0, 0, 1.0, None)], SCHEMA)
    with pytest.raises(Exception):
        feature_pipeline(PREPARATION).fit(df)


def test_exact_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([("g", 0.1, 0), ("g", 0.4, 0), ("g", 0.4, 1), ("g", 0.8, 1), ("h", 0.3, 1)], "g string, s double, y int")
    got = {r.g: r for r in metrics.exact_auc(df, "y", "s", ["g"]).collect()}
    assert got["g"].auc == pytest.approx(0.875)
    assert got["h"].auc is None and got["h"].n_pos == 1 and got["h"].n_neg == 0


def test_exact_auc_of_groups_that_span_many_batches(spark):
    rng = np.random.default_rng(5)
    groups = [("a", 1), (None, 1), ("a", None)]
    rows = [(*groups[i % 3], float(x), int(y)) for i, (x, y) in enumerate(zip(np.round(rng.random(300), 2), rng.integers(0, 2, 300)))]
    df = spark.createDataFrame(rows, "g string, h int, s double, y int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.g, r.h): r.auc for r in metrics.exact_auc(df, "y", "s", ["g", "h"]).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(got) == set(groups)
    for group, auc in got.items():
        pos, neg = ([s for *g, s, y in rows if tuple(g) == group and y == label] for label in (1, 0))
        assert auc == pytest.approx(sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg)), abs=1e-12)


def test_exact_auc_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "s double, y int")
    got = metrics.exact_auc(df.repartition(5), "y", "s").first().auc
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


@pytest.mark.parametrize(
    "tp,fn,fp,tn,acc,f1",
    [(234, 108, 67, 482, 0.8035914702581369, 0.8008646206568861), (234, 110, 66, 485, 0.8033519553072626, 0.800409258314229)],
)
def test_accuracy_and_weighted_f1_reproduce_recorded_runs(spark, tp, fn, fp, tn, acc, f1):
    rows = [(1, 1)] * tp + [(1, 0)] * fn + [(0, 1)] * fp + [(0, 0)] * tn
    r = metrics.accuracy_f1(spark.createDataFrame(rows, "y int, p int"), "y", "p").first()
    assert r.n == tp + fn + fp + tn
    assert r.accuracy == pytest.approx(acc, abs=1e-12)
    assert r.weighted_f1 == pytest.approx(f1, abs=1e-12)


def test_fixed_classifier_matches_newton(spark, sf001):
    model = model_jobs.fixed_classifier(spark, sf001)
    passengers = spark.read.parquet(f"{sf001}/passengers.parquet")
    rows, _ = training.training_rows(passengers)
    recipe = PipelineModel(stages=model.stages[:-1])
    data = recipe.transform(rows).select(F.col("survived").cast("double"), vector_to_array("features").alias("f")).collect()
    x = np.array([r.f for r in data])
    y = np.array([r.survived for r in data])
    want = newton(x, y, 0.1)
    got = [c for _, c in training.coefficients(model, TRAINING)]
    assert np.allclose(got, want, atol=1e-5)


def test_folds_are_stable_under_repartitioning(spark):
    df = spark.range(100).withColumnRenamed("id", "passenger_id")
    a = {r.passenger_id: r.f for r in df.select("passenger_id", training.fold_of("passenger_id", 3).alias("f")).collect()}
    b = {r.passenger_id: r.f for r in df.repartition(7).select("passenger_id", training.fold_of("passenger_id", 3).alias("f")).collect()}
    assert a == b and set(a.values()) == {0, 1, 2}


def test_fit_recipe_uses_only_usable_rows(spark):
    bad = ROWS + [(9, 1, "zz", 1.0, None, 0, 1000.0, "Q")]
    model = fit_recipe(spark.createDataFrame(bad, SCHEMA), TRAINING)
    means = model.stages[0].surrogateDF.first()
    assert means.fare == pytest.approx((10 + 70 + 10 + 50 + 20 + 45) / 6)


def test_evaluate_on_batches_matches_direct_scoring(spark, sf001):
    got = {r.batch_id: r for r in model_jobs.evaluate_on_batches(spark, sf001).collect()}
    model = model_jobs.fixed_classifier(spark, sf001)
    batches = spark.read.parquet(f"{sf001}/passenger_batches.parquet")
    rows = conform(batches).where(F.col("sibsp").isNotNull() & F.col("parch").isNotNull() & F.col("survived").isin(0, 1))
    pdf = training.scored(model, rows).select("batch_id", "survived", "probability", "prediction").toPandas()
    for batch_id, grp in pdf.groupby("batch_id"):
        pos = grp[grp.survived == 1].probability.to_numpy()
        neg = grp[grp.survived == 0].probability.to_numpy()
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[batch_id].n == len(grp)
        assert got[batch_id].auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert got[batch_id].accuracy == pytest.approx((grp.prediction == grp.survived).mean(), abs=1e-12)


def test_calibration_bins_add_up_to_scored_rows(spark, sf001):
    got = model_jobs.calibration_by_bin(spark, sf001).toPandas()
    model = model_jobs.fixed_classifier(spark, sf001)
    for source, table in [("passengers", "passengers"), ("batches", "passenger_batches")]:
        rows = conform(spark.read.parquet(f"{sf001}/{table}.parquet")).where(
            F.col("sibsp").isNotNull() & F.col("parch").isNotNull() & F.col("survived").isin(0, 1)
        )
        pdf = training.scored(model, rows).select("probability", "survived").toPandas()
        part = got[got.source == source]
        assert part.n.sum() == len(pdf)
        assert (part.n * part.observed_rate).sum() == pytest.approx(pdf.survived.sum())
        assert (part.n * part.mean_probability).sum() == pytest.approx(pdf.probability.sum())
        assert set(part.bin) <= set(range(10))


def _js_numpy(base, new, bins=49):
    lo, hi = min(base.min(), new.min()), max(base.max(), new.max())
    if lo == hi:
        return 0.0
    edges = np.linspace(lo, hi, bins + 1)
    p = np.histogram(base, bins=edges)[0] / len(base)
    q = np.histogram(new, bins=edges)[0] / len(new)
    m = (p + q) / 2
    kl = lambda a: np.sum(a[a > 0] * np.log(a[a > 0] / m[a > 0]))
    return float(np.sqrt(max(0.5 * (kl(p) + kl(q)), 0.0)))
