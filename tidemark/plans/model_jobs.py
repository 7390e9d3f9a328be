"""Feature preparation, training, tuning, scoring and evaluation jobs.

Recipes and classifiers are fitted on the training passengers only and applied
unchanged to every other table. Jobs that persist something (feature tables,
models, run logs, quarantined rows) take the folders to write to, and use a
fresh folder of the shared checkpoint directory when none is given.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint, growing_fingerprints
from tidemark.functions.values import utc_date
from tidemark.operators import drift, snapshots, training
from tidemark.operators.cleaning import NEGATIVE_LABEL, POSITIVE_LABEL, prediction_label
from tidemark.operators.features import PREPARATION, TRAINING, conform, fit_recipe, split_usable
from tidemark.operators.metrics import auc_from_counts, exact_auc, score_counts
from tidemark.plans.request_reports import dedupe_first_arrival, typed_requests
from tidemark.session import materialize, new_job_dir
from tidemark.sources import model_store, run_log
from tidemark.sources.published import publish
from tidemark.sources.tables import read_table

CURRENT_GRID = training.grid([0.01, 0.1], [10, 20])
EARLIER_GRID = training.grid([0.01, 0.1, 0.5], [10, 20, 30])
FIXED_SETTING = training.Setting(0.1, training.CONVERGED_MAX_ITER)
EXPERIMENT = "passenger-survival"
# Models that are fitted or written at the same time; each takes many small jobs.
WRITERS = 8
PASSENGER_INPUTS = ("passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")


def _passengers(spark, root):
    return conform(read_table(spark, root, "passengers"))


def _features_out(df: DataFrame, split: str, with_label: bool) -> DataFrame:
    label = F.col("survived") if with_label else F.lit(None).cast("int")
    return df.select(F.lit(split).alias("split"), "passenger_id", label.alias("survived"), vector_to_array("features").alias("features"))


def write_feature_tables(train: DataFrame, test: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit the 8-feature recipe on the training rows and apply it to both tables.

    Publishes ``train``, ``test`` and ``quarantine`` (rows without sibsp or
    parch) under ``out`` in place of earlier ones, saves the recipe as the next
    version under ``out/recipes``, and returns both tables with their features.
    """
    train, bad_train = split_usable(conform(train))
    test, bad_test = split_usable(conform(test))
    model = fit_recipe(train, PREPARATION)
    model_store.save_version(train.sparkSession, f"{out}/recipes", model)
    train_x, test_x = model.transform(train), model.transform(test)
    publish(train_x.select("survived", "features"), f"{out}/train")
    publish(test_x.select("passenger_id", "features"), f"{out}/test")
    quarantine = bad_train.select(F.lit("train").alias("split"), "passenger_id", "sibsp", "parch").unionByName(
        bad_test.select(F.lit("test").alias("split"), "passenger_id", "sibsp", "parch")
    )
    publish(quarantine, f"{out}/quarantine")
    return train_x, test_x


def prepare_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 8-feature vectors of training and test passengers, also written under ``out``."""
    out = out or new_job_dir(spark, "prepare_features")
    train_x, test_x = write_feature_tables(_passengers(spark, root), read_table(spark, root, "passengers_test"), out)
    return _features_out(train_x, "train", True).unionByName(_features_out(test_x, "test", False))


def apply_feature_recipe(spark: SparkSession, root: str) -> DataFrame:
    """The preparation recipe fitted on passengers, saved, reloaded and applied to the batches."""
    model = fit_recipe(_passengers(spark, root), PREPARATION)
    path = f"{new_job_dir(spark, 'apply_feature_recipe')}/recipe"
    model.write().save(path)
    reloaded = PipelineModel.load(path)
    batches, _ = split_usable(conform(read_table(spark, root, "passenger_batches")))
    return reloaded.transform(batches).select("batch_id", "passenger_id", vector_to_array("features").alias("features"))


def training_feature_recipe(spark: SparkSession, root: str) -> DataFrame:
    """The 7-feature vectors the classifier is trained on, for training and test passengers."""
    train, _ = split_usable(_passengers(spark, root))
    test, _ = split_usable(conform(read_table(spark, root, "passengers_test")))
    model = fit_recipe(train, TRAINING)

    def vectors(df: DataFrame, split: str) -> DataFrame:
        return model.transform(df).select(
            F.lit(split).alias("split"), "passenger_id", vector_to_array("features").alias("features")
        )

    return vectors(train, "train").unionByName(vectors(test, "test"))


def fit_fixed(train: DataFrame) -> PipelineModel:
    """The 7-feature recipe plus a converged classifier at regParam 0.1.

    Means and codes come from all usable rows, the coefficients from those with a label.
    """
    recipe = fit_recipe(train, TRAINING)
    rows, _ = training.training_rows(train)
    features = training.packed(recipe.transform(rows).select(training.LABEL, "features"), rows.count())
    lr = training.classifier(FIXED_SETTING, tol=training.CONVERGED_TOL).fit(features)
    return PipelineModel(stages=list(recipe.stages) + [lr])


def fixed_classifier(spark: SparkSession, root: str) -> PipelineModel:
    """The fixed model of the training passengers."""
    return fit_fixed(_passengers(spark, root))


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the converged 7-feature model; the model is saved as one unit."""
    model = fixed_classifier(spark, root)
    model.write().save(f"{new_job_dir(spark, 'logistic_fit')}/model")
    rows = training.coefficients(model, TRAINING)
    return spark.createDataFrame(rows, "term string, coefficient double")


def _scoring_rows(df: DataFrame) -> DataFrame:
    usable, _ = split_usable(conform(df))
    return usable


def score(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 probability and class of every usable test passenger under the fixed model."""
    model = fixed_classifier(spark, root)
    test = _scoring_rows(read_table(spark, root, "passengers_test"))
    return training.scored(model, test).select("passenger_id", "probability", "prediction")


def evaluate_on_batches(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC and accuracy of the fixed model on each labelled batch.

    The batches are scored once into per-(batch, probability) label counts;
    accuracy follows from the same counts, since the class is a function of
    the probability.
    """
    model = fixed_classifier(spark, root)
    rows = _scoring_rows(read_table(spark, root, "passenger_batches")).where(F.col("survived").isin(0, 1))
    per_score = materialize(score_counts(training.scored(model, rows), "survived", "probability", ["batch_id"]))
    aucs = auc_from_counts(per_score, ["batch_id"])
    correct = F.when(F.col("s") > F.lit(0.5), F.col("pos")).otherwise(F.col("neg"))
    acc = per_score.groupBy("batch_id").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("n"), F.sum(correct).alias("correct")
    )
    return acc.join(aucs.select("batch_id", "auc"), "batch_id").select(
        "batch_id", "n", "auc", (F.col("correct").cast("double") / F.col("n").cast("double")).alias("accuracy")
    )


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each batch's predicted probabilities from those of the training passengers."""
    model = fixed_classifier(spark, root)
    base_rows = _scoring_rows(read_table(spark, root, "passengers"))
    new_rows = _scoring_rows(read_table(spark, root, "passenger_batches"))
    base = drift.long_values(training.scored(model, base_rows), ["probability"])
    new = drift.long_values(training.scored(model, new_rows), ["probability"], ["batch_id"])
    out = drift.drift_against_base(base, new, ["batch_id"])
    return out.select("batch_id", "n_new", "js_distance", "drifted")


def score_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of receipt, drift of served probabilities from those of the training passengers.

    Each request counts once, on the day of its earliest arrival, and only
    when it is valid. The training passengers are scored once; the shared
    base is binned against every day through running totals, so the work
    grows with distinct probabilities plus bins per day.
    """
    model = fixed_classifier(spark, root)
    requests = read_table(spark, root, "score_requests").select("request_id", "client_id", "sent_at", "received_at", "body")
    valid = conform(typed_requests(dedupe_first_arrival(requests))).where("valid")
    served = training.scored(model, valid).withColumn("day", utc_date("received_at"))
    base = drift.long_values(training.scored(model, _scoring_rows(read_table(spark, root, "passengers"))), ["probability"])
    new = drift.long_values(served, ["probability"], ["day"])
    out = drift.drift_against_base(base, new, ["day"])
    return out.select("day", "n_base", "n_new", "js_distance", "drifted")


CALIBRATION_BINS = 10


def calibration_by_bin(spark: SparkSession, root: str) -> DataFrame:
    """How far the fixed model's probabilities can be read as survival rates.

    Labelled training rows and batch rows are scored and grouped into ten
    equal-width probability bins ([0, 0.1), ..., [0.9, 1]); per source and bin:
    rows, mean predicted probability, observed survival rate and their gap.
    """
    model = fixed_classifier(spark, root)
    train = _scoring_rows(read_table(spark, root, "passengers")).select(
        F.lit("passengers").alias("source"), *[c for c in PASSENGER_INPUTS]
    )
    batches = _scoring_rows(read_table(spark, root, "passenger_batches")).select(
        F.lit("batches").alias("source"), *[c for c in PASSENGER_INPUTS]
    )
    rows = train.unionByName(batches).where(F.col("survived").isin(0, 1))
    s = training.scored(model, rows)
    b = F.least(F.floor(F.col("probability") * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)).cast("int")
    out = s.groupBy("source", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("survived").cast("double")).alias("observed_rate"),
    )
    return out.withColumn("gap", F.col("mean_probability") - F.col("observed_rate"))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    """The earlier 3 x 3 grid compared by mean held-out AUC over three stable folds."""
    per_fold = training.cross_validate(_passengers(spark, root), TRAINING, EARLIER_GRID)
    summary = training.summarize_cv(per_fold, EARLIER_GRID)
    chosen = training.best_setting(summary)
    rows = [(s.reg_param, s.max_iter, auc, s == chosen) for s, auc in summary]
    return spark.createDataFrame(rows, "reg_param double, max_iter int, cv_auc double, best boolean")


def cv_fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of every fold and setting of the current grid."""
    return training.cross_validate(_passengers(spark, root), TRAINING, CURRENT_GRID)


def tune(train: DataFrame, settings=CURRENT_GRID, extra_meta: dict | None = None, data_id: Row | None = None) -> Callable[[str, str], tuple[DataFrame, int]]:
    """Tune by 3-fold CV and refit the best setting on all training rows.

    Nothing is written yet: the returned function takes a model root and a run
    log, registers the model there as the next version and logs the run. So
    several models can be tuned side by side and still be numbered in order.
    ``data_id`` is the fingerprint of ``train``, if the caller has taken it already.
    """
    # Every fold, the last fit and its AUC read the rows several times; what they come from is read once.
    rows = training.training_rows(train)[0].select(*PASSENGER_INPUTS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary = training.summarize_cv(training.cross_validate(rows, TRAINING, settings), settings)
        model = training.fit_classifier(rows, TRAINING, training.best_setting(summary))
        train_auc = exact_auc(training.scored(model, rows), "survived", "probability").first().auc
    finally:
        rows.unpersist()
    tuned = Tuned(model, summary, train_auc, data_id or fingerprint(train).first(), extra_meta or {})

    def register(model_root: str, run_log_path: str) -> tuple[DataFrame, int]:
        # The version is marked complete last, so every complete version has its run in the log.
        version = model_store.begin_version(train.sparkSession, model_root, model, tuned.meta)
        run_log.append_run(train.sparkSession, run_log_path, tuned.run_id, tuned.params, tuned.metrics)
        model_store.finish_version(train.sparkSession, version)
        chosen = training.best_setting(summary)
        table = train.sparkSession.createDataFrame(
            [(s.reg_param, s.max_iter, auc, s == chosen, train_auc) for s, auc in summary],
            "reg_param double, max_iter int, cv_auc double, chosen boolean, train_auc double",
        )
        return table, version.number

    return register


class Tuned:
    """A tuned model with what its version and its run record about it."""

    def __init__(self, model: PipelineModel, summary: list[tuple[training.Setting, float | None]], train_auc: float, data_id: Row, extra_meta: dict):
        chosen, settings = training.best_setting(summary), [s for s, _ in summary]
        self.model, self.run_id = model, uuid.uuid4().hex
        self.metrics = {"cv_auc": dict(summary)[chosen], "auc": train_auc}
        self.meta = {
            "run_id": self.run_id,
            "experiment": EXPERIMENT,
            "fingerprint": data_id.fingerprint,
            "train_rows": data_id.n_rows,
            "reg_param": chosen.reg_param,
            "max_iter": chosen.max_iter,
            "cv_auc": self.metrics["cv_auc"],
            "train_auc": train_auc,
            **extra_meta,
        }
        self.params = {
            "regParam_grid": str(sorted({s.reg_param for s in settings})),
            "maxIter_grid": str(sorted({s.max_iter for s in settings})),
            "numFolds": 3,
            "best_regParam": chosen.reg_param,
            "best_maxIter": chosen.max_iter,
        }


def register_all(spark: SparkSession, tuned: Sequence[Tuned], model_root: str, run_log_path: str) -> list[int]:
    """Register the models as the next versions, in order, and log their runs; returns the version numbers.

    All models are written side by side. A version is marked complete last and
    after those before it, so every complete version has its run in the log.
    """
    first = model_store.next_number(spark, model_root)
    with ThreadPoolExecutor(WRITERS) as pool:
        begun = list(pool.map(lambda i: model_store.begin_version(spark, model_root, tuned[i].model, tuned[i].meta, first + i), range(len(tuned))))
    run_log.append_each(spark, run_log_path, [(t.run_id, t.params, t.metrics) for t in tuned])
    return [model_store.finish_version(spark, version).number for version in begun]


def tune_states(train: DataFrame, since: str, states: Sequence[int], settings=CURRENT_GRID) -> list[Tuned]:
    """Tune a model for every state of a growing training set, as ``tune`` does for one.

    The set as of a state is the rows of ``train`` whose ``since`` is not above it.
    """
    spark = train.sparkSession
    usable = training.training_rows(train)[0].select(since, *PASSENGER_INPUTS)
    # Rows are dealt out evenly: those of the first state take part in all fits.
    tasks = max(spark.sparkContext.defaultParallelism, -(-usable.count() // training.ROWS_PER_TASK))
    usable = usable.repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = snapshots.snapshot_rows(usable, since, TRAINING, "passenger_id", 3)
        summaries = snapshots.cross_validate_states(rows, states, TRAINING, settings)

        def fit(state: int) -> PipelineModel:
            return training.fit_classifier(usable.where(F.col(since) <= state), TRAINING, training.best_setting(summaries[state]))

        with ThreadPoolExecutor(WRITERS) as pool:
            models = list(pool.map(fit, states))
        aucs = snapshots.aucs_of(rows, [snapshots.scorer_of(m, v) for m, v in zip(models, states)], TRAINING)
    finally:
        usable.unpersist()
    ends = spark.createDataFrame([(v,) for v in states], "end int")
    ids = {r.end: r for r in growing_fingerprints(train, since, ends).collect()}  # one row per state
    return [Tuned(m, summaries[v], aucs.get(i), ids[v], {}) for i, (v, m) in enumerate(zip(states, models))]


def train_and_register(
    spark: SparkSession,
    train: DataFrame,
    model_root: str,
    run_log_path: str,
    quarantine_path: str | None = None,
    settings=CURRENT_GRID,
    extra_meta: dict | None = None,
    data_id: Row | None = None,
) -> tuple[DataFrame, int]:
    """Tune a model, register it as the next version and log the run.

    Returns the per-setting table ``(reg_param, max_iter, cv_auc, chosen, train_auc)``
    and the registered version number.
    """
    if quarantine_path:
        training.training_rows(train)[1].write.mode("append").parquet(quarantine_path)
    return tune(train, settings, extra_meta, data_id)(model_root, run_log_path)


def train_model(spark: SparkSession, root: str, model_root: str | None = None, out: str | None = None) -> DataFrame:
    """Tune, refit, register and log a model trained on the passengers.

    The model becomes the next version under ``model_root`` (by default
    ``out/models``), from where scoring jobs take it; ``out`` also gets the run
    log and the rows training cannot use.
    """
    out = out or new_job_dir(spark, "train_model")
    table, _ = train_and_register(
        spark, _passengers(spark, root), model_root or f"{out}/models", f"{out}/run_log", f"{out}/quarantine"
    )
    return table


def score_passengers(spark: SparkSession, test: DataFrame, model_root: str, out: str) -> DataFrame:
    """Score passengers with the newest complete model under ``model_root``, which must exist.

    Publishes ``scored`` and ``quarantine`` (rows without sibsp or parch) under
    ``out`` and returns the scored rows as written.
    """
    _, model, _ = model_store.load_version(spark, model_root)
    usable, bad = split_usable(conform(test))
    publish(bad, f"{out}/quarantine")
    s = training.scored(model, usable).select("passenger_id", "probability", "prediction")
    return publish(prediction_label(s, "prediction"), f"{out}/scored")


def score_table(spark: SparkSession, root: str, model_root: str | None = None, out: str | None = None) -> DataFrame:
    """Score the test passengers with the newest complete model version.

    With a ``model_root`` nothing is trained, and a root without a complete
    version raises. Without one there is no model yet, so the passengers'
    model is first trained and registered under ``out``.
    """
    out = out or new_job_dir(spark, "score_table")
    if model_root is None:
        model_root = f"{out}/models"
        train_model(spark, root, model_root, out=f"{out}/training")
    return score_passengers(spark, read_table(spark, root, "passengers_test"), model_root, out)


def score_unique_requests(spark: SparkSession, root: str) -> DataFrame:
    """One prediction per scoring request (earliest arrival), invalid requests unscored.

    Every request goes through the model in one pass: invalid ones get
    placeholder counts so the vector can be assembled, and their outputs are
    set to NULL afterwards, so no join back to the requests is needed.
    """
    model = fixed_classifier(spark, root)
    requests = read_table(spark, root, "score_requests").select("request_id", "client_id", "sent_at", "received_at", "body")
    typed = conform(typed_requests(dedupe_first_arrival(requests)))
    placeholder = typed.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ("sibsp", "parch")})
    s = training.scored(model, placeholder)
    valid = F.col("valid")
    prediction = F.when(valid, F.col("prediction"))
    return s.select(
        "request_id",
        "client_id",
        "valid",
        F.when(valid, F.col("probability")).alias("probability"),
        prediction.alias("prediction"),
        F.when(prediction == 1, F.lit(POSITIVE_LABEL)).when(prediction.isNotNull(), F.lit(NEGATIVE_LABEL)).alias("prediction_label"),
    )
