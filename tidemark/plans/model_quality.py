"""Where the survival model does well, why it scores as it does, and what would improve it.

All jobs judge the fixed model (``model_jobs.fixed_classifier``): the 7-feature
recipe with a converged logistic regression.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import metrics, training
from tidemark.operators.features import TRAINING, conform, split_usable
from tidemark.operators.travel_party import party_sizes, with_travel_party
from tidemark.plans.model_jobs import FIXED_SETTING, fixed_classifier
from tidemark.session import materialize, new_job_dir
from tidemark.sources import run_log
from tidemark.sources.tables import read_table

SEGMENT_COLUMNS = ("sex", "embarked", "pclass")

# The base recipe plus one feature each: as it is, mean-filled, or as a category code.
CANDIDATES = {
    "none": TRAINING,
    "is_alone": replace(TRAINING, features=TRAINING.features + ("is_alone",), alone_flag=True),
    "title": replace(TRAINING, features=TRAINING.features + ("title_index",), category_cols=TRAINING.category_cols + ("title",)),
    "deck": replace(TRAINING, features=TRAINING.features + ("deck_index",), category_cols=TRAINING.category_cols + ("deck",)),
    "party_size": replace(TRAINING, features=TRAINING.features + ("party_size",)),
    "fare_per_person": replace(
        TRAINING, features=TRAINING.features + ("fare_per_person_imputed",), mean_cols=TRAINING.mean_cols + ("fare_per_person",)
    ),
}


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "passengers").where(F.col("survived").isin(0, 1))


def evaluate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Held-out quality of the model for each sex, port and travel class.

    Each row is scored by the model fitted on the folds it is not in; the rows
    of all folds are then grouped together.
    """
    held_out = training.out_of_fold(_labelled(spark, root), TRAINING, FIXED_SETTING, training.CONVERGED_TOL)
    return metrics.quality_by_segment(held_out, "survived", "probability", SEGMENT_COLUMNS)


def explain_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each test passenger's score split into what every feature adds to the average training passenger's."""
    model = fixed_classifier(spark, root)
    train, _ = training.training_rows(read_table(spark, root, "passengers"))
    test, _ = split_usable(conform(read_table(spark, root, "passengers_test")))
    return training.contributions(model, TRAINING, train, test, ["passenger_id"])


def candidate_feature_gain(spark: SparkSession, root: str) -> DataFrame:
    """Held-out AUC of the model with each feature it ignores, against the model as it is."""
    passengers = read_table(spark, root, "passengers")
    sizes = party_sizes(passengers, read_table(spark, root, "passengers_test"))
    rows = with_travel_party(_labelled(spark, root), sizes)
    aucs = materialize(training.compare_recipes(rows, CANDIDATES, FIXED_SETTING.reg_param))
    base = aucs.where(F.col("recipe") == "none").select("cv_auc").scalar()
    return aucs.select(F.col("recipe").alias("candidate"), "cv_auc", (F.col("cv_auc") - base).alias("gain"))


def compare_tree_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each labelled passenger's held-out probability under the regression in use and under a random forest.

    Both use the same features and folds. Their held-out AUCs, the mean over the
    folds, are appended to the run log under ``out``.
    """
    out = out or new_job_dir(spark, "compare_tree_model")
    fits = {
        "p_logistic": lambda rows: training.fit_classifier(rows, TRAINING, FIXED_SETTING, training.CONVERGED_TOL),
        "p_trees": lambda rows: training.fit_trees(rows, TRAINING),
    }
    held_out = materialize(training.compare_classifiers(_labelled(spark, root), fits))
    per_fold = held_out.unpivot(["survived", "fold"], list(fits), "classifier", "p")
    aucs = metrics.exact_auc(per_fold, "survived", "p", ["classifier", "fold"]).groupBy("classifier").agg(F.avg("auc").alias("auc"))
    found = {f"cv_auc_{r.classifier.removeprefix('p_')}": r.auc for r in aucs.collect()}  # one row per classifier
    run_log.append_run(spark, f"{out}/run_log", uuid.uuid4().hex, {"numFolds": 3}, found)
    return held_out
