"""Whose prediction changes when a retrained model replaces the one served so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import training
from tidemark.operators.features import conform, split_usable
from tidemark.plans.lifecycle import merge_batches_once
from tidemark.plans.model_jobs import train_and_register, train_model
from tidemark.session import new_job_dir
from tidemark.sources import model_store
from tidemark.sources.published import publish
from tidemark.sources.tables import read_table


def compare_newest(spark: SparkSession, test: DataFrame, model_root: str, out: str) -> DataFrame:
    """Score passengers with the newest complete version and the one before it, in one pass.

    Trains nothing; raises unless ``model_root`` holds two complete versions.
    The compared rows replace those published under ``out`` before.
    """
    newest, new_model, _ = model_store.load_version(spark, model_root)
    _, old_model, _ = model_store.load_version(spark, model_root, newest - 1)
    rows, _ = split_usable(conform(test))
    old = training.scored(old_model, rows).withColumnsRenamed({"probability": "probability_old", "prediction": "prediction_old"})
    both = training.scored(new_model, old).withColumnsRenamed({"probability": "probability_new", "prediction": "prediction_new"})
    changed = (F.col("prediction_old") != F.col("prediction_new")).alias("changed")
    columns = ["passenger_id", "probability_old", "prediction_old", "probability_new", "prediction_new"]
    return publish(both.select(*columns, changed), out)


def compare_model_versions(spark: SparkSession, root: str, model_root: str | None = None, out: str | None = None) -> DataFrame:
    """Train on the passengers, then on everything merged, and compare both models on the test passengers."""
    work = new_job_dir(spark, "compare_model_versions")
    model_root = model_root or f"{work}/models"
    train_model(spark, root, model_root, out=work)
    merged = conform(merge_batches_once(spark, root).drop("batch_id"))
    train_and_register(spark, merged, model_root, f"{work}/run_log")
    return compare_newest(spark, read_table(spark, root, "passengers_test"), model_root, out or f"{work}/compared")
