"""Regressions fitted together: the same minimum as one by one, in few jobs."""

import numpy as np
import pytest
from tidemark.plans import model_quality


def _rows(spark, fold, label, x):
    data = [(int(k), int(y), *[v.tolist()] * 3) for k, y, v in zip(fold, label, x)]
    return spark.createDataFrame(data, "fold int, label int, x0 array<double>, x1 array<double>, x2 array<double>").repartition(5)


def test_candidates_are_compared_in_few_jobs(spark, sf001):
    # Every task of every job reports to the driver, so passes over the rows must not add up with the fits.
    spark.sparkContext.setJobGroup("candidates", "candidate features")
    try:
        model_quality.candidate_feature_gain(spark, sf001).collect()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("candidates")) < 150
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
