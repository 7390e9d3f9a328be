"""Telling drift from chance, taking a batch back out, and the tree model."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pytest
from plain_model import auc
from tidemark.plans import model_quality
from tidemark.session import checkpoint_root


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex}"


def _distance(a, b, edges):
    p, q = (np.histogram(x, edges)[0] / len(x) for x in (a, b))
    m = (p + q) / 2
    return np.sqrt(max(0.0, sum(0.5 * (x[x > 0] * np.log(x[x > 0] / m[x > 0])).sum() for x in (p, q))))


def _decisions(df):
    return {r.batch_id: (r.seq, r.n_base, r.n_new, r.js_distance, r.drifted, r.rows_after) for r in df.collect()}


def test_trees_need_neither_both_classes_nor_few_categories(spark, sf001, tmp_path):
    # Made-up rows: everyone survived, and each has a port of their own.
    people = pd.read_parquet(f"{sf001}/passengers.parquet")
    people = people[people.sibsp.notna() & people.parch.notna()].assign(survived=1)
    people["survived"] = people.survived.astype("int32")
    people["embarked"] = [f"port {i}" for i in range(len(people))]
    people.to_parquet(tmp_path / "passengers.parquet", index=False)
    got = model_quality.compare_tree_model(spark, str(tmp_path), _dir(spark, "one-class")).toPandas()
    assert len(got) == len(people) and got.p_trees.gt(0.99).all()
