"""Snapshots, merging batches once, and the drift-gated retraining loop."""

from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import Row

from tidemark.operators import drift, training
from tidemark.operators.features import TRAINING, conform
from tidemark.plans import model_jobs
from tidemark.session import checkpoint_root


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex}"


def _js_verdict(base_ages, new_ages, bins=49, threshold=0.1):
    """(n_base, n_new, distance, drifted) by NumPy: explicit edges, last bin closed."""
    b = base_ages[np.isfinite(base_ages)]
    n = new_ages[np.isfinite(new_ages)]
    if len(b) == 0 or len(n) == 0:
        return len(b), len(n), None, False
    lo, hi = min(b.min(), n.min()), max(b.max(), n.max())
    step = (hi - lo) / bins
    edges = np.array([lo + i * step for i in range(bins)] + [hi])
    p = np.histogram(b, edges)[0] / len(b)
    q = np.histogram(n, edges)[0] / len(n)
    m = (p + q) / 2

    def kl(a):
        return np.sum(np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / np.where(m > 0, m, 1)), 0.0))

    d = float(np.sqrt(max(0.5 * kl(p) + 0.5 * kl(q), 0.0)))
    return len(b), len(n), d, d > threshold


def test_batches_within_the_range_are_judged_in_one_pass(spark, monkeypatch):
    # Made-up ages: batches 2, 4 and 6 hold only old people, batch 5 reaches beyond the range.
    rng = np.random.default_rng(3)
    ages = {s: rng.uniform(50, 80, 200) if s in (2, 4, 6) else rng.uniform(0, 80, 200) for s in range(1, 8)}
    ages[5] = np.append(ages[5], 95.0)
    base = np.append(rng.uniform(0, 80, 400), [0.0, 80.0])
    rows = [(s, float(x), 1) for s, xs in ages.items() for x in xs]
    calls, compare = [], drift.counts_against_base
    monkeypatch.setattr(drift, "counts_against_base", lambda *a: calls.append(1) or compare(*a))
    got = drift.verdicts_in_order(
        spark.createDataFrame([(float(x), 1) for x in base], "x double, w long"), spark.createDataFrame(rows, "seq int, x double, w long")
    )
    for seq, n_base, n_new, distance, drifted in got:
        want = _js_verdict(base, ages[seq])
        assert (n_base, n_new, drifted) == (want[0], want[1], want[3])
        assert distance == pytest.approx(want[2], abs=1e-12)
        base = np.concatenate([base, ages[seq]]) if drifted else base
    assert [r[0] for r in got] == list(range(1, 8)) and got[1][4]
    assert len(calls) == 1  # only batch 5 needs its values


def test_tuning_reads_the_training_set_once(spark, sf001):
    people = conform(spark.read.parquet(f"{sf001}/passengers.parquet")).select(*model_jobs.PASSENGER_INPUTS).limit(400)
    rows = [r.asDict() for r in people.collect()]
    # Made up for the test: people without a number or a label, and some who are listed twice.
    rows += [r | {"passenger_id": None} for r in rows[:20]] + [r | {"survived": None} for r in rows[20:40]] + rows[40:80]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return tuple(row[c] for c in model_jobs.PASSENGER_INPUTS)

    training_set = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), people.schema)
    settings, work = training.grid([0.1], [5, 10]), _dir(spark, "read-once")
    table, _ = model_jobs.train_and_register(spark, training_set, f"{work}/models", f"{work}/log", settings=settings, data_id=Row(n_rows=len(rows), fingerprint="known"))
    assert read.value == len(rows)
    want = training.summarize_cv(training.cross_validate(training_set, TRAINING, settings), settings)
    assert [r.cv_auc for r in table.orderBy("max_iter").collect()] == pytest.approx([auc for _, auc in want], abs=1e-12)
