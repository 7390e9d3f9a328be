"""Drift: binning at edges, golden distances, and whole-table reports against SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql

from tidemark.operators import drift
from tidemark.plans import drift_reports as reports


def _sample(spark, values, group=None):
    rows = [(group, float(v) if v is not None else None) for v in values]
    df = spark.createDataFrame(rows, "g string, x double")
    return df.select("g", F.lit("c").alias("column"), "x")


def _distance(spark, base, new):
    out = drift.drift_verdicts(_sample(spark, base).drop("g"), _sample(spark, new).drop("g")).collect()
    return out[0]


@pytest.mark.parametrize(
    "base,new,expected",
    [
        ([1, 2, 3], [1, 2, 3], 0.0),
        ([0, 1], [48, 49], 0.832555),
        ([0, 0, 49, 49], [0, 49, 49, 49], 0.183908),
        ([0, 48], [0, 49], 0.0),
        ([5, 5], [5], 0.0),
        ([1, 2, 3, None], [1, 2, 3, float("nan")], 0.0),
    ],
)
def test_golden_distances(spark, base, new, expected):
    row = _distance(spark, base, new)
    assert row.js_distance == pytest.approx(expected, abs=1e-6)
    assert row.drifted == (expected > 0.1)


def test_empty_side_gives_null_and_no_drift(spark):
    row = _distance(spark, [1, 2], [None])
    assert row.js_distance is None
    assert row.drifted is False
    assert (row.n_base, row.n_new) == (2, 0)


def test_distance_is_symmetric_and_bounded(spark):
    a = [0.5 * i for i in range(40)]
    b = [3 + 0.7 * i for i in range(25)]
    ab = _distance(spark, a, b).js_distance
    ba = _distance(spark, b, a).js_distance
    assert ab == pytest.approx(ba, abs=1e-12)
    assert 0 <= ab <= math.sqrt(math.log(2)) + 1e-12


@pytest.mark.parametrize("lo,hi", [(0.42, 80.0), (0.0, 4.9), (0.0, 0.1)])
def test_bins_match_numpy_at_edges(spark, lo, hi):
    edges = np.linspace(lo, hi, 50)
    values = list(edges) + [np.nextafter(e, -np.inf) for e in edges if e > lo]
    values += [round(k * 0.01, 2) for k in range(int(hi * 100) + 1) if lo <= k * 0.01 <= hi]
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = (
        df.select(drift.bin_index(F.col("x"), F.lit(lo), F.lit(hi)).alias("b"))
        .groupBy("b")
        .count()
        .collect()
    )
    counts = np.zeros(49, dtype=int)
    for r in got:
        counts[r.b] += r["count"]
    want, _ = np.histogram(values, bins=edges)
    assert counts.tolist() == want.tolist()


def test_against_base_equals_grouped_pairs(spark):
    base = _sample(spark, [1, 2, 2, 3, 7.5, 10, None]).drop("g")
    rows = [("a", 1.0), ("a", 4.0), ("b", 2.0), ("b", 2.0), ("b", 30.0), ("c", None), ("d", -1.0), ("d", -1.0)]
    new = spark.createDataFrame(rows, "g string, x double").select("g", F.lit("c").alias("column"), "x")
    fast = {r.g: r for r in drift.drift_against_base(base, new, ["g"]).collect()}
    for g in ["a", "b", "c", "d"]:
        one = new.where(F.col("g") == g).drop("g")
        slow = drift.drift_verdicts(base, one).collect()[0]
        assert fast[g].n_new == slow.n_new
        if slow.js_distance is None:
            assert fast[g].js_distance is None
        else:
            assert fast[g].js_distance == pytest.approx(slow.js_distance, abs=1e-12)


@pytest.mark.parametrize(
    "name",
    [
        "shared_range",
        "bin_edges",
        "histogram",
        "normalize_histogram",
        "js_distance",
        "drift_check",
        "detect_drift",
        "drift_all_columns",
        "drift_by_class",
        "drift_by_batch",
        "feature_drift_by_batch",
    ],
)
def test_reports_match_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(reports, name.upper() + "_SQL"))
