"""Passenger cleaning, imputation and profiling jobs against their SQL, plus golden cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql
from tidemark.operators import cleaning
from tidemark.plans import passenger_reports as reports

WITH_SQL = [
    "fill_constant",
    "zero_sum_flag",
    "drop_missing",
    "group_count",
    "top_by_count",
    "append_batch",
    "project_features",
    "impute_mode",
    "impute_mean",
    "index_categories",
    "assemble_vector",
    "batch_inventory",
    "label_rate_by_batch",
    "fold_assignment",
    "batch_profile",
    "unseen_categories",
    "validate_training_rows",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_jobs_match_sql(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["top_by_count", "index_categories", "batch_inventory", "unseen_categories"])
def test_jobs_match_sql_on_odd_rows(spark, data_dir, name):
    root = data_dir.rstrip("/") + "/odd"
    df = getattr(reports, name)(spark, root)
    assert_matches_sql(df, root, getattr(reports, name.upper() + "_SQL"))


def test_mode_ties_go_to_smallest_string_and_nulls_are_ignored(spark):
    df = spark.createDataFrame([("S",), ("C",), (None,), (None,), (None,), ("C",), ("S",)], "embarked string")
    rows = cleaning.top_by_count(df, ["embarked"]).collect()
    assert [(r.value, r.n) for r in rows] == [("C", 2)]


def test_codes_put_10_before_2_on_ties(spark):
    df = spark.createDataFrame([("10",), ("2",), ("2",), ("10",), (None,), ("b",)], "c string")
    got = {(r.value, r.code, r.n) for r in cleaning.category_codes(df, ["c"]).collect()}
    assert got == {("10", 0, 2), ("2", 1, 2), ("b", 2, 1), (None, 3, 1)}


def test_zero_sum_flag_never_null(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (None, 0), (0, None)], "a int, b int")
    got = [r.f for r in df.select(cleaning.zero_sum_flag("a", "b").alias("f")).collect()]
    assert got == [1, 0, 0, 0]


def test_age_quantiles_lie_within_rank_error(spark, sf01):
    got = {r.batch_id: r for r in reports.age_quantiles_approx(spark, sf01).collect()}
    ages = (
        spark.read.parquet(f"{sf01}/passenger_batches.parquet")
        .where(F.col("age").isNotNull() & ~F.isnan("age"))
        .select("batch_id", "age")
        .toPandas()
    )
    for batch_id, grp in ages.groupby("batch_id"):
        values = sorted(grp.age.tolist())
        n = len(values)
        row = got[batch_id]
        assert row.n == n
        qs = [row.q10, row.q25, row.q50, row.q75, row.q90]
        assert qs == sorted(qs)
        for f, q in zip(reports.QUANTILE_LEVELS, qs):
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= f * n <= hi + 0.01 * n
