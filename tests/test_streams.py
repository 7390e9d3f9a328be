"""Streams: final results equal the batch statements, across stops and restarts."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql
from tidemark.session import checkpoint_root
from tidemark.streaming import requests as streams


@pytest.mark.parametrize(
    "name",
    [
        "ingest_requests_stream",
        "dedupe_requests_stream",
        "rejected_request_reasons",
        "request_counts_windowed",
        "request_drift_daily",
    ],
)
def test_streams_match_batch_sql(spark, sf001, name):
    df = getattr(streams, name)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(streams, name.upper() + "_SQL"))


def _split_table(spark, src, parts):
    """A copy of the tables where score_requests is a folder, filled part by part."""
    root = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex}"
    requests = spark.read.parquet(f"{src}/score_requests.parquet")
    for t in ("passengers",):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    ordered = requests.withColumn("_part", F.when(F.col("received_at") < F.lit("2026-04-01").cast("timestamp"), 0).otherwise(1))

    def add(i):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(
            f"{root}/score_requests.parquet"
        )

    return root, add


@pytest.mark.parametrize("name", ["ingest_requests_stream", "dedupe_requests_stream", "request_counts_windowed"])
def test_restart_with_new_data_neither_loses_nor_repeats(spark, sf001, name):
    root, add = _split_table(spark, sf001, 2)
    out = f"{checkpoint_root(spark)}/test-out-{uuid.uuid4().hex}"
    add(0)
    first = getattr(streams, name)(spark, root, out=out)
    assert first.count() > 0
    add(1)
    final = getattr(streams, name)(spark, root, out=out)
    assert_matches_sql(final, root, getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["dedupe_requests_stream", "rejected_request_reasons", "request_counts_windowed", "request_drift_daily"])
def test_order_of_arrival_does_not_matter(spark, sf001, name):
    root, add = _split_table(spark, sf001, 2)
    out = f"{checkpoint_root(spark)}/test-out-{uuid.uuid4().hex}"
    for newest_first in (1, 0):
        add(newest_first)
        final = getattr(streams, name)(spark, root, out=out)
    assert_matches_sql(final, root, getattr(streams, name.upper() + "_SQL"))
