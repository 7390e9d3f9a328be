"""Reconciled training tables, travel parties, serving history and the upload cycle."""

from __future__ import annotations

import datetime
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F
from table_checks import normalise

from tidemark.operators.intervals import join_intervals
from tidemark.operators.travel_party import deck, title
from tidemark.plans import drift_reports, serving_history
from tidemark.session import checkpoint_root
from tidemark.sources import csv_files
from tidemark.sources.tables import read_table


def _dir(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex}"


def test_points_meet_only_their_intervals(spark):
    points = spark.createDataFrame([(t,) for t in (-5, 0, 9, 10, 99, 100, 250, None)], "t long")
    spans = spark.createDataFrame([("a", 0, 10), ("b", 10, 250), ("empty", 5, 5), ("open", None, 7), ("before", -20, 0)], "name string, begin long, end long")
    got = {(r.t, r.name) for r in join_intervals(points, "t", spans, "begin", "end", cell=20).collect()}
    assert got == {(-5, "before"), (0, "a"), (9, "a"), (10, "b"), (99, "b"), (100, "b")}


def test_serving_history_counts_a_retried_request_once_per_version(spark):
    at = lambda day, hour=0: datetime.datetime(2026, 1, day, hour)
    # Made-up log: request 1 is retried while version 2 is newest, and again under version 5.
    requests = spark.createDataFrame(
        [(1, at(1), False), (1, at(3), True), (1, at(6), True), (1, at(9), True), (2, at(4), False), (3, at(9, 1), False)],
        "request_id long, received_at timestamp, invalid boolean",
    )
    versions = spark.createDataFrame(
        [("m", 2, "r2", "READY", at(3)), ("m", 1, "r1", "READY", at(4)), ("m", 9, "r9", "FAILED_REGISTRATION", at(4)), ("m", 5, "r5", "READY", at(9)),
         ("m", 4, "r4", "READY", at(9)), ("other", 1, "o1", "READY", at(5)), ("idle", 1, "i1", "PENDING_REGISTRATION", at(1)), ("late", 3, "l3", "READY", at(30))],
        "model_name string, version long, run_id string, status string, created_at timestamp",
    )
    micros = [r[0] for r in requests.select(F.unix_micros("received_at")).collect()]
    rows = serving_history.serving_history(requests, versions, min(micros), max(micros)).collect()
    got = {(r.model_name, r.version): (r.run_id, r.n_rows, r.n_requests, r.n_invalid) for r in rows}
    assert got == {
        ("m", None): (None, 1, 1, 0), ("m", 2): ("r2", 3, 2, 2), ("m", 5): ("r5", 2, 2, 1),
        ("other", None): (None, 3, 2, 1), ("other", 1): ("o1", 3, 2, 2), ("late", None): (None, 6, 3, 3),
    }
    assert serving_history.serving_history(requests.limit(0), versions, None, None).count() == 0


def test_title_and_deck_of_odd_text(spark):
    rows = [
        ("Doe, Mr. John", "Mr"), ("Doe,  the Countess . X", "the Countess"), ("Doe Mr. John", None), ("Doe, Mr John", None), ("Doe, . J", None),
        ("A. B, Dr. C, Mr. D", "Dr"), ("Ünal, Señor. Ø", "Señor"), ("Doe,\nMrs. A", "\nMrs"),
    ]
    df = spark.createDataFrame(rows, "name string, want string")
    assert df.where(~title(F.col("name")).eqNullSafe(F.col("want"))).count() == 0
    cabins = spark.createDataFrame([("C85", "C"), ("  b57 B59", "b"), ("", None), ("   ", None), (None, None), ("Ä1", "Ä")], "cabin string, want string")
    assert cabins.where(~deck(F.col("cabin")).eqNullSafe(F.col("want"))).count() == 0


def test_jobs_read_csv_files_where_there_is_no_parquet(spark, sf001, tmp_path):
    header = {"passenger_id": "PassengerId", "sibsp": "SibSp"}
    people = pd.read_parquet(f"{sf001}/passengers.parquet")
    people = people.assign(**{c: people[c].astype("Int64") for c in ("survived", "pclass", "sibsp", "parch")})
    people.rename(columns=header).to_csv(tmp_path / "passengers.csv", index=False, na_rep="")
    new = pd.read_parquet(f"{sf001}/passenger_batches.parquet").drop(columns=["batch_id", "received_at"])
    new.to_csv(tmp_path / "passenger_batches.csv", index=False)
    from_csv = read_table(spark, str(tmp_path), "passengers")
    assert set(from_csv.columns) == set(csv_files.PASSENGER_FIELDS)
    given = read_table(spark, sf001, "passengers").select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in csv_files.PASSENGER_FIELDS.items()])
    assert normalise(from_csv.toPandas()) == normalise(given.toPandas())  # a CSV file cannot tell empty text from NULL
    assert normalise(drift_reports.detect_drift(spark, str(tmp_path)).toPandas()) == normalise(drift_reports.detect_drift(spark, sf001).toPandas())
    assert read_table(spark, str(tmp_path), "passenger_batches").select("batch_id", "received_at").distinct().count() == 1
