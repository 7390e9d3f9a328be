"""Streaming jobs over the scoring-request log.

Each job reads ``score_requests`` as a stream, runs it to the end of the
available data with a checkpoint and returns the final result read back from
its sinks, which does not depend on the order in which rows arrive. Sinks and checkpoints live in ``out``, by default a fresh
folder of the shared checkpoint directory; calling a job again with the same
``out`` continues the stream from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.values import utc_date
from tidemark.operators import drift, training
from tidemark.operators.cleaning import prediction_label
from tidemark.operators.features import conform
from tidemark.plans.drift_reports import drift_sql, long_sql
from tidemark.plans.request_reports import DEDUPE_REQUESTS_SQL, TYPED_COLUMNS, TYPED_REQUESTS_SQL, typed_requests
from tidemark.session import new_job_dir
from tidemark.sources import model_store
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.sinks import epoch_writer, read_output, run_to_end

REQUEST_COLUMNS = ["request_id", "client_id", "received_at"]


def _typed_stream(spark: SparkSession, root: str) -> DataFrame:
    return typed_requests(stream_table(spark, root, "score_requests"))


def ingest_requests_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed requests with validation errors; valid and rejected rows in separate sinks, exactly once."""
    out = out or new_job_dir(spark, "ingest_requests_stream")
    cols = [*REQUEST_COLUMNS, "valid", "errors", *TYPED_COLUMNS]
    stream = _typed_stream(spark, root).select(*cols)
    writer = epoch_writer(
        out, {"valid": lambda b: b.where("valid"), "quarantine": lambda b: b.where("NOT valid")}
    )
    run_to_end(lambda: stream.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    schema = stream.schema
    valid = read_output(spark, out, "valid", schema)
    rejected = read_output(spark, out, "quarantine", schema)
    return valid.unionByName(rejected).select(*cols)


def score_stream(spark: SparkSession, root: str, model_root: str | None = None, out: str | None = None) -> DataFrame:
    """Score valid requests with the newest complete model; invalid ones go to quarantine.

    The model is resolved once, when the query starts. Without a model root
    one is trained and registered from the passengers first.
    """
    out = out or new_job_dir(spark, "score_stream")
    if model_root is None:
        from tidemark.plans.model_jobs import train_and_register

        model_root = f"{out}/models"
        train_and_register(spark, conform(read_table(spark, root, "passengers")), model_root, f"{out}/run_log")
    _, model, _ = model_store.load_version(spark, model_root)
    typed = _typed_stream(spark, root).select(*REQUEST_COLUMNS, "valid", "errors", *TYPED_COLUMNS)

    def score_valid(batch: DataFrame) -> DataFrame:
        s = training.scored(model, conform(batch.where("valid")))
        return prediction_label(s.select(*REQUEST_COLUMNS, "probability", "prediction"), "prediction")

    writer = epoch_writer(
        out,
        {
            "scored": score_valid,
            "quarantine": lambda b: b.where("NOT valid").select(*REQUEST_COLUMNS, "errors"),
        },
    )
    run_to_end(lambda: typed.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    result_schema = "request_id bigint, client_id bigint, received_at timestamp, probability double, prediction int, prediction_label string"
    return read_output(spark, out, "scored", result_schema).drop("epoch")


def dedupe_requests_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The earliest arrival of every request_id, in whatever order and batches the rows come.

    Each micro-batch writes its earliest row per request; the earliest of those is
    taken on reading, so nothing is held in streaming state.
    """
    out = out or new_job_dir(spark, "dedupe_requests_stream")
    cols = ["request_id", "client_id", "sent_at", "received_at", "body"]
    row = F.struct("received_at", "sent_at", "client_id", "body")
    earliest = lambda rows: rows.groupBy("request_id").agg(F.min(row).alias("row")).select("request_id", "row.*")
    stream = stream_table(spark, root, "score_requests").select(*cols)
    writer = epoch_writer(out, {"firsts": earliest})
    run_to_end(lambda: stream.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    return earliest(read_output(spark, out, "firsts", stream.schema)).select(*cols)


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Counts of all epochs, added up."""
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def request_counts_windowed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Requests per UTC hour of sending; rows received an hour or more after their window closed are late.

    Whether a row is late depends on the row alone, so each micro-batch writes
    partial counts and the sum does not depend on the order of arrival.
    """
    out = out or new_job_dir(spark, "request_counts_windowed")
    rows = stream_table(spark, root, "score_requests").where(F.col("sent_at").isNotNull())
    w = F.window("sent_at", "1 hour")
    tagged = rows.select("request_id", "received_at", w.alias("w")).select(
        F.col("w.start").alias("window_start"),
        "request_id",
        (F.col("received_at") >= F.col("w.end") + F.expr("INTERVAL 1 HOUR")).alias("late"),
    )
    keys = ["window_start", "late", "request_id"]
    writer = epoch_writer(out, {"counts": lambda b: b.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))})
    run_to_end(lambda: tagged.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    counts = read_output(spark, out, "counts", "window_start timestamp, late boolean, request_id bigint, n bigint")
    on_time = ~F.col("late")
    return _summed(counts, *keys).groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(on_time, F.col("n"))), F.lit(0)).alias("n_rows"),
        F.count(F.when(on_time, F.lit(1))).alias("n_requests"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("n_late"),
    )


def rejected_request_reasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected requests per UTC day of receipt and failing field, with distinct clients."""
    out = out or new_job_dir(spark, "rejected_request_reasons")
    rejected = _typed_stream(spark, root).where(~F.col("valid"))
    reasons = rejected.select(utc_date("received_at").alias("day"), "client_id", F.explode("errors").alias("field"))
    keys = ["day", "field", "client_id"]
    writer = epoch_writer(out, {"counts": lambda b: b.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))})
    run_to_end(lambda: reasons.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    counts = read_output(spark, out, "counts", "day date, field string, client_id bigint, n bigint")
    return _summed(counts, *keys).groupBy("day", "field").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_clients")
    )


def request_drift_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per UTC day of sending, drift of valid request ages from the training passengers' ages.

    Rows received more than 24 hours after sending are late: they go to a side
    sink and are not used. Each micro-batch writes its age counts; the distances
    are computed from their sums.
    """
    out = out or new_job_dir(spark, "request_drift_daily")
    typed = _typed_stream(spark, root).where(F.col("valid") & F.col("sent_at").isNotNull())
    late = F.col("received_at") > F.col("sent_at") + F.expr("INTERVAL 24 HOURS")
    rows = typed.select("request_id", "sent_at", "received_at", "age", late.alias("late"))
    day = utc_date("sent_at").alias("day")
    writer = epoch_writer(
        out,
        {
            "counts": lambda b: b.where("NOT late").groupBy(day, "age").agg(F.count(F.lit(1)).alias("n")),
            "late": lambda b: b.where("late").select("request_id", "sent_at", "received_at"),
        },
    )
    run_to_end(lambda: rows.writeStream.foreachBatch(writer), f"{out}/checkpoint")
    counts = _summed(read_output(spark, out, "counts", "day date, age double, n bigint"), "day", "age")
    new = counts.select("day", F.lit("age").alias("column"), F.col("age").alias("x"), F.col("n").alias("w"))
    base = drift.long_values(read_table(spark, root, "passengers"), ["age"])
    verdicts = drift.drift_against_base(base, new, ["day"])
    return verdicts.select("day", "n_new", "js_distance", "drifted")


# Reference SQL: each stream's final result equals these batch statements.
INGEST_REQUESTS_STREAM_SQL = f"""
SELECT request_id, client_id, received_at, len(errors) = 0 AS valid, errors,
       CASE WHEN len(errors) = 0 THEN pclass END AS pclass, CASE WHEN len(errors) = 0 THEN sex END AS sex,
       CASE WHEN len(errors) = 0 THEN age END AS age, CASE WHEN len(errors) = 0 THEN sibsp END AS sibsp,
       CASE WHEN len(errors) = 0 THEN parch END AS parch, CASE WHEN len(errors) = 0 THEN fare END AS fare,
       CASE WHEN len(errors) = 0 THEN embarked END AS embarked, CASE WHEN len(errors) = 0 THEN is_alone END AS is_alone
FROM ({TYPED_REQUESTS_SQL})
"""
DEDUPE_REQUESTS_STREAM_SQL = DEDUPE_REQUESTS_SQL
REJECTED_REQUEST_REASONS_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, field, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients
FROM (SELECT received_at, client_id, unnest(errors) AS field FROM ({TYPED_REQUESTS_SQL}) WHERE len(errors) > 0)
GROUP BY ALL
"""
REQUEST_COUNTS_WINDOWED_SQL = """
WITH t AS (
  SELECT request_id, received_at, date_trunc('hour', sent_at) AS window_start,
         received_at >= date_trunc('hour', sent_at) + INTERVAL 2 HOUR AS late
  FROM score_requests WHERE sent_at IS NOT NULL
)
SELECT window_start, count(*) FILTER (WHERE NOT late) AS n_rows,
       count(DISTINCT request_id) FILTER (WHERE NOT late) AS n_requests, count(*) FILTER (WHERE late) AS n_late
FROM t GROUP BY window_start
"""
REQUEST_DRIFT_DAILY_SQL = (
    "SELECT day, n_new, js_distance, drifted FROM ("
    + drift_sql(
        "SELECT d.day, p.\"column\", p.x FROM (" + long_sql("passengers", ["age"]) + ") p, "
        "(SELECT DISTINCT CAST(sent_at AS DATE) AS day FROM used) d",
        "SELECT CAST(sent_at AS DATE) AS day, 'age' AS \"column\", age AS x FROM used",
        "day",
    ).replace(
        "WITH base AS",
        f"""WITH used AS (
  SELECT * FROM ({TYPED_REQUESTS_SQL})
  WHERE len(errors) = 0 AND sent_at IS NOT NULL AND received_at <= sent_at + INTERVAL 24 HOUR
),
base AS""",
        1,
    )
    + ")"
)
