"""What each model version served: the request log set against the model registry.

The times at which any model got a new newest version cut the log into slices.
Every request is put into its slice once, whatever the number of models, and
slices are then added up per version. A request that was retried in several
slices is remembered with the slice it was last seen in, so that it counts once
for a version that was newest in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.records import with_record
from tidemark.functions.values import utc_date
from tidemark.operators.intervals import join_intervals
from tidemark.plans.request_reports import TYPED_REQUESTS_SQL
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def newest_versions(versions: DataFrame) -> DataFrame:
    """Ready versions that were higher than all ready ones before them, with the time ``since`` (microseconds).

    A version created later than a higher one never became the newest. The
    highest version so far is carried from day to day, so that only one day's
    versions of a model are sorted together.
    """
    ready = versions.where(F.col("status") == "READY").select(
        "model_name", "version", "run_id", F.unix_micros("created_at").alias("since"), utc_date("created_at").alias("day")
    )
    days = Window.partitionBy("model_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = ready.groupBy("model_name", "day").agg(F.max("version").alias("top")).select(
        "model_name", "day", F.max("top").over(days).alias("carried")
    )
    today = Window.partitionBy("model_name", "day").orderBy("since", F.col("version").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest("carried", F.max("version").over(today))
    ranked = ready.join(carried, ["model_name", "day"]).select("model_name", "version", "run_id", "since", before.alias("before"))
    return ranked.where(F.col("before").isNull() | (F.col("version") > F.col("before"))).drop("before")


def serving_history(requests: DataFrame, versions: DataFrame, first_at: int | None, last_at: int | None) -> DataFrame:
    """Per model and version: first and last request, rows, distinct requests and invalid rows.

    ``requests`` has ``request_id``, ``received_at`` and ``invalid``, received
    from ``first_at`` to ``last_at`` (microseconds; NULL when there are none).
    Requests before a model's first version have a NULL version.
    """
    log = requests.select("request_id", F.unix_micros("received_at").alias("at"), "invalid")
    begin, end = F.lit(first_at).cast("long"), F.lit(last_at).cast("long") + 1

    newest = materialize(newest_versions(versions))
    by_time = Window.partitionBy("model_name").orderBy("since")
    served = newest.select(
        "model_name", "version", "run_id", F.greatest("since", begin).alias("since"),
        F.least(F.coalesce(F.lead("since").over(by_time), end), end).alias("until"),
    )
    unserved = newest.groupBy("model_name").agg(F.least(F.min("since"), end).alias("until")).select(
        "model_name", F.lit(None).cast("long").alias("version"), F.lit(None).cast("string").alias("run_id"), begin.alias("since"), "until"
    )
    reigns = served.unionByName(unserved).where(F.col("since") < F.col("until"))

    slices = _with_next(reigns.select(F.col("since").alias("slice")).distinct(), "slice", end)
    seen = join_intervals(log, "at", slices, "slice", "next_slice").groupBy("request_id", "slice").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("rows"), F.count_if("invalid").alias("invalid")
    )
    last_seen = F.lag("slice").over(Window.partitionBy("request_id").orderBy("slice"))
    per_slice = seen.withColumn("last_seen", last_seen).groupBy("slice", "last_seen").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"),
        F.sum("invalid").alias("invalid"), F.count(F.lit(1)).alias("requests"),
    )
    new_to_version = F.when(F.col("last_seen").isNull() | (F.col("last_seen") < F.col("since")), F.col("requests")).otherwise(0)
    return join_intervals(per_slice, "slice", reigns, "since", "until").groupBy("model_name", "version", "run_id").agg(
        F.timestamp_micros(F.min("first")).alias("first_received_at"),
        F.timestamp_micros(F.max("last")).alias("last_received_at"),
        F.sum("rows").alias("n_rows"),
        F.sum(new_to_version).alias("n_requests"),
        F.sum("invalid").alias("n_invalid"),
    )


def _with_next(starts: DataFrame, start: str, end) -> DataFrame:
    """Each start with the following one (``next_<start>``), the last with ``end``.

    Starts are sorted within one day; a day's last start is followed by the
    first one of the next day that has any.
    """
    day = 86_400_000_000
    dated = starts.withColumn("_day", F.floor(F.col(start) / day))
    firsts = dated.groupBy("_day").agg(F.min(start).alias("_first"))
    later = firsts.select("_day", F.lead("_first").over(Window.orderBy("_day")).alias("_later"))  # one row per day
    following = F.lead(start).over(Window.partitionBy("_day").orderBy(start))
    return dated.join(later, "_day").select(start, F.coalesce(following, "_later", end).alias(f"next_{start}"))


def version_serving_history(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring request attributed to the model version that was newest when it arrived."""
    requests = read_table(spark, root, "score_requests").select("request_id", "received_at", "body")
    at = F.unix_micros("received_at")
    span = requests.agg(F.min(at).alias("first"), F.max(at).alias("last")).first()
    checked = with_record(requests).select("request_id", "received_at", (F.size("rec.errors") > 0).alias("invalid"))
    return serving_history(checked, read_table(spark, root, "model_versions"), span["first"], span["last"])


VERSION_SERVING_HISTORY_SQL = f"""
WITH ready AS (SELECT * FROM model_versions WHERE status = 'READY'),
served AS (
  SELECT m.model_name, r.request_id, r.received_at, len(r.errors) > 0 AS invalid,
         (SELECT max(v.version) FROM ready v WHERE v.model_name = m.model_name AND v.created_at <= r.received_at) AS version
  FROM ({TYPED_REQUESTS_SQL}) r, (SELECT DISTINCT model_name FROM ready) m
)
SELECT s.model_name, s.version, any_value(v.run_id) AS run_id, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       count(*) FILTER (WHERE invalid) AS n_invalid
FROM served s LEFT JOIN ready v ON v.model_name = s.model_name AND v.version = s.version
GROUP BY s.model_name, s.version
"""
