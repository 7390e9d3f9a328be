"""Reports over the training-run log and the model registry tables.

``runs`` (one row per run), ``run_metrics`` (a metric log with repeats),
``run_params`` (text parameters) and ``model_versions`` (registered versions).
Picking "the best" or "the latest" row of a group is a ``max_by``/``min_by``
aggregation with a composite ordering key: partial aggregation on the map side
and no sort of a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table


def _step0_auc(metrics: DataFrame) -> DataFrame:
    """Each run's largest non-NaN step-0 'auc' value."""
    return (
        metrics.where((F.col("metric") == "auc") & (F.col("step") == 0) & ~F.isnan("value"))
        .groupBy("run_id")
        .agg(F.max("value").alias("auc"))
    )


def latest_model_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest READY version of each registered model: what scoring serves."""
    mv = read_table(spark, root, "model_versions").where(F.col("status") == "READY")
    newest = F.max_by(F.struct("version", "run_id", "created_at", "source"), F.col("version"))
    return mv.groupBy("model_name").agg(newest.alias("v")).select("model_name", "v.version", "v.run_id", "v.created_at", "v.source")


def best_run_by_metric(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, the finished run with the highest AUC (ties: earliest start, then run_id)."""
    runs = read_table(spark, root, "runs").where(F.col("status") == "FINISHED")
    cand = runs.join(_step0_auc(read_table(spark, root, "run_metrics")), "run_id")
    order = F.struct((-F.col("auc")).alias("neg_auc"), F.col("started_at"), F.col("run_id"))
    best = F.min_by(F.struct("run_id", "auc", "started_at"), order)
    return cand.groupBy("experiment").agg(best.alias("b")).select("experiment", "b.run_id", "b.auc", "b.started_at")


def run_metric_latest(spark: SparkSession, root: str) -> DataFrame:
    """The final logged value of every metric of every run, and how often it was logged."""
    m = read_table(spark, root, "run_metrics")
    key = F.struct("step", "logged_at", (~F.isnan("value")).alias("is_number"), "value")
    return m.groupBy("run_id", "metric").agg(
        F.max("step").alias("step"),
        F.max_by(F.col("value"), key).alias("value"),
        F.count(F.lit(1)).alias("n_logged"),
    )


def _number_list(text: Column, element_type: str) -> Column:
    """``[a, b, c]`` as a typed array in written order; NULL if any part does not parse."""
    inner = F.regexp_replace(text, r"\s", "")
    body = F.regexp_extract(inner, r"^\[(.*)\]$", 1)
    parts = F.split(body, ",")
    typed = F.transform(parts, lambda p: p.try_cast(element_type))
    well_formed = F.regexp_like(inner, F.lit(r"^\[.*\]$"))
    all_parsed = F.forall(typed, lambda x: x.isNotNull())
    empty = body == F.lit("")
    return (
        F.when(well_formed & empty, F.array().cast(f"array<{element_type}>"))
        .when(well_formed & all_parsed, typed)
    )


def run_params_wide(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of tuning parameters per run."""
    wanted = ["regParam_grid", "maxIter_grid", "numFolds", "best_regParam", "best_maxIter"]
    params = read_table(spark, root, "run_params").where(F.col("param").isin(wanted))
    wide = params.groupBy("run_id").pivot("param", wanted).agg(F.first("value"))
    runs = read_table(spark, root, "runs").select("run_id")
    j = runs.join(wide, "run_id", "left")
    return j.select(
        "run_id",
        _number_list(F.col("regParam_grid"), "double").alias("reg_param_grid"),
        _number_list(F.col("maxIter_grid"), "int").alias("max_iter_grid"),
        F.trim("numFolds").try_cast("int").alias("num_folds"),
        F.trim("best_regParam").try_cast("double").alias("best_reg_param"),
        F.trim("best_maxIter").try_cast("int").alias("best_max_iter"),
    )


def registry_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Versions without runs, READY versions of unfinished runs, finished runs without versions."""
    runs = read_table(spark, root, "runs").select("run_id", "status")
    mv = read_table(spark, root, "model_versions").select("model_name", "version", "run_id", "status")
    no_run = mv.join(runs, "run_id", "left_anti").select(
        F.lit("version_without_run").alias("kind"), "run_id", "model_name", "version"
    )
    unfinished = (
        mv.where(F.col("status") == "READY")
        .join(runs.withColumnRenamed("status", "run_status"), "run_id")
        .where(F.col("run_status") != "FINISHED")
        .select(F.lit("ready_version_unfinished_run").alias("kind"), "run_id", "model_name", "version")
    )
    no_version = (
        runs.where(F.col("status") == "FINISHED")
        .join(mv.select("run_id"), "run_id", "left_anti")
        .select(
            F.lit("finished_run_without_version").alias("kind"), "run_id",
            F.lit(None).cast("string").alias("model_name"), F.lit(None).cast("long").alias("version"),
        )
    )
    return no_run.unionByName(unfinished).unionByName(no_version)


def model_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every READY version with its run's data version, row count and AUC."""
    mv = read_table(spark, root, "model_versions").where(F.col("status") == "READY")
    runs = read_table(spark, root, "runs").select("run_id", "dataset_md5", "train_rows")
    auc = _step0_auc(read_table(spark, root, "run_metrics"))
    return mv.join(runs, "run_id", "left").join(auc, "run_id", "left").select(
        "model_name", "version", "run_id", "dataset_md5", "train_rows", "auc"
    )


LATEST_MODEL_VERSION_SQL = """
SELECT model_name, version, run_id, created_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS r
  FROM model_versions WHERE status = 'READY'
) WHERE r = 1
"""
BEST_RUN_BY_METRIC_SQL = """
WITH a AS (
  SELECT run_id, max(value) AS auc FROM run_metrics
  WHERE metric = 'auc' AND step = 0 AND NOT isnan(value) GROUP BY run_id
)
SELECT experiment, run_id, auc, started_at FROM (
  SELECT r.experiment, r.run_id, a.auc, r.started_at,
         row_number() OVER (PARTITION BY r.experiment ORDER BY a.auc DESC, r.started_at, r.run_id COLLATE C) AS k
  FROM runs r JOIN a USING (run_id) WHERE r.status = 'FINISHED'
) WHERE k = 1
"""
RUN_METRIC_LATEST_SQL = """
SELECT run_id, metric, step, value, n_logged FROM (
  SELECT run_id, metric, step, value,
         count(*) OVER (PARTITION BY run_id, metric) AS n_logged,
         row_number() OVER (PARTITION BY run_id, metric
                            ORDER BY step DESC, logged_at DESC, isnan(value) ASC, value DESC) AS r
  FROM run_metrics
) WHERE r = 1
"""
REGISTRY_ORPHANS_SQL = """
SELECT 'version_without_run' AS kind, v.run_id, v.model_name, v.version
FROM model_versions v WHERE v.run_id NOT IN (SELECT run_id FROM runs)
UNION ALL
SELECT 'ready_version_unfinished_run', v.run_id, v.model_name, v.version
FROM model_versions v JOIN runs r USING (run_id) WHERE v.status = 'READY' AND r.status <> 'FINISHED'
UNION ALL
SELECT 'finished_run_without_version', r.run_id, NULL, NULL
FROM runs r WHERE r.status = 'FINISHED' AND r.run_id NOT IN (SELECT run_id FROM model_versions)
"""
MODEL_LINEAGE_SQL = """
WITH a AS (
  SELECT run_id, max(value) AS auc FROM run_metrics
  WHERE metric = 'auc' AND step = 0 AND NOT isnan(value) GROUP BY run_id
)
SELECT v.model_name, v.version, v.run_id, r.dataset_md5, r.train_rows, a.auc
FROM model_versions v LEFT JOIN runs r USING (run_id) LEFT JOIN a USING (run_id)
WHERE v.status = 'READY'
"""
RUN_PARAMS_WIDE_SQL = """
WITH p AS (
  SELECT run_id,
    max(value) FILTER (WHERE param = 'regParam_grid') AS rg, max(value) FILTER (WHERE param = 'maxIter_grid') AS mg,
    max(value) FILTER (WHERE param = 'numFolds') AS nf, max(value) FILTER (WHERE param = 'best_regParam') AS br,
    max(value) FILTER (WHERE param = 'best_maxIter') AS bm
  FROM run_params GROUP BY run_id
),
q AS (
  SELECT r.run_id, regexp_replace(p.rg, '\\s', '', 'g') AS rg, regexp_replace(p.mg, '\\s', '', 'g') AS mg, p.nf, p.br, p.bm
  FROM runs r LEFT JOIN p USING (run_id)
)
SELECT run_id,
  CASE WHEN rg ~ '^\\[.*\\]$' THEN
    CASE WHEN rg = '[]' THEN []::DOUBLE[]
         WHEN list_bool_and(list_transform(string_split(rg[2:-2], ','), lambda x: TRY_CAST(x AS DOUBLE) IS NOT NULL))
         THEN list_transform(string_split(rg[2:-2], ','), lambda x: TRY_CAST(x AS DOUBLE)) END END AS reg_param_grid,
  CASE WHEN mg ~ '^\\[.*\\]$' THEN
    CASE WHEN mg = '[]' THEN []::INTEGER[]
         WHEN list_bool_and(list_transform(string_split(mg[2:-2], ','), lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL))
         THEN list_transform(string_split(mg[2:-2], ','), lambda x: TRY_CAST(x AS INTEGER)) END END AS max_iter_grid,
  TRY_CAST(trim(nf) AS INTEGER) AS num_folds, TRY_CAST(trim(br) AS DOUBLE) AS best_reg_param,
  TRY_CAST(trim(bm) AS INTEGER) AS best_max_iter
FROM q
"""
