"""Drift reports between the training passengers and the new labelled batches.

Every report reads the tables under ``root`` and compares the base sample (all
training passengers, repeats counting) with a new sample (batches, one batch,
one travel class, ...) on 49 shared bins. The reference SQL constants state the
same results in plain SQL over the tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.values import is_usable
from tidemark.operators import drift
from tidemark.sources.tables import read_table

DRIFT_COLUMNS = ("age", "fare")
MODEL_INPUTS = ("age", "fare", "sibsp", "parch", "pclass")


def _samples(spark: SparkSession, root: str, cols, keep_new=()):
    base = drift.long_values(read_table(spark, root, "passengers"), cols)
    new = drift.long_values(read_table(spark, root, "passenger_batches"), cols, keep_new)
    return base, new


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each drift column's smallest and largest usable value over both samples; only these are shuffled."""
    base, new = _samples(spark, root, DRIFT_COLUMNS)
    x = F.when(is_usable("x"), F.col("x"))
    return base.unionByName(new).groupBy("column").agg(F.min(x).alias("lo"), F.max(x).alias("hi"))


def shared_range(spark: SparkSession, root: str) -> DataFrame:
    """Range of age and fare over passengers and all batches together."""
    return _ranges(spark, root)


def bin_edges(spark: SparkSession, root: str) -> DataFrame:
    """The 49 bins laid over each drift column's shared range."""
    return drift.bin_table(_ranges(spark, root))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Counts per column, side and bin, empty bins included."""
    base, new = _samples(spark, root, DRIFT_COLUMNS)
    vals = drift.value_counts(base, new)
    return drift.histogram_table(vals, drift.shared_ranges(vals))


def normalize_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Bin counts as shares of their side's total."""
    return drift.shares_table(histogram(spark, root))


def js_distance(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon distance per drift column."""
    return drift_check(spark, root).select("column", "js_distance")


def drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per drift column: passengers against all batches, threshold 0.1."""
    base, new = _samples(spark, root, DRIFT_COLUMNS)
    return drift.drift_verdicts(base, new)


def detect_drift(spark: SparkSession, root: str) -> DataFrame:
    """The retraining gate: has passenger age in the new batches drifted?"""
    base, new = _samples(spark, root, ["age"])
    return drift.drift_verdicts(base, new)


def drift_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for every numeric model input at once."""
    base, new = _samples(spark, root, MODEL_INPUTS)
    return drift.drift_verdicts(base, new)


def drift_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Age drift within each travel class; NULL classes are left out."""
    p = read_table(spark, root, "passengers").where(F.col("pclass").isNotNull())
    b = read_table(spark, root, "passenger_batches").where(F.col("pclass").isNotNull())
    base = drift.long_values(p, ["age"], ["pclass"])
    new = drift.long_values(b, ["age"], ["pclass"])
    out = drift.drift_verdicts(base, new, ["pclass"])
    return out.select("pclass", "n_base", "n_new", "js_distance", "drifted")


def drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every batch on its own against all passengers, for age and fare."""
    base, new = _samples(spark, root, DRIFT_COLUMNS, ["batch_id"])
    out = drift.drift_against_base(base, new, ["batch_id"])
    return out.select("batch_id", "column", "n_base", "n_new", "js_distance", "drifted")


def feature_drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every batch on its own against all passengers, for every numeric model input."""
    base, new = _samples(spark, root, MODEL_INPUTS, ["batch_id"])
    out = drift.drift_against_base(base, new, ["batch_id"])
    return out.select("batch_id", "column", "n_base", "n_new", "js_distance", "drifted")


# Reference SQL. Bins are found by explicit edge comparison: the bin of x is the
# number of inner edges e_1..e_48 at or below x.
_DRIFT_SQL = """
WITH base AS ({base}),
new AS ({new}),
vals AS (
  SELECT {g}"column", x, 1 AS nb, 0 AS nn FROM base WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
  UNION ALL
  SELECT {g}"column", x, 0, 1 FROM new WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)
),
keys AS (SELECT DISTINCT {g}"column" FROM base UNION SELECT DISTINCT {g}"column" FROM new),
r AS (SELECT {g}"column", min(x) AS lo, max(x) AS hi, sum(nb) AS n_base, sum(nn) AS n_new FROM vals GROUP BY ALL),
e AS (
  SELECT {g}"column", i, CASE WHEN i = 49 THEN hi ELSE CAST(i AS DOUBLE) * ((hi - lo) / CAST(49 AS DOUBLE)) + lo END AS edge
  FROM r, range(1, 49) t(i)
),
binned AS (
  SELECT {gv}v."column", (SELECT count(*) FROM e WHERE {ge}e."column" = v."column" AND e.edge <= v.x) AS bin, v.nb, v.nn
  FROM vals v
),
h AS (SELECT {g}"column", bin, sum(nb) AS nb, sum(nn) AS nn FROM binned GROUP BY ALL),
js AS (
  SELECT {gh}h."column", sqrt(greatest(0.5 * sum(
      CASE WHEN h.nb > 0 THEN (h.nb / r.n_base) * ln((h.nb / r.n_base) / ((h.nb / r.n_base + h.nn / r.n_new) / 2)) ELSE 0 END
    + CASE WHEN h.nn > 0 THEN (h.nn / r.n_new) * ln((h.nn / r.n_new) / ((h.nb / r.n_base + h.nn / r.n_new) / 2)) ELSE 0 END), 0)) AS js
  FROM h JOIN r USING ({g}"column") WHERE r.n_base > 0 AND r.n_new > 0 GROUP BY ALL
)
SELECT {gk}k."column", CAST(coalesce(r.n_base, 0) AS BIGINT) AS n_base, CAST(coalesce(r.n_new, 0) AS BIGINT) AS n_new,
       CASE WHEN r.n_base > 0 AND r.n_new > 0 THEN coalesce(js.js, 0) END AS js_distance,
       coalesce(CASE WHEN r.n_base > 0 AND r.n_new > 0 THEN coalesce(js.js, 0) END > 0.1, false) AS drifted
FROM keys k LEFT JOIN r USING ({g}"column") LEFT JOIN js USING ({g}"column")
"""


def drift_sql(base: str, new: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return _DRIFT_SQL.format(
        base=base,
        new=new,
        g=g,
        gv=f"v.{group}, " if group else "",
        ge=f"e.{group} = v.{group} AND " if group else "",
        gh=f"h.{group}, " if group else "",
        gk=f"k.{group}, " if group else "",
    )


def long_sql(table: str, cols, keep: str = "") -> str:
    k = f"{keep}, " if keep else ""
    return " UNION ALL ".join(
        f"""SELECT {k}'{c}' AS "column", CAST({c} AS DOUBLE) AS x FROM {table}""" for c in cols
    )


DRIFT_CHECK_SQL = drift_sql(long_sql("passengers", DRIFT_COLUMNS), long_sql("passenger_batches", DRIFT_COLUMNS))
DETECT_DRIFT_SQL = drift_sql(long_sql("passengers", ["age"]), long_sql("passenger_batches", ["age"]))
DRIFT_ALL_COLUMNS_SQL = drift_sql(
    long_sql("passengers", MODEL_INPUTS), long_sql("passenger_batches", MODEL_INPUTS)
)
DRIFT_BY_CLASS_SQL = (
    "SELECT pclass, n_base, n_new, js_distance, drifted FROM ("
    + drift_sql(
        long_sql("(SELECT * FROM passengers WHERE pclass IS NOT NULL)", ["age"], "pclass"),
        long_sql("(SELECT * FROM passenger_batches WHERE pclass IS NOT NULL)", ["age"], "pclass"),
        "pclass",
    )
    + ")"
)
DRIFT_BY_BATCH_SQL = (
    'SELECT batch_id, "column", n_base, n_new, js_distance, drifted FROM ('
    + drift_sql(
        'SELECT b.batch_id, p."column", p.x FROM (' + long_sql("passengers", DRIFT_COLUMNS) + ") p, "
        "(SELECT DISTINCT batch_id FROM passenger_batches) b",
        long_sql("passenger_batches", DRIFT_COLUMNS, "batch_id"),
        "batch_id",
    )
    + ")"
)
JS_DISTANCE_SQL = f'SELECT "column", js_distance FROM ({DRIFT_CHECK_SQL})'

SHARED_RANGE_SQL = """
WITH v AS (
  SELECT 'age' AS "column", age AS x FROM passengers UNION ALL SELECT 'fare', fare FROM passengers
  UNION ALL SELECT 'age', age FROM passenger_batches UNION ALL SELECT 'fare', fare FROM passenger_batches
)
SELECT "column", min(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS lo,
       max(x) FILTER (WHERE NOT isnan(x) AND NOT isinf(x)) AS hi
FROM v GROUP BY "column"
"""

BIN_EDGES_SQL = f"""
WITH r AS ({SHARED_RANGE_SQL})
SELECT "column", CAST(i AS INTEGER) AS bin,
       CAST(i AS DOUBLE) * ((hi - lo) / CAST(49 AS DOUBLE)) + lo AS bin_lo,
       CASE WHEN i = 48 THEN hi ELSE CAST(i + 1 AS DOUBLE) * ((hi - lo) / CAST(49 AS DOUBLE)) + lo END AS bin_hi
FROM r, range(0, 49) t(i) WHERE lo IS NOT NULL
"""

HISTOGRAM_SQL = f"""
WITH e AS ({BIN_EDGES_SQL}),
v AS (
  SELECT 'base' AS side, 'age' AS "column", age AS x FROM passengers UNION ALL SELECT 'base', 'fare', fare FROM passengers
  UNION ALL SELECT 'new', 'age', age FROM passenger_batches UNION ALL SELECT 'new', 'fare', fare FROM passenger_batches
),
u AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
b AS (
  SELECT u.side, u."column", (SELECT count(*) FROM e WHERE e."column" = u."column" AND e.bin >= 1 AND e.bin_lo <= u.x) AS bin
  FROM u
),
c AS (SELECT side, "column", bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT s.side, e."column", e.bin FROM e, (VALUES ('base'), ('new')) s(side))
SELECT grid."column", grid.side, grid.bin, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN c USING (side, "column", bin)
"""

NORMALIZE_HISTOGRAM_SQL = f"""
WITH h AS ({HISTOGRAM_SQL})
SELECT "column", side, bin,
       CASE WHEN sum(n) OVER (PARTITION BY "column", side) > 0
            THEN n / sum(n) OVER (PARTITION BY "column", side) END AS share
FROM h
"""
FEATURE_DRIFT_BY_BATCH_SQL = (
    'SELECT batch_id, "column", n_base, n_new, js_distance, drifted FROM ('
    + drift_sql(
        'SELECT b.batch_id, p."column", p.x FROM (' + long_sql("passengers", MODEL_INPUTS) + ") p, "
        "(SELECT DISTINCT batch_id FROM passenger_batches) b",
        long_sql("passenger_batches", MODEL_INPUTS, "batch_id"),
        "batch_id",
    )
    + ")"
)
