"""One clean record per passenger, out of everything that was ever delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.passenger_reports import PASSENGER_COLUMNS, training_row_errors
from tidemark.session import materialize, new_job_dir
from tidemark.sources.published import publish
from tidemark.sources.tables import read_table

SEX_CODES = {"m": "male", "f": "female"}


def harmonise(df: DataFrame) -> DataFrame:
    """Sex and port in one spelling; empty text and NaN become NULL, all else stays as it is."""
    sex = F.lower(F.trim("sex"))
    for short, full in SEX_CODES.items():
        sex = F.when(sex == short, F.lit(full)).otherwise(sex)
    return df.withColumns(
        {
            "sex": F.nullif(sex, F.lit("")),
            "embarked": F.nullif(F.upper(F.trim("embarked")), F.lit("")),
            "age": F.when(~F.isnan("age"), F.col("age")),
            "fare": F.when(~F.isnan("fare"), F.col("fare")),
        }
    )


def reconcile(rows: DataFrame, key: str = "passenger_id") -> tuple[DataFrame, DataFrame]:
    """``(agreed, conflicting)``: keys whose rows all agree, once each, and the distinct rows of all others.

    Rows agree when they are equal in every column, NULL equalling NULL: then
    the least and the greatest of a key's rows are the same. Both are plain
    aggregates, so a key with very many rows is never held in memory.
    """
    columns = rows.columns
    rest = F.struct(*[c for c in columns if c != key])
    extremes = materialize(rows.groupBy(key).agg(F.min(rest).alias("least"), F.max(rest).alias("greatest")))
    same = F.col("least").eqNullSafe(F.col("greatest"))
    agreed = extremes.where(same).select(*[F.col(key) if c == key else F.col(f"least.{c}").alias(c) for c in columns])
    disputed = extremes.where(~same).select(F.col(key).alias("_key"))
    conflicting = rows.join(disputed, F.col(key).eqNullSafe(F.col("_key")), "left_semi").dropDuplicates()
    return agreed, conflicting


def clean_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Passengers and all batches as one record per passenger.

    Under ``out``, each run publishes a new snapshot of three tables: ``clean``,
    ``conflicts`` (all different rows of passengers whose rows disagree) and
    ``quarantine`` (records training cannot use, with the checks they fail).
    """
    out = out or new_job_dir(spark, "clean_training_table")
    passengers = read_table(spark, root, "passengers").select(*PASSENGER_COLUMNS)
    batches = read_table(spark, root, "passenger_batches").select(*PASSENGER_COLUMNS)
    agreed, conflicting = reconcile(harmonise(passengers.unionByName(batches)))
    checked = agreed.withColumn("errors", training_row_errors())
    publish(conflicting, f"{out}/conflicts")
    publish(checked.where(F.size("errors") > 0), f"{out}/quarantine")
    return publish(checked.where(F.size("errors") == 0).drop("errors"), f"{out}/clean")


CLEAN_TRAINING_TABLE_SQL = """
WITH r AS (
  SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers
  UNION ALL
  SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passenger_batches
),
h AS (
  SELECT DISTINCT passenger_id, survived, pclass, name,
         CASE lower(trim(sex)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' WHEN '' THEN NULL ELSE lower(trim(sex)) END AS sex,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, nullif(upper(trim(embarked)), '') AS embarked
  FROM r
)
SELECT * FROM h
WHERE passenger_id IN (SELECT passenger_id FROM h GROUP BY passenger_id HAVING count(*) = 1)
  AND survived IN (0, 1) AND sibsp >= 0 AND parch >= 0
"""
