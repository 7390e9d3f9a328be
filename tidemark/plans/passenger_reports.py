"""Cleaning, imputation and profiling jobs over the passenger tables.

Each job reads the tables under ``root`` and returns a DataFrame. Jobs with a
side output (rejected rows) write it under a fresh folder of the shared
checkpoint directory before returning.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import fingerprint
from tidemark.functions.values import is_missing
from tidemark.operators import cleaning, travel_party
from tidemark.operators.features import ModeImputer
from tidemark.session import new_job_dir
from tidemark.sources.tables import read_table

PASSENGER_COLUMNS = (
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked",
)
CATEGORY_COLUMNS = ("sex", "embarked", "pclass")
PROFILE_COLUMNS = ("age", "fare", "sibsp", "parch")


def _passengers(spark, root):
    return read_table(spark, root, "passengers")


def _batches(spark, root):
    return read_table(spark, root, "passenger_batches")


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Missing cabins become 'Unknown'."""
    df = cleaning.fill_constant(_passengers(spark, root), {"cabin": "Unknown"})
    return df.select("passenger_id", "cabin")


def zero_sum_flag(spark: SparkSession, root: str) -> DataFrame:
    """``is_alone``: 1 for passengers without siblings, spouses, parents or children aboard."""
    return _passengers(spark, root).select("passenger_id", cleaning.zero_sum_flag("sibsp", "parch").alias("is_alone"))


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows whose age can be binned."""
    return cleaning.drop_missing(_batches(spark, root), "age").select("batch_id", "passenger_id", "age")


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per port of embarkation, exactly as written."""
    return cleaning.group_count(_passengers(spark, root), "embarked")


def top_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The mode of each categorical column."""
    return cleaning.top_by_count(_passengers(spark, root), CATEGORY_COLUMNS)


def append_batch(spark: SparkSession, root: str) -> DataFrame:
    """Training passengers followed by every batch row, matched by name."""
    batches = _batches(spark, root).select(*PASSENGER_COLUMNS)
    return _passengers(spark, root).select(*PASSENGER_COLUMNS).unionByName(batches)


def project_features(spark: SparkSession, root: str) -> DataFrame:
    """Label, key and model inputs of training and test passengers."""
    keep = ["passenger_id", "survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    train = _passengers(spark, root).select(F.lit("train").alias("split"), *keep)
    test = read_table(spark, root, "passengers_test").select(
        F.lit("test").alias("split"), *[F.lit(None).cast("int").alias(c) if c == "survived" else F.col(c) for c in keep]
    )
    return train.unionByName(test)


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Test passengers' missing ports take the training mode."""
    model = ModeImputer(inputCols=["embarked"]).fit(_passengers(spark, root))
    return model.transform(read_table(spark, root, "passengers_test")).select("passenger_id", "embarked")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Test passengers' missing age and fare take the training means."""
    imputer = Imputer(inputCols=["age", "fare"], outputCols=["age_imputed", "fare_imputed"], strategy="mean")
    model = imputer.fit(_passengers(spark, root).select("age", "fare"))
    test = read_table(spark, root, "passengers_test")
    return model.transform(test).select("passenger_id", "age_imputed", "fare_imputed")


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """The category codes an indexer fitted on training passengers assigns."""
    return cleaning.category_codes(_passengers(spark, root), CATEGORY_COLUMNS)


ASSEMBLED = ("sibsp", "parch", "fare", "pclass")


def assemble_vector(spark: SparkSession, root: str) -> DataFrame:
    """Numeric columns packed into one vector; rows with a missing part go to a side output."""
    df = _passengers(spark, root).select("passenger_id", *[F.col(c).cast("double").alias(c) for c in ASSEMBLED])
    complete = F.lit(True)
    for c in ASSEMBLED:
        complete = complete & ~is_missing(c)
    rejected = df.where(~complete)
    rejected.write.mode("error").parquet(f"{new_job_dir(spark, 'assemble_vector')}/rejected")
    assembler = VectorAssembler(inputCols=list(ASSEMBLED), outputCol="features", handleInvalid="error")
    out = assembler.transform(df.where(complete))
    return out.select("passenger_id", vector_to_array("features").alias("features"))


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Content identity of each training-data table, independent of row order."""
    parts = [
        fingerprint(read_table(spark, root, name)).select(F.lit(name).alias("table"), "n_rows", "fingerprint")
        for name in ("passengers", "passengers_test", "passenger_batches")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered batch: rows, distinct rows, passengers, arrival span, missing ages."""
    b = _batches(spark, root)
    content = [c for c in b.columns if c not in ("batch_id", "received_at")]
    # Repeated rows are merged first, then a passenger's different rows, so no distinct count copies whole rows.
    distinct = b.groupBy("batch_id", *content).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    per_passenger = distinct.groupBy("batch_id", "passenger_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum(F.when(is_missing("age"), F.col("n")).otherwise(0)).alias("missing"),
    )
    return per_passenger.groupBy("batch_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("different").alias("n_distinct"),
        F.count("passenger_id").alias("n_passengers"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
        F.sum("missing").alias("n_missing_age"),
    )


def _label_ok():
    return F.col("survived").isin(0, 1)


def label_rate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's survival rate against the training rate."""
    p = _passengers(spark, root)
    train_rate = p.select(
        F.try_divide(F.count_if(F.col("survived") == 1).cast("double"), F.count_if(_label_ok()).cast("double"))
    ).scalar()
    per_batch = _batches(spark, root).groupBy("batch_id").agg(
        F.count_if(_label_ok()).alias("n_labelled"),
        F.count_if(F.col("survived") == 1).alias("n_positive"),
    )
    rate = F.try_divide(F.col("n_positive").cast("double"), F.col("n_labelled").cast("double"))
    return per_batch.select(
        "batch_id", "n_labelled", "n_positive", rate.alias("rate"), train_rate.alias("train_rate"),
        (rate - train_rate).alias("diff"),
    )


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per stable fold (passenger_id mod 3), with label balance."""
    rows = _passengers(spark, root).where(
        F.col("survived").isNotNull() & F.col("sibsp").isNotNull() & F.col("parch").isNotNull()
    )
    return (
        rows.withColumn("fold", F.pmod(F.col("passenger_id"), F.lit(3)).cast("int"))
        .groupBy("fold")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("survived") == 1).alias("n_positive"),
            F.count_distinct("passenger_id").alias("n_passengers"),
        )
    )


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts, missing values, mean and range of each numeric input per batch."""
    b = _batches(spark, root).select("batch_id", *[F.col(c).cast("double").alias(c) for c in PROFILE_COLUMNS])
    long = b.unpivot(["batch_id"], list(PROFILE_COLUMNS), "column", "x")
    present = F.when(~is_missing("x"), F.col("x"))
    return long.groupBy("batch_id", "column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_missing("x")).alias("n_missing"),
        F.avg(present).alias("mean"),
        F.min(present).alias("lo"),
        F.max(present).alias("hi"),
    )


def unseen_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and categorical column, the share of values the training vocabulary lacks."""
    vocab = (
        cleaning.category_long(_passengers(spark, root), CATEGORY_COLUMNS)
        .where(F.col("value").isNotNull())
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    counted = (
        cleaning.category_long(_batches(spark, root), CATEGORY_COLUMNS, ["batch_id"])
        .groupBy("batch_id", "column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = counted.join(vocab, ["column", "value"], "left")
    out = joined.groupBy("batch_id", "column").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n_values"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("n_unseen"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
    )
    return out.withColumn(
        "share_unseen", F.try_divide(F.col("n_unseen").cast("double"), F.col("n_values").cast("double"))
    )


def training_row_errors() -> Column:
    """Sorted names of the checks a row fails before training can use it."""
    checks = [
        ("parch", F.col("parch").isNull() | (F.col("parch") < 0)),
        ("sibsp", F.col("sibsp").isNull() | (F.col("sibsp") < 0)),
        ("survived", F.col("survived").isNull() | ~F.col("survived").isin(0, 1)),
    ]
    # Checks are listed in name order and concatenated, so no sort or lambda runs per row.
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(cond, F.lit(True)), F.array(F.lit(name))).otherwise(none) for name, cond in checks])


def validate_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training and batch rows that training cannot use, with the reasons; also quarantined."""
    p = _passengers(spark, root).select(
        F.lit("passengers").alias("source"), F.lit(None).cast("long").alias("batch_id"), "passenger_id",
        training_row_errors().alias("errors"),
    )
    b = _batches(spark, root).select(
        F.lit("batches").alias("source"), "batch_id", "passenger_id", training_row_errors().alias("errors")
    )
    failing = p.unionByName(b).where(F.size("errors") > 0)
    failing.write.mode("error").parquet(f"{new_job_dir(spark, 'validate_training_rows')}/quarantine")
    return failing


def travel_party_features(spark: SparkSession, root: str) -> DataFrame:
    """Title, deck, size of the travel party and fare per person, of training and test passengers."""
    train, test = _passengers(spark, root), read_table(spark, root, "passengers_test")
    sizes = travel_party.party_sizes(train, test)
    columns = ["passenger_id", "name", "ticket", "fare", "cabin"]
    rows = train.select(F.lit("train").alias("split"), *columns).unionByName(test.select(F.lit("test").alias("split"), *columns))
    return travel_party.with_travel_party(rows, sizes).select(
        "split", "passenger_id", "title", "deck", "party_size", "fare_per_person"
    )


QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def age_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Age quantiles per batch from a mergeable sketch, rank error well under 1%."""
    b = _batches(spark, root)
    age = F.when(~is_missing("age"), F.col("age"))
    q = F.percentile_approx(age, list(QUANTILE_LEVELS), 10_000)
    out = b.groupBy("batch_id").agg(F.count(age).alias("n"), q.alias("q"))
    names = ["q10", "q25", "q50", "q75", "q90"]
    return out.select("batch_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


# Reference SQL, one statement per job, over the tables as views.
FILL_CONSTANT_SQL = "SELECT passenger_id, coalesce(cabin, 'Unknown') AS cabin FROM passengers"
ZERO_SUM_FLAG_SQL = (
    "SELECT passenger_id, CAST(coalesce(sibsp + parch = 0, false) AS INTEGER) AS is_alone FROM passengers"
)
DROP_MISSING_SQL = (
    "SELECT batch_id, passenger_id, age FROM passenger_batches "
    "WHERE age IS NOT NULL AND NOT isnan(age) AND NOT isinf(age)"
)
GROUP_COUNT_SQL = "SELECT embarked, count(*) AS n FROM passengers GROUP BY embarked"
TOP_BY_COUNT_SQL = """
WITH v AS (
  SELECT 'embarked' AS "column", embarked AS value FROM passengers
  UNION ALL SELECT 'sex', sex FROM passengers
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR) FROM passengers
),
c AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE C ASC) AS r FROM c
) WHERE r = 1
"""
APPEND_BATCH_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers
UNION ALL
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passenger_batches
"""
PROJECT_FEATURES_SQL = """
SELECT 'train' AS split, passenger_id, survived, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
UNION ALL
SELECT 'test', passenger_id, CAST(NULL AS INTEGER), pclass, sex, age, sibsp, parch, fare, embarked FROM passengers_test
"""
IMPUTE_MODE_SQL = """
WITH m AS (
  SELECT embarked FROM passengers WHERE embarked IS NOT NULL
  GROUP BY embarked ORDER BY count(*) DESC, embarked COLLATE C ASC LIMIT 1
)
SELECT passenger_id, coalesce(t.embarked, (SELECT embarked FROM m)) AS embarked FROM passengers_test t
"""
IMPUTE_MEAN_SQL = """
WITH m AS (
  SELECT avg(age) FILTER (WHERE NOT isnan(age)) AS age_mean, avg(fare) FILTER (WHERE NOT isnan(fare)) AS fare_mean
  FROM passengers
)
SELECT passenger_id,
       CASE WHEN age IS NULL OR isnan(age) THEN m.age_mean ELSE age END AS age_imputed,
       CASE WHEN fare IS NULL OR isnan(fare) THEN m.fare_mean ELSE fare END AS fare_imputed
FROM passengers_test, m
"""
INDEX_CATEGORIES_SQL = """
WITH v AS (
  SELECT 'sex' AS "column", sex AS value FROM passengers
  UNION ALL SELECT 'embarked', embarked FROM passengers
  UNION ALL SELECT 'pclass', CAST(pclass AS VARCHAR) FROM passengers
),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE C ASC) - 1 AS INTEGER) AS code, n
FROM c WHERE value IS NOT NULL
UNION ALL
SELECT "column", NULL, CAST(count(value) AS INTEGER), CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT)
FROM c GROUP BY "column"
"""
ASSEMBLE_VECTOR_SQL = """
SELECT passenger_id, [CAST(sibsp AS DOUBLE), CAST(parch AS DOUBLE), fare, CAST(pclass AS DOUBLE)] AS features
FROM passengers
WHERE sibsp IS NOT NULL AND parch IS NOT NULL AND pclass IS NOT NULL AND fare IS NOT NULL AND NOT isnan(fare)
"""
BATCH_INVENTORY_SQL = """
SELECT batch_id, count(*) AS n_rows,
       count(DISTINCT (passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked)) AS n_distinct,
       count(DISTINCT passenger_id) AS n_passengers,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS n_missing_age
FROM passenger_batches GROUP BY batch_id
"""
LABEL_RATE_BY_BATCH_SQL = """
WITH t AS (SELECT count(*) FILTER (WHERE survived = 1) / count(*) FILTER (WHERE survived IN (0, 1)) AS r FROM passengers)
SELECT batch_id, count(*) FILTER (WHERE survived IN (0, 1)) AS n_labelled, count(*) FILTER (WHERE survived = 1) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE survived IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE survived = 1) / count(*) FILTER (WHERE survived IN (0, 1)) END AS rate,
       any_value(t.r) AS train_rate,
       CASE WHEN count(*) FILTER (WHERE survived IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE survived = 1) / count(*) FILTER (WHERE survived IN (0, 1)) END - any_value(t.r) AS diff
FROM passenger_batches, t GROUP BY batch_id
"""
FOLD_ASSIGNMENT_SQL = """
SELECT CAST(passenger_id % 3 AS INTEGER) AS fold, count(*) AS n_rows, count(*) FILTER (WHERE survived = 1) AS n_positive,
       count(DISTINCT passenger_id) AS n_passengers
FROM passengers WHERE survived IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL GROUP BY 1
"""
BATCH_PROFILE_SQL = """
WITH v AS (
  SELECT batch_id, 'age' AS "column", age AS x FROM passenger_batches
  UNION ALL SELECT batch_id, 'fare', fare FROM passenger_batches
  UNION ALL SELECT batch_id, 'sibsp', CAST(sibsp AS DOUBLE) FROM passenger_batches
  UNION ALL SELECT batch_id, 'parch', CAST(parch AS DOUBLE) FROM passenger_batches
)
SELECT batch_id, "column", count(*) AS n_rows, count(*) FILTER (WHERE x IS NULL OR isnan(x)) AS n_missing,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean, min(x) FILTER (WHERE NOT isnan(x)) AS lo,
       max(x) FILTER (WHERE NOT isnan(x)) AS hi
FROM v GROUP BY ALL
"""
UNSEEN_CATEGORIES_SQL = """
WITH voc AS (
  SELECT DISTINCT 'sex' AS "column", sex AS value FROM passengers WHERE sex IS NOT NULL
  UNION SELECT DISTINCT 'embarked', embarked FROM passengers WHERE embarked IS NOT NULL
  UNION SELECT DISTINCT 'pclass', CAST(pclass AS VARCHAR) FROM passengers WHERE pclass IS NOT NULL
),
v AS (
  SELECT batch_id, 'sex' AS "column", sex AS value FROM passenger_batches
  UNION ALL SELECT batch_id, 'embarked', embarked FROM passenger_batches
  UNION ALL SELECT batch_id, 'pclass', CAST(pclass AS VARCHAR) FROM passenger_batches
)
SELECT batch_id, v."column", count(v.value) AS n_values,
       count(*) FILTER (WHERE v.value IS NOT NULL AND voc.value IS NULL) AS n_unseen,
       count(*) FILTER (WHERE v.value IS NULL) AS n_null,
       CASE WHEN count(v.value) > 0 THEN count(*) FILTER (WHERE v.value IS NOT NULL AND voc.value IS NULL) / count(v.value) END
         AS share_unseen
FROM v LEFT JOIN voc ON v."column" = voc."column" AND v.value = voc.value
GROUP BY ALL
"""
VALIDATE_TRAINING_ROWS_SQL = """
WITH r AS (
  SELECT 'passengers' AS source, CAST(NULL AS BIGINT) AS batch_id, passenger_id, survived, sibsp, parch FROM passengers
  UNION ALL SELECT 'batches', batch_id, passenger_id, survived, sibsp, parch FROM passenger_batches
),
e AS (
  SELECT source, batch_id, passenger_id,
         list_filter([CASE WHEN parch IS NULL OR parch < 0 THEN 'parch' END,
                      CASE WHEN sibsp IS NULL OR sibsp < 0 THEN 'sibsp' END,
                      CASE WHEN survived IS NULL OR survived NOT IN (0, 1) THEN 'survived' END], lambda x: x IS NOT NULL) AS errors
  FROM r
)
SELECT * FROM e WHERE len(errors) > 0
"""
TRAVEL_PARTY_FEATURES_SQL = r"""
WITH r AS (
  SELECT 'train' AS split, passenger_id, name, ticket, fare, cabin FROM passengers
  UNION ALL SELECT 'test', passenger_id, name, ticket, fare, cabin FROM passengers_test
),
p AS (SELECT ticket, count(DISTINCT passenger_id) AS party_size FROM r GROUP BY ticket)
SELECT split, passenger_id, nullif(trim(regexp_extract(name, '^[^,]*,([^.]*)\.', 1)), '') AS title,
       nullif(ltrim(cabin)[1], '') AS deck, party_size,
       CASE WHEN NOT isnan(fare) THEN fare / party_size END AS fare_per_person
FROM r JOIN p USING (ticket)
"""
