"""Row-level cleaning and per-group summaries of passenger records.

All functions are lazy DataFrame transformations built from Spark SQL
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.values import is_missing, is_usable

POSITIVE_LABEL = "Survived"
NEGATIVE_LABEL = "Did not survive"


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with a constant per column; every other value is kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def zero_sum_flag(a: str, b: str) -> Column:
    """1 when ``a + b = 0``, else 0; a NULL operand gives 0, never NULL."""
    total = F.col(a).cast("long") + F.col(b).cast("long")
    return F.coalesce(total == F.lit(0), F.lit(False)).cast("int")


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is a finite number."""
    return df.where(is_usable(col))


def prediction_label(df: DataFrame, prediction_col: str, positive: str = POSITIVE_LABEL, negative: str = NEGATIVE_LABEL) -> DataFrame:
    """Cast the class to int and add its display text; anything but 1 is negative."""
    pred = F.col(prediction_col).cast("int")
    return df.withColumn("prediction", pred).withColumn(
        "prediction_label", F.when(pred == F.lit(1), F.lit(positive)).otherwise(F.lit(negative))
    )


def group_count(df: DataFrame, col: str) -> DataFrame:
    """Rows per value, exactly as written; NULL is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def category_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., column, value)``: categorical columns as text, one row per cell."""
    wide = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    return wide.unpivot(list(keep), list(cols), "column", "value")


def top_by_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The most frequent non-NULL value of each column: ``(column, value, n)``.

    A tie goes to the smallest value in string order; a column without
    values gives no row. One aggregation finds all columns' winners.
    """
    counts = (
        category_long(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value")))
    return counts.groupBy("column").agg(best.alias("b")).select("column", "b.value", "b.n")


def category_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Category codes as a frequency-ordered indexer assigns them.

    ``(column, value, code, n)``: codes 0, 1, ... by descending row count,
    ties in ascending string order; one extra row per column with value NULL,
    the code that NULL and unseen values receive (the vocabulary size), and
    the NULL row count.
    """
    counts = category_long(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.where(F.col("value").isNotNull())
    order = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    coded = seen.select("column", "value", (F.row_number().over(order) - 1).cast("int").alias("code"), "n")
    sizes = counts.groupBy("column").agg(F.count_if(F.col("value").isNotNull()).cast("int").alias("code"))
    nulls = counts.where(F.col("value").isNull()).select("column", F.col("n").alias("nulls"))
    extra = sizes.join(nulls, "column", "left").select(
        "column", F.lit(None).cast("string").alias("value"), "code", F.coalesce("nulls", F.lit(0)).alias("n")
    )
    return coded.unionByName(extra)


def missing_count(col: str) -> Column:
    return F.count_if(is_missing(col))
