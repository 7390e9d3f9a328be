"""Classification metrics as aggregations.

Exact ROC AUC is the Mann-Whitney statistic: over all (positive, negative)
pairs, the share where the positive scores higher, a tie counting one half.
Rows are first reduced to distinct ``(group, score)`` with positive and
negative counts, which are sorted over the cluster. Each batch of the sorted
rows is reduced to the pairs won within it; what it wins against earlier
batches follows from their totals. So any number of groups (folds, settings,
batches) is evaluated in one job, and a hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tidemark.operators.cleaning import category_long
from tidemark.session import materialize


def score_counts(df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(group..., s)`` with positive and negative counts: all any ROC metric needs."""
    label = F.col(label_col)
    return df.groupBy(*group_cols, F.col(score_col).cast("double").alias("s")).agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")
    )


def _won(group_cols: Sequence[str]):
    """For ``mapInArrow``: each batch's sorted rows reduced to one per group, in order of ``at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            if not batch.num_rows:
                continue
            first = np.arange(batch.num_rows) == 0
            for column in map(batch.column, group_cols):
                here, before = column[1:], column[:-1]
                same = pc.or_(pc.fill_null(pc.equal(here, before), False), pc.and_(here.is_null(), before.is_null()))
                first[1:] |= ~same.to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(first)
            pos, neg = (batch.column(c).to_numpy().astype(float) for c in ("pos", "neg"))
            below = np.cumsum(neg) - neg
            below -= np.repeat(below[starts], np.diff(np.r_[starts, len(neg)]))
            sums = [np.add.reduceat(x, starts) for x in (pos, neg, pos * (below + neg / 2))]
            groups = [batch.column(c).take(pa.array(starts)) for c in group_cols]
            columns = [pa.array(at + np.arange(len(starts))), *(pa.array(x.astype(np.int64)) for x in sums[:2]), pa.array(sums[2])]
            yield pa.RecordBatch.from_arrays([*groups, *columns], names=[*group_cols, "at", "pos", "neg", "wins"])
            at += len(starts)

    return run


def auc_from_counts(per_score: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., n_pos, n_neg, auc)`` from ``score_counts`` output."""
    g = list(group_cols)
    ordered = per_score.select(*g, "s", "pos", "neg").repartitionByRange(*g, "s").sortWithinPartitions(*g, "s")
    numbers = [StructField("at", LongType()), StructField("pos", LongType()), StructField("neg", LongType()), StructField("wins", DoubleType())]
    won = ordered.mapInArrow(_won(g), StructType([*per_score.select(*g).schema.fields, *numbers]))
    earlier = F.coalesce(F.sum("neg").over(Window.partitionBy(*g).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wins = F.col("wins") + F.col("pos").cast("double") * F.col("earlier").cast("double")
    sums = won.withColumn("earlier", earlier).groupBy(*g).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(wins).alias("wins"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    auc = F.when(both, F.col("wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return sums.select(*g, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"))


def exact_auc(df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., n_pos, n_neg, auc)``; auc NULL when a class is absent.

    Labels must be 0 or 1 and scores non-NULL; filter before calling.
    """
    return auc_from_counts(score_counts(df, label_col, score_col, group_cols), group_cols)


def quality_by_segment(df: DataFrame, label_col: str, score_col: str, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """How well a score does within each value of each column, all in one pass.

    ``(column, value, n, observed_rate, mean_probability, accuracy, auc)``;
    values are compared as text, exactly as written, and NULL is a value of its
    own. Everything follows from the label counts per segment and score.
    """
    segments = category_long(df, cols, [label_col, score_col]).select(
        "column", F.coalesce("value", F.lit("")).alias("value"), F.col("value").isNull().alias("absent"), label_col, score_col
    )
    g = ["column", "value", "absent"]  # NULL is kept apart by a flag, since joins drop NULL keys
    per_score = materialize(score_counts(segments, label_col, score_col, g))
    rows = F.col("pos") + F.col("neg")
    sums = per_score.groupBy(*g).agg(
        F.sum(rows).alias("n"), F.sum("pos").alias("n_one"), F.sum(F.col("s") * rows).alias("total"),
        F.sum(F.when(F.col("s") > threshold, F.col("pos")).otherwise(F.col("neg"))).alias("correct"),
    )
    share = lambda part: F.col(part).cast("double") / F.col("n").cast("double")
    return sums.join(auc_from_counts(per_score, g).select(*g, "auc"), g).select(
        "column", F.when(~F.col("absent"), F.col("value")).alias("value"), "n", share("n_one").alias("observed_rate"),
        share("total").alias("mean_probability"), share("correct").alias("accuracy"), "auc",
    )


def binned_auc(spark: SparkSession, df: DataFrame, label_col: str, score_col: str, bins: int = 1000) -> DataFrame:
    """``(n_pos, n_neg, auc)`` from a ROC curve of at most ``bins`` thresholds.

    Spark's evaluator down-samples the sorted distinct scores into ``bins``
    groups, so the curve has at most that many points.
    """
    counts = df.agg(
        F.count_if(F.col(label_col) == 1).alias("n_pos"), F.count_if(F.col(label_col) == 0).alias("n_neg")
    ).first()
    auc = None
    if counts.n_pos > 0 and counts.n_neg > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=bins
        )
        prepared = df.select(F.col(score_col).cast("double").alias(score_col), F.col(label_col).cast("double").alias(label_col))
        auc = float(evaluator.evaluate(prepared))
    return spark.createDataFrame([(counts.n_pos, counts.n_neg, auc)], "n_pos bigint, n_neg bigint, auc double")


def accuracy_f1(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """``(n, accuracy, weighted_f1)`` from one aggregation of the confusion counts.

    F1 of each class is weighted by that class's share of the labels; a class
    with precision + recall = 0 contributes 0.
    """
    y, p = F.col(label_col), F.col(prediction_col)
    c = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    tp, fn, fp, tn = (F.col(k).cast("double") for k in ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn

    def f1(true_pos, false_pos, false_neg):
        precision = F.try_divide(true_pos, true_pos + false_pos)
        recall = F.try_divide(true_pos, true_pos + false_neg)
        return F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))

    weighted = F.try_divide(f1(tp, fp, fn) * (tp + fn) + f1(tn, fn, fp) * (tn + fp), n)
    return c.select(n.cast("long").alias("n"), F.try_divide(tp + tn, n).alias("accuracy"), weighted.alias("weighted_f1"))


def confusion_counts(df: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., tp, fn, fp, tn)``."""
    y, p = F.col(label_col), F.col(prediction_col)
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
