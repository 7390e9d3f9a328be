"""Binomial logistic regression on a feature recipe, and its cross-validation.

The classifier is Spark's ``LogisticRegression`` as the last stage of the
recipe's pipeline, so the fitted model (fills, codes, coefficients) is saved
and loaded as one unit. It minimises mean log-loss plus
``regParam / 2 * sum_j (s_j * b_j)^2`` with ``s_j`` the sample standard
deviation of feature ``j``; the intercept is not penalised.

Cross-validation keeps the per-fold refit of the recipe (no statistics leak
from held-out rows) but fits the recipe once per fold, not once per grid
setting: the grid only touches the classifier. Each fold's features are
persisted while its settings are fitted, and all held-out AUCs are computed in
one grouped job. A fit that converges before its iteration limit is also the
fit of every higher limit. Each optimiser step is a small job, so fits run side
by side, over no more partitions than their rows need (``packed``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.features import FeatureRecipe, conform, recipe_stages, split_usable
from tidemark.operators.logistic import Fit, Line, fit_together
from tidemark.operators.metrics import auc_from_counts, exact_auc, score_counts
from tidemark.session import materialize

LABEL = "survived"
TRAINING_REQUIRED = ("survived", "sibsp", "parch")

# Settings of a "converged" fit: enough iterations and a tight tolerance.
CONVERGED_MAX_ITER = 1000
CONVERGED_TOL = 1e-12


# Rows of a few numbers each that one task of an optimiser step sums up.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Setting:
    reg_param: float
    max_iter: int


def grid(reg_params: Sequence[float], max_iters: Sequence[int]) -> list[Setting]:
    """The grid in order: regularisation outer, iteration limit inner."""
    return [Setting(float(r), int(m)) for r in reg_params for m in max_iters]


def classifier(setting: Setting, tol: float = 1e-6) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        family="binomial",
        regParam=setting.reg_param,
        elasticNetParam=0.0,
        maxIter=setting.max_iter,
        tol=tol,
        standardization=True,
        fitIntercept=True,
    )


def training_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows training can use (label and counts present), and the rest."""
    return split_usable(conform(df), TRAINING_REQUIRED)


def packed(df: DataFrame, n_rows: int) -> DataFrame:
    """``df``, which has about ``n_rows`` rows, in as few partitions as keep a task's share bounded."""
    return df.coalesce(max(1, -(-n_rows // ROWS_PER_TASK)))


def fit_classifier(train: DataFrame, recipe: FeatureRecipe, setting: Setting, tol: float = 1e-6) -> PipelineModel:
    """Recipe plus classifier, fitted on the usable training rows, as one model."""
    usable, _ = training_rows(train)
    return Pipeline(stages=recipe_stages(recipe) + [classifier(setting, tol)]).fit(packed(usable, usable.count()))


def class_one_probability() -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``probability`` (class 1) and ``prediction`` (1 when probability > 0.5)."""
    out = model.transform(df)
    keep = [c for c in df.columns]
    p = class_one_probability()
    return out.select(*keep, p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("prediction"))


def coefficients(model: PipelineModel, recipe: FeatureRecipe) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    values = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(recipe.terms, [float(v) for v in values]))


def fold_of(key: str, folds: int) -> Column:
    """A stable fold: the key modulo the fold count, the same on every run and partitioning."""
    return F.pmod(F.col(key), F.lit(folds)).cast("int")


def cross_validate(
    train: DataFrame,
    recipe: FeatureRecipe,
    settings: Sequence[Setting],
    key: str = "passenger_id",
    folds: int = 3,
    parallelism: int = 6,
) -> DataFrame:
    """Held-out exact AUC per fold and setting: ``(fold, reg_param, max_iter, n_train, n_test, auc)``."""
    usable, _ = training_rows(train)
    rows = usable.withColumn("_fold", fold_of(key, folds))
    spark = rows.sparkSession
    n_rows = rows.count()
    persisted: list[DataFrame] = []

    def prepare(k: int) -> tuple[DataFrame, DataFrame, int, int]:
        fit_part, test_part = rows.where(F.col("_fold") != k), rows.where(F.col("_fold") == k)
        features = Pipeline(stages=recipe_stages(recipe)).fit(fit_part)
        fit_x, test_x = (
            packed(features.transform(part).select(LABEL, "features"), n_rows).persist(StorageLevel.MEMORY_AND_DISK)
            for part in (fit_part, test_part)
        )
        persisted.extend([fit_x, test_x])
        return fit_x, test_x, fit_x.count(), test_x.count()

    def fit_limits(task: tuple[int, float]) -> tuple[dict[int, int], list[DataFrame]]:
        """For one fold and regularisation: which limit's fit stands for each limit, and the held-out scores of those fits."""
        k, reg_param = task
        fit_x, test_x, *_ = prepared[k]
        stands_for, scores, converged = {}, [], None
        for max_iter in sorted({s.max_iter for s in settings if s.reg_param == reg_param}):
            if converged is None:
                model = classifier(Setting(reg_param, max_iter)).fit(fit_x)
                scores.append(
                    model.transform(test_x).select(
                        F.lit(k).alias("fold"), F.lit(reg_param).alias("reg_param"), F.lit(max_iter).alias("max_iter"),
                        F.col(LABEL), class_one_probability().alias("score"),
                    )
                )
                # The history starts with the loss before the first step.
                if len(model.summary.objectiveHistory) <= max_iter:
                    converged = max_iter
            stands_for[max_iter] = converged or max_iter
        return stands_for, scores

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            prepared = list(pool.map(prepare, range(folds)))
            tasks = [(k, r) for k in range(folds) for r in dict.fromkeys(s.reg_param for s in settings)]
            fitted = dict(zip(tasks, pool.map(fit_limits, tasks), strict=True))
        held_out = reduce(DataFrame.unionByName, [part for _, scores in fitted.values() for part in scores])
        aucs = exact_auc(held_out, LABEL, "score", ["fold", "reg_param", "max_iter"]).collect()  # at most folds x settings rows
        found = {(r.fold, r.reg_param, r.max_iter): r.auc for r in aucs}
        result = [
            (k, s.reg_param, s.max_iter, *prepared[k][2:], found[k, s.reg_param, fitted[k, s.reg_param][0][s.max_iter]])
            for k in range(folds) for s in settings if (k, s.reg_param, fitted[k, s.reg_param][0][s.max_iter]) in found
        ]
        return spark.createDataFrame(result, "fold int, reg_param double, max_iter int, n_train bigint, n_test bigint, auc double")
    finally:
        for df in persisted:
            df.unpersist()


def out_of_fold(
    train: DataFrame, recipe: FeatureRecipe, setting: Setting, tol: float = 1e-6, key: str = "passenger_id", folds: int = 3
) -> DataFrame:
    """Every usable training row, scored by a model (recipe included) that was fitted on the other folds."""
    usable, _ = training_rows(train)
    parts = []
    for k in range(folds):
        model = fit_classifier(usable.where(fold_of(key, folds) != k), recipe, setting, tol)
        parts.append(scored(model, usable.where(fold_of(key, folds) == k)))
    return reduce(DataFrame.unionByName, parts)


def fit_trees(train: DataFrame, recipe: FeatureRecipe, trees: int = 100, depth: int = 6) -> PipelineModel:
    """Recipe plus a random forest, fitted on the usable training rows, as one model.

    Category codes are ordered by frequency and split like numbers, so any number of categories works.
    """
    usable, _ = training_rows(train)
    prepare = Pipeline(stages=recipe_stages(recipe)).fit(usable)
    # Two classes and plain numbers, whatever the rows at hand hold.
    label = F.col(LABEL).cast("double").alias(LABEL, metadata={"ml_attr": {"type": "nominal", "vals": ["0", "1"]}})
    numbers = F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": len(recipe.features)}})
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=LABEL, numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1
    )
    return PipelineModel(stages=[*prepare.stages, forest.fit(prepare.transform(usable).select(label, numbers))])


def compare_classifiers(
    train: DataFrame, fits: Mapping[str, Callable[[DataFrame], PipelineModel]], key: str = "passenger_id", folds: int = 3
) -> DataFrame:
    """Every usable training row with its fold and one column per classifier in ``fits``.

    A column holds the class-1 probability under a model fitted on the other folds.
    """
    usable, _ = training_rows(train)
    rows = materialize(usable.select("*", fold_of(key, folds).alias("fold")))
    parts = []
    for k in range(folds):
        part = rows.where(F.col("fold") == k)
        for name, fit in fits.items():
            part = scored(fit(rows.where(F.col("fold") != k)), part).drop("prediction").withColumnRenamed("probability", name)
        parts.append(part)
    return reduce(DataFrame.unionByName, parts).select(key, LABEL, "fold", *fits)


def compare_recipes(
    train: DataFrame,
    recipes: Mapping[str, FeatureRecipe],
    reg_param: float,
    key: str = "passenger_id",
    folds: int = 3,
) -> DataFrame:
    """Mean held-out AUC of each recipe over the same folds: ``(recipe, cv_auc)``.

    Means and codes do not depend on which features are used together, so in
    each fold they are fitted once for all recipes; a recipe only picks its
    columns. All classifiers are fitted together, each to its minimum. A fold
    without both classes has no AUC and is left out of the mean.
    """
    # Every fold reads the rows several times; what they were joined from is read once.
    usable = materialize(training_rows(train)[0])
    every = FeatureRecipe(
        features=tuple(dict.fromkeys(f for r in recipes.values() for f in r.features)),
        mean_cols=tuple(dict.fromkeys(c for r in recipes.values() for c in r.mean_cols)),
        category_cols=tuple(dict.fromkeys(c for r in recipes.values() for c in r.category_cols)),
        mode_cols=tuple(dict.fromkeys(c for r in recipes.values() for c in r.mode_cols)),
        alone_flag=any(r.alone_flag for r in recipes.values()),
    )
    rows = packed(prepared_folds(usable, every, key, folds), usable.count()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = {
            (k, name): Fit(k, tuple(every.features.index(f) for f in recipe.features), reg_param)
            for k in range(folds) for name, recipe in recipes.items()
        }
        lines = dict(zip(fits, fit_together(rows, list(fits.values())), strict=True))
        # Reduced to label counts per score before the prepared folds are released.
        counts = materialize(score_counts(held_out_scores(rows, lines), "label", "score", ["fold", "name"]))
    finally:
        rows.unpersist()
    return auc_from_counts(counts, ["fold", "name"]).groupBy(F.col("name").alias("recipe")).agg(F.avg("auc").alias("cv_auc"))


def prepared_folds(usable: DataFrame, recipe: FeatureRecipe, key: str, folds: int) -> DataFrame:
    """``(fold, label, x0, x1, ...)``: each row's features as the recipe gives them when fitted without fold 0, 1, ..."""
    rows = usable.withColumn("fold", fold_of(key, folds)).where(F.col("fold").isNotNull())
    out = rows
    for k in range(folds):
        model = Pipeline(stages=recipe_stages(recipe)).fit(rows.where(F.col("fold") != k))
        out = model.transform(out).select(*out.columns, vector_to_array("features").alias(f"x{k}"))
    return out.select("fold", F.col(LABEL).alias("label"), *[f"x{k}" for k in range(folds)])


def held_out_scores(rows: DataFrame, lines: Mapping[tuple[int, str], Line]) -> DataFrame:
    """``(fold, label, name, score)``: every row under each name's regression that was fitted without the row's fold."""
    of_fold: dict[int, list[Column]] = {}
    for (k, name), line in lines.items():
        of_fold.setdefault(k, []).append(F.struct(F.lit(name).alias("name"), line.probability().alias("score")))
    scores = [rows.where(F.col("fold") == k).select("fold", "label", F.inline(F.array(*found))) for k, found in of_fold.items()]
    return reduce(DataFrame.unionByName, scores)


def contributions(model: PipelineModel, recipe: FeatureRecipe, train: DataFrame, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """How far each feature moves each row's log-odds from those of the average training row.

    One row per row of ``df`` and feature: ``(keep..., feature, value,
    contribution)``. A row's contributions add up to its log-odds minus those
    of a row with every feature at its mean over ``train``.
    """
    prepare, lr = PipelineModel(stages=model.stages[:-1]), model.stages[-1]
    means = prepare.transform(train).select(Summarizer.mean(F.col("features")).alias("means")).first().means
    x = F.col("x")
    parts = [
        F.struct(F.lit(term).alias("feature"), x[i].alias("value"), (F.lit(float(b)) * (x[i] - F.lit(float(m)))).alias("contribution"))
        for i, (term, b, m) in enumerate(zip(recipe.terms, lr.coefficients, means))
    ]
    return prepare.transform(df).select(*keep, vector_to_array("features").alias("x")).select(*keep, F.inline(F.array(*parts)))


def summarize_cv(per_fold: DataFrame, settings: Sequence[Setting]) -> list[tuple[Setting, float | None]]:
    """Mean held-out AUC per setting, in grid order (a small, collected table)."""
    means = {
        (r.reg_param, r.max_iter): r.cv_auc
        for r in per_fold.groupBy("reg_param", "max_iter").agg(F.avg("auc").alias("cv_auc")).collect()
    }
    return [(s, means.get((s.reg_param, s.max_iter))) for s in settings]


def best_setting(summary: Sequence[tuple[Setting, float | None]]) -> Setting:
    """Highest mean AUC; the earlier grid entry wins a tie."""
    best, best_auc = None, None
    for s, auc in summary:
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = s, auc
    return best if best is not None else summary[0][0]
