"""Feature recipes: fitted once on training rows, applied unchanged elsewhere.

A recipe is a chain of Spark ML stages, saved and loaded as one
``PipelineModel``:

* ``ModeImputer``: a category's NULLs become its training mode (most frequent
  non-NULL value, ties to the smallest string). Spark's ``Imputer`` handles
  numbers only, so this one small estimator is our own.
* ``SQLTransformer``: ``is_alone`` = 1 when ``sibsp + parch = 0``, else 0.
* ``Imputer(strategy="mean")``: NULL and NaN become the training mean.
* ``StringIndexer(handleInvalid="keep")``: codes by descending training
  frequency, ties in string order; NULL and unseen values get the vocabulary
  size. All category columns are indexed by one estimator, in one pass.
* ``VectorAssembler``: the feature vector, in the recipe's order.

Two recipes exist: the 8-feature preparation recipe and the 7-feature recipe
the classifier is trained on, which has no mode fill and no flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.cleaning import top_by_count

# Types of the passenger columns a recipe reads; scoring input is cast to them.
PASSENGER_TYPES = {
    "pclass": "int",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "fare": "double",
    "embarked": "string",
}


class ModeImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs of text columns with their training mode."""

    def __init__(self, inputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        found = {r["column"]: r["value"] for r in top_by_count(dataset, cols).collect()}
        missing = [c for c in cols if c not in found]
        if missing:
            raise ValueError(f"no non-NULL value to take a mode from in column(s) {missing}")
        return ModeImputerModel(inputCols=cols, fillValues=[found[c] for c in cols])


class ModeImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(
        Params._dummy(), "fillValues", "fill value per input column", typeConverter=TypeConverters.toListString
    )

    def __init__(self, inputCols: Sequence[str] | None = None, fillValues: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if fillValues is not None:
            self._set(fillValues=list(fillValues))

    def getFillValues(self) -> list[str]:
        return self.getOrDefault(self.fillValues)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = dict(dataset.dtypes)
        fills = dict(zip(self.getInputCols(), self.getFillValues()))
        return dataset.withColumns(
            {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in fills.items()}
        )


@dataclass(frozen=True)
class FeatureRecipe:
    """Which columns are filled, flagged, indexed, and the vector's order."""

    features: tuple[str, ...]
    mean_cols: tuple[str, ...] = ("age", "fare")
    category_cols: tuple[str, ...] = ("sex", "embarked", "pclass")
    mode_cols: tuple[str, ...] = ()
    alone_flag: bool = False

    @property
    def terms(self) -> list[str]:
        """Feature names without the ``_imputed`` and ``_index`` suffixes."""
        return [f.removesuffix("_imputed").removesuffix("_index") for f in self.features]


PREPARATION = FeatureRecipe(
    features=("age_imputed", "sibsp", "parch", "fare_imputed", "is_alone", "sex_index", "embarked_index", "pclass_index"),
    mode_cols=("embarked",),
    alone_flag=True,
)
TRAINING = FeatureRecipe(
    features=("age_imputed", "fare_imputed", "sibsp", "parch", "sex_index", "embarked_index", "pclass_index"),
)

REQUIRED = ("sibsp", "parch")

ALONE_SQL = (
    "SELECT *, CAST(coalesce(CAST(sibsp AS BIGINT) + CAST(parch AS BIGINT) = 0, false) AS INT) AS is_alone "
    "FROM __THIS__"
)


def recipe_stages(recipe: FeatureRecipe) -> list:
    stages: list = []
    if recipe.mode_cols:
        stages.append(ModeImputer(inputCols=list(recipe.mode_cols)))
    if recipe.alone_flag:
        stages.append(SQLTransformer(statement=ALONE_SQL))
    stages.append(
        Imputer(
            inputCols=list(recipe.mean_cols),
            outputCols=[f"{c}_imputed" for c in recipe.mean_cols],
            strategy="mean",
        )
    )
    stages.append(
        StringIndexer(
            inputCols=list(recipe.category_cols),
            outputCols=[f"{c}_index" for c in recipe.category_cols],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        )
    )
    stages.append(VectorAssembler(inputCols=list(recipe.features), outputCol="features"))
    return stages


def feature_pipeline(recipe: FeatureRecipe) -> Pipeline:
    return Pipeline(stages=recipe_stages(recipe))


def conform(df: DataFrame) -> DataFrame:
    """Cast the passenger columns present in ``df`` to the training types."""
    types = {c: t for c, t in PASSENGER_TYPES.items() if c in df.columns}
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def split_usable(df: DataFrame, required: Sequence[str] = REQUIRED) -> tuple[DataFrame, DataFrame]:
    """Rows a recipe can use, and the rest (a NULL in a required column)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def fit_recipe(train: DataFrame, recipe: FeatureRecipe):
    """Fit the recipe on the usable training rows."""
    usable, _ = split_usable(conform(train))
    return feature_pipeline(recipe).fit(usable)


def features_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))
