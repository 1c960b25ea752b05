"""The decision model: preprocessing, boosted trees, grouped validation.

Preprocessing is fitted with two small aggregations (means and population
standard deviations of the numeric inputs, distinct values of the
categories) and frozen into a ``SQLTransformer`` statement, so the fitted
scaler and one-hot encoder are plain JVM expressions that save, load and run
with the trees as one ``PipelineModel``.  Slot names follow the
``num__<column>`` / ``cat__<column>_<value>`` convention.  Values can hold any
text, so the column of a category slot spells its value in hexadecimal digits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swingtake.operators.boosting import fit_trees

NUMERIC_INPUTS = ("release_speed", "release_spin_rate", "release_extension", "plate_x",
                  "plate_z", "balls", "strikes", "outs_when_up")
CATEGORICAL_INPUTS = ("pitch_type", "stand", "p_throws")
LABEL = "decision_delta"
NULL_SLOT = "nan"


@dataclass
class BoostSettings:
    """Boosted-tree settings.

    ``learning_rate`` is the shrinkage of each tree on the squared-error
    residual.  Spark's squared-error gradient carries a factor of 2, so the
    trees' step size is half the learning rate.
    """
    n_trees: int = 600
    learning_rate: float = 0.05
    max_depth: int = 6
    row_sample: float = 0.85
    column_sample: float = 0.8
    max_bins: int = 256
    seed: int = 42
    checkpoint_interval: int = 10

    def regressor(self, features: str = "features", label: str = LABEL) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=features, labelCol=label, predictionCol="prediction",
            maxIter=self.n_trees, stepSize=self.learning_rate / 2.0, maxDepth=self.max_depth,
            subsamplingRate=self.row_sample, featureSubsetStrategy=str(self.column_sample),
            lossType="squared", maxBins=self.max_bins, seed=self.seed,
            cacheNodeIds=True, checkpointInterval=self.checkpoint_interval)


@dataclass
class Preprocessing:
    """Fitted scaler statistics and category slots."""
    stats: dict[str, tuple[float, float]]
    categories: dict[str, list[str | None]] = field(default_factory=dict)

    @property
    def slot_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.stats]
        for c, values in self.categories.items():
            names += [f"cat__{c}_{NULL_SLOT if v is None else v}" for v in values]
        return names

    @property
    def slot_columns(self) -> list[str]:
        """Column of each slot in the design transformer's output, in the same order."""
        return [slot for group in self.slot_groups for slot in group]

    @property
    def slot_groups(self) -> list[list[str]]:
        """The slot columns of each input: one if it is numeric, else one per value."""
        return [[f"num__{c}"] for c in self.stats] + [
            [_category_column(c, v) for v in values] for c, values in self.categories.items()]


def _category_column(column: str, value: str | None) -> str:
    return f"cat__{column}__" + ("null" if value is None else "x" + value.encode("utf-8").hex())


def _slot_name(column: str) -> str:
    """The readable name of a slot column."""
    if not column.startswith("cat__"):
        return column
    source, _, value = column.removeprefix("cat__").rpartition("__")
    return f"cat__{source}_" + (NULL_SLOT if value == "null" else bytes.fromhex(value[1:]).decode("utf-8"))


def _sql_double(x: float) -> str:
    return f"CAST('{repr(float(x))}' AS DOUBLE)"


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fit_preprocessing(df: DataFrame, numeric=NUMERIC_INPUTS, categorical=CATEGORICAL_INPUTS
                      ) -> Preprocessing:
    """Means and population standard deviations, and the seen category values.

    Categories are sorted by code point; null, when present, is a last slot
    named ``nan``.
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first() if aggs else None
    stats = {}
    for c in numeric:
        mean = row[f"m_{c}"]
        sd = row[f"s_{c}"]
        mean = 0.0 if mean is None else float(mean)
        sd = 1.0 if sd is None or sd == 0 or math.isnan(sd) else float(sd)
        stats[c] = (mean, sd)
    categories = {}
    for c in categorical:
        values = [r[c] for r in df.select(c).distinct().collect()]
        seen = sorted(v for v in values if v is not None)
        if any(v is None for v in values):
            seen.append(None)
        categories[c] = seen
    return Preprocessing(stats, categories)


def scaled_expressions(prep: Preprocessing, null_as: float | None = None) -> list[str]:
    """SQL expressions of the scaled numeric slots."""
    out = []
    for c, (mean, sd) in prep.stats.items():
        expr = f"(CAST({_quoted(c)} AS DOUBLE) - {_sql_double(mean)}) / {_sql_double(sd)}"
        if null_as is not None:
            expr = f"coalesce({expr}, {_sql_double(null_as)})"
        out.append(f"{expr} AS {_quoted('num__' + c)}")
    return out


def onehot_expressions(prep: Preprocessing) -> list[str]:
    """SQL expressions of the one-hot slots; unseen values give all zeros."""
    out = []
    for c, values in prep.categories.items():
        for v in values:
            name = _category_column(c, v)
            test = f"{_quoted(c)} IS NULL" if v is None else f"{_quoted(c)} = {_sql_string(v)}"
            out.append(f"CASE WHEN {test} THEN 1.0D ELSE 0.0D END AS {_quoted(name)}")
    return out


def design_transformer(prep: Preprocessing, null_as: float | None = 0.0) -> SQLTransformer:
    """A persistable transformer adding every slot column to its input."""
    exprs = scaled_expressions(prep, null_as) + onehot_expressions(prep)
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def scaled_columns(df: DataFrame, prep: Preprocessing) -> DataFrame:
    """Add the scaled numeric slots; null stays null."""
    return df.selectExpr("*", *scaled_expressions(prep))


def design_array(df: DataFrame, prep: Preprocessing) -> Column:
    """The design vector as ``array<double>``; null numerics become NaN."""
    return F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(float("nan")))
                     for n in prep.slot_columns])


def check_labels(df: DataFrame, label: str = LABEL) -> None:
    """Training data must have a label on every row."""
    if not df.where(F.col(label).isNull()).limit(1).isEmpty():
        raise ValueError(f"{label} is null in some training rows; a model needs every label")


def fit_model(train: DataFrame, settings: BoostSettings | None = None, label: str = LABEL
              ) -> PipelineModel:
    """Fit preprocessing on ``train`` and the boosted trees on its design matrix."""
    settings = settings or BoostSettings()
    check_labels(train, label)
    prep = fit_preprocessing(train)
    design = design_transformer(prep)
    inputs = list(NUMERIC_INPUTS) + list(CATEGORICAL_INPUTS) + [label]
    trees = fit_trees(design.transform(train.select(*inputs)), prep.slot_groups, label, settings)
    return PipelineModel(stages=[
        design,
        VectorAssembler(inputCols=prep.slot_columns, outputCol="features", handleInvalid="keep"),
        trees,
    ])


def slot_names(model: PipelineModel) -> list[str]:
    """Names of the design-matrix slots, in vector order."""
    return [_slot_name(c) for c in slot_columns(model)]


def slot_columns(model: PipelineModel) -> list[str]:
    """Columns of the design-matrix slots in the output of the model's first stage."""
    return list(model.stages[1].getInputCols())


def predict(model: PipelineModel, df: DataFrame, keep=("src_order", "batter")) -> DataFrame:
    """``keep`` columns and ``pred`` (runs per pitch) for every row of ``df``.

    The assembler would store the slots as sparse vectors, which every node of every
    tree has to search; the same values in dense vectors are looked up at once.
    """
    inputs = list(NUMERIC_INPUTS) + list(CATEGORICAL_INPUTS)
    cols = [c for c in keep if c in df.columns]
    design, assembler, trees = model.stages
    wide = design.transform(df.select(*[c for c in cols if c not in inputs], *inputs))
    scored = trees.transform(wide.withColumn(assembler.getOutputCol(), array_to_vector(F.array(*assembler.getInputCols()))))
    return scored.select(*cols, F.col("prediction").alias("pred"))


def mean_absolute_error(scored: DataFrame, label: str = LABEL) -> DataFrame:
    return scored.agg(F.avg(F.abs(F.col("pred") - F.col(label))).alias("mae"))
