"""Shared training, evaluation and persistence for the linear models used by the prediction jobs."""

from __future__ import annotations

import datetime
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.functions.digest import table_digest
from longstop.operators.actions import run_concurrently
from longstop.operators.sizing import get_rows_per_task
from longstop.session import defaults
from longstop.sources import storage

# Models are trained on matches before this date and evaluated on the rest.
HOLDOUT_FROM = datetime.date(2022, 1, 1)

_VERSION_PREFIX = "v"
_METADATA_FILE = "metadata.json"
# Keeps probabilities strictly between 0 and 1, even for extreme feature values.
_MAX_MARGIN = 15.0
# Training examples are several times larger than their stored rows, so avoid packing multiple files into one task.
_ONE_FILE_PER_TASK = {"spark.sql.files.openCostInBytes": "1g"}


@dataclass(frozen=True)
class PredictionTask:
    """Specifies a model's label and numeric feature columns.

    The ``label`` column is a regression target if ``classes`` is 0, and otherwise a boolean or zero-based class index.
    Set ``discrete`` if the features have bounded cardinality regardless of row count. Identical rows are then
    aggregated into one weighted example, so the cost of fitting stops growing with the data.
    """

    name: str
    features: tuple[str, ...]
    label: str
    classes: int = 0
    penalty: float = 1e-4
    discrete: bool = False


@dataclass(frozen=True)
class Model:
    """A fitted model with the row count and hash of its training data."""

    task: PredictionTask
    fitted: LogisticRegressionModel | LinearRegressionModel
    training_rows: int
    training_hash: str

    def estimate(self) -> Column:
        """Return the regression prediction."""
        return self._margin(self.fitted.intercept, self.fitted.coefficients)

    def chances(self) -> list[Column]:
        """Return class probabilities as native column expressions, so scoring stays within Spark codegen."""
        class_params = zip(
            self.fitted.interceptVector, self.fitted.coefficientMatrix.toArray()
        )
        odds = [
            F.exp(clamp(self._margin(*params), -_MAX_MARGIN, _MAX_MARGIN))
            for params in class_params
        ]
        if self.task.classes == 2:
            odds.insert(0, F.lit(1.0))
        return [class_odds / sum(odds) for class_odds in odds]

    def metrics(self, df: DataFrame) -> dict[str, float | None]:
        """Compute evaluation metrics on labelled data."""
        label = F.col(self.task.label).cast("double")
        if not self.task.classes:
            return df.agg(*regression_metrics(label, self.estimate())).first().asDict()
        scored_df = df.withColumn("_chances", F.array(*self.chances()))
        return (
            scored_df.agg(*classification_metrics(label.cast("int"), F.col("_chances")))
            .first()
            .asDict()
        )

    def _margin(self, intercept: float, weights) -> Column:
        return sum(
            (
                F.col(name) * float(weight)
                for name, weight in zip(self.task.features, weights)
            ),
            F.lit(float(intercept)),
        )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def classification_metrics(label: Column, probabilities: Column) -> list[Column]:
    """Return row count, log loss and accuracy aggregates for an array of class probabilities."""
    label_probability = F.get(probabilities, label)
    is_correct = (
        F.array_position(probabilities, F.array_max(probabilities)) == label + 1
    )
    return [
        F.count("*").alias("rows"),
        F.avg(-F.log(label_probability)).alias("log_loss"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    ]


def regression_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return row count, RMSE and MAE aggregates."""
    error = prediction - label
    return [
        F.count("*").alias("rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
    ]


def materialize_training_data(task: PredictionTask, df: DataFrame) -> DataFrame:
    """Materialize ``df`` into files that are each small enough for one Spark task in ``fit``."""
    return storage.materialize(df, task.name, get_rows_per_task(df.sparkSession))


def fit(task: PredictionTask, train_df: DataFrame) -> Model:
    """Fit a linear or logistic regression. ``train_df`` is scanned several times; see ``materialize_training_data``.

    One low-weight example with all-zero features is added per class. This ensures that empty input still
    produces a model, with uniform probabilities, and that no class has zero probability.
    """
    spark = train_df.sparkSession

    def build_examples(
        df: DataFrame, features: list[Column], label_col: str, weight: Column
    ) -> DataFrame:
        vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features))
        )
        return df.select(vector, F.col(label_col).cast("double"), weight).toDF(
            "features", "label", "weight"
        )

    features = [F.col(name) for name in task.features]
    if task.discrete:
        examples_df = build_examples(
            train_df.groupBy(*features, task.label).count(),
            features,
            task.label,
            F.col("count"),
        )
    else:
        examples_df = build_examples(train_df, features, task.label, F.lit(1.0))
    smoothing_df = build_examples(
        spark.range(0, max(task.classes, 1), 1, 1),
        [F.lit(0)] * len(features),
        "id",
        F.lit(1e-3),
    )
    if task.classes:
        estimator = LogisticRegression(
            weightCol="weight", regParam=task.penalty, tol=1e-5
        )
    else:
        estimator = LinearRegression(
            weightCol="weight", regParam=task.penalty, solver="normal"
        )
    with defaults(spark, _ONE_FILE_PER_TASK):
        fitted, (row_count, digest) = run_concurrently(
            spark,
            lambda: estimator.fit(examples_df.unionByName(smoothing_df)),
            lambda: train_df.agg(
                F.count("*"), table_digest(*task.features, task.label)
            ).first(),
        )
    return Model(task, fitted, row_count, digest)


def fit_and_save(
    task: PredictionTask,
    df: DataFrame,
    date_col: str,
    models_dir: str,
    holdout_from: datetime.date,
) -> tuple[Model, DataFrame]:
    """Train a model on rows dated before ``holdout_from``, evaluate it on the rest and save it.

    Returns the model and the holdout set.
    """
    df = materialize_training_data(task, df)
    holdout_df = df.filter(F.col(date_col) >= holdout_from)
    model = fit(task, df.filter(F.col(date_col) < holdout_from))
    save_model(
        df.sparkSession, model, models_dir, {"held_out": model.metrics(holdout_df)}
    )
    return model, holdout_df


def save_model(
    spark: SparkSession, model: Model, models_dir: str, metrics: Mapping[str, Mapping]
) -> str:
    """Save a model as the next version, ``<models_dir>/<name>/v<N>``, and return that directory.

    ``metadata.json`` records the features, metrics and training data hash. It is written last
    as a commit marker, and versions without it are ignored.
    """
    versions = storage.list_folder_numbers(
        spark, storage.join(models_dir, model.task.name), _VERSION_PREFIX
    )
    version_dir = _version_folder(models_dir, model.task, max(versions, default=0) + 1)
    model.fitted.save(storage.join(version_dir, "model"))
    metadata = {
        "features": model.task.features,
        "label": model.task.label,
        "metrics": metrics,
        "training_rows": model.training_rows,
        "training_hash": model.training_hash,
    }
    storage.write_text(
        spark, storage.join(version_dir, _METADATA_FILE), json.dumps(metadata, indent=2)
    )
    return version_dir


def load_model(
    spark: SparkSession,
    task: PredictionTask,
    models_dir: str,
    version: int | None = None,
) -> Model:
    """Load a saved model, defaulting to the latest complete version."""
    saved_versions = storage.list_folder_numbers(
        spark, storage.join(models_dir, task.name), _VERSION_PREFIX
    )
    versions = saved_versions if version is None else [version]
    candidate_dirs = (
        _version_folder(models_dir, task, number) for number in reversed(versions)
    )
    version_dir = next(
        (
            path
            for path in candidate_dirs
            if storage.exists(spark, storage.join(path, _METADATA_FILE))
        ),
        None,
    )
    if version_dir is None:
        raise FileNotFoundError(f"No {task.name} model in {models_dir}")
    metadata = json.loads(
        storage.read_text(spark, storage.join(version_dir, _METADATA_FILE))
    )
    if tuple(metadata["features"]) != task.features:
        raise ValueError(
            f"The model in {version_dir} was trained on other features: {metadata['features']}"
        )
    model_cls = LogisticRegressionModel if task.classes else LinearRegressionModel
    return Model(
        task,
        model_cls.load(storage.join(version_dir, "model")),
        metadata["training_rows"],
        metadata["training_hash"],
    )


def _version_folder(models_dir: str, task: PredictionTask, version: int) -> str:
    return storage.join(models_dir, task.name, f"{_VERSION_PREFIX}{version}")
