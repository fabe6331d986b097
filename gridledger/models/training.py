"""Shared workflow for supervised models: split, train, save, score with the saved model and log metrics."""

from __future__ import annotations

import logging
import uuid
from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    sha2,
    substring,
    when,
)

from gridledger.environment import Environment
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import Feed, RawFeedFrames

log = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"


class Predictor(ABC):
    """Base class that defines a model's target, features, pipeline stages and evaluation metrics.

    The scored output has the columns ``key``, ``split``, ``actual`` and ``predicted`` (cast to ``predicted_type``).
    """

    name: str
    key: str
    actual: str
    predicted: str
    predicted_type = "double"
    feeds: tuple[Feed, ...]

    @abstractmethod
    def records(self, raw: RawFeedFrames) -> DataFrame:
        """Return one row per key from the raw data of ``feeds``."""

    @abstractmethod
    def target(self) -> Column:
        """Return the target value, which is null for unlabeled rows that need a prediction."""

    @abstractmethod
    def features(self) -> list[Column]:
        """Return the feature columns, which must be finite doubles on every row."""

    @abstractmethod
    def label(self, actual: Column) -> Column:
        """Convert the target value to the training label."""

    @abstractmethod
    def stages(self) -> list[Estimator]:
        """Return the pipeline's estimators, which read the ``features`` and ``label`` columns."""

    @abstractmethod
    def estimate(self, model: PipelineModel) -> Column:
        """Derive the prediction from the output columns of the fitted stages."""

    @abstractmethod
    def judge(self, scored: DataFrame) -> DataFrame:
        """Return a single row of evaluation metrics for the test split."""


def assign_split(key: Column, actual: Column) -> Column:
    """Assign each row a split, holding out 3/16 of labeled rows by key hash so the split is stable across runs."""
    is_held_out = substring(sha2(key, 256), 1, 1).isin("0", "1", "2")
    return when(actual.isNull(), SCORE).when(is_held_out, TEST).otherwise(TRAIN)


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(col("split") == split)


def build_examples(predictor: Predictor, raw: RawFeedFrames) -> DataFrame:
    inputs = array(*predictor.features()).alias("inputs")
    examples = predictor.records(raw).select(
        predictor.key, predictor.target().alias(predictor.actual), inputs
    )
    return examples.withColumn(
        "split", assign_split(col(predictor.key), col(predictor.actual))
    )


def train(env: Environment, predictor: Predictor, examples: DataFrame) -> str | None:
    """Fit on the training split and save the model to a new folder. Return its path, or None if the split is empty."""
    train_df = filter_by_split(examples, TRAIN).withColumn(
        "label", predictor.label(col(predictor.actual))
    )
    if train_df.isEmpty():
        return None
    folder = f"{env.root}/models/{predictor.name}/{uuid.uuid4().hex}"
    Pipeline(stages=predictor.stages()).fit(_with_feature_vector(train_df)).save(folder)
    return folder


def score(predictor: Predictor, folder: str | None, examples: DataFrame) -> DataFrame:
    """Score every row with the model saved in ``folder``. Predictions are null if there is no model."""
    prediction = lit(None)
    if folder:
        model = PipelineModel.load(folder)
        examples = model.transform(_with_feature_vector(examples))
        prediction = predictor.estimate(model)
    predicted_col = prediction.cast(predictor.predicted_type).alias(predictor.predicted)
    return examples.select(predictor.key, "split", predictor.actual, predicted_col)


def train_and_score(
    env: Environment, predictor: Predictor, raw: RawFeedFrames
) -> DataFrame:
    """Train a model, write its predictions for all rows, and append its test metrics to the monitoring tables."""
    examples = materialize(build_examples(predictor, raw))
    folder = train(env, predictor, examples)
    predictions_table = env.table(f"estimates/{predictor.name}")
    predictions_table.rebuild(score(predictor, folder, examples), model=folder)
    if folder:
        _log_metrics(env, predictor, folder, predictor.judge(predictions_table.read()))
    return predictions_table.read()


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def _log_metrics(
    env: Environment, predictor: Predictor, folder: str, metrics: DataFrame
) -> None:
    values = array(*(col(name).cast("double") for name in metrics.columns))
    metric_entries = explode(map_from_arrays(lit(metrics.columns), values)).alias(
        "measure", "value"
    )
    report = metrics.select(
        lit(predictor.name).alias("model"), lit(folder).alias("folder"), metric_entries
    )
    env.model_quality.declare(report.schema)
    appended = env.model_quality.append(report)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s on held-out rows: %s",
            predictor.name,
            dict(appended.select("measure", "value").collect()),
        )
