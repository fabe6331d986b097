"""Supervised models for hosting capacity, interconnection cost, withdrawal risk and DER type."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expm1,
    greatest,
    lit,
    ln,
    log1p,
    percentile_approx,
    when,
)

from gridledger.conform.crosswalk import CANONICAL_TYPES, join_crosswalk
from gridledger.conform.entities import (
    CIRCUIT,
    CIRCUIT_KEY,
    INSTALLED_DER,
    PLANNED_DER,
    Entity,
)
from gridledger.conform.records import conform, get_latest_rows, map_to_entity_schema
from gridledger.functions.amounts import is_finite
from gridledger.functions.parsing import parse_number, normalize_text
from gridledger.functions.records import business_key
from gridledger.models.features import (
    to_indicator,
    has_finite_log,
    clip_log,
    log_or_zero,
    log_scale_features,
    one_hot,
)
from gridledger.models.training import TEST, TRAIN, Predictor, filter_by_split
from gridledger.operators.lookup import lookup_join
from gridledger.planning.queue import COMPLETE, WITHDRAWN, normalized_request_status
from gridledger.sources.feeds import (
    TECHNOLOGY_COLUMNS,
    U1_INSTALLED,
    UTILITIES,
    RawFeedFrames,
)

# Circuit attributes used as features by the DER models.
CIRCUIT_INPUTS = ("max_hosting_capacity_mw", "voltage_kv", "shape_length")


class HostingCapacityPredictor(Predictor):
    """Decision tree for capacity, which steps with voltage class and falls with length. The tree learns the classes."""

    name, key, actual, predicted = (
        "hosting_capacity",
        "circuit_bk",
        "actual_mw",
        "predicted_mw",
    )
    feeds = CIRCUIT.feeds

    def records(self, raw: RawFeedFrames) -> DataFrame:
        return conform(CIRCUIT.only(*CIRCUIT_INPUTS, "segment_count"), raw)

    def target(self) -> Column:
        capacity = col("max_hosting_capacity_mw")
        return when((capacity >= 0) & is_finite(capacity), capacity)

    def features(self) -> list[Column]:
        size_features = log_scale_features(col("voltage_kv"), col("shape_length"))
        return [*_utility_features(), *size_features, log_or_zero(col("segment_count"))]

    def label(self, actual: Column) -> Column:
        return clip_log(log1p(actual))

    def stages(self) -> list[Estimator]:
        return [DecisionTreeRegressor(maxDepth=6, minInstancesPerNode=15, seed=0)]

    def estimate(self, model: PipelineModel) -> Column:
        return greatest(expm1("prediction"), lit(0.0))

    def judge(self, scored_df: DataFrame) -> DataFrame:
        return _evaluate_mae_vs_baseline(
            scored_df, col(self.actual), col(self.predicted)
        )


class InterconnectionCostPredictor(Predictor):
    """Log-log linear regression for cost, which follows a power law in rating with a factor per type and utility."""

    name, key, actual, predicted = (
        "interconnection_cost",
        "der_bk",
        "actual_cost",
        "predicted_cost",
    )
    feeds = CIRCUIT.feeds + INSTALLED_DER.feeds

    def records(self, raw: RawFeedFrames) -> DataFrame:
        return _join_der_to_circuits(raw, INSTALLED_DER, "interconnection_cost")

    def target(self) -> Column:
        cost = col("interconnection_cost")
        return when(has_finite_log(cost), cost)

    def features(self) -> list[Column]:
        return _der_features(col("nameplate_rating_mw"))

    def label(self, actual: Column) -> Column:
        return log_or_zero(actual)

    def stages(self) -> list[Estimator]:
        return [LinearRegression(solver="normal", regParam=1e-4)]

    def estimate(self, model: PipelineModel) -> Column:
        return exp(clip_log(col("prediction")))

    def judge(self, scored_df: DataFrame) -> DataFrame:
        return _evaluate_mae_vs_baseline(scored_df, ln(self.actual), ln(self.predicted))


class WithdrawalRiskPredictor(Predictor):
    """Logistic regression for withdrawal risk, driven by the request-to-feeder size ratio (linear in log space)."""

    name, key, actual, predicted = "withdrawal_risk", "der_bk", "withdrawn", "risk"
    feeds = CIRCUIT.feeds + PLANNED_DER.feeds

    def records(self, raw: RawFeedFrames) -> DataFrame:
        return _join_der_to_circuits(
            raw, PLANNED_DER, "inverter_nameplate_mw", "project_status"
        )

    def target(self) -> Column:
        status = normalized_request_status()
        return when(status.isin(COMPLETE, WITHDRAWN), status == WITHDRAWN)

    def features(self) -> list[Column]:
        return _der_features(coalesce("nameplate_rating_mw", "inverter_nameplate_mw"))

    def label(self, actual: Column) -> Column:
        return actual.cast("double")

    def stages(self) -> list[Estimator]:
        return [
            LogisticRegression(family="binomial", regParam=1e-3, maxIter=30, tol=1e-4)
        ]

    def estimate(self, model: PipelineModel) -> Column:
        return vector_to_array("probability")[1]

    def judge(self, scored_df: DataFrame) -> DataFrame:
        test_df = filter_by_split(scored_df, TEST).withColumn(
            "label", self.label(col(self.actual))
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=self.predicted).evaluate(
            test_df
        )
        has_both_classes = F.min("label") < F.max("label")
        return test_df.select(
            count("*").alias("test_rows"),
            when(has_both_classes, auc).alias("area_under_roc"),
        )


class DerTypePredictor(Predictor):
    """Single-pass naive Bayes for DER type, which is almost fully determined by the populated technology columns."""

    name, key, actual, predicted = "der_type", "der_bk", "known_type", "predicted_type"
    predicted_type = "string"
    feeds = (U1_INSTALLED,)

    def records(self, raw: RawFeedFrames) -> DataFrame:
        latest_df = get_latest_rows(
            U1_INSTALLED, raw[U1_INSTALLED], wanted=[*TECHNOLOGY_COLUMNS, "hybrid"]
        )
        projects = map_to_entity_schema(
            INSTALLED_DER.only("der_type_source"),
            U1_INSTALLED,
            latest_df,
            keep=latest_df.columns,
        )
        return join_crosswalk(
            projects.withColumn(self.key, business_key("source_utility", "der_id"))
        )

    def target(self) -> Column:
        return col("der_type_canonical")

    def features(self) -> list[Column]:
        technology_indicators = (
            to_indicator(parse_number(col(column)) > 0) for column in TECHNOLOGY_COLUMNS
        )
        return [
            *technology_indicators,
            to_indicator(normalize_text(col("hybrid")).isin("y", "1")),
        ]

    def label(self, actual: Column) -> Column:
        return actual

    def stages(self) -> list[Estimator]:
        return [
            StringIndexer(inputCol="label", outputCol="type_no"),
            NaiveBayes(labelCol="type_no", modelType="bernoulli", smoothing=0.1),
        ]

    def estimate(self, model: PipelineModel) -> Column:
        return lit(list(model.stages[0].labelsArray[0]))[col("prediction").cast("int")]

    def judge(self, scored_df: DataFrame) -> DataFrame:
        accuracy = avg(to_indicator(col(self.predicted) == col(self.actual)))
        return filter_by_split(scored_df, TEST).select(
            count("*").alias("test_rows"), accuracy.alias("accuracy")
        )


PREDICTORS = {
    predictor.name: predictor
    for predictor in (
        HostingCapacityPredictor(),
        InterconnectionCostPredictor(),
        WithdrawalRiskPredictor(),
        DerTypePredictor(),
    )
}


def _join_der_to_circuits(
    raw: RawFeedFrames, entity: Entity, *extra_cols: str
) -> DataFrame:
    der_df = conform(
        entity.only("circuit_id", "der_type", "nameplate_rating_mw", *extra_cols), raw
    )
    return lookup_join(der_df, conform(CIRCUIT.only(*CIRCUIT_INPUTS), raw), CIRCUIT_KEY)


def _utility_features() -> list[Column]:
    return one_hot("source_utility", UTILITIES[1:])


def _der_features(rating: Column) -> list[Column]:
    return [
        *_utility_features(),
        *one_hot("der_type", CANONICAL_TYPES),
        *log_scale_features(rating, *map(col, CIRCUIT_INPUTS)),
    ]


def _evaluate_mae_vs_baseline(
    scored_df: DataFrame, actual: Column, predicted: Column
) -> DataFrame:
    """Compute test-set mean absolute error for the model and for a baseline that predicts the training median."""
    median = (
        filter_by_split(scored_df, TRAIN)
        .select(percentile_approx(actual, 0.5))
        .scalar()
    )
    return filter_by_split(scored_df, TEST).select(
        count("*").alias("test_rows"),
        avg(F.abs(predicted - actual)).alias("mean_absolute_error"),
        avg(F.abs(median - actual)).alias("error_of_median"),
    )
