"""Queries that train a model on a dataset directory and score all of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.environment import Environment
from gridledger.models.anomalies import screen_files, screen_staged_files
from gridledger.models.predictors import (
    DerTypePredictor,
    HostingCapacityPredictor,
    InterconnectionCostPredictor,
    WithdrawalRiskPredictor,
)
from gridledger.models.training import Predictor, train_and_score
from gridledger.sources.dataset import read_feeds, read_table


def hosting_capacity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every feeder's hosting capacity to impute missing values, which would fail any threshold filter."""
    return _run_predictor(spark, data_dir, HostingCapacityPredictor())


def interconnection_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the interconnection cost of every installed DER, including those with no reported cost."""
    return _run_predictor(spark, data_dir, InterconnectionCostPredictor())


def queue_withdrawal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's withdrawal probability, training on completed and withdrawn requests."""
    return _run_predictor(spark, data_dir, WithdrawalRiskPredictor())


def der_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the canonical type of each installed U1 project from its technology columns, to cover unmapped codes."""
    return _run_predictor(spark, data_dir, DerTypePredictor())


def delivery_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stale, truncated and mis-scaled flags for every ingested file, based on its feed's baselines."""
    return screen_files(read_feeds(spark, data_dir))


def staged_delivery_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly flags for the exports in ``staged_rows`` before they are loaded into the raw tables."""
    return screen_staged_files(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "staged_rows")
    )


def _run_predictor(
    spark: SparkSession, data_dir: str, predictor: Predictor
) -> DataFrame:
    return train_and_score(
        Environment.temporary(spark),
        predictor,
        read_feeds(spark, data_dir, predictor.feeds),
    )
