"""Tests for the supervised models on held-out rows of sample data and of synthetic data with known relationships."""

import math
from hashlib import sha256
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import Row

from gridledger.cli import main
from gridledger.models import queries
from gridledger.models.predictors import HostingCapacityPredictor
from gridledger.models.training import build_examples, score
from gridledger.plans.bootstrap import register_raw_dataset
from gridledger.sources.feeds import U1_INSTALLED, U2_CIRCUITS, U2_INSTALLED, U2_PLANNED
from tests.datasets import write_dataset
from tests.support import assert_rows, make_raw_row

DAY = "2025-01-05"
# Synthetic values that simulate data quality errors in a utility's export.
EDGE_CASE_NUMBERS = (None, "N/A", "0", "-3", "1e999", "1e-300")
MODELS = (
    queries.hosting_capacity_imputation,
    queries.interconnection_cost_model,
    queries.queue_withdrawal_risk,
    queries.der_type_inference,
)


def is_held_out(key: str) -> bool:
    return sha256(key.encode()).hexdigest()[0] in "012"


@pytest.fixture(scope="module")
def invented_dir(tmp_path_factory) -> str:
    rng = Random(0)
    feeds = {U2_CIRCUITS: [], U2_INSTALLED: [], U2_PLANNED: [], U1_INSTALLED: []}

    def add_noise(value: float) -> str | None:
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.03
            else f"{value * rng.uniform(0.9, 1.1):.4f}"
        )

    def add_row(feed, *args, **kwargs) -> None:
        feeds[feed].append(make_raw_row(feed, DAY, *args, **kwargs))

    for i in range(1500):
        key = f"k{i}"
        voltage = rng.choice([4.8, 13.2, 34.5])
        rating = rng.lognormvariate(0, 1.5)
        add_row(U2_CIRCUITS, key, add_noise(voltage), add_noise(voltage / 3))
        add_row(
            U2_INSTALLED,
            key,
            rng.choice([key, None]),
            "Solar",
            add_noise(rating),
            None,
            f"{900 * rating**0.8:.2f}",
        )
        final_status = (
            " WITHDRAWN"
            if rng.random() < rating / (rating + voltage / 9)
            else "Complete"
        )
        add_row(
            U2_PLANNED,
            key,
            key,
            None,
            add_noise(rating),
            der_status=rng.choice([None, "Queued", *[final_status] * 12]),
        )
        code, column = rng.choice(
            [
                ("RESPHOTO", "solarpv"),
                ("Wind", "wind"),
                ("Hydro", "hydro"),
                ("?", "wind"),
            ]
        )
        add_row(U1_INSTALLED, key, None, code, **{column: add_noise(rating)})
    return write_dataset(tmp_path_factory.mktemp("invented"), feeds)


@pytest.fixture(params=["invented", "sample"])
def data_dir(request, invented_dir, data_root) -> str:
    return invented_dir if request.param == "invented" else f"{data_root}/sf0.1"


def collect_splits(scored_df) -> tuple[list[Row], list[Row], list[Row]]:
    """Validate split assignments and key uniqueness, then return all rows, training rows and test rows."""
    rows = scored_df.toDF("key", "split", "actual", "predicted").collect()
    for row in rows:
        assert row.split == (
            "score"
            if row.actual is None
            else "test" if is_held_out(row.key) else "train"
        )
    assert len({row.key for row in rows}) == len(rows)
    return (
        rows,
        [row for row in rows if row.split == "train"],
        [row for row in rows if row.split == "test"],
    )


def error_ratio(train: list[Row], test: list[Row], transform) -> float:
    baseline = transform(median(row.actual for row in train))
    mae = fmean(abs(transform(row.predicted) - transform(row.actual)) for row in test)
    return mae / fmean(abs(baseline - transform(row.actual)) for row in test)


def test_capacity_model_outperforms_median_baseline(spark, data_dir):
    rows, train, test = collect_splits(
        queries.hosting_capacity_imputation(spark, data_dir)
    )
    assert all(0 <= row.predicted < math.inf for row in rows)
    assert error_ratio(train, test, float) <= 0.7


def test_cost_model_outperforms_median_baseline(spark, data_dir):
    rows, train, test = collect_splits(
        queries.interconnection_cost_model(spark, data_dir)
    )
    assert all(0 < row.predicted < math.inf for row in rows)
    assert error_ratio(train, test, math.log) <= 0.6


def test_withdrawal_risk_model_meets_auc_threshold(spark, data_dir):
    rows, _, test = collect_splits(queries.queue_withdrawal_risk(spark, data_dir))
    assert all(0 <= row.predicted <= 1 for row in rows)
    withdrawn, completed = (
        [row.predicted for row in test if row.actual is label]
        for label in (True, False)
    )
    assert (
        fmean((pos > neg) + (pos == neg) / 2 for pos in withdrawn for neg in completed)
        >= 0.7
    )


def test_der_types_are_inferred_from_technology_columns(spark, data_dir):
    rows, train, test = collect_splits(queries.der_type_inference(spark, data_dir))
    assert {row.predicted for row in rows} <= {row.actual for row in train}
    assert fmean(row.predicted == row.actual for row in test) >= 0.9


@pytest.mark.parametrize("query", MODELS)
@pytest.mark.parametrize(
    "known_keys", [[], ["k1"]], ids=["no training row", "one training row"]
)
def test_predictions_are_null_only_without_training_rows(
    spark, tmp_path, query, known_keys
):
    labels = {
        U2_CIRCUITS: {"feeder_max_hc": "5"},
        U2_INSTALLED: {"interconnection_cost": "5"},
        U2_PLANNED: {"der_status": "Complete"},
        U1_INSTALLED: {"projecttype": "Wind"},
    }
    feeds = {
        feed: [
            make_raw_row(feed, DAY, "unknown"),
            *(make_raw_row(feed, DAY, key, **label) for key in known_keys),
        ]
        for feed, label in labels.items()
    }
    rows, train, _ = collect_splits(query(spark, write_dataset(tmp_path, feeds)))
    assert len(train) == len(known_keys)
    assert {row.predicted is None for row in rows} == {not train}


def test_held_out_labels_do_not_leak_and_saved_model_matches_report(
    spark, env, tmp_path
):
    keys = [f"k{i}" for i in range(200)]
    rows = (
        make_raw_row(
            U2_CIRCUITS, DAY, key, "4", "1000" if is_held_out(f"U2|{key}") else "5"
        )
        for key in keys
    )
    register_raw_dataset(
        env, write_dataset(tmp_path, {U2_CIRCUITS: rows}), [U2_CIRCUITS]
    )
    main(["--root", env.root, "estimate", "hosting_capacity"], spark)
    predictor = HostingCapacityPredictor()
    scored_df = env.table("estimates/hosting_capacity").read()
    assert [row.predicted_mw for row in scored_df.collect()] == pytest.approx(
        [5.0] * len(keys)
    )

    report = env.model_quality.read().collect()
    held_out_count = sum(is_held_out(f"U2|{key}") for key in keys)
    expected_metrics = {
        "test_rows": held_out_count,
        "mean_absolute_error": 995.0,
        "error_of_median": 995.0,
    }
    assert {row.measure: row.value for row in report} == pytest.approx(expected_metrics)
    assert_rows(
        score(predictor, report[0].folder, build_examples(predictor, env.read_raw())),
        scored_df,
    )
