"""Tests for delivery anomaly detection. The faulty files here are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import array, avg, col, greatest, lit

from gridledger.cli import main
from gridledger.conform.entities import CIRCUIT
from gridledger.history.loads import run_load
from gridledger.models.anomalies import screen_staged_files
from gridledger.models.queries import delivery_anomaly_detection
from gridledger.plans.bootstrap import open_dataset
from gridledger.sources.dataset import read_feeds
from gridledger.sources.feeds import U2_INSTALLED
from tests.datasets import write_dataset
from tests.support import assert_rows, at, make_raw_row

FLAGS = ("is_stale", "is_truncated", "is_mis_scaled")
MONTHS = [f"2025-0{month}" for month in range(1, 7)]


def generate_monthly_exports(rng: Random, district: str) -> list[dict[str, float]]:
    """Generate six monthly exports of MW ratings keyed by ID, with about 10% changing each month."""
    exports = [{f"{district}{i}": rng.lognormvariate(0, 1) for i in range(400)}]
    while len(exports) < len(MONTHS):
        exports.append(
            {
                key: mw * 1.1 if rng.random() < 0.1 else mw
                for key, mw in exports[-1].items()
            }
        )
    return exports


@pytest.fixture
def data_dir(tmp_path) -> str:
    rng = Random(0)
    districts = {
        name: generate_monthly_exports(rng, name)
        for name in ("north", "south", "east", "west", "centre")
    }
    districts["north"][5] = districts["north"][4]
    districts["south"][5] = districts["south"][3]
    districts["east"][2] = dict(list(districts["east"][2].items())[:90])
    districts["west"][5] = {key: mw * 1000 for key, mw in districts["west"][5].items()}
    rows = [
        make_raw_row(
            U2_INSTALLED,
            f"{month}-02",
            key,
            None,
            None,
            f"{mw:.4f}",
            _source_file=f"{name}_{month}.csv",
        )
        for name, exports in districts.items()
        for month, export in zip(MONTHS, exports)
        for key, mw in export.items()
    ]
    edge_case_rows = [
        make_raw_row(U2_INSTALLED, "2025-01-20"),
        *[make_raw_row(U2_INSTALLED, "2025-02-20", "x", None, None, "1e999")] * 2,
    ]
    return write_dataset(tmp_path, {U2_INSTALLED: rows + edge_case_rows})


def test_flags_only_files_with_injected_anomalies(spark, data_dir):
    files_df = delivery_anomaly_detection(spark, data_dir)
    assert files_df.dropna(subset=[*FLAGS, "anomaly_score"]).count() == 32
    assert_rows(
        files_df.filter(greatest(*FLAGS)).select("source_file", *FLAGS),
        [
            ("north_2025-06.csv", True, False, False),
            ("south_2025-06.csv", True, False, False),
            ("east_2025-03.csv", False, True, False),
            ("west_2025-06.csv", False, False, True),
        ],
    )


def test_screening_fails_on_anomalous_files_pending_load(spark, data_dir, capsys):
    env = open_dataset(spark, data_dir, [U2_INSTALLED])
    run_load(env, at("2025-06-01"), [CIRCUIT])
    with pytest.raises(SystemExit, match="await loading"):
        main(["--root", env.root, "screen"], spark)
    stdout = capsys.readouterr().out
    assert "west_2025-06.csv" in stdout and "east_2025-03.csv" not in stdout


def test_flags_most_resent_files_with_few_false_positives(spark, data_root):
    """Use the file name as the ground-truth label for resent files; ``is_stale`` does not depend on it."""
    files_df = delivery_anomaly_detection(spark, f"{data_root}/sf0.1")
    grouped_by_label = files_df.groupBy(col("source_file").endswith("_resent.csv"))
    stale_rates = dict(grouped_by_label.agg(avg(col("is_stale").cast("int"))).collect())
    assert stale_rates[True] >= 0.75 and stale_rates[False] <= 0.01


def test_staged_exports_are_screened_against_raw_tables(spark, data_dir):
    raw_dfs = read_feeds(spark, data_dir, [U2_INSTALLED])
    january_df = raw_dfs[U2_INSTALLED].filter(
        col("_source_file") == "centre_2025-01.csv"
    )
    staged_df = january_df.select(
        U2_INSTALLED.label(),
        lit("staging/centre_2025-07_full.csv").alias("source_file"),
        lit(at("2025-07-02")).alias("ingested_at"),
        array(*U2_INSTALLED.columns[:4]).alias("fields"),
    )
    assert_rows(
        screen_staged_files(raw_dfs, staged_df).select("expected_rows", *FLAGS),
        [(400, True, False, False)],
    )
