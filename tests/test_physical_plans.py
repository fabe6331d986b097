"""Tests that executed physical plans contain the optimizations the jobs need at scale."""

import re

import pytest
from pyspark.sql.functions import col, sha2, when

from gridledger.conform.entities import CIRCUIT, PLANNED_DER
from gridledger.conform.queries import conform_installed_der, latest_segments
from gridledger.history.merge import replay_history
from gridledger.operators.lookup import lookup_join, null_safe_semi_join
from gridledger.sources.dataset import read_feeds
from tests.support import get_executed_plan, override_settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins to simulate large tables, and avoid truncating scan metadata."""
    with override_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def test_deduplication_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    _, map_side_plan = get_executed_plan(latest_segments(spark, sample_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "partial_max" in map_side_plan


@pytest.mark.parametrize(
    ("entity", "shuffles"), [(PLANNED_DER, 2), (CIRCUIT, 4)], ids=["planned", "circuit"]
)
def test_replay_history_scans_and_shuffles_each_feed_once(
    spark, sample_dir, entity, shuffles
):
    plan = get_executed_plan(
        replay_history(entity, read_feeds(spark, sample_dir, entity.feeds))
    )
    assert plan.count("FileScan") == len(entity.feeds)
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_conform_forces_broadcast_only_for_standard_crosswalk_and_uses_no_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(conform_installed_der(spark, sample_dir))
    assert (
        plan.count("BroadcastExchange")
        == len(re.findall(r"BroadcastExchange.*\n.*LocalTableScan", plan))
        == 1
    )
    assert "Python" not in plan


def test_skew_join_applies_alongside_aggregate_or_join_on_same_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, sha2(col("id").cast("string"), 256)
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with override_settings(spark, skew_settings):
        plan = get_executed_plan(
            lookup_join(
                null_safe_semi_join(df, df.select("key")),
                df.groupBy("key").count(),
                ["key"],
            )
        )
    assert plan.count("skew=true") == 2
