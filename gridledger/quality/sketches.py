"""Approximate aggregates over the raw tables. Each scans once and shuffles fixed-size sketches instead of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from gridledger.conform.crosswalk import assign_der_type
from gridledger.conform.entities import get_entity_for_feed
from gridledger.conform.records import map_to_entity_schema
from gridledger.functions.periods import month_start
from gridledger.operators.frames import union_all
from gridledger.quality.raw_checks import to_keyed_rows
from gridledger.sources.feeds import RawFeedFrames

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_mw": 0.5, "p90_mw": 0.9, "p99_mw": 0.99}
# This many counters keep the error in a frequent id's count below 0.1% of the rows.
MAX_TRACKED_CIRCUITS = 4096
HEAVY_HITTER_THRESHOLD = 0.0075
# Cap the number of scan tasks: each emits one sketch per group, and a single task merges all of a group's sketches.
MAX_SCAN_TASKS = 10_000


def estimate_distinct_keys(raw_feeds: RawFeedFrames) -> DataFrame:
    """Estimate distinct keys per feed and month, and merge the monthly HyperLogLog sketches for cumulative counts."""
    key = when(
        col("record_id").isNotNull(),
        xxhash64("record_id", col("section_id").isNull(), "section_id"),
    )
    monthly_df = (
        _coalesce_and_union(
            to_keyed_rows(feed, df, _ingestion_month())
            for feed, df in raw_feeds.items()
        )
        .groupBy("feed", "month_start")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key, DISTINCT_PRECISION).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("feed").orderBy("month_start")
    )
    estimates = {
        "month_keys": hll_sketch_estimate("sketch"),
        "total_keys": hll_sketch_estimate(cumulative_sketch),
    }
    return monthly_df.withColumns(estimates).drop("sketch")


def estimate_rating_quantiles(raw_feeds: RawFeedFrames) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ingested DER ratings per feed, canonical type and month."""
    group_cols = ["feed", "der_type", "month_start"]
    rating_col = "nameplate_rating_mw"
    ratings_df = _coalesce_and_union(
        map_to_entity_schema(
            get_entity_for_feed(feed).only("der_type", rating_col),
            feed,
            df,
            keep=[feed.label(), _ingestion_month()],
        )
        for feed, df in raw_feeds.items()
    )
    quantiles = percentile_approx(
        rating_col, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles_df = (
        assign_der_type(ratings_df)
        .groupBy(*group_cols)
        .agg(count(rating_col).alias("rated_rows"), quantiles.alias("mw"))
    )
    quantile_cols = (
        col("mw")[position].alias(name) for position, name in enumerate(QUANTILES)
    )
    return quantiles_df.filter(col("rated_rows") > 0).select(
        *group_cols, "rated_rows", *quantile_cols
    )


def find_heavy_hitter_circuits(raw_feeds: RawFeedFrames) -> DataFrame:
    """Return each feed's most frequent circuit ids: all with at least 1% of its rows, and none with under 0.5%."""
    top_k = call_function(
        "approx_top_k",
        "circuit_id",
        lit(int(2 / HEAVY_HITTER_THRESHOLD)),
        lit(MAX_TRACKED_CIRCUITS),
    )
    return (
        _coalesce_and_union(
            df.select(feed.label(), col(feed.circuit).alias("circuit_id"))
            for feed, df in raw_feeds.items()
        )
        .filter(col("circuit_id").isNotNull())
        .groupBy("feed")
        .agg(count("*").alias("feed_rows"), top_k.alias("frequent"))
        .select(
            "feed",
            "feed_rows",
            inline("frequent").alias("circuit_id", "estimated_rows"),
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_THRESHOLD * col("feed_rows"))
        .select("feed", "circuit_id", "feed_rows", "estimated_rows")
    )


def _coalesce_and_union(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.coalesce(MAX_SCAN_TASKS) for df in dfs)


def _ingestion_month() -> Column:
    return month_start(col("_ingested_at")).alias("month_start")
