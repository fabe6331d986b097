"""Queries that audit and ingest the pending files in a dataset directory's ``landing_lines`` table."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, posexplode, timestamp_micros

from gridledger.environment import Environment
from gridledger.functions.records import quoted_col, record_text
from gridledger.ingest.audit import detect_header_drift, find_malformed_lines
from gridledger.operators.frames import union_all
from gridledger.plans.drills import expect_simulated_crash, stop
from gridledger.sources.dataset import read_pending_lines
from gridledger.sources.feeds import AUDIT_COLUMNS, FEEDS, Feed


def landing_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between each pending file's header and its feed's schema."""
    return detect_header_drift(read_pending_lines(spark, data_dir))


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending lines whose field count does not match their file's header, to send back to the utility."""
    return find_malformed_lines(read_pending_lines(spark, data_dir))


def _column_fill_stats(env: Environment, feed: Feed) -> DataFrame:
    table = env.raw(feed)
    df = table.read()
    first_seen = table.note("first_seen", {})
    names = [name for name in df.columns if name not in AUDIT_COLUMNS]
    counts = df.select(
        count("*").alias("rows"),
        array(*map(count, map(quoted_col, names))).alias("filled"),
    )
    position = col("pos")
    non_null_count = col("col")
    column_counts = counts.filter(col("rows") > 0).select("rows", posexplode("filled"))
    return column_counts.select(
        feed.label(),
        lit(names)[position].alias("column_name"),
        (position >= len(feed.columns)).alias("is_added"),
        timestamp_micros(
            lit(list(map(first_seen.get, names)))[position].cast("bigint")
        ).alias("first_seen_at"),
        non_null_count.alias("filled_rows"),
        (col("rows") - non_null_count).alias("null_rows"),
    )
