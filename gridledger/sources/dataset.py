"""Readers for a dataset directory containing one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridledger.functions.parsing import BYTE_ORDER_MARK
from gridledger.functions.periods import month_start, start_of_next_month
from gridledger.operators.frames import union_all
from gridledger.runtime.concurrency import map_concurrently
from gridledger.sources.feeds import FEEDS, Feed, RawFeedFrames


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_pending_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of CSV files that have been received but not yet ingested."""
    return read_table(spark, data_dir, "landing_lines")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase column names and strip the byte order marks and surrounding whitespace left by CSV headers."""
    names = [name.replace(BYTE_ORDER_MARK, "").strip().lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return normalize_column_names(read_table(spark, data_dir, feed.name))


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> RawFeedFrames:
    return map_concurrently(spark, lambda feed: read_feed(spark, data_dir, feed), feeds)


def get_distinct_months(
    df: DataFrame, timestamp_col: str = "_ingested_at"
) -> list[date]:
    """Return the first day of each UTC month in ``df``, sorted. Only one row per month is collected to the driver."""
    months_df = df.select(month_start(col(timestamp_col)).alias("month")).distinct()
    return sorted(row.month for row in months_df.collect())


def load_stamps(raw_feeds: RawFeedFrames) -> list[datetime]:
    """Return the timestamps of the monthly loads needed to cover the raw rows."""
    timestamps_df = union_all(df.select("_ingested_at") for df in raw_feeds.values())
    return [start_of_next_month(month) for month in get_distinct_months(timestamps_df)]
