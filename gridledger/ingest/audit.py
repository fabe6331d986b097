"""Pre-ingestion checks for pending files, run on a DataFrame of their lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_join,
    array_position,
    col,
    size,
    when,
)

from gridledger.functions.csv_text import count_fields
from gridledger.functions.parsing import BYTE_ORDER_MARK
from gridledger.ingest.deliveries import FILE, of_known_feeds
from gridledger.ingest.headers import file_headers, record_lines
from gridledger.sources.feeds import FEEDS, names_by_feed


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's schema and report missing, extra or reordered columns."""
    actual = col("names")
    expected = col("expected")

    def is_extra(name: Column, position: Column) -> Column:
        return ~array_contains(expected, name) | (
            array_position(actual, name) <= position
        )

    feed_columns = names_by_feed({feed: feed.columns for feed in FEEDS})
    headers = file_headers(of_known_feeds(lines), FILE).withColumn(
        "expected", feed_columns
    )
    return headers.select(
        *FILE,
        col("header_text").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        size(actual).alias("column_count"),
        array_join(array_except(expected, actual), ",").alias("missing_columns"),
        array_join(F.filter(actual, is_extra), ",").alias("extra_columns"),
        (array_intersect(actual, expected) != array_intersect(expected, actual)).alias(
            "is_reordered"
        ),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have fewer or more fields than their file's header."""
    lines = of_known_feeds(lines)
    expected = col("expected_fields")
    found = col("found_fields")
    headers = file_headers(lines, FILE).select(
        *FILE, "header_no", size("names").alias("expected_fields")
    )
    field_counts = record_lines(lines, headers, FILE).withColumn(
        "found_fields", count_fields(col("line_text"))
    )
    problem = when(found < expected, "short").otherwise("long").alias("problem")
    return field_counts.filter(found != expected).select(
        *FILE, "line_no", problem, expected, found, "line_text"
    )
