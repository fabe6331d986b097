"""Queries that return the output of each conforming stage for the raw tables in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode_outer, lit

from gridledger.conform.entities import (
    CIRCUIT,
    ENTITIES,
    INSTALLED_DER,
    PLANNED_DER,
    Entity,
)
from gridledger.conform.links import get_circuits_from_feeds, flag_links
from gridledger.conform.records import (
    conform,
    flatten_technology_mix,
    get_latest_rows,
    build_entity_records,
)
from gridledger.conform.spellings import count_raw_values
from gridledger.functions.parsing import parse_date, parse_number
from gridledger.functions.records import record_text
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize
from gridledger.sources.dataset import read_feed, read_feeds
from gridledger.sources.feeds import (
    CIRCUIT_FEEDS,
    DATE,
    FEEDS,
    NUMBER,
    U1_CIRCUITS,
    U1_INSTALLED,
    Feed,
)


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the numeric columns, with its parsed double and row count."""
    return _count_parsed_values(
        spark, data_dir, NUMBER, parse_number(col("raw_text")).alias("number_value")
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw value in the date columns, with its parsed date and row count."""
    return _count_parsed_values(
        spark, data_dir, DATE, parse_date(col("raw_text")).alias("date_value")
    )


def latest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each U1 line segment."""
    feed = U1_CIRCUITS
    latest_rows = get_latest_rows(feed, read_feed(spark, data_dir, feed))
    return latest_rows.select(
        col(feed.id).alias("circuit_id"),
        col(feed.section).alias("section_id"),
        *_record_lineage_columns(feed),
    )


def latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per id for each non-segmented feed."""
    raw_feeds = read_feeds(
        spark, data_dir, (feed for feed in FEEDS if not feed.section)
    )
    return union_all(
        get_latest_rows(feed, df).select(
            feed.label(),
            col(feed.id).alias("record_id"),
            *_record_lineage_columns(feed),
        )
        for feed, df in raw_feeds.items()
    )


def rollup_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate U1's latest line segments to one row per circuit."""
    latest_rows = get_latest_rows(U1_CIRCUITS, read_feed(spark, data_dir, U1_CIRCUITS))
    return build_entity_records(CIRCUIT, U1_CIRCUITS, latest_rows).drop(
        "source_utility"
    )


def conform_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both utilities' circuits to the common model."""
    return conform(CIRCUIT, read_feeds(spark, data_dir, CIRCUIT_FEEDS))


def conform_installed_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both utilities' installed DER, including canonical type, technologies, cost and link flag."""
    return _conform_and_link_der(spark, data_dir, INSTALLED_DER)


def conform_planned_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both utilities' interconnection queues, including canonical type, dates and link flag."""
    return _conform_and_link_der(spark, data_dir, PLANNED_DER)


def technology_mix_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per installed U1 project and technology with a positive MW value."""
    projects = conform(
        INSTALLED_DER.only("technology_mix"),
        read_feeds(spark, data_dir, [U1_INSTALLED]),
    )
    # A plain explode would add a filter on the map's size, which would re-parse all fourteen columns.
    entries = projects.select(
        "der_id", explode_outer("technology_mix").alias("technology", "mw")
    )
    return entries.filter(col("technology").isNotNull())


def content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's business key and content hash, and the number of records in its entity with that hash."""
    raw_feeds = read_feeds(spark, data_dir)

    def compute_hashes(entity: Entity) -> DataFrame:
        records = conform(entity.only_tracked(), raw_feeds)
        return records.select(
            entity.label(), col(entity.key).alias("business_key"), entity.row_hash()
        )

    hashes = materialize(union_all(map(compute_hashes, ENTITIES)))
    join_keys = ["entity", "row_hash"]
    # Most hashes are unique, so only the duplicates are joined back.
    duplicate_hashes = hashes.groupBy(*join_keys).count().filter(col("count") > 1)
    same_content_rows = coalesce("count", lit(1)).alias("same_content_rows")
    return lookup_join(hashes, duplicate_hashes, join_keys).select(
        *hashes.columns, same_content_rows
    )


def _count_parsed_values(
    spark: SparkSession, data_dir: str, kind: str, value_expr: Column
) -> DataFrame:
    raw_feeds = read_feeds(
        spark, data_dir, (feed for feed in FEEDS if feed.columns_of_kind(kind))
    )
    value_counts = count_raw_values(raw_feeds, [kind]).dropna(subset="raw_text")
    return value_counts.select(
        "feed", "column_name", "raw_text", value_expr, "row_count"
    )


def _record_lineage_columns(feed: Feed) -> list[Column]:
    return [
        record_text(feed.columns).alias("record"),
        col("_source_file").alias("source_file"),
        col("_ingested_at").alias("ingested_at"),
    ]


def _conform_and_link_der(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    raw_feeds = read_feeds(spark, data_dir, CIRCUIT_FEEDS + entity.feeds)
    return flatten_technology_mix(
        flag_links(conform(entity, raw_feeds), get_circuits_from_feeds(raw_feeds))
    )
