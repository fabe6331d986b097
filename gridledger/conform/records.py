"""Conform raw feed rows to entity records, according to each entity's definition."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from gridledger.conform.crosswalk import assign_der_type
from gridledger.conform.entities import DER_ENTITIES, EFFECTIVE_FROM, Entity
from gridledger.conform.mappings import ColumnMapping
from gridledger.functions.packed_text import pack_columns, unpack_columns
from gridledger.functions.periods import (
    next_load_timestamp,
    timestamp_literal,
    next_load_index,
)
from gridledger.functions.records import business_key, concat_map_keys
from gridledger.operators.frames import align_to_schema, union_all
from gridledger.operators.latest import latest_per_key, latest_per_period
from gridledger.operators.rollup import (
    Measures,
    roll_up,
    roll_up_changes,
    roll_up_periods,
)
from gridledger.runtime.session import cached_expression
from gridledger.sources.feeds import AUDIT_COLUMNS, Feed, RawFeedFrames

DER_STATUSES = ("installed", "planned")


def drop_null_ids(feed: Feed, df: DataFrame) -> DataFrame:
    """Drop rows with a null id. They would collapse into one spurious record, so they are quarantined separately."""
    return df.filter(col(feed.id).isNotNull())


def get_latest_rows(
    feed: Feed, df: DataFrame, wanted: Iterable[str] | None = None
) -> DataFrame:
    """Return the latest row per key, with all columns or at least those in ``wanted``.

    Ties are broken by row content, so the result is deterministic across runs and retries.
    """
    timestamp_col, *string_cols = feed.precedence(wanted)
    packed_df = drop_null_ids(feed, df).select(
        *feed.key, timestamp_col, pack_columns(*string_cols).alias("text")
    )
    return unpack_columns(
        latest_per_key(packed_df, feed.key, [timestamp_col]), text=string_cols
    )


def get_latest_rows_by_load(
    feed: Feed,
    df: DataFrame,
    load_timestamps: Sequence[datetime],
    wanted: Iterable[str] | None = None,
    keep_repeats: bool = True,
) -> DataFrame:
    """Return the latest row per key among each load's new rows, with the load timestamp as ``effective_from``.

    If ``keep_repeats`` is false, rows whose content is unchanged since the previous load may be omitted.
    """
    order_cols = feed.precedence(wanted)
    ingested_at = col("_ingested_at")
    value_cols, audit_cols = (
        [name for name in order_cols[1:] if name in group]
        for group in (feed.values, AUDIT_COLUMNS)
    )
    df = drop_null_ids(feed, df).select(
        *feed.key,
        ingested_at,
        pack_columns(*value_cols).alias("text"),
        pack_columns(*audit_cols).alias("audit"),
    )
    load_index = next_load_index(ingested_at, load_timestamps)
    change_col = None if keep_repeats else "text"
    latest_df = latest_per_period(
        df,
        feed.key,
        ["_ingested_at", "text"],
        load_index,
        len(load_timestamps),
        change_col,
    )
    latest_df = unpack_columns(latest_df, text=value_cols, audit=audit_cols)
    return latest_df.select(
        *feed.key,
        *order_cols,
        next_load_timestamp(ingested_at, load_timestamps).alias("effective_from"),
    )


def get_raw_columns(entity: Entity, feed: Feed) -> set[str]:
    """Return the feed's raw columns that are needed to build the entity's records."""
    return {
        column
        for mapping in entity.sources_in(feed).values()
        for column in mapping.columns
    }


def map_to_entity_schema(
    entity: Entity, feed: Feed, df: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Map raw rows to the entity's column names and types, passing through the ``keep`` columns.

    Columns with no source in the feed are omitted. Also supports streaming DataFrames.
    """
    mapped_cols = (
        _apply_mapping(attribute.name, mapping)
        for attribute, mapping in entity.sources_in(feed).items()
    )
    return df.select(
        feed.source_utility(), col(feed.id).alias(entity.id), *mapped_cols, *keep
    )


def build_entity_records(entity: Entity, feed: Feed, latest_df: DataFrame) -> DataFrame:
    """Build one typed record per id from a feed's latest rows, rolling up any segments."""
    mapped_df = map_to_entity_schema(entity, feed, latest_df)
    return (
        roll_up(mapped_df, entity.identity, get_rollup_measures(entity, feed))
        if feed.section
        else mapped_df
    )


def get_rollup_measures(entity: Entity, feed: Feed) -> Measures:
    """Return the aggregation used to roll up each attribute across a feed's segments."""
    return {attribute.name: attribute.rollup for attribute in entity.sources_in(feed)}


def conform(
    entity: Entity,
    raw_dfs: RawFeedFrames,
    crosswalk: DataFrame | None = None,
    settled: Collection[Feed] = (),
) -> DataFrame:
    """Build one record per business key from the latest rows of the entity's feeds in ``raw_dfs``.

    The DER circuit link stays null until ``flag_links`` sets it, so callers that do not need it avoid the join.
    Feeds in ``settled`` must already be deduplicated to their latest rows.
    """

    def deduplicate(feed: Feed) -> DataFrame:
        return (
            raw_dfs[feed]
            if feed in settled
            else get_latest_rows(feed, raw_dfs[feed], get_raw_columns(entity, feed))
        )

    feed_dfs = (
        build_entity_records(entity, feed, deduplicate(feed))
        for feed in entity.feeds
        if feed in raw_dfs
    )
    return align_to_schema(
        _union_feed_records(entity, feed_dfs, crosswalk), entity.schema
    )


def conform_by_load(
    entity: Entity,
    raw_dfs: RawFeedFrames,
    load_timestamps: Sequence[datetime],
    crosswalk: DataFrame | None = None,
    keep_repeats: bool = False,
    settled: Collection[Feed] = (),
) -> DataFrame:
    """Conform records as of each load, with its timestamp as ``effective_from``. The last load must cover all rows.

    All loads are computed in a single pass, rather than rescanning earlier rows for each load. A record may be
    omitted from a load that has no new rows for it or, if ``keep_repeats`` is false, only unchanged rows.
    Feeds in ``settled`` are segment feeds for which ``raw_dfs`` holds the output of ``LatestSegments.merge``.
    """
    if len(load_timestamps) == 1:
        return conform(entity, raw_dfs, crosswalk, settled).withColumn(
            "effective_from", timestamp_literal(load_timestamps[0])
        )

    def conform_feed(feed: Feed) -> DataFrame:
        measures = get_rollup_measures(entity, feed)
        if feed in settled:
            segments_df = map_to_entity_schema(
                entity, feed, raw_dfs[feed], keep=["effective_from", "effective_to"]
            )
            return roll_up_periods(
                segments_df.withColumn("is_change", lit(True)),
                entity.identity,
                measures,
            )
        # A segment redelivered unchanged still contributes lineage to a version opened by another segment.
        needs_repeats = keep_repeats or bool(feed.section and entity.has_lineage)
        latest_df = get_latest_rows_by_load(
            feed,
            raw_dfs[feed],
            load_timestamps,
            get_raw_columns(entity, feed),
            needs_repeats,
        )
        if not feed.section:
            return map_to_entity_schema(
                entity, feed, latest_df, keep=["effective_from"]
            )
        segments_df = map_to_entity_schema(
            entity, feed, latest_df, keep=["effective_from", feed.section]
        )
        tracked_cols = [name for name in entity.tracked if name in measures]
        return roll_up_changes(
            segments_df, entity.identity, [feed.section], measures, tracked_cols
        )

    feed_dfs = (conform_feed(feed) for feed in entity.feeds if feed in raw_dfs)
    return align_to_schema(
        _union_feed_records(entity, feed_dfs, crosswalk),
        entity.schema.add(EFFECTIVE_FROM.field),
    )


def union_der(installed_df: DataFrame, planned_df: DataFrame) -> DataFrame:
    """Union installed and planned DER, adding ``der_status`` to distinguish them."""
    by_status = zip(DER_STATUSES, (installed_df, planned_df))
    return union_all(
        der_df.withColumn("der_status", lit(status)) for status, der_df in by_status
    )


def conform_all_der(raw_dfs: RawFeedFrames, *attributes: str) -> DataFrame:
    """Conform and union installed and planned DER, keeping only the given attributes."""
    return union_der(
        *(conform(entity.only(*attributes), raw_dfs) for entity in DER_ENTITIES)
    )


def flatten_technology_mix(df: DataFrame) -> DataFrame:
    """Replace the technology map, if present, with its comma-separated keys for consumers with no map type."""
    if "technology_mix" not in df.columns:
        return df
    flattened_df = df.withColumn(
        "technology_mix", concat_map_keys(col("technology_mix"))
    )
    return flattened_df.withColumnRenamed("technology_mix", "technologies")


@cached_expression
def _apply_mapping(name: str, mapping: ColumnMapping) -> Column:
    return mapping.read(*map(col, mapping.columns)).alias(name)


def _union_feed_records(
    entity: Entity, feed_dfs: Iterable[DataFrame], crosswalk: DataFrame | None
) -> DataFrame:
    df = union_all(feed_dfs).withColumn(
        entity.key, business_key("source_utility", entity.id)
    )
    return assign_der_type(df, crosswalk) if "der_type" in entity.schema.names else df
