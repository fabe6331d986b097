"""Data quality queries over a dataset's raw tables and the records derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.conform.crosswalk import standard_crosswalk
from gridledger.conform.entities import (
    CIRCUIT,
    DER_ENTITIES,
    TRACKED_ONLY_ENTITIES,
    Entity,
)
from gridledger.conform.links import get_circuits_from_feeds, flag_version_links
from gridledger.conform.records import conform_all_der
from gridledger.functions.periods import split_last_load, start_of_load_month
from gridledger.history.merge import replay_history
from gridledger.operators.frames import union_all
from gridledger.plans.bootstrap import load_dataset, open_dataset
from gridledger.quality import dangling, raw_checks, sketches
from gridledger.serving.publish import rebuild_current_state
from gridledger.sources.dataset import load_stamps, read_feed, read_feeds
from gridledger.sources.feeds import DER_FEEDS, U1_CIRCUITS


def bronze_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, key and rescued-row counts per ingested file, with its raw table's cumulative row count."""
    return raw_checks.build_file_ledger(read_feeds(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys with the same ingestion timestamp, and the columns whose values conflict."""
    return raw_checks.find_key_conflicts(read_feeds(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column by month, including counts of values that would silently parse to null."""
    return raw_checks.profile_columns(read_feeds(spark, data_dir))


def rescued_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fields in the raw tables' rescued data, to help decide which to add to the schema."""
    return raw_checks.summarize_rescued_fields(read_feeds(spark, data_dir))


def lapsed_segment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return U1 circuits that still include segments missing from the latest month, and their capacity without them."""
    segments_df = read_feed(spark, data_dir, U1_CIRCUITS)
    _, latest_load = split_last_load(load_stamps({U1_CIRCUITS: segments_df}))
    return dangling.find_lapsed_segments(segments_df, start_of_load_month(latest_load))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's row counts between the raw and current-state tables."""
    env = load_dataset(spark, data_dir)
    rebuild_current_state(env)
    return raw_checks.reconcile_row_counts(env)


def unmapped_der_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type codes missing from the crosswalk, with the affected DER counts and capacity."""
    der_df = conform_all_der(
        read_feeds(spark, data_dir, DER_FEEDS), "der_type_source", "nameplate_rating_mw"
    )
    return dangling.find_unmapped_codes(der_df, standard_crosswalk(spark))


def orphan_circuit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown circuit ids referenced by DER, each with its best fuzzy match among known circuits."""
    raw_feeds = read_feeds(spark, data_dir)
    return dangling.suggest_orphan_matches(
        conform_all_der(raw_feeds, "circuit_id"), get_circuits_from_feeds(raw_feeds)
    )


def stale_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink and return the current-state DER that were flagged as unlinked because their circuit arrived late."""
    env = load_dataset(spark, data_dir, [CIRCUIT.only(), *DER_ENTITIES])
    rebuild_current_state(env, relink=True)
    return union_all(dangling.find_stale_links(env, entity) for entity in DER_ENTITIES)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts per feed, to detect incomplete exports cheaply."""
    return sketches.estimate_distinct_keys(read_feeds(spark, data_dir))


def approx_nameplate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of ingested DER ratings by month and type, to detect kW values reported as MW."""
    return sketches.estimate_rating_quantiles(read_feeds(spark, data_dir, DER_FEEDS))


def approx_heavy_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's heavy-hitter circuit ids, such as oversized feeders or default ids, without exact counts."""
    return sketches.find_heavy_hitter_circuits(
        read_feeds(spark, data_dir, (U1_CIRCUITS, *DER_FEEDS))
    )
