"""Queries that load a dataset directory's raw tables into history tables and report the results."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.conform.entities import (
    CIRCUIT,
    ENTITIES,
    INSTALLED_DER,
    TRACKED_ONLY_DER_ENTITIES,
    TRACKED_ONLY_ENTITIES,
    PLANNED_DER,
    STRING,
    Attribute,
    Entity,
)
from gridledger.conform.mappings import map_passthrough
from gridledger.conform.records import flatten_technology_mix
from gridledger.environment import Environment
from gridledger.functions.periods import split_last_load, start_of_next_month
from gridledger.history.full_exports import merge_exports
from gridledger.history.integrity import audit_history
from gridledger.history.layout import compute_lookup_costs
from gridledger.history.loads import backfill, revise_crosswalk, run_loads
from gridledger.history.merge import replay_history
from gridledger.history.segment_rollup import roll_up_month
from gridledger.operators.frames import get_layout_file_count, union_all
from gridledger.plans.bootstrap import load_dataset, open_dataset, set_up_environment
from gridledger.runtime.concurrency import map_concurrently, run_concurrently
from gridledger.sources.dataset import load_stamps, read_feeds, read_table
from gridledger.sources.feeds import CIRCUIT_FEEDS, DER_FEEDS, U1_CIRCUITS, U1_INSTALLED

HYBRID_FLAG = Attribute(
    "hybrid_flag", STRING, "U1's own mark for hybrid projects", tracked=False
)
VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")


def setup_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``hybrid_flag`` to the backfilled installed DER history before its last load; only newer versions have it."""
    env = open_dataset(spark, data_dir, CIRCUIT_FEEDS + INSTALLED_DER.feeds)
    stamps = env.load_stamps()
    backfill(env, stamps[:-1], [INSTALLED_DER])
    evolved = INSTALLED_DER.with_attribute(
        HYBRID_FLAG, {U1_INSTALLED: map_passthrough("hybrid")}
    )
    set_up_environment(env, [evolved])
    backfill(env, stamps, [evolved])
    return (
        env.history(evolved)
        .read()
        .select("der_bk", *VALIDITY_COLUMNS, "nameplate_rating_mw", HYBRID_FLAG.name)
    )


def history_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the queue history, closing requests that are missing from their utility's monthly export."""
    history = merge_exports(
        open_dataset(spark, data_dir, PLANNED_DER.feeds), PLANNED_DER.only_tracked()
    )
    return history.read().select(
        "der_bk",
        *VALIDITY_COLUMNS,
        "end_reason",
        "circuit_id",
        "nameplate_rating_mw",
        "project_status",
    )


def incremental_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update U1's circuit rollup one month at a time, and return the circuits recomputed by each load."""
    env = open_dataset(spark, data_dir, [U1_CIRCUITS])
    earlier_loads, latest_load = split_last_load(env.load_stamps())
    return union_all(
        roll_up_month(env, load_ts) for load_ts in [*earlier_loads, latest_load]
    )


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the history tables: one current version per key, no gaps or overlaps, no redundant versions."""
    env = load_dataset(spark, data_dir)
    return union_all(
        audit_history(entity, env.history(entity).read()) for entity in ENTITIES
    )


def history_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and recluster the history tables, then report how many files each circuit lookup must scan."""
    env = _backfill_and_run_latest_load(spark, data_dir)
    map_concurrently(
        spark,
        lambda entity: env.history(entity).recluster(get_layout_file_count(spark)),
        ENTITIES,
    )
    return compute_lookup_costs(env.read_histories())


def _backfill_and_run_latest_load(spark: SparkSession, data_dir: str) -> Environment:
    """Backfill the histories with past loads, then run the latest load separately, as the scheduled job would."""
    env = open_dataset(spark, data_dir)
    earlier_loads, latest_load = split_last_load(env.load_stamps())
    run_loads(env, earlier_loads)
    run_loads(env, [latest_load])
    return env
