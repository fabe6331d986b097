"""Queries that build and read the current-state and serving tables for a dataset directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridledger.conform.entities import (
    DER_ENTITIES,
    ENTITIES,
    TRACKED_ONLY_DER_ENTITIES,
    TRACKED_ONLY_ENTITIES,
    LINEAGE_ATTRIBUTES,
    LINK_FLAG_COLUMN,
    Entity,
)
from gridledger.environment import Environment
from gridledger.operators.frames import get_layout_file_count, union_all
from gridledger.plans.bootstrap import load_dataset
from gridledger.serving.publish import (
    rebuild_current_state,
    rebuild_der_by_feeder,
    rebuild_feeder,
    rebuild_serving_tables,
)
from gridledger.serving.replica import sync_replica
from gridledger.serving.rows import FEEDER_SCHEMA

DEFAULT_CIRCUIT_ID = "0015838"
DEFAULT_MOMENT = datetime(2025, 3, 15, tzinfo=UTC)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each entity's current-state table from its history and return the union of all three."""
    env = _build_current_state_env(spark, data_dir)

    def read_current_state(entity: Entity) -> DataFrame:
        common_cols = (
            col(entity.key).alias("business_key"),
            col(entity.capacity).alias("capacity_mw"),
        )
        return env.current(entity).read().select(entity.label(), *common_cols, "*")

    return union_all(map(read_current_state, ENTITIES)).select(
        *(
            "entity",
            "business_key",
            "source_utility",
            "circuit_id",
            "capacity_mw",
            "der_type",
            "der_type_source",
            LINK_FLAG_COLUMN,
        ),
        *(attribute.name for attribute in LINEAGE_ATTRIBUTES),
    )


def platinum_feeder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the feeder table, with each circuit's current state, DER totals and freshness."""
    env = _build_current_state_env(spark, data_dir)
    rebuild_feeder(env)
    return env.feeder.read().select(*FEEDER_SCHEMA.names)


def platinum_der_by_feeder(
    spark: SparkSession, data_dir: str, num_files: int | None = None
) -> DataFrame:
    """Build and return the DER table, with the current state of installed and planned DER clustered by feeder."""
    env = _build_current_state_env(spark, data_dir, DER_ENTITIES)
    rebuild_der_by_feeder(env, num_files)
    return env.der_by_feeder.read()


def serving_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load's changes into the application's DER replica and return it with per-row upsert counts."""
    return sync_replica(load_dataset(spark, data_dir, TRACKED_ONLY_DER_ENTITIES)).read()


def _build_current_state_env(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Environment:
    env = load_dataset(spark, data_dir, entities)
    rebuild_current_state(env, entities)
    return env
