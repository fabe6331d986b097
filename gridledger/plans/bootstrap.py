"""Idempotent setup job that creates an environment's tables or adds new columns to them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from gridledger.conform.crosswalk import STANDARD_ENTRIES, standard_crosswalk
from gridledger.conform.entities import ENTITIES, Entity
from gridledger.environment import Environment
from gridledger.history.loads import backfill
from gridledger.plans.run_log import RUN_LOG_SCHEMA
from gridledger.runtime.concurrency import map_concurrently, run_concurrently
from gridledger.runtime.files import Folder
from gridledger.serving.publish import (
    DER_CLUSTER_COLUMNS,
    FEEDER_CLUSTER_COLUMNS,
    STORED_FEEDER_SCHEMA,
)
from gridledger.serving.rows import DER_BY_FEEDER_SCHEMA
from gridledger.sources.dataset import table_path
from gridledger.sources.feeds import FEEDS, Feed


def set_up_environment(
    env: Environment,
    entities: Iterable[Entity] = ENTITIES,
    keep_crosswalk: bool = False,
) -> None:
    """Create the landing directories, declare the raw, history, serving and log tables, and seed the crosswalk.

    Existing tables keep their rows and gain any columns added to their declared schema. A revised crosswalk is
    overwritten with the standard one, unless ``keep_crosswalk`` is set.
    """
    for feed in FEEDS:
        Folder(env.spark, env.landing(feed)).create()
    _declare_raw_tables(env)
    for entity in entities:
        comment = f"Every version of every {entity.name} record"
        env.history(entity).declare(
            entity.history_schema, comment=comment, clustered_by=entity.layout
        )
    comment = "One row per feeder, for lookups by hosting capacity"
    env.feeder.declare(
        STORED_FEEDER_SCHEMA, comment=comment, clustered_by=FEEDER_CLUSTER_COLUMNS
    )
    comment = "One row per DER, for lookups by circuit id"
    env.der_by_feeder.declare(
        DER_BY_FEEDER_SCHEMA, comment=comment, clustered_by=DER_CLUSTER_COLUMNS
    )
    env.run_log.declare(RUN_LOG_SCHEMA, comment="What each run did to each table")
    # Skip an unchanged seed: rewriting it would force the next load to conform all DER again.
    seed_hash = hashlib.sha256(repr(STANDARD_ENTRIES).encode()).hexdigest()
    if env.crosswalk.note("seed") != seed_hash and not (
        keep_crosswalk and env.crosswalk.exists()
    ):
        env.crosswalk.rebuild(standard_crosswalk(env.spark).coalesce(1), seed=seed_hash)


def register_raw_dataset(
    env: Environment, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> None:
    """Register the feed tables in ``data_dir`` as the existing raw data. They are read in place, not copied."""
    map_concurrently(
        env.spark,
        lambda feed: env.raw(feed).adopt(table_path(data_dir, feed.name)),
        feeds,
    )


def open_dataset(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    entities: Sequence[Entity] = ENTITIES,
) -> Environment:
    """Set up a temporary environment that uses the feed tables in ``data_dir`` as its raw layer."""
    env = Environment.temporary(spark)
    _declare_raw_tables(env)
    run_concurrently(
        spark,
        partial(register_raw_dataset, env, data_dir, feeds),
        partial(set_up_environment, env, entities),
    )
    return env


def load_dataset(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity] = ENTITIES
) -> Environment:
    """Call ``open_dataset`` and backfill all monthly loads into the history tables of ``entities``."""
    env = open_dataset(spark, data_dir, entities=entities)
    backfill(env, env.load_stamps(), entities)
    return env


def _declare_raw_tables(env: Environment) -> None:
    for feed in FEEDS:
        env.raw(feed).declare(
            feed.schema, comment=f"Every row as {feed.utility} delivered it"
        )
