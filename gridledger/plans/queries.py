"""Queries that run the recurring job end to end on a dataset directory's raw tables and pending files."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from gridledger.conform.crosswalk import CROSSWALK_KEY
from gridledger.conform.entities import DER_ENTITIES, INSTALLED_DER
from gridledger.conform.records import union_der
from gridledger.environment import Environment
from gridledger.history.integrity import check_one_current_version
from gridledger.history.loads import backfill, revise_crosswalk
from gridledger.operators.frames import union_all
from gridledger.plans.bootstrap import load_dataset, open_dataset, set_up_environment
from gridledger.plans.drills import expect_simulated_crash, with_crash_before_publish
from gridledger.plans.retraction import retract_files
from gridledger.serving.rows import DER_BY_FEEDER_SCHEMA, DER_KEY, FEEDER_SCHEMA
from gridledger.sources.dataset import read_table, read_pending_lines
from gridledger.sources.feeds import FEEDS


def setup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset, apply ``der_type_edits``, rerun setup, and return the crosswalk with version counts per code."""
    env = load_dataset(spark, data_dir)
    revise_crosswalk(env, read_table(spark, data_dir, "der_type_edits"))
    set_up_environment(env)
    version_counts = (
        union_der(*(env.history(entity).read() for entity in DER_ENTITIES))
        .groupBy(*CROSSWALK_KEY)
        .count()
    )
    entries = env.crosswalk.read().join(version_counts, CROSSWALK_KEY, "left")
    return entries.withColumn("stored_versions", zeroifnull("count")).drop("count")
