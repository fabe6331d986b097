"""Dangling reference checks: unmapped type codes, orphaned circuit ids, stale link flags and lapsed segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    regexp_replace,
    struct,
    upper,
    when,
    zeroifnull,
)

from gridledger.conform.crosswalk import CROSSWALK_KEY
from gridledger.conform.entities import CIRCUIT, CIRCUIT_KEY, LINK_FLAG_COLUMN, Entity
from gridledger.conform.links import get_circuits_from_history
from gridledger.conform.records import (
    DER_STATUSES,
    get_latest_rows,
    get_raw_columns,
    map_to_entity_schema,
)
from gridledger.environment import Environment
from gridledger.functions.amounts import rounded_sum
from gridledger.functions.periods import timestamp_literal
from gridledger.operators.lookup import lookup_join
from gridledger.operators.near_match import match_within_one_edit
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import U1_CIRCUITS


def find_unmapped_codes(der: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Find type codes missing from the crosswalk, with the DER counts and total capacity for each."""
    counts = (
        count_if(col("der_status") == status).alias(f"{status}_count")
        for status in DER_STATUSES
    )
    unmapped = der.join(crosswalk, CROSSWALK_KEY, "left_anti")
    return unmapped.groupBy(*CROSSWALK_KEY).agg(
        *counts, rounded_sum(col("nameplate_rating_mw")).alias("capacity_mw")
    )


def suggest_orphan_matches(der: DataFrame, circuits: DataFrame) -> DataFrame:
    """Find unknown circuit ids referenced by DER and suggest the closest fuzzy match within the same utility.

    Ids are normalized to uppercase letters and digits, then matched within an edit distance of one.
    """
    normalized_id = upper(regexp_replace("circuit_id", "[^A-Za-z0-9]", ""))
    match_key = ["source_utility", "plain"]
    circuits = materialize(circuits.select(*CIRCUIT_KEY))
    referenced_circuits = (
        der.filter(col("circuit_id").isNotNull())
        .groupBy(*CIRCUIT_KEY)
        .agg(count("*").alias("der_count"))
    )
    orphans = materialize(
        referenced_circuits.join(circuits, CIRCUIT_KEY, "left_anti").withColumn(
            "plain", normalized_id
        )
    )
    known_ids = (
        circuits.withColumn("plain", normalized_id)
        .groupBy(*match_key)
        .agg(count("*").alias("circuits"), F.min("circuit_id").alias("least_id"))
    )
    best_matches = (
        match_within_one_edit(
            orphans.select(*match_key).distinct(),
            known_ids,
            ["source_utility"],
            "plain",
        )
        .groupBy(*match_key)
        .agg(
            F.sum("circuits").alias("candidates"),
            F.min(struct("distance", "least_id")).alias("nearest"),
        )
    )
    return lookup_join(orphans, best_matches, match_key).select(
        *CIRCUIT_KEY,
        "der_count",
        zeroifnull("candidates").alias("candidate_count"),
        col("nearest.least_id").alias("suggested_circuit_id"),
        "nearest.distance",
    )


def find_stale_links(env: Environment, entity: Entity) -> DataFrame:
    """Find current DER that are still flagged as unlinked although their circuit has since been loaded.

    The flag is not a tracked column, so history keeps the value it had when the version was opened.
    """
    unlinked = (
        env.history(entity)
        .current()
        .filter(~col(LINK_FLAG_COLUMN) & col("circuit_id").isNotNull())
    )
    return lookup_join(
        unlinked,
        get_circuits_from_history(env.history(CIRCUIT).read()),
        CIRCUIT_KEY,
        "inner",
    ).select(
        entity.label(),
        entity.key,
        "circuit_id",
        entity.capacity,
        col("effective_from").alias("flagged_at"),
        col("known_at").alias("circuit_known_at"),
    )


def find_lapsed_segments(segment_rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Find U1 circuits with segments last ingested before ``cutoff``, and their capacity with and without them.

    Ingested segments never expire, so a decommissioned one can keep its feeder above the capacity threshold.
    """
    circuit = CIRCUIT.only(CIRCUIT.capacity, "_ingested_at")
    segments = map_to_entity_schema(
        circuit,
        U1_CIRCUITS,
        get_latest_rows(
            U1_CIRCUITS, segment_rows, get_raw_columns(circuit, U1_CIRCUITS)
        ),
    )
    has_lapsed = col("_ingested_at") < timestamp_literal(cutoff)
    capacity = col(CIRCUIT.capacity)
    circuits = segments.groupBy("circuit_id").agg(
        count("*").alias("segments"),
        count_if(has_lapsed).alias("lapsed_segments"),
        F.max(capacity).alias("published_mw"),
        F.max(when(~has_lapsed, capacity)).alias("confirmed_mw"),
    )
    return circuits.filter(col("lapsed_segments") > 0)
