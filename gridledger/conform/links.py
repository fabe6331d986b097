"""Referential integrity checks that flag whether each DER references a circuit its utility has reported.

Circuit DataFrames have one row per circuit. A circuit is visible to loads timestamped at or after its ``known_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from gridledger.conform.entities import CIRCUIT, CIRCUIT_KEY, LINK_FLAG_COLUMN
from gridledger.conform.records import drop_null_ids, map_to_entity_schema
from gridledger.operators.frames import union_all
from gridledger.sources.feeds import RawFeedFrames


def get_circuits_from_feeds(raw_feeds: RawFeedFrames) -> DataFrame:
    """Return one row per circuit in the raw feeds, with ``known_at`` one microsecond after its first ingestion."""
    circuit_rows = union_all(
        map_to_entity_schema(
            CIRCUIT.only("_ingested_at"), feed, drop_null_ids(feed, raw_feeds[feed])
        )
        for feed in CIRCUIT.feeds
    )
    known_at = timestamp_micros(unix_micros(F.min("_ingested_at")) + 1)
    return circuit_rows.groupBy(*CIRCUIT_KEY).agg(known_at.alias("known_at"))


def get_circuits_from_history(versions: DataFrame) -> DataFrame:
    """Return one row per circuit in ``versions``, with ``known_at`` set to its earliest ``effective_from``."""
    return versions.groupBy(*CIRCUIT_KEY).agg(F.min("effective_from").alias("known_at"))


def flag_links(der: DataFrame, circuits: DataFrame) -> DataFrame:
    """Flag whether each DER's circuit exists in ``circuits``, regardless of when it was first reported."""
    return (
        _join_circuit_known_at(der, circuits)
        .withColumn(LINK_FLAG_COLUMN, col("known_at").isNotNull())
        .drop("known_at")
    )


def flag_version_links(versions: DataFrame, circuits: DataFrame) -> DataFrame:
    """Fill in missing link flags using the circuits known as of each DER version's ``effective_from``."""
    existing_flag_columns = (
        [LINK_FLAG_COLUMN] if LINK_FLAG_COLUMN in versions.columns else []
    )
    link_flag = coalesce(
        *existing_flag_columns, col("known_at") <= col("effective_from"), lit(False)
    )
    return (
        _join_circuit_known_at(versions, circuits)
        .withColumn(LINK_FLAG_COLUMN, link_flag)
        .drop("known_at")
    )


def _join_circuit_known_at(der: DataFrame, circuits: DataFrame) -> DataFrame:
    """Left join DER to circuits to add ``known_at``.

    Rows with a null ``circuit_id`` cannot match, so they are shuffled by ``der_id`` to avoid null-key skew. As in
    ``lookup_join``, null-safe keys give the join its own shuffles, so Spark can split a hot circuit's partition.
    """
    known_circuits = circuits.select(*CIRCUIT_KEY, "known_at").toDF(
        "known_utility", "known_id", "known_at"
    )
    join_conditions = [
        col("source_utility").eqNullSafe(col("known_utility")),
        coalesce("circuit_id", "der_id").eqNullSafe(col("known_id")),
        col("circuit_id").isNotNull(),
    ]
    return der.join(known_circuits, join_conditions, "left").drop(
        "known_utility", "known_id"
    )
