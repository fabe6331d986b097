"""Planning reports over the raw tables of a dataset directory. Each report conforms only the columns it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.conform.entities import (
    CIRCUIT,
    DER_ENTITIES,
    INSTALLED_DER,
    PLANNED_DER,
)
from gridledger.conform.links import get_circuits_from_feeds
from gridledger.conform.records import (
    union_der,
    conform,
    conform_all_der,
    conform_by_load,
)
from gridledger.functions.periods import split_last_load
from gridledger.history.merge import replay_history
from gridledger.planning import capacity, installed, queue
from gridledger.planning.capacity import CAPACITY, RATING
from gridledger.planning.transfers import find_transfer_groups
from gridledger.sources.dataset import load_stamps, read_feeds
from gridledger.sources.feeds import (
    CIRCUIT_FEEDS,
    DER_FEEDS,
    INSTALLED_FEEDS,
    PLANNED_FEEDS,
    U1_INSTALLED,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_PLANNED,
)


def hosting_capacity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every change in a feeder's published hosting capacity, including changes to or from null."""
    raw = read_feeds(spark, data_dir, CIRCUIT_FEEDS)
    return capacity.detect_capacity_changes(
        replay_history(CIRCUIT.only(CAPACITY, "hca_refresh_date"), raw)
    )


def der_circuit_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hosting capacity of each installed DER's circuit for every period of the DER's history."""
    raw = read_feeds(spark, data_dir, CIRCUIT_FEEDS + INSTALLED_FEEDS)
    load_timestamps = load_stamps(raw)
    der, circuits = (
        replay_history(entity.only_tracked(), raw, load_timestamps)
        for entity in (INSTALLED_DER, CIRCUIT)
    )
    return capacity.build_capacity_timeline(der, circuits)


def installed_capacity_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each feeder's installed capacity change between loads into new, moved in, moved out and resized."""
    raw = read_feeds(spark, data_dir, INSTALLED_FEEDS)
    load_timestamps = load_stamps(raw)
    return installed.compute_capacity_rollforward(
        replay_history(INSTALLED_DER.only("circuit_id", RATING), raw, load_timestamps),
        load_timestamps,
    )


def capacity_study_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each feeder's hosting capacity study at the last load, and the DER connected since the study."""
    raw = read_feeds(spark, data_dir, CIRCUIT_FEEDS + INSTALLED_FEEDS)
    load_timestamps = load_stamps(raw)
    circuits = replay_history(
        CIRCUIT.only(CAPACITY, "hca_refresh_date", "dg_connected_since_refresh"),
        raw,
        load_timestamps,
    )
    der = replay_history(INSTALLED_DER.only("circuit_id", RATING), raw, load_timestamps)
    return installed.compute_study_staleness(
        circuits, der, now=split_last_load(load_timestamps)[1]
    )


def der_capacity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installed and planned DER by canonical type, per utility and across both utilities."""
    return capacity.aggregate_capacity_by_type(
        conform_all_der(read_feeds(spark, data_dir, DER_FEEDS), "der_type", RATING)
    )


def feeder_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feeder's hosting capacity with its open requests to find headroom and oversubscription."""
    raw = read_feeds(spark, data_dir, CIRCUIT_FEEDS + PLANNED_FEEDS)
    requests = conform(PLANNED_DER.only("circuit_id", RATING, "project_status"), raw)
    return capacity.compute_headroom(conform(CIRCUIT.only(CAPACITY), raw), requests)


def queue_capacity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate feeder capacity to open requests in queue order. Only U2 reports queue positions."""
    raw = read_feeds(spark, data_dir, [U2_CIRCUITS, U2_PLANNED])
    requests = conform(
        PLANNED_DER.only("circuit_id", RATING, "project_status", "queue_position"), raw
    )
    return capacity.allocate_capacity(
        conform(CIRCUIT.only(CAPACITY), raw), requests
    ).drop("source_utility")


def queue_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status transitions of interconnection requests and the time spent in each status."""
    raw = read_feeds(spark, data_dir, PLANNED_FEEDS)
    return queue.compute_status_transitions(
        replay_history(PLANNED_DER.only("project_status"), raw)
    )


def in_service_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how many days the in-service dates of planned DER are revised."""
    raw = read_feeds(spark, data_dir, PLANNED_FEEDS)
    return queue.compute_date_slippage(
        replay_history(PLANNED_DER.only("planned_in_service_date"), raw)
    )


def planned_to_installed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match planned projects to their installed records. Only U1 keeps a project's id after installation."""
    raw = read_feeds(spark, data_dir, [U1_PLANNED, U1_INSTALLED])
    load_timestamps = load_stamps(raw)
    planned = replay_history(
        PLANNED_DER.only("circuit_id", RATING, "project_status"), raw, load_timestamps
    )
    return queue.compare_planned_to_installed(
        planned,
        replay_history(INSTALLED_DER.only("circuit_id", RATING), raw, load_timestamps),
    )


def circuit_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group circuits that are linked, directly or transitively, by DER reassignments."""
    raw = read_feeds(spark, data_dir)
    load_timestamps = load_stamps(raw)
    circuit_assignments = union_der(
        *(
            conform_by_load(entity.only("circuit_id"), raw, load_timestamps)
            for entity in DER_ENTITIES
        )
    )
    return find_transfer_groups(circuit_assignments, get_circuits_from_feeds(raw))
