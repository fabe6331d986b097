"""Interconnection queue analysis: status transitions, date slippage, and planned versus installed projects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
)

from gridledger.conform.entities import PLANNED_DER
from gridledger.functions.parsing import normalize_text
from gridledger.functions.periods import days_between
from gridledger.operators.versions import time_ordered_window, filter_changed_rows

COMPLETE = "complete"
WITHDRAWN = "withdrawn"
NO_STATUS = "(none)"
REQUEST_KEY = list(PLANNED_DER.identity)


def normalized_request_status() -> Column:
    """Return the normalized request status, with null replaced by ``NO_STATUS``."""
    return coalesce(normalize_text(col("project_status")), lit(NO_STATUS))


def filter_open_requests(planned: DataFrame) -> DataFrame:
    """Keep requests that are neither complete nor withdrawn. A request without a status counts as open."""
    return planned.filter(~normalized_request_status().isin(COMPLETE, WITHDRAWN))


def compute_status_transitions(planned_versions: DataFrame) -> DataFrame:
    """Count transitions per utility and status pair, with the mean number of days spent in the previous status."""
    status_changes = filter_changed_rows(
        planned_versions.withColumn("status", normalized_request_status()),
        REQUEST_KEY,
        ["status"],
    )
    previous_start = lag("effective_from").over(time_ordered_window(REQUEST_KEY))
    transitions = status_changes.select(
        "source_utility",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
        "der_bk",
        days_between(previous_start, col("effective_from")).alias("days"),
    )
    return (
        transitions.filter(col("days").isNotNull())
        .groupBy("source_utility", "from_status", "to_status")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("der_bk").alias("der_count"),
            avg("days").alias("mean_days"),
        )
    )


def compute_date_slippage(planned_versions: DataFrame) -> DataFrame:
    """Compute revision counts and slippage in days for each request whose in-service date was revised."""
    dated_versions = planned_versions.withColumnRenamed(
        "planned_in_service_date", "due"
    ).filter(col("due").isNotNull())
    revisions = filter_changed_rows(dated_versions, REQUEST_KEY, ["due"]).filter(
        col("previous").isNotNull()
    )
    delta_days = datediff("due", "previous.due")
    slippage = revisions.groupBy(*REQUEST_KEY, "der_bk").agg(
        min_by("previous.due", "effective_from").alias("first_date"),
        max_by("due", "effective_from").alias("last_date"),
        count("*").alias("revision_count"),
        count_if(delta_days > 0).alias("delay_count"),
        F.sum(delta_days).cast("int").alias("slip_days"),
        greatest(F.max(delta_days), lit(0)).alias("worst_delay_days"),
    )
    return slippage.drop(*REQUEST_KEY)


def compare_planned_to_installed(
    planned_versions: DataFrame, installed_versions: DataFrame
) -> DataFrame:
    """Join current planned and installed records on the request key and compare their timing, rating and circuit."""

    def get_current_versions(versions: DataFrame) -> DataFrame:
        first_seen = F.min("effective_from").over(Window.partitionBy(*REQUEST_KEY))
        return versions.withColumn("first_at", first_seen).filter("is_current")

    matched = (
        get_current_versions(planned_versions)
        .alias("planned")
        .join(get_current_versions(installed_versions).alias("installed"), REQUEST_KEY)
    )
    return matched.select(
        "planned.der_id",
        col("planned.first_at").alias("first_planned_at"),
        col("installed.first_at").alias("first_installed_at"),
        days_between(col("planned.first_at"), col("installed.first_at"))
        .cast("int")
        .alias("lag_days"),
        "planned.project_status",
        col("planned.nameplate_rating_mw").alias("planned_mw"),
        col("installed.nameplate_rating_mw").alias("installed_mw"),
        coalesce(
            col("planned.circuit_id") == col("installed.circuit_id"), lit(False)
        ).alias("same_circuit"),
    )
