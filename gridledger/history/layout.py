"""Measure how well a history table's file layout supports data skipping for single-circuit lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from gridledger.conform.entities import Entity
from gridledger.history.reports import Histories
from gridledger.operators.frames import file_path_column, union_all
from gridledger.operators.lookup import lookup_join
from gridledger.operators.running import running_total
from gridledger.runtime.scratch import materialize


def filter_versions_by_circuit(
    entity: Entity, versions_df: DataFrame, utility: str, circuit_id: str
) -> DataFrame:
    """Return the versions of one circuit, or of its DER. Filtering on the clustering column enables data skipping."""
    cluster_value = circuit_id if entity.is_der else f"{utility}|{circuit_id}"
    return versions_df.filter(
        (col(entity.layout[0]) == cluster_value) & (col("source_utility") == utility)
    )


def compute_lookup_costs(histories: Histories) -> DataFrame:
    """For each clustering column value, count its versions and the files whose min/max range contains it.

    A sweep over the sorted values avoids comparing every value with every file: a running total is incremented where
    a file's range starts and decremented after it ends. A null lookup reads the files that contain nulls.
    """
    cluster_value = col("cluster_value")
    file_key = ["entity", "file_path"]
    versions_df = union_all(
        df.select(
            entity.label(),
            file_path_column(df),
            col(entity.layout[0]).alias("cluster_value"),
            "is_current",
        )
        for entity, df in histories.items()
    )
    count_exprs = (
        count("*").alias("version_count"),
        count_if("is_current").alias("current_count"),
    )
    file_values_df = materialize(
        versions_df.groupBy(*file_key, cluster_value).agg(*count_exprs)
    )
    file_ranges_df = file_values_df.groupBy(*file_key).agg(
        F.min(cluster_value).alias("first"), F.max(cluster_value).alias("last")
    )
    boundary_dfs = (
        file_ranges_df.dropna().select(
            "entity", col(bound).alias("cluster_value"), lit(1).alias(f"{bound}_in")
        )
        for bound in ("first", "last")
    )
    events_df = union_all(
        [file_values_df.drop("file_path").withColumn("held_in", lit(1)), *boundary_dfs]
    )
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in events_df.columns[2:])
    value_stats_df = events_df.groupBy("entity", cluster_value).agg(*sum_exprs)
    cumulative_df = running_total(
        value_stats_df, ["entity"], ["cluster_value"], col("first_in") - col("last_in")
    )
    files_scanned = when(cluster_value.isNull(), col("held_in")).otherwise(
        col("running_total") + col("last_in")
    )
    return lookup_join(
        cumulative_df,
        file_ranges_df.groupBy("entity").agg(count("*").alias("table_files")),
        ["entity"],
    ).select(
        "entity",
        cluster_value,
        "version_count",
        "current_count",
        "table_files",
        files_scanned.alias("lookup_files"),
    )
