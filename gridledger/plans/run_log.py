"""Persistent log of per-table row and change counts for each run of the recurring job."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gridledger.conform.entities import CIRCUIT, ENTITIES
from gridledger.environment import Environment
from gridledger.functions.periods import timestamp_literal
from gridledger.history.changes import ChangeFeed
from gridledger.history.reports import happened_after
from gridledger.operators.frames import create_local_df, union_all
from gridledger.sources.feeds import FEEDS

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = StructType(
    [
        StructField("run_ts", TimestampType()),
        *(StructField(name, StringType()) for name in ("layer", "table_name")),
        *(
            StructField(name, LongType())
            for name in ("table_rows", "merged_rows", "closed_rows", "change_rows")
        ),
    ]
)


def log_run(env: Environment) -> list[Row]:
    """Append and return one log entry per table, with its row count and its changes since the last logged run.

    The run is logged under the timestamp of its last load. Nothing is logged if there is no new load.
    """
    run_ts = max(env.history(CIRCUIT).loads(), default=None)
    if run_ts is None or env.run_log.has_reached(run_ts.isoformat()):
        return []
    previous_position = env.run_log.note("position")
    counts = _count_table_rows(
        env, previous_position and datetime.fromisoformat(previous_position)
    ).withColumn("run_ts", timestamp_literal(run_ts))
    entries = (
        env.run_log.append(counts, position=run_ts.isoformat()).drop("run_ts").collect()
    )
    for entry in sorted(entries):
        log.info("%s %s: %s rows, %s merged, %s closed, %s changes published", *entry)
    return entries


def _count_table_rows(env: Environment, previous_run_ts: datetime | None) -> DataFrame:
    """Count rows and changes in one aggregation, reading two columns from history tables and none from the others."""
    tables = {("raw", feed.name): env.raw(feed) for feed in FEEDS}
    tables |= {("history", entity.name): env.history(entity) for entity in ENTITIES}
    tables |= {("current", entity.name): env.current(entity) for entity in ENTITIES}
    tables |= {
        ("serving", "feeder"): env.feeder,
        ("serving", "der_by_feeder"): env.der_by_feeder,
    }
    change_feed_layers = ("history", "serving")
    dfs = [create_local_df(env.spark, ["layer", "table_name"], tables)]
    for (layer, name), table in tables.items():
        label_columns = (lit(layer).alias("layer"), lit(name).alias("table_name"))
        validity_columns = (
            ("effective_from", "effective_to") if layer == "history" else ()
        )
        dfs.append(
            table.read().select(
                *label_columns, lit(False).alias("is_change"), *validity_columns
            )
        )
        if layer in change_feed_layers:
            dfs.append(
                ChangeFeed(env, name)
                .since(previous_run_ts)
                .select(*label_columns, lit(True).alias("is_change"))
            )

    def count_in_layers(layers: tuple[str, ...], condition: Column) -> Column:
        return when(col("layer").isin(*layers), count_if(condition))

    return (
        union_all(dfs)
        .groupBy("layer", "table_name")
        .agg(
            count_if(~col("is_change")).alias("table_rows"),
            count_in_layers(
                ("history",), happened_after("effective_from", previous_run_ts)
            ).alias("merged_rows"),
            count_in_layers(
                ("history",), happened_after("effective_to", previous_run_ts)
            ).alias("closed_rows"),
            count_in_layers(change_feed_layers, col("is_change")).alias("change_rows"),
        )
    )
