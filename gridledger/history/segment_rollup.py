"""Incrementally maintain U1's circuit rollup, recomputing only the circuits changed by new segment rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridledger.conform.entities import CIRCUIT
from gridledger.conform.records import (
    drop_null_ids,
    get_rollup_measures,
    map_to_entity_schema,
)
from gridledger.environment import Environment
from gridledger.functions.periods import timestamp_literal, start_of_load_month
from gridledger.operators.rollup import Measure, roll_up
from gridledger.sources.feeds import U1_CIRCUITS
from gridledger.tables.live_view import IncrementalView


def build_segment_rollup_view(env: Environment, name: str) -> IncrementalView:
    """Build a view that stores each segment's latest row and each circuit's rollup, fed by ``select_segment_updates``.

    A maximum cannot be updated from a delta, so a changed circuit is re-aggregated from its stored
    segments. Circuits whose segments were redelivered unchanged are skipped.
    """
    return IncrementalView(
        facts=env.bucketed_table(f"state/{name}", [U1_CIRCUITS.id]),
        keys=U1_CIRCUITS.key,
        precedence=U1_CIRCUITS.precedence(U1_CIRCUITS.columns),
        watched=U1_CIRCUITS.values,
        compute=_roll_up_circuits,
        table=env.bucketed_table(f"live/{name}", ["circuit_id"]),
    )


def select_segment_updates(raw_df: DataFrame) -> DataFrame:
    return drop_null_ids(U1_CIRCUITS, raw_df).select(
        *U1_CIRCUITS.columns, "_ingested_at"
    )


def roll_up_month(env: Environment, load_ts: datetime) -> DataFrame:
    """Apply the raw rows from one load's month to the stored rollup, and return the recomputed circuits.

    Loads must be applied in order. Each circuit's row records the ``load_ts`` that wrote it.
    """
    ts_col = timestamp_literal(load_ts)
    rollup = build_segment_rollup_view(env, "monthly_circuit_rollup")
    rollup_with_ts = replace(
        rollup,
        compute=lambda segments: _roll_up_circuits(segments).select(
            ts_col.alias("load_ts"), "*"
        ),
    )
    month_df = env.raw(U1_CIRCUITS).read_between(start_of_load_month(load_ts), load_ts)
    rollup_with_ts.apply(select_segment_updates(month_df), load_ts.isoformat())
    return rollup.table.last_written().filter(col("load_ts") == ts_col)


def _roll_up_circuits(segments: DataFrame) -> DataFrame:
    entity = CIRCUIT.only_tracked()
    df = map_to_entity_schema(
        entity,
        U1_CIRCUITS,
        segments,
        keep=[col("is_changed").cast("int").alias("changed_segments")],
    )
    return roll_up(
        df,
        ["circuit_id"],
        {
            "changed_segments": Measure(F.sum),
            **get_rollup_measures(entity, U1_CIRCUITS),
        },
    )
