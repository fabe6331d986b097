"""History that treats each monthly export as a full snapshot and closes the records missing from it.

A version is closed as 'changed' or 'missing'. If a utility sends nothing in a month, the export is treated as
skipped rather than empty, so its records stay open. A missing record that reappears opens a new version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lead, when

from gridledger.conform.entities import CIRCUIT, STRING, Attribute, Entity
from gridledger.conform.links import get_circuits_from_history, flag_version_links
from gridledger.conform.records import conform_by_load
from gridledger.environment import Environment
from gridledger.functions.periods import next_load_timestamp, start_of_load_month
from gridledger.history.merge import build_timeline
from gridledger.operators.versions import time_ordered_window, build_scd2_versions
from gridledger.runtime.scratch import materialize
from gridledger.tables.history import HistoryTable

END_REASON = Attribute(
    "end_reason",
    STRING,
    "Whether the record changed or went missing; null while it is current",
)


def merge_exports(
    env: Environment, entity: Entity, max_load_ts: datetime | None = None
) -> HistoryTable:
    """Merge pending monthly loads, up to and including ``max_load_ts`` if given, and return the history table.

    The table is stored alongside the DER entity's regular history.
    """
    if not entity.is_der:
        raise ValueError(
            "only DER can be closed by export; a circuit's segments count even if they are not sent again"
        )
    history = env.history(replace(entity, name=f"{entity.name}_by_export"))
    history.declare(
        entity.history_schema.add(END_REASON.field), clustered_by=entity.layout
    )
    load_timestamps = history.pending(
        ts
        for ts in env.load_stamps(entity.feeds)
        if max_load_ts is None or ts <= max_load_ts
    )
    if load_timestamps:
        period = start_of_load_month(load_timestamps[0]), load_timestamps[-1]
        raw_dfs = {
            feed: env.not_withdrawn(env.raw(feed).read_between(*period))
            for feed in entity.feeds
        }
        export_timestamps = {
            feed.utility: sorted(env.raw(feed).load_stamps() & set(load_timestamps))
            for feed in entity.feeds
        }
        conformed_df = conform_by_load(
            entity, raw_dfs, load_timestamps, env.crosswalk.read(), keep_repeats=True
        )
        versions_df = build_versions_from_exports(
            entity, build_timeline(history.current(), conformed_df), export_timestamps
        )
        versions_df = flag_version_links(
            versions_df,
            get_circuits_from_history(
                env.history(CIRCUIT).valid_after(load_timestamps[0])
            ),
        )
        history.replace_current(
            materialize(versions_df), load_timestamps, entity.row_hash()
        )
    return history


def build_versions_from_exports(
    entity: Entity,
    timeline_df: DataFrame,
    export_timestamps: Mapping[str, Sequence[datetime]],
) -> DataFrame:
    """Build SCD2 versions from a timeline, given the load timestamps of each utility's exports.

    When a key is missing from its utility's next export, a tombstone row is inserted into the timeline at that
    export's timestamp. Tombstones close versions like any other change, and are dropped afterwards.
    """
    effective_from = col("effective_from")
    window = time_ordered_window(entity.identity)
    next_export_ts = coalesce(
        *(
            when(
                col("source_utility") == utility,
                next_load_timestamp(effective_from, timestamps),
            )
            for utility, timestamps in export_timestamps.items()
        )
    )
    states_df = (
        timeline_df.withColumn(
            "missed_at",
            when(
                ~next_export_ts.eqNullSafe(lead(effective_from).over(window)),
                next_export_ts,
            ),
        )
        .withColumn("effective_from", explode(array(effective_from, "missed_at")))
        .filter(effective_from.isNotNull())
        .withColumn("is_missing", effective_from.eqNullSafe(col("missed_at")))
    )
    change_reason = when(col("is_missing"), "missing").otherwise("changed")
    return (
        build_scd2_versions(states_df, entity.identity, [*entity.tracked, "is_missing"])
        .withColumn(END_REASON.name, lead(change_reason).over(window))
        .filter(~col("is_missing"))
        .drop("missed_at", "is_missing")
    )
