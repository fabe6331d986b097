"""State table holding the latest row per line segment, so that a load need not rescan earlier loads' raw rows.

A segment that is not redelivered still counts towards its circuit.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from gridledger.conform.records import drop_null_ids
from gridledger.environment import Environment
from gridledger.functions.periods import next_load_timestamp
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import null_safe_semi_join, split_by_changed_keys
from gridledger.runtime.files import PARQUET_CODEC
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import Feed
from gridledger.tables.raw import ReadOffset


class LatestSegments:
    """Merges a feed's stored segments with the new raw rows for the load timestamps in ``stamps``."""

    def __init__(self, env: Environment, feed: Feed, stamps: Sequence[datetime]):
        # A withdrawn row may have been a segment's latest, so each withdrawal starts a new state table.
        self._table = env.bucketed_table(
            f"state/{feed.name}_latest_{env.withdrawals()}", [feed.id]
        )
        self._feed, self._bookmark = feed, ReadOffset.from_note(
            self._table.note("bookmark")
        )
        # If a later load failed after writing its segments, that state would mask rows that these loads need.
        self._is_ahead = bool(self._bookmark) and self._bookmark.before > stamps[0]
        new_rows, self._reached = env.raw(feed).read_since(
            None if self._is_ahead else self._bookmark, stamps[-1]
        )
        self._arrived = env.not_withdrawn(new_rows)
        self._stamps = stamps
        self._is_behind = not self._is_ahead and self._reached != self._bookmark

    def merge(self, of_circuits_in: DataFrame | None = None) -> DataFrame:
        """Upsert new rows and return the latest per segment, for all circuits or at least those in ``of_circuits_in``.

        With multiple loads, a segment has one row per load that delivered it, with that row's validity period. The
        state table and the result share a single shuffle.
        """
        is_partial = (
            of_circuits_in is not None and self._bookmark and not self._is_ahead
        )
        circuits = of_circuits_in.select(self._feed.id) if is_partial else None
        segments = (
            self._after_one_load(circuits)
            if len(self._stamps) == 1
            else self._after_each_load(circuits)
        )
        return segments if circuits is None else null_safe_semi_join(segments, circuits)

    def _after_one_load(self, circuits: DataFrame | None) -> DataFrame:
        table = self._table
        feed = self._feed
        df = self._arrived
        if self._is_ahead:
            return _get_current_segments(self._with_periods(df))
        if self._is_behind:
            buckets, unaffected = table.buckets_of(df), None
            if buckets:
                affected, unaffected = split_by_changed_keys(
                    table.read_buckets(buckets), df.select(*feed.key)
                )
                df = union_all([affected, df])
            latest = _get_current_segments(self._with_periods(df))
            self._store(
                latest if unaffected is None else latest.unionByName(unaffected),
                buckets,
            )
        return (
            table.read()
            if circuits is None
            else table.read_buckets(table.buckets_of(circuits))
        )

    def _after_each_load(self, circuits: DataFrame | None) -> DataFrame:
        table = self._table
        feed = self._feed
        df = self._arrived
        buckets = ()
        if self._bookmark and not self._is_ahead:
            if circuits is None:
                buckets = range(table.note("buckets"))
            else:
                buckets = table.buckets_of(circuits.union(df.select(feed.id)))
            df = union_all([table.read_buckets(buckets), df])
        periods = materialize(self._with_periods(df), PARQUET_CODEC)
        if self._is_behind:
            self._store(_get_current_segments(periods), buckets)
        return periods

    def _with_periods(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per segment and load, valid from that load until the next that delivers the segment."""
        feed = self._feed
        start = col("effective_from")
        end = col("effective_to")
        partitioned = self._table.dealt_to_tasks(
            drop_null_ids(feed, df).select(*feed.key, *feed.precedence()), feed.key
        )
        window = Window.partitionBy(*feed.key, "task").orderBy(*feed.precedence())
        return (
            partitioned.withColumn(
                "effective_from", next_load_timestamp(col("_ingested_at"), self._stamps)
            )
            .withColumn("effective_to", lead(start).over(window))
            .filter(~end.eqNullSafe(start))
            .drop("task")
        )

    def _store(self, latest: DataFrame, buckets: Collection[int]) -> None:
        self._table.write_buckets(
            latest, buckets, rebalance=False, bookmark=self._reached.to_note()
        )


def _get_current_segments(periods: DataFrame) -> DataFrame:
    return periods.filter(col("effective_to").isNull()).drop(
        "effective_from", "effective_to"
    )
