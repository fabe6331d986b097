"""Incrementally maintained materialized views that stay correct no matter how late rows arrive.

Watermarks bound streaming state by dropping late rows, which these views must not do. Instead, state is stored in a
table with one row (a fact) per key. Each batch updates the affected state buckets, and the view is recomputed only
for groups in which a fact changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from gridledger.functions.records import select_struct_fields
from gridledger.operators.latest import merge_latest
from gridledger.operators.lookup import null_safe_semi_join
from gridledger.tables.bucketed import BucketedTable


@dataclass(frozen=True)
class IncrementalView:
    """A materialized view over ``facts``, a state table deduplicated on ``keys`` by highest ``precedence``.

    ``compute`` receives all facts for a set of groups and returns those groups' rows for ``table``. It reruns only
    for groups where a ``watched`` column changed, with the changed facts flagged by ``is_changed``. Both ``facts``
    and ``table`` are bucketed by group. If a fact can move between groups, ``facts`` is bucketed by key and
    ``members`` by group instead.
    """

    facts: BucketedTable
    keys: Sequence[str]
    precedence: Sequence[str]
    watched: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    table: BucketedTable
    members: BucketedTable | None = None

    def apply(self, batch_df: DataFrame, position: int | str) -> None:
        """Apply a batch, skipping it if its ``position`` has already been processed.

        Each table commits the position with its data, so a batch interrupted between writes is completed on restart.
        """
        if not self.facts.has_reached(position):
            self._update_facts(batch_df, position)
        if self.table.has_reached(position):
            return
        group_table = self.members or self.facts
        changed_df = affected_df = self.facts.last_written().filter("is_changed")
        if self.members:
            changed_df = changed_df.select(*self.keys, *self.watched)
            affected_df = changed_df.union(
                affected_df.filter(col("before").isNotNull()).select(
                    *self.keys, "before.*"
                )
            )
            if not self.members.has_reached(position):
                self.members.upsert(changed_df, affected_df, position=position)
        group_keys_df = affected_df.select(*group_table.by)
        facts_df = group_table.last_written()
        result_df = self.compute(
            null_safe_semi_join(facts_df, group_keys_df)
            if self.table.exists()
            else facts_df
        )
        self.table.upsert(
            result_df, group_keys_df.toDF(*self.table.by), position=position
        )

    def _update_facts(self, batch_df: DataFrame, position: int | str) -> None:
        def select_watched(struct_col: str) -> Column:
            return when(
                col(struct_col).isNotNull(),
                select_struct_fields(col(struct_col), self.watched),
            )

        buckets = self.facts.buckets_of(batch_df)
        existing_df = self.facts.read_buckets(buckets) if buckets else batch_df.limit(0)
        is_changed = ~select_watched("before").eqNullSafe(select_watched("after"))
        before_columns = (
            [when(is_changed, select_watched("before")).alias("before")]
            if self.members
            else []
        )
        merged_df = merge_latest(existing_df, batch_df, self.keys, self.precedence)
        facts_df = merged_df.select(
            *self.keys, "after.*", is_changed.alias("is_changed"), *before_columns
        )
        self.facts.write_buckets(facts_df, buckets, position=position)
