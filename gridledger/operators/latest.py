"""Deduplication operators that keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, lit, when

from gridledger.functions.amounts import integer_divide
from gridledger.functions.records import to_struct

PERIODS_PER_ROW = 12


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order`` values for each key. Nulls are valid keys and sort lowest.

    The remaining columns break ties from left to right, so the result is deterministic across runs and retries.
    With partial aggregation, each input partition shuffles only one row per key, regardless of the number of
    duplicates.
    """
    latest = df.groupBy(*keys).agg(
        F.max(_ranking_struct(df, keys, order)).alias("winner")
    )
    return latest.select(*keys, "winner.*")


def latest_per_period(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    period_index: Column,
    num_periods: int,
    change_column: str | None = None,
) -> DataFrame:
    """Apply ``latest_per_key`` within each of ``num_periods`` periods, identified by the zero-based ``period_index``.

    The latest rows for a key are aggregated into one array. With up to ``PERIODS_PER_ROW`` periods, the result is
    therefore partitioned by the key alone, and windows over it need no second shuffle. A row is dropped if its
    ``change_column`` value, which must not be null, equals that of the preceding period in the array.
    """
    slots = range(max(1, min(num_periods, PERIODS_PER_ROW)))
    bucket_columns = []
    if num_periods > PERIODS_PER_ROW:
        bucket_columns = [integer_divide(col("period_no"), PERIODS_PER_ROW)]
    row = col("row")
    slot_index = col("period_no") % PERIODS_PER_ROW
    latest = [F.max(when(slot_index == slot, row)) for slot in slots]
    if change_column:
        latest[1:] = [
            when(~new[change_column].eqNullSafe(old[change_column]), new)
            for old, new in pairwise(latest)
        ]
    return (
        df.select(
            *keys,
            period_index.alias("period_no"),
            _ranking_struct(df, keys, order).alias("row"),
        )
        .groupBy(*keys, *bucket_columns)
        .agg(array(*latest).alias("winners"))
        .select(*keys, explode_outer("winners").alias("row"))
        .filter(row.isNotNull())
        .select(*keys, "row.*")
    )


def merge_latest(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``incoming`` rows with ``existing`` rows that have the same columns, in a single shuffle.

    Return each key with two structs: ``before``, its latest existing row (null for a new key), and ``after``, its
    latest row overall. The result does not depend on how the incoming rows are ordered or batched.
    """
    row = _ranking_struct(incoming, keys, order)
    candidates = existing.select(
        *keys, row.alias("row"), lit(True).alias("is_stored")
    ).union(incoming.select(*keys, row, lit(False)))
    return candidates.groupBy(*keys).agg(
        F.max(when(col("is_stored"), col("row"))).alias("before"),
        F.max("row").alias("after"),
    )


def get_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows that are not in ``existing``, using null-safe equality.

    ``subtract`` would join first, sending all duplicates of a row to one task. This deduplicates before the shuffle.
    """
    combined = incoming.withColumn("is_seen", lit(False)).unionByName(
        existing.withColumn("is_seen", lit(True))
    )
    deduplicated = combined.groupBy(*incoming.columns).agg(
        F.max("is_seen").alias("is_seen")
    )
    return deduplicated.filter(~col("is_seen")).drop("is_seen")


def _ranking_struct(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Column:
    return to_struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )
