"""SCD Type 2 history: build versions from observations and query them at a point in time.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive); null means open-ended.
Except in ``filter_changed_rows_skewed``, a window partition holds all rows for a key, at most one per load.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    unix_seconds,
    when,
)

from gridledger.functions.periods import timestamp_literal, timestamp_array
from gridledger.functions.records import to_struct

SECONDS_PER_SLICE = 3600


def time_ordered_window(
    keys: Sequence[str], time_column: str = "effective_from"
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(time_column)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_column: str = "effective_from",
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row (null for its first row)."""
    return df.withColumn(
        "previous",
        lag(to_struct(*columns)).over(time_ordered_window(keys, time_column)),
    )


def filter_changed_rows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    time_column: str = "effective_from",
) -> DataFrame:
    """Keep each key's first row and rows whose ``columns`` differ from the preceding row, adding ``previous``."""
    return with_previous(df, keys, columns, time_column).filter(
        ~col("previous").eqNullSafe(to_struct(*columns))
    )


def build_scd2_versions(
    observations: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from one observation per key and ``effective_from``, in a single shuffle.

    An observation starts a new version when a tracked column changes, using null-safe comparison. The version keeps
    all columns of that observation. An existing current version is treated as the key's first observation, so the
    same operator handles a single incremental load, a multi-load catch-up or a full replay.
    """
    changes = filter_changed_rows(observations, keys, tracked).drop("previous")
    effective_to = lead("effective_from").over(time_ordered_window(keys))
    return changes.withColumns(
        {"effective_to": effective_to, "is_current": effective_to.isNull()}
    )


def filter_changed_rows_skewed(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    state: Callable[[Column], Column] = lambda row: row,
) -> DataFrame:
    """Skew-safe variant of ``filter_changed_rows`` that also adds the next change's timestamp as ``effective_to``.

    ``state`` maps a struct of ``columns`` to the value used for change detection. Rows are first compared within
    hourly buckets. Only the first two and last two remaining rows of each bucket are then compared in a single task.
    """
    values = to_struct(*columns)
    is_change = col("previous").isNull() | ~state(col("previous")).eqNullSafe(
        state(values)
    )
    bucket_window = time_ordered_window([*keys, "_slice"])

    def has_row_at(offset: int) -> Column:
        return lead("effective_from", offset).over(bucket_window).isNotNull()

    bucketed = df.withColumn(
        "_slice", floor(unix_seconds("effective_from") / SECONDS_PER_SLICE)
    )
    # Keep each bucket's last row for now, even if unchanged, because the next bucket's first row is compared with it.
    candidates = bucketed.withColumns(
        {"previous": lag(values).over(bucket_window), "_is_last": ~has_row_at(1)}
    )
    candidates = candidates.filter(is_change | col("_is_last")).withColumns(
        {
            "effective_to": when(
                has_row_at(2), lead("effective_from").over(bucket_window)
            ),
            "_is_settled": has_row_at(2) & has_row_at(-2),
        }
    )
    return (
        candidates.withColumn("_slice", when(col("_is_settled"), col("_slice")))
        .withColumn("previous", coalesce("previous", lag(values).over(bucket_window)))
        .filter(is_change)
        .withColumn(
            "effective_to",
            coalesce("effective_to", lead("effective_from").over(bucket_window)),
        )
        .drop("_slice", "_is_last", "_is_settled")
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a version's validity period contains ``timestamp``."""
    return (col("effective_from") <= timestamp) & ends_after(timestamp)


def ends_after(timestamp: Column) -> Column:
    return col("effective_to").isNull() | (col("effective_to") > timestamp)


def versions_as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    return versions.filter(is_valid_at(timestamp_literal(timestamp)))


def versions_as_of_loads(
    versions: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each version once per load timestamp at which it is valid, adding that timestamp as ``load_ts``."""
    return versions.withColumn("load_ts", explode(timestamp_array(timestamps))).filter(
        is_valid_at(col("load_ts"))
    )
