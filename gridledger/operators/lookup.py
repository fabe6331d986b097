"""Many-to-one joins that stay balanced when join keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gridledger.functions.records import to_struct

# Maximum number of key hashes (8 bytes each) to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key, using null-safe equality.

    There is no broadcast hint: Spark broadcasts when runtime statistics allow it, and otherwise splits skewed
    partitions across tasks. Skew join optimization requires the join to have its own shuffles, which a plain
    equi-join lacks next to an aggregate or window on the same keys. A null-safe join always has them.
    """
    key_aliases = {name: f"_other_{name}" for name in keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on all columns of ``wanted``, using null-safe equality.

    Using a struct as the join key gives the join its own shuffles, even next to a ``lookup_join`` on the same columns.
    """
    join_key = to_struct(*wanted.columns)
    return rows.join(
        wanted.distinct().select(join_key.alias("_wanted")),
        join_key == col("_wanted"),
        "left_semi",
    )


def split_by_changed_keys(
    rows: DataFrame, changed_keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows``, without a shuffle, into rows that may match ``changed_keys`` and unaffected rows.

    Keys are compared by hash, so collisions may add other keys, with all their rows, to the first DataFrame.
    Return ``(rows, None)`` if the number of changed keys exceeds the broadcast limit or half the row count.
    """
    num_changed = changed_keys.count()
    if num_changed > MAX_BROADCAST_KEYS or 2 * num_changed > rows.count():
        return rows, None
    return filter_by_key_hash(rows, changed_keys, "left_semi"), filter_by_key_hash(
        rows, changed_keys, "left_anti"
    )


def filter_by_key_hash(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on the hashed columns of ``keys_df``. Callers must check it is small enough to broadcast."""
    key_hash = xxhash64(*keys_df.columns)
    return rows.join(
        broadcast(keys_df.select(key_hash.alias("_key_hash"))),
        key_hash == col("_key_hash"),
        how,
    )
