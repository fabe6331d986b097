"""Build an entity's SCD2 versions as DataFrames, by replaying raw rows or merging onto the current versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lit

from gridledger.conform.entities import SCD2_ATTRIBUTES, Entity
from gridledger.conform.records import conform_by_load
from gridledger.functions.records import to_struct
from gridledger.operators.frames import union_all
from gridledger.operators.versions import time_ordered_window, build_scd2_versions
from gridledger.sources.dataset import load_stamps
from gridledger.sources.feeds import RawFeedFrames


def build_timeline(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union each key's current version with the incoming records from later loads."""
    return union_all([current.drop("effective_to", "is_current", "row_hash"), incoming])


def build_new_versions(
    entity: Entity, incoming: DataFrame, current: DataFrame | None, num_loads: int
) -> DataFrame:
    """Build the versions that records from ``num_loads`` loads add after the ``current`` versions, if any.

    Unchanged keys get no new version. Only the key and tracked columns of ``current`` are read.
    """
    if num_loads == 1:
        open_version_columns = {
            "effective_to": lit(None).cast("timestamp"),
            "is_current": lit(True),
        }
        versions = incoming.withColumns(open_version_columns)
        is_first = lit(True)
    else:
        versions = build_scd2_versions(incoming, entity.identity, entity.tracked)
        is_first = (
            lag("effective_from").over(time_ordered_window(entity.identity)).isNull()
        )
    if current is None:
        return versions
    tracked = to_struct(*entity.tracked)
    current_values = current.select(*entity.identity, tracked.alias("held"))
    joined = versions.withColumn("is_first", is_first).join(
        current_values, list(entity.identity), "left"
    )
    return joined.filter(~(col("is_first") & tracked.eqNullSafe(col("held")))).drop(
        "is_first", "held"
    )


def replay_history(
    entity: Entity, raw: RawFeedFrames, stamps: Sequence[datetime] | None = None
) -> DataFrame:
    """Compute the history that loading ``raw`` would produce, without persisting anything.

    Defaults to one load per month. The result has no ``row_hash``, and DER have no link flag until
    ``flag_version_links`` sets it.
    """
    conformed = conform_by_load(
        entity, raw, load_stamps(raw) if stamps is None else stamps
    )
    return build_scd2_versions(conformed, entity.identity, entity.tracked)


def get_current_state(versions: DataFrame) -> DataFrame:
    """Return the current versions without the SCD2 metadata columns."""
    return versions.filter("is_current").drop(
        *(attribute.name for attribute in SCD2_ATTRIBUTES)
    )
