"""The application's keyed replica of the DER table, synced from that table's change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from gridledger.environment import Environment
from gridledger.history.changes import PREIMAGE, ChangeFeed
from gridledger.serving.past import publish_der_changes
from gridledger.serving.rows import DER_BY_FEEDER_SCHEMA, DER_KEY
from gridledger.tables.bucketed import BucketedTable


def sync_replica(env: Environment) -> BucketedTable:
    """Apply all pending loads to the replica in order and return it."""
    change_feed = publish_der_changes(env)
    replica = env.bucketed_table(f"replica/{change_feed.name}", DER_KEY)
    replica.declare(_to_insert_rows(change_feed.since()).schema)
    for load_ts in change_feed.loads():
        apply_load(replica, change_feed, load_ts)
    return replica


def apply_load(
    replica: BucketedTable, change_feed: ChangeFeed, load_ts: datetime
) -> None:
    """Upsert one load's inserts and updates. The load timestamp is committed with them, making this idempotent."""
    if replica.has_reached(load_ts.isoformat()):
        return
    incoming_df = _to_insert_rows(
        change_feed.of_load(load_ts).filter(col("change_type") != PREIMAGE)
    )
    existing_df = replica.read_buckets(replica.buckets_of(incoming_df)).select(
        *DER_KEY, struct("upsert_count", "first_synced_at").alias("earlier")
    )
    upserts_df = incoming_df.join(existing_df, DER_KEY, "left").withColumns(
        {
            "upsert_count": zeroifnull("earlier.upsert_count") + 1,
            "first_synced_at": coalesce("earlier.first_synced_at", "first_synced_at"),
        }
    )
    replica.upsert(
        upserts_df.select(*incoming_df.columns),
        incoming_df.select(*DER_KEY),
        position=load_ts.isoformat(),
    )


def _to_insert_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.select(
        *DER_BY_FEEDER_SCHEMA.names,
        lit(1).cast("bigint").alias("upsert_count"),
        col("load_ts").alias("first_synced_at"),
        col("load_ts").alias("last_synced_at"),
    )
