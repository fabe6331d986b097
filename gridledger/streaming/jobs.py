"""Streaming jobs. Each job processes new raw rows, checkpoints its progress and returns its output table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from gridledger.conform.crosswalk import assign_der_type
from gridledger.conform.entities import (
    CIRCUIT,
    CIRCUIT_KEY,
    DER_ENTITIES,
    INSTALLED_DER,
    LINK_FLAG_COLUMN,
    PLANNED_DER,
    Entity,
)
from gridledger.conform.records import (
    union_der,
    drop_null_ids,
    get_raw_columns,
    map_to_entity_schema,
)
from gridledger.environment import Environment
from gridledger.functions.amounts import integer_divide
from gridledger.functions.parsing import parse_number
from gridledger.functions.records import business_key
from gridledger.history.segment_rollup import (
    build_segment_rollup_view,
    select_segment_updates,
)
from gridledger.operators.frames import union_all
from gridledger.operators.latest import get_new_rows
from gridledger.operators.lookup import lookup_join, null_safe_semi_join
from gridledger.operators.versions import filter_changed_rows_skewed
from gridledger.runtime.concurrency import run_concurrently
from gridledger.runtime.scratch import materialize
from gridledger.runtime.session import clone_session
from gridledger.serving.lookups import THRESHOLD_MW
from gridledger.serving.rows import DER_KEY, compute_der_totals
from gridledger.sources.feeds import (
    CIRCUIT_FEEDS,
    FEEDS,
    INSTALLED_FEEDS,
    U1_CIRCUITS,
    U2_CIRCUITS,
    Feed,
)
from gridledger.streaming.arrivals import arrivals
from gridledger.streaming.runner import run_batches
from gridledger.tables.bucketed import BucketedTable
from gridledger.tables.live_view import IncrementalView
from gridledger.tables.table import Table

# A stream opens one state store per shuffle partition, and a large cluster can have thousands of partitions.
METRICS_STATE_STORES = 1


def run_all_streams(env: Environment) -> None:
    """Run all jobs concurrently, using the environment's crosswalk and current circuits."""
    crosswalk = env.crosswalk.read()
    circuits = env.history(CIRCUIT).current()
    jobs = (
        stream_circuit_rollup,
        partial(stream_queue_history, crosswalk=crosswalk),
        stream_der_totals,
        stream_threshold_crossings,
        stream_circuit_links,
        stream_feed_metrics,
        partial(stream_enriched_der, circuits=circuits, crosswalk=crosswalk),
        stream_distinct_content,
    )
    run_concurrently(env.spark, *(partial(job, env) for job in jobs))


def stream_circuit_rollup(env: Environment) -> BucketedTable:
    """Roll up U1 circuits from the latest row of each segment."""
    return _maintain_view(
        build_segment_rollup_view(env, "circuit_rollup"),
        select_segment_updates(arrivals(env, U1_CIRCUITS)),
    )


def stream_queue_history(
    env: Environment, crosswalk: DataFrame | None = None
) -> BucketedTable:
    """Maintain an SCD Type 2 history of queue requests, with a version for each delivery that changes a request.

    Unchanged deliveries are also kept in state, because a late-arriving earlier row can turn them into changes.
    """
    tracked_columns = PLANNED_DER.tracked

    def build_versions(facts_df: DataFrame) -> DataFrame:
        records_df = assign_der_type(facts_df, crosswalk).select(
            "der_bk", "effective_from", *tracked_columns
        )
        versions_df = filter_changed_rows_skewed(
            records_df, ["der_bk"], tracked_columns
        ).drop("previous")
        return versions_df.withColumn("is_current", col("effective_to").isNull())

    view = IncrementalView(
        facts=env.bucketed_table("state/queue_history", ["der_bk"]),
        keys=["der_bk", "effective_from"],
        precedence=["raw_text"],
        watched=["raw_text"],
        compute=build_versions,
        table=env.bucketed_table("live/queue_history", ["der_bk"]),
    )
    stream_df = _read_delivery_stream(
        env, PLANNED_DER.only_tracked()
    ).withColumnRenamed("_ingested_at", "effective_from")
    return _maintain_view(
        view,
        stream_df.withColumn("der_bk", business_key("source_utility", "der_id")).drop(
            "der_id"
        ),
    )


def stream_der_totals(env: Environment) -> BucketedTable:
    """Maintain installed and planned DER totals per circuit. A reassigned DER is removed from its old circuit."""
    input_columns = ["circuit_id", "nameplate_rating_mw"]
    view = IncrementalView(
        facts=env.bucketed_table("state/der_totals", DER_KEY),
        keys=DER_KEY,
        precedence=["_ingested_at", "raw_text"],
        watched=input_columns,
        compute=compute_der_totals,
        table=env.bucketed_table("live/der_totals", CIRCUIT_KEY),
        members=env.bucketed_table("state/der_by_circuit", CIRCUIT_KEY),
    )
    return _maintain_view(
        view,
        union_der(
            *(
                _read_delivery_stream(env, entity.only(*input_columns))
                for entity in DER_ENTITIES
            )
        ),
    )


def stream_threshold_crossings(
    env: Environment, threshold_mw: float = THRESHOLD_MW
) -> BucketedTable:
    """Record an alert whenever a U2 circuit's capacity crosses the threshold in either direction."""
    mw_col = CIRCUIT.capacity

    def detect_crossings(facts_df: DataFrame) -> DataFrame:
        readings_df = facts_df.filter(col(mw_col).isNotNull()).withColumnRenamed(
            "_ingested_at", "effective_from"
        )
        changes_df = filter_changed_rows_skewed(
            readings_df,
            ["circuit_id"],
            [mw_col],
            state=lambda row: row[mw_col] > threshold_mw,
        )
        return changes_df.filter(col("previous").isNotNull()).select(
            "circuit_id",
            col("effective_from").alias("crossed_at"),
            when(col(mw_col) > threshold_mw, "up").otherwise("down").alias("direction"),
            col("previous")[mw_col].alias("old_mw"),
            col(mw_col).alias("new_mw"),
        )

    name = f"crossings_of_{float(threshold_mw)}_mw"
    view = IncrementalView(
        facts=env.bucketed_table(f"state/{name}", ["circuit_id"]),
        keys=["circuit_id", "_ingested_at"],
        precedence=["raw_text"],
        watched=[mw_col],
        compute=detect_crossings,
        table=env.bucketed_table(f"live/{name}", ["circuit_id"]),
    )
    return _maintain_view(
        view,
        _read_delivery_stream(env, CIRCUIT.only(mw_col), [U2_CIRCUITS]).drop(
            "source_utility"
        ),
    )


def stream_circuit_links(env: Environment) -> BucketedTable:
    """Link each installed DER to every circuit it has referenced, once both records have arrived.

    The state table holds first-seen times. Rows for the circuits themselves have a null ``der_id``.
    """
    link_key = ["source_utility", "der_id", "circuit_id"]

    def read_circuit_references(feed: Feed) -> DataFrame:
        df = drop_null_ids(feed, arrivals(env, feed)).filter(
            col(feed.circuit).isNotNull()
        )
        der_id = lit(None).cast("string") if feed in CIRCUIT_FEEDS else col(feed.id)
        negated_micros = -unix_micros("_ingested_at")
        return df.select(
            feed.source_utility(), der_id, feed.circuit, negated_micros
        ).toDF(*link_key, "earliness")

    def build_links(first_seen_df: DataFrame) -> DataFrame:
        is_circuit = col("der_id").isNull()
        circuits = first_seen_df.filter(is_circuit).select(
            *CIRCUIT_KEY, col("earliness").alias("circuit_earliness")
        )
        links_df = lookup_join(
            first_seen_df.filter(~is_circuit), circuits, CIRCUIT_KEY, "inner"
        )
        referenced_micros = -col("earliness")
        seen_micros = -col("circuit_earliness")
        return links_df.select(
            *link_key,
            timestamp_micros(referenced_micros).alias("named_at"),
            timestamp_micros(seen_micros).alias("circuit_seen_at"),
            integer_divide(
                greatest(seen_micros - referenced_micros, lit(0)), 1_000_000
            ).alias("wait_seconds"),
        )

    view = IncrementalView(
        facts=env.bucketed_table("state/circuit_links", CIRCUIT_KEY),
        keys=link_key,
        precedence=["earliness"],
        watched=["earliness"],
        compute=build_links,
        table=env.bucketed_table("live/circuit_links", CIRCUIT_KEY),
    )
    return _maintain_view(
        view, union_all(map(read_circuit_references, CIRCUIT_FEEDS + INSTALLED_FEEDS))
    )


def stream_feed_metrics(env: Environment) -> BucketedTable:
    """Maintain daily row counts and data quality metrics for each feed.

    No watermark is set, so late rows still count toward their own day. State holds one row per feed and day.
    """
    session = clone_session(
        env.spark, {"spark.sql.shuffle.partitions": str(METRICS_STATE_STORES)}
    )

    def read_quality_flags(feed: Feed) -> DataFrame:
        return arrivals(replace(env, spark=session), feed).select(
            feed.label(),
            "_ingested_at",
            isnull(feed.id).alias("lacks_id"),
            isnotnull("_rescued_data").alias("has_rescued"),
            parse_number(col(feed.capacity)).isNull().alias("lacks_capacity"),
        )

    daily_metrics_df = (
        union_all(map(read_quality_flags, FEEDS))
        .groupBy("feed", window("_ingested_at", "1 day")["start"].alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if("lacks_id").alias("null_id_rows"),
            count_if("has_rescued").alias("rescued_rows"),
            count_if("lacks_capacity").alias("missing_capacity_rows"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    table = env.bucketed_table("live/feed_metrics", ["feed", "window_start"])

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # A replayed batch contains the same totals, so the upsert is idempotent.
        updates_df = materialize(batch_df)
        table.upsert(updates_df, updates_df.select(*table.by))

    run_batches(daily_metrics_df, table.checkpoint, upsert_batch, "update")
    return table


def stream_enriched_der(
    env: Environment, circuits: DataFrame, crosswalk: DataFrame | None = None
) -> Table:
    """Parse each incoming installed DER row and add its canonical type and its feeder's capacity from ``circuits``."""
    der_columns = [
        "circuit_id",
        "der_type",
        "nameplate_rating_mw",
        "interconnection_cost",
    ]
    feeders_df = circuits.select(
        *CIRCUIT_KEY, CIRCUIT.capacity, lit(True).alias("is_known")
    )

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return lookup_join(
            assign_der_type(batch_df, crosswalk), feeders_df, CIRCUIT_KEY
        ).select(
            "source_utility",
            "der_id",
            col("_ingested_at").alias("ingested_at"),
            *der_columns,
            col("is_known").isNotNull().alias(LINK_FLAG_COLUMN),
            CIRCUIT.capacity,
        )

    stream_df = _read_delivery_stream(env, INSTALLED_DER.only(*der_columns)).drop(
        "raw_text"
    )
    return _append_stream(env.table("live/enriched_der"), stream_df, enrich_batch)


def stream_distinct_content(env: Environment, feed: Feed = U1_CIRCUITS) -> Table:
    """Deduplicate a feed on its business columns, no matter how late a duplicate arrives.

    The output table serves as the deduplication state, and each batch is compared only with rows matching its keys.
    Unlike a streaming ``dropDuplicates``, this removes duplicates before the shuffle.
    """
    stream_df = drop_null_ids(feed, arrivals(env, feed)).select(*feed.columns)
    table = env.bucketed_table(f"live/{feed.name}_new_content", [feed.id])
    table.declare(stream_df.schema)

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_reached(batch_id):
            existing_df = null_safe_semi_join(
                table.read_buckets(table.buckets_of(batch_df)),
                batch_df.select(*feed.key),
            )
            table.write_buckets(get_new_rows(batch_df, existing_df), position=batch_id)

    run_batches(stream_df, table.checkpoint, append_new_rows)
    return table


def _maintain_view(view: IncrementalView, stream_df: DataFrame) -> BucketedTable:
    run_batches(stream_df, view.table.checkpoint, view.apply)
    return view.table


def _append_stream(
    table: Table, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> Table:
    """Transform and append each batch. The batch ID is committed with the rows, so replays are idempotent."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has_reached(batch_id):
            output_df = transform(batch_df)
            table.declare(output_df.schema)
            table.append(output_df, position=batch_id)

    run_batches(stream_df, table.checkpoint, append_batch)
    return table


def _read_delivery_stream(
    env: Environment, entity: Entity, feeds: Iterable[Feed] | None = None
) -> DataFrame:
    """Read an entity's feeds as a typed stream. ``raw_text`` breaks ties between rows with the same key and time."""

    def read_feed_stream(feed: Feed) -> DataFrame:
        timestamp_col, *tie_breakers = feed.precedence(get_raw_columns(entity, feed))
        raw_text = array(*tie_breakers).alias("raw_text")
        return map_to_entity_schema(
            entity,
            feed,
            drop_null_ids(feed, arrivals(env, feed)),
            keep=[timestamp_col, raw_text],
        )

    return union_all(map(read_feed_stream, feeds or entity.feeds))
