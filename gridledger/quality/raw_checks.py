"""Exact checks on the raw tables: file statistics, duplicate keys, column profiles and row count reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    json_object_keys,
    length,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from gridledger.conform.entities import CIRCUIT, CIRCUIT_KEY, DER_ENTITIES, Entity
from gridledger.conform.links import flag_links
from gridledger.conform.spellings import count_raw_values
from gridledger.environment import Environment
from gridledger.functions.parsing import parse_date, parse_number
from gridledger.functions.periods import EPOCH, timestamp_literal, month_start
from gridledger.operators.frames import create_local_df, union_all
from gridledger.operators.lookup import lookup_join
from gridledger.operators.running import running_total
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import (
    DATE,
    NUMBER,
    TEXT,
    Feed,
    RawFeedFrames,
    names_by_feed,
)

RECORD_KEY = ["record_id", "section_id"]
FILE_KEY = ["feed", "source_file", "ingested_at"]
ROWS_PER_TASK = 500_000


def to_keyed_rows(feed: Feed, rows: DataFrame, *keep: Column | str) -> DataFrame:
    """Select ``FILE_KEY``, ``RECORD_KEY`` and the ``keep`` columns, giving all feeds a common schema to union on."""
    return rows.select(
        feed.label(),
        col("_source_file").alias("source_file"),
        col("_ingested_at").alias("ingested_at"),
        col(feed.id).alias("record_id"),
        (col(feed.section) if feed.section else lit(None).cast("string")).alias(
            "section_id"
        ),
        *keep,
    )


def build_file_ledger(
    raw_feeds: RawFeedFrames, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return row, distinct key and rescued-row counts per ingested file, with its raw table's cumulative row count.

    Keys compress so well that a partition sized by bytes would hold millions in memory, so they are repartitioned by
    row count instead. They are not deduplicated before the shuffle, as a file contains few duplicates.
    """
    keyed_df = union_all(
        to_keyed_rows(feed, raw_feeds[feed], "_batch_id", "_rescued_data")
        for feed in raw_feeds
    )
    # Aggregating a string forces a sort-based aggregate, so group by batch id until few rows are left.
    count_exprs = (count("*").alias("rows"), count("_rescued_data").alias("rescued"))
    batch_counts_df = keyed_df.groupBy(*FILE_KEY, "_batch_id").agg(*count_exprs)
    keys_df = keyed_df.filter(col("record_id").isNotNull()).select(
        *FILE_KEY, *RECORD_KEY
    )
    num_partitions = max(
        keyed_df.sparkSession.sparkContext.defaultParallelism,
        1 + keyed_df.count() // rows_per_task,
    )
    keys_df = (
        keys_df.repartition(num_partitions, *FILE_KEY, *RECORD_KEY)
        .distinct()
        .groupBy(*FILE_KEY)
        .count()
    )
    file_stats_df = (
        union_all([batch_counts_df, keys_df])
        .groupBy(*FILE_KEY)
        .agg(
            F.max("_batch_id").alias("batch_id"),
            F.sum("rows").alias("row_count"),
            zeroifnull(F.sum("count")).alias("key_count"),
            F.sum("rescued").alias("rescued_rows"),
        )
    )
    cumulative_df = running_total(
        file_stats_df, ["feed"], ["ingested_at"], col("row_count")
    )
    return cumulative_df.select(
        *file_stats_df.columns, col("running_total").alias("table_rows")
    )


def find_key_conflicts(raw_feeds: RawFeedFrames) -> DataFrame:
    """Return duplicate keys with the same ingestion timestamp, and the columns whose values conflict.

    Duplicates are rare, so they are detected from the key columns alone and only the matching rows are compared.
    """
    key_cols = ["feed", *RECORD_KEY, "ingested_at"]
    raw_values = col("texts")
    df = union_all(
        to_keyed_rows(feed, raw_feeds[feed], array(*feed.values).alias("texts"))
        for feed in raw_feeds
    )
    key_counts_df = (
        df.filter(col("record_id").isNotNull())
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
    )
    dup_keys_df = materialize(key_counts_df.filter(col("row_count") > 1))
    variants_df = (
        lookup_join(df, dup_keys_df, key_cols, "inner")
        .select(*dup_keys_df.columns, raw_values)
        .distinct()
    )

    value = col("col")
    is_partly_null = count("col").between(1, count("*") - 1)
    column_diffs_df = (
        variants_df.select(*dup_keys_df.columns, posexplode(raw_values))
        .groupBy(*dup_keys_df.columns, "pos")
        .agg(
            count("*").alias("variants"),
            (is_partly_null | (F.min(value) != F.max(value))).alias("differs"),
        )
    )
    positions = sort_array(collect_list(when(col("differs"), col("pos"))))
    column_names = names_by_feed({feed: feed.values for feed in raw_feeds})
    differing_columns = array_join(
        transform(positions, lambda position: column_names[position]), ","
    )
    return column_diffs_df.groupBy(*dup_keys_df.columns).agg(
        F.max("variants").alias("variant_count"),
        differing_columns.alias("differing_columns"),
    )


def summarize_rescued_fields(raw_feeds: RawFeedFrames) -> DataFrame:
    """Return row and file counts and first and last seen timestamps for each field in each feed's rescued data.

    Rescued data that is not a JSON object is counted under a null field name.
    """
    rescued_df = union_all(
        to_keyed_rows(feed, raw_feeds[feed], "_rescued_data") for feed in raw_feeds
    ).dropna(subset="_rescued_data")
    field_name = explode_outer(array_distinct(json_object_keys("_rescued_data")))
    per_file_df = (
        rescued_df.withColumn("field_name", field_name)
        .groupBy(*FILE_KEY, "field_name")
        .count()
    )
    return per_file_df.groupBy("feed", "field_name").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
    )


def profile_columns(raw_feeds: RawFeedFrames) -> DataFrame:
    """Return null, distinct and unparseable value counts and the maximum length per raw column and month."""
    text = col("raw_text")
    kind = col("kind")
    row_count = col("row_count")
    parses_to_null = when(kind == NUMBER, parse_number(text).isNull()).when(
        kind == DATE, parse_date(text).isNull()
    )
    return (
        count_raw_values(
            raw_feeds,
            [TEXT, NUMBER, DATE],
            month_start(col("_ingested_at")).alias("month_start"),
        )
        .groupBy("feed", "column_name", "month_start")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(text.isNull().cast("int") * row_count).alias("null_rows"),
            count(text).alias("distinct_values"),
            F.max(length(text)).alias("max_length"),
            F.sum(
                parses_to_null.cast("int") * text.isNotNull().cast("int") * row_count
            ).alias("unreadable_rows"),
        )
    )


def reconcile_row_counts(env: Environment) -> DataFrame:
    """Break down each feed's raw row count into rejected, superseded, rolled-up and current rows.

    Current rows are counted from the stored current-state tables, so the categories only sum to the raw row count if
    no layer dropped or added a record.
    """

    def read_current_state(entity: Entity) -> DataFrame:
        feed_name = coalesce(
            *(
                when(col("source_utility") == feed.utility, feed.name)
                for feed in entity.feeds
            )
        )
        return env.current(entity).read().withColumn("feed", feed_name)

    raw_feeds = env.read_raw()
    circuits_df = read_current_state(CIRCUIT)
    known_circuits_df = circuits_df.select(
        *CIRCUIT_KEY, timestamp_literal(EPOCH).alias("known_at")
    ).distinct()
    current_df = union_all(
        [
            flag_links(
                union_all(map(read_current_state, DER_ENTITIES)), known_circuits_df
            ),
            circuits_df,
        ]
    )
    has_id = col("record_id").isNotNull()
    row_count = col("copies")
    key_count = col("keys")
    raw_counts_df = (
        union_all(to_keyed_rows(feed, df) for feed, df in raw_feeds.items())
        .groupBy("feed", *RECORD_KEY)
        .count()
        .groupBy("feed", "record_id")
        .agg(F.sum("count").alias("copies"), count("*").alias("keys"))
        .select(
            "feed",
            row_count.alias("raw_rows"),
            when(~has_id, row_count).alias("rejected_rows"),
            when(has_id, row_count - key_count).alias("superseded_rows"),
            when(has_id, key_count - 1).alias("rolled_up_rows"),
        )
    )
    is_off_feeder = (~col("has_valid_circuit_link")).cast("int")
    current_counts_df = current_df.select(
        "feed", lit(1).alias("current_rows"), is_off_feeder.alias("off_feeder_rows")
    )
    all_feeds_df = create_local_df(
        current_df.sparkSession, ["feed"], ([feed.name] for feed in raw_feeds)
    )
    counts_df = union_all([raw_counts_df, current_counts_df, all_feeds_df])
    return counts_df.groupBy("feed").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    )
