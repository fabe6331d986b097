"""Tests for table commits, schema evolution, upserts and incremental reads."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2

from gridledger.plans.drills import SimulatedCrash, stop
from gridledger.sources.feeds import U2_CIRCUITS
from gridledger.tables.bucketed import BUCKETS_SETTING, BucketedTable
from gridledger.tables.table import Table
from tests.support import (
    append_raw_rows,
    assert_rows,
    at,
    make_df,
    make_raw_df,
    override_settings,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, value int", rows).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, pairs) -> Table:
    seeded_table = Table(spark, str(tmp_path))
    seeded_table.rebuild(pairs(("a", 1)))
    return seeded_table


def test_read_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_crash_before_commit_leaves_data_and_metadata_unchanged(spark, table, pairs):
    crashing_table = Table(
        spark, table.path, before_publish=lambda target_table, _: stop(target_table)
    )
    with pytest.raises(SimulatedCrash):
        crashing_table.overwrite(pairs(("b", 2)), position=1)
    assert_rows(table.read(), [("a", 1)])
    assert not table.has_reached(1)
    assert_rows(spark.read.parquet(*table.unused_folders()), [("b", 2)])


def test_reader_keeps_snapshot_during_self_overwrite(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("value", col("value") + 1))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])


def test_concurrent_write_conflict_fails_later_commit(spark, table, pairs):
    stale_writer = Table(
        spark, table.path, before_publish=lambda *_: table.append(pairs(("b", 2)))
    )
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs(("c", 3)))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_overwrite_preserves_schema_and_rebuild_replaces_it(spark, table):
    df = make_df(spark, "other string, key string", [("x", "b")])
    table.overwrite(df)
    assert_rows(table.read(), [("b", None)])
    table.rebuild(df)
    assert_rows(table.read(), [("x", "b")])


def test_declare_adds_new_column_idempotently(spark, table):
    evolved_df = make_df(spark, "flag string, key string, value int", [("Y", "b", 2)])
    table.declare(evolved_df.schema)
    table.declare(evolved_df.schema)
    table.append(evolved_df)
    assert_rows(table.read(), [("a", 1, None), ("b", 2, "Y")])


def test_upserts_keep_one_row_per_key_and_one_folder_per_bucket(spark, tmp_path, pairs):
    bucketed_table = BucketedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id in range(6):
        updates = {f"k{batch_id}": batch_id, None if batch_id % 2 else "k1": -batch_id}
        with override_settings(spark, {BUCKETS_SETTING: str(3 + batch_id)}):
            bucketed_table.upsert(
                pairs(*updates.items()), pairs(*updates.items()).select("key")
            )
        expected.update(updates)
        assert len(bucketed_table.snapshot().parts) <= 3
    assert_rows(bucketed_table.read(), expected.items())


def test_upsert_replaces_whole_groups_and_deletes_missing_rows(spark, tmp_path, pairs):
    bucketed_table = BucketedTable(spark, str(tmp_path), ["value"])
    keys_df = make_df(spark, "value int", [(1,), (3,)])
    bucketed_table.write_buckets(
        pairs(("kept", 1), ("gone", 1), ("elsewhere", 2), ("emptied", 3))
    )
    bucketed_table.upsert(pairs(("kept", 1), ("new", 1)), keys_df)
    assert_rows(bucketed_table.read(), [("kept", 1), ("new", 1), ("elsewhere", 2)])


def test_skewed_key_is_split_across_files_in_one_bucket(spark, tmp_path):
    skewed_df = spark.range(40_000, numPartitions=8).select(
        lit("hot"), sha2(col("id").cast("string"), 256)
    )
    bucketed_table = BucketedTable(spark, str(tmp_path), ["key"])
    with override_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        bucketed_table.write_buckets(skewed_df.toDF("key", "value"))
    assert (
        len(bucketed_table.snapshot().parts) == 1
        and len(bucketed_table.read().inputFiles()) > 3
    )


def test_read_between_prunes_files_outside_time_range(env):
    append_raw_rows(env, U2_CIRCUITS, ("2025-01-31 23:59:59.999999", "january"))
    append_raw_rows(
        env, U2_CIRCUITS, ("2025-02-01", "february"), ("2025-03-01", "march")
    )
    february_df = env.raw(U2_CIRCUITS).read_between(at("2025-02-01"), at("2025-03-01"))
    assert_rows(february_df.select("master_cdf"), [("february",)])
    assert len(february_df.inputFiles()) == 1
    assert env.load_stamps() == [at("2025-02-01"), at("2025-03-01"), at("2025-04-01")]


def test_incremental_read_skips_processed_files_and_detects_late_data(env):
    raw_table = env.raw(U2_CIRCUITS)
    append_raw_rows(env, U2_CIRCUITS, ("2025-01-05", "read"))
    _, bookmark = raw_table.read_since(None, at("2025-01-10"))
    assert not raw_table.has_rows_since(bookmark)
    append_raw_rows(env, U2_CIRCUITS, ("2025-01-07", "backdated"))
    assert raw_table.has_rows_since(bookmark)
    incremental_df, _ = raw_table.read_since(bookmark, at("2025-01-11"))
    assert_rows(incremental_df.select("master_cdf"), [("backdated",)])
    assert len(incremental_df.inputFiles()) == 1


def test_adopt_registers_data_in_place_idempotently_and_normalizes_column_names(
    spark, env, tmp_path
):
    expected_df = make_raw_df(spark, U2_CIRCUITS, ("2025-01-05", "C1", "13.2"))
    path = str(tmp_path / "existing")
    source_column_names = {
        "master_cdf": "\ufeff Master_CDF",
        "feeder_voltage": "feeder_voltage ",
    }
    expected_df.withColumnsRenamed(source_column_names).write.parquet(path)
    raw_table = env.raw(U2_CIRCUITS)
    raw_table.adopt(path)
    raw_table.adopt(path)
    assert_rows(raw_table.read(), expected_df)
    assert not list(Path(raw_table.path).rglob("*.parquet"))
