"""Tests for the shuffle and write volume of loads. All test data is synthetic."""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, repeat, sha2, spark_partition_id

from gridledger.conform.entities import CIRCUIT, INSTALLED_DER, PLANNED_DER
from gridledger.conform.records import conform_by_load, get_latest_rows
from gridledger.functions.packed_text import pack_columns, unpack_columns
from gridledger.history import loads
from gridledger.history.loads import run_loads
from gridledger.operators import lookup
from gridledger.operators.frames import cluster_by_range, align_to_schema
from gridledger.operators.latest import latest_per_key
from gridledger.plans.retraction import retract_files
from gridledger.quality import raw_checks
from gridledger.sources.feeds import U1_CIRCUITS, U2_INSTALLED, U2_PLANNED
from gridledger.tables import bucketed
from tests.support import (
    append_raw_rows,
    assert_rows,
    at,
    get_executed_plan,
    make_df,
    override_settings,
)

FEBRUARY, MARCH, APRIL = (at(f"2025-0{month}-01") for month in range(2, 5))
NUM_KEYS = 2000


@contextmanager
def measure_shuffle(spark) -> Iterator[Counter]:
    """Yield a counter of the ``rows`` and ``bytes`` shuffled by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage):
            attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage)
            totals.update(
                rows=attempt.shuffleWriteRecords(), bytes=attempt.shuffleWriteBytes()
            )


def make_segment_rows(day: str) -> list[tuple]:
    return [(day, f"c{i % 5}", str(i), "4") for i in range(NUM_KEYS)]


def make_installed_rows(day: str) -> list[tuple]:
    return [(day, f"d{i}", f"c{i % 50}", "Solar", "1") for i in range(NUM_KEYS)]


@pytest.mark.parametrize("most", [1, 2], ids=["too many keys", "few keys"])
def test_split_by_changed_keys_preserves_all_rows(spark, monkeypatch, most):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", most)
    df = make_df(spark, "key string", [(key,) for key in (None, *"aabcd")])
    changed_df, unchanged_df = lookup.split_by_changed_keys(
        df, make_df(spark, "key string", [("a",), (None,)])
    )
    assert_rows(changed_df, df if most == 1 else [("a",), ("a",), (None,)])
    assert_rows(
        changed_df if unchanged_df is None else changed_df.union(unchanged_df), df
    )


def test_small_incremental_load_does_not_shuffle_stored_segments(spark, env):
    append_raw_rows(
        env,
        U1_CIRCUITS,
        *make_segment_rows("2025-01-05"),
        ("2025-02-05", "c1", "1", "9"),
    )
    run_loads(env, [FEBRUARY], [CIRCUIT])
    with measure_shuffle(spark) as metrics:
        run_loads(env, [MARCH], [CIRCUIT])
    assert 0 < metrics["rows"] < NUM_KEYS / 10
    changed_df = env.history(CIRCUIT).current().filter("voltage_kv = 9")
    assert_rows(
        changed_df.select("circuit_id", "segment_count"), [("c1", NUM_KEYS // 5)]
    )


def test_retraction_reassigns_late_rows_of_other_der_to_their_original_load(spark, env):
    append_raw_rows(
        env,
        U2_INSTALLED,
        *make_installed_rows("2025-01-05"),
        ("2025-01-06", "invented"),
    )
    run_loads(env, [FEBRUARY])
    append_raw_rows(env, U2_INSTALLED, ("2025-01-07", "late"))
    run_loads(env, [MARCH])
    retract_files(
        env, make_df(spark, "path string", [("u2_installed_der_2025-01-06.csv",)])
    )
    null_circuit_df = env.history(INSTALLED_DER).read().filter("circuit_id IS NULL")
    assert_rows(
        null_circuit_df.select("der_id", "effective_from"), [("late", FEBRUARY)]
    )


def test_backfill_shuffles_each_segment_row_once(spark, env):
    rows = [row for month in "123" for row in make_segment_rows(f"2025-0{month}-05")]
    append_raw_rows(env, U1_CIRCUITS, *rows[:NUM_KEYS])
    append_raw_rows(
        env, U1_CIRCUITS, *rows[NUM_KEYS:-NUM_KEYS], ("2025-02-06", "c1", "1", "9")
    )
    append_raw_rows(env, U1_CIRCUITS, *rows[-NUM_KEYS:])
    with measure_shuffle(spark) as metrics:
        run_loads(env, [FEBRUARY, MARCH, APRIL], [CIRCUIT])
    assert 0 < metrics["rows"] < len(rows) + NUM_KEYS / 10
    versions_df = (
        env.history(CIRCUIT)
        .read()
        .filter("circuit_id = 'c1'")
        .select("voltage_kv", "effective_from")
    )
    assert_rows(versions_df, [(4.0, FEBRUARY), (9.0, MARCH), (4.0, APRIL)])


def test_catch_up_loads_build_on_stored_segments(env):
    append_raw_rows(
        env, U1_CIRCUITS, *((f"2025-0{month}-05", "c", month) for month in "1234")
    )
    append_raw_rows(
        env, U1_CIRCUITS, ("2025-01-05", "idle", "1"), ("2025-04-05", "idle", "2")
    )
    for load_timestamps in ([FEBRUARY], [MARCH, APRIL], [at("2025-05-01")]):
        run_loads(env, load_timestamps, [CIRCUIT])
    expected = [("c", 1), ("c", 2), ("c", 3), ("c", 4), ("idle", 1), ("idle", 2)]
    assert_rows(
        env.history(CIRCUIT).read().select("circuit_id", "segment_count"), expected
    )


def test_skewed_value_is_spread_across_partitions_without_splitting_keys(
    spark, env, monkeypatch
):
    monkeypatch.setattr(bucketed, "MAX_ROWS_PER_TASK", 10_000)
    df = spark.range(40_000).select(
        lit("hot").alias("circuit"), (col("id") % NUM_KEYS).alias("section")
    )
    repartitioned_df = env.bucketed_table("state/segments", ["circuit"]).dealt_to_tasks(
        df, df.columns
    )
    assignments = (
        repartitioned_df.select("section", spark_partition_id()).distinct().collect()
    )
    assert (
        len(assignments) == NUM_KEYS
        and len({partition_id for _, partition_id in assignments}) == 4
    )


@pytest.fixture
def requests(spark):
    """Return raw queue rows with short, variable-length values."""
    value_cols = (
        repeat(lit("1"), pmod(F.hash("id", lit(name)), 12)).alias(name)
        for name in U2_PLANNED.values
    )
    ingested_at = lit(at("2025-01-05")).alias("_ingested_at")
    df = spark.range(10 * NUM_KEYS, numPartitions=2).select(
        col("id").alias(U2_PLANNED.id), *value_cols, ingested_at
    )
    return align_to_schema(df, U2_PLANNED.schema)


def test_packed_text_preserves_sort_order_and_round_trips_exactly(spark):
    chars = [b"", b"\x00", b"\x01", b"\x02", b"\x03", "é".encode(), b"\xe9"]
    texts = [None, *{first + second for first, second in product(chars, repeat=2)}]
    input_df = make_df(spark, "a binary, b binary", product(texts, repeat=2))
    packed_df = input_df.select(*(col(name).cast("string") for name in "ab")).select(
        pack_columns("a", "b").alias("text")
    )
    unpacked_df = unpack_columns(packed_df.orderBy("text"), text=["a", "b"]).select(
        *(col(name).cast("binary") for name in "ab")
    )
    assert unpacked_df.collect() == input_df.orderBy("a", "b").collect()


def test_get_latest_rows_shuffles_fewer_bytes_than_unpacked_columns(spark, requests):
    with measure_shuffle(spark) as unpacked_metrics:
        expected = latest_per_key(
            requests, U2_PLANNED.key, U2_PLANNED.precedence()
        ).toArrow()
    with measure_shuffle(spark) as metrics:
        assert_rows(get_latest_rows(U2_PLANNED, requests), expected)
    assert 0 < metrics["bytes"] < 0.75 * unpacked_metrics["bytes"]


def test_reclustering_shuffles_digests_as_bytes_and_stores_them_unchanged(spark, env):
    append_raw_rows(
        env,
        U2_INSTALLED,
        *(("2025-01-05", f"d{i}", "c", None, str(i)) for i in range(NUM_KEYS)),
    )
    run_loads(env, [FEBRUARY])
    history = env.history(INSTALLED_DER)
    with measure_shuffle(spark) as hex_metrics:
        before = cluster_by_range(history.read(), INSTALLED_DER.layout, 2).toArrow()
    with measure_shuffle(spark) as metrics:
        history.recluster(files=2)
    assert 0 < metrics["bytes"] < hex_metrics["bytes"] - 20 * NUM_KEYS
    assert_rows(history.read(), before)


def test_small_merge_avoids_shuffling_unchanged_versions_and_preserves_file_ranges(
    spark, env
):
    moved_ids = {f"d{i}" for i in range(0, 50, 2)}
    append_raw_rows(
        env,
        U2_INSTALLED,
        *make_installed_rows("2025-01-05"),
        *(("2025-02-05", der_id, "moved") for der_id in moved_ids),
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_loads(env, [FEBRUARY])
    history = env.history(INSTALLED_DER)

    def read_unchanged_ids_by_file() -> set[tuple]:
        ids_by_file = (
            pq.read_table(file)["der_id"].to_pylist()
            for file in history.current().inputFiles()
        )
        return {
            tuple(der_id for der_id in ids if der_id not in moved_ids)
            for ids in ids_by_file
        } - {()}

    before = read_unchanged_ids_by_file()
    with override_settings(
        spark, {"spark.sql.files.minPartitionNum": "1"}
    ), measure_shuffle(spark) as metrics:
        run_loads(env, [MARCH])
    assert 0 < metrics["rows"] < NUM_KEYS / 4
    assert read_unchanged_ids_by_file() == before
    assert (history.current().count(), history.read().count()) == (
        NUM_KEYS,
        NUM_KEYS + len(moved_ids),
    )


def test_conforming_multiple_loads_shuffles_fewer_bytes_than_unpacked_columns(
    spark, requests
):
    with measure_shuffle(spark) as unpacked_metrics:
        latest_per_key(requests, U2_PLANNED.key, U2_PLANNED.precedence()).toArrow()
    with measure_shuffle(spark) as metrics:
        records = conform_by_load(
            PLANNED_DER, {U2_PLANNED: requests}, [FEBRUARY, MARCH]
        ).toArrow()
    assert 0 < metrics["bytes"] < 0.75 * unpacked_metrics["bytes"]
    assert_rows(
        records, conform_by_load(PLANNED_DER, {U2_PLANNED: requests}, [FEBRUARY])
    )


def test_stored_digest_size_is_close_to_32_bytes(spark, env):
    table = env.table("state/digests")
    table.rebuild(
        spark.range(NUM_KEYS, numPartitions=1).select(
            sha2(col("id").cast("string"), 256).alias("digest")
        )
    )
    assert (
        0
        < sum(file.stat().st_size for file in Path(table.path).rglob("*.parquet"))
        < 40 * NUM_KEYS
    )


def test_file_ledger_scales_partitions_with_input_size_before_aggregating(
    requests, monkeypatch
):
    captured_dfs = []
    original_fn = raw_checks.running_total
    monkeypatch.setattr(
        raw_checks,
        "running_total",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    ledger_df = raw_checks.build_file_ledger(
        {U2_PLANNED: requests.union(requests)}, rows_per_task=NUM_KEYS // 10
    )
    assert_rows(
        ledger_df.select("row_count", "key_count"), [(20 * NUM_KEYS, 10 * NUM_KEYS)]
    )
    exchange = re.search(
        r"Exchange hashpartitioning\(.*record_id.*, (\d+)\).*\n(.*)",
        get_executed_plan(captured_dfs[0]),
    )
    assert int(exchange[1]) > 200 and "Aggregate" not in exchange[2]
