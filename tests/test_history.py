"""Tests for merging loads into the stored SCD2 history tables."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from gridledger.conform.entities import CIRCUIT, ENTITIES, INSTALLED_DER, PLANNED_DER
from gridledger.conform.records import conform_by_load
from gridledger.history import loads
from gridledger.history.expected import CIRCUIT_HISTORY_SQL, PLANNED_HISTORY_SQL
from gridledger.history.full_exports import merge_exports
from gridledger.history.integrity import audit_history, check_one_current_version
from gridledger.history.layout import compute_lookup_costs, filter_versions_by_circuit
from gridledger.history.loads import load_drop, revise_crosswalk, run_load, run_loads
from gridledger.plans.bootstrap import load_dataset, set_up_environment
from gridledger.plans.drills import SimulatedCrash, with_crash_before_publish
from gridledger.sources.feeds import (
    U1_CIRCUITS,
    U1_PLANNED,
    U2_CIRCUITS,
    U2_INSTALLED,
    U2_PLANNED,
)
from tests.datasets import EDITS_SCHEMA, write_edge_case_dataset
from tests.support import (
    append_raw_rows,
    assert_matches_sql,
    assert_rows,
    at,
    make_df,
    make_raw_df,
    override_settings,
)

FEBRUARY, MARCH, APRIL, MAY = (at(f"2025-0{month}-01") for month in range(2, 6))
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_versions(env, entity, *columns: str):
    return (
        env.history(entity)
        .read()
        .select(entity.id, *columns, "effective_from", "effective_to")
    )


def test_load_opens_versions_only_for_new_and_changed_keys(env):
    append_raw_rows(
        env,
        U2_CIRCUITS,
        *(("2025-01-05", name, "4") for name in ("changed", "respelt", "absent")),
    )
    run_load(env, FEBRUARY, [CIRCUIT])
    append_raw_rows(
        env,
        U2_CIRCUITS,
        ("2025-02-05", "changed"),
        ("2025-02-05", "respelt", "4.00"),
        ("2025-02-05", "new", "5"),
    )
    run_load(env, MARCH, [CIRCUIT])
    assert_rows(
        read_versions(env, CIRCUIT, "voltage_kv", "load_batch_id"),
        [
            ("changed", 4.0, "20250105000000", FEBRUARY, MARCH),
            ("changed", None, "20250205000000", MARCH, None),
            ("respelt", 4.0, "20250105000000", FEBRUARY, None),
            ("absent", 4.0, "20250105000000", FEBRUARY, None),
            ("new", 5.0, "20250205000000", MARCH, None),
        ],
    )


def test_multi_year_backfill_matches_sql(spark, tmp_path):
    dates = [
        f"{year}-{month:02d}-03"
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
        if month % 4
    ]
    data_dir = write_edge_case_dataset(tmp_path, dates)
    env = load_dataset(spark, data_dir)
    assert_matches_sql(
        env.history(CIRCUIT).read().drop("row_hash"), CIRCUIT_HISTORY_SQL, data_dir
    )
    assert_matches_sql(
        env.history(PLANNED_DER).read().drop("row_hash"), PLANNED_HISTORY_SQL, data_dir
    )


def test_failed_load_publishes_nothing_and_rerun_is_idempotent(env):
    append_raw_rows(
        env, U1_CIRCUITS, ("2025-01-05", "c", "1", "9"), ("2025-01-05", "c", "2", "5")
    )
    append_raw_rows(env, U1_CIRCUITS, ("2025-02-05", "c", "1", "4"))
    run_load(env, FEBRUARY, [CIRCUIT])
    with pytest.raises(SimulatedCrash):
        run_load(with_crash_before_publish(env, env.history(CIRCUIT)), MARCH)
    assert_rows(read_versions(env, CIRCUIT, "voltage_kv"), [("c", 9.0, FEBRUARY, None)])
    assert env.history(INSTALLED_DER).loads() == []

    run_load(env, MARCH, [CIRCUIT])
    merged_snapshot = env.history(CIRCUIT).snapshot()
    run_load(env, MARCH, [CIRCUIT])
    run_load(env, FEBRUARY, [CIRCUIT])
    assert env.history(CIRCUIT).snapshot() == merged_snapshot
    assert_rows(
        read_versions(env, CIRCUIT, "voltage_kv"),
        [("c", 9.0, FEBRUARY, MARCH), ("c", 5.0, MARCH, None)],
    )


def test_late_arriving_rows_are_merged_by_next_load(env):
    append_raw_rows(
        env,
        U2_CIRCUITS,
        ("2025-01-20", "newer known", "1"),
        ("2025-01-05", "older known", "1"),
    )
    append_raw_rows(env, U1_CIRCUITS, ("2025-01-20", "in segments", "1", "1"))
    run_load(env, FEBRUARY, [CIRCUIT])
    append_raw_rows(
        env,
        U2_CIRCUITS,
        ("2025-01-10", "newer known", "2"),
        ("2025-01-10", "older known", "2"),
    )
    append_raw_rows(
        env,
        U1_CIRCUITS,
        ("2025-01-10", "in segments", "1", "9"),
        ("2025-01-10", "in segments", "2", "2"),
    )
    run_load(env, MARCH, [CIRCUIT])
    assert_rows(
        env.history(CIRCUIT)
        .current()
        .select("circuit_id", "voltage_kv", "effective_from"),
        [
            ("newer known", 1.0, FEBRUARY),
            ("older known", 2.0, MARCH),
            ("in segments", 2.0, MARCH),
        ],
    )


def test_link_flag_is_evaluated_when_version_opens(env):
    append_raw_rows(env, U2_CIRCUITS, ("2025-02-05", "late"))
    append_raw_rows(
        env,
        U2_INSTALLED,
        ("2025-01-05", "idle", "late"),
        ("2025-01-05", "resized", "late"),
    )
    append_raw_rows(
        env,
        U2_INSTALLED,
        ("2025-02-02", "idle", "late"),
        ("2025-02-02", "resized", "late", None, "2"),
    )
    for load_ts in (FEBRUARY, MARCH):
        run_load(env, load_ts, [CIRCUIT, INSTALLED_DER])
    assert_rows(
        read_versions(env, INSTALLED_DER, "has_valid_circuit_link"),
        [
            ("idle", False, FEBRUARY, None),
            ("resized", False, FEBRUARY, MARCH),
            ("resized", True, MARCH, None),
        ],
    )


def test_revised_crosswalk_can_survive_setup_and_reclassifies_existing_der(spark, env):
    append_raw_rows(
        env,
        U2_INSTALLED,
        ("2025-01-05", "a", None, "Tidal"),
        ("2025-01-05", "b", None, "Wind"),
    )
    run_load(env, FEBRUARY, [INSTALLED_DER])
    revise_crosswalk(env, make_df(spark, EDITS_SCHEMA, [(1, "U2", "Tidal", "HYDRO")]))
    set_up_environment(env, keep_crosswalk=True)
    run_load(env, MARCH, [INSTALLED_DER])
    assert_rows(
        read_versions(env, INSTALLED_DER, "der_type"),
        [
            ("a", "OTHER", FEBRUARY, MARCH),
            ("a", "HYDRO", MARCH, None),
            ("b", "WIND", FEBRUARY, None),
        ],
    )
    set_up_environment(env)
    seeded_snapshot = env.crosswalk.snapshot()
    set_up_environment(env)
    assert env.crosswalk.read().filter(col("der_type_source") == "Tidal").isEmpty()
    assert env.crosswalk.snapshot() == seeded_snapshot


@pytest.mark.parametrize(
    "runs",
    [[MAY], [FEBRUARY, MARCH, MARCH, APRIL, MAY]],
    ids=["at once", "load by load"],
)
def test_request_missing_from_export_is_closed_until_it_reappears(env, runs):
    append_raw_rows(
        env,
        U2_PLANNED,
        ("2025-01-05", "returns"),
        ("2025-02-05", None),
        ("2025-04-05", "returns"),
    )
    append_raw_rows(
        env,
        U1_PLANNED,
        ("2025-01-05", "no export", "c1"),
        ("2025-03-05", "no export", "c2"),
    )
    for cutoff_ts in runs:
        history = merge_exports(env, PLANNED_DER, cutoff_ts)
    assert_rows(
        history.read().select("der_id", "effective_from", "effective_to", "end_reason"),
        [
            ("returns", FEBRUARY, MARCH, "missing"),
            ("returns", MAY, None, None),
            ("no export", FEBRUARY, APRIL, "changed"),
            ("no export", APRIL, None, None),
        ],
    )


def test_reading_current_versions_scans_only_open_partition(loaded):
    history = loaded.history(PLANNED_DER)
    assert_rows(history.current(), history.read().filter("is_current"))
    assert all("state=open" in file for file in history.current().inputFiles())


def test_stored_history_preserves_types_comments_and_sort_order(loaded):
    stored_df = loaded.history(INSTALLED_DER).read()
    assert dict(stored_df.dtypes)["technology_mix"] == "map<string,double>"
    assert all(field.metadata["comment"] for field in stored_df.schema)
    for file in stored_df.inputFiles():
        circuits = [
            row.circuit_id
            for row in loaded.spark.read.parquet(file)
            .dropna(subset="circuit_id")
            .collect()
        ]
        assert circuits == sorted(circuits)


def test_load_writes_no_data_files_for_unchanged_entities_and_returns_counts(env):
    append_raw_rows(env, U2_INSTALLED, ("2025-01-05", "idle"))
    append_raw_rows(env, U2_PLANNED, ("2025-01-05", "resent"), ("2025-02-05", "resent"))
    append_raw_rows(
        env,
        U2_CIRCUITS,
        ("2025-01-05", "c", "1"),
        ("2025-02-05", "c", "2"),
        ("2025-02-05", "new"),
    )
    run_load(env, FEBRUARY)
    files = set(Path(env.root, "history").glob("*_der/**/*.parquet"))
    assert run_load(env, MARCH) == {
        "circuit": (2, 1, 2),
        "installed_der": (0, 0, 1),
        "planned_der": (0, 0, 1),
    }
    assert set(Path(env.root, "history").glob("*_der/**/*.parquet")) == files
    assert all(env.history(entity).loads() == [FEBRUARY, MARCH] for entity in ENTITIES)


def test_load_checks_link_and_rewrites_file_only_for_changed_key(
    spark, env, monkeypatch
):
    export = [(f"d{i}", f"c{i}") for i in range(200)]
    append_raw_rows(
        env,
        U2_INSTALLED,
        *((day, *row) for day in ("2025-01-05", "2025-02-05") for row in export),
    )
    append_raw_rows(env, U2_INSTALLED, ("2025-02-06", "d7", "moved"))
    with override_settings(spark, NO_COALESCE_SETTINGS):
        run_load(env, FEBRUARY)
    files = set(env.history(INSTALLED_DER).current().inputFiles())
    captured_dfs = []
    original_fn = loads.flag_version_links
    monkeypatch.setattr(
        loads,
        "flag_version_links",
        lambda der, circuits: captured_dfs.append(der) or original_fn(der, circuits),
    )
    assert run_load(env, MARCH)["installed_der"] == (1, 1, 200)
    assert_rows(captured_dfs[0].select("der_id"), [("d7",)])
    assert (
        len(files) == 8
        and len(files - set(env.history(INSTALLED_DER).current().inputFiles())) == 1
    )


def test_backfill_rolls_up_only_changed_circuits_and_next_load_skips_old_raw_files(env):
    days = ("2025-01-05", "2025-02-05")
    append_raw_rows(
        env,
        U1_CIRCUITS,
        *(
            (day, *row)
            for day in days
            for row in [("calm", "1", "5"), ("busy", "1", day[6])]
        ),
    )
    rollup_df = conform_by_load(CIRCUIT, env.read_raw([U1_CIRCUITS]), [FEBRUARY, MARCH])
    expected = [("calm", FEBRUARY), ("busy", FEBRUARY), ("busy", MARCH)]
    assert_rows(rollup_df.select("circuit_id", "effective_from"), expected)

    run_loads(env, [FEBRUARY, MARCH])
    for file in Path(env.raw(U1_CIRCUITS).path).rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    append_raw_rows(env, U1_CIRCUITS, ("2025-03-05", "calm", "2", "3"))
    run_load(env, APRIL)
    current_df = (
        env.history(CIRCUIT)
        .current()
        .select("circuit_id", "voltage_kv", "segment_count")
    )
    assert_rows(current_df, [("calm", 5.0, 2), ("busy", 2.0, 1)])


def test_load_drop_reports_version_counts_before_and_after(spark, env):
    append_raw_rows(
        env, U2_CIRCUITS, ("2025-01-05", "same", "1"), ("2025-01-05", "changed", "1")
    )
    run_load(env, FEBRUARY)
    batch_df = make_raw_df(
        spark,
        U2_CIRCUITS,
        ("2025-02-05", "same", "1.0"),
        *[("2025-02-05", "changed", "2")] * 2,
    )
    assert_rows(
        load_drop(env, {U2_CIRCUITS: batch_df}, MARCH),
        [("circuit", "U2", 3, 2, 3, 2, MARCH)],
    )


def test_writes_are_range_partitioned_and_reclustering_removes_overlap_between_loads(
    spark, env
):
    history = env.history(INSTALLED_DER)
    circuits = [None] * 30 + ["c150"] * 300 + [f"c{n:03d}" for n in range(300)]

    def read_circuits_by_file() -> list[list[str | None]]:
        return [
            pq.read_table(file)["circuit_id"].to_pylist()
            for file in history.read().inputFiles()
        ]

    def get_file_ranges() -> list[tuple[str, str]]:
        return sorted(
            (min(non_null), max(non_null))
            for ids in read_circuits_by_file()
            if (non_null := list(filter(None, ids)))
        )

    append_raw_rows(
        env,
        U2_INSTALLED,
        *(("2025-01-05", f"d{i}", circuit) for i, circuit in enumerate(circuits)),
    )
    append_raw_rows(
        env,
        U2_INSTALLED,
        *(("2025-02-05", f"d{n}", f"c{n % 300:03d}") for n in range(620, 950)),
    )
    with override_settings(spark, NO_COALESCE_SETTINGS):
        run_load(env, FEBRUARY)
        assert all(
            end <= next_start
            for (_, end), (next_start, _) in pairwise(get_file_ranges())
        )
        assert sum("c150" in ids for ids in read_circuits_by_file()) > 2
        run_load(env, MARCH)
    before_df = history.read()
    history.recluster(files=12)
    assert_rows(history.read(), before_df)

    costs = compute_lookup_costs(env.read_histories()).collect()
    ranges = get_file_ranges()
    files = read_circuits_by_file()
    for _, value, version_count, _, table_files, lookup_files in costs:
        files_to_scan = (
            sum(start <= value <= end for start, end in ranges)
            if value
            else sum(None in ids for ids in files)
        )
        assert (version_count, table_files, lookup_files) == (
            sum(f.count(value) for f in files),
            len(files),
            files_to_scan,
        )
    assert len(files) >= 12 and sum(cost.lookup_files for cost in costs) <= len(
        files
    ) + 2 * len(costs)
    assert (
        filter_versions_by_circuit(INSTALLED_DER, history.read(), "U2", "c150").count()
        == 302
    )
    append_raw_rows(env, U2_INSTALLED, ("2025-03-05", "d0", "c001"))
    assert run_load(env, APRIL)["installed_der"] == (1, 1, 950)


def test_audit_counts_each_type_of_integrity_violation(loaded):
    version_df = loaded.history(CIRCUIT).current().orderBy("circuit_bk").limit(1)
    corrupt_df = version_df.union(
        version_df.withColumns(
            {"effective_from": lit(at("2026-01-01")), "notes": lit("altered")}
        )
    )
    assert_rows(audit_history(CIRCUIT, corrupt_df), [("circuit", 1, 2, 1, 1, 1, 1)])
    with pytest.raises(ValueError, match="2 current versions"):
        check_one_current_version({CIRCUIT: corrupt_df})
