"""End-to-end tests for the recurring refresh job, covering the CLI and simulated failures."""

import re
from pathlib import Path

import pytest

from gridledger.cli import main
from gridledger.conform.entities import INSTALLED_DER
from gridledger.environment import Environment
from gridledger.plans.drills import expect_simulated_crash
from gridledger.sources.feeds import U2_CIRCUITS, U2_INSTALLED
from tests.support import append_raw_rows, assert_rows, at, write_landing_file


def get_snapshot_numbers(env: Environment) -> dict[str, int]:
    return {name: table.snapshot().number for name, table in env.tables().items()}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command against the test's temporary environment and returns its stdout."""

    def run_command(*args: str) -> str:
        main(["--root", str(tmp_path / "env"), *args], spark)
        return capsys.readouterr().out

    return run_command


def test_cli_processes_two_batches_end_to_end(spark, tmp_path, run):
    env = Environment(spark, str(tmp_path / "env"))
    run("setup")
    write_landing_file(
        env,
        U2_CIRCUITS,
        "first.csv",
        "Master_CDF,feeder_max_hc\nNORTH,9\nSOUTH,3\n,4\n",
    )
    write_landing_file(
        env,
        U2_INSTALLED,
        "first.csv",
        "DER_ID,DER_INTERCONNECTION_LOCATION,DER_TYPE\nD1,SOUTH,Solar\n",
    )
    run("refresh")
    output = run("feeders-over")
    assert "NORTH" in output and "SOUTH" not in output
    assert "SOLAR" in run("der-for-feeder", "SOUTH", "--utility", "U2")

    write_landing_file(
        env, U2_CIRCUITS, "second.csv", "Master_CDF,feeder_max_hc\nSOUTH,12\n"
    )
    for task in ("ingest", "screen", "load", "serve", "monitor", "publish-changes"):
        run(task)
    output = run("feeders-over", "10")
    assert "SOUTH" in output and "NORTH" not in output
    assert "3 versions" in run(
        "sql", "SELECT count(*) || ' versions' AS n FROM history_circuit"
    )
    assert_rows(env.quarantine.read().select("reason"), [("missing_id",)])

    assert re.search(r"serving_feeder +2 rows +One row per feeder", run("tables"))
    unused_folders = run("unused-folders").split()
    active_files = [
        file for table in env.tables().values() for file in table.read().inputFiles()
    ]
    assert unused_folders and all(Path(folder).is_dir() for folder in unused_folders)
    assert not any(folder in file for folder in unused_folders for file in active_files)


def test_cli_corrections_propagate_to_der_serving_table(env, tmp_path, run):
    append_raw_rows(
        env,
        U2_INSTALLED,
        ("2025-01-05", "waiting", "late", "Solar"),
        ("2025-01-05", "retyped", None, "Tidal"),
    )
    run("load", "--by-month")
    edits_path = tmp_path / "edits.csv"
    edits_path.write_text(
        "edit_id,source_utility,der_type_source,der_type_canonical\n1,U2,Tidal,HYDRO\n"
    )
    run("revise-crosswalk", str(edits_path))
    append_raw_rows(env, U2_CIRCUITS, ("2025-02-05", "late"))
    run("load", "--at", "2025-02-10")
    assert env.history(INSTALLED_DER).loads() == [at("2025-02-01"), at("2025-02-10")]
    run("repair-links")
    serving_df = env.der_by_feeder.read().select(
        "der_id", "der_type", "has_valid_circuit_link"
    )
    assert_rows(serving_df, [("waiting", "SOLAR", True), ("retyped", "HYDRO", False)])


def test_expect_simulated_crash_raises_if_no_crash_occurs():
    with pytest.raises(RuntimeError, match="ran to its end"), expect_simulated_crash():
        pass


def test_streaming_jobs_process_raw_rows_exactly_once(env, run):
    append_raw_rows(env, U2_INSTALLED, ("2025-01-05", "d", "old"))
    run("stream")
    append_raw_rows(env, U2_INSTALLED, ("2025-01-05 12:00", "d", "new"))
    run("stream")
    env.register_views()
    assert_rows(env.spark.sql("SELECT circuit_id FROM live_der_totals"), [("new",)])
    assert_rows(env.spark.sql("SELECT row_count FROM live_feed_metrics"), [(2,)])
