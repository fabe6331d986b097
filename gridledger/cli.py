"""Command-line interface for running jobs and tasks against the environment in a given root directory."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from gridledger.conform.crosswalk import EDIT_SCHEMA
from gridledger.conform.entities import ENTITIES
from gridledger.environment import Environment
from gridledger.history.layout import filter_versions_by_circuit
from gridledger.history.loads import revise_crosswalk, run_loads_with_counts
from gridledger.ingest.loader import Ingest
from gridledger.models.anomalies import find_anomalous_new_files
from gridledger.models.predictors import PREDICTORS
from gridledger.models.training import train_and_score
from gridledger.operators.frames import create_local_df
from gridledger.plans.bootstrap import register_raw_dataset, set_up_environment
from gridledger.plans.refresh import (
    Stamping,
    by_clock,
    by_month,
    monitor,
    one_load_at,
    publish_changes,
    refresh,
    serve,
)
from gridledger.plans.retraction import retract_files
from gridledger.runtime.concurrency import map_concurrently
from gridledger.runtime.session import build_session
from gridledger.serving.lookups import THRESHOLD_MW, der_on_feeder, feeders_over
from gridledger.serving.publish import rebuild_current_state
from gridledger.serving.replica import sync_replica
from gridledger.sources.feeds import UTILITIES
from gridledger.streaming.jobs import run_all_streams

Command = Callable[[Environment, Namespace], object]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("gridledger").setLevel(logging.INFO)
    options.run(Environment(spark or build_session(), options.root), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gridledger",
        description="Ingest, conform, historise and serve utility grid data.",
    )
    parser.add_argument(
        "--root",
        required=True,
        help="folder of the environment, on storage all executors reach",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    timestamp_parser = ArgumentParser(add_help=False)
    display_parser = ArgumentParser(add_help=False)
    timestamp_parser.set_defaults(stamping=by_clock)
    timestamp_parser.add_argument(
        "--by-month",
        dest="stamping",
        action="store_const",
        const=by_month,
        help="one load per calendar month of the raw rows, instead of one stamped with the time of the run",
    )
    timestamp_parser.add_argument(
        "--at",
        dest="stamping",
        type=_parse_load_timestamp,
        metavar="TIME",
        help="one load with this stamp",
    )
    display_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    def add_command(
        name: str, handler: Command, description: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    setup_parser = add_command(
        "setup", _set_up, "create or widen the tables, and seed the crosswalk"
    )
    setup_parser.add_argument(
        "--adopt",
        metavar="FOLDER",
        help="take this dataset folder's feed tables as raw rows so far",
    )
    setup_parser.add_argument(
        "--keep-crosswalk",
        action="store_true",
        help="leave a revised crosswalk as it is",
    )
    add_command(
        "refresh",
        lambda env, options: refresh(env, options.stamping),
        "run the whole recurring job",
        timestamp_parser,
    )

    ingest_parser = add_command(
        "ingest",
        lambda env, options: Ingest(env, options.widen).run(),
        "store the waiting files as raw rows",
    )
    ingest_parser.add_argument(
        "--widen",
        action="store_true",
        help="make new header names columns instead of rescuing them",
    )
    add_command(
        "screen",
        _validate_pending_files,
        "fail if a file that awaits loading looks stale, truncated or mis-scaled",
        display_parser,
    )
    add_command("load", _load, "merge new raw rows into history", timestamp_parser)
    add_command(
        "serve",
        lambda env, _: serve(env),
        "rebuild and check the current-state and serving tables",
    )
    add_command(
        "monitor",
        lambda env, _: monitor(env),
        "rebuild the quality snapshot and quarantine rows without an id",
    )
    add_command(
        "publish-changes",
        lambda env, _: publish_changes(env),
        "bring the tables' change feeds up to date",
    )
    add_command(
        "sync-replica",
        lambda env, _: sync_replica(env),
        "upsert changed DER into the application's copy",
    )
    add_command(
        "stream",
        lambda env, _: run_all_streams(env),
        "pass the new raw rows through the streaming jobs",
    )
    repair_parser = add_command(
        "repair-links",
        _repair_links,
        "from now on, serve DER with link flags judged by current circuits",
    )
    repair_parser.add_argument(
        "--undo", action="store_true", help="serve the flags that history keeps again"
    )
    withdraw_parser = add_command(
        "withdraw",
        _withdraw,
        "restate history and the served tables as if these files had never come",
    )
    withdraw_parser.add_argument(
        "source_files", nargs="+", metavar="SOURCE_FILE", help="as the raw rows name it"
    )
    recluster_parser = add_command(
        "recluster",
        _recluster,
        "rewrite the histories so that a lookup of one circuit opens few files",
    )
    recluster_parser.add_argument(
        "--files",
        type=int,
        help="how many files each gets; by default that follows its size",
    )
    revise_parser = add_command(
        "revise-crosswalk",
        _revise_crosswalk,
        "edit the crosswalk; the next load retypes the DER",
    )
    revise_parser.add_argument(
        "edits",
        help="CSV file of edit_id, source_utility, der_type_source, der_type_canonical",
    )
    estimate_parser = add_command(
        "estimate",
        _train_and_score_model,
        "train a model, and store its estimates and its held-out quality",
    )
    estimate_parser.add_argument("model", choices=PREDICTORS)
    add_command("tables", _list_tables, "list the tables with their row counts")
    add_command(
        "unused-folders",
        _list_unused_folders,
        "list the folders of superseded and failed writes",
    )

    feeders_parser = add_command(
        "feeders-over",
        _show_feeders,
        "show the feeders above a hosting capacity",
        display_parser,
    )
    feeders_parser.add_argument(
        "threshold_mw", type=float, nargs="?", default=THRESHOLD_MW
    )
    der_parser = add_command(
        "der-for-feeder",
        _show_der,
        "show the installed and planned DER of a feeder",
        display_parser,
    )
    der_parser.add_argument("circuit_id")
    der_parser.add_argument(
        "--utility", help="whose feeder is meant, where both utilities use the id"
    )
    history_parser = add_command(
        "circuit-history",
        _show_versions,
        "show every version of a circuit and of the DER on it",
        display_parser,
    )
    history_parser.add_argument("utility", choices=UTILITIES)
    history_parser.add_argument("circuit_id")
    add_command(
        "sql", _show_sql, "run a statement with the tables as views", display_parser
    ).add_argument("statement")
    return parser


def _parse_load_timestamp(text: str) -> Stamping:
    """Parse an ISO timestamp into a ``Stamping`` for a single load. Assume UTC if no offset is given."""
    load_ts = datetime.fromisoformat(text)
    return one_load_at(load_ts if load_ts.tzinfo else load_ts.replace(tzinfo=UTC))


def _set_up(env: Environment, options: Namespace) -> None:
    set_up_environment(env, keep_crosswalk=options.keep_crosswalk)
    if options.adopt:
        register_raw_dataset(env, options.adopt)


def _validate_pending_files(env: Environment, options: Namespace) -> None:
    anomalous_files = find_anomalous_new_files(env)
    if not anomalous_files.isEmpty():
        anomalous_files.show(options.rows, truncate=False)
        raise SystemExit(
            "some files that await loading do not look like their feed's others"
        )


def _load(env: Environment, options: Namespace) -> None:
    run_loads_with_counts(env, options.stamping(env))


def _repair_links(env: Environment, options: Namespace) -> None:
    rebuild_current_state(env, relink=not options.undo)
    serve(env)


def _withdraw(env: Environment, options: Namespace) -> None:
    retract_files(
        env,
        create_local_df(env.spark, ["path"], ([path] for path in options.source_files)),
    )


def _recluster(env: Environment, options: Namespace) -> None:
    map_concurrently(
        env.spark, lambda entity: env.history(entity).recluster(options.files), ENTITIES
    )


def _revise_crosswalk(env: Environment, options: Namespace) -> None:
    edits = env.spark.read.csv(
        options.edits, EDIT_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )
    revise_crosswalk(env, edits)


def _train_and_score_model(env: Environment, options: Namespace) -> None:
    train_and_score(env, PREDICTORS[options.model], env.read_raw())


def _list_tables(env: Environment, _: Namespace) -> None:
    for name, table in env.tables().items():
        print(
            f"{name:<36}{table.read().count():>16,} rows  {table.note('comment', '')}"
        )


def _list_unused_folders(env: Environment, _: Namespace) -> None:
    for table in env.tables().values():
        for folder in table.unused_folders():
            print(folder)


def _show_feeders(env: Environment, options: Namespace) -> None:
    feeders_over(env.feeder.read(), options.threshold_mw).show(
        options.rows, truncate=False
    )


def _show_der(env: Environment, options: Namespace) -> None:
    der_on_feeder(env.der_by_feeder.read(), options.circuit_id, options.utility).show(
        options.rows, truncate=False
    )


def _show_versions(env: Environment, options: Namespace) -> None:
    for entity, versions in env.read_histories().items():
        matching_versions = filter_versions_by_circuit(
            entity, versions, options.utility, options.circuit_id
        )
        matching_versions.orderBy(entity.key, "effective_from").show(
            options.rows, truncate=False
        )


def _show_sql(env: Environment, options: Namespace) -> None:
    env.register_views()
    env.spark.sql(options.statement).show(options.rows, truncate=False)
