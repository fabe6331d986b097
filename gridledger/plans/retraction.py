"""Retraction of bad source files that have already been loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridledger.environment import Environment
from gridledger.history.loads import run_loads
from gridledger.plans.refresh import monitor, serve
from gridledger.runtime.concurrency import run_concurrently
from gridledger.runtime.scratch import materialize


def retract_files(env: Environment, files: DataFrame) -> None:
    """Restate the history and downstream tables to exclude ``files``, a single-column DataFrame of paths.

    The raw tables keep the rows for auditing, but later loads skip them. Already retracted files have no effect,
    and a failed restatement is completed by the next call or load.
    """
    files = files.toDF("_source_file").dropna().distinct()
    env.withdrawn_files.declare(
        files.schema, comment="Files whose rows no load may use"
    )
    new_retractions = materialize(env.not_withdrawn(files))
    if not new_retractions.isEmpty():
        env.withdrawn_files.append(new_retractions, withdrawals=env.withdrawals() + 1)
    run_loads(env, stamps=[])
    run_concurrently(env.spark, partial(serve, env), partial(monitor, env))
