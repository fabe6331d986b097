"""Fault injection helpers for testing that a job recovers from a failure at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from gridledger.environment import Environment
from gridledger.tables.table import Snapshot, Table


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job crash."""


def stop(crash_point: object) -> None:
    raise SimulatedCrash(f"stopped on purpose at {crash_point}")


@contextmanager
def expect_simulated_crash() -> Iterator[None]:
    """Suppress a ``SimulatedCrash`` in the block. Fail if none is raised, since recovery would go untested."""
    try:
        yield
    except SimulatedCrash:
        return
    raise RuntimeError(
        "the job ran to its end although the drill should have stopped it"
    )


def with_crash_before_publish(env: Environment, target: Table) -> Environment:
    """Return a copy of ``env`` in which a job crashes after writing data for ``target`` but before publishing it."""

    def crash_if_target(table: Table, _: Snapshot) -> None:
        if table.path == target.path:
            stop(table.path)

    return replace(env, before_publish=crash_if_target)
