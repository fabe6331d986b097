"""Jobs that rebuild an environment's current-state and serving tables.

Each table stores the fingerprints of its inputs, so a restarted job skips tables that are already up to date.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridledger import __version__
from gridledger.conform.entities import (
    CIRCUIT,
    CIRCUIT_KEY,
    DER_ENTITIES,
    ENTITIES,
    STRING,
    Attribute,
    Entity,
)
from gridledger.conform.links import get_circuits_from_history, flag_links
from gridledger.environment import Environment
from gridledger.history.merge import get_current_state
from gridledger.operators.frames import cluster_by_range
from gridledger.runtime.concurrency import map_concurrently, run_concurrently
from gridledger.serving.rows import (
    DER_KEY,
    FEEDER_SCHEMA,
    build_der_rows,
    compute_der_totals,
    build_feeder_rows,
)
from gridledger.tables.table import get_table_fingerprints

STORED_FEEDER_SCHEMA = StructType(
    [
        *FEEDER_SCHEMA,
        Attribute(
            "pipeline_version", STRING, "Version of the library that built the row"
        ).field,
    ]
)
FEEDER_CLUSTER_COLUMNS = (CIRCUIT.capacity, *CIRCUIT_KEY)
DER_CLUSTER_COLUMNS = ("circuit_id", *DER_KEY)


def rebuild_current_state(
    env: Environment, entities: Iterable[Entity] = ENTITIES, relink: bool | None = None
) -> None:
    """Overwrite the data and schema of each entity's current-state table with the current versions from its history.

    With ``relink``, DER link flags are recomputed against the current circuits instead of copied from history. The
    setting is saved in table metadata for later rebuilds.
    """
    map_concurrently(env.spark, partial(_rebuild_current, env, relink), entities)


def rebuild_serving_tables(env: Environment) -> None:
    run_concurrently(
        env.spark, partial(rebuild_feeder, env), partial(rebuild_der_by_feeder, env)
    )


def rebuild_feeder(env: Environment) -> None:
    """Overwrite the feeder table, clustered by capacity so that lookups can skip files below a threshold."""
    # Freshness comes from the circuit version's effective_from, which only the history table has. Read its current
    # versions instead of the current-state table to avoid joining the two.
    fingerprints = get_table_fingerprints(
        env.history(CIRCUIT), *map(env.current, DER_ENTITIES)
    )
    if env.feeder.note("built_from") != fingerprints:
        feeders_df = build_feeder_rows(
            env.history(CIRCUIT).current(), compute_der_totals(_read_current_der(env))
        )
        output_df = feeders_df.withColumn("pipeline_version", lit(__version__))
        env.feeder.overwrite(
            cluster_by_range(output_df, FEEDER_CLUSTER_COLUMNS), built_from=fingerprints
        )


def rebuild_der_by_feeder(env: Environment, files: int | None = None) -> None:
    """Overwrite the DER table, clustered by circuit so that each feeder's DER are co-located in a few files."""
    fingerprints = get_table_fingerprints(*map(env.current, DER_ENTITIES))
    if env.der_by_feeder.note("built_from") != fingerprints:
        env.der_by_feeder.overwrite(
            cluster_by_range(_read_current_der(env), DER_CLUSTER_COLUMNS, files),
            built_from=fingerprints,
        )


def _rebuild_current(env: Environment, relink: bool | None, entity: Entity) -> None:
    table = env.current(entity)
    circuit_history = env.history(CIRCUIT)
    relink = entity.is_der and (
        table.note("relink", False) if relink is None else relink
    )
    fingerprints = get_table_fingerprints(
        env.history(entity), *([circuit_history] if relink else [])
    )
    if table.note("built_from") != fingerprints:
        current_df = get_current_state(env.history(entity).current())
        if relink:
            current_df = flag_links(
                current_df, get_circuits_from_history(circuit_history.current())
            )
        table.rebuild(current_df, built_from=fingerprints, relink=relink)


def _read_current_der(env: Environment) -> DataFrame:
    return build_der_rows(*(env.current(entity).read() for entity in DER_ENTITIES))
