"""Conformance job: incrementally merge loads from the raw tables into the history tables.

Each load reads the raw rows ingested since the previous load and compares their records with the current versions.
Only changed records are linked, versioned and written. If there are no new rows, no data is read or written.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gridledger.conform.crosswalk import apply_edits
from gridledger.conform.entities import CIRCUIT, ENTITIES, LINK_FLAG_COLUMN, Entity
from gridledger.conform.links import (
    get_circuits_from_feeds,
    get_circuits_from_history,
    flag_version_links,
)
from gridledger.conform.records import conform_by_load
from gridledger.environment import Environment
from gridledger.history.merge import build_new_versions
from gridledger.history.reports import drop_effect, version_counts
from gridledger.history.segments import LatestSegments
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import filter_by_key_hash, split_by_changed_keys
from gridledger.runtime.concurrency import map_concurrently
from gridledger.runtime.files import PARQUET_CODEC
from gridledger.runtime.scratch import materialize
from gridledger.sources.feeds import Feed, RawFeedFrames
from gridledger.tables.raw import ReadOffset

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Counts of the versions a load inserted and closed in one history table, and of those current afterwards."""

    merged_rows: int
    closed_rows: int
    current_rows: int


def run_load(
    env: Environment, load_ts: datetime, entities: Sequence[Entity] = ENTITIES
) -> dict[str, LoadCounts]:
    """Merge all rows ingested before ``load_ts`` as one load with that timestamp, and return counts per entity."""
    return run_loads_with_counts(env, [load_ts], entities)


def run_loads_with_counts(
    env: Environment, stamps: Sequence[datetime], entities: Sequence[Entity] = ENTITIES
) -> dict[str, LoadCounts]:
    """Call ``run_loads``, then log and return version counts computed from each entity's history table."""
    last_load_by_entity = {
        entity: max(env.history(entity).loads(), default=None) for entity in entities
    }
    run_loads(env, stamps, entities)
    counts_df = union_all(
        version_counts(env.history(entity).valid_after(last_ts), last_ts).select(
            entity.label(), struct("*")
        )
        for entity, last_ts in last_load_by_entity.items()
    )
    counts_by_entity = {
        name: LoadCounts(*counts) for name, counts in counts_df.collect()
    }
    for name, counts in counts_by_entity.items():
        log.info("%s: %d merged, %d closed, %d current", name, *counts)
    return counts_by_entity


def run_loads(
    env: Environment, stamps: Sequence[datetime], entities: Sequence[Entity] = ENTITIES
) -> None:
    """Merge several loads with one write per history table, producing the same versions as sequential merges.

    Circuits are merged first, because DER are linked to the stored circuits of the same load.
    """
    for stage in (
        [e for e in entities if not e.is_der],
        [e for e in entities if e.is_der],
    ):
        map_concurrently(
            env.spark, lambda entity: merge_loads(env, entity, stamps), stage
        )


def backfill(
    env: Environment, stamps: Sequence[datetime], entities: Sequence[Entity] = ENTITIES
) -> None:
    """Backfill new history tables with past loads, as a variant of ``run_loads``.

    A backfill scans all raw rows anyway, so each load's circuits are derived from them and all history tables can
    be built concurrently.
    """
    circuits = get_circuits_from_feeds(env.read_raw(CIRCUIT.feeds))
    map_concurrently(
        env.spark, lambda entity: merge_loads(env, entity, stamps, circuits), entities
    )


def merge_loads(
    env: Environment,
    entity: Entity,
    stamps: Iterable[datetime],
    circuits: DataFrame | None = None,
) -> None:
    """Merge loads into one entity's history table, skipping any at or before its latest load.

    DER are linked to ``circuits``, which defaults to the stored circuit history. If files have been withdrawn
    since the last load, the existing loads are first replayed without those files.
    """
    history = env.history(entity)
    if history.loads() and history.note("withdrawals") != env.withdrawals():
        _restate(env, entity, circuits)
    if stamps := history.pending(stamps):
        _merge(env, entity, stamps, circuits, anew=not history.loads())


def is_stale(env: Environment, entity: Entity) -> bool:
    """Return whether another load could change the entity's history, using only metadata."""
    return any(
        env.raw(feed).has_rows_since(bookmark)
        for feed, bookmark in _get_bookmarks(env, entity).items()
    )


def load_drop(env: Environment, drop: RawFeedFrames, load_ts: datetime) -> DataFrame:
    """Append a data drop to the raw tables, run one load, and return a change summary per entity and utility."""
    histories_before = env.read_histories()
    appended = map_concurrently(
        env.spark, lambda feed: env.raw(feed).append(drop[feed]), drop
    )
    run_loads(env, [load_ts])
    return drop_effect(appended, histories_before, env.read_histories())


def revise_crosswalk(env: Environment, edits: DataFrame) -> None:
    """Overwrite the crosswalk with ``edits`` applied. The next load creates new versions for reclassified DER."""
    env.crosswalk.rebuild(apply_edits(env.crosswalk.read(), edits), seed=None)


def _restate(env: Environment, entity: Entity, circuits: DataFrame | None) -> None:
    """Replay a history table's loads without the withdrawn files, for only the affected DER where possible."""
    history, unaffected_df = env.history(entity), None
    stamps = history.loads()
    if entity.is_der and _matches_full_replay(env, entity):
        if circuits is None:
            circuits = materialize(
                get_circuits_from_history(env.history(CIRCUIT).valid_after(stamps[0]))
            )
        ids_df = materialize(_affected_ids(env, entity, circuits))
        _, unaffected_df = split_by_changed_keys(history.read(), ids_df)
    if unaffected_df is None:
        _merge(env, entity, stamps, circuits, anew=True)
        return
    raw = {
        feed: env.not_withdrawn(env.raw(feed).read_between(None, stamps[-1]))
        for feed in entity.feeds
    }
    raw = {
        feed: filter_by_key_hash(df, ids_df.toDF(feed.id), "left_semi")
        for feed, df in raw.items()
    }
    replayed = build_new_versions(
        entity,
        conform_by_load(entity, raw, stamps, env.crosswalk.read()),
        None,
        len(stamps),
    )
    versions_df = materialize(flag_version_links(replayed, circuits))
    history.restate_keys(
        ids_df, versions_df, entity.row_hash(), withdrawals=env.withdrawals()
    )


def _affected_ids(env: Environment, entity: Entity, circuits: DataFrame) -> DataFrame:
    """Return the IDs of DER with a row in a withdrawn file, or a link flag that no longer matches ``circuits``."""
    files_df = env.withdrawn_files.read()
    withdrawn = {
        feed: env.raw(feed).read().join(files_df, "_source_file", "left_semi")
        for feed in entity.feeds
    }
    linked = flag_version_links(
        env.history(entity).read().withColumnRenamed(LINK_FLAG_COLUMN, "stored_link"),
        circuits,
    )
    relinked_ids_df = linked.filter(
        ~col(LINK_FLAG_COLUMN).eqNullSafe(col("stored_link"))
    ).select(entity.id)
    return union_all([_select_ids(entity, withdrawn), relinked_ids_df]).distinct()


def _matches_full_replay(env: Environment, entity: Entity) -> bool:
    """Return whether every load in the history used the current schema and rules, with no late-arriving rows."""
    return env.history(entity).note("replay_of") == entity.schema.names and all(
        bookmark and not env.raw(feed).has_rows_since(bookmark, before=bookmark.before)
        for feed, bookmark in _get_bookmarks(env, entity).items()
    )


def _merge(
    env: Environment,
    entity: Entity,
    stamps: list[datetime],
    circuits: DataFrame | None,
    anew: bool,
) -> None:
    history, raw = env.history(entity), {}
    bookmarks = dict.fromkeys(entity.feeds) if anew else _get_bookmarks(env, entity)
    notes = {
        "bookmarks": {},
        "rules": _get_load_rules(env, entity),
        "withdrawals": env.withdrawals(),
    }
    notes["replay_of"] = (
        entity.schema.names if anew or _matches_full_replay(env, entity) else None
    )
    for feed, bookmark in bookmarks.items():
        new_rows_df, next_bookmark = env.raw(feed).read_since(bookmark, stamps[-1])
        notes["bookmarks"][feed.name] = next_bookmark.to_note()
        if env.raw(feed).has_rows_since(bookmark, before=stamps[-1]):
            raw[feed] = env.not_withdrawn(new_rows_df)
            if feed.section:
                raw[feed] = LatestSegments(env, feed, stamps).merge(
                    of_circuits_in=raw[feed] if bookmark else None
                )

    if not raw:
        history.pass_over(history.pending(stamps), **notes)
        return
    deduped = [feed for feed in raw if feed.section]
    records_df = conform_by_load(
        entity,
        raw,
        stamps,
        env.crosswalk.read() if entity.is_der else None,
        settled=deduped,
    )
    current_df = None if anew else history.current()
    if entity.is_der and not anew:
        current_df, _ = split_by_changed_keys(current_df, _select_ids(entity, raw))
    versions_df = build_new_versions(entity, records_df, current_df, len(stamps))
    if entity.is_der:
        if circuits is None:
            circuits = get_circuits_from_history(
                env.history(CIRCUIT).valid_after(stamps[0])
            )
        # Materialized circuits have a known size, so Spark can broadcast them instead of shuffling the full history.
        versions_df = flag_version_links(
            versions_df, materialize(circuits) if anew else circuits
        )
    _store(env, entity, versions_df, stamps, anew, notes)


def _store(
    env: Environment,
    entity: Entity,
    versions_df: DataFrame,
    stamps: list[datetime],
    anew: bool,
    notes: dict[str, Any],
) -> None:
    # Materialize once; otherwise finding the files to rewrite and sampling their ranges would each recompute the merge.
    history = env.history(entity)
    versions_df = materialize(versions_df, PARQUET_CODEC)
    if anew:
        history.restate(versions_df, stamps, entity.row_hash(), **notes)
    elif versions_df.isEmpty():
        history.pass_over(stamps, **notes)
    else:
        history.advance(versions_df, entity.key, stamps, entity.row_hash(), **notes)


def _select_ids(entity: Entity, raw: RawFeedFrames) -> DataFrame:
    return union_all(
        df.select(col(feed.id).alias(entity.id)) for feed, df in raw.items()
    )


def _get_load_rules(env: Environment, entity: Entity) -> dict[str, Any]:
    return {
        "tracked": list(entity.tracked),
        "crosswalk": env.crosswalk.snapshot().number if entity.is_der else None,
    }


def _get_bookmarks(env: Environment, entity: Entity) -> dict[Feed, ReadOffset | None]:
    """Return the history table's read offset for each feed.

    A rule change can affect records that are never redelivered, so it resets the offsets to force a full read.
    """
    history = env.history(entity)
    saved_offsets = (
        history.note("bookmarks")
        if history.note("rules") == _get_load_rules(env, entity)
        else {}
    )
    return {
        feed: ReadOffset.from_note(saved_offsets.get(feed.name))
        for feed in entity.feeds
    }
