"""SCD Type 2 storage. Closed versions are written once; open versions live in separate files that loads replace."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, unhex, when

from gridledger.functions.periods import timestamp_literal
from gridledger.operators.frames import (
    cluster_by_range,
    file_path_column,
    align_to_schema,
    union_all,
)
from gridledger.operators.lookup import filter_by_key_hash, split_by_changed_keys
from gridledger.operators.versions import ends_after
from gridledger.runtime.files import Folder
from gridledger.runtime.session import clone_session
from gridledger.tables.table import Part, Snapshot, Table

OPEN, CLOSED = "open", "closed"

# Spark packs small files into one task unless the estimated cost of opening a file fills a whole partition.
_ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "1g",
}


class HistoryTable(Table):
    """An SCD Type 2 table. Each write range-partitions the versions it opens or closes on the ``clustered_by`` columns.

    A single marker commits each write atomically, so readers never see a closed version without its successor.
    """

    def loads(self) -> list[datetime]:
        """Return the timestamps of the loads merged so far, in order."""
        return [
            datetime.fromisoformat(load_ts)
            for load_ts in self.snapshot().notes.get("loads", [])
        ]

    def pending(self, load_times: Iterable[datetime]) -> list[datetime]:
        """Return the distinct ``load_times`` later than the last merged load, in order."""
        merged_loads = self.loads()
        return sorted(
            load_ts
            for load_ts in set(load_times)
            if not merged_loads or load_ts > merged_loads[-1]
        )

    def current(self) -> DataFrame:
        """Read the current versions, skipping directories of closed versions."""
        snapshot = self.snapshot()
        return self.scan(
            snapshot, (part for part in snapshot.parts if not _get_closed_at(part))
        )

    def valid_after(self, cutoff: datetime | None) -> DataFrame:
        """Read the versions that had not ended by ``cutoff``, or all if it is None. Older directories are pruned."""
        if cutoff is None:
            return self.read()
        snapshot = self.snapshot()
        parts = (
            part
            for part in snapshot.parts
            if not _get_closed_at(part) or _get_closed_at(part) > cutoff
        )
        return self.scan(snapshot, parts).filter(ends_after(timestamp_literal(cutoff)))

    def changed_after(self, cutoff: datetime | None) -> DataFrame:
        """Read the versions opened or closed after ``cutoff``, or all if it is None."""
        if cutoff is None:
            return self.read()
        return self.valid_after(cutoff).filter(
            (col("effective_from") > timestamp_literal(cutoff)) | ~col("is_current")
        )

    def pass_over(self, loads: Sequence[datetime], **notes: Any) -> None:
        """Record loads that contain no changes in a metadata-only commit."""
        base = self.snapshot()
        self._publish(
            base, base.parts, loads=_format_load_times([*self.loads(), *loads]), **notes
        )

    def restate(
        self,
        versions_df: DataFrame,
        loads: Sequence[datetime],
        row_hash: Column,
        **notes: Any,
    ) -> None:
        """Overwrite the entire history with ``versions_df``, the result of ``loads``."""
        self._store(self.snapshot(), versions_df, (), loads, row_hash, **notes)

    def restate_keys(
        self, keys_df: DataFrame, versions_df: DataFrame, row_hash: Column, **notes: Any
    ) -> None:
        """Replace the rows that ``filter_by_key_hash`` matches for a small set of keys with ``versions_df``."""
        base = self.snapshot()
        loads = self.loads()
        retained_parts = []
        if closed_parts := [part for part in base.parts if _get_closed_at(part)]:
            retained_parts.append(
                Part(
                    self._copy_without(keys_df, base, closed_parts, CLOSED),
                    {"closed_by": loads[-1].isoformat()},
                )
            )
        if open_parts := [part for part in base.parts if not _get_closed_at(part)]:
            retained_parts += self._files_in(
                self._copy_without(keys_df, base, open_parts, OPEN)
            )
        self._store(base, versions_df, retained_parts, loads, row_hash, **notes)

    def advance(
        self,
        new_df: DataFrame,
        key: str,
        loads: Sequence[datetime],
        row_hash: Column,
        **notes: Any,
    ) -> None:
        """Merge the new versions from ``loads``. Each key's earliest new version closes its current version.

        Only files containing a superseded version are rewritten, and their names are collected to the driver. If few
        keys change, the other versions in those files are copied without a shuffle.
        """
        base = self.snapshot()
        current_df = self.current()
        keys_df = new_df.select(key)
        matched_df, unmatched_df = split_by_changed_keys(
            current_df.select(key, file_path_column(current_df)), keys_df
        )
        if unmatched_df is None:
            matched_df = matched_df.join(keys_df, key, "left_semi")
        stale_files = {
            _file_name(path)
            for (path,) in matched_df.select("file_path").distinct().collect()
        }
        stale_parts = [
            part for part in base.parts if _file_name(part.folder) in stale_files
        ]
        end_times_df = new_df.groupBy(key).agg(
            F.min("effective_from").alias("effective_to")
        )
        retained_parts = [
            part for part in base.parts if _file_name(part.folder) not in stale_files
        ]
        rewrite_df = self.scan(base, stale_parts)
        if stale_parts and unmatched_df is not None:
            retained_parts += self._files_in(
                self._copy_without(keys_df, base, stale_parts, OPEN)
            )
            rewrite_df = filter_by_key_hash(rewrite_df, keys_df, "left_semi")
        rewrite_df = rewrite_df.drop("effective_to").join(end_times_df, key, "left")
        versions_df = union_all(
            [rewrite_df.withColumn("is_current", col("effective_to").isNull()), new_df]
        )
        self._store(
            base,
            versions_df,
            retained_parts,
            [*self.loads(), *loads],
            row_hash,
            **notes,
        )

    def replace_current(
        self, versions_df: DataFrame, loads: Sequence[datetime], row_hash: Column
    ) -> None:
        """Replace all versions that were open before ``loads`` with the open and closed versions in ``versions_df``."""
        base = self.snapshot()
        self._store(
            base,
            versions_df,
            list(filter(_get_closed_at, base.parts)),
            [*self.loads(), *loads],
            row_hash,
        )

    def recluster(self, files: int | None = None) -> None:
        """Rewrite all versions unchanged so that files from different loads no longer have overlapping ranges."""
        base = self.snapshot()
        if base.parts:
            # Hashes do not compress, so shuffle them as raw bytes, which are half the size of the hex strings.
            versions_df = self.scan(base).withColumn(
                "row_hash", unhex("row_hash").cast("string")
            )
            self._store(
                base, versions_df, (), self.loads(), lower(F.hex("row_hash")), files
            )

    def _store(
        self,
        base: Snapshot,
        versions_df: DataFrame,
        retained_parts: Collection[Part],
        loads: Sequence[datetime],
        row_hash: Column,
        files: int | None = None,
        **notes: Any,
    ) -> None:
        """Write and commit the versions. ``row_hash`` is computed after the shuffle because hashes do not compress."""
        state = when(col("is_current"), OPEN).otherwise(CLOSED)
        df = align_to_schema(versions_df, base.schema).withColumn("state", state)
        df = cluster_by_range(
            df, ["state", *base.notes["clustered_by"]], files
        ).withColumn("row_hash", row_hash)
        folders = self._write_partitions(df, "state")
        parts = list(retained_parts)
        if CLOSED in folders:
            parts.append(Part(folders[CLOSED], {"closed_by": loads[-1].isoformat()}))
        if OPEN in folders:
            parts += self._files_in(folders[OPEN])
        self._publish(base, parts, loads=_format_load_times(loads), **notes)

    def _copy_without(
        self, keys_df: DataFrame, base: Snapshot, parts: Iterable[Part], state: str
    ) -> str:
        """Copy ``parts`` to a new directory, excluding a small set of keys.

        Each file is copied by its own task, which preserves range clustering without a shuffle.
        """
        per_file_df = Table(
            clone_session(self.spark, _ONE_TASK_PER_FILE_SETTINGS), self.path
        ).scan(base, parts)
        return self._write(
            filter_by_key_hash(per_file_df, keys_df, "left_anti"),
            subfolder=f"state={state}",
        )

    def _files_in(self, folder: str) -> list[Part]:
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return [Part(f"{folder}/{name}") for name in names if name.endswith(".parquet")]


def _format_load_times(loads: Iterable[datetime]) -> list[str]:
    return [load_ts.astimezone(UTC).isoformat() for load_ts in loads]


def _file_name(path: str) -> str:
    return path.rpartition("/")[2]


def _get_closed_at(part: Part) -> datetime | None:
    """Return the load timestamp by which all versions in ``part`` were closed, or None if it holds open versions."""
    return (
        datetime.fromisoformat(part.labels["closed_by"])
        if "closed_by" in part.labels
        else None
    )
