"""Append-only raw table for a single feed, with string-typed source columns and per-part ingest time ranges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import StructType

from gridledger.functions.periods import (
    from_micros,
    is_between,
    month_start,
    start_of_next_month,
)
from gridledger.operators.frames import align_to_schema, union_all
from gridledger.runtime.files import Folder
from gridledger.sources.dataset import normalize_column_names
from gridledger.tables.table import Part, Snapshot, Table


@dataclass(frozen=True)
class ReadOffset:
    """A consumer's read position: all rows ingested before ``before`` in the table's first ``parts`` parts."""

    before: datetime
    parts: int

    def to_note(self) -> dict[str, Any]:
        return {"before": self.before.isoformat(), "parts": self.parts}

    @classmethod
    def from_note(cls, note: dict[str, Any] | None) -> ReadOffset | None:
        return (
            cls(datetime.fromisoformat(note["before"]), note["parts"]) if note else None
        )


class RawTable(Table):
    """A table with one part per ingested batch. Time range reads skip parts with no rows in the range."""

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as an external part without copying it. No-op if already registered."""
        base = self.snapshot()
        location = Folder(self.spark, path).qualified()
        if all(part.folder != location for part in base.parts):
            df = self.spark.read.parquet(location)
            labels = {
                **self._labels(normalize_column_names(df)),
                "schema": df.schema.jsonValue(),
            }
            self._publish(base, [*base.parts, Part(location, labels)])

    def scan(
        self, snapshot: Snapshot, parts: Iterable[Part] | None = None
    ) -> DataFrame:
        parts = snapshot.parts if parts is None else list(parts)
        managed_parts = [part for part in parts if "schema" not in part.labels]
        dfs = [
            self._scan_adopted(snapshot, part)
            for part in parts
            if "schema" in part.labels
        ]
        if managed_parts or not dfs:
            dfs.append(super().scan(snapshot, managed_parts))
        return union_all(dfs)

    def load_stamps(self) -> set[datetime]:
        """Return the timestamps of the monthly loads needed to cover the table's rows. Reads only metadata."""
        return {
            start_of_next_month(min_ts)
            for part in self.snapshot().parts
            for min_ts, _ in _get_ingest_time_ranges(part)
        }

    def read_between(self, start: datetime | None, end: datetime) -> DataFrame:
        """Return the rows ingested in ``[start, end)``, with no lower bound if ``start`` is None."""
        return self._between(self.snapshot(), start, end)

    def read_since(
        self, offset: ReadOffset | None, end: datetime
    ) -> tuple[DataFrame, ReadOffset]:
        """Return the rows ingested from the offset's timestamp up to ``end``, and the next offset.

        If late-arriving rows with an earlier ingest time were added after the offset was recorded, the read rewinds
        to the earliest of them. Either way, the latest row returned for a key is also its latest row overall.
        """
        snapshot, start = self.snapshot(), None
        if offset:
            new_parts = snapshot.parts[offset.parts :]
            start = min(
                [
                    offset.before,
                    *(
                        min_ts
                        for part in new_parts
                        for min_ts, _ in _get_ingest_time_ranges(part)
                    ),
                ]
            )
        return self._between(snapshot, start, end), ReadOffset(end, len(snapshot.parts))

    def has_rows_since(
        self, offset: ReadOffset | None, before: datetime | None = None
    ) -> bool:
        """Return whether rows may exist past ``offset``, optionally only ``before`` a time. Reads only metadata."""
        return any(
            not offset or index >= offset.parts or max_ts >= offset.before
            for index, part in enumerate(self.snapshot().parts)
            for min_ts, max_ts in _get_ingest_time_ranges(part)
            if before is None or min_ts < before
        )

    def file_patterns(self) -> dict[str, StructType | None]:
        """Return globs for the published files: one for all managed parts, and one per external part with its schema."""
        parts = self._snapshot_or_blank().parts
        managed_folders = ",".join(
            part.folder.removeprefix("data/")
            for part in parts
            if "schema" not in part.labels
        )
        patterns = {f"{self.path}/data/{{{managed_folders or 'none'}}}": None}
        for part in (part for part in parts if "schema" in part.labels):
            parent, _, name = part.folder.rpartition("/")
            patterns[f"{parent}/{{{name}}}"] = StructType.fromJson(
                part.labels["schema"]
            )
        return patterns

    def read_added(self, parts_seen: int) -> tuple[DataFrame, int]:
        """Return the rows added after the first ``parts_seen`` parts, and the part count for the next call."""
        snapshot = self.snapshot()
        return self.scan(snapshot, snapshot.parts[parts_seen:]), len(snapshot.parts)

    def _between(
        self, snapshot: Snapshot, start: datetime | None, end: datetime
    ) -> DataFrame:
        def overlaps(part: Part) -> bool:
            return any(
                min_ts < end and (start is None or max_ts >= start)
                for min_ts, max_ts in _get_ingest_time_ranges(part)
            )

        df = self.scan(snapshot, filter(overlaps, snapshot.parts))
        return df.filter(is_between(col("_ingested_at"), start, end))

    def _labels(self, df: DataFrame) -> dict[str, Any]:
        micros = unix_micros("_ingested_at")
        monthly_ranges_df = df.groupBy(month_start(col("_ingested_at"))).agg(
            F.min(micros), F.max(micros)
        )
        return {
            "spans": sorted(
                [min_ts, max_ts] for _, min_ts, max_ts in monthly_ranges_df.collect()
            )
        }

    def _scan_adopted(self, snapshot: Snapshot, part: Part) -> DataFrame:
        df = self.spark.read.schema(StructType.fromJson(part.labels["schema"])).parquet(
            part.folder
        )
        return align_to_schema(normalize_column_names(df), snapshot.schema)


def _get_ingest_time_ranges(part: Part) -> list[tuple[datetime, datetime]]:
    """Return the min and max ingest time for each month in which the part has rows."""
    return [
        (from_micros(min_ts), from_micros(max_ts))
        for min_ts, max_ts in part.labels["spans"]
    ]
