"""A table format built on plain Parquet folders and small commit marker files.

Overwriting Parquet in place exposes partial writes to readers and loses the table if the job fails. Instead, every
write goes to a new folder, and a versioned commit marker, written last, lists the folders in the new snapshot.
Nothing is ever overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridledger.operators.frames import align_to_schema, create_empty_df
from gridledger.runtime.files import PARQUET_CODEC, Folder


@dataclass(frozen=True)
class Part:
    """A Parquet folder or file, given as a table-relative path or a full URI, with labels for data skipping."""

    folder: str
    labels: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshot:
    """A published version of a table.

    ``notes`` holds the writer's progress metadata. It is committed atomically with the data, so both stay consistent.
    """

    number: int
    schema: StructType
    parts: tuple[Part, ...] = ()
    notes: dict[str, Any] = field(default_factory=dict)

    def to_json(self) -> str:
        schema = self.schema.jsonValue()
        parts = [asdict(part) for part in self.parts]
        return json.dumps(
            {
                "number": self.number,
                "schema": schema,
                "parts": parts,
                "notes": self.notes,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        payload = json.loads(text)
        parts = tuple(Part(**part) for part in payload["parts"])
        return cls(
            payload["number"],
            StructType.fromJson(payload["schema"]),
            parts,
            payload["notes"],
        )


Audit = Callable[["Table", Snapshot], None]


class Table:
    """A versioned Parquet table stored at ``path``.

    ``before_publish`` is a write-audit-publish hook, called with the table and its pending snapshot once the data is
    written but not yet visible. It can validate the rows and raise to abort the commit.
    """

    def __init__(
        self, spark: SparkSession, path: str, before_publish: Audit | None = None
    ):
        self.spark = spark
        self.path = path
        self._before_publish = before_publish
        self._markers = Folder(spark, f"{path}/_published")
        self._read_marker = lru_cache(maxsize=1)(self._markers.read_text)

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for a streaming writer. Stored under the table path so that it moves with the table."""
        return f"{self.path}/_stream"

    def exists(self) -> bool:
        return self._snapshot_or_blank().number > 0

    def snapshot(self) -> Snapshot:
        snapshot = self._snapshot_or_blank()
        if not snapshot.number:
            raise FileNotFoundError(
                f"there is no table at {self.path}; has the job that makes it been run?"
            )
        return snapshot

    def note(self, name: str, default: Any = None) -> Any:
        return self._snapshot_or_blank().notes.get(name, default)

    def has_reached(self, position: int | str) -> bool:
        """Return whether ``position`` (e.g. a streaming batch id or load timestamp) or a later one was committed."""
        committed_position = self.note("position")
        return committed_position is not None and committed_position >= position

    def declare(self, schema: StructType, **notes: Any) -> None:
        """Create the table, or add any missing columns and notes. Existing rows are kept, with nulls in new columns."""
        base = self._snapshot_or_blank()
        new_columns = [
            column for column in schema if column.name not in base.schema.names
        ]
        if new_columns or notes.keys() - base.notes.keys():
            self._publish(
                replace(base, schema=StructType([*base.schema, *new_columns])),
                base.parts,
                **notes,
            )

    def read(self) -> DataFrame:
        return self.scan(self.snapshot())

    def scan(
        self, snapshot: Snapshot, parts: Iterable[Part] | None = None
    ) -> DataFrame:
        """Read the given parts of a snapshot, or all of its parts by default."""
        folders = [
            self._locate(part) for part in (snapshot.parts if parts is None else parts)
        ]
        if not folders:
            return create_empty_df(self.spark, snapshot.schema)
        return self.spark.read.schema(snapshot.schema).parquet(*folders)

    def append(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Append rows, aligned to the table schema by column name, and return them as read back from storage."""
        base = self.snapshot()
        folder = self._write(align_to_schema(df, base.schema))
        written_df = self.scan(base, [Part(folder)])
        self._publish(
            base, [*base.parts, Part(folder, self._labels(written_df))], **notes
        )
        return written_df

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Replace all rows and keep the declared schema."""
        base = self.snapshot()
        self._publish(
            base, [Part(self._write(align_to_schema(df, base.schema)))], **notes
        )

    def rebuild(self, df: DataFrame, **notes: Any) -> None:
        """Replace both rows and schema, creating the table if it does not exist."""
        base = replace(self._snapshot_or_blank(), schema=df.schema)
        self._publish(base, [Part(self._write(df))], **notes)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or failed writes. They can be expired once no running job uses them."""
        referenced = {
            "/".join(part.folder.split("/")[:2])
            for part in self._snapshot_or_blank().parts
        }
        folders = (
            f"data/{name}" for name in Folder(self.spark, f"{self.path}/data").names()
        )
        return [
            f"{self.path}/{folder}" for folder in folders if folder not in referenced
        ]

    def _snapshot_or_blank(self) -> Snapshot:
        marker = self._markers.last_name("*.json")
        return (
            Snapshot.from_json(self._read_marker(marker))
            if marker
            else Snapshot(0, StructType())
        )

    def _labels(self, df: DataFrame) -> dict[str, Any]:
        """Return the data-skipping labels for a part containing ``df``."""
        return {}

    def _locate(self, part: Part) -> str:
        return (
            f"{self.path}/{part.folder}"
            if part.folder.startswith("data/")
            else part.folder
        )

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        subfolder: str | None = None,
    ) -> str:
        folder = f"data/{uuid.uuid4().hex}" + (f"/{subfolder}" if subfolder else "")
        df.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by, compression=PARQUET_CODEC
        )
        return folder

    def _write_partitions(self, df: DataFrame, column: str) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` and return a mapping of partition value to folder."""
        folder = self._write(df, column)
        prefix = f"{column}="
        names = Folder(self.spark, f"{self.path}/{folder}").names()
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _publish(self, base: Snapshot, parts: Iterable[Part], /, **notes: Any) -> None:
        snapshot = Snapshot(
            base.number + 1, base.schema, tuple(parts), {**base.notes, **notes}
        )
        if self._before_publish:
            self._before_publish(self, snapshot)
        self._markers.publish_text(f"{snapshot.number:012d}.json", snapshot.to_json())


def get_table_fingerprints(*tables: Table) -> list[str]:
    """Return a hash of each table's schema and parts, which derived tables store to detect when they are stale."""
    contents = (
        replace(table.snapshot(), number=0, notes={}).to_json() for table in tables
    )
    return [hashlib.sha256(content.encode()).hexdigest() for content in contents]
