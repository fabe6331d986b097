"""Hash-bucketed tables, where an update reads and rewrites only the affected buckets."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import accumulate
from math import ceil
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from gridledger.operators.lookup import lookup_join
from gridledger.tables.table import Audit, Part, Table

# Number of buckets for new tables. Defaults to one per cluster core.
BUCKETS_SETTING = "spark.gridledger.buckets"
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000


class BucketedTable(Table):
    """A table with one directory per hash bucket of ``by``. The first write creates it and fixes the bucket count."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_by: Sequence[str],
        before_publish: Audit | None = None,
    ):
        super().__init__(spark, path, before_publish)
        self.by = list(bucket_by)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the buckets that may hold matches for ``rows`` on ``by``. Collects one ID per bucket."""
        if not self._snapshot_or_blank().parts:
            return set()
        return {
            bucket
            for (bucket,) in rows.select(self._bucket(self.note("buckets")))
            .distinct()
            .collect()
        }

    def read_buckets(self, buckets: Collection[int]) -> DataFrame:
        snapshot = self.snapshot()
        return self.scan(
            snapshot,
            (part for part in snapshot.parts if part.labels["bucket"] in buckets),
        )

    def last_written(self) -> DataFrame:
        """Read all rows of the buckets that received data in the most recent write."""
        return self.read_buckets(set(self.note("written", [])))

    def dealt_to_tasks(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition so each ``task`` holds complete key groups from one bucket and can write without another shuffle.

        To mitigate skew, each bucket gets tasks in proportion to its row count. Collects one count per bucket.
        """
        count = self._bucket_count()
        bucket = self._bucket(count).cast("int")
        row_counts = dict(rows.groupBy(bucket).count().collect())
        rows_per_task = min(
            MAX_ROWS_PER_TASK,
            1 + sum(row_counts.values()) // self.spark.sparkContext.defaultParallelism,
        )
        task_counts = [
            ceil(row_counts.get(i, 0) / max(rows_per_task, MIN_ROWS_PER_TASK))
            for i in range(count)
        ]
        task_offset = lit([0, *accumulate(task_counts)])[bucket]
        task_id = task_offset + pmod(F.hash(*keys), lit(task_counts)[bucket])
        return rows.withColumn("task", task_id).repartitionById(
            max(1, sum(task_counts)), "task"
        )

    def write_buckets(
        self,
        rows: DataFrame,
        overwrite_buckets: Collection[int] = (),
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Append ``rows`` to their buckets, discarding the existing contents of ``overwrite_buckets``.

        Rebalancing writes one file per bucket, unless skew makes a bucket too large for one task. ``rebalance`` is
        unnecessary for rows already partitioned by bucket, such as those from stored buckets or ``dealt_to_tasks``.
        """
        base = self._snapshot_or_blank()
        count = self._bucket_count()
        bucketed_df = rows.withColumn("bucket", self._bucket(count))
        if rebalance:
            bucketed_df = bucketed_df.hint("rebalance", "bucket")
        folders = {
            int(bucket): folder
            for bucket, folder in self._write_partitions(bucketed_df, "bucket").items()
        }
        parts = [
            part
            for part in base.parts
            if part.labels["bucket"] not in overwrite_buckets
        ]
        parts += [
            Part(folder, {"bucket": bucket}) for bucket, folder in folders.items()
        ]
        self._publish(
            replace(base, schema=rows.schema),
            parts,
            buckets=count,
            written=sorted(folders),
            **notes,
        )

    def upsert(self, rows: DataFrame, keys_df: DataFrame, **notes: Any) -> None:
        """Delete stored rows that match ``keys_df`` on all its columns (null-safe), and insert ``rows``.

        ``keys_df`` must include the ``by`` columns and cover every value they take in ``rows``.
        """
        if buckets := self.buckets_of(keys_df):
            unmatched_df = lookup_join(
                self.read_buckets(buckets),
                keys_df.distinct(),
                keys_df.columns,
                "left_anti",
            )
            rows = unmatched_df.unionByName(rows)
        self.write_buckets(rows, buckets, **notes)

    def _bucket_count(self) -> int:
        default = self.spark.sparkContext.defaultParallelism
        return self.note("buckets") or int(
            self.spark.conf.get(BUCKETS_SETTING, str(default))
        )

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(*self.by), lit(count))
