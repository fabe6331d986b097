"""An environment keeps all tables under one root folder, so development, test and production differ only by path."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridledger.conform.entities import ENTITIES, Entity
from gridledger.runtime.files import Folder
from gridledger.runtime.scratch import create_scratch_dir
from gridledger.sources.feeds import FEEDS, Feed, RawFeedFrames
from gridledger.tables.bucketed import BucketedTable
from gridledger.tables.history import HistoryTable
from gridledger.tables.raw import RawTable
from gridledger.tables.table import Audit, Table


@dataclass(frozen=True)
class Environment:
    """Stateless catalog of the tables under ``root``. Any state a job needs to resume is persisted in storage.

    ``before_publish`` is passed to every table; see ``Table``.
    """

    spark: SparkSession
    root: str
    before_publish: Audit | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Environment:
        """Create an empty environment in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "environment"))

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", self.before_publish)

    def bucketed_table(self, name: str, bucket_cols: Sequence[str]) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.root}/{name}", bucket_cols, self.before_publish
        )

    @property
    def landing_zone(self) -> str:
        return f"{self.root}/landing"

    def landing(self, feed: Feed) -> str:
        """Return the landing folder for the feed's CSV files."""
        return f"{self.landing_zone}/feed={feed.name}"

    @property
    def deliveries(self) -> Table:
        return self.table("state/deliveries")

    def raw(self, feed: Feed) -> RawTable:
        return RawTable(self.spark, f"{self.root}/raw/{feed.name}", self.before_publish)

    def history(self, entity: Entity) -> HistoryTable:
        return HistoryTable(
            self.spark, f"{self.root}/history/{entity.name}", self.before_publish
        )

    def current(self, entity: Entity) -> Table:
        return self.table(f"current/{entity.name}")

    @property
    def crosswalk(self) -> Table:
        return self.table("lookup/der_type_crosswalk")

    @property
    def feeder(self) -> Table:
        return self.table("serving/feeder")

    @property
    def der_by_feeder(self) -> Table:
        return self.table("serving/der_by_feeder")

    @property
    def data_quality(self) -> Table:
        return self.table("monitoring/data_quality")

    @property
    def model_quality(self) -> Table:
        return self.table("monitoring/model_quality")

    @property
    def quarantine(self) -> Table:
        return self.table("monitoring/quarantine")

    @property
    def run_log(self) -> Table:
        return self.table("monitoring/run_log")

    @property
    def withdrawn_files(self) -> Table:
        return self.table("lookup/withdrawn_files")

    def withdrawals(self) -> int:
        """Return the number of withdrawal operations. Downstream tables record the count they have processed."""
        return self.withdrawn_files.note("withdrawals", 0)

    def not_withdrawn(self, raw_df: DataFrame) -> DataFrame:
        if not self.withdrawals():
            return raw_df
        return raw_df.join(self.withdrawn_files.read(), "_source_file", "left_anti")

    def read_raw(self, feeds: Iterable[Feed] = FEEDS) -> RawFeedFrames:
        """Read each feed's raw rows, excluding those from withdrawn files."""
        return {feed: self.not_withdrawn(self.raw(feed).read()) for feed in feeds}

    def read_histories(self) -> dict[Entity, DataFrame]:
        return {entity: self.history(entity).read() for entity in ENTITIES}

    def load_stamps(self, feeds: Iterable[Feed] = FEEDS) -> list[datetime]:
        """Return sorted load timestamps, one per month in which any of the feeds has raw rows."""
        return sorted(
            {load_ts for feed in feeds for load_ts in self.raw(feed).load_stamps()}
        )

    def tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by ``{layer}_{name}``."""
        tables_by_name = {}
        for layer in Folder(self.spark, self.root).names():
            for name in Folder(self.spark, f"{self.root}/{layer}").names():
                tables_by_name[f"{layer}_{name}"] = self.table(f"{layer}/{name}")
        tables_by_name.update({f"raw_{feed.name}": self.raw(feed) for feed in FEEDS})
        return {name: table for name, table in tables_by_name.items() if table.exists()}

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view for ``spark.sql``."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(f"`{name}`")
