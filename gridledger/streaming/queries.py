"""Queries that replay a dataset's raw tables through a streaming job, out of order and with a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridledger.conform.entities import CIRCUIT
from gridledger.conform.records import conform
from gridledger.environment import Environment
from gridledger.runtime.scratch import materialize
from gridledger.sources.dataset import read_feeds
from gridledger.sources.feeds import (
    CIRCUIT_FEEDS,
    DER_FEEDS,
    FEEDS,
    INSTALLED_FEEDS,
    PLANNED_FEEDS,
    U1_CIRCUITS,
    U2_CIRCUITS,
    Feed,
)
from gridledger.streaming import jobs
from gridledger.tables.table import Table
