"""Spark session configuration and application-scoped expression caching."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from threading import RLock

from pyspark import SparkContext
from pyspark.sql import Column, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on load timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Batch loads and streaming micro-batches run the same plans repeatedly, so let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``overrides`` on top."""
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("gridledger").config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session in the same application with ``overrides`` applied, leaving other jobs unaffected."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def cached_expression(build_expr: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize the decorated expression builder for the lifetime of the Spark application.

    Every ``Column`` operation is a JVM call, and each load repeats the same few hundred of them.
    """
    lock = RLock()

    @lru_cache(maxsize=512)
    def build_cached(_: SparkContext, *args: Hashable) -> Column:
        return build_expr(*args)

    @wraps(build_expr)
    def wrapper(*args: Hashable) -> Column:
        with lock:
            return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
