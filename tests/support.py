"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.environment import Environment
from gridledger.sources.feeds import Feed


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_row(
    feed: Feed, ingest_time: str, *leading_values: str | None, **overrides: str | None
) -> tuple:
    """Build a raw row with audit columns. Pass leading columns by position and others by name; the rest are null."""
    audit_values = {
        "_source_file": f"{feed.name}_{ingest_time}.csv",
        "_batch_id": f"{at(ingest_time):%Y%m%d%H%M%S}",
    }
    values = {
        **audit_values,
        "_ingested_at": at(ingest_time),
        **dict(zip(feed.columns, leading_values)),
        **overrides,
    }
    assert set(values) <= set(feed.schema.names)
    return tuple(values.get(name) for name in feed.schema.names)


def make_raw_df(spark: SparkSession, feed: Feed, *rows: tuple) -> DataFrame:
    """Build a raw feed DataFrame from ``(ingest_time, *leading_values)`` tuples."""
    return make_df(spark, feed.schema, (make_raw_row(feed, *row) for row in rows))


def append_raw_rows(env: Environment, feed: Feed, *rows: tuple) -> None:
    env.raw(feed).append(make_raw_df(env.spark, feed, *rows).coalesce(1))


def write_landing_file(env: Environment, feed: Feed, file_name: str, text: str) -> Path:
    """Write a file to the feed's landing directory to simulate a delivery from a utility."""
    path = Path(env.landing(feed), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


@contextmanager
def override_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, normalized so that NaNs compare equal and timestamps are in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain exactly the same rows, ignoring order."""
    actual_rows = to_row_multiset(actual)
    expected_rows = (
        to_row_multiset(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else Counter(expected)
    )
    unexpected = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows: {unexpected[:3]}\n{len(missing)} missing rows: {missing[:3]}"
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, expected)


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value
