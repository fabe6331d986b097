"""DataFrame helpers for unions, schema alignment, local data and file layout."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from gridledger.functions.records import quoted_col

MIN_LAYOUT_FILES = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``, filling missing columns with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    dtypes = dict(df.dtypes)

    def align_column(field: StructField) -> Column:
        if dtypes.get(field.name) == field.dataType.simpleString():
            return quoted_col(field.name)
        value = quoted_col(field.name) if field.name in dtypes else lit(None)
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(align_column, schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small local relation, which has exact size statistics and needs no Python workers."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=list(columns))
    )


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], num_files: int | None = None
) -> DataFrame:
    """Range-partition and sort by ``columns`` so that each output file covers its own range, enabling file skipping.

    End ``columns`` with a unique key so that a skewed value is spread over several files instead of one task.
    If ``num_files`` is omitted, adaptive query execution sizes the files.
    """
    partitioned = (
        df.repartitionByRange(num_files, *columns)
        if num_files
        else df.repartitionByRange(*columns)
    )
    return partitioned.sortWithinPartitions(*columns)


def get_layout_file_count(spark: SparkSession) -> int:
    """Return a file count for ``cluster_by_range`` that lets lookups skip most files, even in a small table."""
    return max(MIN_LAYOUT_FILES, int(spark.conf.get("spark.sql.shuffle.partitions")))


def file_path_column(table_df: DataFrame) -> Column:
    """Return the ``file_path`` metadata column, or an empty string for a table with no files, which lacks it."""
    return (col("_metadata.file_path") if table_df.inputFiles() else lit("")).alias(
        "file_path"
    )
