"""Distinct value counts for raw columns. Aggregating first means each value is parsed once, not once per row."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, lit, posexplode

from gridledger.operators.frames import union_all
from gridledger.sources.feeds import RawFeedFrames


def count_raw_values(
    raw_dfs: RawFeedFrames, kinds: Collection[str], *group_cols: Column
) -> DataFrame:
    """Return ``row_count`` per ``raw_text`` (including null), ``feed``, ``column_name``, ``kind`` and ``group_cols``.

    Columns are identified by index during aggregation because their names are longer than most of their values.
    """
    column_metadata, unpivoted_dfs = [], []
    for feed, df in raw_dfs.items():
        if names := [name for name, kind in feed.kinds.items() if kind in kinds]:
            unpivoted_df = df.select(
                *group_cols, posexplode(array(*names)).alias("column_no", "raw_text")
            )
            unpivoted_dfs.append(
                unpivoted_df.withColumn(
                    "column_no", col("column_no") + len(column_metadata)
                )
            )
            column_metadata += [(feed.name, name, feed.kinds[name]) for name in names]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy(*unpivoted_dfs[0].columns)
        .agg(count("*").alias("row_count"))
    )
    labels = (lit(list(values))[col("column_no")] for values in zip(*column_metadata))
    return counts_df.withColumns(
        dict(zip(("feed", "column_name", "kind"), labels))
    ).drop("column_no")
