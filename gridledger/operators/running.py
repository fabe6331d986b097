"""Running totals over groups of any size.

A plain window sends a whole group to one task. This module range-partitions the rows instead, sums each partition
independently, and accumulates only one subtotal per group and partition across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from gridledger.functions.amounts import integer_divide
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize


def running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    amount: Column,
    ranges: int | None = None,
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``amount``, which must not be null.

    Rows are sorted by ``order`` ascending, nulls first. The running total includes the current row and any ties.
    ``ranges`` is the number of range partitions; if omitted, adaptive query execution chooses it.
    """
    partitioned = (
        rows.repartitionByRange(ranges, *group, *order)
        if ranges
        else rows.repartitionByRange(*group, *order)
    )
    # Partition boundaries are sampled, so materialize the rows to ensure both reads see the same boundaries.
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    range_keys = [*group, "_range"]
    group_window = Window.partitionBy(*group)
    subtotals = partitioned.groupBy(*range_keys).agg(F.sum(amount).alias("_sum"))
    offsets = subtotals.select(
        *range_keys,
        (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
            "_before"
        ),
        F.sum("_sum").over(group_window).alias("group_total"),
    )
    local_sums = partitioned.withColumn(
        "_within", F.sum(amount).over(Window.partitionBy(*range_keys).orderBy(*order))
    )
    cumulative_sum = (col("_before") + col("_within")).alias("running_total")
    return lookup_join(local_sums, offsets, range_keys, "inner").select(
        *rows.columns, cumulative_sum, "group_total"
    )


def median_from_counts(value: Column, count: Column) -> Column:
    """Return an exact median aggregate over distinct values that have a ``running_total`` of their ``count``."""
    cumulative_count = col("running_total")
    total = col("group_total")

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            when((rank > cumulative_count - count) & (rank <= cumulative_count), value)
        )

    return (
        value_at_rank(integer_divide(total + 1, 2)) / 2
        + value_at_rank(integer_divide(total, 2) + 1) / 2
    )
