"""Fuzzy string matching within an edit distance of 1, using an equi-join instead of a cross join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)


def match_within_one_edit(
    probes: DataFrame, reference: DataFrame, group: Sequence[str], column: str
) -> DataFrame:
    """Match each probe to every reference string in the same group within an edit distance of 1.

    In both DataFrames, ``column`` must be unique per group. The result has the columns of both, with the reference
    string as ``match``, plus a ``distance`` of 0 or 1.

    Each reference string is indexed in full, and once per position with that character deleted. Strings share a
    join key only if they differ in that character alone, so the fan-out per key is bounded by the alphabet size,
    even in a dense ID space.
    """
    text, length = col(column), F.length(column)

    def delete_char(position: Column) -> Column:
        return concat(left(text, position - 1), substr(text, position + 1))

    def hash_full_text(value: Column) -> Column:
        return xxhash64(lit(0), value)

    exact = array(hash_full_text(text))
    substitutions = _map_positions(
        length, lambda position: xxhash64(position, delete_char(position))
    )
    insertions = _map_positions(length + 1, lambda position: xxhash64(position, text))
    deletions = _map_positions(
        length, lambda position: hash_full_text(delete_char(position))
    )

    index = reference.withColumn(
        "_key", explode(concat(exact, substitutions))
    ).withColumnRenamed(column, "match")
    keyed_probes = probes.withColumn(
        "_key", explode(concat(exact, substitutions, insertions, deletions))
    )
    candidates = keyed_probes.join(index, [*group, "_key"]).drop("_key").distinct()
    return candidates.withColumn("distance", levenshtein(column, "match", 1)).filter(
        col("distance") >= 0
    )


def _map_positions(count: Column, make_key: Callable[[Column], Column]) -> Column:
    # Slice a zero-based sequence because ``sequence(1, 0)`` counts down instead of returning an empty array.
    return transform(F.slice(sequence(lit(0), count), 2, count), make_key)
