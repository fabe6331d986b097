"""Expressions that combine several columns into keys, hashes, printable records and maps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    octet_length,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import DoubleType, StructField

from gridledger.runtime.session import cached_expression


@cached_expression
def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks from a CSV header."""
    return col("`" + name.replace("`", "``") + "`")


@cached_expression
def to_struct(*names: str) -> Column:
    """Build a struct from the named columns."""
    return struct(*map(quoted_col, names))


def select_struct_fields(struct_col: Column, names: Iterable[str]) -> Column:
    """Return a struct with only the named fields of ``struct_col``."""
    return struct(*(struct_col[name].alias(name) for name in names))


def business_key(utility: Column | str, record_id: Column | str) -> Column:
    """Build the ``utility|id`` key, which is unique across utilities; null if the id is null."""
    return concat(utility, lit("|"), record_id)


def record_text(columns: Iterable[str]) -> Column:
    """Concatenate string columns with ``|`` for display, rendering nulls as empty strings."""
    return array_join(array(*columns), "|", "")


def content_hash(fields: Iterable[StructField]) -> Column:
    """Return a SHA-256 hex digest that matches between rows exactly when all the given columns match.

    Values are length-prefixed, so no string can be mistaken for a separator or for null.
    """
    return sha2(
        concat(
            *(
                _encode_with_length_prefix(
                    field.name, isinstance(field.dataType, DoubleType)
                )
                for field in fields
            )
        ),
        256,
    )


def positive_amounts(amounts: Mapping[str, Column]) -> Column:
    """Build a map from label to amount, keeping only positive amounts."""
    amount_map = map_from_arrays(lit(list(amounts)), array(*amounts.values()))
    return map_filter(amount_map, lambda _, amount: amount > 0)


def concat_map_keys(map_col: Column) -> Column:
    """Return a map's keys as a comma-separated string, sorted in byte order."""
    return array_join(sort_array(map_keys(map_col)), ",")


@cached_expression
def _encode_with_length_prefix(name: str, is_double: bool) -> Column:
    # Adding zero normalizes -0.0 to 0.0; they compare equal but cast to different strings.
    text = (col(name) + 0.0 if is_double else col(name)).cast("string")
    return coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
