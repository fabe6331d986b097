"""Pack several string columns into one, for rows that only need to be compared during a shuffle.

Each struct field adds an offset and padding, which take more space than short values and compress poorly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    replace,
    sequence,
    split,
    substring_index,
    transform,
    when,
)

from gridledger.runtime.session import cached_expression

# Null is encoded as an empty string. The separator sorts before all text, and escape sequences preserve sort order.
_SEPARATOR, _ESCAPE = "\x00", "\x01"
_FOR_EMPTY = "\x01\x01"
_FOR_SEPARATOR = "\x01\x02"
_FOR_ESCAPE = "\x01\x03"


@cached_expression
def pack_columns(*names: str) -> Column:
    """Pack string columns into one non-null string that compares and sorts exactly like a struct of them."""
    return concat_ws(_SEPARATOR, *map(_escape_column, names))


def unpack_columns(df: DataFrame, **fields_by_column: Sequence[str]) -> DataFrame:
    """Reverse ``pack_columns``, replacing each packed column with its named fields, restored byte for byte."""
    split_df = df.withColumns(
        {
            column: _split_fields(column, len(names))
            for column, names in fields_by_column.items()
        }
    )
    fields = (
        _get_field(column, *indexed_name)
        for column, names in fields_by_column.items()
        for indexed_name in enumerate(names)
    )
    return split_df.select(
        *(column for column in df.columns if column not in fields_by_column), *fields
    )


@cached_expression
def _escape_column(name: str) -> Column:
    escaped = _replace_all(
        col(name), {_ESCAPE: _FOR_ESCAPE, _SEPARATOR: _FOR_SEPARATOR}
    )
    return when(col(name) == "", _FOR_EMPTY).otherwise(coalesce(escaped, lit("")))


@cached_expression
def _split_fields(column: str, num_fields: int) -> Column:
    """Split a packed column into an array of decoded fields.

    ``split`` is fast, but replaces invalid UTF-8 bytes and does not unescape, so those cases use a slower fallback.
    """
    packed = col(column)
    unescape_map = {_FOR_EMPTY: "", _FOR_SEPARATOR: _SEPARATOR, _FOR_ESCAPE: _ESCAPE}

    def empty_to_null(field: Column) -> Column:
        return when(field != "", field)

    def decode_field(position: Column) -> Column:
        prefix = call_function("substring_index", packed, lit(_SEPARATOR), position)
        return _replace_all(
            empty_to_null(substring_index(prefix, _SEPARATOR, -1)), unescape_map
        )

    use_fast_path = is_valid_utf8(packed) & ~packed.contains(_ESCAPE)
    fallback = transform(sequence(lit(1), lit(num_fields)), decode_field)
    return when(
        use_fast_path, transform(split(packed, _SEPARATOR), empty_to_null)
    ).otherwise(fallback)


@cached_expression
def _get_field(column: str, position: int, name: str) -> Column:
    return col(column)[position].alias(name)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
