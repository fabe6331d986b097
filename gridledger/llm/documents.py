"""Helpers for reading document ids and text without modifying other columns or causing name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64


def sanitize_text(text: Column) -> Column:
    """Cast to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, sanitized ``text``, and a ``row`` struct of the original columns, named by position."""
    fields = [f"_{position}" for position in range(len(documents.columns))]
    return documents.toDF(*fields).select(
        col(get_wrapped_field_name(documents, "doc_id")).cast("long").alias("doc_id"),
        sanitize_text(col(get_wrapped_field_name(documents, "text"))).alias("text"),
        struct(*fields).alias("row"),
    )


def unwrap_documents(wrapped: DataFrame, documents: DataFrame) -> DataFrame:
    """Expand the ``row`` struct back into the original columns of ``documents``."""
    return wrapped.select("row.*").toDF(*documents.columns)


def get_wrapped_field_name(documents: DataFrame, column: str) -> str:
    """Return the field name of ``column`` in the wrapped ``row`` struct."""
    return f"_{documents.columns.index(column)}"


def select_texts(documents: DataFrame) -> DataFrame:
    return wrap_documents(documents).drop("row")


def identity() -> Column:
    """Build a join key that distinguishes rows with a null or duplicate ``doc_id``, unless their text also matches."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("identity")
