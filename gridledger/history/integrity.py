"""Integrity checks for stored SCD2 history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from gridledger.conform.entities import Entity
from gridledger.history.reports import Histories, periods_of
from gridledger.operators.versions import with_previous


def audit_history(entity: Entity, versions_df: DataFrame) -> DataFrame:
    """Return one row with key and version counts, plus four violation counts that are zero for a valid history."""
    previous = col("previous")
    row_hash = col("row_hash")
    violations = {
        "broken_chains": previous.isNotNull()
        & ~previous["effective_to"].eqNullSafe(col("effective_from")),
        "needless_versions": previous["row_hash"] == row_hash,
        "wrong_hashes": ~row_hash.eqNullSafe(entity.row_hash()),
    }
    key_stats_df = (
        with_previous(versions_df, [entity.key], ["effective_to", "row_hash"])
        .groupBy(entity.key)
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("open_versions"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    return key_stats_df.select(
        entity.label(),
        count("*").alias("key_count"),
        zeroifnull(F.sum("versions")).alias("version_count"),
        count_if(col("open_versions") != 1).alias("keys_without_one_current"),
        *(zeroifnull(F.sum(name)).alias(name) for name in violations),
    )


def check_one_current_version(histories: Histories) -> None:
    """Raise ``ValueError`` unless every key has exactly one current version."""
    key_stats_df = (
        periods_of(histories)
        .groupBy("entity", "business_key")
        .agg(count_if("is_current").alias("open_versions"))
    )
    for violation in (
        key_stats_df.filter(col("open_versions") != 1)
        .orderBy("entity", "business_key")
        .take(1)
    ):
        raise ValueError(
            f"{violation.entity} {violation.business_key} has {violation.open_versions} current versions"
        )
