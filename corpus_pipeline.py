"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the dataset directory containing
``labels.parquet`` and ``benchmark.parquet``. All stages except the last preserve the input columns, regardless of
their names. Every stage processes untruncated text, accepts nulls in any column, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from gridledger.llm.batches import eager_shuffle_cleanup
from gridledger.llm.decontamination import drop_contaminated
from gridledger.llm.documents import (
    get_wrapped_field_name,
    unwrap_documents,
    wrap_documents,
)
from gridledger.llm.near_duplicates import drop_near_duplicates
from gridledger.llm.queries import build_packing_report
from gridledger.llm.secret_scan import redact_secrets
from gridledger.llm.toxicity import drop_toxic, train_toxicity
from gridledger.runtime.scratch import materialize
from gridledger.sources.dataset import read_table


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier and drop the rows it flags. Keep all rows if either class has no labels."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Documents with no words are not deduplicated. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least half of a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_document_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` if that column exists. No rows are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    row = col("row")
    n_chars_field = get_wrapped_field_name(docs, "n_chars")
    n_chars = coalesce(
        length(row[get_wrapped_field_name(docs, "text")]).cast(
            docs.schema["n_chars"].dataType
        ),
        row[n_chars_field],
    )
    return unwrap_documents(
        wrap_documents(redacted).withColumn(
            "row", row.withField(n_chars_field, n_chars)
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, one row per chunk. Empty text yields only its end token."""
    return build_packing_report(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate_documents),
    ("secret_scan", redact_document_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
