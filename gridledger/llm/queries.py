"""Corpus-level reports. Each applies one operator and summarizes its output as one row per document or piece.

A dataset directory contains ``documents.parquet`` and, for some reports, ``labels.parquet`` or ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from gridledger.llm.decontamination import find_benchmark_items
from gridledger.llm.documents import select_texts
from gridledger.llm.language_model import score_documents, train_ngram_model
from gridledger.llm.near_duplicates import find_near_duplicates
from gridledger.llm.packing import pack_documents
from gridledger.llm.secret_scan import ALL_PATTERNS, STRONG_PATTERNS, find_secrets
from gridledger.llm.substring_dedup import remove_duplicate_passages
from gridledger.llm.token_counts import count_tokens
from gridledger.llm.token_store import read_tokens, write_tokens
from gridledger.llm.tokenization import get_tokenizer_path
from gridledger.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from gridledger.runtime.scratch import create_scratch_dir
from gridledger.sources.dataset import read_table

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the strong spans, and all spans as ``kind:start:end``."""
    documents = read_table(spark, data_dir, "documents")
    rank = array_position(lit([kind.name for kind in ALL_PATTERNS]), col("kind"))
    span = struct(
        "start",
        rank.alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("name"),
    )
    count_conditions = {
        f"n_{kind.name}": col("kind") == kind.name for kind in STRONG_PATTERNS
    }
    findings = (
        find_secrets(documents)
        .groupBy("doc_id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            count_if("is_linked").alias("n_linked"),
            sort_array(collect_list(when(~col("is_weak"), span))).alias("strong"),
            sort_array(collect_list(span)).alias("spans"),
        )
    )
    return _join_to_documents(documents, findings).select(
        "doc_id",
        *(coalesce(name, lit(0)).alias(name) for name in count_conditions),
        sha2(concat_ws(",", "strong.name"), 256).alias("base_sha256"),
        concat_ws(",", "spans.name").alias("spans"),
        coalesce("n_linked", lit(0)).alias("n_linked"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store and return each document's offset, length and checksum."""
    store_dir = create_scratch_dir(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        store_dir,
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and unigram log-probabilities, from a model trained on 6/7 of the corpus."""
    documents = select_texts(read_table(spark, data_dir, "documents"))
    held_out = _is_holdout(folds=7)
    model = train_ngram_model(
        documents.filter(~held_out), create_scratch_dir(spark, "ngrams"), order=2
    )
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's sequence assignment."""
    return build_packing_report(read_table(spark, data_dir, "documents"))


def build_packing_report(documents: DataFrame) -> DataFrame:
    """Pack documents for training, and return each piece with its sequence assignment and token id checksum."""
    packing = pack_documents(
        documents, get_tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    pieces = packing.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pieces.join(packing.places, "piece_id").drop("piece_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_holdout(folds=4)
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the item with the highest containment."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(struct("containment", "item_id")).alias("best")
    findings = matches.groupBy("doc_id").agg(count("*").alias("n_items"), best_match)
    return _join_to_documents(documents, findings).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.containment", lit(0.0)).alias("containment"),
        "best.item_id",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 50-word passages, and report each document's removed word count and output digest."""
    cleaned = remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _is_holdout(folds: int) -> Column:
    """Return a predicate selecting one of ``folds`` deterministic hash buckets. A null id is never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _join_to_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join findings on ``doc_id``. Rows that share an id get the same findings, and null ids never match."""
    return select_texts(documents).select("doc_id").join(findings, "doc_id", "left")
