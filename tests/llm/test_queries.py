"""Tests for the corpus reports and pipeline on the sample dataset and edge-case rows."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from gridledger.llm import queries
from gridledger.llm.expected import (
    CONTAMINATED_DOCUMENTS_SQL,
    NEAR_DUPLICATE_GROUPS_SQL,
    REPEATED_PASSAGES_SQL,
)
from gridledger.llm.language_model import DISCOUNT
from gridledger.llm.succinct.ngram_trie import Quantiser
from gridledger.runtime.scratch import materialize
from gridledger.sources.dataset import read_table
from tests.llm.support import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    reference_token_ids,
    generate_edge_case_documents,
)
from tests.llm.test_language_model import ReferenceModel
from tests.support import assert_matches_sql, assert_rows, make_df


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column_by_id(sample_dir, "documents", "text")


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passage_removal, REPEATED_PASSAGES_SQL),
        (queries.benchmark_contamination, CONTAMINATED_DOCUMENTS_SQL),
    ],
    ids=["near duplicates", "repeated passages", "contamination"],
)
def test_report_matches_reference_sql(spark, data_root, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/sf0.01"), sql, f"{data_root}/sf0.01")


def test_token_reports_match_reference_tokenizers(spark, sample_dir, texts):
    counts = {
        doc_id: len(reference_token_ids(PIECE_BPE, text))
        for doc_id, text in texts.items()
    }
    expected = (
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    )
    assert_rows(queries.document_token_counts(spark, sample_dir), expected)
    ids = [[*reference_token_ids(BYTE_BPE, text), 2] for text in texts.values()]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    assert_rows(
        queries.stored_token_ids(spark, sample_dir),
        zip(texts, offsets, map(len, ids), map(checksum, ids)),
    )


def test_packing_uses_near_minimal_sequence_count(spark, sample_dir, texts):
    pieces_df = materialize(queries.packed_pieces(spark, sample_dir))
    ids_by_doc = {
        doc_id: [*reference_token_ids(WORD_BPE, text), 0]
        for doc_id, text in texts.items()
    }
    expected = (
        (doc_id, start, checksum(ids[start : start + 2048]))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    )
    assert_rows(pieces_df.select("doc_id", "start", "ids_crc32"), expected)
    assert (
        pieces_df.select("sequence_id").distinct().count()
        <= sum(map(len, ids_by_doc.values())) / 2048 + 2
    )


def test_unigram_scores_use_only_training_fold(spark, sample_dir, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceModel(
        [document for document in texts.items() if document[0] not in held_out_ids],
        order=2,
    )
    reference.quantiser = Quantiser((1 - DISCOUNT) / reference.total)
    rows = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        n_tokens, n_known, base_score, score = reference.scores(texts[row.doc_id])
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            n_tokens,
            n_known,
            reference.total,
        )
        assert (row.base_score, row.score) == pytest.approx((base_score, score))


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    labels = column_by_id(f"{data_root}/sf0.1", "labels", "toxic")
    rows = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .filter("held_out")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.005 * confusion_matrix[0, 0]


def test_each_stage_processes_previous_stage_output(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs_df = read_table(spark, data_dir, "documents")
    texts_by_stage = [column_by_id(data_dir, "documents", "text")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, data_dir)
        )
        assert docs_df.dtypes == input_dtypes
        texts_by_stage.append({row.doc_id: row.text for row in docs_df.collect()})
    raw, non_toxic, deduplicated, decontaminated, redacted = texts_by_stage

    labels = column_by_id(data_dir, "labels", "toxic")
    benchmark_items = column_by_id(data_dir, "benchmark", "text").values()
    assert sum(
        (doc_id in non_toxic) == bool(toxic) for doc_id, toxic in labels.items()
    ) <= 0.02 * len(labels)
    assert (
        len(raw)
        > len(non_toxic)
        > len(deduplicated)
        == len(set(deduplicated.values()))
        > len(decontaminated)
        > 700
    )
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    changed_ids = {
        doc_id for doc_id, text in decontaminated.items() if redacted[doc_id] != text
    }
    assert (
        changed_ids
        == {doc_id for doc_id, text in decontaminated.items() if 'token = "' in text}
        != set()
    )
    assert docs_df.filter(
        col("text").contains('token = "') | (length("text") != col("n_chars"))
    ).isEmpty()


@pytest.mark.parametrize(
    "documents", [generate_edge_case_documents(), []], ids=["odd", "none"]
)
def test_pipeline_packs_each_clean_document_with_non_null_id_once(
    spark, tmp_path, documents
):
    extra_columns = {
        name: lit(None).cast("long")
        for name in ("n_chars", "row", "score", "piece_id", "length")
    }
    tables = {
        "documents": make_df(spark, "doc_id long, text string", documents).withColumns(
            extra_columns
        ),
        "labels": make_df(spark, "doc_id long, toxic int", [(None, None)]),
        "benchmark": make_df(spark, "item_id long, text string", [(None, None)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    first_pieces_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    assert_rows(
        first_pieces_df, {(doc_id,) for doc_id, _ in documents if doc_id is not None}
    )
