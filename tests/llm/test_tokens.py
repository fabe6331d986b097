"""Tests for token counts and the token store against the reference tokenizer libraries."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, lit

from gridledger.llm.token_counts import count_tokens
from gridledger.llm.token_store import (
    TokenFile,
    read_manifest,
    read_tokens,
    write_tokens,
)
from gridledger.llm.tokenization import load_encoder, get_tokenizer_path
from tests import support
from tests.llm.support import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    make_corpus_df,
    reference_token_ids,
    generate_edge_case_documents,
)
from tests.support import assert_rows, get_executed_plan

FRAGMENTS = [*" \n\t\r\x1c\x85\u00a0\u2003\u3000▁aZ1.'éΣ\u0301日の"]
FRAGMENTS += ["  ", "'s", "<|endoftext|>", "<s>", "word ", "x" * 1100]


def assert_encodes_like(encoder, texts: list[str], expected: list[list[int]]) -> None:
    ids, offsets = encoder.encode(pa.array(texts), end_id=7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*token_ids, 7] for token_ids in expected
    ]
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_splitting_and_caching_preserve_token_ids(name, texts):
    assert_encodes_like(
        load_encoder(get_tokenizer_path(name)),
        texts,
        [reference_token_ids(name, text) for text in texts],
    )


def test_encodes_whole_texts_when_splitting_would_change_token_ids(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = tokenizers.normalizers.Prepend("#")
    tokenizer.save(f"{tmp_path}/marked.json")
    assert_encodes_like(
        load_encoder(f"{tmp_path}/marked.json"),
        ["a b " * 900],
        [tokenizer.encode("a b " * 900).ids],
    )


@pytest.mark.parametrize(
    "documents", [generate_edge_case_documents(), []], ids=["odd", "none"]
)
def test_counts_tokens_for_every_row_without_shuffle(spark, documents):
    counts_df = count_tokens(
        make_corpus_df(spark, documents), get_tokenizer_path(PIECE_BPE)
    )
    assert_rows(
        counts_df,
        (
            (
                doc_id,
                len((text or "").encode()),
                len(reference_token_ids(PIECE_BPE, text)),
            )
            for doc_id, text in documents
        ),
    )
    assert "Exchange" not in get_executed_plan(counts_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    corrupted_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a \xff").cast("string").alias("text")
    )
    assert_rows(
        count_tokens(corrupted_df, get_tokenizer_path(BYTE_BPE)),
        [(0, 5, len(reference_token_ids(BYTE_BPE, "a \ufffd")))],
    )


@pytest.mark.parametrize(
    "documents", [generate_edge_case_documents()[::-1], []], ids=["odd", "none"]
)
def test_store_round_trips_documents_in_order_and_ignores_orphan_files(
    spark, tmp_path, documents
):
    small_batch_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with support.override_settings(spark, small_batch_settings):
        write_tokens(
            make_corpus_df(spark, documents),
            str(tmp_path),
            get_tokenizer_path(BYTE_BPE),
            end_id=2,
            tokens_per_file=50,
        )
    Path(tmp_path, "tokens-0-of-a-lost-task.arrow").write_bytes(b"half")
    sorted_docs = sorted(
        (doc_id, text or "") for doc_id, text in documents if doc_id is not None
    )
    token_arrays = [
        np.array([*reference_token_ids(BYTE_BPE, text), 2], "<u4")
        for _, text in sorted_docs
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = (
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_docs, offsets, token_arrays)
    )
    assert_rows(read_tokens(spark, str(tmp_path)), expected)


def test_token_file_supports_id_and_position_lookup_and_store_rejects_overwrite(
    spark, tmp_path
):
    docs_df = make_corpus_df(
        spark, [(2**63 - 1, "last"), (-(2**63), "the first one"), (5, None)]
    )
    write_tokens(docs_df, str(tmp_path), get_tokenizer_path(BYTE_BPE), end_id=2)
    token_file = TokenFile(
        f"{tmp_path}/{read_manifest(spark, str(tmp_path)).first().file}"
    )
    assert token_file.ids.dtype == np.uint16
    assert token_file.ids_of(2**63 - 1).tolist() == [
        *reference_token_ids(BYTE_BPE, "last"),
        2,
    ]
    assert token_file.documents_at(np.arange(len(token_file.ids))).tolist() == [
        0,
        0,
        0,
        0,
        1,
        2,
        2,
    ]
    with pytest.raises(KeyError):
        token_file.ids_of(6)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), get_tokenizer_path(BYTE_BPE), end_id=2)
