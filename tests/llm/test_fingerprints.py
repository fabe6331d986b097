"""Test similarity digests against a naive sliding-window reference implementation."""

import base64
import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gridledger.llm import fingerprints
from gridledger.llm.arrays import span_hashes
from gridledger.llm.fingerprints import (
    compare_digests,
    compare_texts,
    compute_digests,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
)
from tests.support import assert_rows, make_df

UNIT = 2**18


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(Random(seed), num_words))


def reference_digest(text: str) -> bytes:
    data = np.frombuffer(text.encode(), np.uint8)
    entropies = (
        fingerprints.window_entropies(data).tolist()
        if len(data) >= 64
        else [0] * bool(text)
    )
    ranks = [
        (math.inf if entropy < 0.6 * UNIT else -abs(entropy - 4 * UNIT), offset)
        for offset, entropy in enumerate(entropies)
    ]
    popularity = Counter(
        min(ranks[max(end - 64, 0) : end])[1]
        for end in range(1, len(ranks) + 64)
        if ranks
    )
    starts = np.array(
        sorted(offset for offset, count in popularity.items() if count >= 16), np.int64
    )
    bloom_filters = np.zeros((-(-len(starts) // 160), 2048), bool)
    for index, feature_hash in enumerate(
        span_hashes(data, starts, np.minimum(len(data) - starts, 64)).tolist()
    ):
        bloom_filters[
            index // 160, [feature_hash >> 11 * i & 2047 for i in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


def test_rolling_entropy_matches_per_window_entropy():
    data = generate_text(1, 200).encode() + b"=" * 90
    distributions = (
        [count / 64 for count in Counter(data[offset : offset + 64]).values()]
        for offset in range(len(data) - 63)
    )
    expected = [
        -sum(p * math.log2(p) for p in distribution) for distribution in distributions
    ]
    assert fingerprints.window_entropies(
        np.frombuffer(data, np.uint8)
    ) / UNIT == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    "documents", [generate_edge_case_documents(), []], ids=["odd", "none"]
)
def test_fingerprint_depends_only_on_document_text(spark, documents):
    expected = (
        (doc_id, base64.b64encode(reference_digest(text or "")).decode())
        for doc_id, text in documents
    )
    assert_rows(fingerprint_documents(make_corpus_df(spark, documents)), expected)


@pytest.mark.parametrize("words", [400, 8000])
def test_similarity_is_proportional_to_text_overlap(words):
    text = generate_text(1, words)
    other_text = generate_text(2, words)
    mixed_texts = [
        text[: len(text) * quarters // 4]
        + other_text[: len(text) * (4 - quarters) // 4]
        for quarters in range(5)
    ]
    base_digest, *mixed_digests = compute_digests(pa.array([text, *mixed_texts]))
    scores = [compare_digests(base_digest, digest) for digest in mixed_digests]
    assert (
        scores
        == [compare_digests(digest, base_digest) for digest in mixed_digests]
        == sorted(scores)
    )
    assert scores == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.12) and (
        scores[0],
        scores[-1],
    ) == (0, 1)


def test_compare_texts_matches_fingerprint_similarity(spark):
    text = generate_text(1, 300)
    rows = [
        (text, f"{generate_text(2, 50)} {text}"),
        (None, ""),
        (text, None),
        ("x", "y"),
    ]
    pairs_df = make_df(spark, "a string, b string", rows)
    fingerprint_a = fingerprint(col("a"))
    fingerprint_b = fingerprint(col("b"))
    result_df = pairs_df.select(
        compare_texts(col("a"), b=col("b")).alias("found")
    ).select("found.*")
    assert_rows(
        result_df,
        pairs_df.select(
            fingerprint_a,
            fingerprint_b,
            fingerprint_similarity(fingerprint_a, fingerprint_b),
        ),
    )
    assert [row.b_likeness for row in result_df.collect()] == [
        pytest.approx(1, abs=0.1),
        1,
        0,
        0,
    ]
