"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gridledger.llm import near_duplicates
from gridledger.llm.linking import link_strays, find_connected_components
from gridledger.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from gridledger.llm.shingle_sets import EstimatedSimilarity, min_shared_hashes
from tests.llm.support import (
    Document,
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
    make_corpus_rows,
    words_of,
)
from tests.support import assert_rows, make_df


def reference_clusters(
    documents: list[Document], width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets, sizes = [], defaultdict(int)
    for doc_id, text in documents:
        if doc_id is not None:
            words = words_of(text, lower=True)
            shingles = {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
            shingle_sets.append((doc_id, shingles))
            sizes[doc_id] = max(sizes[doc_id], len(shingles))
    clusters = {doc_id: {doc_id} for doc_id in sizes}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets, 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return [
        (doc_id, sizes[doc_id], min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def generate_edge_case_corpus() -> list[Document]:
    """Generate clusters around the threshold, a chain of edits, shared boilerplate, exact duplicates and short texts."""
    rng = Random(3)
    texts = ["a b", "A  B", "a b c", "b a", "one", " ", "x " * 90, "x " * 70]

    def add_typos(words: list[str], num_edits: int) -> list[str]:
        edit_positions = set(rng.sample(range(len(words)), num_edits))
        return [
            f"typo{rng.randrange(40)}" if i in edit_positions else word
            for i, word in enumerate(words)
        ]

    for length, max_edits in ((150, 5), (40, 2), (400, 14)):
        original = generate_words(rng, length)
        texts += [
            " ".join(add_typos(original, rng.randint(1, max_edits))) for _ in range(50)
        ]
    revision = generate_words(rng, 120)
    boilerplate = generate_words(rng, 90)
    for _ in range(40):
        texts.append(" ".join(revision := add_typos(revision, 2)))
        texts.append(" ".join(boilerplate + generate_words(rng, rng.randint(2, 60))))
    texts += [texts[20]] * 30
    rng.shuffle(texts)
    return [*generate_edge_case_documents(), *enumerate(texts, start=100)]


@pytest.mark.parametrize(
    ("width", "percent", "documents_per_block"), [(3, 85, 8), (5, 80, 512)]
)
def test_clusters_match_all_pairs_reference(spark, width, percent, documents_per_block):
    documents = generate_edge_case_corpus()
    corpus_df = make_corpus_df(spark, documents)
    clusters_df = find_near_duplicates(
        corpus_df, width, percent / 100, documents_per_block=documents_per_block
    )
    assert_rows(clusters_df, reference_clusters(documents, width, percent))


@pytest.fixture
def compared_in_pairs(monkeypatch) -> set[int]:
    """Record the ids of documents that fall back to pairwise comparison with all of their candidates."""
    doc_ids = set()

    def spy(members_df, *args):
        doc_ids.update(row.doc_id for row in members_df.collect())
        return link_strays(members_df, *args)

    monkeypatch.setattr(near_duplicates, "link_strays", spy)
    return doc_ids


def generate_overlapping_clusters() -> list[Document]:
    """Generate two near-duplicate clusters that share 88 of 100 words, plus less similar variants of each."""
    common_words = [f"w{i}" for i in range(88)]
    texts = []
    for revision in "ab":
        template = common_words + [f"{revision}{i}" for i in range(12)]
        for copy_index in range(150):
            suffix = [
                f"{revision}-{copy_index}-{i}"
                for i in range(1 if copy_index % 10 else 30)
            ]
            texts.append(" ".join(template + suffix))
    return list(enumerate(texts))


def test_overlapping_clusters_skip_pairwise_comparison(spark, compared_in_pairs):
    documents = generate_overlapping_clusters()
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, documents), 3, 0.85),
        reference_clusters(documents, 3, 85),
    )
    assert not compared_in_pairs


def test_finds_single_edge_between_two_clusters(spark):
    documents = generate_overlapping_clusters()
    words_a = documents[1][1].split()
    words_b = documents[151][1].split()
    documents += [(300, " ".join(words_a[:94])), (301, " ".join(words_b[:97]))]
    expected = reference_clusters(documents, 3, 85)
    assert expected[1][2] == expected[151][2]
    assert_rows(
        find_near_duplicates(
            make_corpus_df(spark, documents), 3, 0.85, documents_per_block=32
        ),
        expected,
    )


def test_large_group_just_below_threshold_skips_pairwise_comparison(
    spark, compared_in_pairs
):
    template = " ".join(f"w{i}" for i in range(100))
    suffixes = (
        " ".join(f"{doc_id}-{i}" for i in range(10 + doc_id % 9))
        for doc_id in range(600)
    )
    documents = [
        (doc_id, f"{template} {suffix}") for doc_id, suffix in enumerate(suffixes)
    ]
    documents += [
        (1000 + doc_id, f"{text} more") for doc_id, text in documents[100:105]
    ]
    assert_rows(
        find_near_duplicates(make_corpus_df(spark, documents), 3, 0.85),
        reference_clusters(documents, 3, 85),
    )
    assert not compared_in_pairs


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(20)]
    documents = [
        (3, " ".join(words)),
        (2, " ".join(words[:17])),
        (1, " ".join(words[4:])),
        (4, None),
        (5, None),
    ]
    corpus_df = make_corpus_df(spark, [*documents, documents[1], (None, "unnamed")])
    deduplicated_df = drop_near_duplicates(corpus_df, shingle_words=1, threshold=0.85)
    assert deduplicated_df.columns == corpus_df.columns
    assert_rows(deduplicated_df, make_corpus_rows(documents[1:]))


def test_empty_corpus_returns_no_clusters(spark):
    assert_rows(find_near_duplicates(make_corpus_df(spark, [])), [])


def test_similarity_estimate_uses_only_bottom_k_hashes_of_union():
    sketches = pa.array([[1, 2, 3, 4], [1, 2, 3, 9], [0, 2, 3, 4], [1, 2, 3]])
    assert EstimatedSimilarity(sketches, size=4, needed=3)(
        np.array([0]), np.arange(1, 4)
    ).tolist() == [[1, 0, 1]]
    with pytest.raises(ValueError, match="too small"):
        min_shared_hashes(8, 0.5, 1e-9)


def test_connected_components_labels_long_shuffled_chain_with_min_id(spark):
    chain = Random(1).sample(range(5, 69), 64)
    edges_df = make_df(
        spark, "a long, b long", [*zip(chain, chain[1:]), (1, 2), (3, 3)]
    )
    assert_rows(
        find_connected_components(edges_df),
        [(2, 1), *((doc_id, 5) for doc_id in range(6, 69))],
    )
