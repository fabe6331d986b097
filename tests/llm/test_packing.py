"""Test bin completion against exhaustive search, and sequence packing against reference token ids."""

from collections import Counter, defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest

from gridledger.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from gridledger.llm.packing import pack_documents
from gridledger.llm.tokenization import get_tokenizer_path
from tests.llm.support import (
    WORD_BPE,
    make_corpus_df,
    reference_token_ids,
    generate_edge_case_documents,
)
from tests.support import assert_rows


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count over all item orderings, using dynamic programming over subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        transitions = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (n, used + size) if used + size <= capacity else (n + 1, size)
                for n, used, size in transitions
            )
        )
    return best[-1][0]


def test_full_search_is_optimal_and_sometimes_beats_best_fit():
    rng, num_improved = Random(1), 0
    for _ in range(400):
        min_size = rng.choice([1, 15, 20])
        sizes = [
            rng.randint(min_size, rng.choice([50, 50, 100]))
            for _ in range(rng.randint(1, 11))
        ]
        bins = complete_bins(sizes, 100, max_fillings=10**6)
        assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 100
        assert (
            bin_count_lower_bound(Counter(sizes), 100)
            <= len(bins)
            == optimal_bin_count(sizes, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(Counter(sizes), 100))
    assert num_improved


@pytest.mark.parametrize("max_fillings", [0, 50, 5000])
def test_truncated_search_packs_all_items_no_worse_than_best_fit(max_fillings):
    sizes = np.random.default_rng(1).integers(200, 900, 2000).tolist()
    bins = complete_bins(sizes, 2048, max_fillings)
    best_fit_bins = best_fit_decreasing(Counter(sizes), 2048)
    assert sorted(chain(*bins)) == sorted(sizes) and max(map(sum, bins)) <= 2048
    assert len(bins) <= len(best_fit_bins) - (max_fillings == 5000)


@pytest.mark.parametrize(
    "documents", [generate_edge_case_documents(), []], ids=["odd", "none"]
)
def test_packs_every_token_exactly_once_without_gaps(spark, documents):
    packing = pack_documents(
        make_corpus_df(spark, documents),
        get_tokenizer_path(WORD_BPE),
        128,
        end_id=0,
        pieces_per_group=8,
    )
    encoded = [
        (doc_id, np.array([*reference_token_ids(WORD_BPE, text), 0], "<u4"))
        for doc_id, text in documents
    ]
    pieces = (
        (doc_id, start, ids[start : start + 128])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 128)
    )
    expected = (
        (doc_id, start // 128, start, len(ids), ids.tobytes())
        for doc_id, start, ids in pieces
    )
    assert_rows(packing.pieces.drop("piece_id"), expected)
    assert_rows(packing.places.select("piece_id"), packing.pieces.select("piece_id"))

    sequences = defaultdict(list)
    for piece in (
        packing.pieces.join(packing.places, "piece_id").orderBy("offset").collect()
    ):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets and total_length <= 128
    expected_sequences = (
        (sequence_id, b"".join(piece.ids for piece in sequence))
        for sequence_id, sequence in sequences.items()
    )
    assert_rows(packing.sequences().select("sequence_id", "ids"), expected_sequences)
