"""An Elias-Fano trie of n-grams (Pibiri and Venturini, "Efficient data structures for massive n-gram datasets", 2017).

Level ``k`` stores the n-grams of ``k + 1`` words, grouped by context. Monotone pointers mark the start of each
context's group. A group stores the ids of its n-grams' last words, offset by the final value of the previous group.
This keeps the whole level sorted, so a word can be found with one successor search relative to its context.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridledger.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    find_sorted_indices,
    lengths_to_row_indices,
)
from gridledger.llm.succinct.elias_fano import EliasFano

ABSENT = 0
_MAX_CODE = 255


class Ngrams(NamedTuple):
    """One level of an n-gram forest: each n-gram's last-word hash, number of children and occurrence count."""

    hashes: np.ndarray
    children: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Quantiser:
    """Quantises probabilities between ``least`` and 1 to log-spaced one-byte codes. Code 0 is ``ABSENT``."""

    least: float

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        steps = (
            np.log(np.clip(probabilities, self.least, 1))
            / math.log(self.least)
            * (_MAX_CODE - 1)
        )
        return (np.rint(steps) + 1).astype(np.uint8)

    def decode(self, codes: np.ndarray, absent: float) -> np.ndarray:
        return np.append(absent, self.least ** np.linspace(0, 1, _MAX_CODE))[codes]


def build_trie(
    forest: list[Ngrams],
    shared_hashes: np.ndarray,
    shared_counts: np.ndarray,
    discount: float,
    quantiser: Quantiser,
) -> tuple[dict[str, np.ndarray], dict[int, int]]:
    """Aggregate n-gram counts, smooth them with absolute discounting and build the trie.

    Each n-gram stores its discounted probability, and each context stores the backoff mass reserved for shorter
    contexts. ``shared_hashes`` holds the sorted hashes of first words whose n-grams are split across several tries,
    and ``shared_counts`` holds their global counts.

    Returns the trie arrays and a mapping from index in ``shared_hashes`` to that word's successor count in this trie.
    """
    ranked_levels = [dense_ranks(level.hashes) for level in forest]
    vocabulary, _ = dense_ranks(np.concatenate([hashes for hashes, _ in ranked_levels]))
    arrays = EliasFano.encode(vocabulary).arrays("vocabulary")
    parents = np.zeros(len(forest[0].hashes), np.int64)
    context_counts = np.ones(1)
    for depth, (level, (hashes, ranks)) in enumerate(zip(forest, ranked_levels)):
        keys, nodes = dense_ranks(
            parents * len(vocabulary) + np.searchsorted(vocabulary, hashes)[ranks]
        )
        context_idx, word_ids = np.divmod(keys, len(vocabulary))
        counts = np.bincount(nodes, level.counts).astype(np.int64)
        n_children = np.bincount(context_idx, minlength=len(context_counts))
        pointers = lengths_to_offsets(n_children)
        widths = np.zeros(len(context_counts), np.int64)
        widths[n_children > 0] = word_ids[pointers[1:][n_children > 0] - 1] + 1
        arrays |= EliasFano.encode(pointers).arrays(f"pointers{depth}")
        arrays |= EliasFano.encode(
            np.append(0, lengths_to_offsets(widths)[context_idx] + word_ids + 1)
        ).arrays(f"words{depth}")
        if depth == 0:
            shared_idx = find_sorted_indices(shared_hashes, hashes)
            counts[shared_idx >= 0] = shared_counts[shared_idx[shared_idx >= 0]]
            arrays |= EliasFano.encode(lengths_to_offsets(counts)).arrays("counts")
        else:
            arrays[f"probabilities{depth}"] = quantiser.encode(
                (counts - discount) / context_counts[context_idx]
            )
            arrays[f"leftovers{depth - 1}"] = quantiser.encode(
                discount * n_children / context_counts
            )
        if depth == 1:
            successor_counts = dict(
                zip(
                    shared_idx[shared_idx >= 0].tolist(),
                    n_children[shared_idx >= 0].tolist(),
                )
            )
        parents = np.repeat(nodes, level.children)
        context_counts = counts
    return arrays, successor_counts


def lookup_ngrams(
    arrays: dict[str, np.ndarray], forest: list[Ngrams]
) -> list[np.ndarray]:
    """Look up the n-grams in ``forest``, returning a two-row array per level with zeros for those not in the trie.

    Row 0 holds counts for unigrams and probability codes for longer n-grams. Row 1 holds the quantised backoff mass
    of each n-gram when used as a context.
    """
    vocabulary = EliasFano.from_arrays(arrays, "vocabulary")
    contexts = np.zeros(1, np.int64)
    n_children = np.array([len(forest[0].hashes)])
    query_indices = np.arange(n_children[0])
    results = []
    for depth, level in enumerate(forest):
        pointers, words = (
            EliasFano.from_arrays(arrays, f"{name}{depth}")
            for name in ("pointers", "words")
        )
        hashes, ranks = dense_ranks(level.hashes[query_indices])
        word_ids, in_vocabulary = vocabulary.successor(hashes)
        starts = pointers.take(contexts).astype(np.int64)
        ends = pointers.take(contexts + 1).astype(np.int64)
        context_idx = lengths_to_row_indices(n_children)
        positions, found = words.successor(
            words.take(starts).astype(np.int64)[context_idx] + word_ids[ranks] + 1
        )
        found &= in_vocabulary[ranks] & (positions <= ends[context_idx])
        matched_indices = query_indices[found]
        nodes = positions[found] - 1

        level_result = np.zeros((2, len(level.hashes)), np.int64)
        if depth == 0:
            cumulative_counts = EliasFano.from_arrays(arrays, "counts")
            level_result[0, matched_indices] = cumulative_counts.take(
                nodes + 1
            ) - cumulative_counts.take(nodes)
        else:
            level_result[0, matched_indices] = arrays[f"probabilities{depth}"][nodes]
        if depth < len(forest) - 1:
            level_result[1, matched_indices] = arrays[f"leftovers{depth}"][nodes]
        results.append(level_result)
        contexts = nodes
        n_children = level.children[matched_indices]
        query_indices = np.flatnonzero(
            np.repeat(level_result[0] != ABSENT, level.children)
        )
    return results
