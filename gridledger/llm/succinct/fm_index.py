"""An FM-index that computes matching statistics by backward search (Ohlebusch, Gog and Kügel, SPIRE 2010).

The index stores only the Burrows-Wheeler transform, as a wavelet tree with one bit per symbol per level, and the
longest common prefix (LCP) lengths of adjacent suffixes. The text and its suffix array are discarded.
"""

from __future__ import annotations

import numpy as np

from gridledger.llm.arrays import dense_ranks, lengths_to_offsets

SEPARATOR = 0
_LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(64)], np.uint64)


class WaveletTree:
    """A wavelet tree stored level by level, without pointers (a "wavelet matrix").

    Each level stably partitions the symbols by one bit, zeros first. Going from the least to the most significant
    bit sorts them, so mapping a position through all levels performs one backward search step (LF mapping).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append(
                (words, ones_before, np.int64(len(bits)) - ones_before[-1])
            )
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the total count of smaller symbols plus the count of equal ones before a position."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            ones_rank = ones_before[word_idx] + np.bitwise_count(
                words[word_idx] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(
                symbols & 1 << level, n_zeros + ones_rank, positions - ones_rank
            )
        return positions


class FmIndex:
    def __init__(self, text: np.ndarray):
        """Index ``text``, which must use all symbols from 1 to its maximum and end each passage with ``SEPARATOR``."""
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        # Range-minimum segment tree in heap layout. The leaves hold LCP + 1, with zero sentinels at both ends.
        levels = [
            np.zeros(
                1 << len(text).bit_length(), np.min_scalar_type(lcp.max(initial=0) + 1)
            )
        ]
        levels[0][1 : len(text)] = lcp + 1
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._minima = np.concatenate([levels[-1], *reversed(levels)])

    def matching_statistics(
        self, patterns: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """For each pattern position, return the length of the longest substring starting there that is in the text.

        Symbols missing from the text must be passed as ``SEPARATOR``. All patterns are scanned backwards in lockstep.
        """
        match_lengths = np.zeros(len(patterns), np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        full_interval = np.array([[0], [self._size]])
        intervals = np.repeat(full_interval, len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while (active := positions >= starts).any():
            positions = positions[active]
            starts = starts[active]
            intervals = intervals.compress(active, axis=1)
            lengths = lengths[active]
            symbols = patterns[positions]
            in_alphabet = symbols != SEPARATOR
            next_intervals = np.where(
                in_alphabet,
                self._transform.sorted_place(symbols, intervals),
                full_interval,
            )
            lengths = (lengths + 1) * in_alphabet
            is_mismatch = next_intervals[0] == next_intervals[1]
            if is_mismatch.any():
                next_intervals[:, is_mismatch], lengths[is_mismatch] = self._shortened(
                    intervals[:, is_mismatch]
                )
            match_lengths[positions] = lengths
            intervals = next_intervals
            positions = positions - ~is_mismatch
        return match_lengths

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix that has more occurrences."""
        leaves = intervals + len(self._minima) // 2
        depth = self._minima[leaves].max(axis=0)
        parent_intervals = np.stack(
            [
                self._nearest_below(leaves[0], depth, -1),
                self._nearest_below(leaves[1], depth, 1),
            ]
        )
        return parent_intervals, depth.astype(np.int64) - 1

    def _nearest_below(
        self, nodes: np.ndarray, threshold: np.ndarray, direction: int
    ) -> np.ndarray:
        first_leaf = len(self._minima) // 2
        near_side = int(direction < 0)
        while (should_advance := self._minima[nodes] >= threshold).any():
            nodes = nodes + direction * should_advance
            nodes >>= should_advance & (nodes & 1 == near_side)
        while (is_internal := nodes < first_leaf).any():
            near_child = np.where(is_internal, 2 * nodes + near_side, nodes)
            nodes = near_child + direction * (self._minima[near_child] >= threshold)
        return nodes - first_leaf


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP length of each suffix in it with the next."""
    size, rank, rank_history = len(text), text, []
    while rank.max() < size - 1:
        prefix_length = 1 << len(rank_history)
        rank_history.append(np.append(rank, -1).astype(np.int32))
        keys = rank * (size + 1)
        keys[:-prefix_length] += rank[prefix_length:] + 1
        _, rank = dense_ranks(keys)
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank] = np.arange(size)
    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_history))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, lcp
