"""Elias-Fano encoding of sorted integers (Vigna, "Quasi-succinct indices", WSDM 2013).

``n`` values below ``u`` take about ``2.25 + log2(u / n)`` bits each. The low bits are bit-packed and the high bits are
unary-coded: value ``i`` sets bit ``i + high``. The position of the ``i``-th one recovers that value's high part, and
the position of the ``h``-th zero gives the number of values whose high part is at most ``h``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from gridledger.llm.arrays import lengths_to_offsets

_WORDS_PER_BLOCK = 4
# Lookup table: entry ``8 * byte + rank`` is the position of the set bit with that rank in the byte.
_SELECT_IN_BYTE = np.array(
    [sorted(range(8), key=lambda bit: not byte >> bit & 1) for byte in range(256)]
).ravel()


@dataclass(frozen=True)
class EliasFano:
    size: int
    low_width: int
    greatest: int
    low: np.ndarray
    high: np.ndarray
    ones_before_block: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative integers."""
        values, indices = values.astype(np.uint64), np.arange(
            len(values), dtype=np.uint64
        )
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        low = _pack_bits(
            values & (1 << low_width) - 1,
            indices * low_width,
            len(values) * low_width // 64 + 2,
        )
        n_blocks = (len(values) + (max_value >> low_width)) // (
            64 * _WORDS_PER_BLOCK
        ) + 1
        high = _pack_bits(
            np.ones_like(values),
            (values >> low_width) + indices,
            n_blocks * _WORDS_PER_BLOCK,
        )
        block_ranks = lengths_to_offsets(np.bitwise_count(high))[:-1:_WORDS_PER_BLOCK]
        return cls(
            len(values),
            low_width,
            max_value,
            low,
            high,
            block_ranks.astype(np.min_scalar_type(len(values))),
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], name: str) -> EliasFano:
        return cls(
            *arrays[f"{name}.shape"].tolist(),
            *(arrays[f"{name}.{part}"] for part in ("low", "high", "select")),
        )

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        shape = np.array([self.size, self.low_width, self.greatest], np.uint64)
        parts = {
            "shape": shape,
            "low": self.low,
            "high": self.high,
            "select": self.ones_before_block,
        }
        return {f"{name}.{part}": array for part, array in parts.items()}

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` as unsigned 64-bit integers."""
        high = self._select(indices, ones=True) - indices
        return high.astype(np.uint64) << self.low_width | self._low_bits(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value (``size`` if none), and a mask of exact matches."""
        values = values.astype(np.uint64)
        exceeds_max = values > self.greatest
        bucket = (np.minimum(values, self.greatest) >> self.low_width).astype(np.int64)
        prev_bucket = np.maximum(bucket - 1, 0)
        start = np.where(
            bucket > 0, self._select(prev_bucket, ones=False) - prev_bucket, 0
        )
        bucket_end = self._select(bucket, ones=False) - bucket

        target_low = values & (1 << self.low_width) - 1
        end = bucket_end.copy()
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) >> 1
            below_target = self._low_bits(mid) < target_low[active]
            start[active[below_target]] = mid[below_target] + 1
            end[active[~below_target]] = mid[~below_target]
            active = active[start[active] < end[active]]
        found = (
            ~exceeds_max & (start < bucket_end) & (self._low_bits(start) == target_low)
        )
        return np.where(exceeds_max, self.size, start), found

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.low_width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).astype(np.uint64)
        return (self.low[word_idx] >> shift | self.low[word_idx + 1] << 64 - shift) & (
            1 << self.low_width
        ) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the ones (or zeros) with the given ranks, narrowing by block, word, byte and bit."""
        block_ranks = self.ones_before_block.astype(np.int64)
        flip_mask = np.uint64(0)
        if not ones:
            block_ranks = (
                np.arange(len(block_ranks)) * 64 * _WORDS_PER_BLOCK - block_ranks
            )
            flip_mask = ~flip_mask
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        word_idx = block_idx * _WORDS_PER_BLOCK
        remaining = (ranks - block_ranks[block_idx]).astype(np.uint8)
        for _ in range(_WORDS_PER_BLOCK - 1):
            popcount = np.bitwise_count(self.high[word_idx] ^ flip_mask)
            should_advance = remaining >= popcount
            remaining -= popcount * should_advance
            word_idx += should_advance
        bits = self.high[word_idx] ^ flip_mask
        shift = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            popcount = np.bitwise_count(bits >> shift & (1 << width) - 1)
            should_advance = remaining >= popcount
            remaining -= popcount * should_advance
            shift += np.uint8(width) * should_advance
        return (
            word_idx * 64
            + shift
            + _SELECT_IN_BYTE[(bits >> shift & 0xFF).astype(np.int64) * 8 + remaining]
        )


def _pack_bits(fields: np.ndarray, bit_offsets: np.ndarray, size: int) -> np.ndarray:
    """Pack ``fields`` into ``size`` 64-bit words at the given bit offsets. The fields must not overlap."""
    words = np.zeros(size + 1, np.uint64)
    word_idx = (bit_offsets >> 6).astype(np.int64)
    shift = bit_offsets & 63
    np.add.at(words, word_idx, fields << shift)
    np.add.at(words, word_idx + 1, fields >> 64 - shift)
    return words[:size]
