"""Word shingle sets, bottom-k MinHash sketches and pairwise similarity within a block of documents."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gridledger.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    window_hashes,
    window_starts,
)
from gridledger.llm.batches import build_list_array, map_texts
from gridledger.llm.words import split_words

_MAX_MATRIX_CELLS = 1 << 22
_PAIRS_PER_BATCH = 1 << 14


def compute_minhash_sketches(texts: DataFrame, width: int, size: int) -> DataFrame:
    """Compute ``n_shingles``, a ``digest`` of the shingle set and its ``sketch`` for each ``doc_id`` and ``text``.

    The sketch holds the ``size`` smallest hashes in the set, or all of them if there are fewer.
    """
    schema = "doc_id long, n_shingles long, digest binary, sketch array<long>"
    return map_texts(texts, partial(_sketch_batch, width=width, size=size), schema)


def with_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with its distinct shingle hashes (``shingles``) and their count (``n_shingles``)."""
    passthrough_fields = (f"{name} {dtype}" for name, dtype in rows.drop("text").dtypes)
    schema = ", ".join([*passthrough_fields, "n_shingles long", "shingles array<long>"])
    return map_texts(rows, partial(_shingle_batch, width=width), schema)


def min_shared_hashes(size: int, similarity: float, miss_probability: float) -> int:
    """Return how many of their union's ``size`` smallest hashes two sets must share to count as a match.

    Sets with the given ``similarity`` fall below this cutoff with probability at most ``miss_probability``.
    """
    pmf = (
        math.comb(size, hits) * similarity**hits * (1 - similarity) ** (size - hits)
        for hits in range(size)
    )
    min_shared = sum(
        cumulative_prob <= miss_probability for cumulative_prob in accumulate(pmf)
    )
    if not min_shared:
        raise ValueError(
            f"sketches of {size} values are too small to find sets with a similarity of {similarity}"
        )
    return min_shared


class _IntegerSets:
    """Sets of small integers whose intersection sizes are computed by multiplying indicator matrices."""

    def __init__(self, members: np.ndarray, offsets: np.ndarray):
        self.members = members
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    def overlaps(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the intersection size of each set in ``rows`` with each set in ``columns`` other than itself."""
        is_shared = np.bincount(self.members) > 1
        sides = []
        for set_ids in (rows, columns):
            members = self.members[
                concat_ranges(self.offsets[set_ids], self.sizes[set_ids])
            ]
            is_shared &= np.bincount(members, minlength=len(is_shared)) > 0
            sides.append(
                (len(set_ids), lengths_to_row_indices(self.sizes[set_ids]), members)
            )
        member_to_col = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
        n_shared = int(is_shared.sum())
        chunk_size = _MAX_MATRIX_CELLS // (len(rows) + len(columns)) + 1
        overlaps = np.zeros((len(rows), len(columns)), np.int64)
        for start in range(0, n_shared, chunk_size):
            indicators = []
            for n_sets, row_indices, members in sides:
                col_indices = member_to_col[members] - start
                in_chunk = (col_indices >= 0) & (col_indices < chunk_size)
                indicators.append(
                    np.zeros((n_sets, min(chunk_size, n_shared - start)), np.float32)
                )
                indicators[-1][row_indices[in_chunk], col_indices[in_chunk]] = 1
            overlaps += (indicators[0] @ indicators[1].T).astype(np.int64)
        return overlaps


class EstimatedSimilarity(_IntegerSets):
    """Tests which pairs of bottom-k sketches have an estimated Jaccard similarity of at least ``needed / size``."""

    def __init__(self, sketches: pa.ListArray, size: int, needed: int):
        distinct_hashes, members = np.unique(
            sketches.flatten().to_numpy(), return_inverse=True
        )
        super().__init__(
            members, lengths_to_offsets(sketches.value_lengths().to_numpy())
        )
        self.size = size
        self.needed = needed
        self.filler = len(distinct_hashes)
        self.padded = np.full((len(sketches), size), self.filler, np.int32)
        self.padded[
            lengths_to_row_indices(self.sizes), concat_ranges(0, self.sizes)
        ] = members

    def __call__(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        max_sizes = np.maximum.outer(self.sizes[rows], self.sizes[columns])
        is_similar = self.overlaps(rows, columns) * self.size >= self.needed * max_sizes
        candidate_pairs = np.argwhere(is_similar)
        for start in range(0, len(candidate_pairs), _PAIRS_PER_BATCH):
            row_indices, col_indices = candidate_pairs[
                start : start + _PAIRS_PER_BATCH
            ].T
            merged = np.sort(
                np.hstack(
                    [self.padded[rows[row_indices]], self.padded[columns[col_indices]]]
                )
            )
            in_both = np.diff(merged, prepend=np.int32(-1)) == 0
            in_bottom_k = (merged != self.filler) & (
                np.cumsum(~in_both, axis=1, dtype=np.int32) <= self.size
            )
            intersection = (in_both & in_bottom_k).sum(axis=1)
            union = (~in_both & in_bottom_k).sum(axis=1)
            is_similar[row_indices, col_indices] = (
                intersection * self.size >= self.needed * union
            )
        return is_similar


class ExactSimilarity(_IntegerSets):
    """Tests which pairs of texts meet a Jaccard similarity threshold, using exact shingle ids instead of hashes."""

    def __init__(self, texts: pa.Array, width: int, threshold: Fraction):
        words = split_words(pc.ascii_lower(texts))
        word_ids, vocabulary = words.numbered()
        word_ids, offsets = _pad_short_texts(word_ids + 1, words.offsets, width)
        starts, counts = window_starts(offsets, width)
        shingle_ids = word_ids[starts]
        for shift in range(1, width):
            _, shingle_ids = dense_ranks(
                shingle_ids * (len(vocabulary) + 1) + word_ids[starts + shift]
            )
        super().__init__(*_distinct_by_row(shingle_ids, lengths_to_offsets(counts)))
        self.threshold = threshold

    def __call__(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        intersection = self.overlaps(rows, columns)
        union = np.add.outer(self.sizes[rows], self.sizes[columns]) - intersection
        return (intersection > 0) & (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _sketch_batch(batch: pa.RecordBatch, width: int, size: int) -> pa.RecordBatch:
    shingles, offsets = _hash_shingle_sets(batch["text"], width)
    sketch_sizes = np.minimum(np.diff(offsets), size)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "sketch": build_list_array(
                shingles[concat_ranges(offsets[:-1], sketch_sizes)],
                lengths_to_offsets(sketch_sizes),
            ),
        }
    )


def _shingle_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    shingles, offsets = _hash_shingle_sets(batch["text"], width)
    with_counts = batch.drop_columns("text").append_column(
        "n_shingles", pa.array(np.diff(offsets))
    )
    return with_counts.append_column("shingles", build_list_array(shingles, offsets))


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with row offsets."""
    words = split_words(pc.ascii_lower(texts))
    hashes, offsets = _pad_short_texts(words.hashes(), words.offsets, width)
    starts, counts = window_starts(offsets, width)
    return _distinct_by_row(
        window_hashes(hashes, width)[starts].view(np.int64), lengths_to_offsets(counts)
    )


def _pad_short_texts(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad texts with 1 to ``width - 1`` words so that each produces exactly one shingle."""
    counts = np.diff(offsets)
    pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    return np.insert(words, np.repeat(offsets[1:], pad_lengths), 0), lengths_to_offsets(
        counts + pad_lengths
    )


def _distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, with row offsets. Sorts each row of ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
