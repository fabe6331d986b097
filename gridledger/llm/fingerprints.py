"""Similarity digests built from improbable features (Roussev, "Data fingerprinting with similarity digests", 2010).

Every 64-byte window is ranked by how unusual its entropy is. A window that outranks its neighbours often enough is
selected as a feature. Features are inserted into a sequence of small Bloom filters, and two digests are compared by
how far their filters' bit overlap exceeds chance. A digest depends only on its text, so it is comparable across runs.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gridledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_minimum,
    span_hashes,
)
from gridledger.llm.batches import texts_to_buffers, apply_text_udf
from gridledger.llm.documents import select_texts

WINDOW_BYTES = 64
# A window is a feature if it is the rarest in at least MIN_POPULARITY runs of POPULARITY_WINDOW consecutive windows.
POPULARITY_WINDOW = 64
MIN_POPULARITY = 16
FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160
# Typical entropy of prose, in bits per byte. Windows farther from this value are ranked as rarer.
TYPICAL_ENTROPY = 4.0
# Windows below this entropy are separator lines or padding, which are rare but uninformative.
MIN_ENTROPY = 0.6
# Overlap within this many standard deviations of the expected random overlap is treated as zero.
CHANCE_OVERLAP_STDDEVS = 4

_ENTROPY_UNIT = 1 << 18
_UNINFORMATIVE = 7 * _ENTROPY_UNIT
_NO_WINDOW = 8 * _ENTROPY_UNIT
_SHARES = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
# Entropy delta for each additional occurrence of a byte. Fixed-point integers prevent drift in the rolling sum.
_ENTROPY_STEPS = np.diff(
    np.rint(-_SHARES * np.log2(_SHARES) * _ENTROPY_UNIT), prepend=0
).astype(np.int32)
_CACHED_BYTES = 1 << 16


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and rows with a null id.

    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    return select_texts(documents).select(
        "doc_id", fingerprint(col("text")).alias("fingerprint")
    )


def fingerprint(text: Column) -> Column:
    """Return the Base64-encoded digest of a text, or "" if the text is null or empty.

    A text shorter than one window produces a single feature. Ties between equally rare windows go to the first.
    """
    return apply_text_udf(
        lambda texts: _encode_base64(compute_digests(texts)), "string", text
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Score the similarity of two fingerprints, from 0 (unrelated) to 1 (one text equals or contains the other).

    An empty or null fingerprint matches only another empty or null fingerprint.
    """

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            map(base64.b64decode, left_batch.to_pylist()),
            map(base64.b64decode, right_batch.to_pylist()),
        )
        return pa.array([compare_digests(*pair) for pair in pairs], pa.float64())

    return apply_text_udf(compare_batch, "double", left, right)


def compare_texts(text: Column, **others: Column) -> Column:
    """Return a struct of the text's ``fingerprint``, plus ``<name>_fingerprint`` and ``<name>_likeness`` per keyword.

    Combines ``fingerprint`` and ``fingerprint_similarity`` so that each distinct text in a batch is fingerprinted once.
    """
    names = list(others)

    def compare_batch(*columns: pa.Array) -> pa.Array:
        texts = pa.concat_arrays(columns).dictionary_encode()
        digests = compute_digests(texts.dictionary)
        encoded = _encode_base64(digests)
        text_indices, *other_indices = texts.indices.to_numpy().reshape(
            len(columns), -1
        )
        fields = {"fingerprint": encoded.take(text_indices)}
        for name, indices in zip(names, other_indices):
            fields[f"{name}_fingerprint"] = encoded.take(indices)
            fields[f"{name}_likeness"] = pa.array(
                [
                    compare_digests(digests[a], digests[b])
                    for a, b in zip(text_indices, indices)
                ]
            )
        return pa.record_batch(fields).to_struct_array()

    extra_fields = "".join(
        f", {name}_fingerprint: string, {name}_likeness: double" for name in names
    )
    return apply_text_udf(
        compare_batch,
        f"struct<fingerprint: string{extra_fields}>",
        text,
        *others.values(),
    )


def compute_digests(texts: pa.Array) -> list[bytes]:
    """Compute each text's digest as concatenated Bloom filters."""
    data, offsets = texts_to_buffers(texts)
    starts = _feature_starts(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    hashes = span_hashes(
        data, starts, np.minimum(offsets[row + 1] - starts, WINDOW_BYTES)
    )
    feature_counts = np.bincount(row, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    first_bit = (
        filter_offsets[row] + concat_ranges(0, feature_counts) // FEATURES_PER_FILTER
    ) * FILTER_BITS
    bits = np.zeros(filter_offsets[-1] * FILTER_BITS, bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit = np.divmod(hashes, FILTER_BITS)
        bits[first_bit + bit.astype(np.int64)] = True
    return [
        digest.tobytes()
        for digest in np.split(
            np.packbits(bits), filter_offsets[1:-1] * FILTER_BITS // 8
        )
    ]


def compare_digests(left: bytes, right: bytes) -> float:
    """Average the best normalised overlap of each filter in the smaller digest, weighted by its number of set bits."""
    if not left or not right or left == right:
        return float(left == right)
    ordered = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    smaller, larger = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in ordered
    )
    smaller_counts, larger_counts = (
        np.bitwise_count(filters).sum(axis=1, dtype=float)
        for filters in (smaller, larger)
    )
    weighted_sum = 0.0
    for bloom, bit_count in zip(smaller, smaller_counts):
        expected = bit_count * larger_counts / FILTER_BITS
        excess = np.bitwise_count(bloom & larger).sum(axis=1) - expected
        noise = CHANCE_OVERLAP_STDDEVS * np.sqrt(
            expected * (1 - bit_count / FILTER_BITS) * (1 - larger_counts / FILTER_BITS)
        )
        weighted_sum += bit_count * np.max(
            excess / (bit_count - expected), where=excess > noise, initial=0
        )
    return min(float(weighted_sum / smaller_counts.sum()), 1.0)


def _encode_base64(digests: list[bytes]) -> pa.Array:
    return pa.array(
        [base64.b64encode(digest).decode() for digest in digests], pa.string()
    )


def _feature_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offsets of the windows selected as features. Each text's rarest window is always included."""
    # Pad around each text so that no neighbourhood spans two texts and those at the boundaries are full length.
    lengths = np.diff(offsets)
    gap = np.full(POPULARITY_WINDOW, _NO_WINDOW, np.int32)
    window_counts = np.maximum(lengths - WINDOW_BYTES + 1, np.minimum(lengths, 1))
    ranks = _window_ranks(data)
    segments = [
        ranks[start : start + count]
        for start, count in zip(offsets.tolist(), window_counts.tolist())
    ]
    padded = np.concatenate(
        [gap, *(part for segment in segments for part in (segment, gap)), gap]
    )

    features = [np.zeros(0, np.int64)]
    for begin in range(0, len(padded) - 2 * POPULARITY_WINDOW, _CACHED_BYTES):
        chunk = padded[begin : begin + _CACHED_BYTES + 2 * POPULARITY_WINDOW]
        minima = sliding_minimum(
            chunk.astype(np.int64) << 32 | np.arange(len(chunk)), POPULARITY_WINDOW
        )
        run_bounds = run_offsets(minima)
        starts = (
            minima[run_bounds[:-1][np.diff(run_bounds) >= MIN_POPULARITY]] & 0xFFFFFFFF
        )
        features.append(
            begin
            + starts[
                (starts >= POPULARITY_WINDOW)
                & (starts < POPULARITY_WINDOW + _CACHED_BYTES)
            ]
        )
    positions = np.concatenate(features) - POPULARITY_WINDOW
    padded_offsets = lengths_to_offsets(window_counts + POPULARITY_WINDOW)
    row = np.searchsorted(padded_offsets, positions, side="right") - 1
    return offsets[row] + positions - padded_offsets[row]


def _window_ranks(data: np.ndarray) -> np.ndarray:
    """Rank the window starting at each byte. Lower ranks are rarer."""
    padded = np.pad(data, (0, WINDOW_BYTES - 1))
    ranks = np.empty(len(data), np.int32)
    for begin in range(0, len(data), _CACHED_BYTES):
        entropy = window_entropies(
            padded[begin : begin + _CACHED_BYTES + WINDOW_BYTES - 1]
        )
        rank = 6 * _ENTROPY_UNIT - np.abs(
            entropy - int(TYPICAL_ENTROPY * _ENTROPY_UNIT)
        )
        rank[entropy < int(MIN_ENTROPY * _ENTROPY_UNIT)] = _UNINFORMATIVE
        ranks[begin : begin + _CACHED_BYTES] = rank
    return ranks


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the entropy of every sliding window incrementally, in units of 2**-18 bits per byte."""
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    deltas = _ENTROPY_STEPS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_STEPS.take(equal_after[:-WINDOW_BYTES])
    return np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
