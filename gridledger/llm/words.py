"""Word splitting for batches of texts, with words represented as byte spans."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.arrays import lengths_to_offsets, span_hashes
from gridledger.llm.batches import texts_to_buffers, texts_from_buffers

_TERM_BYTES = bytes(
    byte >= 0x80 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` has the words at indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        return texts_from_buffers(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's id and the vocabulary of distinct words indexed by id."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def passages(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the text spanning ``counts[i]`` words from word ``start_indices[i]``. Counts must be at least 1."""
        data = self.data.tobytes()
        spans = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + counts - 1].tolist(),
        )
        return pa.array([data[start:end] for start, end in spans], pa.binary()).view(
            pa.string()
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (U+0020, U+0009 to U+000D), preserving case and punctuation."""
    data, text_offsets = texts_to_buffers(texts)
    return _find_word_boundaries(
        data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
    )


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms, dropping punctuation.

    The only non-ASCII delimiters are Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F).
    """
    data, text_offsets = texts_to_buffers(pc.utf8_lower(texts))
    word_mask = np.frombuffer(bytearray(data).translate(_TERM_BYTES), bool)
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_positions = np.flatnonzero(data == 0xE2)
    punct_starts = lead_positions[data[lead_positions + 1] == 0x80]
    word_mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _find_word_boundaries(data, word_mask, text_offsets)


def _find_word_boundaries(
    data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
) -> Words:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(word_mask & is_boundary[:-1])
    return Words(
        data,
        word_mask,
        starts,
        np.flatnonzero(word_mask & is_boundary[1:]) + 1,
        np.searchsorted(starts, text_offsets),
    )
