"""Extract the distinct n-grams of a block of texts and serialize them into compressed payloads, one per model shard.

Shuffling one row per n-gram would take ten times the bytes of the text. Instead, a payload holds all of one block's
n-grams for one shard, and stores a frequent n-gram only once.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from gridledger.llm.batches import (
    BATCH_BYTES,
    byte_lengths,
    byte_slices,
    texts_to_buffers,
    texts_from_buffers,
)
from gridledger.llm.parcels import (
    encode_payloads,
    compress_rows,
    decode_payloads,
    decompress_rows,
)
from gridledger.llm.succinct.ngram_trie import Ngrams
from gridledger.llm.words import split_words

# End-of-text token, always word id 0 in a block. Words are lowercased, so none can collide with it.
END = "END"


class NgramLevel(NamedTuple):
    """The distinct n-grams of one length, as (``parent``, ``word``) pairs.

    ``at`` holds start positions in the token stream, and ``node`` holds the index of the n-gram at each position.
    """

    parent: np.ndarray
    word: np.ndarray
    at: np.ndarray
    node: np.ndarray


def build_token_stream(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the word ids, with the end token before, between and after the texts, and the vocabulary."""
    words = split_words(pc.ascii_lower(texts))
    word_ids, vocabulary = words.numbered()
    return np.insert(word_ids + 1, words.offsets, 0), pa.concat_arrays(
        [pa.array([END], vocabulary.type), vocabulary]
    )


class NgramBlock:
    """A forest with one trie per shard, holding the n-grams that start at every stream position except the last."""

    def __init__(self, stream: np.ndarray, shard_ids: np.ndarray, order: int):
        self.levels = []
        vocab_size = int(stream.max()) + 1
        positions, parent = np.arange(len(shard_ids), dtype=np.int32), shard_ids
        for depth in range(order):
            if depth > 1:
                within_text = stream[positions + depth - 1] != 0
                positions, parent = positions[within_text], parent[within_text]
            keys, parent = dense_ranks(parent * vocab_size + stream[positions + depth])
            self.levels.append(
                NgramLevel(
                    *(
                        array.astype(np.int32)
                        for array in (
                            keys // vocab_size,
                            keys % vocab_size,
                            positions,
                            parent,
                        )
                    )
                )
            )
        shard_offsets = [run_offsets(self.levels[0].parent)]
        for level in self.levels[1:]:
            shard_offsets.append(np.searchsorted(level.parent, shard_offsets[-1]))
        self.shards = self.levels[0].parent[shard_offsets[0][:-1]].astype(np.int64)
        self._borders = shard_offsets

    def parcels(self, vocabulary: pa.Array, counted: bool) -> dict[str, pa.Array]:
        """Serialize one payload for each of ``shards``.

        ``words`` holds the n-grams' words. ``numbers`` holds their child counts and, if ``counted``, occurrence counts.
        """
        space, empty = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
        delimited_vocab = pc.binary_join_element_wise(vocabulary, empty, space)
        words = []
        for level, shard_offsets in zip(self.levels, self._borders):
            data, offsets = texts_to_buffers(delimited_vocab.take(level.word))
            words.append(
                texts_from_buffers(data, offsets[shard_offsets], pa.large_binary())
            )
        child_counts = (
            np.bincount(next_level.parent, minlength=len(level.word))
            for level, next_level in pairwise(self.levels)
        )
        counts = (np.bincount(level.node) for level in self.levels if counted)
        return {
            "words": compress_rows(words),
            "numbers": encode_payloads(
                [*zip(child_counts, self._borders), *zip(counts, self._borders)]
            ),
        }


def decode_ngram_payloads(
    payloads: pa.Table | pa.RecordBatch, order: int
) -> tuple[list[Ngrams], list[np.ndarray]]:
    """Decode payloads into a single n-gram forest, and return it with the payload offsets for each level."""
    columns, offsets = zip(*decode_payloads(payloads["numbers"]))
    child_counts = columns[: order - 1]
    counts = columns[order - 1 :]
    offsets = [
        *offsets[: order - 1],
        lengths_to_offsets(child_counts[-1])[offsets[order - 2]],
    ]
    word_batches = (
        payloads["words"][rows]
        for rows in byte_slices(byte_lengths(payloads["words"]), BATCH_BYTES // 4)
    )
    hashes = np.concatenate(
        [split_words(decompress_rows(batch)).hashes() for batch in word_batches]
    )
    forest, starts = [], sum(offsets)[:-1]
    for depth, lengths in enumerate(map(np.diff, offsets)):
        level_hashes = hashes[concat_ranges(starts, lengths)]
        starts = starts + lengths
        zeros = np.zeros(len(level_hashes), np.int8)
        forest.append(
            Ngrams(
                level_hashes,
                child_counts[depth] if depth < order - 1 else zeros,
                counts[depth] if counts else zeros,
            )
        )
    return forest, offsets
