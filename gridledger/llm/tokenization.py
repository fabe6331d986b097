"""Batch text encoding with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

Most tokenizers never merge the end of a word with the following whitespace, so a text can be split there without
changing its token ids. This bounds the size of each tokenizer call and lets each distinct word be encoded only once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from gridledger.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from gridledger.llm.batches import (
    byte_lengths,
    byte_slices,
    build_list_array,
    texts_to_buffers,
    texts_from_buffers,
)

# Larger batches benefit more from word deduplication, but encoding uses about 15x the batch size in memory.
ENCODING_BATCH_BYTES = 3 << 20
_CALL_BYTES = 64 << 10
_PART_BYTES = 1 << 10
_MAX_CACHE_BYTES = 48 << 20
_PROBE_TEXT = "It's  a test,\nof 12 345 cuts.\n\n  Été \t'd <s> x\u00a0 y ( z ) \n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default ``$TOKENIZER_DIR``). The path must be readable on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file. Each worker reuses the encoder and its word cache across tasks."""
    return Encoder(path)


class Encoder:
    """Tokenizer wrapper that returns the library's token ids without added special tokens, truncation or padding."""

    def __init__(self, path: str):
        if path.endswith(".json"):
            # Each task has a single core, so leave parallelism to Spark.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = tokenizers.Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.vocabulary_size = tokenizer.get_vocab_size()
            self._call = lambda texts: [
                enc.ids
                for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ]
        else:
            processor = sentencepiece.SentencePieceProcessor(model_file=path)
            self.vocabulary_size = processor.vocab_size()
            self._call = lambda texts: processor.encode(texts, num_threads=1)
        # SentencePiece prepends a space to every input, so the space at each split point must be dropped.
        self._restores_space = not path.endswith(".json")
        self._cuttable = True
        chunks, _ = self._cut(pa.array([_PROBE_TEXT]), 1)
        self._cuttable = (
            list(chain(*self._call(chunks.to_pylist()))) == self._call([_PROBE_TEXT])[0]
        )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. Long texts are chunked, and only one call's ids are in memory at a time."""
        chunks, offsets = self._cut(texts, _PART_BYTES)
        id_batches = (
            self._call(chunks[rows].to_pylist())
            for rows in byte_slices(byte_lengths(chunks), _CALL_BYTES)
        )
        return row_sums(
            np.fromiter(map(len, chain.from_iterable(id_batches)), np.int64), offsets
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        chunks, offsets = self._cut(texts, 1)
        words = chunks.dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[offsets]
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The cache keeps the first words seen, which tend to be frequent."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_misses = np.delete(np.arange(len(words)), input_indices[cache_hits])
        new_words, new_ids = words.take(cache_misses), []
        for rows in byte_slices(byte_lengths(new_words), _CALL_BYTES):
            ids = self._call(new_words[rows].to_pylist())
            lengths = np.fromiter(map(len, ids), np.int64)
            new_ids.append(
                build_list_array(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    lengths_to_offsets(lengths),
                )
            )
        all_ids = pa.concat_arrays([self._word_ids.take(cache_hits), *new_ids])
        if self._words.nbytes + self._word_ids.nbytes < _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        return all_ids.take(
            np.argsort(np.concatenate([input_indices[cache_hits], cache_misses]))
        )

    def _cut(self, texts: pa.Array, block_size: int) -> tuple[pa.Array, np.ndarray]:
        """Split texts at most once per block of ``block_size`` bytes. Return the chunks and per-text chunk offsets."""
        data, text_offsets = texts_to_buffers(texts)
        splits = (
            self._safe_cuts(data, text_offsets)
            if self._cuttable
            else np.zeros(0, np.int64)
        )
        if block_size > 1:
            splits = splits[run_offsets(splits // block_size)[:-1]]
        splits_before = np.searchsorted(splits, text_offsets)
        if self._restores_space:
            data = np.delete(data, splits)
            splits = splits - np.arange(len(splits))
            text_offsets = text_offsets - splits_before
        return texts_from_buffers(
            data, np.insert(splits, splits_before, text_offsets)
        ), splits_before + np.arange(len(text_offsets))

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find safe split points: interior spaces and newlines that follow a character known not to be whitespace."""
        is_safe = np.append(
            data == 0x20 if self._restores_space else (data == 0x20) | (data == 0x0A),
            False,
        )
        is_safe[1:] &= data > 0x20
        # All non-ASCII whitespace and SentencePiece's space marker start with one of these UTF-8 lead bytes.
        is_safe[2:] &= data[:-1] != 0xC2
        is_safe[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_safe[text_offsets] = is_safe[text_offsets - 1] = False
        return np.flatnonzero(is_safe)
