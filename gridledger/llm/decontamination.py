"""Detect benchmark contamination with size-partitioned MinHash (Zhu et al., "LSH Ensemble", VLDB 2016).

MinHash estimates Jaccard similarity, which is low between a short item and a long document that contains it. Items are
therefore partitioned by size, and for each partition documents are split into overlapping windows of twice that size.
Within a partition, containment gives a lower bound on the probability that some window shares the item's MinHash value,
which determines the number of hash functions. Any collision produces a candidate pair, which is then verified against
the exact shingle sets.

The corpus is never shuffled. Items are broadcast in blocks of bounded size, with one corpus scan per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from gridledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    mix64,
    window_hashes,
    window_starts,
)
from gridledger.llm.batches import map_texts, apply_text_udf
from gridledger.llm.documents import (
    sanitize_text,
    select_texts,
    unwrap_documents,
    wrap_documents,
)
from gridledger.llm.words import Words, split_terms
from gridledger.operators.frames import union_all
from gridledger.operators.running import running_total
from gridledger.runtime.scratch import materialize

# Maximum amount of benchmark text collected or broadcast at once. A block may exceed this by one item.
BLOCK_BYTES = 16 << 20
# False negative rate for an item at the containment threshold. For an exact copy it is below one in a million.
MISS_PROBABILITY = 1e-3
_ITEM_OVERHEAD_BYTES = 256
_MIN_PARTITION_SHINGLES = 4
_PREFILTER_BITS = 22


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each pair with containment of at least ``threshold``.

    Containment is the fraction of an item's distinct shingles found in the document, ignoring case, punctuation and
    position. ``benchmark`` must have ``item_id`` and ``text`` columns. Null and empty texts never match, nor do items
    shorter than one shingle. Items are deduplicated; duplicate documents and null ids are preserved. Long texts are not
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_texts(documents)
    schema = "doc_id long, item_id long, containment double"
    indexes = _broadcast_indexes(benchmark, shingle_words, threshold, block_bytes)
    return union_all(
        map_texts(texts, partial(_find_matches, index=index), schema)
        for index in indexes
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop each row whose own text matches a benchmark item, as defined by ``find_benchmark_items``."""
    for block_id, index in enumerate(
        _broadcast_indexes(benchmark, shingle_words, threshold, block_bytes)
    ):
        if block_id:
            # Materialize between blocks; otherwise the filters would run in one task that holds every block in memory.
            documents = unwrap_documents(
                materialize(wrap_documents(documents).select("row")), documents
            )
        is_clean = apply_text_udf(
            partial(_is_clean, index=index), "boolean", col("text")
        )
        documents = unwrap_documents(
            wrap_documents(documents).filter(is_clean), documents
        )
    return documents


def _broadcast_indexes(
    benchmark: DataFrame, width: int, threshold: float, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield a broadcast ``ItemIndex`` for each block of distinct items, or one empty index if there are no items."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text(col("text")).alias("text")
    ).distinct()
    item_bytes = octet_length("text").cast("long") + _ITEM_OVERHEAD_BYTES
    block = floor((col("running_total") - item_bytes) / block_bytes).alias("block")
    item_blocks = materialize(
        running_total(items, [], ["item_id", "text"], item_bytes).select(
            "item_id", "text", block
        )
    )
    for block_id in range((item_blocks.agg(F.max("block")).first()[0] or 0) + 1):
        index = ItemIndex(
            item_blocks.filter(col("block") == block_id).toArrow(), width, threshold
        )
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def _find_matches(batch: pa.RecordBatch, index: Broadcast) -> pa.RecordBatch:
    rows, items, containment = index.value.search(split_terms(batch["text"]))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "item_id": index.value.ids.take(items),
            "containment": containment,
        }
    )


def _is_clean(texts: pa.Array, index: Broadcast) -> pa.Array:
    rows, _, _ = index.value.search(split_terms(texts))
    return pa.array(np.bincount(rows, minlength=len(texts)) == 0)


class ItemIndex:
    """MinHash index for a block of items, partitioned by distinct shingle count (up to 4, 8, 16, ...)."""

    def __init__(self, items: pa.Table, width: int, threshold: float):
        self.ids = items["item_id"].combine_chunks()
        self.width = width
        self.threshold = threshold
        words = split_terms(items["text"].combine_chunks())
        self.words = words.strings()
        self.offsets = words.offsets
        shingles, counts = _shingle_hashes(words, width)
        n_distinct = np.array(
            [len(self._shingles_of(item)) for item in range(len(items))], np.int64
        )
        sizes = np.where(
            n_distinct > 0,
            2 ** np.ceil(np.log2(np.maximum(n_distinct, _MIN_PARTITION_SHINGLES))),
            0,
        ).astype(np.int64)
        self.partitions = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            members = np.flatnonzero(sizes == size)
            # A collision requires the item's minimum-hash shingle to be in the text and be the minimum of its window.
            min_shingles = n_distinct[members].min()
            collision_prob = threshold * min_shingles / (min_shingles + 2 * size)
            n_hashes = math.ceil(
                math.log(MISS_PROBABILITY) / math.log1p(-collision_prob)
            )
            member_shingles = shingles[np.repeat(sizes == size, counts)]
            self.partitions[size] = _Partition(
                members,
                member_shingles,
                lengths_to_offsets(counts[members])[:-1],
                n_hashes,
            )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, item indices and containment scores of all matches."""
        pairs = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._candidates(words)])
        )
        rows, items = np.divmod(pairs, max(len(self.ids), 1))
        containment = np.zeros(len(pairs))
        strings = words.strings()
        for begin, end in pairwise(run_offsets(rows).tolist()):
            doc_shingles = _shingle_set(strings, words.offsets, rows[begin], self.width)
            item_shingles = map(self._shingles_of, items[begin:end])
            containment[begin:end] = [
                len(shingles & doc_shingles) / len(shingles)
                for shingles in item_shingles
            ]
        is_match = containment >= self.threshold
        return rows[is_match], items[is_match], containment[is_match]

    def _shingles_of(self, item: int) -> set[tuple[str, ...]]:
        return _shingle_set(self.words, self.offsets, item, self.width)

    def _candidates(self, words: Words) -> Iterator[np.ndarray]:
        """Yield candidate pairs encoded as ``row * n_items + item``.

        Each window spans two adjacent tiles. Every other window is reused as a tile for the next partition size.
        """
        if not self.partitions:
            return
        shingles, counts = _shingle_hashes(words, self.width)
        size = min(self.partitions)
        offsets = lengths_to_offsets(counts)
        tile_counts = -(-counts // size)
        rows = lengths_to_row_indices(tile_counts)
        positions = (
            offsets[rows]
            + size * concat_ranges(0, tile_counts)
            + np.arange(size)[:, None]
        )
        tile_shingles = shingles[np.minimum(positions, offsets[rows + 1] - 1)]
        multipliers = _hash_multipliers(
            max(partition.functions for partition in self.partitions.values())
        )
        minhashes = np.stack(
            [(tile_shingles * multiplier).min(axis=0) for multiplier in multipliers],
            axis=1,
        )
        while size <= max(self.partitions):
            next_tiles = np.minimum(
                np.arange(len(rows)) + 1, lengths_to_offsets(tile_counts)[rows + 1] - 1
            )
            minhashes = np.minimum(minhashes, minhashes[next_tiles])
            if size in self.partitions:
                candidate_rows, items = self.partitions[size].agreeing(rows, minhashes)
                yield candidate_rows * len(self.ids) + items
            is_aligned = concat_ranges(0, tile_counts) % 2 == 0
            size = 2 * size
            tile_counts = -(-tile_counts // 2)
            rows = rows[is_aligned]
            minhashes = minhashes[is_aligned]


class _Partition:
    """Inverted index of similarly sized items, keyed by hash function and MinHash value."""

    def __init__(
        self, items: np.ndarray, shingles: np.ndarray, starts: np.ndarray, n_hashes: int
    ):
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * factor, starts)
                for factor in _hash_multipliers(n_hashes)
            ]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self.functions = n_hashes
        self.keys = keys[order]
        self.items = np.tile(items, n_hashes)[order]
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[minhashes & (1 << _PREFILTER_BITS) - 1] = True

    def agreeing(
        self, rows: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and item indices that share a MinHash value, given each window's row and signature."""
        window, hash_id = np.nonzero(
            self.screen.take(
                minhashes[:, : self.functions] & (1 << _PREFILTER_BITS) - 1
            )
        )
        candidate_rows, keys = np.unique(
            np.stack([rows[window], hash_id << 32 | minhashes[window, hash_id]]), axis=1
        )
        begin = np.searchsorted(self.keys, keys)
        end = np.searchsorted(self.keys, keys, side="right")
        return (
            np.repeat(candidate_rows, end - begin),
            self.items[concat_ranges(begin, end - begin)],
        )


def _hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers, each defining a permutation of the 32-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1


def _shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, counts = window_starts(words.offsets, width)
    return window_hashes(words.hashes(), width)[starts].astype(np.uint32), counts


def _shingle_set(
    strings: pa.Array, offsets: np.ndarray, row: int, width: int
) -> set[tuple[str, ...]]:
    words = (
        strings[offsets[row] : offsets[row + 1]].to_numpy(zero_copy_only=False).tolist()
    )
    return set(zip(*(words[shift:] for shift in range(width))))
