"""Pack documents into fixed-length training sequences, splitting only the documents that exceed that length.

Pieces are hash-partitioned into groups of bounded size, so every group reflects the corpus's length distribution, and
each group is packed by bin completion. This shuffles only the lengths; the token ids stay where they were materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from gridledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from gridledger.llm.batches import map_groups, map_texts
from gridledger.llm.bin_completion import complete_bins
from gridledger.llm.documents import select_texts
from gridledger.llm.token_store import ids_as_binary
from gridledger.llm.tokenization import ENCODING_BATCH_BYTES, load_encoder
from gridledger.runtime.scratch import materialize

# A group of this size fills a few thousand sequences and leaves one of them partially filled.
PIECES_PER_GROUP = 10_000
FILLINGS_PER_PIECE = 1
MIN_FILLINGS = 5_000


@dataclass(frozen=True)
class Packing:
    """Document pieces and their sequence assignments, with ``piece_id`` as the join key.

    ``pieces`` has ``doc_id``, ``piece`` (zero-based), ``start`` in the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. ``places`` has ``sequence_id`` and the ``offset`` within that sequence.
    The pieces of a sequence are contiguous.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per ``sequence_id``, with its unpadded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
        sorted_pieces = array_sort(
            collect_list(struct("offset", "doc_id", "ids"))
        ).alias("content")
        by_sequence = (
            self.pieces.join(self.places, "piece_id")
            .groupBy("sequence_id")
            .agg(sorted_pieces)
        )
        return by_sequence.select(
            "sequence_id",
            aggregate("content.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("content.doc_id").alias("doc_ids"),
            col("content.offset").alias("offsets"),
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> Packing:
    """Tokenize documents, append ``end_id`` to each, and bin-pack them into sequences of at most ``capacity`` tokens.

    A longer document is split into full-length pieces and a remainder. An empty text is encoded as just ``end_id``.
    Every row is packed as a separate document, even if it is a duplicate or has a null id. Pieces of equal length are
    interchangeable. Null text is treated as empty, other columns are ignored, and empty input returns no pieces.
    """
    split_fn = partial(
        _split_into_pieces,
        tokenizer_path=tokenizer_path,
        capacity=capacity,
        end_id=end_id,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = map_texts(select_texts(documents), split_fn, schema, ENCODING_BATCH_BYTES)
    pieces = materialize(pieces.withColumn("piece_id", monotonically_increasing_id()))
    return Packing(
        pieces,
        place_pieces(pieces.select("piece_id", "length"), capacity, pieces_per_group),
    )


def place_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece.

    Each piece must have a unique ``piece_id`` and a ``length`` from 1 to ``capacity``. A sequence takes the id of its
    first piece, so groups can assign sequence ids without coordination.
    """
    is_full = col("length") == capacity
    short_pieces = pieces.filter(~is_full)
    num_groups = short_pieces.count() // pieces_per_group + 1
    bucketed = short_pieces.withColumn(
        "group", pmod(xxhash64("piece_id"), lit(num_groups))
    )
    schema = "piece_id long, sequence_id long, offset long"
    full_pieces = pieces.filter(is_full).select(
        "piece_id", col("piece_id").alias("sequence_id"), lit(0).alias("offset")
    )
    return map_groups(
        bucketed, ["group"], partial(_place_group, capacity=capacity), schema
    ).unionByName(full_pieces)


def _split_into_pieces(
    batch: pa.RecordBatch, tokenizer_path: str, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = load_encoder(tokenizer_path).encode(batch["text"], end_id)
    piece_counts = -(-np.diff(offsets) // capacity)
    row_indices = lengths_to_row_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_offsets = np.append(offsets[row_indices] + piece_indices * capacity, len(ids))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": ids_as_binary(ids, piece_offsets),
        }
    )


def _place_group(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by([("length", "ascending"), ("piece_id", "ascending")])
    bins = complete_bins(
        pieces["length"].to_pylist(),
        capacity,
        MIN_FILLINGS + FILLINGS_PER_PIECE * len(pieces),
    )
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    counts = np.fromiter(map(len, bins), np.int64)
    piece_ids = np.empty(len(lengths), np.int64)
    piece_ids[np.argsort(lengths, kind="stable")] = pieces["piece_id"].to_numpy()
    bin_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[bin_starts],
            "offset": offsets - offsets[bin_starts],
        }
    )
