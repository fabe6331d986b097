"""On-disk storage of a corpus as token ids that training jobs can memory-map.

A store is a directory of token files plus a Parquet ``manifest`` that lists them in ``doc_id`` order. Each file holds
one concatenated array of token ids, stored as 16-bit integers if the vocabulary fits. Document boundaries and ids are
Elias-Fano encoded: about 13 bits per boundary for 1,000-token documents, compared with 64 in a plain offset table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridledger.llm.arrays import lengths_to_offsets
from gridledger.llm.batches import (
    BATCH_BYTES,
    byte_slices,
    map_partitions,
    rebatch_by_bytes,
    get_shuffle_partitions,
    texts_from_buffers,
)
from gridledger.llm.documents import select_texts
from gridledger.llm.shared_files import create_empty_dir, mmap_arrays, write_arrays
from gridledger.llm.succinct.elias_fano import EliasFano
from gridledger.llm.tokenization import ENCODING_BATCH_BYTES, load_encoder
from gridledger.operators.running import running_total
from gridledger.runtime.files import Folder
from gridledger.runtime.scratch import materialize

TOKENS_PER_FILE = 1 << 24


class _EncodedBatch(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class TokenFile:
    """Random-access reader for a single token file. Documents are indexed from 0 within the file."""

    def __init__(self, path: str):
        arrays = mmap_arrays(path)
        self.ids = arrays["ids"]
        self._boundaries = EliasFano.from_arrays(arrays, "boundaries")
        self._first_doc_id = arrays["first_doc_id"]
        self._doc_id_steps = EliasFano.from_arrays(arrays, "doc_ids")

    def __len__(self) -> int:
        return self._doc_id_steps.size

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return each document's start offset in ``ids``. Index ``len(self)`` gives the end of the last document."""
        return self._boundaries.take(doc_indices).astype(np.int64)

    def doc_ids(self, doc_indices: np.ndarray) -> np.ndarray:
        return (
            self._doc_id_steps.take(doc_indices).astype(np.int64) + self._first_doc_id
        )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each of the given positions in ``ids``."""
        return self._boundaries.successor(positions + 1)[0] - 1

    def ids_of(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given ``doc_id``."""
        (doc_idx,), (found,) = self._doc_id_steps.successor(
            np.int64(doc_id) - self._first_doc_id
        )
        if not found:
            raise KeyError(doc_id)
        return self.ids[slice(*self.offsets(np.array([doc_idx, doc_idx + 1])))]


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a new ``folder`` sorted by ``doc_id``.

    A file is closed once it reaches ``tokens_per_file`` tokens. Only files listed in the manifest belong to the
    store, so orphaned files from failed tasks are never read.

    Rows with a null ``doc_id`` cannot be ordered and are dropped. Rows that share a ``doc_id`` are all stored, sorted
    by text. Null or empty text is stored as just ``end_id``. Long texts are not truncated, other columns are ignored,
    and empty input produces an empty store.
    """
    folder = create_empty_dir(documents.sparkSession, folder)
    texts = select_texts(documents).filter(col("doc_id").isNotNull())
    files = map_partitions(
        texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"),
        lambda batches: _write_files(
            _encode_batches(batches, tokenizer_path, end_id), folder, tokens_per_file
        ),
        "file string, first_doc_id long, last_doc_id long, part long, n_documents long, n_tokens long",
    )
    with_totals = running_total(
        materialize(files), [], ["first_doc_id", "part"], col("n_tokens")
    )
    start_offset = (col("running_total") - col("n_tokens")).alias("start")
    with_totals.select(*files.drop("part").columns, start_offset).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``file`` with its ``doc_id`` range, size and global token offset (``start``)."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    files = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    read_files = partial(_read_files, folder=Folder(spark, folder).qualified())
    return map_partitions(
        files, read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def ids_as_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of token ids into one binary value of little-endian unsigned 32-bit integers."""
    data = token_ids[offsets[0] : offsets[-1]].astype("<u4", copy=False)
    return texts_from_buffers(data, (offsets - offsets[0]) * 4, pa.large_binary()).cast(
        pa.binary()
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int
) -> Iterator[_EncodedBatch]:
    for batch in rebatch_by_bytes(batches, "text", ENCODING_BATCH_BYTES):
        encoder = load_encoder(tokenizer_path)
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
        yield _EncodedBatch(
            batch["doc_id"].to_numpy().copy(), np.diff(offsets), token_ids.astype(dtype)
        )


def _write_files(
    batches: Iterator[_EncodedBatch], folder: str, tokens_per_file: int
) -> Iterator[pa.RecordBatch]:
    for part, first_batch in enumerate(batches):
        buffer = [first_batch]
        while sum(len(batch.ids) for batch in buffer) < tokens_per_file and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*buffer))
        filename = f"tokens-{doc_ids[0]}-{uuid.uuid4().hex}.arrow"
        index = EliasFano.encode(lengths_to_offsets(lengths)).arrays("boundaries")
        index |= EliasFano.encode(doc_ids - doc_ids[0]).arrays("doc_ids")
        write_arrays(
            f"{folder}/{filename}",
            {"ids": token_ids, "first_doc_id": doc_ids[:1], **index},
        )
        entry = {
            "file": filename,
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "part": part,
        }
        yield pa.RecordBatch.from_pylist(
            [entry | {"n_documents": len(doc_ids), "n_tokens": len(token_ids)}]
        )


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        token_file = TokenFile(f"{folder}/{entry['file']}")
        boundaries = token_file.offsets(np.arange(len(token_file) + 1))
        for row_slice in byte_slices(4 * np.diff(boundaries), BATCH_BYTES):
            offsets = boundaries[row_slice.start : row_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": token_file.doc_ids(
                        np.arange(row_slice.start, row_slice.stop)
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids_as_binary(token_file.ids, offsets),
                }
            )
