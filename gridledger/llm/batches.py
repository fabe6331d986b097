"""Run Python functions on executors over Arrow batches bounded by byte size rather than row count."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from gridledger.llm.arrays import lengths_to_offsets, run_offsets
from gridledger.llm.documents import sanitize_text
from gridledger.llm.shared_files import open_atomic_writer
from gridledger.runtime.files import Folder
from gridledger.runtime.scratch import create_scratch_dir

# With this much text per batch, the per-word arrays total at most a few tens of megabytes.
BATCH_BYTES = 2 << 20
_ROW_BYTES = 16
# Spark's default batch limit is 64 MB, and each task holds several copies of a batch off-heap.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 6_000_000
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def byte_slices(row_sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Split rows of the given sizes into slices that exceed ``max_bytes`` by at most one row."""
    starts = lengths_to_offsets(row_sizes + _ROW_BYTES)[:-1]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(starts // max_bytes).tolist())
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly ``max_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in byte_slices(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""
    _prepare_session(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pool = _use_system_memory_pool()
        yield from func(batches)
        pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` bounded by the byte size of their ``text`` column."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_bytes(batches, "text", max_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure that every group fits in memory."""
    _prepare_session(df.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        _use_system_memory_pool()
        return func(group)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *texts: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to byte-bounded slices of the text columns, treating nulls as empty strings."""
    _prepare_session(SparkSession.active())

    def process_batch(*columns: pa.Array) -> pa.Array:
        _use_system_memory_pool()
        slices = byte_slices(sum(map(byte_lengths, columns)), BATCH_BYTES)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(process_batch, result_type)(*map(sanitize_text, texts))


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from buffers, inverting ``texts_to_buffers``. ``data_type`` must use 64-bit offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files as soon as it ends. Use for steps that materialize results.

    Otherwise Spark keeps them until the next garbage collection, so they accumulate on executor disks during a job.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors, and cap the Arrow batch size unless the user has already configured it."""
    _ship_library(spark.sparkContext)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)


def _use_system_memory_pool() -> pa.MemoryPool:
    """Use the system allocator. Arrow's default retains freed memory, so a worker would hold both allocators' peaks."""
    pa.set_memory_pool(pa.system_memory_pool())
    return pa.default_memory_pool()


@lru_cache(maxsize=1)
def _ship_library(sc: SparkContext) -> None:
    """Make the library importable on executors. If it was imported from an archive, it has already been shipped."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{Folder(spark, create_scratch_dir(spark, 'code')).qualified()}/library-{uuid.uuid4().hex}.zip"
    with open_atomic_writer(path) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(path)
