"""Substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every index with every document would be quadratic, so passages are routed by anchor. The anchor of a word
window is its minimizer, the smallest hash of the short phrases in it, so identical windows have the same anchor. The
earliest document containing an anchor is its *owner*. The owner's passage around the anchor is indexed, and passages
from later documents with that anchor are queried against the index. A window is a duplicate of the owner's text when
its matching statistic reaches the window length.

A window that does not match its owner may still duplicate a window in another non-owner document, which is then also
unmatched. Unmatched passages are therefore reprocessed, with whole-window hashes as anchors, until none remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from gridledger.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
    sliding_minimum,
    window_hashes,
    window_starts,
)
from gridledger.llm.batches import (
    eager_shuffle_cleanup,
    build_list_array,
    map_partitions,
    map_texts,
    rebatch_by_bytes,
    get_shuffle_partitions,
    texts_to_buffers,
    texts_from_buffers,
)
from gridledger.llm.documents import select_texts
from gridledger.llm.succinct.fm_index import SEPARATOR, FmIndex
from gridledger.llm.words import split_words
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.scratch import materialize

# To limit skew, an owner's passage is replicated roughly once per this many passages queried against it.
PASSAGES_PER_COPY = 64
# Passages are searched in lockstep, one word per iteration, so long ones are split into overlapping chunks.
WINDOWS_PER_CHUNK = 256
SHARD_BYTES = 3 << 20

# ``version`` distinguishes texts that share a doc_id, and ``first`` is the index of the passage's first word.
_PASSAGE_KEY = ["doc_id", "version", "first"]
_PASSAGE_SCHEMA = "doc_id long, version int, first long"


def remove_duplicate_passages(
    documents: DataFrame, window_words: int = 50
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words`` (before removal), ``n_removed`` and ``removed`` (maximal,
    end-exclusive spans of word indices). Words are split on ASCII whitespace, compared exactly, and removed along with
    their trailing whitespace. Matching uses the original input, and repeats within a single document are kept.

    Rows with a null ``doc_id`` are dropped. Rows that share a ``doc_id`` are all returned and are not deduplicated
    against each other. Null text becomes an empty string, long texts are not truncated, other columns are ignored,
    and empty input produces no rows.
    """
    texts = (
        select_texts(documents)
        .filter(col("doc_id").isNotNull())
        .withColumn("version", F.hash("text"))
    )
    passages = texts.withColumn("first", lit(0).cast("long"))
    phrase_words = window_words // 4 + 1
    duplicates = []
    while not duplicates or not passages.isEmpty():
        with eager_shuffle_cleanup(documents.sparkSession):
            match_results = materialize(
                _match_with_owners(passages, window_words, phrase_words)
            )
        duplicates.append(match_results.filter(col("text").isNull()))
        passages = match_results.filter(col("text").isNotNull()).drop("end")
        phrase_words = window_words

    spans = (
        union_all(duplicates)
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("first", "end")).alias("spans"))
    )
    schema = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    return map_texts(
        texts.join(spans, ["doc_id", "version"], "left"), _remove_spans, schema
    )


def _match_with_owners(
    passages: DataFrame, window_words: int, phrase_words: int
) -> DataFrame:
    """Return word spans that duplicate their owner (null ``text``) and unmatched spans that only share its anchors."""
    find_runs = partial(
        _find_anchor_runs, window_words=window_words, phrase_words=phrase_words
    )
    runs = materialize(
        map_texts(
            passages,
            find_runs,
            f"{_PASSAGE_SCHEMA}, anchor long, start int, windows int",
        )
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"),
        F.max("doc_id").alias("last"),
        count("*").alias("runs"),
    )
    # Round up to a power of two so adjacent anchors usually get the same copy count and their passages are not split.
    min_copies = least(
        ceil(col("runs") / PASSAGES_PER_COPY),
        lit(get_shuffle_partitions(passages.sparkSession)),
    )
    copies = F.pow(lit(2), ceil(log2(min_copies))).cast("int").alias("copies")
    shared_anchors = anchor_stats.filter(col("owner") < col("last")).select(
        "anchor", "owner", copies
    )
    routes = sort_array(
        collect_set(struct("start", "windows", "owner", "copies"))
    ).alias("routes")
    routed = passages.join(
        lookup_join(runs, shared_anchors, ["anchor"], "inner")
        .groupBy(*_PASSAGE_KEY)
        .agg(routes),
        _PASSAGE_KEY,
    )

    build_chunks = partial(_build_chunks, window_words=window_words)
    chunks = map_texts(
        routed, build_chunks, f"{_PASSAGE_SCHEMA}, owner long, copies int, text string"
    )
    all_salts = sequence(lit(0), col("copies") - 1)
    doc_salt = array(pmod(F.hash("doc_id"), "copies"))
    salt = explode(when(col("doc_id") == col("owner"), all_salts).otherwise(doc_salt))
    shards = (
        chunks.withColumn("copy", salt)
        .repartition("owner", "copy")
        .sortWithinPartitions("owner", "doc_id")
    )
    search_shards = partial(_search_shards, window_words=window_words)
    return map_partitions(
        shards, search_shards, f"{_PASSAGE_SCHEMA}, end long, text string"
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, window_words: int, phrase_words: int
) -> pa.RecordBatch:
    """Find runs of consecutive windows with the same anchor."""
    words = split_words(batch["text"])
    starts, counts = window_starts(words.offsets, window_words)
    anchors = sliding_minimum(
        window_hashes(words.hashes(), phrase_words), window_words - phrase_words + 1
    )[starts]
    rows = lengths_to_row_indices(counts)
    run_bounds = run_offsets(rows, anchors)
    run_starts = run_bounds[:-1]
    columns = {
        "anchor": anchors[run_starts].view(np.int64),
        "start": (starts[run_starts] - words.offsets[rows[run_starts]]).astype(
            np.int32
        ),
        "windows": np.diff(run_bounds).astype(np.int32),
    }
    return pa.record_batch(_passage_keys(batch, rows[run_starts], 0) | columns)


def _build_chunks(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Extract the text of routed windows, merging adjacent runs with the same destination and splitting long ones."""
    words = split_words(batch["text"])
    start, windows, owner, copies = (
        field.to_numpy() for field in batch["routes"].flatten().flatten()
    )
    rows = lengths_to_row_indices(batch["routes"].value_lengths().to_numpy())
    window_offsets = lengths_to_offsets(windows)
    merged_bounds = run_offsets(rows, owner, copies, start - window_offsets[:-1])
    lengths = np.diff(window_offsets[merged_bounds])
    n_chunks = -(-lengths // WINDOWS_PER_CHUNK)
    route_indices = np.repeat(merged_bounds[:-1], n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * WINDOWS_PER_CHUNK
    word_counts = (
        np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, WINDOWS_PER_CHUNK)
        + window_words
        - 1
    )
    rows = rows[route_indices]
    start = start[route_indices] + chunk_offsets
    text = words.passages(words.offsets[rows] + start, word_counts)
    columns = {
        "owner": owner[route_indices],
        "copies": copies[route_indices],
        "text": text,
    }
    return pa.record_batch(_passage_keys(batch, rows, start) | columns)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted chunks into shards and search each shard.

    An owner's chunks sort before the chunks queried against them, and are carried over in case those span shards.
    """
    carryover = []
    for batch in rebatch_by_bytes(batches, "text", SHARD_BYTES):
        shard = pa.concat_batches([*carryover, batch])
        last_owner = shard["owner"][-1]
        carryover = [
            shard.filter(
                pc.and_(
                    pc.equal(shard["owner"], last_owner),
                    pc.equal(shard["doc_id"], last_owner),
                )
            )
        ]
        yield _search_shard(shard, window_words)


def _search_shard(shard: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = split_words(shard["text"])
    owners = shard["owner"].to_numpy()
    is_owner = shard["doc_id"].to_numpy() == owners
    # Each symbol encodes an (owner, word) pair, so a passage can only match the owner it was routed to.
    word_ids, vocabulary = words.numbered()
    owner_indices = np.repeat(
        lengths_to_row_indices(np.diff(run_offsets(owners))), words.counts
    )
    keys, ranks = dense_ranks(owner_indices * len(vocabulary) + word_ids)
    is_indexed = np.repeat(is_owner, words.counts)
    in_alphabet = np.zeros(len(keys), bool)
    in_alphabet[ranks[is_indexed]] = True
    symbols = np.where(in_alphabet, np.cumsum(in_alphabet), SEPARATOR)[ranks]

    index = FmIndex(
        np.insert(symbols[is_indexed], np.cumsum(words.counts[is_owner]), SEPARATOR)
    )
    query_offsets = lengths_to_offsets(np.where(is_owner, 0, words.counts))
    starts, counts = window_starts(query_offsets, window_words)
    is_duplicate = (
        index.matching_statistics(symbols[~is_indexed], query_offsets)[starts]
        >= window_words
    )

    rows = lengths_to_row_indices(counts)
    run_bounds = run_offsets(rows, is_duplicate)
    rows = rows[run_bounds[:-1]]
    is_duplicate = is_duplicate[run_bounds[:-1]]
    lengths = np.diff(run_bounds) + window_words - 1
    start = starts[run_bounds[:-1]] - query_offsets[rows]
    unmatched = words.passages(
        (words.offsets[rows] + start)[~is_duplicate], lengths[~is_duplicate]
    )
    text = unmatched.take(pa.array(np.cumsum(~is_duplicate) - 1, mask=is_duplicate))
    keys = _passage_keys(shard, rows, start)
    return pa.record_batch(keys | {"end": keys["first"] + lengths, "text": text})


def _passage_keys(
    batch: pa.RecordBatch, rows: np.ndarray, word_offset: np.ndarray | int
) -> dict:
    """Return the key columns for passages starting ``word_offset`` words into the given rows."""
    first_word = batch["first"].to_numpy()[rows] + word_offset
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "first": first_word,
    }


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words, (data, text_offsets) = split_words(batch["text"]), texts_to_buffers(
        batch["text"]
    )
    base_offsets = np.repeat(
        words.offsets[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    n_bins = len(words.starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
        )[:-1]
        > 0
    )

    rows = lengths_to_row_indices(words.counts)
    run_bounds = run_offsets(rows, is_removed)
    starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    rows = rows[starts]
    span_offsets = np.searchsorted(rows, np.arange(len(text_offsets)))
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(data))[ends], text_offsets[rows + 1]
    )
    output_bytes = np.concatenate(
        [
            data[start:end]
            for start, end in zip([0, *byte_ends], [*byte_starts, len(data)])
        ]
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": texts_from_buffers(
                output_bytes,
                text_offsets
                - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
            ).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": row_sums(ends - starts, span_offsets),
            "removed": build_list_array(spans, span_offsets),
        }
    )
