"""A distributed n-gram language model that scales with its corpus, stored as sharded Elias-Fano tries.

Probabilities are smoothed by interpolated absolute discounting, with add-one unigram estimates as the base case.
Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each text.

N-grams are sharded by their first word. To limit skew, those starting with a very frequent word are salted by their
second word. For scoring, each block of texts shuffles its distinct n-grams to their shards; each task memory-maps only
the tries it needs and returns quantised probabilities. No task ever loads the whole model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from gridledger.llm.arrays import (
    lengths_to_offsets,
    find_sorted_indices,
    row_sums,
    run_offsets,
)
from gridledger.llm.batches import (
    eager_shuffle_cleanup,
    map_groups,
    map_partitions,
    map_texts,
    rebatch_by_bytes,
    get_shuffle_partitions,
)
from gridledger.llm.documents import select_texts
from gridledger.llm.ngram_blocks import (
    NgramBlock,
    decode_ngram_payloads,
    build_token_stream,
)
from gridledger.llm.parcels import encode_payloads, decode_payloads
from gridledger.llm.shared_files import create_empty_dir, mmap_arrays, write_arrays
from gridledger.llm.succinct.ngram_trie import Quantiser, build_trie, lookup_ngrams
from gridledger.llm.words import split_words
from gridledger.runtime.files import Folder
from gridledger.runtime.scratch import materialize

DISCOUNT = 0.75
TOKENS_PER_SHARD = 1_500_000
# Limit on the words whose counts are sent to every task. Any word beyond it is less than a millionth of the corpus.
MAX_SALTED_WORDS = 1_000_000
BLOCK_BYTES = 6 << 20
_MIN_TOKENS_PER_SHARD = 20_000
_PAYLOAD_BYTES_PER_LOOKUP = 1 << 20
_PAYLOAD_SCHEMA = "block long, shard long, words binary, numbers binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Lightweight model metadata shared by all tasks: trie location, corpus totals and salted-word statistics."""

    folder: str
    order: int
    discount: float
    n_tokens: int
    n_words: int
    has_trie: np.ndarray
    spread_hashes: np.ndarray
    spread_counts: np.ndarray
    spread_successors: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        folder = Folder(spark, folder).qualified()
        arrays = mmap_arrays(f"{folder}/model.arrow")
        scalars = {
            name: arrays.pop(name).item()
            for name in ("order", "discount", "n_tokens", "n_words")
        }
        return cls(folder, **scalars, **arrays)

    def save(self) -> None:
        fields = {
            name: np.atleast_1d(value)
            for name, value in asdict(self).items()
            if name != "folder"
        }
        write_arrays(f"{self.folder}/model.arrow", fields)

    @property
    def quantiser(self) -> Quantiser:
        return Quantiser(min(self.discount, 1 - self.discount) / max(self.n_tokens, 1))

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:07d}.arrow"

    def place_words(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's base shard and its 1-based index among the salted words (0 if it is not salted)."""
        hashes = split_words(vocabulary).hashes()
        return (hashes % len(self.has_trie)).astype(np.int64), find_sorted_indices(
            self.spread_hashes, hashes
        ) + 1

    def block_of(
        self, stream: np.ndarray, shards: np.ndarray, salted_ids: np.ndarray
    ) -> NgramBlock:
        n_shards = len(self.has_trie)
        n_salts = np.append(
            1,
            self.spread_counts // _max_word_count_per_shard(self.n_tokens, n_shards)
            + 1,
        )[salted_ids]
        return NgramBlock(
            stream,
            (shards[stream[:-1]] + shards[stream[1:]] % n_salts[stream[:-1]])
            % n_shards,
            self.order,
        )


def train_ngram_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = DISCOUNT,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens without pruning, and save the model to a new ``folder``.

    Input rows are not deduplicated. A model trained on empty input assigns probability 1 to every text.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount between 0 and 1"
        )
    spark = documents.sparkSession
    texts = select_texts(documents).select("text")
    with eager_shuffle_cleanup(spark):
        model = _plan_model_shards(
            texts, create_empty_dir(spark, folder), order, discount, tokens_per_shard
        )
        schema = "shard long, words binary, numbers binary"
        payloads_df = map_texts(
            texts, partial(_build_count_payloads, model=model), schema, BLOCK_BYTES
        )
        schema = "shard long, word long, successors long"
        shard_stats_df = materialize(
            map_groups(
                payloads_df, ["shard"], partial(_build_shard, model=model), schema
            )
        )

    has_trie = model.has_trie.copy()
    successor_counts = model.spread_successors.copy()
    has_trie[
        shard_stats_df.filter(col("word").isNull()).toArrow()["shard"].to_numpy()
    ] = 1
    totals = (
        shard_stats_df.dropna()
        .groupBy("word")
        .agg(F.sum("successors").alias("successors"))
        .toArrow()
    )
    successor_counts[totals["word"].to_numpy()] = totals["successors"].to_numpy()
    model = replace(model, has_trie=has_trie, spread_successors=successor_counts)
    model.save()
    return model


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per row.

    ``score`` uses the full model. ``unigram_score`` uses only add-one estimates from exact counts. An empty text is
    scored as its end token. Duplicate rows and rows with a null ID are scored normally. Long texts are not truncated,
    other columns are ignored, and empty input returns no rows.
    """
    # Sort for determinism: a retried task must produce the same blocks as the attempt whose payloads are in flight.
    texts = select_texts(documents).sortWithinPartitions("doc_id", "text")
    requests_df = map_partitions(
        texts, partial(_build_lookup_requests, model=model), _PAYLOAD_SCHEMA
    )
    sharded_df = requests_df.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses_df = map_partitions(
        sharded_df, partial(_process_lookup_requests, model=model), _PAYLOAD_SCHEMA
    )
    return map_groups(
        responses_df, ["block"], partial(_compute_scores, model=model), _SCORE_SCHEMA
    )


def _max_word_count_per_shard(n_tokens: int, n_shards: int) -> int:
    """Return the per-shard limit on occurrences of one first word: a quarter of the average tokens per shard."""
    return n_tokens // (4 * n_shards) + 1


def _plan_model_shards(
    texts: DataFrame, folder: str, order: int, discount: float, tokens_per_shard: int
) -> NgramModel:
    """Count unigrams to choose the number of shards and find the skewed words that need salting."""
    counts_df = map_texts(texts, _count_words, "word long, count long", BLOCK_BYTES)
    counts_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_words = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    min_parallelism = min(
        get_shuffle_partitions(texts.sparkSession), n_tokens // _MIN_TOKENS_PER_SHARD
    )
    n_shards = max(n_tokens // tokens_per_shard + 1, min_parallelism)
    frequent_words_df = counts_df.filter(
        col("count") >= _max_word_count_per_shard(n_tokens, n_shards)
    )
    salted_words = (
        frequent_words_df.orderBy(desc("count"), "word")
        .limit(MAX_SALTED_WORDS)
        .toArrow()
    )
    hashes, first_indices = np.unique(
        salted_words["word"].to_numpy().view(np.uint64), return_index=True
    )
    salted_counts = salted_words["count"].to_numpy()[first_indices]
    has_trie = np.zeros(n_shards, np.uint8)
    successor_counts = np.zeros_like(salted_counts)
    return NgramModel(
        folder,
        order,
        discount,
        n_tokens,
        n_words,
        has_trie,
        hashes,
        salted_counts,
        successor_counts,
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    stream, vocabulary = build_token_stream(batch["text"])
    return pa.record_batch(
        {
            "word": split_words(vocabulary).hashes().view(np.int64),
            "count": np.bincount(stream[1:]),
        }
    )


def _build_count_payloads(batch: pa.RecordBatch, model: NgramModel) -> pa.RecordBatch:
    stream, vocabulary = build_token_stream(batch["text"])
    block = model.block_of(stream, *model.place_words(vocabulary))
    return pa.record_batch(
        {"shard": block.shards, **block.parcels(vocabulary, counted=True)}
    )


def _build_shard(payloads: pa.Table, model: NgramModel) -> pa.Table:
    """Write the shard's trie. Return a marker row with a null ``word``, plus successor counts for its salted words."""
    shard, (forest, _) = payloads["shard"][0].as_py(), decode_ngram_payloads(
        payloads, model.order
    )
    arrays, successors = build_trie(
        forest,
        model.spread_hashes,
        model.spread_counts,
        model.discount,
        model.quantiser,
    )
    write_arrays(model.trie_path(shard), arrays)
    stats_rows = [
        (shard, None, None),
        *((shard, word, count) for word, count in successors.items()),
    ]
    return pa.table(
        [pa.array(column, pa.int64()) for column in zip(*stats_rows)],
        ["shard", "word", "successors"],
    )


def _build_lookup_requests(
    batches: Iterable[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    """Yield each block's lookup payloads, plus metadata for decoding the responses under a unique negative shard ID."""
    for block_index, batch in enumerate(rebatch_by_bytes(batches, "text", BLOCK_BYTES)):
        block_id = TaskContext.get().partitionId() << 32 | block_index
        stream, vocabulary = build_token_stream(batch["text"])
        shards, salted_ids = model.place_words(vocabulary)
        block = model.block_of(stream, shards, salted_ids)
        payloads = block.parcels(vocabulary, counted=False)
        yield pa.record_batch(
            {
                "block": np.full(len(block.shards), block_id),
                "shard": block.shards,
                **payloads,
            }
        )
        doc_ids = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
        null_indices = np.flatnonzero(batch["doc_id"].is_null())
        metadata = encode_payloads(
            [
                (arr, lengths_to_offsets([len(arr)]))
                for arr in (doc_ids, null_indices, stream, shards, salted_ids)
            ]
        )
        yield pa.record_batch(
            {
                "block": [block_id],
                "shard": [-1 - block_id],
                "words": [b""],
                "numbers": metadata,
            }
        )


def _process_lookup_requests(
    batches: Iterable[pa.RecordBatch], model: NgramModel
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "words", _PAYLOAD_BYTES_PER_LOOKUP):
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_offsets(shards).tolist()):
            payloads, shard = batch[start:end], shards[start]
            yield payloads if shard < 0 else _query_shard(payloads, shard, model)


def _query_shard(
    payloads: pa.RecordBatch, shard: int, model: NgramModel
) -> pa.RecordBatch:
    forest, offsets = decode_ngram_payloads(payloads, model.order)
    if model.has_trie[shard]:
        results = lookup_ngrams(mmap_arrays(model.trie_path(shard)), forest)
    else:
        results = [np.zeros((2, len(level.hashes)), np.int64) for level in forest]
    # Drop the last row: the highest-order n-grams are never a context, so they have no backoff weights.
    encoded = encode_payloads(
        [(row, bounds) for level, bounds in zip(results, offsets) for row in level][:-1]
    )
    return pa.record_batch(
        {
            "block": payloads["block"],
            "shard": payloads["shard"],
            "words": [b""] * len(encoded),
            "numbers": encoded,
        }
    )


def _compute_scores(rows: pa.Table, model: NgramModel) -> pa.Table:
    payloads = rows.sort_by("shard")["numbers"]
    doc_ids, null_indices, stream, shards, salted_ids = (
        values for values, _ in decode_payloads(payloads[:1])
    )
    levels = model.block_of(stream, shards, salted_ids).levels
    quantiser = model.quantiser
    results = [values for values, _ in decode_payloads(payloads[1:])]

    # Use the global statistics for salted words, since each shard has only partial counts for them, if any.
    counts = results[0]
    backoff_weights = [quantiser.decode(codes, absent=1) for codes in results[1::2]]
    salted_roots = np.flatnonzero(salted_ids[levels[0].word])
    salted_indices = salted_ids[levels[0].word[salted_roots]] - 1
    counts[salted_roots] = model.spread_counts[salted_indices]
    salted_backoff = (
        model.discount * model.spread_successors[salted_indices] / counts[salted_roots]
    )
    backoff_weights[0][salted_roots] = quantiser.decode(
        quantiser.encode(salted_backoff), absent=1
    )

    # The stream starts and ends with the same token, so rotating the context counts gives each predicted token's count.
    token_counts = np.roll(counts[levels[0].node], -1)
    probabilities = (token_counts + 1) / (model.n_tokens + model.n_words + 1)
    offsets = np.flatnonzero(stream == 0)
    unigram_scores = row_sums(np.log10(probabilities), offsets)
    for depth, level in enumerate(levels[1:]):
        discounted_probs = quantiser.decode(results[2 * depth + 2], absent=0)
        target_indices = level.at + depth
        backoff_probs = (
            backoff_weights[depth][level.parent[level.node]]
            * probabilities[target_indices]
        )
        probabilities[target_indices] = discounted_probs[level.node] + backoff_probs
    return pa.table(
        {
            "doc_id": pa.array(
                doc_ids, mask=np.isin(np.arange(len(doc_ids)), null_indices)
            ),
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(token_counts > 0, offsets),
            "unigram_score": unigram_scores,
            "score": row_sums(np.log10(probabilities), offsets),
        }
    )
