"""Toxic passage detection using maximum-scoring segments.

Each word is scored by its log-odds of occurring in toxic versus clean documents, smoothed by a Dirichlet prior (Monroe,
Colaresi and Quinn, 2008). Neutral words score slightly below zero, so high-scoring segments are passages with a high
density of toxic words. The maximum segment score of a clean text follows an extreme-value distribution (Karlin and
Altschul, 1990), which gives a significance threshold for any text length. Significant segments are summed into a
document's evidence, which a logistic regression fitted to the labels converts to a probability.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    explode_outer,
    greatest,
    lit,
    log,
    log1p,
    median,
    pmod,
    xxhash64,
)

from gridledger.llm.arrays import dense_ranks, lengths_to_row_indices, run_offsets
from gridledger.llm.batches import map_texts, apply_text_udf
from gridledger.llm.documents import select_texts, unwrap_documents, wrap_documents
from gridledger.llm.segments import find_maximal_segments
from gridledger.llm.shingle_sets import compute_minhash_sketches
from gridledger.llm.words import split_terms
from gridledger.operators.frames import union_all
from gridledger.operators.lookup import lookup_join
from gridledger.runtime.concurrency import run_concurrently
from gridledger.runtime.scratch import materialize

MAX_TRAINING_DOCUMENTS = 50_000
MAX_TERMS = 50_000
# Out-of-vocabulary words fall back to their longest stem in the lexicon, which covers rare and unseen inflections.
STEM_LENGTHS = (7, 6, 5, 4, 3)
# Each distinct word adds one to its stem's support (the ``*_witnesses`` columns), up to this cap per document.
VOTES_PER_DOCUMENT = 3
# Dirichlet prior pseudocount per term, split between the classes in proportion to their sizes.
PRIOR_COUNT = 1.0
MIN_LOG_ODDS = 2.0
# Maximum E-value: the expected number of passages scoring at least as high in a clean text of the same length.
SIGNIFICANCE_LEVEL = 0.05
TOXICITY_THRESHOLD = 0.3

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "expected": pa.float64(),
    }
)
_ASSESSMENT_SCHEMA = (
    "struct<score: double, evidence: double,"
    " passages: array<struct<start: long, end: long, score: double, expected: double>>>"
)
_COUNT_COLUMNS = ["toxic_witnesses", "clean_witnesses", "toxic_tokens", "clean_tokens"]
_COUNTING_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Word, stem and background log-odds, plus calibration parameters. The default model scores every text 0."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    background: float = 0.0
    # A clean text of n words is expected to have (1 + n * segment_rate) * exp(-s) segments that score s or more.
    segment_rate: float = 0.0
    intercept: float = -math.inf
    slope: float = 0.0

    def assess(self, text: Column) -> Column:
        """Return a struct of the toxicity ``score`` (0 to 1), its ``evidence`` and the significant ``passages``.

        Each passage has a ``start`` and exclusive ``end`` in code points, a log-odds ``score``, and the number of
        such passages ``expected`` by chance. Null or empty text has zero evidence and gets the minimum score.
        """
        return apply_text_udf(self._assess_batch, _ASSESSMENT_SCHEMA, text)

    def _assess_batch(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        word_ids, vocabulary = words.numbered()
        stem_lengths = sorted(set(map(len, self.stems)), reverse=True)
        stem_scores = (
            _lookup_term_values(self.stems, _extract_stems(vocabulary, length))
            for length in stem_lengths
        )
        scores = pc.coalesce(
            _lookup_term_values(self.words, vocabulary), *stem_scores, 0.0
        ).to_numpy()[word_ids]
        hits = np.flatnonzero(scores)
        rows = np.searchsorted(words.offsets, hits, side="right") - 1
        # Lowercasing preserves code point offsets but can change byte offsets.
        continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
        char_offsets = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))

        def to_char_offset(byte_offset: int, row: int) -> int:
            return (
                byte_offset
                - np.searchsorted(continuation_bytes, byte_offset)
                - char_offsets[row]
            )

        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for run_start, run_end in pairwise(run_offsets(rows).tolist()):
            row, positions = rows[run_start], hits[run_start:run_end]
            length_penalty = math.log1p(
                (words.offsets[row + 1] - words.offsets[row]) * self.segment_rate
            )
            segments = find_maximal_segments(
                zip((positions - positions[0]).tolist(), scores[positions].tolist()),
                self.background,
            )
            significant = [
                seg
                for seg in segments
                if length_penalty - seg.score <= math.log(SIGNIFICANCE_LEVEL)
            ]
            evidence_segments = significant or [
                max(segments, key=lambda seg: seg.score)
            ]
            evidence[row] = max(
                sum(seg.score - length_penalty for seg in evidence_segments), 0
            )
            for start, stop, score in significant:
                start_byte = words.starts[positions[0] + start]
                end_byte = words.ends[positions[0] + stop - 1]
                e_value = math.exp(length_penalty - score)
                passages[row].append(
                    (
                        to_char_offset(start_byte, row),
                        to_char_offset(end_byte, row),
                        score,
                        e_value,
                    )
                )
        score = _logistic(self.intercept + self.slope * np.log1p(evidence))
        fields = {
            "score": score,
            "evidence": evidence,
            "passages": pa.array(passages, pa.list_(_PASSAGE_TYPE)),
        }
        return pa.record_batch(fields).to_struct_array()


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and their ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Samples up to ``max_documents`` labelled documents by id hash and keeps the ``max_terms`` most significant terms.
    Null ids and labels are ignored, and conflicting labels resolve to toxic. Duplicates and near-duplicates share a
    total weight of one. If no term separates the classes, or a class is missing, all scores are 0.
    """
    texts = select_texts(documents)
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    ).join(texts, "doc_id", "left_semi")
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample = materialize(texts.join(broadcast(sampled_labels), "doc_id"))
    sample = sample.join(
        broadcast(materialize(_compute_duplicate_weights(sample))), "doc_id"
    )
    sample = sample.withColumn("half", pmod(F.hash("doc_id"), lit(2)))

    schema = "half long, term string, is_stem boolean, " + ", ".join(
        f"{name} double" for name in _COUNT_COLUMNS
    )
    counts = map_texts(sample, _count_terms, schema, _COUNTING_BATCH_BYTES)
    counts = materialize(_sum_counts(counts, "half", "term", "is_stem"))
    count_dfs = (
        _sum_counts(counts, "term", "is_stem"),
        counts.filter("half = 0"),
        counts.filter("half = 1"),
    )
    model, *fold_models = run_concurrently(
        sample.sparkSession,
        *(partial(_build_lexicon_model, df, max_terms) for df in count_dfs),
    )
    # Calibrate on out-of-fold evidence, since in-sample evidence would make the model overconfident. Fall back to
    # the full model only when a fold's lexicon is empty.
    fold_models = [
        model if fold_model == ToxicityModel() else fold_model
        for fold_model in fold_models
    ]
    out_of_fold_df = union_all(
        sample.filter(col("half") != fold).withColumn(
            "evidence", fold_model.assess(col("text"))["evidence"]
        )
        for fold, fold_model in enumerate(fold_models)
    )
    return (
        model if model == ToxicityModel() else _calibrate_model(model, out_of_fold_df)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the ``model.assess`` fields for every row, including duplicates and rows with a null id.

    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    return (
        select_texts(documents)
        .select("doc_id", model.assess(col("text")).alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Rows are scored independently, without a shuffle."""
    return unwrap_documents(
        wrap_documents(documents).filter(
            model.assess(col("text"))["score"] < threshold
        ),
        documents,
    )


def _compute_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Compute each document's ``weight`` as the inverse of the number of documents sharing most of its shingles.

    Without this weighting, every rare word in a heavily duplicated toxic text would appear toxic.
    """
    postings = compute_minhash_sketches(sample, width=5, size=9).select(
        "doc_id", explode_outer("sketch").alias("value")
    )
    postings_with_counts = lookup_join(
        postings, postings.groupBy("value").count(), ["value"], "inner"
    )
    return postings_with_counts.groupBy("doc_id").agg(
        (1 / median("count")).alias("weight")
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_terms(batch["text"])
    word_ids, vocabulary = words.numbered()
    toxic, weight, fold = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("toxic", "weight", "half")
    )
    word_doc_pairs, pair_counts = np.unique(
        word_ids * len(batch) + lengths_to_row_indices(words.counts), return_counts=True
    )
    pair_word_ids, pair_rows = np.divmod(word_doc_pairs, len(batch))

    def aggregate_counts(terms: pa.DictionaryArray, is_stem: bool) -> pa.RecordBatch:
        term_ids = (
            terms.indices.fill_null(-1).to_numpy().astype(np.int64)[pair_word_ids]
        )
        term_doc_pairs, group_ids = dense_ranks(
            (term_ids * len(batch) + pair_rows)[term_ids >= 0]
        )
        doc_counts = np.minimum(
            np.bincount(group_ids), VOTES_PER_DOCUMENT
        ), np.bincount(group_ids, pair_counts[term_ids >= 0])
        term_ids, rows = np.divmod(term_doc_pairs, len(batch))
        keys, group_ids = dense_ranks(2 * term_ids + fold[rows])
        weighted_counts = (
            (weight * (toxic == label))[rows] * counts
            for counts in doc_counts
            for label in (True, False)
        )
        sums = {
            name: np.bincount(group_ids, values).astype(float)
            for name, values in zip(_COUNT_COLUMNS, weighted_counts)
        }
        term_strings = terms.dictionary.take(keys // 2).cast(pa.string())
        return pa.record_batch(
            {
                "half": keys % 2,
                "term": term_strings,
                "is_stem": np.full(len(keys), is_stem),
                **sums,
            }
        )

    stem_counts = (
        aggregate_counts(_extract_stems(vocabulary, length).dictionary_encode(), True)
        for length in STEM_LENGTHS
    )
    return pa.concat_batches(
        [aggregate_counts(vocabulary.dictionary_encode(), False), *stem_counts]
    )


def _sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    return counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _build_lexicon_model(counts: DataFrame, max_terms: int) -> ToxicityModel:
    """Build an uncalibrated model that detects passages and computes their evidence."""
    totals = _sum_counts(counts.filter(~col("is_stem"))).first()
    if not totals.toxic_tokens or not totals.clean_tokens:
        return ToxicityModel()
    return _build_scoring_model(
        _select_significant_terms(counts, totals).take(max_terms), totals
    )


def _select_significant_terms(counts: DataFrame, totals: Row) -> DataFrame:
    """Return terms significantly overrepresented in toxic documents, with per-class rates, most significant first.

    Uses a likelihood-ratio test on the support counts (``*_witnesses``). The multiple-testing correction uses the
    number of terms that are at least as frequent, estimated from Zipf's law.
    """
    total_support = totals.toxic_witnesses + totals.clean_witnesses
    frequency = col("toxic_witnesses") + col("clean_witnesses")

    def log_likelihood_term(name: str) -> Column:
        return coalesce(
            col(name) * log(col(name) / frequency * total_support / totals[name]),
            lit(0.0),
        )

    num_comparisons = greatest(
        total_support / math.log1p(total_support) / frequency, lit(1.0)
    )
    significance = (
        log_likelihood_term("toxic_witnesses")
        + log_likelihood_term("clean_witnesses")
        - log(num_comparisons)
    )
    toxic_rate, clean_rate = (
        col(name) / totals[name] for name in ("toxic_tokens", "clean_tokens")
    )
    log_odds = log(
        (toxic_rate + _prior_rate(totals)) / (clean_rate + _prior_rate(totals))
    )
    ranked = counts.filter((significance > 0) & (log_odds >= MIN_LOG_ODDS)).orderBy(
        -significance, "term", "is_stem"
    )
    return ranked.select(
        "term", "is_stem", toxic_rate.alias("toxic"), clean_rate.alias("clean")
    )


def _prior_rate(totals: Row) -> float:
    return PRIOR_COUNT / (totals.toxic_tokens + totals.clean_tokens)


def _build_scoring_model(terms: list[Row], totals: Row) -> ToxicityModel:
    """Build a model from term rates. A stem's score excludes occurrences already covered by a word or longer stem."""
    words = {}
    stems = {}
    rates = []
    covered_rates = defaultdict(float)
    for term, is_stem, *observed_rates in sorted(
        terms, key=lambda row: (row.is_stem, -len(row.term), row.term)
    ):
        residual_rates = np.array(observed_rates) - covered_rates[term] * is_stem
        toxic_rate, clean_rate = residual_rates + _prior_rate(totals)
        if math.log(toxic_rate / clean_rate) >= MIN_LOG_ODDS:
            (stems if is_stem else words)[term] = math.log(toxic_rate / clean_rate)
            rates.append((toxic_rate, clean_rate))
            for length in range(len(term))[: max(STEM_LENGTHS) + 1]:
                covered_rates[term[:length]] += residual_rates
    if not rates:
        return ToxicityModel()
    toxic_rate, clean_rate = (
        np.append(probs, max(1 - probs.sum(), 1e-3)) for probs in np.transpose(rates)
    )
    scores = np.log(toxic_rate / clean_rate)
    # For log-odds, the extreme-value distribution has scale 1 and a rate derived from each class's mean word score.
    return ToxicityModel(
        words,
        stems,
        float(scores[-1]),
        float((clean_rate @ scores) ** 2 / (toxic_rate @ scores)),
    )


def _calibrate_model(model: ToxicityModel, evidence_df: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the evidence, using Newton's method and smoothed labels."""
    evidence_bin = F.round(log1p("evidence"), 2).alias("level")
    histogram = (
        evidence_df.select(evidence_bin, "toxic", "weight")
        .groupBy("level", "toxic")
        .agg(F.sum("weight"))
    )
    bins, toxic, weights = map(np.array, zip(*sorted(histogram.collect())))
    positives = weights[toxic].sum()
    negatives = weights[~toxic].sum()
    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.stack([np.ones_like(bins), bins])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        predicted = _logistic(coefficients @ inputs)
        hessian = (
            inputs * weights * predicted * (1 - predicted)
        ) @ inputs.T + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs @ (weights * (targets - predicted)) - ridge * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return replace(
        model, intercept=float(coefficients[0]), slope=max(float(coefficients[1]), 0.0)
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word longer than ``length``, and null for other words."""
    return pc.if_else(
        pc.greater(pc.utf8_length(words), length),
        pc.utf8_slice_codeunits(words, 0, length),
        None,
    )


def _lookup_term_values(lexicon: dict[str, float], terms: pa.Array) -> pa.Array:
    indices = pc.index_in(terms, value_set=pa.array(lexicon.keys(), terms.type))
    return pa.array(lexicon.values(), pa.float64()).take(indices)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
