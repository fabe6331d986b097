"""Test the sharded, quantised n-gram model against a dictionary-based reference with the same smoothing."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from gridledger.llm.language_model import (
    DISCOUNT,
    NgramModel,
    score_documents,
    train_ngram_model,
)
from gridledger.llm.succinct.ngram_trie import Quantiser
from tests.llm.support import (
    Document,
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
    words_of,
)
from tests.support import assert_rows


class ReferenceModel:
    def __init__(
        self, documents: list[Document], order: int, quantiser: Quantiser | None = None
    ):
        self.order = order
        self.quantiser = quantiser
        self.counts = Counter()
        for _, text in documents:
            tokens = self.tokens(text)
            for start in range(len(tokens) - 1):
                self.counts.update(
                    tokens[start:end]
                    for end in range(start + 1, min(start + order, len(tokens)) + 1)
                )
        self.successors = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return None, *words_of(text, lower=True), None

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.total + self.successors[()] + 1)
        if not (context_count := self.counts[ngram[:-1]]):
            return self.probability(ngram[1:])
        discounted = (
            self.stored((self.counts[ngram] - DISCOUNT) / context_count)
            if self.counts[ngram]
            else 0
        )
        return discounted + self.stored(
            DISCOUNT * self.successors[ngram[:-1]] / context_count
        ) * self.probability(ngram[1:])

    def stored(self, value: float) -> float:
        return (
            self.quantiser.decode(self.quantiser.encode(np.array(value)), 0)
            if self.quantiser
            else value
        )

    def scores(self, text: str | None) -> tuple:
        tokens = self.tokens(text)
        ngrams = Counter(
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        )
        return (
            len(tokens) - 1,
            sum(self.counts[token,] > 0 for token in tokens[1:]),
            sum(
                count * math.log10(self.probability(ngram[-1:]))
                for ngram, count in ngrams.items()
            ),
            sum(
                count * math.log10(self.probability(ngram))
                for ngram, count in ngrams.items()
            ),
        )


def generate_documents(seed: int, count: int) -> list[Document]:
    rng = Random(seed)
    return [
        (1000 * seed + i, " ".join(generate_words(rng, rng.randint(0, 90), 200)))
        for i in range(count)
    ]


@pytest.mark.parametrize(("order", "tokens_per_shard"), [(2, 4000), (4, 10**6)])
def test_scores_match_reference_model(spark, tmp_path, order, tokens_per_shard):
    train_docs = [
        *generate_documents(1, 100),
        *(generate_edge_case_documents() if order == 2 else []),
    ]
    eval_docs = [*train_docs, *generate_documents(2, 30), (7000, "Wholly UNSEEN words")]
    train_ngram_model(
        make_corpus_df(spark, train_docs),
        str(tmp_path),
        order,
        tokens_per_shard=tokens_per_shard,
    )
    model = NgramModel.load(spark, str(tmp_path))
    assert (len(model.spread_hashes) > 0) == (order == 2)

    reference = ReferenceModel(train_docs, order, model.quantiser)
    rows = score_documents(make_corpus_df(spark, eval_docs), model).collect()
    actual = sorted((str(doc_id), *scores) for doc_id, *scores in rows)
    expected = sorted(
        (str(doc_id), *reference.scores(text)) for doc_id, text in eval_docs
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_smoothed_probabilities_sum_to_one_within_quantisation_error():
    documents = generate_documents(1, 100)
    exact = ReferenceModel(documents, 3)
    quantised = ReferenceModel(documents, 3, Quantiser((1 - DISCOUNT) / exact.total))
    vocabulary = [ngram for ngram in exact.counts if len(ngram) == 1] + [("unknown",)]
    for context in (("lo", "lo"), ("unknown", "mi"), (None,)):
        assert sum(
            exact.probability(context + word) for word in vocabulary
        ) == pytest.approx(1)
        assert sum(
            quantised.probability(context + word) for word in vocabulary
        ) == pytest.approx(1, abs=0.03)


def test_held_out_text_scores_higher_than_shuffled_text(spark, tmp_path):
    rng = Random(1)
    phrases = [" ".join(generate_words(rng, 6)) for _ in range(30)]
    *train_texts, held_out = (" ".join(rng.choices(phrases, k=10)) for _ in range(40))
    model = train_ngram_model(
        make_corpus_df(spark, enumerate(train_texts)), str(tmp_path)
    )
    eval_docs = [(1, held_out), (2, " ".join(rng.sample(held_out.split(), 60)))]
    original, shuffled = sorted(
        score_documents(make_corpus_df(spark, eval_docs), model).collect()
    )
    assert (
        original.score > original.unigram_score == pytest.approx(shuffled.unigram_score)
    )
    assert shuffled.unigram_score > shuffled.score


def test_model_trained_on_empty_corpus_returns_zero_scores(spark, tmp_path):
    model = train_ngram_model(make_corpus_df(spark, []), str(tmp_path))
    assert_rows(
        score_documents(make_corpus_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
    assert_rows(score_documents(make_corpus_df(spark, []), model), [])
