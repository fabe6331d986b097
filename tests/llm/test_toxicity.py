"""Tests for toxic passage detection. The insults are made-up words that are toxic only according to the test labels."""

from random import Random

import pytest

from gridledger.llm.segments import find_maximal_segments
from gridledger.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
    make_corpus_rows,
)
from tests.support import assert_rows, make_df

INSULTS = ("grumbix", "snarfle", "dröbble", "wuzzock")
LABELS_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment by brute force, taking the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    total, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            (a, b, total),
            *reference_maximal_segments(scores, b, end),
        ]
        if total > 0
        else []
    )


def generate_text(rng: Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randint(20, 300))
    for _ in range(is_toxic * (2 + len(words) // 40)):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    """Train a model on data with a few incorrect, null and duplicate labels and 60 near-duplicates of one toxic text."""
    rng = Random(1)
    documents = [
        (doc_id, generate_text(rng, doc_id % 6 == 0)) for doc_id in range(100, 700)
    ]
    labels = [
        (doc_id, int((doc_id % 6 == 0) != (doc_id % 97 == 0)))
        for doc_id, _ in documents
    ]
    duplicated_text = f"{generate_text(rng, True)} bystander"
    documents += [
        *generate_edge_case_documents(),
        *((doc_id, f"{duplicated_text} {doc_id}") for doc_id in range(1000, 1060)),
    ]
    labels += [
        *((doc_id, 1) for doc_id in range(1000, 1060)),
        (0, 0),
        (1, None),
        (None, 1),
        (9, 0),
        (9, 0),
        (5000, 1),
    ]
    return train_toxicity(
        make_corpus_df(spark, documents), make_df(spark, LABELS_SCHEMA, labels)
    )


def test_maximal_segments_match_brute_force_reference():
    rng = Random(1)
    for _ in range(500):
        scores = [
            rng.choice([-2, -2, -2, 1, 2, 3, 7]) for _ in range(rng.randint(0, 25))
        ]
        hits = [(position, score) for position, score in enumerate(scores) if score > 0]
        assert find_maximal_segments(hits, -2) == reference_maximal_segments(
            scores, 0, len(scores)
        )


def test_classifies_held_out_documents_accurately(spark, model):
    rng = Random(2)
    documents = [(doc_id, generate_text(rng, doc_id % 4 == 0)) for doc_id in range(400)]
    scored_rows = score_toxicity(make_corpus_df(spark, documents), model).collect()
    assert (
        sum(
            (row.score >= TOXICITY_THRESHOLD) == (row.doc_id % 4 == 0)
            for row in scored_rows
        )
        >= 396
    )


def test_duplicated_toxic_text_does_not_mark_benign_words_as_toxic(model):
    assert set(model.words) == set(INSULTS)


def test_locates_passages_in_long_text_and_matches_unseen_inflections(spark, model):
    first = "Grumbix, snarfles lo WUZZOCK"
    second = "dröbble wuzzock dröbble"
    filler = " ".join(generate_words(Random(3), 20_000))
    text = f"İ\U0001f600 {filler} {first}. {filler} {second}!"
    _, row = sorted(
        score_toxicity(
            make_corpus_df(spark, [(0, "é grumbix"), (1, text)]).coalesce(1), model
        ).collect()
    )
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.9


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_corpus_df(
        spark, [*generate_edge_case_documents(), (None, "grumbix snarfle wuzzock")]
    )
    assert_rows(
        drop_toxic(docs_df, model), make_corpus_rows(generate_edge_case_documents())
    )
    assert (
        score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )
    assert_rows(score_toxicity(make_corpus_df(spark, []), model), [])


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]], ids=["none", "one class"])
def test_scores_are_zero_unless_labels_include_both_classes(spark, labels):
    docs_df = make_corpus_df(spark, [(1, "grumbix"), (2, "fine")])
    model = train_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert_rows(score_toxicity(docs_df, model).select("score"), [(0.0,), (0.0,)])


def test_small_balanced_training_set_causes_no_false_positives(spark):
    clean_texts = [
        " ".join(generate_words(Random(doc_id // 2), 12)) for doc_id in range(14)
    ]
    documents = [
        (doc_id, f"{text} grumbix grumbix" if doc_id % 2 else text)
        for doc_id, text in enumerate(clean_texts)
    ]
    model = train_toxicity(
        make_corpus_df(spark, documents),
        make_df(spark, LABELS_SCHEMA, ((n, n % 2) for n in range(14))),
    )
    assert_rows(
        drop_toxic(make_corpus_df(spark, documents), model),
        make_corpus_rows(documents[::2]),
    )
