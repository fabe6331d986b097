"""Tests for substring deduplication against a reference implementation that indexes every sliding window."""

from random import Random

import pytest

from gridledger.llm.substring_dedup import remove_duplicate_passages
from tests.llm.support import (
    Document,
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
    words_of,
)
from tests.support import assert_rows, override_settings


def reference_substring_dedup(documents: list[Document], width: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, words_of(text)) for doc_id, text in documents if doc_id is not None
    ]
    first_doc_by_window, results = {}, []
    for doc_id, words in sorted(tokenized_docs):
        removed = set()
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + width))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted(results)


def generate_overlapping_documents(width: int) -> list[Document]:
    """Generate overlapping documents, including a widely shared passage and a highly repetitive pair."""
    rng = Random(width)
    shared_passage = generate_words(Random(0), width + 9)
    texts = [
        generate_words(rng, 700),
        rng.choices("ab", k=600),
        ["a"] * 700,
        ["a"] * 400,
    ]
    for i in range(160):
        words = shared_passage[: rng.randint(width - 1, width + 9)] if i % 8 else []
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            words += source[
                start : start + rng.choice([width - 1, width, width + 1, 6 * width])
            ] + generate_words(rng, 1)
        texts.append(words)
    rng.shuffle(texts)
    edge_cases = generate_edge_case_documents()
    return [
        *edge_cases,
        (99, edge_cases[9][1]),
        *enumerate(
            (rng.choice([" ", "\n", " \t"]).join(words) for words in texts), 100
        ),
    ]


@pytest.mark.parametrize(("width", "rows_per_batch"), [(50, 10_000), (6, 37)])
def test_removed_words_match_reference_implementation(spark, width, rows_per_batch):
    documents = generate_overlapping_documents(width)
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        rows = remove_duplicate_passages(
            make_corpus_df(spark, documents), width
        ).collect()
    assert sorted(
        (r.doc_id, r.n_words, r.n_removed, words_of(r.text)) for r in rows
    ) == reference_substring_dedup(documents, width)
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed)
        for row in rows
    )


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = remove_duplicate_passages(
        make_corpus_df(
            spark, [(1, "a b c a b c"), (2, " é\n\na  b\tc\nkept  a b c"), (3, "A b c")]
        ),
        3,
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a b c a b c"), (2, " é\n\nkept  "), (3, "A b c")],
    )
    assert [
        tuple(span) for span in deduplicated_df.filter("doc_id = 2").first().removed
    ] == [(1, 4), (5, 8)]


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_passages(make_corpus_df(spark, [])), [])
