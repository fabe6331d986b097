"""Test benchmark decontamination against a brute-force containment check of every item in every document."""

import re
from random import Random

import pytest

from gridledger.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.support import (
    make_corpus_df,
    generate_edge_case_documents,
    generate_words,
    make_corpus_rows,
)
from tests.support import assert_rows, get_executed_plan, make_df

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[shift:] for shift in range(5))))


@pytest.mark.parametrize("block_bytes", [5000, 10**6])
def test_finds_exact_edited_and_partial_items_in_documents_of_any_length(
    spark, block_bytes
):
    rng = Random(2)
    items = [
        (size, " ".join(generate_words(rng, size, 10**6)))
        for size in (5, 6, 14, 20, 21, 36, 59, 140, 500)
    ]
    documents = generate_edge_case_documents()
    for _, text in items:
        words = text.split()
        variants = (
            words,
            [f"“{word.upper()},”" for word in words],
            words[:-2] + ["x"],
            words[: len(words) * 4 // 5],
        )
        for variant, filler_length in zip(
            (*variants, words[: len(words) // 3]), (5000, 0, 33, 300, 50)
        ):
            filler = generate_words(rng, filler_length)
            insert_at = rng.randint(0, filler_length)
            documents.append(
                (
                    100 + len(documents),
                    " ".join(filler[:insert_at] + variant + filler[insert_at:]),
                )
            )
    scattered = [
        word
        for start in range(0, 500, 20)
        for word in words[start : start + 20] + generate_words(rng, 900)
    ]
    documents += [
        documents[-5],
        (None, items[2][1]),
        (98, "ha " * 7),
        (99, " ".join(scattered)),
    ]
    items += [
        (None, items[3][1]),
        (1, None),
        (2, "too short to tell"),
        (3, "ha " * 20_000),
    ]

    matches_df = find_benchmark_items(
        make_corpus_df(spark, documents),
        make_df(spark, ITEMS_SCHEMA, items * 2),
        block_bytes=block_bytes,
    )
    item_shingles = [
        (item_id, item_set) for item_id, text in items if (item_set := shingles(text))
    ]
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in documents]
    containments = (
        (doc_id, item_id, len(item_set & doc_set) / len(item_set))
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
    )
    assert_rows(matches_df, (row for row in containments if row[2] >= 0.5))
    assert "Exchange" not in get_executed_plan(matches_df)


def test_drops_only_contaminated_rows(spark):
    item = "what is the boiling point of made up water"
    clean_docs = [
        (1, "unrelated words in a row here"),
        (None, "unnamed"),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    corpus_df = make_corpus_df(spark, [*clean_docs, (1, f"Q: {item}?"), (None, item)])
    result_df = drop_contaminated(corpus_df, make_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert_rows(result_df, make_corpus_rows(clean_docs))
    assert "Exchange" not in get_executed_plan(result_df)
    two_block_df = drop_contaminated(
        corpus_df,
        make_df(spark, ITEMS_SCHEMA, [(1, item), clean_docs[0]]),
        block_bytes=200,
    )
    assert_rows(two_block_df, make_corpus_rows(clean_docs[1:]))
    assert_rows(
        drop_contaminated(corpus_df, make_df(spark, ITEMS_SCHEMA, [])), corpus_df
    )
    assert_rows(
        drop_contaminated(
            make_corpus_df(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, item)])
        ),
        [],
    )
