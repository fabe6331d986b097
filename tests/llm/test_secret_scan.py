"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import re
from random import Random

from gridledger.llm.queries import secret_spans
from gridledger.llm.secret_scan import MAX_LINK_DISTANCE, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_edge_case_documents,
    make_corpus_rows,
)
from tests.support import assert_rows, make_df

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "madeUp0" * 4
HEX = "0123456789abcdef" * 2
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def summarize_strong_matches(text: str) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(",".join(label for *_, label in spans).encode()).hexdigest()
    return (
        *(sum(rank == kind_index for _, rank, _ in spans) for kind_index in range(3)),
        digest,
    )


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *" \n:='\"é\U0001f600",
        "token",
        "ToKen=",
        "api_key: ",
        "toKen=",
        "abcde",
    ]
    fragments += ["AKIA", ACCESS, HEX[:12], HEX]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "token=token: abcdefg", f"password={HEX} é\n" * 3000]
    make_df(spark, "doc_id long, text string", enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_df = secret_spans(spark, str(tmp_path)).drop("spans", "n_linked")
    assert_rows(
        actual_df,
        (
            (doc_id, *summarize_strong_matches(text or ""))
            for doc_id, text in enumerate(texts)
        ),
    )


def test_weak_matches_are_reported_only_near_complementary_match(spark):
    expected_by_text = {
        f"{RANDOM} alone": [],
        "user=ann host=db.example.test": [],
        f"{ACCESS} é {RANDOM}": [("access", ACCESS, True), ("random", RANDOM, True)],
        f"{RANDOM}{'é' * MAX_LINK_DISTANCE}{ACCESS}": [
            ("access", ACCESS, True),
            ("random", RANDOM, True),
        ],
        f"{RANDOM}{'é' * (MAX_LINK_DISTANCE + 1)}{ACCESS}": [("access", ACCESS, False)],
        f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS, False)],
        f"[one]\nuser=ann\n[two]\npwd=made\nhost=db.test {HEX}": [
            ("passphrase", "pwd=made", True),
            ("service", "host=db.test", True),
            ("hex", HEX, True),
        ],
        f"user=ann token={RANDOM}": [
            ("account", "user=ann", True),
            ("assign", f"token={RANDOM}", True),
        ],
        "mysql://ann:madeup@db.test:3306/x": [
            ("service", "mysql://ann:madeup@db.test:3306", True),
            ("login", "ann:madeup", True),
        ],
    }
    texts = list(expected_by_text)
    rows = find_secrets(make_corpus_df(spark, [*enumerate(texts)] * 2)).collect()
    actual = sorted(
        (row.doc_id, row.kind, texts[row.doc_id][row.start : row.end], row.is_linked)
        for row in rows
    )
    assert actual == sorted(
        (doc_id, *span)
        for doc_id, spans in enumerate(expected_by_text.values())
        for span in spans
    )


def test_redaction_masks_overlapping_spans_once_and_preserves_all_rows(spark):
    cases = {
        (50, f"é token={HEX} \U0001f600 {ACCESS}"): "é # \U0001f600 #",
        (50, f"{HEX}, the other text of this id"): "#, the other text of this id",
        (None, "at mysql://ann:madeup@db.test/x"): "at #/x",
    }
    redacted_df = redact_secrets(
        make_corpus_df(spark, [*generate_edge_case_documents(), *cases, *cases]),
        marker="#",
    )
    expected = [
        *generate_edge_case_documents(),
        *[(doc_id, text) for (doc_id, _), text in cases.items()] * 2,
    ]
    assert_rows(redacted_df, make_corpus_rows(expected))
    assert_rows(redact_secrets(make_corpus_df(spark, [])), [])
