"""Small test corpora and reference tokenization helpers. All text, including corrupted text, is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from functools import cache
from random import Random

import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridledger.llm.tokenization import get_tokenizer_path
from tests.support import make_df

Document = tuple[int | None, str | None]

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    " leading  and\u00a0trailing \u2003 space \n\n ",
    "ÉTÉ İstanbul ΟΔΟΣ e\u0301 \U0001f600 日本語 の 文 \x00 \x1c nul",
    "it's <|endoftext|> and <s> </s> ▁marked▁ END 12345",
    "x" * 30_000,
)
# Column names that the operators use internally, plus some that differ from the input columns only by case.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "identity",
    "score",
    "kept",
    "start",
    "end",
    "value",
    "group",
    "place",
    "_0",
    "TEXT",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of the documents, with extra columns to expose name collisions."""
    df = make_df(spark, "doc_id long, text string", documents).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def make_corpus_rows(documents: Iterable[Document]) -> list[tuple]:
    """Return the rows that ``make_corpus_df`` produces for these documents."""
    return [(*document, *CONFLICTING_COLUMN_NAMES) for document in documents]


def generate_words(rng: Random, count: int, vocab_size: int = 3000) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    syllables = ("ka", "lo", "mi", "nü", "pe", "ra", "si", "to", "vé", "zu")
    return [
        "".join(syllables[int(digit)] for digit in str(int(vocab_size ** rng.random())))
        for _ in range(count)
    ]


def generate_edge_case_documents(seed: int = 0) -> list[Document]:
    """Generate edge-case, very long and ordinary documents, with a duplicate row and duplicate, null and extreme ids."""
    rng = Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, count)) for count in (40_000, 300, 120, 60, 7)),
    ]
    documents = list(enumerate(texts))
    id_edge_cases = (
        (doc_id, " ".join(generate_words(rng, 80)))
        for doc_id in (len(texts) - 1, None, -(2**63), 2**63 - 1)
    )
    return [*documents, documents[-2], *id_edge_cases]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Return the token ids from encoding the full text directly with the tokenizer library."""
    if tokenizer_name.endswith(".json"):
        return (
            _load_tokenizer(tokenizer_name)
            .encode(text or "", add_special_tokens=False)
            .ids
        )
    return _load_tokenizer(tokenizer_name).encode(text or "")


@cache
def _load_tokenizer(name: str):
    load = (
        tokenizers.Tokenizer.from_file
        if name.endswith(".json")
        else sentencepiece.SentencePieceProcessor
    )
    return load(get_tokenizer_path(name))
