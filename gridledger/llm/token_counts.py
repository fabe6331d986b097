"""Counting tokens without ever moving them.

An Arrow function encodes batches that are balanced by bytes, cuts long texts where no token can span the cut, and
returns only lengths. There is no shuffle, and a task's memory does not depend on how long the texts are in tokens.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from gridledger.llm.batches import apply_text_udf
from gridledger.llm.documents import select_texts
from gridledger.llm.tokenization import load_encoder


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens in a text, without begin, end or other added tokens; 0 for a null or empty one."""
    return apply_text_udf(
        lambda texts: pa.array(load_encoder(tokenizer_path).lengths(texts)),
        "long",
        text,
    )


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, even if it is repeated or lacks an id.

    A null or empty text has 0 of both, and a long one is never truncated. Other columns are ignored, and no
    documents give no rows.
    """
    return select_texts(documents).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_count(col("text"), tokenizer_path).alias("n_tokens"),
    )
