"""Subword ids from a public vocabulary file; the file's path is an argument, its content never ours."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import send_texts

# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The token that such vocabularies add for the end of a text; its name in a text stands for it.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its id per line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode(text: str | None, rank_file: str) -> np.ndarray:
    """Ids of a text as unsigned 32-bit little-endian integers; names of special tokens are plain text."""
    return np.array(load_encoding(rank_file).encode_ordinary(text or ""), dtype="<u4")


def encode_special(text: str | None, rank_file: str) -> np.ndarray:
    """As encode, but names of special tokens become those tokens."""
    if not text or not any(name in text for name in SPECIAL):
        return encode(text, rank_file)
    return np.array(load_encoding(rank_file).encode(text, allowed_special="all"), dtype="<u4")


def add_ids(docs: DataFrame, rank_file: str, end_id: int = 0) -> DataFrame:
    """docs with column ids: the text's subword ids and an end id, as little-endian 32-bit integers.

    Names of special tokens in a text become those tokens.
    """
    send_texts(docs.sparkSession)

    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for texts in batches:
            yield pd.Series([encode_special(t, rank_file).tobytes() + end for t in texts], dtype=object)

    return docs.withColumn("ids", F.pandas_udf(ids, "binary")("text"))
