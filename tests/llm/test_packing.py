"""Packing: exact subset sums, whole documents back from their sequences, ids of the named tokenizer."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockroom.llm import packing, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [None, "", "a", "Hello <|endoftext|> world", "é" * 3000, " \n\n  x\t", "don't 12345 $$$ ", "a" * 20000, "日本語 " * 700, "x y " * 30000]


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for text in [*TEXTS, "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext", "<|endoftext|>\n\n\tc "]:
        assert tokens.encode_special(text, RANKS).tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_fullest_combination():
    rng = random.Random(1)
    for _ in range(200):
        items = [rng.randint(1, 40) for _ in range(9)]
        room = rng.randint(0, 120)
        best = max(s for n in range(10) for c in combinations(items, n) if (s := sum(c)) <= room)
        chosen = packing.fullest(room, {n: items.count(n) for n in items})
        assert sum(n * k for n, k in chosen.items()) == best and all(k <= items.count(n) for n, k in chosen.items())


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(2)
    counts = {n: rng.randint(0, 5000) for n in range(1, 513)}
    plan = packing.plan_sequences(counts, 512)
    for n in counts:
        assert sum(p.times * p.lengths.get(n, 0) for p in plan) == counts[n]
    assert all(sum(n * k for n, k in p.lengths.items()) <= 512 for p in plan)
    fewest = max(sum(n * c for n, c in counts.items()) / 512, sum(c for n, c in counts.items() if n > 256))
    assert sum(p.times for p in plan) <= 1.02 * fewest


@pytest.mark.parametrize("capacity", [64, 2048])
def test_sequences_hold_the_documents(spark, capacity):
    docs = spark.createDataFrame([(i % len(TEXTS), t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, offset string")
    rows = packing.pack_documents(docs.repartition(5), RANKS, capacity).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= capacity
    assert (rows["length"] * 4 == rows["ids"].map(len)).all()
    assert (rows.loc[rows["piece"] > 0, "length"] == capacity).all()
    whole = sorted(tokens.encode_special(t, RANKS).tobytes() + b"\0" * 4 for t in TEXTS * 3)
    pieces = []
    for _, same in rows.groupby("doc_id"):
        copies = (same["piece"] == 0).sum()
        one = same.sort_values("start").drop_duplicates("start")
        assert len(one) * copies == len(same)
        pieces += [b"".join(one["ids"])] * copies
    assert sorted(pieces) == whole


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, RANKS, 2048).count() == 0
