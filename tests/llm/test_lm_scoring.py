"""Word scores against plain counting; the attention model as a probability that learns."""

import math
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockroom.llm import lm_scoring
from stockroom.llm.attention import Attention, Vocabulary, to_blocks

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def test_word_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_WORDS", 5)
    rng = random.Random(5)
    texts = [" ".join(rng.choice("aBcdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "é　É x\x0by", "word " * 20000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r["doc_id"]: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0, RANKS).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    seen = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), seen.total())
        assert -math.inf < got[i]["score"] < 0
    assert lm_scoring.score_texts(docs.limit(0), F.lit(True), RANKS).count() == 0


def test_probabilities_sum_to_one_and_every_id_counts_once():
    rng = np.random.default_rng(1)
    model = Attention.from_pairs(rng.integers(0, 9, (6, 4)).astype(float))
    model.parts = [p + rng.normal(0, 0.5, p.shape).astype(np.float32) for p in model.parts]
    prefix = rng.integers(0, 4, 36)
    score = lambda text: model.score_blocks(*to_blocks([np.array(text)], 4)[:2]).sum()
    assert sum(math.exp(score([*prefix, c]) - score(prefix)) for c in range(4)) == pytest.approx(1, abs=1e-3)
    vocabulary = Vocabulary.from_counts(np.array([5.0, 9, 0, 1, 2]), classes=3)
    assert np.exp(vocabulary.within[vocabulary.class_of == 2]).sum() == pytest.approx(1)


def test_training_beats_counted_pairs():
    rng = np.random.default_rng(2)
    texts = [np.tile(rng.permutation(8), 8) for _ in range(600)]  # the order of a text repeats within it
    seen, wanted, _ = to_blocks(texts, 8)
    pairs = np.zeros((10, 8))
    np.add.at(pairs, (seen[:, 16:].ravel(), wanted.ravel()), 1)
    model = Attention.from_pairs(pairs)
    before = model.score_blocks(seen, wanted).sum()
    for _ in range(4):
        model.train(seen, wanted)
    assert model.score_blocks(seen, wanted).sum() > 0.9 * before


@pytest.mark.parametrize("most, words", [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")])
def test_frequent_words_stay_within_their_number(spark, most, words):
    counts = spark.createDataFrame([("a", 90), ("b", 7), ("c", 7), ("d", 1)], "word string, n long")
    assert {r["word"] for r in lm_scoring.frequent_words(counts, most).collect()} == set(words)


def test_every_text_is_trained_on_once_and_weighs_by_its_length(monkeypatch):
    learnt = []
    monkeypatch.setattr(Attention, "train", lambda self, seen, wanted: learnt.extend(wanted[wanted >= 0]))
    texts = [np.full(n + 1, n, dtype="<u2") for n in range(7)]
    batches = [pd.DataFrame({"ids": [t.tobytes() for t in part]}) for part in (texts[:3], texts[3:])]
    vocabulary = Vocabulary.from_counts(np.arange(8.0, 0, -1), classes=9)
    model = Attention.from_pairs(np.ones((11, 9)))
    weights = [next(lm_scoring.train_part(iter(batches), model, vocabulary, turn))["value"].iloc[-1] for turn in range(lm_scoring.ROUNDS)]
    assert Counter(learnt) == {n: n + 1 for n in range(7)} and sum(weights) == 28


def test_ids_of_one_class_depend_on_what_stands_before():
    rng = np.random.default_rng(3)
    evens = [2 * rng.permutation(20) for _ in range(800)]
    texts = [np.column_stack([e, e + 1]).ravel() for e in evens]  # each odd id follows the even one below it
    vocabulary = Vocabulary.from_counts(np.append(np.bincount(np.concatenate(texts)), [0, 0]), classes=3)
    number, class_of = vocabulary.number, vocabulary.class_of
    pairs = np.zeros((vocabulary.classes + 2, vocabulary.classes))
    for text in texts:
        np.add.at(pairs, (np.append(vocabulary.classes, class_of[text[:-1]]), class_of[text]), 1)
    model = Attention.from_pairs(pairs, vocabulary)
    score = lambda text: model.score_blocks(*to_blocks([number[np.array(text)]], model.size)[:2]).sum()
    for _ in range(4):
        model.train(*to_blocks([number[t] for t in texts], model.size)[:2])
    assert score([6, 7, 12, 13, 30, 31]) > score([6, 13, 12, 31, 30, 7]) + 3
    assert sum(math.exp(score([6, 7, 12, i]) - score([6, 7, 12])) for i in range(42)) == pytest.approx(1, abs=1e-3)
