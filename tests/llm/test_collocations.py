"""Phrase counts and scores against plain counting; all texts are made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from stockroom.llm import collocations


def plain(docs, least, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts[lang, tuple(words[i : i + k])] += 1
    rows = []
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    inside = {}
    for (lang, p), a in frequent.items():
        for i in range(len(p)):
            for j in range(i + 1, len(p) + 1):
                if j - i < len(p):
                    inside[lang, p[i:j]] = max(a, inside.get((lang, p[i:j]), 0))
    for (lang, p), a in frequent.items():
        if inside.get((lang, p), 0) >= a:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        rows.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    out, rank = [], Counter()
    for lang, score, a, p, l, r in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], p.decode(), -a, l, r, totals[lang], -score))
    return out


def some_texts(n):
    draw = random.Random(5)
    fixed = ["New York city hall", "à la carte", "a a a a", "x y z", "to be or not to be"]
    texts = []
    for _ in range(n):
        words = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice("abcdefgh") for _ in range(draw.randrange(30))]
        texts.append((draw.choice(["en", "fr", None]), "".join(w + draw.choice([" ", " ", "\t", "  ", ". ", "\n", ","]) for w in words)))
    return texts + [("en", None), ("de", ""), (None, "  \t")] + texts[:5]


@pytest.mark.parametrize("shards", [1, 3])
def test_same_as_plain_counting(spark, shards):
    docs = some_texts(300)
    table = spark.createDataFrame(docs, "lang string, text string")
    found = collocations.collocations(table.selectExpr("*", "1 as n", "2 as rank").repartition(5), least=12, shards=shards, top=40)
    expected = plain(docs, 12, 5, 40)
    assert len(expected) > 40
    assert sorted(map(tuple, found.collect())) == expected


def test_counts_beyond_64_bits_stay_exact(spark, monkeypatch):
    a, l, r, n = 3 * 10**9, 4 * 10**9 + 7, 5 * 10**9 + 9, 10**14 + 3
    counts = spark.createDataFrame(
        [("en", 0, "", n), ("en", 1, "p", l), ("en", 1, "q", r), ("en", 2, "p q", a)], "lang string, length int, phrase string, n long"
    )
    monkeypatch.setattr(collocations, "phrase_counts", lambda *args: counts)
    assert collocations.collocations(counts).first()["score"] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_phrases_join_in_after_their_parts_though_another_phrase_has_the_same_hash():
    ids, names = collocations.word_ids(["p q r"])
    reached = np.zeros(collocations.CELLS, np.uint8)  # as if other phrases with these hashes had been frequent from the start
    found = lambda: collocations.runs(ids, names.to_pylist(), "en", reached, 3)
    reached[collocations.cells(next(found())[2])] = 3
    assert [joined.tolist() for _, _, _, joined, _ in found()] == [[0, 0, 0], [3, 3], [3]]
