"""Fingerprints against a bit-by-bit count, groups against a search of all pairs."""

import random

import pytest
import xxhash

from stockroom.llm import simhash


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint():
    for text in [None, "", "  ", "One", "a b", "a B c", "a b c d", "ÄÖ x y z é É", "word " * 40000]:
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text, 3)


def groups_by_all_pairs(prints, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= distance and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = [rng.getrandbits(64) - 2**63 for _ in range(12)]
    for _ in range(120):
        near = rng.choice(prints)
        for _ in range(rng.randint(1, 4)):
            bit = rng.randrange(64)
            near ^= 1 << bit if bit < 63 else -(1 << 63)
        prints.append(near)
    prints = sorted(set(prints))
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), distance)
    roots = {r["node"]: r["root"] for r in simhash.components(found).collect()}
    expected = groups_by_all_pairs(prints, distance)
    least = {g: min(p for p, h in zip(prints, expected) if h == g) for g in expected}
    assert [roots.get(p, p) for p in prints] == [least[g] for g in expected]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id a", "id - 1 b")
    assert {r["root"] for r in simhash.components(chain).collect()} == {0}


def test_copies_nulls_and_repeated_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (9, long.upper()), (None, None), (7, ""), (None, long), (1, "other words entirely")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, first string")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got) == [(-1, 3), (-1, 7), (1, 1), (3, 3), (3, 3), (5, 3), (7, 7), (9, 3)]
    assert sorted(r["doc_id"] for r in got if r["first"]) == [1, 3, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
