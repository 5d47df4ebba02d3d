"""The source mix against a one-by-one water filling, and its odd rows."""

import pytest

from stockroom.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies int"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 9) for i, t, s in rows], SCHEMA)


def targets_one_by_one(sizes, weights, share, most):
    """Deal the budget by weight again and again until no source is above its ceiling."""
    budget, got, full = share * sum(sizes), [0.0] * len(sizes), set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        left = budget - sum(got[i] for i in full)
        for i in rest:
            got[i] = left * weights[i] / sum(weights[j] for j in rest)
        over = [i for i in rest if got[i] > most * sizes[i]]
        if not over:
            return got
        for i in over:
            got[i] = most * sizes[i]
            full.add(i)


def test_targets_and_taken_words(spark):
    rows = [(i, "word " * (i % 17), ["a", "b", "ü", None, "c"][min(i % 12, 4)]) for i in range(3000)]
    table = docs(spark, rows)
    mixed = mixing.mix_sources(table, mixing.standard_targets(table)).toPandas()
    assert len(mixed) == len(rows) and list(mixed.columns) == ["doc_id", "text", "source", "size", "source_size", "target", "copies"]
    names = ["a", "b", "c", "ü", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names]
    wanted = targets_one_by_one(sizes, [3, 1, 2, 3, 1], 1.5, 2)
    for name, size, target in zip(names, sizes, wanted):
        own = mixed[mixed["source"].isna() if name is None else mixed["source"] == name]
        assert set(own["source_size"]) == {size}
        assert own["target"].iloc[0] == pytest.approx(target)
        assert abs((own["copies"] * own["size"]).sum() - target) <= 17
    assert mixed["copies"].between(0, 2).all()
    again = mixing.mix_sources(table.repartition(7), mixing.standard_targets(table)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))


def test_null_empty_and_repeated_rows(spark):
    table = docs(spark, [(1, None, "a"), (2, "", "a"), (None, "x y", None), (3, "x y z", "b"), (3, "x y z", "b")])
    mixed = mixing.mix_sources(table, mixing.standard_targets(table)).collect()
    assert sorted(r["size"] for r in mixed) == [0, 0, 2, 3, 3]
    assert all(r["target"] == 0 and r["copies"] == 0 for r in mixed if r["source"] == "a")


def test_empty_table(spark):
    table = docs(spark, [])
    assert mixing.mix_sources(table, mixing.standard_targets(table)).count() == 0
