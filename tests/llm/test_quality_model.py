"""The quality classifier on held-out texts made up for the test."""

import random

from stockroom.llm import quality_model


def text(rng, good):
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 80))]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_without_bad_labels(spark):
    rng = random.Random(4)
    truth = {i: rng.random() < 0.7 for i in range(900)}
    docs = spark.createDataFrame([(i, text(rng, g), 0.0) for i, g in truth.items()], "doc_id long, text string, score double")
    good = docs.where("doc_id < 600").select("doc_id").collect()
    good = spark.createDataFrame([(r["doc_id"],) for r in good if truth[r["doc_id"]] and r["doc_id"] % 2], "doc_id long")
    net = quality_model.learn_quality(docs.where("doc_id < 600"), good)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, net).where("doc_id >= 600").collect()}
    assert sum((s >= 0.5) == truth[i] for i, s in scores.items()) >= 0.95 * len(scores) == 285


def test_odd_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "x" * 3_000_000), (3, "\n|")], "doc_id long, text string")
    assert quality_model.learn_quality(docs, docs.limit(0).select("doc_id")) is None
    assert [r["score"] for r in quality_model.score_quality(docs, None).collect()] == [0.5] * 4
