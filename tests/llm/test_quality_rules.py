"""Text measures and verdicts against plain counting."""

from collections import Counter

from pyspark.sql import functions as F

from stockroom.llm import quality_rules as rules

TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "x " * 40, "a b c d e f a b c d e g h", "a b c d e a b c d e a b c d e",
    "line one here\nother\nline one here\n\n \nother\nline one here", "wide　space here", "#tag | a & b <i> $5 100%",
    "The quick brown fox jumps over the lazy dog near the old river bank today", "w" * 5000,
    " ".join(f"word{i}" for i in range(9000)) + " " + " ".join(f"word{i}" for i in range(50, 80)), "\x0b\x0ca b\x1c\x85c",
    " ".join("word%d***" % i for i in range(30)),
]


def measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = Counter(x for x in text.split("\n") if x.encode().split())
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
        sum(lines.values()) - len(lines), sum(lines.values()), len(inside),
    )


def test_measures(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]
    got = docs.select("doc_id", *[rules.text_measures(F.col("text"))[n].alias(n) for n in names]).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: measures(t) for i, t in enumerate(TEXTS)}


def test_verdict_is_that_of_all_rules(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string")
    standard = rules.standard_rules(rules.text_measures(F.col("text")))
    got = rules.judge_quality(docs, standard)
    assert got.columns == ["doc_id", "text", "kept"]
    assert [r["doc_id"] for r in got.where("kept").collect()] == [11, 13]
    assert rules.judge_quality(docs.limit(0), standard).count() == 0


def test_rules_run_by_rejections_per_second(spark):
    docs = spark.range(1000).select("id")
    ordered = rules.order_rules(docs, {"none": F.lit(False), "most": F.col("id") > 10, "unknown": F.lit(None).cast("boolean")}, fraction=1.0)
    assert ordered == ["most", "none", "unknown"]
