"""Secret spans against a plain reading of the formats. All credentials here are made up for the test."""

import random
import re

from stockroom.llm import secrets

KEY = "q7Rt2LmX9vBz4KpW8sYd"


def spans(text, certain=None):
    return [(s["kind"], text[s["start"] : s["end"]]) for s in secrets.spans_of(text) if certain in (None, s["certain"])]


def plain_spans(text):
    """Certain spans, reading every match of the wide patterns and dropping those too short."""
    words = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ["password", "passwd", "secret", "token", "api_?key"])
    found = [("assign", *m.span()) for m in re.finditer(rf"({words})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_certain_formats_same_as_plain_reading(spark):
    draw = random.Random(1)
    bits = ["token", "Secret", "API_KEY", "paſſword", "=", ":", " ", "'", '"', "abc", "AKIA", "A1B2" * 4, "0a1b2c3d" * 3, "é", "\n", "x", "f" * 23]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randrange(40))) for _ in range(3000)] + [None, ""]
    df = spark.createDataFrame([(n, t, "old") for n, t in enumerate(texts)], "doc_id int, text string, Spans string")
    rows = secrets.find_secrets(df).collect()
    assert len(rows) == len(texts)
    some = 0
    for r in rows:
        expected = plain_spans(r["text"] or "")
        some += len(expected)
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["certain"]] == expected
    assert some > 1000


def test_weak_parts_count_only_together():
    assert spans(f"see {KEY} there") == []
    assert spans("login: maria\nsome words") == []
    assert spans("https://files.example.com/a") == []
    assert spans(f"login: maria\nkey {KEY}") == [("identifier", "maria"), ("random", KEY)]
    assert spans(f"https://files.example.com {KEY}") == [("endpoint", "files.example.com"), ("random", KEY)]
    assert spans("user = maria password = hunter22") == [("identifier", "maria"), ("assign", "password = hunter22")]
    assert spans("login: maria host: db.example.com") == []


def test_links_stay_within_reach_and_scope():
    assert spans(f"login: maria\n \n{KEY}") == []
    assert spans(f"login: maria{' la' * 120} {KEY}") == []
    assert spans(f"{KEY}\n\nlogin: maria") == []


def test_long_texts_take_linear_time():
    from time import process_time

    def seconds(n):
        text = f"login: maria host: db.example.com {KEY} token: {'z' * 9}\n" * n + "token" + " " * n + "a" * n
        start = process_time()
        assert len(spans(text)) == 4 * n + 1
        return process_time() - start

    seconds(2000)
    assert seconds(40_000) < 5 * seconds(20_000) + 0.5


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "text string")).collect() == []
