"""Personal data: certain spans against Python's regular expressions, and what the trees add.

All addresses and numbers here are made up for the tests.
"""

import re

from pyspark.sql import functions as F

from stockroom.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "no data", "a@b.c_d@e.f x@y a@b..c @a.b é.ü@x.de.", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3 0001.002.3.4 255.255.255.255x",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 5500  0000", "+1 (527) 555-9774 +1 +12 34 + 5 +4930123456789012345",
    "\x01\x02 me@here.org\x01 $1 \\ 10.0.0.1", "ünï 😀 a@b.co 😀 10.1.1.1", "1" * 30000, "a." * 20000, "a" * 50000 + "@", "+1" + "(" * 5000 + "2",
    "9" * 400 + ".1.1.1", "x@" + "a" * 20000 + ".com",
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    checks = {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
    }
    return checks[kind]()


def spans(text):
    return sorted((m.start(), n, m.end()) for n, (k, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_certain_spans_and_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = pii.find_personal_data(docs).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["strict"]] for r in got} == {i: spans(t) for i, t in enumerate(TEXTS)}
    assert all(set(r["strict"]) <= set(r["spans"]) for r in got)
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def test_trees_add_broken_numbers_and_leave_plain_ones(spark):
    rows = [f"call +1 ({200 + i}) 555-{1000 + i} or write to u{i}@mail.example.com" for i in range(60)]
    rows += [f"in {1900 + i} we sold {i}000 parts, {i},{i}00,100 in all, order 88{i:06d}" for i in range(60)]
    odd = ["call +1### (527)*** 555-9774$$$ now", "in 2019 and 2020, 1234567 people"]
    docs = spark.createDataFrame(list(enumerate(odd + rows)), "doc_id long, text string")
    found = {r["doc_id"]: [odd[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]] for r in pii.find_personal_data(docs).where("doc_id < 2").collect()}
    assert found == {0: ["+1### (527)*** 555-9774"], 1: []}


def test_numbers_next_to_others_are_found_and_redacted(spark):
    rows = [f"call +1 ({200 + i}) 555-{1000 + i} or pay by 4111 1111 1111 1111, from 10.0.0.{i}" for i in range(60)]
    rows += [f"in {1900 + i} we sold {i}000 parts, {i},{i}00,100 in all, order 88{i:06d}" for i in range(60)]
    odd = [
        "cards 4111 1111 1111 1111 5500 0000 0000 0004 end", "number 20231 4111 1111 1111 1111 end",
        "+1 (527) 555-9774 10.1.2.3 end", "10.1.2.3 +1 (527) 555-9774 end",
    ]
    docs = spark.createDataFrame(list(enumerate(odd + rows)), "doc_id long, text string")
    clean = [r["text"] for r in pii.redact(docs).where("doc_id < 4").orderBy("doc_id").collect()]
    assert clean == ["cards [card] [card] end", "number 20231 [card] end", "[phone] [ip] end", "[ip] [phone] end"]


def test_redaction(spark):
    text = "é a@b.com, 10.0.0.1 and 4111 1111 1111 1111."
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, doc_id long")
    assert [tuple(r) for r in pii.redact(docs).orderBy("doc_id").collect()] == [("é [email], [ip] and [card].", 1), (None, 2), ("", 3)]
    assert pii.redact(docs.select(F.col("text"), F.col("doc_id"))).columns == ["text", "doc_id"]
