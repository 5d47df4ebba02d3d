"""Finding and redacting personal data: e-mail and IP addresses, card and phone numbers.

Strict formats give certain spans. Wide generators also propose every run that might be such data,
and for each kind its format allows, so candidates overlap. Boosted trees learn from the strict spans what
format and context each kind has; candidates above a threshold set for precision are added. That
finds, say, phone numbers broken up by stray symbols, and numbers that stand next to others.
Everything is column arithmetic in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.boosting import BoostedTrees, fit
from stockroom.llm.common import keep_names, let

# Strict formats. A run of characters is entered only at its start or after the previous match, and
# never given back, so that long runs cost linear time and no stack.
NAME = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:(?<!{NAME})|\G){NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(FORMATS)
# Wide generators: anything with an @, and digits with up to six other signs, but no letter, between them.
AROUND_AT = r"(?:(?<![^\s@])|\G)[^\s@]++\x20?@\x20?[^\s@]++"
DIGITS = r"\+?\(?[0-9](?:[^0-9\p{L}\n]{0,6}+[0-9])++"
# One group of digits in such a run, with the signs up to the next group.
GROUP = r"\+?\(?[0-9]++(?:(?!\+?\(?[0-9])[^0-9])*+"
MOST_DIGITS = 19  # no kind has more

OPEN, CLOSE = "\x01", "\x02"
SPAN = "array<struct<start:int,end:int,value:string>>"
FEATURES = ["digits", "groups", "dots", "plus", "brackets", "checksum", "after_letter", "word_like"]


def find(text: Column, pattern: str) -> Column:
    """All leftmost matches of a pattern in a text: start, end (code points, exclusive) and value."""
    parts = F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), OPEN)

    def step(found: Column, part: Column) -> Column:
        value = F.substring_index(part, CLOSE, 1)
        span = F.struct(found["at"].alias("start"), (found["at"] + F.length(value)).alias("end"), value.alias("value"))
        return F.struct((found["at"] + F.length(part) - 1).alias("at"), F.array_append(found["spans"], span).alias("spans"))

    def walk(pieces: Column) -> Column:
        start = F.struct(F.length(F.get(pieces, F.lit(0))).alias("at"), F.array().cast(SPAN).alias("spans"))
        return F.aggregate(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), start, step, lambda found: found["spans"])

    return let(parts, walk)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_checksum(digits: Column) -> Column:
    """Luhn's rule: from the right, every second digit doubled and its digits summed."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    odd = lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(F.transform(figures, odd), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """What a strict match must fulfil besides its format."""
    digits = digits_of(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(F.right(part, F.lit(9)).try_cast("int"), F.lit(0)) <= 255
        )
    if kind == "card":
        return F.length(digits).between(14, 19) & passes_checksum(digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _if_any(text: Column, spans: Column, fields: str) -> Column:
    """The spans, searched for only where a text has a digit or an @: all kinds need one."""
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array().cast(f"array<struct<{fields}>>"))


def strict_spans(text: Column) -> Column:
    """All certain spans as an array of (start, kind number, end), in that order."""
    found = [
        F.transform(
            F.filter(find(text, FORMATS[kind]), lambda s: is_valid(kind, s["value"])),
            lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("kind"), s["end"].alias("end")),
        )
        for n, kind in enumerate(KINDS)
    ]
    return _if_any(text, F.sort_array(F.concat(*found)), "start:int,kind:int,end:int")


def parts_of(run: Column) -> Column:
    """The stretches of a run of digits, from any group to any later one, that are long enough for some kind."""

    def cut(groups: Column, values: Column) -> Column:
        def from_group(first: Column, i: Column) -> Column:
            start, most = run["start"] + first["start"], F.least(F.size(values) - i, F.lit(MOST_DIGITS))
            texts = F.transform(F.sequence(F.lit(1), most), lambda n: F.array_join(F.slice(values, i + 1, n), ""))
            texts = F.transform(texts, lambda value: F.regexp_replace(value, "[^0-9]+$", ""))
            return F.transform(
                F.filter(texts, lambda value: F.length(digits_of(value)).between(10, MOST_DIGITS) | value.rlike(r"^[^.]*+(?:\.[^.]*+){3}$")),
                lambda value: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")),
            )

        return F.flatten(F.transform(groups, from_group))

    return let(find(run["value"], GROUP), lambda groups: let(groups["value"], lambda values: cut(groups, values)))


def candidates(text: Column, parts: bool = False) -> Column:
    """Every run the wide generators propose, with its features, all small whole numbers.

    With `parts`, the stretches of each run of digits take its place: a run may hold several numbers.
    """

    def described(span: Column) -> Column:
        value, digits = span["value"], digits_of(span["value"])
        count = lambda pattern, most: F.least(F.length(value) - F.length(F.regexp_replace(value, pattern, "")), F.lit(most))
        before = F.substr(text, span["start"], F.when(span["start"] > 0, F.lit(1)).otherwise(F.lit(0)))
        features = {
            "digits": F.least(F.length(digits), F.lit(20)),
            "groups": F.least(F.size(F.split(F.regexp_replace(value, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")), F.lit(7)),
            "dots": count(r"\.", 4),
            "plus": value.startswith("+").cast("int"),
            "brackets": count("[()]", 2),
            "checksum": passes_checksum(digits).cast("int"),
            "after_letter": before.rlike(r"\p{L}").cast("int"),
            "word_like": count(r"\p{L}", 1) + F.when(value.contains("@"), 2).otherwise(0),
        }
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), *[f.alias(n) for n, f in features.items()])

    numbers = F.filter(find(text, DIGITS), lambda s: F.length(s["value"]) >= 7)
    runs = F.concat(find(text, AROUND_AT), F.flatten(F.transform(numbers, parts_of)) if parts else numbers)
    return _if_any(text, F.transform(runs, described), ",".join(f"{f}:int" for f in ["start", "end", *FEATURES]))


def could_be(kind: str, f):
    """Whether a candidate's features allow the kind at all; works on columns and on plain numbers."""
    if kind == "email":
        return (f["word_like"] == 3) & (f["dots"] >= 1)
    if kind == "ip":
        return (f["groups"] == 4) & (f["dots"] == 3) & (f["digits"] <= 12)
    if kind == "card":
        return (f["digits"] >= 14) & (f["digits"] <= 19) & (f["checksum"] == 1)
    return (f["digits"] >= 10) & (f["digits"] <= 15)


def _clean(text: Column) -> Column:
    """The text with the two marking characters replaced, code point by code point; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), OPEN + CLOSE, "\x03\x03")


def _meets(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _outermost(spans: Column) -> Column:
    """Spans (start, kind, end) without those that lie within another."""

    def step(kept: Column, span: Column) -> Column:
        inside = span["end"] <= F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(-1))
        return F.when(inside, kept).otherwise(F.array_append(kept, span))

    by_place = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    return F.aggregate(by_place, F.array().cast("array<struct<start:int,kind:int,end:int>>"), step)


def learn_formats(docs: DataFrame, precision: float = 0.99) -> dict[str, BoostedTrees]:
    """Trees per kind, fitted to the candidates of all documents.

    A candidate is a yes for the kind of a certain span it covers, and a no if its format can't be
    of that kind or it covers another one. What could be of the kind but isn't certain is left to
    the trees. Only the counts per feature combination, bounded by the features' ranges, reach the
    driver.
    """
    text = docs.select(_clean(F.col("text")).alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = text.select(strict_spans(F.col("text")).alias("strict"), candidates(F.col("text")).alias("runs"))
    runs = found.select("strict", F.explode("runs").alias("run"))
    kinds = runs.select("run", F.transform(F.filter("strict", lambda s: _meets(s, F.col("run"))), lambda s: s["kind"]).alias("kinds"))
    covers = [F.count_if(F.array_contains("kinds", n)).alias(kind) for n, kind in enumerate(KINDS)]
    free = F.count_if(F.size("kinds") == 0).alias("free")
    counted = kinds.groupBy(*[F.col("run")[f].alias(f) for f in FEATURES]).agg(F.count("*").alias("n"), free, *covers)
    rows = [r.asDict() for r in counted.collect()]
    unsure = lambda r, kind: r["free"] if could_be(kind, r) else 0
    return {k: fit([{**r, "yes": r[k], "no": r["n"] - r[k] - unsure(r, k)} for r in rows], FEATURES, precision) for k in KINDS}


def find_personal_data(docs: DataFrame, models: dict[str, BoostedTrees] | None = None) -> DataFrame:
    """docs with `strict` and `spans`: arrays of (start, kind, end), kind being a place in KINDS.

    spans holds the strict ones and the accepted candidates that touch none of them, by start and
    kind; of candidates within each other the longest stays, others may overlap; positions count code points, ends are exclusive. Null and empty texts have no spans. The
    two columns replace others of these names. Models are learnt from docs unless given.
    """
    models = models or learn_formats(docs)
    kept = keep_names(docs, "strict", "spans")
    found = docs.select(F.struct(*kept).alias("doc"), _clean(F.col("text")).alias("clean")).withColumn("strict", strict_spans(F.col("clean")))

    def judged(run: Column) -> Column:
        over = lambda k: models[k].expression(lambda f: run[f]) - F.lit(min(models[k].threshold, 1e9))
        scores = [F.when(could_be(k, run), over(k)).otherwise(-1.0) for k in KINDS]
        ranked = F.array_max(F.array(*[F.struct(s.alias("over"), F.lit(n).alias("kind")) for n, s in enumerate(scores)]))
        return F.struct(run["start"].alias("start"), ranked["kind"].alias("kind"), run["end"].alias("end"), ranked["over"].alias("over"))

    free = F.filter(candidates(F.col("clean"), parts=True), lambda run: ~F.exists("strict", lambda s: _meets(s, run)))
    more = F.transform(F.filter(F.transform(free, judged), lambda s: s["over"] >= 0), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return found.withColumn("spans", F.sort_array(F.concat("strict", _outermost(more)))).select("doc.*", "strict", "spans")


def redact(docs: DataFrame) -> DataFrame:
    """docs with every span of personal data in `text` replaced by its kind in brackets, like [email].

    Overlapping spans become one mark, that of the first. A null text stays null.
    """
    marks = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(done: Column, span: Column) -> Column:
        gap = F.substr(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] >= done["at"], F.get(marks, span["kind"])).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.array_append(done["parts"], F.concat(gap, mark)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(
        "spans", start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(F.col("text"), done["at"] + 1, F.length("text")))
    )
    found = find_personal_data(docs)
    return found.select(*[clean.alias(c) if c == "text" else c for c in docs.columns])
