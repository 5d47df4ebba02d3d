"""Heuristic quality rules, run as a cascade that stops at a document's first failure.

Each rule's cost and rejection rate are measured on a sample; the rules then run in the order of
rejections per second, so most bad documents never reach the costly rules. The order changes only
the running time: a document stays if it passes all of them.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import SPACE, keep_names, let, words
from stockroom.session import materialize

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(word_list: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Equal windows become neighbours when (hash, place) pairs are sorted, so the work grows with
    n log n; texts without any repeat skip the sort.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, i)["h"] == F.get(pairs, j)["h"], F.lit(False))
        hits = F.filter(pairs, lambda p, i: same(i, i + 1) | (F.when(i > 0, same(i, i - 1)).otherwise(False)))
        return let(F.sort_array(F.transform(hits, lambda p: p["i"])), covered)

    def of_windows(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(pairs, repeats))

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.when(F.size(hashes) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, of_windows))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), of_hashes)


def text_measures(text: Column) -> dict[str, Column]:
    """The measures the rules read, as expressions over a text; a null text counts as empty."""
    known = F.coalesce(text, F.lit(""))
    solid = F.regexp_replace(known, SPACE, "")
    repeated_lines = lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": (F.length(known) - F.length(F.regexp_replace(known, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(F.filter(F.split(known, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), repeated_lines).cast("long"),
        "n_lines": F.size(F.filter(F.split(known, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))).cast("long"),
        "n_repeat_words": repeated_words(words(text)),
    }


def standard_rules(m: Mapping[str, Column]) -> dict[str, Column]:
    """Name of each rule and when a document fails it, over measures given as columns or expressions."""
    return {
        "too_short": m["n_words"] < 10,
        "repeated_passages": m["n_repeat_words"] * 100 > m["n_words"] * 20,
        "word_length": (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 20),
        "symbols": m["n_symbols"] * 10 > m["n_words"] * 3,
        "repeated_lines": m["n_dup_lines"] * 10 > m["n_lines"] * 3,
    }


def order_rules(docs: DataFrame, rules: Mapping[str, Column], fraction: float = 0.005, seed: int = 7) -> list[str]:
    """Rule names by rejections per second on a sample, best first; equal ones by name."""
    sample = materialize(docs.sample(fraction=fraction, seed=seed))
    gain = {}
    for name, fails in rules.items():
        began = time.monotonic()
        rate = sample.agg(F.avg(F.coalesce(fails, F.lit(False)).cast("int"))).first()[0] or 0.0
        gain[name] = rate / (time.monotonic() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def judge_quality(docs: DataFrame, rules: Mapping[str, Column], order: Sequence[str] | None = None) -> DataFrame:
    """All rows and columns of docs, and `kept`: true if no rule fails (it replaces a column of that name).

    A rule that yields null doesn't fail the document. The order is measured on docs unless given.
    """
    kept = F.lit(True)
    for name in reversed(order or order_rules(docs, rules)):
        kept = F.when(rules[name], False).otherwise(kept)
    return docs.select(*keep_names(docs, "kept"), kept.alias("kept"))
