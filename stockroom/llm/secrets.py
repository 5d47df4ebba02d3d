"""Secrets in texts: certain formats, and parts of credentials that only count together.

An access identifier, a secret and an endpoint are weak signs alone: a login, a random-looking string, an
address. Such candidates are reported only when a part they go with lies within reach in the same scope, a
run of lines without a blank one between them. Parts are linked by an interval join over their places,
sorted once per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names, send_texts

# Certain formats, with the least length of what has to be long: a group of the match, or all of it.
FORMATS = {
    "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
# Weak candidates, the part itself in group 1.
CANDIDATES = {
    "identifier": r"(?<![A-Za-z0-9])(?ai:client_?id|account_?id|access_?key_?id|user_?name|user|login)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9@._-]{3,})",
    "random": r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_-]{20,}={0,2})(?![A-Za-z0-9+/_=-])",
    "endpoint": r"(?ai:(?:https?|ftps?|amqps?|mysql|postgres(?:ql)?|mongodb|redis)://|(?<![a-z0-9])(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9.-]+\.[A-Za-z0-9.-]+(?::[0-9]+)?)",
}
KINDS = [*FORMATS, *CANDIDATES]
PART = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "random": "secret", "endpoint": "endpoint"}
GOES_WITH = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
REACH = 300  # characters between linked parts
SPANS = "array<struct<kind:string,start:int,end:int,certain:boolean>>"

PATTERNS = {kind: re.compile(pattern) for kind, (pattern, _, _) in FORMATS.items()}
WEAK = {kind: re.compile(pattern) for kind, pattern in CANDIDATES.items()}
SCOPE_END = re.compile(r"\n[ \t\r]*\n")


def looks_random(value: str) -> bool:
    """Small and capital letters and digits, often in turn, as in generated keys but not in paths or names."""
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "" for c in value]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return {"d", "u", "l"} <= set(kinds) and 4 * changes >= len(value) and 2 * len(set(value)) >= min(len(value), 40)


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """All leftmost matches of the certain formats that are long enough."""
    found = []
    for kind, (_, group, least) in FORMATS.items():
        found += [(kind, *m.span()) for m in PATTERNS[kind].finditer(text) if len(m[group]) >= least]
    return found


def weak_spans(text: str, certain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Candidates that don't touch a certain span."""
    found = [(kind, *m.span(1)) for kind, p in WEAK.items() for m in p.finditer(text) if kind != "random" or looks_random(m[1])]
    if not found or not certain:
        return found
    # certain spans may overlap each other, so each start is paired with the furthest end up to there
    starts, ends = np.array(sorted((s, e) for _, s, e in certain)).T
    before = np.searchsorted(starts, [e for _, _, e in found]) - 1
    furthest = np.maximum.accumulate(ends)
    return [c for c, n in zip(found, before) if n < 0 or furthest[n] <= c[1]]


def linked(text: str, certain: list[tuple[str, int, int]], weak: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The candidates that have a part they go with in reach, by joining the intervals of both."""
    if not weak:
        return []
    breaks = np.array([m.start() for m in SCOPE_END.finditer(text)])
    parts: dict[str, list[tuple[int, int]]] = {"identifier": [], "secret": [], "endpoint": []}
    for kind, start, end in certain + weak:
        parts[PART[kind]].append((start, end))
    sides = {}
    for part, places in parts.items():
        if places:
            starts, ends = np.array(sorted(places)).T
            sides[part] = starts, np.maximum.accumulate(ends)
    kept = []
    for kind, start, end in weak:
        scope = np.searchsorted(breaks, start)
        low = max(start - REACH, breaks[scope - 1] if scope else 0)
        high = min(end + REACH, breaks[scope] if scope < len(breaks) else len(text))
        for part in GOES_WITH[PART[kind]]:
            if part in sides:
                starts, furthest = sides[part]
                n = np.searchsorted(starts, high) - 1  # the last part to start before the interval ends
                if n >= 0 and furthest[n] > low:
                    kept.append((kind, start, end))
                    break
    return kept


def spans_of(text: str) -> list[dict]:
    certain = certain_spans(text)
    found = [(*c, True) for c in certain] + [(*c, False) for c in linked(text, certain, weak_spans(text, certain))]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [{"kind": k, "start": s, "end": e, "certain": sure} for k, s, e, sure in found]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add spans, the secrets of each text by start and kind: kind, start, end (code points), certain.

    docs needs text; null texts are empty and have no spans. A column named spans is replaced.
    """
    send_texts(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([spans_of(t or "") for t in texts])

    return docs.select(*keep_names(docs, "spans"), scan("text").alias("spans"))
