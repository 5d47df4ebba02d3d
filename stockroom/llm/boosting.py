"""Gradient-boosted trees over a table of counted feature combinations, scored as SQL expressions.

Spark counts how often each combination of small whole-number features occurs with either label;
that table is bounded by the features' ranges, so trees fitted to it have seen every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    feature: str
    above: int
    low: Split | float
    high: Split | float

    def value(self, features) -> float:
        side = self.high if features[self.feature] > self.above else self.low
        return side.value(features) if isinstance(side, Split) else side

    def expression(self, feature: Callable[[str], Column]) -> Column:
        side = [x.expression(feature) if isinstance(x, Split) else F.lit(x) for x in (self.high, self.low)]
        return F.when(feature(self.feature) > self.above, side[0]).otherwise(side[1])


def _leaf(rows: list[tuple], rate: float) -> float:
    slope, curve = sum(r[1] for r in rows), sum(r[2] for r in rows)
    return rate * slope / (curve + 1.0)


def _grow(rows: list[tuple], names: Sequence[str], depth: int, rate: float) -> Split | float:
    """The tree of best gain; rows hold (features, gradient, curvature)."""
    gain = lambda part: sum(r[1] for r in part) ** 2 / (sum(r[2] for r in part) + 1.0)
    best, whole = (1e-6, "", 0), gain(rows)
    for name in names if depth else ():
        for above in sorted({r[0][name] for r in rows})[:-1]:
            low, high = [r for r in rows if r[0][name] <= above], [r for r in rows if r[0][name] > above]
            best = max(best, (gain(low) + gain(high) - whole, name, above))
    if not best[1]:
        return _leaf(rows, rate)
    _, name, above = best
    sides = ([r for r in rows if r[0][name] <= above], [r for r in rows if r[0][name] > above])
    return Split(name, above, *(_grow(side, names, depth - 1, rate) for side in sides))


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Split | float]
    threshold: float  # raw score from which a candidate is accepted

    def score(self, features) -> float:
        return sum(t.value(features) if isinstance(t, Split) else t for t in self.trees)

    def expression(self, feature: Callable[[str], Column]) -> Column:
        total = F.lit(0.0)
        for tree in self.trees:
            total = total + (tree.expression(feature) if isinstance(tree, Split) else F.lit(tree))
        return total


def fit(counted: list, names: Sequence[str], precision: float, trees: int = 12, depth: int = 3, rate: float = 0.5) -> BoostedTrees:
    """Fit to rows with the named features and the counts `yes` and `no`.

    The threshold is the lowest score from which on at least `precision` of the rows are yes. With
    no such score nothing is accepted.
    """
    model, score = BoostedTrees([], math.inf), [0.0] * len(counted)
    for _ in range(trees if counted else 0):
        rows = []
        for row, s in zip(counted, score):
            p, n = 1 / (1 + math.exp(-s)), row["yes"] + row["no"]
            rows.append((row, row["yes"] - n * p, n * p * (1 - p)))
        model.trees.append(_grow(rows, names, depth, rate))
        score = [model.score(row) for row in counted]
    yes = no = 0
    threshold = math.inf
    for level in sorted(set(score), reverse=True):
        yes += sum(r["yes"] for r, s in zip(counted, score) if s == level)
        no += sum(r["no"] for r, s in zip(counted, score) if s == level)
        if yes >= precision * (yes + no):
            threshold = level
    return BoostedTrees(model.trees, threshold - 1e-9)
