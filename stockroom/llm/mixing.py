"""Mixing sources to target weights with nested hash thresholds, without sorting any document.

Every document has a fixed pseudo-random point. A source's share is the documents whose point lies
below a threshold, so a smaller share is always part of a larger one. The threshold comes from a
histogram of words by (source, leading bits of the point); only the bucket where the budget runs
out is split further, until it holds a single point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names, words
from stockroom.session import materialize

POINT_BITS = 63
LEVEL_BITS = 9


def source_totals(docs: DataFrame) -> DataFrame:
    """source and source_size, the words of all its documents; documents without a source form one."""
    return docs.groupBy("source").agg(F.sum(word_count()).alias("source_size"))


def word_count() -> Column:
    """Words of the text; 0 for a null text."""
    return F.size(words(F.col("text"))).cast("long")


def cycled_weights(totals: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Weights dealt in turn to the sources in code-point order, the missing source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    turn = F.array(*[F.lit(float(w)) for w in cycle])
    return totals.withColumn("weight", F.get(turn, (place - 1) % len(cycle)))


def fill_targets(totals: DataFrame, share: float, most: int) -> DataFrame:
    """Split `share` times all words by weight, no source above `most` times its own words.

    What a full source can't take goes to the others by weight. Sources fill up in the order of
    source_size / weight. Were exactly the sources before this one full, `level` words per weight
    would be left for the rest; the true level is the highest of these.
    """
    cap = F.col("source_size") * float(most)
    before = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    everything = Window.partitionBy(F.lit(1))
    words_left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        totals.withColumn("level", words_left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", "weight", F.least(cap, F.col("level") * F.col("weight")).alias("target"))
    )


def _point() -> Column:
    """The document's fixed place in [0, 2^63), from its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def _thresholds(points: DataFrame, budgets: DataFrame) -> DataFrame:
    """source and limit: the documents with a point below it hold about `budget` words.

    Documents with the very same id and text share a point and are taken or left together.
    """
    state = budgets.select("source", F.lit(0).cast("long").alias("prefix"), F.col("budget").alias("left"))
    for level in range(1, POINT_BITS // LEVEL_BITS + 1):
        shift = POINT_BITS - LEVEL_BITS * level
        s = state.alias("s")
        inside = points.join(
            s,
            F.col("s.source").eqNullSafe(points["source"])
            & (F.shiftright(points["point"], shift + LEVEL_BITS) == F.col("s.prefix")),
        )
        buckets = inside.groupBy(F.col("s.source"), "left", F.shiftright("point", shift).alias("prefix")).agg(
            F.sum("size").alias("held"), F.min("point").alias("lowest"), F.max("point").alias("highest")
        )
        upto = F.sum("held").over(Window.partitionBy("source").orderBy("prefix"))
        state = materialize(
            buckets.withColumn("upto", upto)
            .where((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("held") <= F.col("left")))
            .select("source", "prefix", (F.col("left") - F.col("upto") + F.col("held")).alias("left"), "held", "lowest", "highest")
        )
        if state.where("lowest < highest").isEmpty():
            break
    taken = (F.col("left") * 2 >= F.col("held")).cast("long")
    return state.select("source", (F.col("lowest") + taken).alias("limit"))


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How often the mix takes each document so that every source comes near its target words.

    docs needs doc_id, text and source; targets has source, source_size and target. All input
    columns stay, and size, source_size, target and copies are added (replacing columns of these
    names). A source wanted 1.4 times is taken whole once and by its threshold again. A null text
    has size 0; a source without words has target 0 and copies 0. Equal runs give equal mixes.
    """
    kept = keep_names(docs, "size", "source_size", "target", "copies")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = materialize(targets.select("source", "source_size", "target", F.floor(ratio).alias("whole")))
    points = materialize(docs.select("source", word_count().alias("size"), _point().alias("point")).where("size > 0"))
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    limits = _thresholds(points, budgets)
    plan = materialize(
        targets.alias("t")
        .join(limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
        .select(F.struct("t.source", "source_size", "target", "whole", F.coalesce("limit", F.lit(0)).alias("limit")).alias("plan"))
    )
    rows = docs.select(*kept, word_count().alias("size"), F.struct(_point().alias("point")).alias("_at"))
    return rows.join(plan, rows["source"].eqNullSafe(F.col("plan.source")), "left").select(
        *[rows[c] for c in kept],
        rows["size"],
        "plan.source_size",
        "plan.target",
        (F.col("plan.whole") + (F.col("_at.point") < F.col("plan.limit")).cast("long")).alias("copies"),
    )


def standard_targets(docs: DataFrame) -> DataFrame:
    """The house mix: one and a half times the corpus, weights 3, 1 and 2 in turn, no source more than twice."""
    return fill_targets(cycled_weights(source_totals(docs), (3, 1, 2)), share=1.5, most=2)
