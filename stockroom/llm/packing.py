"""Packing token pieces into training sequences by minimum bin slack.

How pieces fit together depends only on their lengths, of which there are at most as many as a
sequence has tokens. So the packing works on the counts per length: each step takes the longest
length left and finds, by a bitset subset-sum over the others, the combination that fills the
sequence best, then uses that combination as often as the counts allow. Spark numbers the pieces of
each length and every piece reads its sequence and offset off that plan; no piece is moved or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names
from stockroom.llm.tokens import add_ids
from stockroom.session import materialize, ship_package

# Up to this many rows of (input partition, length, count), about 50 MB, are sent to every executor.
BROADCAST_ROWS = 2_000_000


class Combination(NamedTuple):
    times: int
    lengths: dict[int, int]  # length: how many pieces of it a sequence holds


def fullest(room: int, counts: Mapping[int, int]) -> dict[int, int]:
    """The available lengths whose sum comes closest to `room` without passing it."""
    reach, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left, size = min(counts[length], room // length), 1
        while left:
            size = min(size, left)
            left -= size
            steps.append((length, size, reach))
            reach |= (reach << (length * size)) & within
            size *= 2
        if reach >> room:
            break
    best, chosen = reach.bit_length() - 1, {}
    for length, size, before in reversed(steps):
        if not before >> best & 1:
            best -= length * size
            chosen[length] = chosen.get(length, 0) + size
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Combination]:
    """Combinations that use up all pieces: fullest sequences first around the longest piece left."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        longest = max(left)
        others = {n: c - (n == longest) for n, c in left.items()}
        use = fullest(capacity - longest, others)
        use[longest] = use.get(longest, 0) + 1
        times = min(left[n] // k for n, k in use.items())
        plan.append(Combination(times, use))
        left = {n: c for n, c in ((n, c - times * use.get(n, 0)) for n, c in left.items()) if c}
    return plan


def cut_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """One row per piece of docs' ids: all pieces but the first are `capacity` long.

    Columns of docs stay, ids now being the piece's; piece, start and length are added.
    """
    kept = keep_names(docs, "ids", "piece", "start", "length")
    total = (F.length("ids") / 4).cast("int")
    last = F.floor((total - 1) / capacity).cast("int")

    def cut(piece: Column) -> Column:
        end = total - (last - piece) * capacity
        start = F.greatest(end - capacity, F.lit(0))
        own = F.substr("ids", start * 4 + 1, (end - start) * 4)
        return F.struct(piece.alias("piece"), start.cast("long").alias("start"), (end - start).cast("long").alias("length"), own.alias("ids"))

    return docs.select(*kept, F.explode(F.transform(F.sequence(F.lit(0), last), cut)).alias("_piece")).select(*kept, "_piece.*")


def _count_up(capacity: int):
    """A column function numbering equal lengths of one input partition from 0."""

    def number(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for lengths in batches:
            yield seen[lengths] + lengths.groupby(lengths).cumcount()
            seen += np.bincount(lengths, minlength=capacity + 1)

    return F.pandas_udf(number, "long")


def _place(plan: list[Combination]):
    """A column function from (length, number) to the piece's sequence and offset."""
    rows, used, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length, each in lengths.items():
            first = used.get(length, 0)
            rows.append(((length << 44) + first, first, sequence, each, offset))
            used[length] = first + times * each
            offset += length * each
        sequence += times
    keys, firsts, sequences, eachs, offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T

    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        n, i = lengths.to_numpy(), numbers.to_numpy()
        at = np.searchsorted(keys, (n << 44) + i, side="right") - 1
        turn, slot = np.divmod(i - firsts[at], eachs[at])
        return pd.DataFrame({"sequence_id": sequences[at] + turn, "offset": offsets[at] + slot * n})

    return F.pandas_udf(place, "sequence_id long, offset long")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its sequence and place so that few sequences of `capacity` tokens are needed.

    pieces needs length, 1 to capacity; its rows and columns stay, and sequence_id and offset are
    added (replacing columns of these names). Sequences have no gaps.
    """
    ship_package(pieces.sparkSession)
    kept = keep_names(pieces, "sequence_id", "offset")
    rows = materialize(
        pieces.select(
            F.struct(*kept).alias("piece"), "length", F.spark_partition_id().alias("part"),
            _count_up(capacity)("length").alias("number"),
        )
    )
    held = rows.groupBy("part", "length").agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy("length").orderBy("part")) - F.col("held")
    held = materialize(held.withColumn("before", before))
    counts = {r["length"]: r["held"] for r in held.groupBy("length").agg(F.sum("held").alias("held")).collect()}
    if held.count() <= BROADCAST_ROWS:
        held = F.broadcast(held)
    numbered = rows.join(held, ["part", "length"])
    placed = numbered.withColumn("at", _place(plan_sequences(counts, capacity))("length", F.col("number") + F.col("before")))
    return placed.select("piece.*", "at.sequence_id", "at.offset")


def pack_documents(docs: DataFrame, rank_file: str, capacity: int) -> DataFrame:
    """Tokenise docs (column text), cut long ones and pack all: one row per piece, with its ids, without the text.

    Null and empty texts are a lone end id. See cut_pieces and pack_pieces for the columns.
    """
    return pack_pieces(cut_pieces(add_ids(docs, rank_file).drop("text"), capacity), capacity)
