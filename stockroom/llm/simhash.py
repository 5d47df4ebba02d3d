"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints at distance r or less share a value at distance r/2 from both. So every
distinct fingerprint emits all values within half the radius, a shuffle brings equal values
together, and each meeting gives a link. No pair of a group of copies is ever spelled out: copies
share one fingerprint, and a value's fingerprints link to one of them, not to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names, send_texts
from stockroom.session import materialize

BITS = 64


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included.

    A-Z count as a-z, words end at ASCII white space, a shingle hashes to its XXH64 with seed 42.
    A bit is set if more than half the hashes have it. Shorter texts are one shingle; none gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams], dtype=">u8")
    held = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, BITS)
        held += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * held > len(hashes)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """docs with column fingerprint, the signed 64-bit SimHash of its text."""
    send_texts(docs.sparkSession)

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", F.pandas_udf(prints, "long")("text"))


def _ball(radius: int) -> list[int]:
    """Signed masks of all changes of up to `radius` bits, no change first."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b), a > b, between distinct fingerprints that connect all within `distance` bits.

    At each shared value the fingerprints link to the nearest and smallest one there. For an odd
    distance one side of a meeting lies a bit further out, so only meetings with a near side count.
    Every link is checked against the distance.
    """
    masks = F.explode(F.lit(_ball((distance + 1) // 2)))
    at = prints.select(F.col("fingerprint").alias("own"), masks.alias("mask")).select(
        "own", (F.bit_count("mask") > distance // 2).alias("outer"), F.col("own").bitwiseXOR(F.col("mask")).alias("value")
    )
    hub = F.first(F.struct("outer", "own")).over(Window.partitionBy("value").orderBy("outer", "own"))
    met = at.select("own", hub.alias("hub")).where("own != hub.own and not hub.outer")
    close = F.bit_count(F.col("own").bitwiseXOR(F.col("hub.own"))) <= distance
    return met.where(close).select(
        F.greatest("own", "hub.own").alias("a"), F.least("own", "hub.own").alias("b")
    ).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), a > b: root is the least node reachable.

    Each round first links every node's larger neighbours to its smallest one, then the node and
    its smaller neighbours to that. Both keep what is connected; the links end as stars, after a
    number of rounds that grows with the logarithm of the longest chain.
    """
    edges = materialize(edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("low"))
        narrow = wide.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(narrow.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, carry: Sequence[str] | None = None
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `distance` bits.

    docs needs doc_id and text. Every row stays, with the columns in `carry` (all if None); added, in place of columns of these
    names, are fingerprint, component_id (the smallest doc_id of the group; null if all its ids
    are) and first (true for one row of each group: the smallest doc_id's, one of them if it
    repeats). Null and empty texts have fingerprint 0 and so form a group with each other.
    """
    kept = [c for c in keep_names(docs, "fingerprint", "component_id", "first") if carry is None or c in carry]
    source = docs.select(F.struct(*kept).alias("doc"), "doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = materialize(add_fingerprints(source, shingle).drop("text"))
    leader = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    prints = materialize(rows.groupBy("fingerprint").agg(leader.alias("leader")))
    roots = components(links(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = rooted.groupBy("root").agg(F.min("leader").alias("first_row"))
    group = rooted.join(leaders, "root").select("fingerprint", "first_row")
    return rows.join(group, "fingerprint").select(
        *[F.col("doc")[c].alias(c) for c in kept],
        "fingerprint",
        F.col("first_row.doc_id").alias("component_id"),
        (F.col("row") == F.col("first_row.row")).alias("first"),
    )


def hex_digits(fingerprint: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
