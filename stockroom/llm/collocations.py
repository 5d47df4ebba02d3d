"""Phrases whose words occur together more often than by chance, found by dynamic itemset counting.

Texts are dealt into shards that are scanned in a cycle. Single words are counted from the first scan
on; a longer phrase joins in as soon as both phrases that it has but for its last or its first word have
reached the least count, in whatever shard that happens, and is counted until it reaches the least count
itself or has met every text once. So all lengths are counted in the same scans. A last full cycle then
spells out the phrases found and gives their exact counts.

What the scans need to know of the phrases found so far is a table of fixed size: for each hash value
the scan after which a phrase with that hash reached the least count. While phrases are looked for, their
hashes stand for them. Hashes that several phrases share can only let a few more into the last cycle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.llm.common import send_texts
from stockroom.session import materialize

# Bytes of lower-cased text: signs that end a piece become line feeds, tabs become spaces.
PLAIN = bytes(
    10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b in (9, 32) else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
CELLS = 1 << 24
NEVER = 255  # in the table of reached phrases: none with this hash so far
CHUNK = 8_000_000  # characters counted at once
FOUND = "key long, joined int, n long"
SPELLED = "lang string, length int, phrase string, n long"


def word_ids(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of texts as numbers, -1 between pieces, and the words that the numbers stand for."""
    plain = "\n".join(texts).encode().translate(PLAIN).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([plain], pa.large_binary()), b" ").values.dictionary_encode()
    names, ids = found.dictionary, found.indices.to_numpy()
    spelled = names.to_pylist()
    number = np.arange(len(spelled))
    if b"\n" in spelled:
        number[spelled.index(b"\n")] = -1
    if b"" in spelled:
        ids = ids[ids != spelled.index(b"")]
    return number[ids], names.cast(pa.large_string())


def runs(ids: np.ndarray, names: list[str], lang: str, reached: np.ndarray, longest: int) -> Iterator[tuple]:
    """Per length the places where phrases start that may be frequent, their hashes, and the scans they joined in."""
    seeds = pd.util.hash_array(np.array(names, dtype=object), categorize=False) ^ np.uint64(crc32(lang.encode()) * 0x9E3779B1)
    at = np.flatnonzero(ids >= 0)
    word_hash = np.zeros(len(ids), np.uint64)
    word_hash[at] = seeds[ids[at]]
    hashes, joined = word_hash[at], np.zeros(len(at), np.uint8)
    for length in range(1, longest + 1):
        # a hash may have been reached, by another phrase, before this phrase joined in
        since = np.maximum(reached[cells(hashes)], joined)
        yield length, at, hashes, joined, since
        # a longer phrase needs this one and the one that starts a word later
        on = np.flatnonzero((since[:-1] != NEVER) & (since[1:] != NEVER) & (at[1:] == at[:-1] + 1))
        joined = np.maximum(since[on], since[on + 1])
        hashes = (hashes[on] ^ (hashes[on] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word_hash[at[on] + length]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        at = at[on]


def cells(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes in the table of reached phrases."""
    return (hashes >> np.uint64(40)).astype(np.int32)


def count_hashes(texts: list[str], lang: str, reached: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of phrases in their first cycle that haven't reached the least count."""
    ids, names = word_ids(texts)
    for _, _, hashes, joined, since in runs(ids, names.to_pylist(), lang, reached, longest - 1):
        for start in range(max(0, scan - shards + 1), scan + 1):
            keys, counts = np.unique(hashes[(since == NEVER) & (joined == start)], return_counts=True)
            columns = [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), start, np.int32)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "joined", "n"])


def spell_phrases(texts: list[str], lang: str, reached: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Exact counts of all phrases that may be frequent; the row of length 0 counts all words."""
    ids, names = word_ids(texts)

    def batch(length: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(np.full(len(counts), length, np.int32)), phrases.cast(pa.string()), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "length", "phrase", "n"])

    yield batch(0, pa.array([""]), np.array([np.count_nonzero(ids >= 0)]))
    for length, at, _, _, since in runs(ids, names.to_pylist(), lang, reached, longest):
        at = at if length == longest else at[since != NEVER]
        code = ids[at]
        for k in range(1, length):  # numbers for whole phrases, word by word
            code = np.unique(code, return_inverse=True)[1] * np.int64(len(names)) + ids[at + k]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        parts = [names.take(pa.array(ids[at[first] + k])) for k in range(length)]
        yield batch(length, pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), counts)


def over_texts(texts: DataFrame, table: Broadcast, count: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """count(texts, lang, reached) over large chunks of texts of one lang; table holds the packed reached phrases."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.frombuffer(decompress(table.value), np.uint8)
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}
        total = 0
        for rows in batches:
            for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                total += len(text)
                if total > CHUNK:
                    full = max(size, key=size.get)
                    total -= size.pop(full)
                    yield from count(waiting.pop(full), full, reached)
        for lang, left in waiting.items():
            yield from count(left, lang, reached)

    return texts.select("lang", "text").mapInArrow(scan, schema)


def newly_reached(found: DataFrame) -> np.ndarray:
    """The places of the phrases found in the table of reached ones, as bitmaps gathered by Spark."""
    cell = F.shiftrightunsigned("key", 40) + 1  # bucket b of Spark's bitmaps holds 32768 values from (b - 1) * 32768 + 1 on
    maps = found.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    marked = np.zeros(CELLS, bool)
    for row in maps.collect():  # at most CELLS / 32768 rows of 4 KB
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        start = (row["bucket"] - 1) * len(bits)
        marked[start : start + len(bits)] = bits
    return marked


def phrase_counts(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = 2) -> DataFrame:
    """How often each phrase of up to `longest` words occurs, per lang: lang, length, phrase, n.

    docs needs lang and text; null texts are empty, and texts without lang count as `und`. Words are split
    at spaces and tabs; no phrase reaches over a line end or one of `.,;:!?`. Phrases below the least count
    are left out; the phrase of length 0 counts all words. An empty table gives an empty result.
    Each scan reads docs anew, so write out a table first if it is costly to compute.
    """
    spark = docs.sparkSession
    send_texts(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shard = F.pmod(F.xxhash64("lang", "text"), F.lit(shards))  # each text stays in one shard, however often it is read
    pack = lambda: spark.sparkContext.broadcast(compress(reached.tobytes(), 1))

    reached, last, scan, waiting = np.full(CELLS, NEVER, np.uint8), 0, 0, None
    while scan < last + shards:
        table = pack()
        count = partial(count_hashes, scan=scan, shards=shards, longest=longest)
        seen = over_texts(texts.where(shard == scan % shards), table, count, FOUND)
        seen = (seen if waiting is None else seen.unionByName(waiting)).groupBy("key", "joined").agg(F.sum("n").alias("n"))
        # whatever has ended its cycle below the least count goes
        seen = materialize(seen.where((F.col("n") >= least) | (F.col("joined") + shards - 1 > scan)))
        table.destroy()
        waiting, scan = seen.where(F.col("n") < least), scan + 1
        new = newly_reached(seen.where(F.col("n") >= least)) & (reached == NEVER)
        if new.any():
            reached[new], last = scan, scan
    spelled = over_texts(texts, pack(), partial(spell_phrases, longest=longest), SPELLED)
    counts = spelled.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | (F.col("length") == 0))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, shards: int = 2, top: int = 2000) -> DataFrame:
    """Each lang's phrases of two words or more with the highest scores.

    A phrase that occurs a times is cut in two parts that occur l and r times among n words; its score is
    1000 * a * n / (l * r), rounded down, at the cut where that is lowest (the first such cut). Phrases that
    only occur within one longer phrase are left out. Ties go to the more frequent phrase, then by its bytes.
    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = materialize(phrase_counts(docs, least, longest, shards))
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = counts.where("length >= 2").select("lang", "length", "phrase", F.col("n").alias("a"), words.alias("words"))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", part(1, F.col("cut"))).withColumn("right", part(F.col("cut") + 1, F.col("length") - F.col("cut")))
    known = counts.where("length >= 1")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(counts.where("length = 0").select("lang", "n")), "lang")  # one row a lang
    big = lambda c: F.col(c).cast("decimal(18,0)")
    exact = (F.lit(1000).cast("decimal(4,0)") * big("a") * F.col("n").cast("decimal(16,0)")).cast("decimal(38,0)")
    scored = cuts.withColumn("above", exact).withColumn("below", big("l") * big("r"))
    scored = scored.withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    # what a longer phrase takes up whole, its two parts one word shorter show
    longer = phrases.where("length >= 3")
    within = F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1)))
    taken = longer.select("lang", within.alias("phrase"), "a").distinct()
    kept = lowest.join(taken, ["lang", "phrase", "a"], "left_anti")

    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")
