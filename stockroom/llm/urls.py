"""URL allow and block rules through a cascade of Bloom filters.

The first filter holds the listed keys; the second holds the keys of the corpus that pass it by
accident; the third holds the listed keys that pass the second, and so on until none is left.
For every key of the corpus the cascade then answers exactly, though each filter alone doesn't,
and looking up a page is arithmetic on its own row: no join with the rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import keep_names
from stockroom.session import materialize

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    words: int
    bits: bytes  # 64-bit words, big-endian

    def _places(self, key: Column) -> list[Column]:
        n_bits = F.lit(self.words * 64)
        first, step = F.pmod(F.xxhash64(F.lit(self.seed), key), n_bits), F.pmod(F.xxhash64(key, F.lit(self.seed)), n_bits)
        return [(first + step * F.lit(i)) % n_bits for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        """Whether all bits of the key are set."""
        found = F.lit(True)
        for place in self._places(key):
            byte = F.substr(F.lit(bytearray(self.bits)), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
            found = found & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (place % 8).cast("int")) == 1)
        return found


def build_filter(keys: DataFrame, n_keys: int, error: float, seed: int) -> BloomFilter:
    """A filter over column `key`. Its bits are set and gathered by Spark; only they reach the driver."""
    per_key = max(1.0, math.log2(1 / error))
    empty = BloomFilter(seed, max(1, round(per_key)), max(1, math.ceil(n_keys * per_key * 1.4427 / 64)), b"")
    set_bits = (
        keys.select(F.explode(F.array(*empty._places(F.col("key")))).alias("place"))
        .groupBy(F.shiftright("place", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("value"))
    )
    bits = bytearray(empty.words * 8)
    for row in set_bits.toLocalIterator():
        bits[row["byte"]] = row["value"]
    return BloomFilter(seed, empty.hashes, empty.words, bytes(bits))


def build_cascade(listed: DataFrame, universe: DataFrame, error: float = 0.01) -> list[BloomFilter]:
    """Filters that together tell exactly which keys of `universe` are `listed` (both: column key).

    The first filter's error shrinks as the universe grows, so that about as many keys pass by
    accident as are listed. Filter sizes follow the list, not the corpus.
    """
    holds, others = materialize(listed.select("key").distinct()), universe.select("key")
    n_holds = holds.count()
    if not n_holds:
        return []
    n_all = others.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(error, n_holds / max(n_all, 1))
    cascade: list[BloomFilter] = []
    while n_holds:
        cascade.append(build_filter(holds, n_holds, rate, seed=len(cascade)))
        passed = others.where(cascade[-1].holds(F.col("key"))).distinct().join(holds, "key", "left_anti")
        holds, others, rate = materialize(passed), holds, error
        n_holds = holds.count()
    return cascade


def in_cascade(key: Column, cascade: list[BloomFilter]) -> Column:
    """Whether a key of the cascade's universe, or a listed one, is listed."""
    found = F.lit(False)
    for level in reversed(cascade):
        found = level.holds(key) & ~found
    return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty if it is null or has no '://'."""
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, URL, 1), UPPER, LOWER), F.regexp_extract(known, URL, 2)


def rule_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every rule that could fit: the host and its parents, each with every leading folder of the path."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    leading = F.when(
        F.size(steps) > 1,
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(folders))),
            lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(parents, lambda h: F.transform(leading, lambda p: F.concat(h, p))))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page by the longest rule that fits its url.

    rules: host, path (starting and ending in '/') and action, allow or block. A rule fits its host
    and all subdomains where the url's path starts with the rule's. All columns of pages stay; host,
    path, rule (null if none fits) and verdict are added, replacing columns of these names. Null and
    malformed urls have an empty host and path and get the default verdict.
    """
    rules = materialize(rules.select(F.concat("host", "path").alias("key"), "host", "path", "action"))
    if not rules.where("path not like '/%' or path not like '%/' or action not in ('allow', 'block')").isEmpty():
        raise ValueError("a rule's path must start and end in '/', and its action be allow or block")
    depth = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    kept = keep_names(pages, "host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    split = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), depth[0] or 1, depth[1] or 1)
    listed = build_cascade(rules, split.select(F.explode(keys).alias("key")))
    blocked = build_cascade(rules.where("action = 'block'"), rules)
    fitting = F.filter(keys, lambda key: in_cascade(key, listed))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("key"))))
    judged = split.withColumn("rule", longest["key"])
    verdict = F.when(F.col("rule").isNull(), default).when(in_cascade(F.col("rule"), blocked), "block").otherwise("allow")
    return judged.select("page.*", "host", "path", "rule", verdict.alias("verdict"))
