"""The tree of shared beginnings of conversations: who starts alike, how far, and what storing it once saves.

A turn is written as a code of fixed width, so a conversation is a string of codes. Conversations are
dealt into shards by ranges of these strings, copies by ranges of their ids. Every shard numbers its
turns in order of their codes and builds a ternary search tree, the median conversation first, which
keeps it balanced. Its nodes are summed up from the last made to the first, as parents are made before
their children. Only nodes on the first and the last path of a shard can have members elsewhere too:
these few are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import send_texts, words
from stockroom.session import materialize

WIDTH = 40  # of a turn's code: an MD5 sum and the number of words, in hexadecimal digits
SHARD = 500_000  # turns and conversations in a shard
IDS = 5000  # conversation ids written into one string

SUMS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# Nodes on the edge of a shard also have a name that all shards share, and their parts so far.
PARTS = f"{SUMS}, ends_sha256 string, node string, parent string, words long, ends array<string>"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and codes, its turns in order (without number first) as codes.

    turns needs conv_id, turn, role and text. Turns with the same role and text have the same code. Null
    roles and texts are empty, rows without conv_id are left out, and turns with the same number follow
    the order of their codes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.lpad(F.hex(F.size(words(text)).cast("long")), 8, "0")
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")), size)
    coded = turns.where("conv_id is not null").select("conv_id", F.struct("turn", code.alias("code")).alias("turn"))
    return coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["code"].alias("codes"))


def search_tree(paths: list[list[int]]) -> tuple[list[int], list[int], list[int]]:
    """A ternary search tree of sorted sequences of numbers: each node's parent and number, each path's last node."""
    number, parent, low, high, below = [-1], [-1], [-1], [-1], [-1]

    def add(value: int, above: int) -> int:
        for column, entry in ((number, value), (parent, above), (low, -1), (high, -1), (below, -1)):
            column.append(entry)
        return len(number) - 1

    last = [0] * len(paths)
    spans = [(0, len(paths))]
    while spans:
        start, end = spans.pop()
        if start == end:
            continue
        middle = (start + end) // 2
        spans += [(middle + 1, end), (start, middle)]
        at = 0
        for value in paths[middle]:
            node = below[at]
            if node < 0:
                node = below[at] = add(value, at)
            while number[node] != value:
                side = low if value < number[node] else high
                if side[node] < 0:
                    side[node] = add(value, at)
                node = side[node]
            at = node
        last[middle] = at
    return parent, number, last


def shard_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one shard: finished ones, and the parts of those that other shards may share."""
    rows = pd.concat([pd.DataFrame({"conv_id": [], "path": []}), *frames]).astype({"conv_id": "int64"})
    if rows.empty:
        return
    rows = rows.sort_values(["path", "conv_id"])
    members = rows.groupby("path", sort=True)["conv_id"].agg(list)
    texts = list(members.index)
    pieces = [[p[i : i + WIDTH] for i in range(0, len(p), WIDTH)] for p in texts]
    codes = sorted({c for p in pieces for c in p})
    rank = {c: n for n, c in enumerate(codes)}
    parent, number, last = search_tree([[rank[c] for c in p] for p in pieces])

    n = len(parent)
    name: dict[int, str] = {}  # of the nodes on the edge
    for at, path in ((last[0], pieces[0]), (last[-1], pieces[-1])):
        nodes = [at]
        while parent[nodes[-1]] >= 0:
            nodes.append(parent[nodes[-1]])
        start = md5()
        for node, code in zip(reversed(nodes), ["", *path]):
            start.update(code.encode())
            name[node] = start.copy().hexdigest()

    ends: list[list[int]] = [[] for _ in range(n)]
    for at, ids in zip(last, members):
        ends[at] = ids
    depth, size = [0] * n, [0] * n
    for v in range(1, n):
        depth[v] = depth[parent[v]] + 1
        size[v] = int(codes[number[v]][32:], 16)
    convs, children, leaves, saved = [len(e) for e in ends], [0] * n, [0] * n, [0] * n
    first = [e[0] if e else None for e in ends]
    for v in range(n - 1, -1, -1):
        p = parent[v]
        if v not in name:
            leaves[v] = leaves[v] or 1
            saved[v] += (convs[v] - 1) * size[v]
            children[p] += 1
            leaves[p] += leaves[v]
            saved[p] += saved[v]
        if p >= 0:
            convs[p] += convs[v]
            first[p] = first[v] if first[p] is None else min(first[p], first[v])

    def row(v: int) -> tuple:
        known = (first[v], depth[v], None if parent[v] in name or v == 0 else first[parent[v]], convs[v], children[v], leaves[v], saved[v])
        if v not in name:
            ids = sha256(",".join(map(str, ends[v])).encode()).hexdigest()
            return *known, ids, None, name.get(parent[v]), None, None
        written = [",".join(map(str, ends[v][i : i + IDS])) for i in range(0, len(ends[v]), IDS)]
        return *known, None, name[v], name.get(parent[v]), size[v], written

    columns = [c.split()[0] for c in PARTS.split(", ")]
    for start in range(0, n, 50_000):
        frame = pd.DataFrame([row(v) for v in range(start, min(n, start + 50_000))], columns=columns)
        yield frame.astype({"parent_conv_id": "Int64", "words": "Int64"})


def hash_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 sum per node over its strings of ids, which come in order; none of them are kept."""
    node, state = None, sha256()
    for frame in frames:
        done = []
        for name, ids in zip(frame["node"], frame["ids"]):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])


def join_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Finish the nodes that shards share: add up children, leaves and savings from the deepest node upwards."""
    rows = pd.concat(list(frames)).sort_values("depth", ascending=False)
    at = {name: n for n, name in enumerate(rows["node"])}
    above = [at.get(p) for p in rows["parent"]]
    first, convs, size = rows["conv_id"].tolist(), rows["n_convs"].tolist(), rows["words"].tolist()
    children, leaves, saved = (rows[c].tolist() for c in ("n_children", "n_leaves", "saved_tokens"))
    for n, p in enumerate(above):
        leaves[n] = leaves[n] or 1
        saved[n] += (convs[n] - 1) * size[n]
        if p is not None:
            children[p] += 1
            leaves[p] += leaves[n]
            saved[p] += saved[n]
    rows["n_children"], rows["n_leaves"], rows["saved_tokens"] = children, leaves, saved
    rows["parent_conv_id"] = pd.array([None if p is None else first[p] for p in above], "Int64")
    yield rows


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    sequences needs conv_id (one row each, not null) and codes, as turn_sequences gives them. Columns:
    conv_id, the smallest of its members, which are the conversations that begin so; depth, its turns;
    parent_conv_id, the conv_id of the beginning one turn shorter; n_convs members; n_children; n_leaves
    and saved_tokens, the childless nodes and the words that repeat what an earlier member has, in the
    node and all below it; ends_sha256 of the sorted, comma-joined ids of the members that end there. No
    conversations give no rows. The turns of a single conversation, 40 bytes each, have to fit in a task.
    """
    send_texts(sequences.sparkSession)
    paths = materialize(sequences.select("conv_id", F.array_join("codes", "").alias("path")))
    size = paths.agg(F.sum(F.length("path") / WIDTH + 1)).first()[0] or 0
    shards = paths.repartitionByRange(int(size // SHARD) + 1, "path", "conv_id")
    nodes = materialize(shards.mapInPandas(shard_nodes, PARTS))

    # at most two paths of each shard
    edge = nodes.where("node is not null")
    sums = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    merged = edge.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), *sums.values())
    merged = merged.withColumn("parent_conv_id", F.lit(None).cast("long")).repartition(1)
    columns = [c.split()[0] for c in SUMS.split(", ")]
    merged = materialize(merged.select(*columns, "node", "parent", "words").mapInPandas(join_edges, f"{SUMS}, node string, parent string, words long"))

    lists = edge.select("node", F.explode("ends").alias("ids"))
    lists = lists.withColumn("first", F.substring_index("ids", ",", 1).cast("long"))
    hashes = lists.repartition("node").sortWithinPartitions("node", "first").mapInPandas(hash_ends, "node string, ends_sha256 string")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    shared = merged.join(hashes, "node", "left").select(*columns, ends)

    inner = nodes.where("node is null")
    whole = inner.where("parent is null").select(*columns, "ends_sha256")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    hung = inner.where("parent is not null").join(parents, "parent")
    hung = hung.withColumn("parent_conv_id", F.col("above")).select(*columns, "ends_sha256")
    return shared.unionByName(whole).unionByName(hung)
