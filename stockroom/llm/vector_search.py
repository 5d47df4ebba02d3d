"""Exact nearest vectors by inner product, accumulated term at a time.

A block of vectors is kept as postings: for each dimension, the vectors with a weight there. A
query adds its weight times each of its dimensions' postings to one score per vector, and the best
scores of the blocks are merged. Blocks of queries meet blocks of vectors by key, so no task holds
more than one of each, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize, ship_package

QUERY_BLOCK = 8192
VECTOR_BLOCKS = (4096, 131072)  # fewest and most vectors of a block


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, as integers; null where a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: Sequence[np.ndarray]) -> np.ndarray:
    """One row per vector, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def postings(vectors: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per dimension, which vectors have a weight there (a slice if all do) and the weights."""
    out = []
    for weights in np.ascontiguousarray(vectors.T):
        places = np.flatnonzero(weights)
        out.append((slice(None), weights) if len(places) == len(weights) else (places, weights[places]))
    return out


def best_of_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of a block for each query, ties to the smaller id; never the query's own row."""
    terms, found = postings(_matrix(vectors["weights"].tolist())), []
    ids, rows = vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
    for query_row, query in zip(queries["row"], queries["weights"]):
        scores = np.zeros(len(vectors), dtype=np.int64)
        for term in np.flatnonzero(query[: len(terms)]):
            places, weights = terms[term]
            scores[places] += query[term] * weights
        others = np.flatnonzero(rows != query_row)
        if len(others) > k:
            others = others[scores[others] >= np.partition(scores[others], len(others) - k)[len(others) - k]]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append(pd.DataFrame({"row": query_row, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"row": [], "vec_id": [], "score": []}, dtype="int64")


def top_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k best other rows for every query row.

    vectors has vec_id and weights, whole numbers whose products must fit 64 bits. Rows with null
    weights or a null id take no part; missing components count as 0. A repeated row is a candidate
    for its twin, and a repeated query gets its answers once per row. Ties go to the smaller vec_id.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(
        vectors.where("weights is not null and vec_id is not null").select(
            "vec_id", "weights", F.monotonically_increasing_id().alias("row"), is_query.alias("asks")
        )
    )
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    per_block = min(max(total // 24, VECTOR_BLOCKS[0]), VECTOR_BLOCKS[1])
    v_blocks, q_blocks = -(-total // per_block) or 1, -(-asked // QUERY_BLOCK) or 1
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stock = rows.withColumn("v", dealt(v_blocks)).withColumn("q", every(q_blocks))
    queries = rows.where("asks").withColumn("q", dealt(q_blocks)).withColumn("v", every(v_blocks))
    found = (
        queries.groupBy("v", "q")
        .cogroup(stock.groupBy("v", "q"))
        .applyInPandas(lambda q, v: best_of_block(q, v, k), "row long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    asked_ids = rows.where("asks").select("row", F.col("vec_id").alias("query_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(asked_ids, "row").select("query_id", "rank", "vec_id", "score")
