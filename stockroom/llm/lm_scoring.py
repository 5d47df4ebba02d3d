"""Scoring texts by how likely language models learnt from the corpus find them.

Two scores per text: one from the frequencies of its words, one from an attention model over subword
ids. All counts cover all training texts. The attention head is trained in every part of the corpus
at once on all texts, and Spark averages the parts' weights by the ids they were trained on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.attention import Attention, Vocabulary, to_blocks
from stockroom.llm.common import keep_names, send_texts
from stockroom.llm.tokens import encode
from stockroom.session import materialize

END = b""  # what ends a text counts as one more word, which no other can be
FREQUENT_WORDS = 100_000  # so many counts are known to every task; rarer words are joined
ROUNDS = 2  # the attention head learns from every text in one of so many rounds


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, and its end."""
    return [*(text or "").encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """word and n over column text of all rows; each task sends one row per word, not per occurrence."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
            if len(held) > 500_000:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return texts.select("text").mapInPandas(counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words above the lowest frequency that at most `most` words exceed.

    Words are told apart by an eighth of a doubling of n. Only the number of words of each such
    class reaches the driver; sorting would send it `most` words from every partition.
    """
    level = F.floor(F.log2("n") * 8)
    lowest, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        lowest = row["level"]
    return counts.where(level >= F.lit(lowest))


@dataclass
class WordModel:
    """Smoothed word frequencies: log10((n + 0.1) / (total + 0.1 * (distinct + 1)))."""

    counts: DataFrame
    total: int
    distinct: int
    frequent: dict[bytes, float]

    @classmethod
    def learn(cls, texts: DataFrame) -> WordModel:
        counts = materialize(count_words(texts))
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        model = cls(counts, total, distinct, {})
        top = frequent_words(counts, FREQUENT_WORDS).toPandas()
        model.frequent = {bytes(w): math.log10(n + 0.1) - model.scale for w, n in zip(top["word"], top["n"])}
        return model

    @property
    def scale(self) -> float:
        return math.log10(self.total + 0.1 * (self.distinct + 1))


def with_ids(docs: DataFrame, rank_file: str) -> DataFrame:
    """docs with subword ids and an end id of 0 as 16-bit integers (vocabularies here have fewer ids)."""
    ids = F.pandas_udf(
        lambda texts: pd.Series([np.append(encode(t, rank_file), 0).astype("<u2").tobytes() for t in texts]), "binary"
    )
    return docs.withColumn("ids", ids("text"))


def _sum_arrays(rows: DataFrame, size: int) -> np.ndarray:
    """Tasks' arrays (place, value) added up by Spark; the result has a fixed size."""
    total = np.zeros(size)
    found = rows.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    total[found["place"]] = found["value"]
    return total


def _ids(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in batch["ids"]]


def count_ids(learning: DataFrame, size: int = 1 << 16) -> np.ndarray:
    """How often each subword id occurs."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in _ids(batch):
                if len(ids) < 1000:
                    np.add.at(total, ids.astype(np.int64), 1)
                else:
                    total += np.bincount(ids, minlength=size)
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "value": total[place].astype(float)})

    return _sum_arrays(learning.select("ids").mapInPandas(counts, "place long, value double"), size)


def count_pairs(learning: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other one, or starts a text."""
    classes = vocabulary.classes
    shape = (classes + 2, classes)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape[0] * shape[1])
        for batch in batches:
            for ids in _ids(batch):
                found = vocabulary.class_of[ids].astype(np.int64)
                total += np.bincount(np.append(classes, found[:-1]) * classes + found, minlength=len(total))
        place = np.flatnonzero(total)
        yield pd.DataFrame({"place": place, "value": total[place]})

    return _sum_arrays(learning.select("ids").mapInPandas(counts, "place long, value double"), shape[0] * shape[1]).reshape(shape)


def train_part(batches: Iterator[pd.DataFrame], model: Attention, vocabulary: Vocabulary, turn: int) -> Iterator[pd.DataFrame]:
    """How one part's texts of this round moved the weights, times the number of ids in them, and that number."""
    own, blocks = replace(model, parts=[p.copy() for p in model.parts]), []
    passed = trained = 0
    for batch in batches:
        ids = _ids(batch)
        texts = ids[(turn - passed) % ROUNDS :: ROUNDS]
        passed += len(ids)
        trained += sum(map(len, texts))
        blocks.append(to_blocks([vocabulary.number[i] for i in texts], model.size)[:2])
        if sum(len(s) for s, _ in blocks) >= 4096:
            own.train(*map(np.concatenate, zip(*blocks)))
            blocks = []
    if blocks:
        own.train(*map(np.concatenate, zip(*blocks)))
    moved = np.concatenate([(new - old).ravel() for new, old in zip(own.parts, model.parts)])
    place = np.flatnonzero(moved)
    yield pd.DataFrame({"place": np.append(place, len(moved)), "value": np.append(moved[place], 1.0) * trained})


def train_attention(learning: DataFrame, vocabulary: Vocabulary) -> Attention:
    """Attention weights from all parts of the corpus, averaged after each round."""
    model = Attention.from_pairs(count_pairs(learning, vocabulary), vocabulary)
    sizes = [p.size for p in model.parts]
    for turn in range(ROUNDS):
        fit = partial(train_part, model=model, vocabulary=vocabulary, turn=turn)
        total = _sum_arrays(learning.select("ids").mapInPandas(fit, "place long, value double"), sum(sizes) + 1)
        if total[-1]:
            moved = np.split((total[:-1] / total[-1]).astype(np.float32), np.cumsum(sizes)[:-1])
            model.parts = [p + m.reshape(p.shape) for m, p in zip(moved, model.parts)]
    return model


def score_texts(docs: DataFrame, learn_from: Column, rank_file: str, carry: Sequence[str] | None = None) -> DataFrame:
    """Score every text with models learnt from the rows where `learn_from` is true.

    All rows stay, with the columns in `carry` (all if None); added, in place of columns of these names, are n_tokens (words and
    the end), n_known (those that occur in the training texts), train_tokens, base_score (log10
    probability by word frequencies) and score (log10 probability by the attention model). Null and
    empty texts are a lone end.
    """
    send_texts(docs.sparkSession)
    kept = keep_names(docs, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in kept if carry is None or c in carry]
    numbered = docs.select(
        F.struct(*kept).alias("doc"), "text", F.monotonically_increasing_id().alias("row"), F.coalesce(learn_from, F.lit(False)).alias("learn")
    )
    rows = materialize(with_ids(numbered, rank_file))
    words = WordModel.learn(rows.where("learn"))
    learning = rows.where("learn")
    vocabulary = Vocabulary.from_counts(count_ids(learning))
    model = train_attention(learning, vocabulary)
    frequent = docs.sparkSession.sparkContext.broadcast(words.frequent)

    def scores(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = frequent.value
        for texts, all_ids in batches:
            out = []
            for text in texts:
                words, sure, rare = words_of(text), 0.0, []
                for word in words:
                    likely = known.get(word)
                    if likely is None:
                        rare.append(word)
                    else:
                        sure += likely
                out.append((len(words), len(words) - len(rare), sure, rare))
            ids = [np.frombuffer(x, "<u2") for x in all_ids]
            seen, wanted, owner = to_blocks([vocabulary.number[i] for i in ids], model.size)
            likely = np.bincount(owner, model.score_blocks(seen, wanted), minlength=len(ids))
            frame = pd.DataFrame(out, columns=["n_tokens", "n_sure", "sure", "rare"])
            yield frame.assign(score=likely / math.log(10))

    shape = "n_tokens long, n_sure long, sure double, rare array<binary>, score double"
    scored = materialize(rows.select("doc", "row", F.pandas_udf(scores, shape)("text", "ids").alias("s")))
    rare = scored.select("row", F.explode("s.rare").alias("word")).join(words.counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("row").agg(
        F.count_if(n > 0).alias("n_found"),
        F.sum(F.log10(n + 0.1) - words.scale).alias("unsure"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rest, "row", "left").select(
        *[F.col("doc")[c].alias(c) for c in kept],
        "s.n_tokens",
        (F.col("s.n_sure") + zero("n_found")).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("s.sure") + zero("unsure")).alias("base_score"),
        "s.score",
    )
