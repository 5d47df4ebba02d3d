"""From raw documents to packed training sequences: filter, deduplicate, redact, mix, pack.

Each stage is a function (spark, docs, sf_dir) whose result is written as Parquet and read back as
the next one's docs. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import mixing, packing, pii, quality_rules, queries, simhash
from stockroom.llm.common import read_table
from stockroom.session import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    rules = quality_rules.standard_rules(quality_rules.text_measures(F.col("text")))
    return quality_rules.judge_quality(docs, rules).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.near_duplicates(docs, shingle=3, distance=2).where("first").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind and the length brought up to date."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, mixing.standard_targets(docs)).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token pieces of all documents with their places in the training sequences."""
    texts = docs.select("doc_id", "source", "text")
    return packing.pack_documents(texts, queries.rank_file(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over documents; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
