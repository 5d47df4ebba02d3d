"""The corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import collocations, html_text, lm_scoring, mixing, packing, pii, quality_model, quality_rules, secrets, simhash, tokens, urls, vector_search
from stockroom.llm.common import read_table

SEQUENCE_TOKENS = 2048

# Which sites the crawl may use: host, path, action. The longest rule that fits a page decides.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group and fingerprint of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    # only the id has to travel with the fingerprint
    grouped = simhash.near_duplicates(docs, shingle=3, distance=2, carry=("doc_id",))
    return grouped.select("doc_id", simhash.hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def rank_file() -> str:
    """The byte-level vocabulary of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.cut_pieces(tokens.add_ids(docs, rank_file()).drop("text"), SEQUENCE_TOKENS)
    # the ids themselves aren't wanted here, so only their checksum goes through the packing
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(checked, SEQUENCE_TOKENS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good every document's text is; a third of the documents is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    good = read_table(spark, root, "labels").where("quality = 1").where(fold != 1)
    net = quality_model.learn_quality(docs.where(fold != 1), good)
    scored = quality_model.score_quality(docs, net)
    held_out = F.coalesce(fold == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the certain spans, and all spans."""
    found = pii.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k in pii.KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda n: F.size(F.filter("strict", lambda s: s["kind"] == n)).cast("long")
    return found.select(
        "doc_id",
        *[count(n).alias(f"n_{kind}") for n, kind in enumerate(pii.KINDS)],
        F.sha2(written("strict"), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors closest to every fiftieth one by inner product."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", vector_search.fixed_point(F.col("embedding")).alias("weights")
    )
    return vector_search.top_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to language models learnt from nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    # the text isn't wanted again, so it needn't travel with the scores
    scored = lm_scoring.score_texts(docs, ~F.col("held_out"), rank_file(), carry=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, by source weight."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, mixing.standard_targets(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the site rules allow or block each page, and by which rule."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return urls.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it passes all quality rules."""
    docs = read_table(spark, root, "documents")
    measured = docs.select("doc_id", *[m.alias(n) for n, m in quality_rules.text_measures(F.col("text")).items()])
    order = quality_rules.order_rules(docs, quality_rules.standard_rules(quality_rules.text_measures(F.col("text"))))
    rules = quality_rules.standard_rules({n: F.col(n) for n in measured.columns})
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    judged = quality_rules.judge_quality(measured, rules, order).withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, root, "documents").select("lang", "text"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a checksum of the certain spans, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.FORMATS],
        F.sha2(written(certain), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
