"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (content_sort, language_id, line_frequency, mixing, packing, secret_scan, simhash, site_quality,
                        token_counts, training_order, whitening)
from quarry.sources.storage import output_path

TOKENIZER_FILE = "byte_bpe_50k.json"
# Tokens that fit the model a document is meant for.
CONTEXT_TOKENS = 1024
HOLD_OUT_EVERY = 5


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def site_columns(docs: DataFrame) -> tuple[Column, Column]:
    """Host and path of a document: its source, and the language section within it."""
    return docs["source"], docs["lang"]


def pack_by_tokens(docs: DataFrame) -> DataFrame:
    """Places of all documents in training sequences, in tokens; each document ends with an end mark."""
    return packing.pack_documents(token_counts.token_counts(docs, _tokenizer()), F.col("n_tokens") + 1)


def site_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from its text and its site: ``doc_id``, ``quality``, ``kept``."""
    docs = _documents(spark, root)
    model = site_quality.fit_site_quality(docs, spark.read.parquet(f"{root}/labels.parquet"), *site_columns(docs))
    return model.score(docs).select("doc_id", "evidence", "site_log_odds", "quality",
                                    (F.col("quality") >= site_quality.KEEP_FROM).alias("kept"))


def temperature_mix(spark: SparkSession, root: str) -> DataFrame:
    """Training mix of all sources: each document once per pass, with its place in the mix."""
    docs = _documents(spark, root)
    plan = mixing.plan_mix(docs, F.col("source"), mixing.token_estimate("text"))
    weights = plan.select(F.col("source").alias("of"), "weight")
    mixed = mixing.mix_sources(docs.select("doc_id", "source"), plan, F.col("source"))
    small, _ = mixing.broadcast_if_small(weights)
    return mixed.join(small, F.coalesce("source", F.lit("")) == F.col("of")).drop("of")


def line_frequency_rules(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of every document, and whether quality rules keep it."""
    return line_frequency.line_verdicts(_documents(spark, root), F.col("source"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of pattern matches and all spans."""
    found = secret_scan.find_secrets(_documents(spark, root))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.span_text("base"), 256).alias("base_sha256"), secret_scan.span_text("spans").alias("spans"))


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(_documents(spark, root)).select("doc_id", "fingerprint", "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document placed in training sequences of several lengths."""
    return pack_by_tokens(_documents(spark, root))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.token_counts(_documents(spark, root), _tokenizer())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token shards in training order; returns where each one stands."""
    folder = output_path(spark, "training_order", uuid.uuid4().hex)
    return training_order.write_training_order(_documents(spark, root), folder, _tokenizer())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the documents that are not held out."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT_EVERY == 0
    trees = language_id.fit_languages(docs.filter(~held_out))
    return language_id.predict_languages(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def content_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates: the row that stays for every document."""
    return content_sort.exact_duplicates(_documents(spark, root)).drop("text_key")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Leading whitened components of every embedding, from exact integer statistics.

    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    table = spark.read.parquet(f"{root}/embeddings.parquet")
    found = whitening.whitened_components(table, F.col("embedding"), F.col("vec_id"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")
