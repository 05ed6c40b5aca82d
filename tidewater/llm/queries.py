"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import domain_scoring, embedding_links, language_id, license_scan, ngram_join, packing, quality_rules, segment_sampling, top_products, url_filter
from tidewater.llm.components import checkpointed
from tidewater.llm.url_filter import UrlRule

#: Rules of the page crawl.
PAGE_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    found = language_id.identify(docs.drop("lang"), model, keep=("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    entries = quality_rules.ledger(_table(spark, tables_dir, "documents"))
    failed = F.col("failures")
    return entries.select(
        "doc_id",
        *quality_rules.MEASURES[:5],
        quality_rules.rejected(failed, "base").alias("base_failed"),
        (~quality_rules.rejected(failed, quality_rules.CURRENT_POLICY)).alias("kept"),
        "failures",
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training window of every piece of every document; near duplicates never share one."""
    docs = _table(spark, tables_dir, "documents")
    row = F.struct("doc_id", "source", F.octet_length("text").alias("n_bytes"), F.xxhash64("text").alias("text_hash"))
    found = ngram_join.near_duplicates(docs.select("text", row.alias("row")), key="row")
    # Texts without words have no component of their own; equal ones are copies all the same.
    cluster = F.when(F.col("n_shingles") > 0, F.xxhash64("component_id")).otherwise(F.col("row.text_hash"))
    return packing.pack(checkpointed(found.select("row.*", cluster.alias("cluster"))), cluster="cluster", length="n_bytes")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), PAGE_RULES)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return embedding_links.link_embeddings(_table(spark, tables_dir, "embeddings"))


def document_domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer each document is to the documents labelled good than to the corpus."""
    good = _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return domain_scoring.score(_table(spark, tables_dir, "documents"), good)


def document_segmentations(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document.

    ``model_file`` is a SentencePiece model; by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = segment_sampling.read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return segment_sampling.sample_segmentations(_table(spark, tables_dir, "documents"), vocabulary)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where("vec_id % 50 = 0"))
