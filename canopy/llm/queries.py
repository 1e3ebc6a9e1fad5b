"""Corpus reports over a table set: each runs one operator with its production settings.

All take ``(spark, tables_dir)`` and read whole tables (``documents``, ``embeddings``, ``pages``,
``benchmark``, ``labels``). Texts are reported as digests where the full result would repeat the corpus.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (conversation_trie, decontamination, language, lexical_search, licenses, line_dedup, near_duplicates, packing,
                        page_text, quality, toxicity, url_filter, vector_search)
from canopy.llm.sampling import training_sample
from canopy.sources.tables import read_table

#: Hosts and paths allowed or blocked by default.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Labelled documents that the toxicity model learns from at most, by and large.
TOXICITY_SAMPLE = 40_000
#: The same for the quality model.
QUALITY_SAMPLE = 20_000


def _fold(n: int) -> Column:
    """A document's fold of ``n``, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def default_tokenizer() -> str:
    """The lower-casing word tokenizer's file (``word_bpe_49k.json`` in ``TOKENIZER_DIR``) as text."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def most_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector with all others."""
    return vector_search.top_inner_products(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; one fold in five is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(docs.where(_fold(5) != 0))
    return language.predict_languages(docs.select("doc_id", "text", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")),
                                      model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and removed lines of each document, with a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document; one fold in three is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where((_fold(3) != 1) & F.col("toxic").isin(0, 1))
    labelled = docs.join(F.broadcast(training_sample(labels, "doc_id", TOXICITY_SAMPLE)), "doc_id")
    model = toxicity.train_toxicity_model(labelled, TOXICITY_SAMPLE)
    return toxicity.score_toxicity(docs.withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False))), model).select(
        "doc_id", "held_out", "score", "predicted")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document; one fold in three is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").where((_fold(3) != 1) & F.col("quality").isin(0, 1))
    labelled = docs.join(F.broadcast(training_sample(labels, "doc_id", QUALITY_SAMPLE)), "doc_id")
    model = quality.train_quality_model(labelled, ["n_chars"], QUALITY_SAMPLE)
    return quality.score_quality(docs.withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False))), model, ["n_chars"]).select(
        "doc_id", "held_out", "score", "predicted")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of up to 2048 tokens, with a digest of its ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontamination.find_contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by word pairs."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for each page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def shared_conversation_beginnings(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """What conversations that begin alike save, per distinct run of first turns, with a digest of those that end there."""
    trie = conversation_trie.build_trie(conversations, conv_ids)
    return (trie.nodes.join(conversation_trie.end_digests(trie.ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def best_documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, by their words."""
    return lexical_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
