"""Turns a ``documents`` table into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``, works on all documents
that the step before kept, and returns a DataFrame; all but the last return the columns of ``docs``.
``run`` writes every step's result as Parquet and reads it for the next, so a lost executor or a
stopped run costs one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.decontamination import find_contained_items
from canopy.llm.language import UNDETERMINED, predict_languages, train_language_model
from canopy.llm.line_dedup import drop_repeated_lines
from canopy.llm.near_duplicates import near_duplicate_groups
from canopy.llm.packing import pack_documents
from canopy.llm.queries import default_tokenizer
from canopy.operators.joins import sized_side
from canopy.sinks.tables import default_output_root, new_run_id, write_new_table
from canopy.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose doc_id is not among ``ids``; documents without an id stay."""
    return docs.join(sized_side(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def _apply(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], adds: list[str]) -> DataFrame:
    """``operator``'s result, with columns of ``docs`` that are named like those it ``adds`` safe under ``_own_``."""
    return operator(docs.withColumnsRenamed({c: f"_own_{c}" for c in adds}))


def _columns_of(docs: DataFrame, result: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what ``_apply`` returned."""
    return result.select(*[F.col(f"_own_{c}").alias(c) if f"_own_{c}" in result.columns else F.col(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents without letters and those torn between languages.

    Learns from the documents' own ``lang``; if none has one, all documents stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    judged = _apply(docs, lambda rows: predict_languages(rows, model), ["lang_pred", "score", "ambiguous"])
    return _columns_of(docs, judged.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat across documents; ``n_chars`` follows the text."""
    kept = _apply(docs, drop_repeated_lines, ["n_lines", "n_dropped"])
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return _columns_of(docs, kept)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, words=2)
    kept = _without(docs, groups.where("not kept"))
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that contain an item of the ``benchmark`` table; one or two words alone tell nothing."""
    return _without(docs, find_contained_items(docs, read_table(spark, tables_dir, "benchmark"), least_words=3))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in sequences of up to 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table set and return the packed sequences."""
    root = f"{default_output_root(spark)}/corpus/run={new_run_id()}"
    result = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        result = write_new_table(stage(spark, result, tables_dir), f"{root}/stage={number}")
    return result
