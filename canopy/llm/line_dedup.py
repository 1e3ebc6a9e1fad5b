"""Removal of lines that repeat across documents.

Every long enough line becomes a 96-bit hash with its document and position. The hashes are
range-partitioned with a secondary sort by document and position, so the documents holding a line
pass by in order and one streaming window tells the first of them from the rest. The result is a
keep bitmap per document, not text; ``apply_keep_bitmaps`` applies it.

A line found in a large part of all documents would fill one range. Such lines are found in a
sample, and there can be only a few per task, so their holders are counted exactly by a combined
aggregation and looked up by broadcast. The sample decides where a line is counted, never the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.sinks.tables import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines looked at to find those that fill a task's share.
SAMPLE_LINES = 200_000
_KEY = ["key_a", "key_b"]
_DOC = ["_doc_key", "_text_mark"]


def lower_az(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same on ASCII text, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def _with_doc_keys(docs: DataFrame) -> DataFrame:
    """Identify a row by its id (a null id comes before all others) and its text."""
    return docs.withColumns({
        "_doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))),
        "_text_mark": F.xxhash64("text")})


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = _with_doc_keys(docs.select("doc_id", "text")).select(*_DOC, F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    key = lower_az(F.btrim("line", F.lit(WHITE_SPACE)))
    return (lines.select(*_DOC, "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("key_a"), F.hash("key").alias("key_b"), *_DOC, "pos"))


def line_keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines: ``_doc_key, _text_mark, _keep_words``.

    A line's key is the line without outer ASCII white space and with A-Z lower-cased. Lines whose
    key has at least ``min_chars`` characters and occurs in at least ``min_docs`` documents stay
    only in the document with the largest doc_id. Bit ``i`` of the bitmap (64 per word) is 1 if
    line ``i`` stays; words after the last removed line are left out. Rows that share a doc_id
    count as one document. Null and empty texts lose nothing.
    """
    spark = docs.sparkSession
    lines = cut_lineage(_line_hashes(docs, min_chars))
    total, tasks = lines.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, total // SAMPLE_LINES)
    frequent = (lines.where(F.pmod(F.xxhash64("_doc_key", "pos"), F.lit(every)) == 0).groupBy(*_KEY).count()
                .where(F.col("count") * every * 4 * tasks > total).where("count > 2").select(*_KEY))
    frequent = F.broadcast(cut_lineage(frequent))
    holders = (lines.join(frequent, _KEY).groupBy(*_KEY)
               .agg(F.count_distinct("_doc_key").alias("holders"), F.max("_doc_key").alias("last_doc")))
    removed_frequent = (lines.join(F.broadcast(holders), _KEY)
                        .where((F.col("holders") >= min_docs) & (F.col("_doc_key") < F.col("last_doc"))))

    by_key = Window.partitionBy(*_KEY)
    sorted_lines = (lines.join(frequent, _KEY, "left_anti").repartitionByRange(*_KEY)
                    .sortWithinPartitions(*_KEY, F.desc("_doc_key"), "pos"))
    removed_rest = (sorted_lines.withColumn("turn", F.dense_rank().over(by_key.orderBy(F.desc("_doc_key"))))
                    .withColumn("holders", F.max("turn").over(by_key))
                    .where((F.col("holders") >= min_docs) & (F.col("turn") > 1)))

    bit = F.expr("shiftleft(1L, pos % 64)")
    words = (removed_rest.select(*_DOC, "pos").union(removed_frequent.select(*_DOC, "pos"))
             .groupBy(*_DOC, F.expr("cast(pos div 64 as int)").alias("word")).agg(F.bit_or(bit).alias("gone")))
    found = words.groupBy(*_DOC).agg(F.sort_array(F.collect_list(F.struct("word", "gone"))).alias("found"))
    keep_words = F.expr("""flatten(transform(found, (x, i) -> concat(
        array_repeat(-1L, x.word - if(i = 0, 0, found[i - 1].word + 1)), array(~x.gone))))""")
    return found.select(*_DOC, keep_words.alias("_keep_words"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with removed lines gone from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A null text becomes one empty line. All other columns stay.
    """
    keyed = _with_doc_keys(docs).join(bitmaps.hint("shuffle_hash"), _DOC, "left").drop(*_DOC)
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.filter("_lines", lambda _, i: F.coalesce(
        F.getbit(F.get("_keep_words", F.floor(i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    return (keyed.withColumn("_lines", lines).withColumn("_kept_lines", F.when(F.col("_keep_words").isNull(), F.col("_lines")).otherwise(kept))
            .withColumns({"text": F.array_join("_kept_lines", "\n"), "n_lines": F.size("_lines").cast("long"),
                          "n_dropped": (F.size("_lines") - F.size("_kept_lines")).cast("long")})
            .drop("_lines", "_kept_lines", "_keep_words"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without the lines that ``line_keep_bitmaps`` marks as repeated."""
    return apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_chars, min_docs))
