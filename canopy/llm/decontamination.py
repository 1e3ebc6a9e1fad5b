"""Search for benchmark items inside documents, by size-partitioned MinHash containment.

Comparing signatures of a short item and a long document fails, as their similarity is tiny
however well the item is contained. So only the item is sketched: of its word shingles, those with
the smallest hashes. Items are partitioned by size, and a partition's sketch is just long enough
that a document containing the wanted share of an item must hold some of its sketch. A document
becomes a candidate by holding enough of the sketch; its full shingles then decide exactly.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.joins import sized_side
from canopy.sinks.tables import cut_lineage


#: Characters of scripts that are written without spaces (Thai, Lao, Myanmar, Khmer, kana, Han); each counts as a word.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF])"


def _words(text: str) -> Column:
    return F.split(F.btrim(F.regexp_replace(F.regexp_replace(F.lower(text), _UNSPACED, " $1 "), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(texts: DataFrame, keys: list[str], words: int, whole: bool = False) -> DataFrame:
    """A row per shingle hash (repeats included): the keys and ``shingle``; if ``whole``, only of texts with just ``words`` words."""
    runs = F.arrays_zip(*[F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i}") for i in range(words)])
    columns = [f"w{i}" for i in range(words)]
    long_enough = F.size("words") == words if whole else F.size("words") >= words
    return (texts.select(*keys, _words("text").alias("words")).where(long_enough)
            .select(*keys, F.inline(runs).alias(*columns)).where(F.col(columns[-1]).isNotNull() & (F.col(columns[-1]) != ""))
            .select(*keys, F.xxhash64(*columns).alias("shingle")))


def _item_sketches(shingles: DataFrame, share: float) -> DataFrame:
    """(item_id, shingle, min_hits): the sketch of each item and how much of it a match must hold."""
    ranked = shingles.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.xxhash64("shingle"), "shingle")))
    largest = F.pow(F.lit(2), F.floor(F.log2("n_shingles")) + 1) - 1  # of the item's size partition

    def may_miss(n: Column) -> Column:
        return n - F.ceil(n * F.lit(share) - 1e-9)

    length = F.least(may_miss(largest) + 1, F.col("n_shingles"))
    return (ranked.withColumn("length", length).where("rank <= length")
            .select("item_id", "shingle", (F.col("length") - may_miss(F.col("n_shingles"))).alias("min_hits")))


def find_contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, words: int = 5, least_words: int = 1) -> DataFrame:
    """Pairs ``doc_id, item_id, n_found, n_shingles, containment`` with containment >= ``share``.

    Containment is the share of an item's distinct ``words``-word shingles found in the document,
    on lower-cased text with everything but letters and digits as a word boundary; in scripts without
    spaces each character is a word. An item of fewer words is one shingle, found where a document has
    these words in a row; items below ``least_words`` are left out. Texts without words, null texts
    included, match nothing. Rows that share an id count as
    one document or item; rows without an id take no part. Other columns are not used.
    """
    if not 0 < share <= 1 or not math.isfinite(share):
        raise ValueError("share must be above 0 and at most 1")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null").where(F.size(_words("text")) >= least_words)
    short = [r[0] for r in items.select(F.size(_words("text"))).distinct().collect() if 0 < r[0] < words]
    item_shingles = reduce(DataFrame.union, [_shingles(items, ["item_id"], n, whole=True) for n in short], _shingles(items, ["item_id"], words)).distinct()

    def shingles(documents: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, [_shingles(documents, ["doc_id"], n) for n in short], _shingles(documents, ["doc_id"], words))

    sizes = item_shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    item_shingles = cut_lineage(item_shingles.join(sizes, "item_id"))
    sketches = sized_side(_item_sketches(item_shingles, share))
    candidates = cut_lineage(shingles(texts).join(sketches, "shingle").distinct()
                             .groupBy("doc_id", "item_id").agg(F.count("*").alias("hits"), F.first("min_hits").alias("min_hits"))
                             .where("hits >= min_hits").select("doc_id", "item_id"))
    suspects = sized_side(candidates.select("doc_id").distinct())
    found = (shingles(texts.join(suspects, "doc_id", "left_semi"))
             .join(sized_side(item_shingles), "shingle").distinct()
             .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_found")))
    return (found.join(candidates, ["doc_id", "item_id"], "left_semi")
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= share - 1e-12)
            .select("doc_id", "item_id", "n_found", "n_shingles", "containment"))
