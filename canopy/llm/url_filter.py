"""URL filtering by rules, looked up in Bloom filter cascades instead of joins.

A rule covers a host with its subdomains and the paths that start with its own. Every URL has a
few keys (host suffix plus path prefix) that a rule could carry; the longest one that is listed decides.

The first filter of a cascade holds the listed keys. Keys of the corpus that it takes for listed
by mistake go into the second filter, listed keys that this one takes for mistakes into the
third, and so on until no mistake is left. Over the keys the corpus has, membership is exact.
A cascade's size follows the length of the list and only the logarithm of the corpus, so it can
be sent to every task. Keys are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.line_dedup import lower_az
from canopy.llm.textbatch import mix64
from canopy.sinks.tables import cut_lineage

_U = np.uint64


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(lower_az(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BloomFilter:
    """A Bloom filter over 64-bit keys; ``level`` gives each filter of a cascade its own hashing."""

    def __init__(self, n_keys: int, false_rate: float, level: int):
        self.n_hashes = max(1, round(-math.log2(false_rate)))
        self.n_bits = max(64, math.ceil(n_keys * self.n_hashes / math.log(2)))
        self.level = level
        self.words = np.zeros(self.n_bits // 64 + 1, dtype=np.uint64)

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Bit positions of the keys, one row per hash function."""
        first = mix64(keys.view(np.uint64) ^ _U(mix64(np.array([self.level + 1], np.uint64))[0]))
        step = mix64(first) | _U(1)
        return np.stack([(first + _U(i) * step) % _U(self.n_bits) for i in range(self.n_hashes)])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        at = self.bits(keys)
        return ((self.words[at >> _U(6)] >> (at & _U(63))) & _U(1)).all(axis=0)

    def fill(self, keys: DataFrame) -> None:
        """Set the bits of all keys (column ``key``); tasks return the words of the filter they touched."""
        def words(batches):
            for batch in batches:
                at = np.unique(self.bits(batch["key"].to_numpy()))
                yield pd.DataFrame({"word": (at >> _U(6)).astype(np.int64), "bits": (_U(1) << (at & _U(63))).view(np.int64)})

        merged = keys.mapInPandas(words, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
        self.words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)


class BloomCascade:
    """Exact membership for every key of the universe it was built over."""

    def __init__(self, filters: list[BloomFilter]):
        self.filters = filters

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which keys are listed: the first filter without a key decides, in turn against and for it."""
        listed = np.full(len(keys), len(self.filters) % 2 == 1)
        going = np.arange(len(keys))
        for level, bloom in enumerate(self.filters):
            hit = bloom.contains(keys[going])
            listed[going[~hit]] = level % 2 == 1
            going = going[hit]
        return listed

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, false_rate: float = 0.01) -> BloomCascade:
        """From hashed keys in column ``key``: the list, and all distinct keys that will be looked up."""
        marked = universe.join(listed.select("key", F.lit(True).alias("listed")).distinct(), "key", "left")
        inside = marked.where("listed").select("key")
        outside = marked.where("listed is null").select("key")
        filters: list[BloomFilter] = []
        while n_keys := inside.count():
            bloom = BloomFilter(n_keys, false_rate, len(filters))
            bloom.fill(inside)
            filters.append(bloom)
            mistaken = F.pandas_udf(lambda key, test=bloom.contains: pd.Series(test(key.to_numpy())), "boolean")
            inside, outside = cut_lineage(outside.where(mistaken("key"))), inside
        return cls(filters)


def _rule_keys(path_lengths: list[int]) -> Column:
    """All keys under which a rule could cover the row's ``host`` and ``path``, longest first."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in path_lengths]).cast("array<int>")
    fitting = F.filter(lengths, lambda n: n <= F.char_length("path"))
    keys = F.flatten(F.transform(suffixes, lambda host: F.transform(fitting, lambda n: F.struct(
        (-(F.char_length(host) + n)).alias("order"), (-F.char_length(host)).alias("host_order"),
        F.concat(host, F.substring(F.col("path"), F.lit(1), n)).alias("key")))))
    return F.when(F.col("host") != "", F.array_sort(keys)["key"]).otherwise(F.array().cast("array<string>"))


def _first_listed(cascade: BloomCascade):
    """Position of the first listed key in each array of hashed keys; the largest int if none is."""

    def run(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len).to_numpy()
        found = np.full(len(keys), np.iinfo(np.int32).max, dtype=np.int32)
        if sizes.sum():
            hits = np.flatnonzero(cascade.contains(np.concatenate(keys.to_list()).astype(np.int64)))
            owner = np.repeat(np.arange(len(keys)), sizes)[hits]
            np.minimum.at(found, owner, (hits - (np.cumsum(sizes) - sizes)[owner]).astype(np.int32))
        return pd.Series(found)

    return run


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` added (columns of these names are replaced).

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest wins, then the longer host,
    then ``allow``. ``rule`` is its host and path, null if none fits; the verdict is then
    ``default``. A null URL or one without ``://`` has an empty host and fits no rule.
    """
    listed = cut_lineage(rules.select(F.xxhash64(F.concat("host", "path")).alias("key"), F.char_length("path").alias("n"), "verdict"))
    path_lengths = sorted(r.n for r in listed.select("n").distinct().collect())  # no more than a path has characters
    judged = (pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
              .withColumn("_keys", _rule_keys(path_lengths)))
    universe = cut_lineage(judged.select(F.explode("_keys").alias("key")).select(F.xxhash64("key").alias("key")).distinct())
    for verdict in ("allow", "block"):
        cascade = BloomCascade.build(listed.where(F.col("verdict") == verdict), universe)

        judged = judged.withColumn(f"_{verdict}", F.pandas_udf(_first_listed(cascade), "int")(F.transform("_keys", lambda k: F.xxhash64(k))))
    rule = F.get("_keys", F.least("_allow", "_block"))
    return (judged.withColumn("rule", rule)
            .withColumn("verdict", F.when(F.col("rule").isNull(), F.lit(default))
                        .when(F.col("_allow") <= F.col("_block"), "allow").otherwise("block"))
            .drop("_keys", "_allow", "_block"))
