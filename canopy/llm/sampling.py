"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def training_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """All rows, or about ``about`` of them if there are more, picked by a hash of ``key``.

    The same rows give the same sample. The share is set from a count, so a sample exceeds
    ``about`` by chance only slightly (or where one key has many rows).
    """
    n = rows.count()
    return rows if n <= about else rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * about / n))
