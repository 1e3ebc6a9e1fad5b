"""Running totals over ranges against a plain window."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy.operators.running import running_totals


def test_running_totals_equal_a_window_also_for_a_key_with_most_rows(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "a", "b", None]), i, rng.randrange(100)) for i in range(3000)] + [("single", None, 5)]
    table = spark.createDataFrame(rows, "key string, place long, amount long").repartition(4)
    order = Window.partitionBy("key").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = table.withColumn("total", F.sum("amount").over(order)).withColumn("n", F.count("*").over(order))
    got = running_totals(table, ["key"], ["place"], {"total": F.col("amount"), "n": F.lit(1)})
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_running_totals_without_keys_or_rows(spark):
    got = running_totals(spark.range(500).withColumn("amount", F.col("id") % 7), [], ["id"], {"total": F.col("amount")}).orderBy("id").collect()
    total = 0
    for row in got:
        total += row["amount"]
        assert row["total"] == total
    assert running_totals(spark.range(0), [], ["id"], {"total": F.col("id")}).isEmpty()
