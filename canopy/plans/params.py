"""Default parameters for the parameterized jobs.

A job such as "cost of one project" needs a project id. When the caller gives none, the job
uses the busiest value in the data (most usage lines, ties to the smallest value), found with
one distributed aggregate that returns a single value to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import paths as P


def top_value(df: DataFrame, value: Column) -> str | None:
    """The most frequent non-NULL value of an expression (ties: the smallest)."""
    counts = (df.select(value.alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").count()
              .orderBy(F.col("count").desc(), F.col("v").asc()))
    row = counts.first()
    return None if row is None else row["v"]


def most_billed_project(billing: DataFrame) -> str | None:
    """The project id with the most usage lines."""
    return top_value(billing, F.col("project.id"))


def most_billed_level1_folder(billing: DataFrame) -> str | None:
    """The level-1 folder id with the most usage lines."""
    return top_value(billing, P.segment(P.segments(F.col("project.ancestry_numbers")), 1))
