"""A billing table laid out by resource tree, so that reports on one subtree read a fraction of it.

Lines are sorted by organization and folder ids into files of neighbouring subtrees. Parquet keeps the least and
greatest id of every row group, and a filter on the id columns skips the groups that cannot hold a subtree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import paths as P
from canopy.operators.costs import filter_under_ancestor, path_to_levels

LEVELS = 4
_IDS = ["org_id", *[f"level_{k}_id" for k in range(1, LEVELS + 1)]]


def cluster_by_tree(billing: DataFrame) -> DataFrame:
    """``billing`` with its path's ids and ``folders`` (their number) as columns, sorted by them and by usage time.

    The time splits the lines of one folder, which may be most of the table, over several files.
    """
    depth = P.folder_depth(P.segments("project.ancestry_numbers"))
    order = [*_IDS, "usage_start_time"]
    return path_to_levels(billing, LEVELS).withColumn("folders", depth).repartitionByRange(*order).sortWithinPartitions(*order)


def clustered_under_ancestor(clustered: DataFrame, node_id: str) -> DataFrame:
    """Lines of a clustered table below an organization or folder, found by its id columns."""
    here = reduce(lambda a, b: a | b, [F.col(c) == node_id for c in _IDS])
    deeper = F.col("folders") > LEVELS
    # The first filter reaches the file scan; the second one decides, but cannot, as it looks into paths.
    return filter_under_ancestor(clustered.where(here | deeper), node_id)
