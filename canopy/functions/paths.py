"""Column expressions over materialized resource paths.

A billing path (``project.ancestry_numbers``) looks like ``/org/folder1/folder2/``: the
organization id first, then the folder ids from level 1 down, slashes at both ends, the
project itself not included. Ids are digit strings of different widths, so every test here
works on whole segments rather than substrings (``/1/22/`` is not below ``2``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(path: Column | str) -> Column:
    """Non-empty parts of a path between ``/``; NULL for a NULL path.

    Accepts both the billing form (``/1/2/``) and the lineage form without a trailing
    slash (``/1/2``).
    """
    return F.array_remove(F.split(F.col(path) if isinstance(path, str) else path, "/"), "")


def segment(segs: Column, k: int) -> Column:
    """The k-th segment (0 is the organization, k is folder level k); NULL past the end."""
    return F.get(segs, k)


def org_id(segs: Column) -> Column:
    """The organization id: the first segment."""
    return F.get(segs, 0)


def last_segment(segs: Column) -> Column:
    """The node a project sits directly under: the last segment."""
    return F.get(segs, F.size(segs) - 1)


def folder_depth(segs: Column) -> Column:
    """Number of folder segments below the organization."""
    return F.size(segs) - 1


def is_under(segs: Column, node_id: Column | str) -> Column:
    """True when the node id equals one whole segment of the path."""
    node = F.lit(node_id) if isinstance(node_id, str) else node_id
    return F.array_contains(segs, node)


def level_ids(segs: Column, levels: int = 4) -> list[Column]:
    """Folder ids for levels 1..levels, NULL past the path's depth (never an empty string)."""
    return [F.get(segs, k) for k in range(1, levels + 1)]
