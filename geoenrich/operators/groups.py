"""Joins of rows to per-group values where one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one row in this many.  Fewer groups than that can be.
LARGE_SHARE = 2_000


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row per ``key`` and the group's ``size``.

    The rows of large groups are joined where they lie: there are fewer than
    ``LARGE_SHARE`` such groups, so they can go to every task.  Only the others are moved.
    ``groups`` is read several times and should be a stored table.  It may hold a few rows per key, each
    with the size.  Keys must not be null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * LARGE_SHARE > total
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(*key), key, "left_anti").join(groups.where(~is_large), key, "left")
    return rows.join(large, key).unionByName(others)
