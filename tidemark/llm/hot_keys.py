"""Joins of rows with their groups, where one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, which has each ``key`` once.

    ``size`` is the number of a group's rows and ``total`` that of all rows.  Fewer
    than ``MOST_HOT`` groups can hold more than one in ``MOST_HOT`` of the rows each;
    these are broadcast, so that their rows stay where they are.
    """
    large = F.col(size) > total / MOST_HOT
    hot = F.broadcast(groups.filter(large))
    rest = rows.join(F.broadcast(groups.filter(large).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(rest.join(groups.filter(~large), key))
