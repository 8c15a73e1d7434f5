"""Sorting and top-k with the database's NULL order.

A descending sort puts NULL first (NULL ranks above every number), and ties
break on the group key ascending with NULL first, so results are
deterministic.  Top-k plans as ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_order(value: str, tie_keys: list[str]) -> list[Column]:
    return [F.desc_nulls_first(value)] + [F.asc_nulls_first(k) for k in tie_keys]


def order_desc(df: DataFrame, value: str, tie_keys: list[str]) -> DataFrame:
    """Sort descending on ``value`` with NULL first, ties by the keys."""
    return df.orderBy(*desc_order(value, tie_keys))


def top_k(df: DataFrame, value: str, tie_keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of :func:`order_desc`."""
    return df.orderBy(*desc_order(value, tie_keys)).limit(int(k))


def with_position(df: DataFrame, value: str, tie_keys: list[str], alias: str = "position") -> DataFrame:
    """Number rows 1.. in :func:`order_desc` order.

    Used on already aggregated, bounded inputs (one row per zone or per kept
    group), where a single ordered partition is small.
    """
    w = Window.orderBy(*desc_order(value, tie_keys))
    return df.withColumn(alias, F.row_number().over(w).cast("int"))


def top_per_group(df: DataFrame, group: str, value: str, tie_keys: list[str]) -> DataFrame:
    """The best row of every ``group`` by :func:`order_desc` order.

    Runs on aggregated rows (a group holds at most one row per zone name), so
    each window partition is bounded by the size of the zone lookup.
    """
    w = Window.partitionBy(group).orderBy(*desc_order(value, tie_keys))
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def head_rows(df: DataFrame, n: int = 5, position: str = "index") -> DataFrame:
    """First ``n`` rows by file position (a bare limit has no order)."""
    return df.orderBy(F.col(position)).limit(int(n))
