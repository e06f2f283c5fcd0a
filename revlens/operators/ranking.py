"""Top-k, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered from 1.

    ``row_number() <= k`` over a partitioned window plans as a
    ``WindowGroupLimit`` on both sides of the shuffle, so each map task
    sends at most ``k`` rows per group: a hot group costs no more than any
    other. ``order`` must end in a unique key for a repeatable answer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``.

    Sort-and-limit plans as ``TakeOrderedAndProject``: every task keeps its own
    top ``k`` and only those reach the final merge. The optional rank column
    numbers the kept rows after the limit, over ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
