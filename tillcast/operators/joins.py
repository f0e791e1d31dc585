"""Fact-to-dimension joins with a checked broadcast.

A dimension is broadcast only after counting it: at most ``max_rows`` rows
(``spark.tillcast.broadcastMaxRows``) go to every task. A larger side is left
to a shuffle join, where adaptive execution splits skewed keys (a hot SKU or
a large store) across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.config import broadcast_max_rows


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    limit = max_rows if max_rows is not None else broadcast_max_rows(dim.sparkSession)
    return dim.limit(limit + 1).count() <= limit


def bounded(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when its row count is within the bound."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(fact: DataFrame, dim: DataFrame, keys: Sequence[str] | str,
                   how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Equi-join on shared column names (the key appears once, first)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return fact.join(bounded(dim, max_rows), keys, how)
