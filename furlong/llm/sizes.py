"""Joins that send a side to every task only when it is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that may go to every task, about 30 MB.
SMALL_ROWS = 1_000_000


def small_side(table: DataFrame, weight: str = "1", limit: int = SMALL_ROWS) -> DataFrame:
    """``table``, marked for broadcast if the sum of ``weight`` over its rows is within ``limit``.

    ``table`` should be a checkpoint or another cheap scan, as it is counted first.
    """
    total = table.agg(F.sum(F.expr(weight))).first()[0] or 0
    return F.broadcast(table) if total <= limit else table
