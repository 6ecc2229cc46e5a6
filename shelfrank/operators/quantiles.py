"""Exact order statistics of a large column without sorting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def nth_smallest(counts: DataFrame, n: int) -> int | None:
    """The ``n``-th smallest value (from 1, repeats counted) of a table (value BIGINT, n BIGINT: how often it occurs).

    The range of values is counted in BUCKETS equal parts, then the part that holds the answer in as many, until it is a single
    value. Only one count for each part passes through the driver. None if there are fewer values.
    """
    low, high, total = counts.agg(F.min("value"), F.max("value"), F.sum("n")).first()
    if total is None or not 1 <= n <= total:
        return None
    while low < high:
        width = -(-(high - low + 1) // BUCKETS)
        part = F.expr(f"(value - {low}L) div {width}L").alias("part")
        sizes = counts.where(F.col("value").between(low, high)).groupBy(part).agg(F.sum("n").alias("n")).collect()
        for part, size in sorted(map(tuple, sizes)):
            if n <= size:
                break
            n -= size
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low
