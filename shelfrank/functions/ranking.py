"""Ranking metrics as array expressions, evaluated JVM-side per reader.

For one reader, ``T`` is the set of relevant books, ``hit(i)`` is 1 when the i-th
recommendation (from 1) is in ``T`` and ``H(i)`` counts hits up to i.

- average precision: sum of hit(i) * H(i) / i over the whole list, divided by |T|
  (not truncated at k: the divisor is all relevant books)
- precision at k: H(k) / k, dividing by k even for shorter lists
- binary NDCG at k: sum_{i<=k} hit(i) / log2(i+1) over sum_{i<=min(k,|T|)} 1 / log2(i+1)

A reader with an empty ``T`` scores 0 on all three. These are the definitions of Spark's
``RankingMetrics``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _truth(truth: Column) -> Column:
    return F.array_distinct(F.filter(truth, lambda x: x.isNotNull()))


def _hits(pred: Column, truth: Column, upto: Column | None = None) -> Column:
    items = pred if upto is None else F.slice(pred, 1, upto)
    t = _truth(truth)
    return F.size(F.filter(items, lambda x: F.array_contains(t, x)))


def average_precision(pred: Column, truth: Column) -> Column:
    t = _truth(truth)
    start = F.struct(F.lit(0).alias("h"), F.lit(0.0).alias("s"))

    def step(acc, i):
        hit = F.array_contains(t, F.element_at(pred, i))
        h = acc["h"] + 1
        return F.when(hit, F.struct(h.alias("h"), (acc["s"] + h / i).alias("s"))).otherwise(acc)

    total = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(pred), F.lit(1))), start, step, lambda acc: acc["s"])
    total = F.when(F.size(pred) == 0, F.lit(0.0)).otherwise(total)
    return F.when(F.size(t) == 0, F.lit(0.0)).otherwise(total / F.size(t))


def precision_at(pred: Column, truth: Column, k: int) -> Column:
    t = _truth(truth)
    return F.when(F.size(t) == 0, F.lit(0.0)).otherwise(_hits(pred, truth, F.lit(k)) / F.lit(float(k)))


def _gain(i: Column) -> Column:
    return 1.0 / F.log2(i + 1)


def ndcg_at(pred: Column, truth: Column, k: int) -> Column:
    t = _truth(truth)
    n_pred = F.least(F.size(pred), F.lit(k))
    n_ideal = F.least(F.size(t), F.lit(k))
    dcg = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_pred, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when((i <= n_pred) & F.array_contains(t, F.element_at(pred, i)), _gain(i)).otherwise(0.0),
    )
    ideal = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_ideal, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= n_ideal, _gain(i)).otherwise(0.0),
    )
    return F.when(F.size(t) == 0, F.lit(0.0)).otherwise(dcg / ideal)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, accumulated in float left to right."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("float"), lambda acc, x: acc + x)
