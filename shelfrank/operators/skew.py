"""Skew-safe building blocks for per-key work.

One key (for example the placeholder reader of deleted accounts) may hold a large share of
all rows. A plain shuffle join or a window partitioned by such a key sends all its rows to
one task. The helpers here find the hot keys from a per-key count and spread their rows:

- :func:`hot_keys` keeps the keys holding more than ``1 / max_hot`` of all rows. There
  are fewer than ``max_hot`` such keys, so their list has a proven size bound and can be
  broadcast.
- :func:`salted_semi_join` spreads a hot key's rows over ``salts`` tasks and replicates
  only that key on the small side.
- :func:`number_within_groups` numbers rows within groups by a sort order, cutting hot
  groups into ranges of the leading sort column and adding each range's offset, so no
  task sorts a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_HOT = 1000
DEFAULT_SALTS = 32
DEFAULT_MIN_HOT_ROWS = 100_000
DEFAULT_PIECES = 256


def hot_keys(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    max_hot: int = DEFAULT_MAX_HOT,
    min_rows: int = DEFAULT_MIN_HOT_ROWS,
) -> DataFrame | None:
    """Keys of ``counts`` holding more than ``total / max_hot`` and more than ``min_rows`` rows,
    as a small local table, or None when there are none.

    Fewer than ``max_hot`` keys can pass the threshold, so collecting them is bounded; the
    total is a scalar subquery over the same counts.
    """
    total = counts.select(F.sum(count_col)).scalar()
    threshold = F.greatest(total / F.lit(max_hot), F.lit(min_rows))
    rows = counts.where(F.col(count_col) > threshold).select(*keys).limit(max_hot).collect()
    if not rows:
        return None
    return counts.sparkSession.createDataFrame(rows, counts.select(*keys).schema)


def salted_semi_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows of ``big`` whose ``keys`` occur in ``small`` (a left semi join) with hot keys
    salted: their rows go to ``salts`` tasks by a hash of the whole row, and only the
    hot keys of ``small`` are replicated ``salts`` times."""
    keys = list(keys)
    if hot is None:
        return big.join(small.select(*keys), keys, "left_semi")
    flag = hot.select(*keys).distinct().withColumn("_hot", F.lit(True))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    left = (
        big.join(F.broadcast(flag), keys, "left")
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    right = (
        small.select(*keys)
        .join(F.broadcast(flag), keys, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return left.join(right, [*keys, "_salt"], "left_semi").drop("_salt")


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out_col: str = "row_number",
    max_hot: int = DEFAULT_MAX_HOT,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    pieces: int = DEFAULT_PIECES,
) -> DataFrame:
    """``row_number()`` over ``group_cols`` ordered by ``order_cols`` (ascending, NULLs
    first), computed without sorting any hot group in a single task.

    Hot groups are cut at approximate quantiles of the leading order column; rows with
    equal leading values stay in one piece, so the numbering is exactly that of one window.
    Each piece is numbered by its own window and shifted by the rows of earlier pieces.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    lead = order_cols[0]
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    hot = hot_keys(sizes, group_cols, "_rows", max_hot=max_hot, min_rows=min_hot_rows)
    if hot is None:
        plain = Window.partitionBy(*group_cols).orderBy(*_ordered(order_cols))
        return df.withColumn(out_col, F.row_number().over(plain).cast("int"))
    probs = [i / pieces for i in range(1, pieces)]
    # At most max_hot groups with pieces - 1 cut points each: a bounded broadcast.
    cuts = (
        df.join(F.broadcast(hot), group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.percentile_approx(lead, probs, 10 * pieces).alias("_cuts"))
    )
    piece = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(
        F.size(F.filter("_cuts", lambda c: c < F.col(lead)))
    )
    cut = df.join(F.broadcast(cuts), group_cols, "left").withColumn("_piece", piece)
    offsets = (
        cut.where(F.col("_cuts").isNotNull())
        .groupBy(*group_cols, "_piece")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(
                    Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    window = Window.partitionBy(*group_cols, "_piece").orderBy(*_ordered(order_cols))
    return (
        cut.drop("_cuts")
        .join(F.broadcast(offsets), [*group_cols, "_piece"], "left")
        .withColumn(out_col, (F.row_number().over(window) + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint"))
        .drop("_piece", "_offset")
    )


# Largest small side, in rows, that is broadcast; beyond it joins shuffle both sides.
BROADCAST_MAX_ROWS = 5_000_000


def find_hot(
    big: DataFrame, keys: Sequence[str], max_hot: int = DEFAULT_MAX_HOT, min_hot_rows: int = DEFAULT_MIN_HOT_ROWS
) -> DataFrame | None:
    """Hot keys of ``big`` by row count (see :func:`hot_keys`)."""
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return hot_keys(counts, list(keys), "_rows", max_hot=max_hot, min_rows=min_hot_rows)


def small_enough(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``small`` may be broadcast (a row count checked here)."""
    return small.count() <= max_rows


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join with ``small`` broadcast when its row count (checked here, unless the caller
    passes the outcome of an earlier check) is at most ``max_rows``, else a shuffle join."""
    if broadcast is None:
        broadcast = small_enough(small, max_rows)
    if broadcast:
        return big.join(F.broadcast(small), list(keys), how)
    return big.join(small, list(keys), how)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: int = DEFAULT_SALTS,
    max_hot: int = DEFAULT_MAX_HOT,
    min_hot_rows: int = DEFAULT_MIN_HOT_ROWS,
    hot: DataFrame | None | str = "find",
) -> DataFrame:
    """Inner, left or left-semi join of ``big`` with ``small`` (unique on ``keys``) where keys
    that hold a large share of ``big`` are salted on ``big`` and replicated on ``small``.
    ``hot`` may pass keys found earlier (or None for none) to skip finding them again."""
    keys = list(keys)
    if isinstance(hot, str):
        hot = find_hot(big, keys, max_hot, min_hot_rows)
    if hot is None:
        return big.join(small, keys, how)
    flag = hot.withColumn("_hot", F.lit(True))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    left = (
        big.join(F.broadcast(flag), keys, "left")
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    right = (
        small.join(F.broadcast(flag), keys, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")
