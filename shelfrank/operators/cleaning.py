"""Cleaning of the shelf export: drop unrated rows and readers with too few ratings.

Counting per reader uses partial (map-side) aggregation, so the shuffle carries one row
per reader and task. Keeping the rows of active readers is a semi join whose hot readers
are salted (see :mod:`shelfrank.operators.skew`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import hot_keys, salted_semi_join

# A reader is active with more than 10 rated books: 11 or more, exactly 10 is dropped.
MIN_RATED_BOOKS = 11


def drop_unrated(interactions: DataFrame) -> DataFrame:
    """Rows with a rating that is neither NULL nor 0; negative and out-of-range ratings stay."""
    return interactions.where(F.col("rating") != 0)


def rated_book_counts(rated: DataFrame) -> DataFrame:
    """Per non-NULL reader, rows with a non-NULL book, repeats counted: (user_id, n_items)."""
    return (
        rated.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("book_id").alias("n_items"))
    )


def active_users(rated: DataFrame, min_items: int = MIN_RATED_BOOKS) -> DataFrame:
    return rated_book_counts(rated).where(F.col("n_items") >= min_items)


def keep_active(rated: DataFrame, min_items: int = MIN_RATED_BOOKS, **skew) -> DataFrame:
    """Rated rows of active readers, each row kept as often as it occurs."""
    counts = rated_book_counts(rated)
    active = counts.where(F.col("n_items") >= min_items)
    hot = hot_keys(counts, ["user_id"], "n_items", **skew)
    return salted_semi_join(rated, active, ["user_id"], hot)


def clean_interactions(interactions: DataFrame, min_items: int = MIN_RATED_BOOKS, **skew) -> DataFrame:
    """Rated rows of readers with at least ``min_items`` rated books (unordered)."""
    return keep_active(drop_unrated(interactions), min_items, **skew)
