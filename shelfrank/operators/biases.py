"""How generously readers rate, apart from how good their books are.

Every reader and every book gets a number, so that mean + reader + book comes as near as possible to the ratings, with a penalty on
large numbers. For given book numbers the best reader numbers are plain means, and the other way round. Taking turns
converges slowly; as the penalty bounds the rate, Chebyshev steps reach the same solution in about 25 turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_bounded, small_enough
from shelfrank.sources import store

PENALTY = 0.1
TOLERANCE = 1e-9
LEVEL_SCHEMA = "side STRING, id BIGINT, ratings BIGINT, level DOUBLE"


def rating_levels(rows: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """(side, id, ratings, level) of every reader ('user') and book ('book') of ``rows`` (user_id, book_id, rating; none missing).

    The level is the mean rating plus the number of the reader or book, ratings the number of its rows. The
    numbers minimise the sum over all rows of error^2 + penalty * (reader^2 + book^2). Without rows there are no levels.
    """
    store.ensure_checkpoint_dir(rows.sparkSession)
    pairs = rows.groupBy("user_id", "book_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total")).checkpoint()
    n, total = pairs.agg(F.sum("n"), F.sum("total")).first()
    if not n:
        return rows.sparkSession.createDataFrame([], LEVEL_SCHEMA)
    mean = total / n

    def best_numbers(side: str, other: str, numbers: DataFrame, few: bool) -> DataFrame:
        left_over = F.sum(F.col("total") - F.col("n") * (mean + F.col("number")))
        joined = join_bounded(pairs, numbers.select(other, "number"), [other], broadcast=few)
        return joined.groupBy(side).agg((left_over / ((1 + penalty) * F.sum("n"))).alias("number"), F.sum("n").alias("ratings"))

    books = pairs.select("book_id", F.lit(0.0).alias("number"), F.lit(0.0).alias("before")).distinct()
    few_books, few_readers = small_enough(books), small_enough(pairs.select("user_id").distinct())
    # Two turns shrink the error by this factor at least.
    rate = 1 / (1 + penalty) ** 2
    spread, weight, change = rate / (2 - rate), 1.0, None
    while change is None or change > tolerance:
        readers = best_numbers("user_id", "book_id", books, few_books)
        turned = best_numbers("book_id", "user_id", readers, few_readers).select("book_id", F.col("number").alias("turned"))
        step = F.col("number") + 2 / (2 - rate) * (F.col("turned") - F.col("number"))
        books = turned.join(books, "book_id").select(
            "book_id", (F.col("before") + weight * (step - F.col("before"))).alias("next"), F.col("number").alias("before")
        ).withColumnRenamed("next", "number").checkpoint()
        change = books.agg(F.max(F.abs(F.col("number") - F.col("before")))).first()[0]
        weight = 1 / (1 - spread**2 / 2) if weight == 1.0 else 1 / (1 - spread**2 * weight / 4)

    readers = best_numbers("user_id", "book_id", books, few_books).select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "ratings", "number")
    counts = pairs.groupBy("book_id").agg(F.sum("n").alias("ratings"))
    rated = books.join(counts, "book_id").select(F.lit("book").alias("side"), F.col("book_id").alias("id"), "ratings", "number")
    return readers.unionByName(rated).select("side", "id", "ratings", (F.col("number") + mean).alias("level"))


def predicted_by_levels(rows: DataFrame, levels: DataFrame, mean: float) -> DataFrame:
    """(rating, prediction) of the ``rows`` whose reader and book both have a level; ``mean`` is the mean rating behind the levels."""
    for side in ("user", "book"):
        own = levels.where(F.col("side") == side).select(F.col("id").alias(f"{side}_id"), F.col("level").alias(side))
        rows = join_bounded(rows, own, [f"{side}_id"])
    return rows.select("rating", (F.col("user") + F.col("book") - mean).alias("prediction"))
