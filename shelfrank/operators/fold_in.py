"""Reader vectors for readers that a saved model does not know, from their ratings and the model's books.

A reader's vector x minimises the squared error of x · f over the reader's ratings plus ``reg_param`` times their
number times |x|^2, with no entry below zero: one half-step of non-negative ALS. The sums this needs have as many entries as
a small matrix, so they are added up before the shuffle and a reader with many ratings costs no single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_bounded

# The functions here run in Python workers; pickle this module by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REG_PARAM = 0.1
MAX_SWEEPS = 10_000


def non_negative_solutions(squares: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each positive definite matrix A and vector b, the x >= 0 that minimises x'Ax / 2 - b'x.

    Coordinate descent on all problems at once finds which entries are zero; the others then solve their linear equations.
    """
    n, d = products.shape
    x = np.zeros((n, d))
    diagonal = np.einsum("nii->ni", squares)
    for _ in range(MAX_SWEEPS):
        before = x.copy()
        for j in range(d):
            x[:, j] = np.maximum(0, x[:, j] + (products[:, j] - np.einsum("ni,ni->n", squares[:, j], x)) / diagonal[:, j])
        if np.abs(x - before).max(initial=0) <= 1e-13 * max(1, np.abs(x).max(initial=0)):
            break
    free = x > 0
    equations = np.where(free[:, :, None] & free[:, None, :], squares, np.eye(d))
    exact = np.linalg.solve(equations, np.where(free, products, 0)[:, :, None])[:, :, 0]
    return np.where((exact >= 0).all(axis=1)[:, None], exact, x)


def _solver(rank: int, reg_param: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(rank)
        for batch in batches:
            squares = np.zeros((len(batch), rank, rank))
            squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = np.stack(batch["squares"]) if len(batch) else 0
            squares += reg_param * batch["n"].to_numpy(float)[:, None, None] * np.eye(rank)
            products = np.stack(batch["products"]) if len(batch) else np.zeros((0, rank))
            yield pd.DataFrame({"id": batch["id"], "features": list(non_negative_solutions(squares, products))})

    return run


def fold_in(ratings: DataFrame, books: DataFrame, reg_param: float = REG_PARAM) -> DataFrame:
    """(id, features) of every reader in ``ratings`` (user_id, book_id, rating) with a book in ``books`` (id, features).
    Repeated rows count each time."""
    first = books.select(F.size("features")).first()
    rank = first[0] if first else 1
    factors = books.select(F.col("id").alias("book_id"), F.col("features").cast("array<double>").alias("f"))
    f = [F.col("f")[i] for i in range(rank)]
    sums = join_bounded(ratings.select("user_id", "book_id", "rating"), factors, ["book_id"]).groupBy(F.col("user_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(f[i] * f[j]) for i in range(rank) for j in range(i, rank)]).alias("squares"),
        F.array(*[F.sum(x * F.col("rating")) for x in f]).alias("products"),
    )
    return sums.mapInPandas(_solver(rank, reg_param), "id BIGINT, features ARRAY<DOUBLE>")
