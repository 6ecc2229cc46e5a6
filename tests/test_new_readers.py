"""Vectors for unknown readers, similar books and splits by time, against plain versions. All rows are made up."""

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import topk
from shelfrank.operators.fold_in import fold_in, non_negative_solutions
from shelfrank.operators.quantiles import nth_smallest
from shelfrank.plans import evaluate, feed, temporal
from tests.conftest import assert_same_rows, duck


def plain_solution(squares, products):
    """The best of all solutions with some entries zero."""
    best, found = np.inf, None
    for free in itertools.product([False, True], repeat=len(products)):
        free = np.array(free)
        x = np.zeros(len(products))
        x[free] = np.linalg.solve(squares[np.ix_(free, free)], products[free])
        loss = x @ squares @ x / 2 - products @ x
        if (x >= 0).all() and loss < best - 1e-12:
            best, found = loss, x
    return found


def test_fold_in_minimises_the_penalised_error(spark):
    rng = np.random.default_rng(3)
    books = rng.integers(0, 32, (30, 4)) / 16
    ratings = [(int(rng.integers(0, 12)), int(rng.integers(0, 33)), int(rng.choice([-1, 1, 2, 5, 45]))) for _ in range(150)] + [(99, 77, 5)]
    catalogue = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(books)], "id long, features array<float>")
    found = {r["id"]: r["features"] for r in fold_in(spark.createDataFrame(ratings, "user_id long, book_id long, rating int"), catalogue).collect()}
    assert set(found) == {u for u, b, _ in ratings if b < 30}
    for user, x in found.items():
        f = np.array([books[b] for u, b, _ in ratings if u == user and b < 30])
        r = np.array([r for u, b, r in ratings if u == user and b < 30])
        assert np.allclose(x, plain_solution(f.T @ f + 0.1 * len(r) * np.eye(4), f.T @ r), atol=1e-9)


def test_solutions_of_no_problems():
    assert non_negative_solutions(np.zeros((0, 3, 3)), np.zeros((0, 3))).shape == (0, 3)


def test_cold_readers_get_lists(spark, sf001):
    found = evaluate.recommend_cold_readers(spark, sf001)
    known = spark.read.parquet(f"{sf001}/user_factors.parquet")
    assert found.join(known, "user_id").count() == 0
    lists = found.groupBy("user_id").agg(F.count_distinct("book_id").alias("n"), F.max("position").alias("last"))
    assert lists.count() > 0 and lists.where("n <> 10 or last <> 10").count() == 0


@pytest.mark.parametrize("passes", [1, 3])
def test_similar_books(spark, passes):
    rng = np.random.default_rng(4)
    vectors = [(3 * i, (rng.integers(0, 3, 4) / 4).tolist()) for i in range(60)]
    books = spark.createDataFrame(vectors, "id long, features array<float>")
    expected = []
    for a, f in vectors:
        rows = [(-round(np.dot(f, g) / np.linalg.norm(f) / np.linalg.norm(g), 6), b) for b, g in vectors if b != a and any(f) and any(g)]
        expected += [(a, i, b, -s) for i, (s, b) in enumerate(sorted(rows)[:10], 1)]
    found = topk.most_similar(books, 10, books_per_pass=60 // passes).select("id", "position", "similar_id", "similarity").collect()
    assert [tuple(r)[:3] for r in sorted(found)] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in sorted(found)], [r[3] for r in expected])


def test_nth_smallest(spark):
    values = np.random.default_rng(5).choice(np.append(np.arange(-50, 50), 10**15), 500)
    counts = spark.createDataFrame([(int(v),) for v in values], "value long").groupBy("value").agg(F.count("*").alias("n"))
    for n in (1, 17, 250, 499, 500):
        assert nth_smallest(counts, n) == np.sort(values)[n - 1]
    assert nth_smallest(counts, 501) is None and nth_smallest(counts.limit(0), 1) is None


@pytest.mark.parametrize("hours", [[0] * 10, list(range(10)), [5, 1, 1, 1, 1, 1, 1, 9, 9, 9], [None] * 3, []])
def test_split_by_time_keeps_equal_times_together(spark, hours):
    times = [None if h is None else datetime(2026, 3, 1) + timedelta(hours=h) for h in hours]
    rows = temporal.split_by_time(spark.createDataFrame([(t,) for t in times], "shelved_at timestamp_ntz")).collect()
    dated = [t for t in times if t]
    for row in rows:
        share = sum(t < row["shelved_at"] for t in dated) / len(dated) if row["shelved_at"] else None
        assert row["split"] == ("undated" if share is None else "train" if share < 0.6 else "val" if share < 0.8 else "test")


def test_jobs_equal_their_sql(spark, odd):
    con = duck(odd)
    assert_same_rows(temporal.temporal_split(spark, odd), con, temporal.TEMPORAL_SPLIT_SQL)
    assert_same_rows(evaluate.popularity_baseline(spark, odd), con, evaluate.POPULARITY_BASELINE_SQL)
    assert_same_rows(evaluate.similar_books(spark, odd), con, evaluate.SIMILAR_BOOKS_SQL)
    assert_same_rows(feed.refreshed_splits(spark, odd), con, feed.REFRESHED_SPLITS_SQL)
    assert_same_rows(feed.refreshed_splits(spark, odd), con, feed.REFRESHED_SPLITS_SQL)


def test_backtest_knows_its_training_rows(spark, sf001):
    rows = {r["split"]: r for r in temporal.temporal_backtest(spark, sf001, rank=5).collect()}
    assert rows["train"]["rows"] == rows["train"]["known_rows"] and rows["train"]["rmse"] < rows["train"]["baseline_rmse"]
    assert rows["val"]["rows"] >= rows["val"]["known_rows"] > 0
