"""Neighbours, rating levels and whole-shelf models against plain versions. All rows are made up."""

from collections import defaultdict

import numpy as np
import pytest
from shelfrank.operators.biases import predicted_by_levels, rating_levels
from shelfrank.operators.topk import top_k, unseen_top_k


def plain_links(pairs, k):
    readers = defaultdict(set)
    for user, book in pairs:
        readers[book].add(user)
    for a, own in readers.items():
        links = [(-(1_000_000 * len(own & other) // len(own)), b) for b, other in readers.items() if b != a and len(own & other) >= 2]
        yield from ((a, b, -link) for link, b in sorted(links)[:k])


def test_levels_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(2)
    rows = [(int(rng.integers(0, 12)), int(rng.integers(0, 9)), int(rng.choice([-1, 1, 3, 5]))) for _ in range(80)] + [(50, 60, 5), (50, 60, 5)]
    ids = sorted({("user", u) for u, _, _ in rows} | {("book", b) for _, b, _ in rows})
    chosen = np.zeros((len(rows), len(ids)))
    for i, (u, b, _) in enumerate(rows):
        chosen[i, [ids.index(("user", u)), ids.index(("book", b))]] = 1
    ratings = np.array([r for _, _, r in rows])
    numbers = np.linalg.solve(chosen.T @ chosen + 0.1 * np.diag(chosen.sum(0)), chosen.T @ (ratings - ratings.mean()))
    table = spark.createDataFrame(rows, "user_id long, book_id long, rating int")
    levels = rating_levels(table)
    found = {(r["side"], r["id"]): r for r in levels.collect()}
    assert sorted(found) == ids
    assert np.allclose([found[i]["level"] for i in ids], ratings.mean() + numbers, atol=1e-7)
    assert [found[i]["ratings"] for i in ids] == chosen.sum(0).tolist()
    predicted = sorted(r["prediction"] for r in predicted_by_levels(table, levels, float(ratings.mean())).collect())
    assert np.allclose(predicted, np.sort(ratings.mean() + chosen @ numbers), atol=1e-6)


def test_no_ratings_have_no_levels(spark):
    assert rating_levels(spark.createDataFrame([], "user_id long, book_id long, rating int")).count() == 0


@pytest.mark.parametrize("passes", [1, 3])
def test_lists_without_seen_books(spark, passes):
    rng = np.random.default_rng(3)
    books = {3 * i: rng.integers(0, 3, 3) / 2 for i in range(30)}
    readers = {u: (rng.integers(0, 3, 3) / 2, [int(b) for b in rng.integers(0, 90, n)] if n else None) for u, n in enumerate([0, 5, 20, 90])}
    readers[9] = (np.ones(3), list(books)[1:])
    expected = []
    for user, (x, seen) in readers.items():
        left = sorted((-float(x @ f), b) for b, f in books.items() if b not in (seen or []))[:4]
        expected += [(user, i, b, -s) for i, (s, b) in enumerate(left, 1)]
    users = spark.createDataFrame([(u, x.tolist(), seen) for u, (x, seen) in readers.items()], "id long, features array<float>, seen array<long>")
    items = spark.createDataFrame([(b, f.tolist()) for b, f in books.items()], "id long, features array<float>")
    assert sorted(map(tuple, unseen_top_k(users, items, 4, books_per_pass=30 // passes).collect())) == sorted(expected)
