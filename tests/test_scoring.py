"""Blocked catalogue scoring against brute force on small made-up factor tables."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfrank.operators import approx, topk


def _tables(spark, n_users=40, n_books=90, dim=4, seed=3):
    rng = np.random.default_rng(seed)
    # Made-up factors on a coarse grid so that many scores tie exactly.
    users = [(int(u), [float(x) for x in rng.integers(0, 4, dim) / 4]) for u in range(n_users)]
    books = [(int(b) * 7 + 1, [float(x) for x in rng.integers(0, 4, dim) / 4]) for b in range(n_books)]
    schema = "id BIGINT, features ARRAY<FLOAT>"
    return users, books, spark.createDataFrame(users, schema), spark.createDataFrame(books, schema)


def _brute_top(users, books, k):
    out = {}
    for uid, uf in users:
        scored = sorted(((-float(np.float32(np.dot(np.float32(uf), np.float32(bf)))), bid) for bid, bf in books))
        out[uid] = [bid for _, bid in scored[:k]]
    return out


def test_top_k_ties_go_to_smaller_id(spark):
    users, books, u, b = _tables(spark)
    got = topk.top_k(u, b, 5)
    lists = {r["user_id"]: [x["book_id"] for x in sorted(r["s"], key=lambda s: s["position"])]
             for r in got.groupBy("user_id").agg(F.collect_list(F.struct("position", "book_id")).alias("s")).collect()}
    assert lists == _brute_top(users, books, 5)


def test_passes_merge_to_the_same_lists(spark):
    _, _, u, b = _tables(spark)
    one = topk.top_k(u, b, 7).collect()
    many = topk.top_k(u, b, 7, books_per_pass=20).collect()
    assert sorted(map(tuple, one), key=lambda t: (t[0], t[1])) == sorted(map(tuple, many), key=lambda t: (t[0], t[1]))


def test_auc_matches_pair_counting(spark):
    users, books, u, b = _tables(spark, n_users=12, n_books=30)
    truth = {uid: [books[(uid * 5 + j) % 30][0] for j in range(3 + uid % 4)] for uid, _ in users}
    readers = u.join(spark.createDataFrame(list(truth.items()), "id BIGINT, truth ARRAY<BIGINT>"), "id")
    got = {r["user_id"]: r["auc"] for r in topk.catalogue_auc(readers, b).collect()}
    bf = dict(books)
    for uid, uf in users:
        t = set(truth[uid])
        s = {bid: float(np.float32(np.dot(np.float32(uf), np.float32(f)))) for bid, f in bf.items()}
        pairs = list(itertools.product(t, set(bf) - t))
        want = sum(1.0 if s[p] > s[q] else 0.5 if s[p] == s[q] else 0.0 for p, q in pairs) / len(pairs)
        assert abs(got[uid] - want) < 1e-12


def test_bulk_selection_equals_per_row_selection():
    rng = np.random.default_rng(0)
    for trial in range(200):
        c, n, k = rng.integers(1, 30), rng.integers(1, 60), rng.integers(1, 70)
        coarse = (rng.integers(0, 5, size=(c, n)) / 4).astype(np.float32)
        scores = coarse if trial % 2 else rng.random((c, n)).astype(np.float32)
        kk = min(int(k), int(n))
        bulk = topk._best_rows(scores, kk)
        for r in range(c):
            assert list(bulk[r]) == list(topk._best_positions(scores[r], kk))


def test_catalogue_metrics_over_many_passes_equal_one_pass(spark):
    rng = np.random.default_rng(5)
    users = [(i, rng.integers(0, 32, 4).astype(float).tolist(), rng.choice(60, 5, replace=False).tolist()) for i in range(20)]
    books = [(i, rng.integers(0, 32, 4).astype(float).tolist()) for i in range(60)]
    u = spark.createDataFrame(users, "id BIGINT, features ARRAY<FLOAT>, truth ARRAY<BIGINT>")
    b = spark.createDataFrame(books, "id BIGINT, features ARRAY<FLOAT>")
    for metric in (lambda **kw: topk.catalogue_hits(u, b, 9, **kw), lambda **kw: topk.catalogue_auc(u, b, **kw)):
        one = sorted(map(tuple, metric().collect()))
        many = sorted(map(tuple, metric(books_per_pass=13).collect()))
        assert len(one) == 20
        assert [r[0] for r in many] == [r[0] for r in one]
        assert np.allclose([r[1:] for r in many], [r[1:] for r in one])


def test_short_vectors_are_scanned_only_where_they_can_matter():
    rng = np.random.default_rng(7)
    for trial in range(60):
        n, k = int(rng.integers(1, 6000)), int(rng.integers(1, 40))
        books = rng.normal(size=(n, 5)) * rng.exponential(size=(n, 1)) if trial % 2 else rng.integers(0, 4, (n, 5)) / 4
        readers = rng.normal(size=(20, 5)) if trial % 3 else rng.integers(0, 4, (20, 5)) / 4
        books, readers = books.astype(np.float32), readers.astype(np.float32)
        lengths = topk._lengths(books)
        longest = np.argsort(-lengths, kind="stable")
        found = {}
        for rows, best, _ in topk.best_books(readers, (np.arange(n), books, longest, lengths[longest]), k):
            found.update(zip(rows.tolist(), best.tolist(), strict=True))
        scores = readers.astype(np.float64) @ books.T.astype(np.float64)
        for row in range(20):
            assert np.allclose(scores[row][found[row]], np.sort(scores[row])[::-1][:k], atol=1e-5)
            if not trial % 2 and not trial % 3:
                assert found[row] == np.lexsort((np.arange(n), -scores[row]))[:k].tolist()


def test_short_vectors_are_not_scored_for_lists_without_seen_books():
    rng = np.random.default_rng(11)
    books = rng.normal(size=(6000, 4)).astype(np.float32)
    books[2000:] *= 0.01
    lengths = topk._lengths(books)
    longest = np.argsort(-lengths, kind="stable")
    readers = rng.normal(size=(5, 4)).astype(np.float32)
    scores = readers @ books[:2000].T
    # Every reader has its best 20 books.
    seen = np.argsort(-scores, axis=1)[:, :20]
    expected = np.argsort(-scores, axis=1)[:, 20:25]
    # Made-up values that would win if the short vectors were scored.
    books[2000:] = 1000 * np.sign(readers[0])
    users = pa.RecordBatch.from_pydict({"id": list(range(5)), "features": readers.tolist(), "seen": seen.tolist()})
    found = pa.Table.from_batches(topk.unseen_scorer(5)(users, (np.arange(6000), books, longest, lengths[longest]))).to_pylist()
    assert {(r["user_id"], r["position"]): r["book_id"] for r in found} == {(u, i + 1): expected[u][i] for u in range(5) for i in range(5)}


def test_few_readers_have_the_same_lists(spark):
    _, _, u, b = _tables(spark)
    assert sorted(map(tuple, topk.top_k_of_few(u, b, 7).collect())) == sorted(map(tuple, topk.top_k(u, b, 7).collect()))


def test_approximate_lists_do_not_collect_the_catalogue(spark, monkeypatch):
    _, _, u, b = _tables(spark)
    exact = sorted(map(tuple, topk.top_k(u, b, 5).collect()))
    monkeypatch.delattr(topk, "packed")
    assert sorted(map(tuple, approx.approx_top_k(u, b, 5, candidates=90).collect())) == exact


def test_lists_partition_few_of_the_scores(monkeypatch):
    scores = np.random.default_rng(3).random((6, 20_000)).astype(np.float32)
    scores[1] = 0.5
    scores[2] = np.round(scores[2], 2)
    expected = [topk._best_positions(row, 10) for row in scores]
    sizes = []
    for name in ("partition", "argpartition"):
        real = getattr(np, name)
        monkeypatch.setattr(np, name, lambda a, *args, real=real, **kwargs: sizes.append(a.size) or real(a, *args, **kwargs))
    assert np.array_equal(topk._best_rows(scores, 10), expected)
    # Two rows have many equal scores and are taken one by one.
    assert sum(sizes) < 2 * scores.shape[1] + scores.size / 10
