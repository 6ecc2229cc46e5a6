"""Scoring of readers against the book catalogue.

Exact top-k, catalogue precision and AUC need every (reader, book) score; the score
matrix is never materialised as rows. The catalogue is packed into arrays and broadcast, after its size is
checked, and readers stream past it (``mapInArrow``); no book row is shuffled and only the
per-reader result leaves a task. A catalogue of more than ``books_per_pass`` books is taken in several
passes, whose results are merged.

A reader's list needs only the longest book vectors: the score of a book is at most the
product of both lengths. The scores of some of the longest books tell how good a book must be at least, and
the scan ends where no shorter vector can reach that.

Ties in score go to the smaller book id: books are kept sorted by id and selection orders by
(score descending, position ascending).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.ranking import dot

# The functions here run in Python workers; pickle this module by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Books of one broadcast: 100 MB at rank 10.
BOOKS_PER_PASS = 2_000_000
# Scores computed by one task; small jobs use all cores as long as a task has SMALL_TASK scores.
SCORES_PER_TASK = 1_000_000_000
SMALL_TASK = 10_000_000
# Scores of one chunk of readers stay below this many float32 cells (64 MB).
CHUNK_CELLS = 16_000_000
# Books of a group whose highest score is looked at first.
GROUP = 64
# Lengths are compared with this margin, as float32 scores are rounded.
ROUNDING = 1 + 1e-5

TOPK_SCHEMA = "user_id BIGINT, position INT, book_id BIGINT, score FLOAT"

# Ids in ascending order, their vectors, positions by falling vector length, and those lengths.
Catalogue = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def packed(items: DataFrame) -> Catalogue:
    """The books (id, features) as arrays on the driver; callers check their number first."""
    return _catalogue(items.select("id", F.col("features").cast("array<float>")).toArrow())


def _catalogue(table: pa.Table) -> Catalogue:
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    vectors = _vectors(pa.concat_arrays(table.column("features").chunks)) if len(ids) else np.zeros((0, 0), np.float32)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    lengths = _lengths(vectors)
    longest = np.argsort(-lengths, kind="stable")
    return ids, vectors, longest, lengths[longest]


def _chunks(n_users: int, n_items: int):
    step = max(1, CHUNK_CELLS // max(1, n_items))
    for start in range(0, n_users, step):
        yield start, min(n_users, start + step)


def _best_positions(row: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores, best first; equal scores keep position order."""
    n = row.shape[0]
    if k >= n:
        return np.lexsort((np.arange(n), -row))
    kth = np.partition(row, n - k)[n - k]
    cand = np.flatnonzero(row >= kth)
    order = np.lexsort((cand, -row[cand]))
    return cand[order[:k]]


def _best_rows(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best scores of every row, best first, equal scores in position order.

    The k-th highest of the maxima of groups of books is a lower bound of the k-th best score, which few books reach. Only
    these are sorted. Rows where many do, as their scores are equal, go through :func:`_best_positions`."""
    c, n = scores.shape
    k = min(k, n)
    size = max(1, min(GROUP, n // (8 * k)))
    groups = n // size
    highest = scores[:, : groups * size].reshape(c, size, groups).max(axis=1)
    reached = scores >= np.partition(highest, groups - k, axis=1)[:, groups - k, None]
    many = np.flatnonzero(np.count_nonzero(reached, axis=1) > 4 * k + 100)
    reached[many] = False
    reached[many, :k] = True
    row, book = np.divmod(np.flatnonzero(reached), n)
    order = np.lexsort((book, -scores[row, book], row))
    best = book[order][np.searchsorted(row, np.arange(c))[:, None] + np.arange(k)]
    for r in many:
        best[r] = _best_positions(scores[r], k)
    return best


def _scores(readers: np.ndarray, catalogue: Catalogue, books: np.ndarray, seen: pa.ListArray | None) -> np.ndarray:
    """Scores of the books at the ascending positions ``books``; those of each reader's ``seen`` book ids are -inf."""
    scores = readers @ catalogue[1][books].T
    if seen is not None:
        ids = catalogue[0][books]
        row, book = np.repeat(np.arange(len(readers)), seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
        place = np.minimum(np.searchsorted(ids, book), len(ids) - 1)
        listed = ids[place] == book
        scores[row[listed], place[listed]] = -np.inf
    return scores


def best_books(
    readers: np.ndarray, catalogue: Catalogue, k: int, seen: pa.ListArray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of (rows of ``readers``, positions of their k best books, scores), best first. With ``seen``, the book ids that each
    reader has, these score -inf."""
    _, vectors, longest, lengths = catalogue
    k = min(k, len(vectors))
    # The k-th best of some long books is a lower bound of the k-th best of all.
    some = np.sort(longest[: 4 * k + 1000])
    least = np.concatenate([
        np.partition(_scores(readers[lo:hi], catalogue, some, None if seen is None else seen.slice(lo, hi - lo)), len(some) - k, axis=1)[:, len(some) - k]
        for lo, hi in _chunks(len(readers), len(some))
    ]).astype(np.float64)
    own = _lengths(readers)
    needed = np.divide(least, own * ROUNDING, out=np.zeros(len(own)), where=(own > 0) & (least > 0))
    reach = np.maximum(k, np.searchsorted(-lengths, -needed, "right"))
    order = np.argsort(reach, kind="stable")
    lo = 0
    while lo < len(order):
        # Readers of similar reach go together.
        hi = lo + int(np.searchsorted(reach[order[lo:]] * np.arange(1, len(order) - lo + 1), CHUNK_CELLS, "right"))
        rows = order[lo : max(hi, lo + 1)]
        books = np.sort(longest[: reach[rows[-1]]])
        scores = _scores(readers[rows], catalogue, books, None if seen is None else seen.take(pa.array(rows)))
        best = _best_rows(scores, k)
        yield rows, books[best], np.take_along_axis(scores, best, 1)
        lo += len(rows)


def _auc_of(row: np.ndarray, pos: np.ndarray) -> float:
    """Share of (positive, other) pairs with the positive scored higher, ties counting half."""
    n, m = row.shape[0], pos.shape[0]
    ordered = np.sort(row)
    sp = row[pos]
    less_all = np.searchsorted(ordered, sp, "left")
    ties_all = np.searchsorted(ordered, sp, "right") - less_all
    ordered_p = np.sort(sp)
    less_p = np.searchsorted(ordered_p, sp, "left")
    ties_p = np.searchsorted(ordered_p, sp, "right") - less_p
    wins = (less_all - less_p).sum() + 0.5 * (ties_all - ties_p).sum()
    return float(wins) / (m * (n - m))


Scorer = Callable[[pa.RecordBatch, Catalogue], Iterator[pa.RecordBatch]]


def top_k_scorer(k: int) -> Scorer:
    def run(users: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
        ids = users.column("id").to_numpy()
        for rows, best, scores in best_books(_vectors(users.column("features")), catalogue, k):
            n = best.shape[1]
            columns = [np.repeat(ids[rows], n), np.tile(np.arange(1, n + 1, dtype=np.int32), len(rows)), catalogue[0][best].ravel(), scores.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["user_id", "position", "book_id", "score"])

    return run


def hits_scorer(k: int) -> Scorer:
    """Per reader: hits of its top k among its ``truth`` set (books of the catalogue)."""

    def run(users: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
        ids, truths = users.column("id").to_numpy(), users.column("truth")
        for rows, best, _ in best_books(_vectors(users.column("features")), catalogue, k):
            found = [(np.isin(catalogue[0][books], truth := np.unique(truths[int(row)].values.to_numpy())).sum(), len(truth)) for row, books in zip(rows, best, strict=True)]
            hits, sizes = np.array(found, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]), pa.array(hits), pa.array(sizes)], names=["user_id", "hits", "n_truth"])

    return run


def auc_scorer(sample: int | None = None, seed: int = 0) -> Scorer:
    """Per reader: AUC of its ``truth`` books against the rest of the catalogue.

    With ``sample`` set, each reader compares its books with up to ``sample`` other books
    drawn uniformly with replacement (by a generator seeded with the reader id), so only
    about ``sample`` + |truth| scores per reader are computed instead of the whole catalogue.
    """

    def run(users: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
        item_ids, item_mat = catalogue[:2]
        n = len(item_ids)
        user_ids, user_mat, truths = users.column("id").to_numpy(), _vectors(users.column("features")), users.column("truth")
        found = []
        for lo, hi in _chunks(len(user_ids), n if sample is None else 1):
            scores = user_mat[lo:hi] @ item_mat.T if sample is None else None
            for i in range(lo, hi):
                uid = int(user_ids[i])
                pos = np.searchsorted(item_ids, np.unique(truths[i].values.to_numpy()))
                m = len(pos)
                if m == 0 or m >= n:
                    continue
                if sample is None or sample >= n - m:
                    found.append((uid, _auc_of(scores[i - lo] if scores is not None else item_mat @ user_mat[i], pos)))
                    continue
                rng = np.random.default_rng([seed, uid & 0xFFFFFFFF, uid >> 32 & 0xFFFFFFFF])
                # Uniform draws with replacement among the other books: an unbiased estimate.
                drawn = rng.integers(0, n, size=sample + m)
                others = drawn[~np.isin(drawn, pos)][:sample]
                if len(others) == 0:
                    others = np.setdiff1d(np.arange(n), pos)
                idx = np.concatenate([pos, others])
                found.append((uid, _auc_of(item_mat[idx] @ user_mat[i], np.arange(m))))
        columns = [pa.array([uid for uid, _ in found], pa.int64()), pa.array([auc for _, auc in found], pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["user_id", "auc"])

    return run


def wins_scorer(users: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
    """Per reader and pass: pairs of a ``truth`` book (scored in ``truth_scores``) and another book of the pass that the
    truth book wins, ties counting half, and the number of other books."""
    item_ids, item_mat = catalogue[:2]
    user_mat, truths, held = _vectors(users.column("features")), users.column("truth"), users.column("truth_scores")
    wins, others = np.zeros(len(users)), np.zeros(len(users), dtype=np.int64)
    for lo, hi in _chunks(len(user_mat), len(item_ids)):
        scores = user_mat[lo:hi] @ item_mat.T
        for i in range(lo, hi):
            rest = np.sort(scores[i - lo][~np.isin(item_ids, truths[i].values.to_numpy())])
            own = held[i].values.to_numpy().astype(np.float32)
            wins[i] = (np.searchsorted(rest, own, "left") + np.searchsorted(rest, own, "right")).sum() / 2
            others[i] = len(rest)
    yield pa.RecordBatch.from_arrays([users.column("id"), pa.array(wins), pa.array(others)], names=["user_id", "wins", "others"])


def score_against_catalogue(
    users: DataFrame, items: DataFrame, scorer: Scorer, schema: str, books_per_pass: int = BOOKS_PER_PASS
) -> tuple[DataFrame, int]:
    """Apply ``scorer`` to all readers and each pass over the catalogue; returns the rows and the
    number of passes (results of several passes must be merged by the caller).

    ``users`` has ``id`` and ``features`` plus any per-reader columns ``scorer`` reads;
    ``items`` has ``id`` and ``features``.
    """
    context = users.sparkSession.sparkContext
    # Both sizes in one job (two scans side by side).
    sides = users.select(F.lit(0).alias("_side")).unionByName(items.select(F.lit(1).alias("_side")))
    sizes = {r["_side"]: r["n"] for r in sides.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    passes = max(1, math.ceil(sizes.get(1, 0) / books_per_pass))
    work = sizes.get(0, 0) * sizes.get(1, 0) / passes
    tasks = max(1, math.ceil(work / SCORES_PER_TASK), min(context.defaultParallelism, math.ceil(work / SMALL_TASK)))
    users = users.withColumn("features", F.col("features").cast("array<float>")).repartition(tasks, "id")

    def scored(books: DataFrame) -> DataFrame:
        catalogue = context.broadcast(packed(books))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch) and len(catalogue.value[0]):
                    yield from scorer(batch, catalogue.value)

        return users.mapInArrow(run, schema)

    if passes == 1:
        return scored(items), 1
    number = F.pmod(F.xxhash64("id"), F.lit(passes))
    found = scored(items.where(number == 0))
    for i in range(1, passes):
        found = found.unionByName(scored(items.where(number == i)))
    return found, passes


def unseen_scorer(k: int) -> Scorer:
    """Per reader: the k best books that are not in its ``seen`` set."""

    def run(users: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
        ids = users.column("id").to_numpy()
        for rows, best, scores in best_books(_vectors(users.column("features")), catalogue, k, users.column("seen")):
            n = best.shape[1]
            columns = [np.repeat(ids[rows], n), np.tile(np.arange(1, n + 1, dtype=np.int32), len(rows)), catalogue[0][best].ravel(), scores.ravel()]
            found = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["user_id", "position", "book_id", "score"])
            yield found.filter(pa.array(np.isfinite(columns[3])))

    return run


def similar_scorer(k: int) -> Scorer:
    """Per book: the k other books with the highest cosine, rounded to six decimals, equal ones by id."""

    def run(books: pa.RecordBatch, catalogue: Catalogue) -> Iterator[pa.RecordBatch]:
        ids, own = catalogue[0], books.column("id").to_numpy()
        unit, others = (v.astype(np.float64) / _lengths(v)[:, None] for v in (_vectors(books.column("features")), catalogue[1]))
        place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
        for lo, hi in _chunks(len(own), 2 * len(ids)):
            scores = np.round(unit[lo:hi] @ others.T, 6)
            itself = np.flatnonzero(ids[place[lo:hi]] == own[lo:hi])
            scores[itself, place[lo:hi][itself]] = -np.inf
            best = _best_rows(scores, min(k, len(ids)))
            n = best.shape[1]
            columns = [np.repeat(own[lo:hi], n), np.tile(np.arange(1, n + 1, dtype=np.int32), hi - lo), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()]
            found = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "position", "similar_id", "similarity"])
            yield found.filter(pa.array(np.isfinite(columns[3])))

    return run


def most_similar(books: DataFrame, k: int, books_per_pass: int = BOOKS_PER_PASS) -> DataFrame:
    """(id, position, similar_id, similarity): the ``k`` books most similar to each of ``books`` (id, features) by cosine, best first.
    Books whose factors are all zero have no direction and are left out."""
    books = books.where(F.exists("features", lambda x: x != 0))
    schema = "id BIGINT, position INT, similar_id BIGINT, similarity DOUBLE"
    rows, passes = score_against_catalogue(books.select("id", "features"), books, similar_scorer(k), schema, books_per_pass)
    if passes == 1:
        return rows
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return rows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def top_k(users: DataFrame, items: DataFrame, k: int, books_per_pass: int = BOOKS_PER_PASS) -> DataFrame:
    """Exact top ``k`` books per reader: (user_id, position, book_id, score), best first."""
    return _merged(*score_against_catalogue(users.select("id", "features"), items, top_k_scorer(k), TOPK_SCHEMA, books_per_pass), k)


def top_k_of_few(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """As :func:`top_k`, for few readers, who are broadcast instead of the books. Each task ranks a share of the books."""
    context = users.sparkSession.sparkContext
    readers = users.select("id", F.col("features").cast("array<float>")).toArrow().combine_chunks()
    n_items = items.count()
    work = len(readers) * n_items
    tasks = max(1, math.ceil(work / SCORES_PER_TASK), math.ceil(n_items / BOOKS_PER_PASS), min(context.defaultParallelism, math.ceil(work / SMALL_TASK)))
    shared = context.broadcast(readers.to_batches())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if books := [batch for batch in batches if len(batch)]:
            catalogue = _catalogue(pa.Table.from_batches(books))
            for batch in shared.value:
                yield from top_k_scorer(k)(batch, catalogue)

    shares = items.select("id", F.col("features").cast("array<float>")).repartition(tasks, "id")
    return _merged(shares.mapInArrow(run, TOPK_SCHEMA), tasks, k)


def unseen_top_k(users: DataFrame, items: DataFrame, k: int, books_per_pass: int = BOOKS_PER_PASS) -> DataFrame:
    """As :func:`top_k`, without the books in each reader's array ``seen``. Readers with fewer than ``k`` books left get
    those, readers with none get no row."""
    readers = users.select("id", "features", F.coalesce("seen", F.array().cast("array<bigint>")).alias("seen"))
    return _merged(*score_against_catalogue(readers, items, unseen_scorer(k), TOPK_SCHEMA, books_per_pass), k)


def _merged(rows: DataFrame, passes: int, k: int) -> DataFrame:
    """The ``k`` best of the lists that several passes over the catalogue, or shares of it, gave."""
    if passes == 1:
        return rows
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("book_id").asc())
    return (
        rows.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= k)
        .select("user_id", "position", "book_id", "score")
    )


def catalogue_hits(users: DataFrame, items: DataFrame, k: int, books_per_pass: int = BOOKS_PER_PASS) -> DataFrame:
    """Per reader with a ``truth`` array: hits of its top ``k`` and the truth set size.

    A catalogue of several passes is ranked by :func:`top_k`, whose rows then meet the truth pairs.
    """
    truth = users.select("id", "features", "truth")
    rows, passes = score_against_catalogue(truth, items, hits_scorer(k), "user_id BIGINT, hits BIGINT, n_truth BIGINT", books_per_pass)
    if passes == 1:
        return rows
    known = users.select(F.col("id").alias("user_id"), F.array_distinct("truth").alias("truth"))
    pairs = known.select("user_id", F.explode("truth").alias("book_id"))
    hits = top_k(users, items, k, books_per_pass).join(pairs, ["user_id", "book_id"]).groupBy("user_id").agg(F.count("*").alias("hits"))
    return known.join(hits, "user_id", "left").select(
        "user_id", F.coalesce("hits", F.lit(0)).alias("hits"), F.size("truth").cast("bigint").alias("n_truth")
    )


def catalogue_auc(users: DataFrame, items: DataFrame, sample: int | None = None, seed: int = 0, books_per_pass: int = BOOKS_PER_PASS) -> DataFrame:
    """Per reader with a non-empty ``truth`` array that is not the whole catalogue: its AUC.

    Over several passes the truth books are scored first and their wins are counted pass by pass; this is exact, so
    ``sample`` only saves work for catalogues of one pass.
    """
    rows, passes = score_against_catalogue(
        users.select("id", "features", "truth"), items, auc_scorer(sample, seed), "user_id BIGINT, auc DOUBLE", books_per_pass
    )
    if passes == 1:
        return rows
    pairs = users.select("id", "features", F.explode(F.array_distinct("truth")).alias("book_id"))
    books = items.select(F.col("id").alias("book_id"), F.col("features").alias("book_features"))
    scored = pairs.join(books, "book_id").groupBy("id").agg(
        F.collect_list("book_id").alias("truth"), F.collect_list(dot(F.col("features"), F.col("book_features"))).alias("truth_scores")
    )
    held = users.select("id", "features").join(scored, "id")
    wins, _ = score_against_catalogue(held, items, wins_scorer, "user_id BIGINT, wins DOUBLE, others BIGINT", books_per_pass)
    total = wins.groupBy("user_id").agg(F.sum("wins").alias("wins"), F.sum("others").alias("others")).filter("others > 0")
    sizes = scored.select(F.col("id").alias("user_id"), F.size("truth").alias("n"))
    return total.join(sizes, "user_id").select("user_id", (F.col("wins") / (F.col("others") * F.col("n"))).alias("auc"))
