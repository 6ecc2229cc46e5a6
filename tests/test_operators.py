"""Operator-level checks on small tables built here, including odd rows."""

import math
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfrank.functions.ranking import average_precision, ndcg_at, precision_at
from shelfrank.operators import splitting
from shelfrank.operators.skew import number_within_groups


def test_ranking_metrics_match_known_values(spark):
    # Made-up lists with known metric values, including an empty truth set.
    rows = [
        (1, [1, 2, 3], [1, 3]),
        (2, [4, 5, 6], [5, 7, 8, 9, 10]),
        (3, [1, 2, 3], [9]),
        (4, [7], [7, 7, 8]),
        (5, [1, 2, 3], []),
    ]
    df = spark.createDataFrame(rows, "user_id INT, predicted ARRAY<INT>, truth ARRAY<INT>")
    out = df.select(
        average_precision(F.col("predicted"), F.col("truth")).alias("ap"),
        precision_at(F.col("predicted"), F.col("truth"), 3).alias("p"),
        ndcg_at(F.col("predicted"), F.col("truth"), 3).alias("n"),
    ).agg(F.avg("ap"), F.avg("p"), F.avg("n")).first()
    assert math.isclose(out[0], 0.286667, abs_tol=1e-6)
    assert math.isclose(out[1], 0.266667, abs_tol=1e-6)
    assert math.isclose(out[2], 0.365790, abs_tol=1e-6)


def test_hot_group_numbering_equals_plain_window(spark):
    # Made-up rows: one hot group with repeated and NULL books, plus small groups.
    rows = [(0, b % 37 if b % 11 else None, b % 2) for b in range(3000)]
    rows += [(u, b, 1) for u in range(1, 40) for b in range(u % 7 + 1)]
    df = spark.createDataFrame(rows, "user_id BIGINT, book_id BIGINT, rating INT")
    got = number_within_groups(df, ["user_id"], ["book_id", "rating"], "rn", max_hot=10, min_hot_rows=100, pieces=16)
    w = Window.partitionBy("user_id").orderBy(F.col("book_id").asc_nulls_first(), F.col("rating").asc_nulls_first())
    want = df.withColumn("rn", F.row_number().over(w).cast("int"))
    key = ["user_id", "book_id", "rating", "rn"]
    assert Counter(map(tuple, got.select(*key).collect())) == Counter(map(tuple, want.select(*key).collect()))


def test_fold_depends_only_on_keys_and_samples_nest(spark):
    # Made-up ratings on a grid of readers and books, with one NULL book.
    rows = [(u, b, 1, 4, 0) for u in range(50) for b in range(30)] + [(3, None, 1, 5, 0)]
    df = spark.createDataFrame(rows, "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT")
    a = splitting.assign_folds(df).collect()
    b = splitting.assign_folds(df.repartition(7)).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    small = splitting.downsample(df, 0.05).collect()
    large = splitting.downsample(df, 0.25).collect()
    assert set(small) <= set(large)


def test_holdout_keeps_ceil_half(spark):
    # Made-up validation rows: reader 1 has books 3, 8, 9, 20, 21; reader 2 has one row.
    rows = [(1, b, 1, 3, 0) for b in (3, 8, 9, 20, 21)] + [(2, 5, 1, 4, 0)]
    df = spark.createDataFrame(rows, "user_id BIGINT, book_id BIGINT, is_read INT, rating INT, is_reviewed INT")
    out = splitting.holdout_split(df.withColumn("fold", F.lit("val"))).collect()
    held = sorted((r["user_id"], r["book_id"]) for r in out if r["split"] == "val")
    assert held == [(1, 3), (1, 9), (1, 21), (2, 5)]


def test_unknown_size_fails():
    for bad in ("25", 2, 25.0, True):
        try:
            splitting.check_size(bad)
        except ValueError:
            continue
        raise AssertionError(f"size {bad!r} was accepted")


def test_salted_joins_equal_plain_joins(spark):
    from shelfrank.operators.skew import hot_keys, salted_join, salted_semi_join

    # One reader with most rows (made up), others with few; NULL keys included.
    big = [(0, b, b % 5) for b in range(2000)] + [(u, u * 3, 1) for u in range(1, 60)] + [(None, 1, 1)]
    small = [(u, f"k{u}") for u in range(0, 50)]
    b = spark.createDataFrame(big, "user_id BIGINT, book_id BIGINT, rating INT")
    s = spark.createDataFrame(small, "user_id BIGINT, key STRING")
    counts = b.groupBy("user_id").count()
    hot = hot_keys(counts, ["user_id"], "count", max_hot=10, min_rows=100)
    assert [r["user_id"] for r in hot.collect()] == [0]
    semi = salted_semi_join(b, s, ["user_id"], hot, salts=8)
    assert Counter(map(tuple, semi.collect())) == Counter(map(tuple, b.join(s, "user_id", "left_semi").collect()))
    for how in ("inner", "left"):
        got = salted_join(b, s, ["user_id"], how, salts=8, max_hot=10, min_hot_rows=100)
        want = b.join(s, "user_id", how)
        cols = ["user_id", "book_id", "rating", "key"]
        assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))
