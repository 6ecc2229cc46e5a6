"""Cleaning, folds, holdout and written splits against SQL statements of the same results."""

from pyspark.sql import functions as F

from shelfrank.plans import prepare as P
from tests.conftest import assert_same_rows, duck


def test_prepared_splits_match_sql(spark, sf001):
    df = P.prepared_splits(spark, sf001)
    assert_same_rows(df, duck(sf001), P.PREPARED_SPLITS_SQL)


def test_held_out_numbering_matches_sql(spark, sf001):
    assert_same_rows(P.held_out_row_numbers(spark, sf001), duck(sf001), P.HELD_OUT_ROW_NUMBERS_SQL)


def test_cleaned_rows_match_sql(spark, odd):
    assert_same_rows(P.active_reader_rows(spark, odd), duck(odd), P.CLEANED_ROWS_SQL)


def test_holdout_laws(spark, sf001):
    counts = P.holdout_counts(spark, sf001)
    bad = counts.where(
        (F.col("held_out") != F.ceil(F.col("fold_rows") / 2)) | (F.col("held_out") + F.col("moved") != F.col("fold_rows"))
    )
    assert bad.count() == 0


def test_hot_path_numbering_on_real_rows(spark, sf001):
    from collections import Counter

    from pyspark.sql import Window

    from shelfrank.operators import splitting
    from shelfrank.operators.skew import number_within_groups

    held = P.fold_rows(spark, sf001).where(F.col("fold") != "train")
    # Thresholds low enough that the placeholder reader's groups take the cut-and-offset path.
    got = number_within_groups(held, ["fold", "user_id"], splitting.ORDER_COLUMNS, "rn", max_hot=50, min_hot_rows=100, pieces=8)
    order = [F.col(c).asc_nulls_first() for c in splitting.ORDER_COLUMNS]
    want = held.withColumn("rn", F.row_number().over(Window.partitionBy("fold", "user_id").orderBy(*order)).cast("int"))
    cols = ["fold", "user_id", *splitting.ORDER_COLUMNS, "rn"]
    assert Counter(map(tuple, got.select(*cols).collect())) == Counter(map(tuple, want.select(*cols).collect()))


def test_hot_path_cleaning_on_real_rows(spark, sf001):
    from shelfrank.operators import cleaning

    rated = P.rated_rows(spark, sf001)
    got = cleaning.keep_active(rated, max_hot=50, min_rows=100)
    assert_same_rows(got, duck(sf001), P.CLEANED_ROWS_SQL)
