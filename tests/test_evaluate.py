"""Scoring from the stored factor tables against SQL statements of the same results."""

from shelfrank.plans import evaluate as E
from tests.conftest import assert_same_rows, duck


def test_validation_predictions(spark, sf001):
    assert_same_rows(E.validation_predictions(spark, sf001), duck(sf001), E.PREDICTED_RATINGS_SQL)


def test_validation_rmse(spark, sf001):
    assert_same_rows(E.validation_rmse(spark, sf001), duck(sf001), E.VALIDATION_RMSE_SQL)


def test_top_books_of_test_readers(spark, sf001):
    assert_same_rows(E.recommend_test_readers(spark, sf001), duck(sf001), E.TOP_BOOKS_OF_TEST_READERS_SQL)


def test_ranking_pairs(spark, sf001):
    assert_same_rows(E.ranking_pairs(spark, sf001), duck(sf001), E.RANKING_PAIRS_SQL)
