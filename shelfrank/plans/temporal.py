"""Splits by shelf time, and how a model trained on the past does on later ratings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import als
from shelfrank.operators.quantiles import nth_smallest
from shelfrank.plans import evaluate as E
from shelfrank.plans import prepare as P
from shelfrank.plans import tuning
from shelfrank.sources import store
from shelfrank.sources.tables import INTERACTION_COLUMNS, read_table

# Tenths of the dated rows before the validation and the test split.
VAL_FROM, TEST_FROM = 6, 8
DATED_JOB = "dated"


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with ``shelved_at``, the time when the reader shelved the book (NULL if unknown). Written once per
    input folder."""
    root = store.job_root(spark, DATED_JOB, data_dir)
    if store.latest_version(spark, root) is None:
        times = read_table(spark, data_dir, "shelf_times").where(F.col("shelved_at").isNotNull())
        times = times.groupBy("user_id", "book_id").agg(F.min("shelved_at").alias("shelved_at"))
        rows = P.cleaned_table(spark, data_dir).join(times, ["user_id", "book_id"], "left")
        store.write_version(rows.select(*INTERACTION_COLUMNS, "shelved_at"), spark, root)
    return store.read_latest(spark, root)


def split_by_time(rows: DataFrame, val_from: int = VAL_FROM, test_from: int = TEST_FROM) -> DataFrame:
    """Add ``split`` to rows with ``shelved_at``: 'train' where less than ``val_from`` tenths of the dated rows are earlier, 'val' where
    less than ``test_from`` are, else 'test'; 'undated' without a time. Rows of equal time stay together."""
    epoch = F.lit("1970-01-01 00:00:00").cast(rows.schema["shelved_at"].dataType)
    value = F.timestamp_diff("MICROSECOND", epoch, F.col("shelved_at"))
    store.ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.where(F.col("shelved_at").isNotNull()).groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A row has less than k tenths of the rows before it exactly if it is no later than the row at place ceil(k n / 10).
    last_train, last_val = (nth_smallest(counts, math.ceil(tenths * total / 10)) for tenths in (val_from, test_from))
    split = F.when(F.col("shelved_at").isNull(), "undated").when(value <= F.lit(last_train), "train").when(value <= F.lit(last_val), "val")
    return rows.withColumn("split", split.otherwise("test"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its shelf time and its split: the first 60 percent of the dated rows train, the last 20 test."""
    return split_by_time(dated_rows(spark, data_dir))


def temporal_backtest(spark: SparkSession, data_dir: str, rank: int = 15, reg_param: float = 0.1) -> DataFrame:
    """Fit ALS on the earliest ratings and report each split: its rows, those whose reader and book the model knows, and over these the RMSE
    of the model and of always predicting the mean training rating."""
    rows = temporal_split(spark, data_dir).where(F.col("split") != "undated").persist()
    train = rows.where(F.col("split") == "train")
    model = als.fit(als.training_triples(train), rank, reg_param, tuning.SEED)
    found = []
    for split in ("train", "val", "test"):
        part = rows.where(F.col("split") == split)
        known = P.known_in_training(part, train)
        scores = E.rmse_of(E.predict(known, model)).first()
        found.append((split, part.count(), scores["rows"], scores["rmse"], tuning.mean_rating_rmse(train, known)))
    return spark.createDataFrame(found, "split STRING, rows BIGINT, known_rows BIGINT, rmse DOUBLE, baseline_rmse DOUBLE")


# ---------------------------------------------------------------- SQL statements of the same results

TEMPORAL_SPLIT_SQL = f"""
WITH t AS (SELECT user_id, book_id, min(shelved_at) AS shelved_at FROM shelf_times GROUP BY user_id, book_id),
r AS (SELECT c.*, t.shelved_at FROM ({P.CLEANED_ROWS_SQL}) c LEFT JOIN t ON c.user_id = t.user_id AND c.book_id = t.book_id),
p AS (SELECT *, rank() OVER (ORDER BY shelved_at) - 1 AS earlier, count(*) OVER () AS n FROM r WHERE shelved_at IS NOT NULL)
SELECT user_id, book_id, is_read, rating, is_reviewed, shelved_at,
       CASE WHEN 10 * earlier < 6 * n THEN 'train' WHEN 10 * earlier < 8 * n THEN 'val' ELSE 'test' END AS split
FROM p
UNION ALL SELECT *, 'undated' FROM r WHERE shelved_at IS NULL
"""
