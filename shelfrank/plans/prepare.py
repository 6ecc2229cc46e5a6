"""Preparation jobs: clean the shelf export, sample it and write the train / val / test splits.

Written splits live in the shared folder, one committed dataset per data size, partitioned
by ``split``; reading one split of one size touches only its files. Jobs that consume
splits read the newest committed version and prepare it first when there is none, so the
cleaning and splitting plan runs once per input folder instead of once per consumer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.hashing import md5_bucket_sql
from shelfrank.operators import cleaning, splitting
from shelfrank.sources import store
from shelfrank.sources.tables import INTERACTION_COLUMNS, read_interactions

SPLITS_JOB = "splits"
CLEANED_JOB = "cleaned"


# ---------------------------------------------------------------- cleaning


def rated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction rows with a rating other than NULL and 0."""
    return cleaning.drop_unrated(read_interactions(spark, data_dir))


def active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers with more than 10 rated books: (user_id, n_items)."""
    return cleaning.active_users(rated_rows(spark, data_dir))


def active_reader_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated rows of active readers, repeats kept."""
    return cleaning.keep_active(rated_rows(spark, data_dir))


def cleaned_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows ordered by reader, then by their other columns, so that the rows of one reader can spread over
    several sort partitions."""
    return cleaning.clean_interactions(read_interactions(spark, data_dir)).orderBy(*INTERACTION_COLUMNS)


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows as a written table (computed once per input folder)."""
    root = store.job_root(spark, CLEANED_JOB, data_dir)
    if store.latest_version(spark, root) is None:
        store.write_version(cleaning.clean_interactions(read_interactions(spark, data_dir)), spark, root)
    return store.read_latest(spark, root)


# ---------------------------------------------------------------- folds and holdout


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with their hash fold (train / val / test, 60 / 20 / 20 by row)."""
    return splitting.assign_folds(cleaned_table(spark, data_dir))


def held_out_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test rows numbered within (fold, reader)."""
    numbered = splitting.number_held_out_rows(fold_rows(spark, data_dir))
    return numbered.select(*INTERACTION_COLUMNS, "fold", F.col("row_number").cast("int"))


def parity_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered validation and test rows marked 'train' (even) or 'held' (odd)."""
    return splitting.split_by_parity(held_out_row_numbers(spark, data_dir))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row with its fold and its final split."""
    return splitting.holdout_split(fold_rows(spark, data_dir)).select(*INTERACTION_COLUMNS, "fold", "split")


def final_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training fold plus the even-numbered validation and test rows (UNION ALL)."""
    rows = holdout_rows(spark, data_dir)
    return rows.where(F.col("split") == "train").select(*INTERACTION_COLUMNS)


def holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (fold, reader) of val and test: rows, rows held out and rows moved to training."""
    rows = holdout_rows(spark, data_dir).where(F.col("fold") != "train")
    return rows.groupBy("fold", "user_id").agg(
        F.count(F.lit(1)).alias("fold_rows"),
        F.count(F.when(F.col("split") == F.col("fold"), 1)).alias("held_out"),
        F.count(F.when(F.col("split") == "train", 1)).alias("moved"),
    )


def sampled_rows(spark: SparkSession, data_dir: str, fraction: float = 0.25) -> DataFrame:
    """Repeatable sample of the cleaned rows without replacement."""
    return splitting.downsample(cleaned_table(spark, data_dir), fraction)


# ---------------------------------------------------------------- written splits


def size_root(spark: SparkSession, data_dir: str, pct: int) -> str:
    return f"{store.job_root(spark, SPLITS_JOB, data_dir)}/pct={pct}"


def write_size(spark: SparkSession, data_dir: str, pct: int) -> str:
    """Sample, split and write one data size as a new committed version; returns its path."""
    pct = splitting.check_size(pct)
    rows = splitting.sample_and_split(cleaned_table(spark, data_dir), pct)
    return store.write_version(rows.select(*INTERACTION_COLUMNS, "split"), spark, size_root(spark, data_dir, pct), ["split"])


def size_path(spark: SparkSession, data_dir: str, pct: int) -> str:
    """Path of the newest committed splits of one size, preparing them when absent."""
    pct = splitting.check_size(pct)
    root = size_root(spark, data_dir, pct)
    version = store.latest_version(spark, root)
    if version is None:
        return write_size(spark, data_dir, pct)
    return store.version_path(root, version)


def splits(spark: SparkSession, data_dir: str, pct: int = 100) -> DataFrame:
    """Written rows of one size with their ``split`` column."""
    return spark.read.parquet(size_path(spark, data_dir, pct)).select(*INTERACTION_COLUMNS, "split")


def split_of(spark: SparkSession, data_dir: str, name: str, pct: int = 100) -> DataFrame:
    """One split of one size; the filter on the partition column prunes other splits' files."""
    if name not in ("train", "val", "test"):
        raise ValueError(f"unknown split {name!r}")
    return splits(spark, data_dir, pct).where(F.col("split") == name).select(*INTERACTION_COLUMNS)


def prepared_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, split and write the full data (a new version); returns the written rows."""
    path = write_size(spark, data_dir, 100)
    return spark.read.parquet(path).select(*INTERACTION_COLUMNS, "split")


def replace_splits(interactions: DataFrame, root: str) -> DataFrame:
    """Clean and split an export and put the result in place of earlier splits under ``root``; returns the rows read back.
    Nothing but ``interactions`` goes into it."""
    spark = interactions.sparkSession
    rows = splitting.sample_and_split(cleaning.clean_interactions(interactions), 100)
    store.write_version(rows.select(*INTERACTION_COLUMNS, "split"), spark, root, ["split"])
    return store.read_latest(spark, root).select(*INTERACTION_COLUMNS, "split")


def prepared_sample_sizes(spark: SparkSession, data_dir: str, sizes=splitting.SIZES) -> DataFrame:
    """Write every data size (each its own committed dataset) and return them with ``pct``.

    The sizes are independent jobs over the same cleaned table; they are submitted
    together from driver threads so their stages share the cluster.
    """
    cleaned_table(spark, data_dir)
    with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
        paths = list(pool.map(lambda pct: write_size(spark, data_dir, pct), sizes))
    parts = [
        spark.read.parquet(path).select(F.lit(pct).alias("pct"), *INTERACTION_COLUMNS, "split")
        for pct, path in zip(sizes, paths)
    ]
    return splitting.merge_training(*parts)


def all_sizes(spark: SparkSession, data_dir: str, sizes=splitting.SIZES) -> DataFrame:
    """Newest written splits of every size with ``pct``, preparing missing sizes."""
    parts = [splits(spark, data_dir, pct).select(F.lit(pct).alias("pct"), "*") for pct in sizes]
    return splitting.merge_training(*parts)


def read_written_split(spark: SparkSession, data_dir: str, pct: int = 25, name: str = "test") -> DataFrame:
    return split_of(spark, data_dir, name, pct)


def size_variant(spark: SparkSession, data_dir: str, pct: int = 25) -> DataFrame:
    """Training and test rows of one size for a model run; validation rows are left out."""
    pct = splitting.check_size(pct)
    rows = splits(spark, data_dir, pct)
    return rows.where(F.col("split").isin("train", "test")).select("split", *INTERACTION_COLUMNS)


# ---------------------------------------------------------------- split consumers


def rating_triples(spark: SparkSession, data_dir: str, name: str = "train") -> DataFrame:
    return split_of(spark, data_dir, name).select("user_id", "book_id", "rating")


def split_readers(spark: SparkSession, data_dir: str, name: str = "test") -> DataFrame:
    return split_of(spark, data_dir, name).select("user_id").distinct()


def truth_lists(spark: SparkSession, data_dir: str, name: str = "test") -> DataFrame:
    """Per reader of the split, its books in ascending order with repeats, and their number."""
    rows = split_of(spark, data_dir, name)
    books = F.array_sort(F.collect_list("book_id"))
    return rows.groupBy("user_id").agg(books.alias("books")).withColumn("n", F.size("books"))


def training_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_of(spark, data_dir, "train")
    return train.agg(F.count_distinct("user_id").alias("n_users"), F.count_distinct("book_id").alias("n_books"))


def known_in_training(test: DataFrame, train: DataFrame) -> DataFrame:
    """Rows of ``test`` whose reader and book both occur in ``train``; NULL never matches."""
    users = train.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    books = train.select("book_id").where(F.col("book_id").isNotNull()).distinct()
    return test.join(users, "user_id", "left_semi").join(books, "book_id", "left_semi")


def known_test_rows(spark: SparkSession, data_dir: str, pct: int = 100) -> DataFrame:
    test = split_of(spark, data_dir, "test", pct)
    return known_in_training(test, split_of(spark, data_dir, "train", pct)).select(*INTERACTION_COLUMNS)


def approx_training_shape(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct readers and books of the training split estimated by HyperLogLog++
    (relative standard deviation ``rsd``), without a shuffle of distinct values."""
    train = split_of(spark, data_dir, "train")
    return train.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"),
        F.approx_count_distinct("book_id", rsd).cast("double").alias("n_books"),
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = all_sizes(spark, data_dir)
    return rows.groupBy("pct", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("book_id").alias("books"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per size and held-out split: rows, rows with a reader or book unseen in training, rows kept."""
    rows = all_sizes(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    users = train.select("pct", "user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_ku", F.lit(True))
    books = train.select("pct", "book_id").where(F.col("book_id").isNotNull()).distinct().withColumn("_kb", F.lit(True))
    held = (
        rows.where(F.col("split") != "train")
        .join(users, ["pct", "user_id"], "left")
        .join(books, ["pct", "book_id"], "left")
    )
    unknown_user = F.col("_ku").isNull()
    unknown_book = F.col("_kb").isNull()
    return held.groupBy("pct", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(unknown_user, 1)).alias("unknown_user"),
        F.count(F.when(unknown_book, 1)).alias("unknown_book"),
        F.count(F.when(~unknown_user & ~unknown_book, 1)).alias("kept"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

SPLIT_BUCKET_SQL = md5_bucket_sql("split", 20, "user_id", "book_id")
SAMPLE_BUCKET_SQL = md5_bucket_sql("sample", 0, "user_id", "book_id")

CLEANED_ROWS_SQL = """
WITH rated AS (SELECT * FROM interactions WHERE rating <> 0),
active AS (
  SELECT user_id FROM rated WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(book_id) > 10
)
SELECT user_id, book_id, is_read, rating, is_reviewed FROM rated
WHERE user_id IN (SELECT user_id FROM active)
"""



def _fold_rows_sql(cleaned_sql: str) -> str:
    return f"""
SELECT *, CASE WHEN b < 6000 THEN 'train' WHEN b < 8000 THEN 'val' ELSE 'test' END AS fold
FROM (SELECT *, {SPLIT_BUCKET_SQL} AS b FROM ({cleaned_sql}))
"""


def _numbered_sql(cleaned_sql: str) -> str:
    return f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, fold,
       CAST(row_number() OVER (PARTITION BY fold, user_id ORDER BY book_id NULLS FIRST,
            is_read NULLS FIRST, rating NULLS FIRST, is_reviewed NULLS FIRST) AS INTEGER) AS row_number
FROM ({_fold_rows_sql(cleaned_sql)}) WHERE fold <> 'train'
"""


def _holdout_sql(cleaned_sql: str) -> str:
    return f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, fold,
       CASE WHEN row_number % 2 = 1 THEN fold ELSE 'train' END AS split
FROM ({_numbered_sql(cleaned_sql)})
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed, fold, 'train' AS split
FROM ({_fold_rows_sql(cleaned_sql)}) WHERE fold = 'train'
"""


def _sample_sql(pct: int) -> str:
    return f"SELECT * FROM ({CLEANED_ROWS_SQL}) WHERE {SAMPLE_BUCKET_SQL} < {pct * 100}"


def size_splits_sql(pct: int) -> str:
    """SQL of the written splits of one size: (user_id, ..., is_reviewed, split)."""
    source = CLEANED_ROWS_SQL if pct == 100 else _sample_sql(pct)
    return f"SELECT user_id, book_id, is_read, rating, is_reviewed, split FROM ({_holdout_sql(source)})"


RATED_ROWS_SQL = "SELECT user_id, book_id, is_read, rating, is_reviewed FROM interactions WHERE rating <> 0"
ACTIVE_READERS_SQL = """
SELECT user_id, count(book_id) AS n_items FROM interactions
WHERE rating <> 0 AND user_id IS NOT NULL GROUP BY user_id HAVING count(book_id) > 10
"""
FOLD_ROWS_SQL = f"SELECT user_id, book_id, is_read, rating, is_reviewed, fold FROM ({_fold_rows_sql(CLEANED_ROWS_SQL)})"
HELD_OUT_ROW_NUMBERS_SQL = _numbered_sql(CLEANED_ROWS_SQL)
PARITY_PARTS_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed, fold,
       CASE WHEN row_number % 2 = 0 THEN 'train' ELSE 'held' END AS part
FROM ({HELD_OUT_ROW_NUMBERS_SQL})
"""
HOLDOUT_ROWS_SQL = _holdout_sql(CLEANED_ROWS_SQL)
PREPARED_SPLITS_SQL = size_splits_sql(100)
FINAL_TRAINING_ROWS_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed FROM ({PREPARED_SPLITS_SQL}) WHERE split = 'train'
"""
PREPARED_SAMPLE_SIZES_SQL = " UNION ALL ".join(
    f"SELECT {pct} AS pct, * FROM ({size_splits_sql(pct)})" for pct in splitting.SIZES
)
SAMPLED_ROWS_SQL = _sample_sql(25)
READ_SPLIT_SQL = f"""
SELECT user_id, book_id, is_read, rating, is_reviewed FROM ({size_splits_sql(25)}) WHERE split = 'test'
"""
SIZE_VARIANT_SQL = f"""
SELECT split, user_id, book_id, is_read, rating, is_reviewed FROM ({size_splits_sql(25)})
WHERE split IN ('train', 'test')
"""
_SPLITS = f"splits AS ({PREPARED_SPLITS_SQL})"
RATING_TRIPLES_SQL = f"WITH {_SPLITS} SELECT user_id, book_id, rating FROM splits WHERE split = 'train'"
SPLIT_READERS_SQL = f"WITH {_SPLITS} SELECT DISTINCT user_id FROM splits WHERE split = 'test'"
TRUTH_LISTS_SQL = f"""
WITH {_SPLITS}
SELECT user_id, coalesce(list(book_id ORDER BY book_id) FILTER (WHERE book_id IS NOT NULL), []) AS books,
       CAST(count(book_id) AS INTEGER) AS n
FROM splits WHERE split = 'test' GROUP BY user_id
"""
TRAINING_SHAPE_SQL = f"""
WITH {_SPLITS}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books FROM splits WHERE split = 'train'
"""
KNOWN_TEST_ROWS_SQL = f"""
WITH {_SPLITS}
SELECT user_id, book_id, is_read, rating, is_reviewed FROM splits t
WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM splits WHERE split = 'train' AND user_id IS NOT NULL)
  AND book_id IN (SELECT book_id FROM splits WHERE split = 'train' AND book_id IS NOT NULL)
"""
HOLDOUT_COUNTS_SQL = f"""
SELECT fold, user_id, count(*) AS fold_rows, count(*) FILTER (WHERE split = fold) AS held_out,
       count(*) FILTER (WHERE split = 'train') AS moved
FROM ({HOLDOUT_ROWS_SQL}) WHERE fold <> 'train' GROUP BY fold, user_id
"""
SPLIT_SUMMARY_SQL = f"""
SELECT pct, split, count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT book_id) AS books,
       avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM ({PREPARED_SAMPLE_SIZES_SQL}) GROUP BY pct, split
"""
COLD_START_COUNTS_SQL = f"""
WITH s AS ({PREPARED_SAMPLE_SIZES_SQL}),
tu AS (SELECT DISTINCT pct, user_id FROM s WHERE split = 'train' AND user_id IS NOT NULL),
tb AS (SELECT DISTINCT pct, book_id FROM s WHERE split = 'train' AND book_id IS NOT NULL),
h AS (
  SELECT s.pct, s.split, tu.user_id IS NULL AS uu, tb.book_id IS NULL AS ub FROM s
  LEFT JOIN tu ON s.pct = tu.pct AND s.user_id = tu.user_id
  LEFT JOIN tb ON s.pct = tb.pct AND s.book_id = tb.book_id
  WHERE s.split <> 'train'
)
SELECT CAST(pct AS INTEGER) AS pct, split, count(*) AS rows, count(*) FILTER (WHERE uu) AS unknown_user,
       count(*) FILTER (WHERE ub) AS unknown_book, count(*) FILTER (WHERE NOT uu AND NOT ub) AS kept
FROM h GROUP BY pct, split
"""
