"""Data-quality and tuning-log reports over the raw tables.

All reports are single-pass aggregations (partial aggregation before the shuffle);
lookups against id maps use semi joins, with the book map (catalogue-wide) broadcast
after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.parsing import trimmed
from shelfrank.operators import cleaning
from shelfrank.operators.skew import join_bounded, salted_join
from shelfrank.sources.feed import read_id_map_csv
from shelfrank.sources.tables import INTERACTION_COLUMNS, read_interactions, read_table, register_views

# ALS tuning grid: rank outermost, trial 1..20 in this order.
RANKS = (15, 20, 25, 30)
REG_PARAMS = (0.01, 0.05, 0.1, 0.25, 0.5)


def grid_table(spark: SparkSession) -> DataFrame:
    """(trial, rank, reg_param) of the 20 grid settings."""
    rows = [(i * len(REG_PARAMS) + j + 1, r, g) for i, r in enumerate(RANKS) for j, g in enumerate(REG_PARAMS)]
    return spark.createDataFrame(rows, "trial INT, rank INT, reg_param DOUBLE")


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reader, book) pairs with more than one row: rows, identical repeats, distinct ratings."""
    rows = read_interactions(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    # Distinct full rows per pair first (NULLs compare equal in grouping), then per pair.
    per_row = rows.groupBy(*INTERACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("user_id", "book_id")
        .agg(
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.count(F.lit(1))).alias("identical"),
            F.count_distinct("rating").alias("ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("rows") > 1)
    )


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per interaction column: rows, NULLs and non-NULL values outside the column's domain."""
    rows = read_interactions(spark, data_dir)
    # Both maps are unique on their first column.
    users = read_table(spark, data_dir, "user_id_map").select("user_id", F.lit(True).alias("_ku"))
    books = read_table(spark, data_dir, "book_id_map").select("book_id", F.lit(True).alias("_kb"))
    flagged = join_bounded(salted_join(rows, users, ["user_id"], "left"), books, ["book_id"], "left")
    invalid = {
        "user_id": F.col("user_id").isNotNull() & F.col("_ku").isNull(),
        "book_id": F.col("book_id").isNotNull() & F.col("_kb").isNull(),
        "is_read": ~F.col("is_read").isin(0, 1),
        "is_reviewed": ~F.col("is_reviewed").isin(0, 1),
        "rating": ~F.col("rating").between(0, 5),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in INTERACTION_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"))
        aggs.append(F.count(F.when(invalid[c], 1)).alias(f"{c}__invalid"))
    wide = flagged.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__invalid").alias("invalid"))
                for c in INTERACTION_COLUMNS
            ]
        )
    ).alias("s")
    return wide.select("rows", stacked).select("s.column_name", "rows", "s.nulls", "s.invalid")


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers per number of rated books, and whether that number passes the activity threshold."""
    counts = cleaning.rated_book_counts(cleaning.drop_unrated(read_interactions(spark, data_dir)))
    counts = counts.where(F.col("n_items") > 0)
    return counts.groupBy("n_items").agg(F.count(F.lit(1)).alias("users")).withColumn(
        "active", F.col("n_items") >= cleaning.MIN_RATED_BOOKS
    )


def activity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of rated books per reader (rank error about
    1 / ``accuracy`` of the readers)."""
    counts = cleaning.rated_book_counts(cleaning.drop_unrated(read_interactions(spark, data_dir)))
    counts = counts.where(F.col("n_items") > 0)
    qs = [0.5, 0.9, 0.99]
    est = counts.agg(F.percentile_approx("n_items", qs, accuracy).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.v").cast("bigint").alias("n_items")
    )


BOOK_QUESTION = """
SELECT b.book_id, b.book_ref, b.title, s.ratings, s.readers, s.mean_rating
FROM book_id_map b JOIN (
  SELECT i.book_id, count(*) AS ratings, count(DISTINCT i.user_id) AS readers, avg(CAST(i.rating AS DOUBLE)) AS mean_rating
  FROM interactions i
  WHERE i.rating <> 0 AND EXISTS (SELECT 1 FROM user_id_map u WHERE u.user_id = i.user_id)
  GROUP BY i.book_id
) s ON s.book_id = b.book_id
"""


def answer(spark: SparkSession, data_dir: str, question: str) -> DataFrame:
    """Result of a SQL question over the interactions and both id maps, registered under their table names."""
    register_views(spark, data_dir, ("interactions", "user_id_map", "book_id_map"))
    return spark.sql(question)


def book_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, readers and mean rating of every book, with its reference and title."""
    return answer(spark, data_dir, BOOK_QUESTION)


def id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lookup (kind, id, external) from both id maps; account keys are trimmed and lower-cased."""
    users = read_table(spark, data_dir, "user_id_map").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.lower(trimmed(F.col("user_hash"))).alias("external")
    )
    books = read_table(spark, data_dir, "book_id_map").select(
        F.lit("book").alias("kind"), F.col("book_id").alias("id"), F.col("book_ref").alias("external")
    )
    return users.unionByName(books).where(F.col("external").isNotNull())


def id_lookup_from_csv(spark: SparkSession, user_path: str, book_path: str) -> DataFrame:
    """Both id maps from their CSV exports as (kind, id, external, title), every value as written."""
    users = read_id_map_csv(spark, user_path, ["user_id", "user_hash"]).toDF("id", "external")
    books = read_id_map_csv(spark, book_path, ["book_id", "book_ref", "title"]).toDF("id", "external", "title")
    users, books = (rows.withColumn("kind", F.lit(kind)) for kind, rows in (("user", users), ("book", books)))
    return users.unionByName(books, allowMissingColumns=True).select("kind", "id", "external", "title")


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows logged twice are copies; keep one per (run, trial).
    return read_table(spark, data_dir, "tuning_trials").dropDuplicates(["run_id", "trial"])


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the scored trial with the lowest RMSE; the later trial wins a tie."""
    scored = _trials(spark, data_dir).where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
    w = Window.partitionBy("run_id").orderBy(F.col("rmse").asc(), F.col("trial").desc())
    return (
        scored.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("run_id", "trial", "rank", "reg_param", "rmse", "sample_pct")
    )


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the grid trials without a logged score (NULL means failed; NaN counts as done)."""
    trials = _trials(spark, data_dir)
    runs = trials.select("run_id").distinct()
    done = trials.where(F.col("rmse").isNotNull()).select("run_id", "trial")
    grid = F.broadcast(grid_table(spark))
    todo = runs.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(len(RANKS) * len(REG_PARAMS)))))
    return todo.join(done, ["run_id", "trial"], "left_anti").join(grid, "trial").select("run_id", "trial", "rank", "reg_param")


def lateness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event day: events, events later than 1 hour and 24 hours, largest lateness."""
    events = read_table(spark, data_dir, "rating_events")
    first = events.groupBy("event_id").agg(
        F.min("received_ts").alias("received_ts"), F.first("event_ts", ignorenulls=True).alias("event_ts")
    )
    first = first.where(F.col("event_ts").isNotNull())
    late = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_ts"))
    return (
        first.withColumn("_late", late)
        .groupBy(F.to_date(F.col("event_ts")).alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_late") > 3600 * 1_000_000, 1)).alias("late_1h"),
            F.count(F.when(F.col("_late") > 86400 * 1_000_000, 1)).alias("late_1d"),
            F.floor(F.max("_late") / 1_000_000).cast("bigint").alias("max_late_seconds"),
        )
    )


# ---------------------------------------------------------------- SQL statements of the same results

DUPLICATE_PAIRS_SQL = """
SELECT user_id, book_id, count(*) AS rows,
       count(*) - count(DISTINCT (user_id, book_id, is_read, rating, is_reviewed)) AS identical,
       count(DISTINCT rating) AS ratings, min(rating) AS min_rating, max(rating) AS max_rating
FROM interactions WHERE user_id IS NOT NULL AND book_id IS NOT NULL
GROUP BY user_id, book_id HAVING count(*) > 1
"""

QUALITY_PROFILE_SQL = """
WITH f AS (
  SELECT i.*, u.user_id IS NOT NULL AS ku, b.book_id IS NOT NULL AS kb
  FROM interactions i
  LEFT JOIN (SELECT DISTINCT user_id FROM user_id_map) u ON i.user_id = u.user_id
  LEFT JOIN (SELECT DISTINCT book_id FROM book_id_map) b ON i.book_id = b.book_id
)
SELECT 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls,
       count(*) FILTER (WHERE user_id IS NOT NULL AND NOT ku) AS invalid FROM f
UNION ALL SELECT 'book_id', count(*), count(*) - count(book_id),
       count(*) FILTER (WHERE book_id IS NOT NULL AND NOT kb) FROM f
UNION ALL SELECT 'is_read', count(*), count(*) - count(is_read),
       count(*) FILTER (WHERE is_read NOT IN (0, 1)) FROM f
UNION ALL SELECT 'rating', count(*), count(*) - count(rating),
       count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM f
UNION ALL SELECT 'is_reviewed', count(*), count(*) - count(is_reviewed),
       count(*) FILTER (WHERE is_reviewed NOT IN (0, 1)) FROM f
"""

ACTIVITY_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT user_id, count(book_id) AS n_items FROM interactions
  WHERE rating <> 0 AND user_id IS NOT NULL GROUP BY user_id
)
SELECT n_items, count(*) AS users, n_items > 10 AS active FROM c WHERE n_items > 0 GROUP BY n_items
"""

ID_LOOKUP_SQL = """
SELECT 'user' AS kind, user_id AS id, lower(trim(user_hash)) AS external FROM user_id_map WHERE user_hash IS NOT NULL
UNION ALL
SELECT 'book', book_id, book_ref FROM book_id_map WHERE book_ref IS NOT NULL
"""

BEST_TRIALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tuning_trials WHERE rmse IS NOT NULL AND NOT isnan(rmse))
SELECT run_id, trial, rank, reg_param, rmse, sample_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rmse, trial DESC) AS r FROM t
) WHERE r = 1
"""

_GRID_VALUES = ", ".join(
    f"({i * len(REG_PARAMS) + j + 1}, {r}, {g})" for i, r in enumerate(RANKS) for j, g in enumerate(REG_PARAMS)
)

RESUME_PLAN_SQL = f"""
WITH grid AS (SELECT * FROM (VALUES {_GRID_VALUES}) AS g(trial, rank, reg_param)),
runs AS (SELECT DISTINCT run_id FROM tuning_trials),
done AS (SELECT DISTINCT run_id, trial FROM tuning_trials WHERE rmse IS NOT NULL)
SELECT r.run_id, CAST(g.trial AS INTEGER) AS trial, CAST(g.rank AS INTEGER) AS rank,
       CAST(g.reg_param AS DOUBLE) AS reg_param
FROM runs r CROSS JOIN grid g
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = r.run_id AND d.trial = g.trial)
"""

LATENESS_BY_DAY_SQL = """
WITH first AS (
  SELECT event_id, min(received_ts) AS received_ts, any_value(event_ts) AS event_ts
  FROM rating_events GROUP BY event_id
), l AS (
  SELECT event_ts, epoch_us(received_ts) - epoch_us(event_ts) AS late FROM first WHERE event_ts IS NOT NULL
)
SELECT CAST(event_ts AS DATE) AS event_day, count(*) AS events,
       count(*) FILTER (WHERE late > 3600000000) AS late_1h,
       count(*) FILTER (WHERE late > 86400000000) AS late_1d,
       CAST(floor(max(late) / 1000000) AS BIGINT) AS max_late_seconds
FROM l GROUP BY 1
"""
