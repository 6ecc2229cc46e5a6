"""Batch jobs over the raw export lines: validate and quarantine, then merge into interactions.

The newest fed values of a (reader, book) pair come from one aggregation with ``max_by``
over (file_name, line_no); export paths begin with their date, so the greatest file name is
the newest file. The merge keeps every interaction row of pairs that were not fed and
writes the result as a new committed version, so the old table is replaced only when the
new one is complete and a re-run with the same files produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.parsing import FEED_FIELDS
from shelfrank.plans import prepare as P
from shelfrank.sources import store
from shelfrank.sources.feed import TYPED_COLUMNS, distinct_lines, parse_lines
from shelfrank.sources.tables import INTERACTION_COLUMNS, read_interactions, read_table

QUARANTINE_JOB = "feed_quarantine"
MERGED_JOB = "merged_interactions"
REFRESHED_JOB = "refreshed_splits"


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(distinct_lines(read_table(spark, data_dir, "interaction_feed")))


def validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows with ``valid``; invalid lines are written to the quarantine with their
    file name, line number and original text."""
    typed = typed_feed(spark, data_dir)
    quarantine = typed.where(~F.col("valid")).select("file_name", "line_no", "line")
    store.write_version(quarantine, spark, store.job_root(spark, QUARANTINE_JOB, data_dir))
    return typed.select(*TYPED_COLUMNS)


def newest_fed_values(valid_rows: DataFrame) -> DataFrame:
    """Per fed (user_id, book_id): the values of the line with the greatest (file_name, line_no)."""
    newest = F.max_by(F.struct("is_read", "rating", "is_reviewed"), F.struct("file_name", "line_no"))
    return (
        valid_rows.groupBy("user_id", "book_id")
        .agg(newest.alias("v"))
        .select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.col("book_id").cast("bigint").alias("book_id"),
            "v.is_read",
            "v.rating",
            "v.is_reviewed",
        )
    )


def merge_feed(interactions: DataFrame, valid_rows: DataFrame) -> DataFrame:
    fed = newest_fed_values(valid_rows)
    untouched = interactions.join(fed.select("user_id", "book_id"), ["user_id", "book_id"], "left_anti")
    return untouched.select(*INTERACTION_COLUMNS).unionByName(fed.select(*INTERACTION_COLUMNS))


def merged_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = typed_feed(spark, data_dir).where(F.col("valid")).select("file_name", "line_no", *FEED_FIELDS)
    merged = merge_feed(read_interactions(spark, data_dir), valid)
    path = store.write_version(merged, spark, store.job_root(spark, MERGED_JOB, data_dir))
    return spark.read.parquet(path).select(*INTERACTION_COLUMNS)


def refreshed_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits of the export before and then after the fed lines are merged, written to one place; returns what is there in the end."""
    root = store.job_root(spark, REFRESHED_JOB, data_dir)
    P.replace_splits(read_interactions(spark, data_dir), root)
    return P.replace_splits(merged_interactions(spark, data_dir), root)


# ---------------------------------------------------------------- SQL statements of the same results


def _field_sql(i: int) -> str:
    f = f"f[{i}]"
    return (
        f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') AND length(ltrim(ltrim({f}, '+-'), '0')) <= 10 "
        f"THEN TRY_CAST(TRY_CAST({f} AS BIGINT) AS INTEGER) END"
    )


TYPED_FEED_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, line FROM interaction_feed),
b AS (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM l WHERE line_no > 1 AND line <> ''),
t AS (
  SELECT file_name, line_no, len(f) AS nf,
         {_field_sql(1)} AS user_id, {_field_sql(2)} AS book_id, {_field_sql(3)} AS is_read,
         {_field_sql(4)} AS rating, {_field_sql(5)} AS is_reviewed
  FROM b
)
SELECT file_name, line_no, user_id, book_id, is_read, rating, is_reviewed,
       nf = 5 AND user_id IS NOT NULL AND book_id IS NOT NULL AND is_read IS NOT NULL
         AND rating IS NOT NULL AND is_reviewed IS NOT NULL AS valid
FROM t
"""

MERGED_INTERACTIONS_SQL = f"""
WITH v AS (SELECT * FROM ({TYPED_FEED_SQL}) WHERE valid),
newest AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, CAST(book_id AS BIGINT) AS book_id,
         arg_max(is_read, (file_name, line_no)) AS is_read, arg_max(rating, (file_name, line_no)) AS rating,
         arg_max(is_reviewed, (file_name, line_no)) AS is_reviewed
  FROM v GROUP BY user_id, book_id
)
SELECT i.user_id, i.book_id, i.is_read, i.rating, i.is_reviewed FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.user_id = i.user_id AND n.book_id = i.book_id)
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed FROM newest
"""

REFRESHED_SPLITS_SQL = f"""
WITH changed AS ({MERGED_INTERACTIONS_SQL}), interactions AS (SELECT * FROM changed)
SELECT * FROM ({P.PREPARED_SPLITS_SQL})
"""
